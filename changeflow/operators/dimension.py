"""The area dimension: bind row images, decide per key, compare versions.

Images of topic ``ods_t_province`` bind to the six area columns. Per ``ID``
the image with the greatest (offset, partition) replaces the whole stored
row, so a field absent from it becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.functions.json import object_map, with_parsed_object
from changeflow.operators.binding import bind_area
from changeflow.schemas import AREA_COLUMNS

MALFORMED = "malformed"
NULL_KEY = "null_key"

# Ordering columns stored with every dimension row; the stored table ranks
# below every change.
ORDER = ["_offset", "_partition"]


def classify_images(records: DataFrame) -> DataFrame:
    """Bind each image; ``reason`` is ``malformed`` (not exactly one JSON
    object without repeated field names), ``null_key`` (binds no ID) or null.

    Each image is parsed once (see ``with_parsed_object``).
    """
    parsed = with_parsed_object(records, "value", "_obj")
    bound = parsed.select(
        *[F.col(f"`{c}`") for c in records.columns], object_map(F.col("_obj")).alias("_fields")
    ).select("*", *bind_area(F.col("_fields")))
    reason = F.when(F.col("_fields").isNull(), F.lit(MALFORMED)).when(F.col("ID").isNull(), F.lit(NULL_KEY))
    return bound.withColumn("reason", reason).drop("_fields")


def image_changes(images: DataFrame) -> DataFrame:
    """Images that reach the dimension, with their ordering columns."""
    return images.where(F.col("reason").isNull()).select(
        *AREA_COLUMNS, F.col("offset").alias("_offset"), F.col("partition").alias("_partition")
    )


def stored_rows(dim: DataFrame) -> DataFrame:
    """The stored dimension, ranked below every change."""
    return dim.select(
        *AREA_COLUMNS, F.lit(-1).cast("bigint").alias("_offset"), F.lit(-1).cast("int").alias("_partition")
    )


def diff_columns(before: Column, after: Column) -> Column:
    """Names of the area columns whose values differ, nulls equal, in order."""
    flags = [F.when(~before[c].eqNullSafe(after[c]), F.lit(c)) for c in AREA_COLUMNS]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def dimension_diff(stored: DataFrame, images: DataFrame) -> DataFrame:
    """Areas inserted or changed by ``images`` relative to ``stored``.

    One aggregation per ID computes both the new row (greatest ordering) and
    the stored one, so the comparison needs no second shuffle or join.
    """
    rows = stored_rows(stored).withColumn("_stored", F.lit(True)).unionByName(
        images.withColumn("_stored", F.lit(False))
    )
    row = F.struct(*[F.col(c) for c in AREA_COLUMNS])
    per_id = rows.groupBy("ID").agg(
        F.max_by(row, F.struct(*ORDER)).alias("after"),
        F.max_by(F.when(F.col("_stored"), row), F.col("_stored").cast("int")).alias("before"),
        F.max(F.col("_stored").cast("int")).alias("_had_stored"),
    )
    before = F.when(F.col("_had_stored") == 1, F.col("before"))
    changed = diff_columns(F.col("before"), F.col("after"))
    return (
        per_id.select(
            "ID",
            F.when(before.isNull(), F.lit("inserted")).otherwise(F.lit("updated")).alias("change"),
            F.when(before.isNull(), F.array(*[F.lit(c) for c in AREA_COLUMNS])).otherwise(changed).alias(
                "changed_columns"
            ),
        )
        .where(F.size("changed_columns") > 0)
    )
