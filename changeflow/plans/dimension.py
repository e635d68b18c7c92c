"""Dimension jobs: keep the area dimension current and check it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.operators import areas
from changeflow.operators import envelopes as E
from changeflow.operators.binding import bind_area, rows_to_json
from changeflow.operators.dimension import (
    ORDER,
    classify_images,
    dimension_diff,
    image_changes,
    stored_rows,
)
from changeflow.operators.field_types import field_types, typed_rows
from changeflow.operators.latest import latest_per_key
from changeflow.operators.ordered import next_in_order
from changeflow.plans import MAX_FILES_PER_BATCH, PROVINCE_TABLE, PROVINCE_TOPIC, change_log, stream_source_path
from changeflow.schemas import AREA_COLUMNS, AREA_SCHEMA
from changeflow.session import new_output_dir
from changeflow.sinks.files import write_json_lines, write_table
from changeflow.sinks.keyed_table import DELETED, KeyedTable
from changeflow.sources.keyed import query_table
from changeflow.sources.tables import read_table, table_path
from changeflow.functions.json import with_parsed_object
from changeflow.sources.topics import read_log, read_log_stream
from changeflow.streaming.dimension import DimensionLoader

DIMENSION_GROUP = "province-dim-00"

CURRENT_ROW_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("row_id", T.StringType()),
        T.StructField("image", T.StringType()),
        T.StructField("source_offset", T.LongType()),
    ]
)


def area_table(spark: SparkSession, root: str) -> KeyedTable:
    """The area dimension as a keyed table on ``ID``."""
    return KeyedTable(spark, root, keys=["ID"], order=ORDER, values=AREA_COLUMNS[1:])


def province_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of topic ``ods_t_province``."""
    return read_log(spark, table_path(data_dir, "ods_log")).where(F.col("topic") == PROVINCE_TOPIC)


def decode_province_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each area image bound to the six area columns (ID possibly null)."""
    images = classify_images(province_images(spark, data_dir))
    return (
        images.where(F.col("reason").isNull() | (F.col("reason") != "malformed"))
        .select("partition", "offset", *AREA_COLUMNS)
        .dropDuplicates(["partition", "offset"])
    )


def quarantine_bad_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area images the dimension job cannot apply, with raw text and reason."""
    images = classify_images(province_images(spark, data_dir))
    rows = (
        images.where(F.col("reason").isNotNull())
        .select("partition", "offset", F.col("value").alias("raw_value"), "reason")
        .dropDuplicates(["partition", "offset"])
    )
    return write_table(rows, new_output_dir(spark, "quarantined_images"))


def load_province_dimension(spark: SparkSession, data_dir: str, trigger: str | None = None, location: str | None = None) -> DataFrame:
    """Stream ``ods_t_province`` into the stored area dimension.

    Started again on the same ``location``, the stream carries on.
    """
    out = location or new_output_dir(spark, "load_province_dimension")
    table = area_table(spark, f"{out}/dimension")
    if table.version() == 0:
        table.upsert(stored_rows(read_table(spark, data_dir, "dim_province")))
    loader = DimensionLoader(table, f"{out}/quarantine", f"{out}/ledger", f"{out}/checkpoint", DIMENSION_GROUP)
    source = read_log_stream(spark, stream_source_path(data_dir, "ods_log"), PROVINCE_TOPIC, MAX_FILES_PER_BATCH)
    query = loader.start(source, trigger)
    if trigger is None:
        query.awaitTermination()
    return table.read_or_empty(AREA_SCHEMA)


def province_dimension_via_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two ingestion streams chained: the splitter forwards ``t_province``
    changes to the ``ods_t_province`` topic files, and the dimension stream
    reads that topic and upserts the stored dimension. Both run until the
    input is consumed; the result equals the one-batch backfill."""
    from changeflow.plans.splitter import run_split

    splitter = run_split(spark, data_dir, "province_dimension_via_streams", E.table_is([PROVINCE_TABLE]))
    out = new_output_dir(spark, "province_dimension_via_streams")
    table = area_table(spark, f"{out}/dimension")
    table.upsert(stored_rows(read_table(spark, data_dir, "dim_province")))
    loader = DimensionLoader(table, f"{out}/quarantine", f"{out}/ledger", f"{out}/checkpoint", DIMENSION_GROUP)
    loader.start(splitter.read_output_stream(spark, PROVINCE_TOPIC)).awaitTermination()
    return table.read_or_empty(AREA_SCHEMA)


def _province_changes(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """Forwarded ``t_province`` changes bound to area columns, ordered by
    source position, keeping the change type. Rejected records and images
    without an ID go to ``out/quarantine``.

    The topic is parsed once: the few columns that either side needs are
    written to ``out/changes``, and both are read from there."""
    parsed = E.parse_envelopes(change_log(spark, data_dir))
    selected = E.has_fields() & E.table_is([PROVINCE_TABLE])
    bound = parsed.where(E.is_rejected() | selected).select(
        "partition", "offset", "op_type", "status", "value", E.forwarded_value().alias("_image"), *bind_area(E.forwarded_fields())
    )
    reason = F.coalesce("status", F.when(F.col("ID").isNull(), F.lit("null_key")))
    raw = F.when(F.col("status").isNotNull(), F.col("value")).when(F.col("ID").isNull(), F.col("_image"))
    changes = write_table(
        bound.select("partition", "offset", "op_type", *AREA_COLUMNS, raw.alias("raw_value"), reason.alias("reason")), f"{out}/changes"
    )
    rejected = changes.where(F.col("reason").isNotNull()).select("partition", "offset", "raw_value", "reason")
    rejected.dropDuplicates(["partition", "offset"]).write.parquet(f"{out}/quarantine")
    return changes.where(F.col("reason").isNull()).select(
        *AREA_COLUMNS, F.col("offset").alias("_offset"), F.col("partition").alias("_partition"), "op_type"
    )


def changes_to_province_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill: apply the change topic's area changes to the stored dimension
    through the splitter's and the dimension job's rules, in one batch."""
    out = new_output_dir(spark, "changes_to_province_dimension")
    changes = _province_changes(spark, data_dir, out).drop("op_type")
    table = area_table(spark, f"{out}/dimension")
    table.upsert(stored_rows(read_table(spark, data_dir, "dim_province")).unionByName(changes))
    return table.read_or_empty(AREA_SCHEMA)


def province_dimension_with_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """As the backfill, but a latest change of type ``delete`` removes the
    row; deleted keys stay as tombstones so older replays cannot revive them."""
    out = new_output_dir(spark, "province_dimension_with_deletes")
    changes = _province_changes(spark, data_dir, out)
    changes = changes.withColumn(DELETED, F.coalesce(F.col("op_type") == "delete", F.lit(False))).drop("op_type")
    stored = stored_rows(read_table(spark, data_dir, "dim_province")).withColumn(DELETED, F.lit(False))
    table = area_table(spark, f"{out}/dimension")
    table.upsert(stored.unionByName(changes))
    return table.read_or_empty(AREA_SCHEMA)


# Instants carry their zone, so the cutoff means the same in any session.
DEFAULT_CUTOFF = "2026-06-04T00:00:00Z"


def province_dimension_as_of(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """The area dimension as it stood at ``cutoff`` (an ISO instant).

    Only changes with a broker timestamp at or before the cutoff apply; among
    them the greatest source position wins, whatever the timestamps' order.
    """
    parsed = E.parse_envelopes(
        change_log(spark, data_dir).where(F.col("timestamp") <= F.to_timestamp(F.lit(cutoff)))
    )
    changes = (
        E.select_changes(parsed, E.table_is([PROVINCE_TABLE]))
        .select(*bind_area(E.forwarded_fields()), F.col("offset").alias("_offset"), F.col("partition").alias("_partition"))
        .where(F.col("ID").isNotNull())
    )
    rows = stored_rows(read_table(spark, data_dir, "dim_province")).unionByName(changes)
    return latest_per_key(rows, ["ID"], ORDER, AREA_COLUMNS[1:]).select(*AREA_COLUMNS)


def province_dimension_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every area: the stored row, then each image of
    ``ods_t_province`` that the dimension job applies, with the source
    positions between which it was the current row.

    ``valid_from_*`` is the position of the image (-1 for the stored row),
    ``valid_to_*`` the position of the next version of the same ID, null for
    the current version.
    """
    images = image_changes(classify_images(province_images(spark, data_dir))).dropDuplicates(ORDER + ["ID"])
    versions = stored_rows(read_table(spark, data_dir, "dim_province")).unionByName(images)
    ordered = next_in_order(versions, ["ID"], ORDER, "_offset", "_next")
    return ordered.select(
        *AREA_COLUMNS,
        F.col("_offset").alias("valid_from_offset"),
        F.col("_partition").alias("valid_from_partition"),
        F.col("_next._offset").alias("valid_to_offset"),
        F.col("_next._partition").alias("valid_to_partition"),
        F.col("_next").isNull().alias("is_current"),
    )


def province_dimension_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Areas that ``ods_t_province`` inserts or changes, with the columns
    that differ from the stored dimension."""
    images = image_changes(classify_images(province_images(spark, data_dir)))
    return dimension_diff(read_table(spark, data_dir, "dim_province"), images)


def _changed_areas(before: DataFrame, after: DataFrame) -> int:
    """How many IDs of ``after`` are new or differ from ``before`` in any column."""
    row = F.struct(*AREA_COLUMNS)
    sides = after.select("ID", row.alias("after")).join(before.select("ID", row.alias("before")), "ID", "left")
    return sides.where(~F.col("after").eqNullSafe(F.col("before"))).count()


def prune_dimension_versions(spark: SparkSession, data_dir: str, keep: int = 3) -> DataFrame:
    """Load the area dimension one UTC day of images at a time, keeping the newest ``keep`` versions.

    Returns ``day, areas, changed`` of every kept version: the IDs it holds
    and how many of them are new or differ from the version just before.
    """
    out = new_output_dir(spark, "prune_dimension_versions")
    images = classify_images(province_images(spark, data_dir)).withColumn("day", F.to_date("timestamp"))
    bound = images.where("reason is null").select(*AREA_COLUMNS, F.col("offset").alias("_offset"), F.col("partition").alias("_partition"), "day")
    bound.write.partitionBy("day").parquet(f"{out}/images")
    loads = spark.read.schema(bound.schema).parquet(f"{out}/images")
    days = [r["day"] for r in loads.select("day").distinct().orderBy("day").collect()]
    table = area_table(spark, f"{out}/dimension")
    table.upsert(stored_rows(read_table(spark, data_dir, "dim_province")))
    kept = []
    for n, day in enumerate(days):
        before = table.read_version(table.version())
        table.upsert(loads.where(F.col("day") == day).drop("day"))
        if n >= len(days) - keep:
            after = table.read_version(table.version())
            kept.append((day, after.count(), after.count() if before is None else _changed_areas(before, after)))
        table.remove_old_versions(keep)
    return spark.createDataFrame(kept, "day date, areas bigint, changed bigint")


def current_rows_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current image of every source row of every ``ods_`` topic, kept
    as one keyed table per topic."""
    records = read_log(spark, table_path(data_dir, "ods_log"))
    obj = with_parsed_object(records, "value", "_obj")
    images = obj.select(
        "topic",
        E.row_id(F.col("_obj")).alias("row_id"),
        F.col("value").alias("image"),
        F.col("offset").alias("source_offset"),
        F.col("partition").alias("_partition"),
    ).where(F.col("row_id").isNotNull())
    out = new_output_dir(spark, "current_rows_all_tables")
    table = KeyedTable(
        spark, out, keys=["row_id"], order=["source_offset", "_partition"], values=["image"], partition_column="topic"
    )
    table.upsert(images)
    return table.read_or_empty(CURRENT_ROW_SCHEMA)


def load_typed_topics(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """The current rows of every ``ods_`` topic as a table with typed columns.

    Returns the type chosen for each field; the tables lie under
    ``<location>/topic=<topic>``. Only the list of fields comes to the driver,
    which names the columns.
    """
    out = location or new_output_dir(spark, "load_typed_topics")
    rows = current_rows_all_tables(spark, data_dir)
    types = write_table(field_types(rows), f"{out}/types")
    columns: dict[str, dict[str, str]] = {}
    for field in types.orderBy("topic", "field_name").collect():
        columns.setdefault(field["topic"], {})[field["field_name"]] = field["data_type"]
    for topic, kinds in columns.items():
        typed_rows(rows.where(F.col("topic") == topic), kinds).write.parquet(f"{out}/topic={topic}")
    return types


def area_hierarchy_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each area's chain of parent codes up to the top, and how it ends."""
    out = new_output_dir(spark, "area_hierarchy_paths")

    def save(rows: DataFrame, name: str) -> DataFrame:
        return write_table(rows, f"{out}/{name}")

    dim = read_table(spark, data_dir, "dim_province").select("ID", "CODE", "PCODE")
    return areas.hierarchy_paths(dim, save)


def orphan_area_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Areas whose parent code names no area."""
    return areas.orphan_parents(read_table(spark, data_dir, "dim_province"))


def lookup_areas_by_name(spark: SparkSession, data_dir: str, name: str | None = None) -> DataFrame:
    """Whole rows of the areas named exactly ``name``; by default, the first name in code-point order."""
    dim = read_table(spark, data_dir, "dim_province")
    if name is None:
        name = dim.agg(F.min("NAME")).first()[0]
    sql = "SELECT ID, NAME, CODE, PCODE, FIELD_KEY, DISTRICT_ID FROM dim_province WHERE NAME = :name"
    return query_table(spark, dim, "dim_province", sql, {"name": name})


def export_dimension_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every area row as a JSON object keyed by column name, as JSON lines."""
    rows = rows_to_json(read_table(spark, data_dir, "dim_province").select(*AREA_COLUMNS), key="ID")
    out = new_output_dir(spark, "dimension_json")
    written = write_table(rows, f"{out}/rows")
    write_json_lines(written, "json", f"{out}/json_lines")
    return written


__all__ = [
    "decode_province_images",
    "quarantine_bad_images",
    "load_province_dimension",
    "changes_to_province_dimension",
    "province_dimension_with_deletes",
    "province_dimension_as_of",
    "province_dimension_diff",
    "current_rows_all_tables",
    "area_hierarchy_paths",
    "orphan_area_parents",
    "lookup_areas_by_name",
    "export_dimension_json",
]
