"""Current rows of the routed topics, with fields taken from their images."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.functions.json import field, with_parsed_object
from changeflow.operators.envelopes import row_id
from changeflow.operators.latest import latest_per_key


def current_fields(records: DataFrame, fields: Mapping[str, Column]) -> DataFrame:
    """One row per topic and row id: ``topic, row_id``, the named fields and the source position.

    ``fields`` maps output names to expressions over ``image``, the parsed row
    image. Per row the record with the greatest offset, then partition, wins.
    Only the fields are shuffled, and a row changed often is combined before
    the shuffle. Records that are not one JSON object with an ``id`` are left out.
    """
    parsed = with_parsed_object(records, "value", "image")
    rows = parsed.select(
        "topic", row_id(F.col("image")).alias("row_id"), *[c.alias(n) for n, c in fields.items()], F.col("offset").alias("_offset"), F.col("partition").alias("_partition")
    ).where("row_id is not null")
    return latest_per_key(rows, ["topic", "row_id"], ["_offset", "_partition"], [*fields, "_offset", "_partition"])


def image_field(name: str) -> Column:
    """A field of the parsed image, by its exact name."""
    return field(F.col("image"), name)
