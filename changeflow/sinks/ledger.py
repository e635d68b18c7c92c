"""The offset ledger: consumer positions saved after each batch's output.

One row per consumer group, topic and partition for each batch that read
rows there; ``topic_offset`` is the next offset to read. Rows of a batch are
written into that batch's own partition, so a retried batch rewrites them
instead of adding a second copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.schemas import LEDGER_SCHEMA
from changeflow.sinks.files import read_written
from changeflow.sinks.topics import write_batch_partition

LEDGER_COLUMNS = [f.name for f in LEDGER_SCHEMA.fields]


def ledger_rows(ranges: DataFrame, group_id: str, batch_id: int | None) -> DataFrame:
    """Ledger rows from offset ranges (``topic, partition, until_offset``)."""
    return ranges.select(
        F.lit(group_id).alias("group_id"),
        F.col("topic"),
        F.col("partition").cast("int").alias("partition_id"),
        F.col("until_offset").alias("topic_offset"),
        F.lit(batch_id).cast("bigint").alias("batch_id"),
        F.current_timestamp().alias("saved_at"),
    )


def write_ledger_batch(rows: DataFrame, path: str, run: str, batch_id: int) -> None:
    """Save one batch's ledger rows, replacing any earlier attempt of it."""
    write_batch_partition(rows.select(*LEDGER_COLUMNS), path, run, batch_id)


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The ledger in its six columns, whether written here or stored elsewhere."""
    return read_written(spark, path, LEDGER_SCHEMA).select(*LEDGER_COLUMNS)
