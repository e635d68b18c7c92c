"""Stream progress: offset ranges, saved positions, lag and regressions.

Positions follow the broker convention: a saved ``topic_offset`` is the next
offset to read, so a partition's saved position after a batch is the largest
offset read plus one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changeflow.operators.ordered import DEFAULT_CHUNK, chunk_of
from changeflow.sources.topics import POSITION


def offset_ranges(records: DataFrame) -> DataFrame:
    """Per topic partition: ``from_offset``, exclusive ``until_offset`` and the
    number of distinct offsets (offsets have gaps).

    Positions are made distinct first, keyed on the whole position, then
    counted with map-side combining, so a partition holding most of the
    records does not funnel them through one task.
    """
    distinct = records.select(*POSITION).distinct()
    return distinct.groupBy("topic", "partition").agg(
        F.min("offset").alias("from_offset"),
        (F.max("offset") + 1).alias("until_offset"),
        F.count("*").alias("records"),
    )


def batch_end_offsets(records: DataFrame) -> DataFrame:
    """Per topic partition of a batch, the next offset to read after it."""
    return records.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("until_offset"))


def latest_positions(ledger: DataFrame, topic: str | None = None, group_id: str | None = None) -> DataFrame:
    """Each group's saved position per topic partition.

    Per (group_id, topic, partition_id) the save with the latest ``saved_at``
    wins, ties to the greater offset. ``topic`` and ``group_id`` filter
    exactly and reach the scan.
    """
    rows = ledger
    if topic is not None:
        rows = rows.where(F.col("topic") == topic)
    if group_id is not None:
        rows = rows.where(F.col("group_id") == group_id)
    return rows.groupBy("group_id", "topic", "partition_id").agg(
        F.max_by("topic_offset", F.struct("saved_at", "topic_offset")).alias("topic_offset")
    )


def consumer_lag(positions: DataFrame, logs: DataFrame, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Saved position, log end and unread record count per group partition.

    ``positions`` has one row per (group_id, topic, partition_id); ``logs``
    holds records of every topic. ``pending`` counts distinct offsets at or
    above the position; ``end_offset`` is null for a partition without
    records.

    Offsets are counted per fixed-width chunk, and running totals over the
    chunks say how many records lie above each. A position looks up its own
    chunk's total and compares offsets one by one only inside that chunk.
    """
    distinct = logs.select(*POSITION).distinct().withColumn("_chunk", chunk_of(F.col("offset"), chunk))
    pos = positions.select(
        "group_id",
        "topic",
        F.col("partition_id").alias("partition"),
        F.col("topic_offset").alias("position"),
        chunk_of(F.col("topic_offset"), chunk).alias("_chunk"),
    )
    place = ["topic", "partition", "_chunk"]
    counted = distinct.groupBy(*place).agg(F.count("*").alias("_n"), F.max("offset").alias("_max"))
    # A position may lie in a chunk without records; that chunk needs a total too.
    asked = pos.select(*place, F.lit(0).cast("bigint").alias("_n"), F.lit(None).cast("bigint").alias("_max"))
    per_chunk = counted.unionByName(asked).groupBy(*place).agg(F.sum("_n").alias("_n"), F.max("_max").alias("_max"))
    log = Window.partitionBy("topic", "partition")
    later = log.orderBy("_chunk").rowsBetween(1, Window.unboundedFollowing)
    totals = per_chunk.select(
        *place, F.coalesce(F.sum("_n").over(later), F.lit(0)).alias("_above"), (F.max("_max").over(log) + 1).alias("end_offset")
    )
    keys = ["group_id", "topic", "partition"]
    within = pos.join(distinct, place).where(F.col("offset") >= F.col("position")).groupBy(*keys).agg(F.count("*").alias("_within"))
    return (
        pos.join(totals, place)
        .join(within, keys, "left")
        .select(
            "group_id",
            "topic",
            F.col("partition").alias("partition_id"),
            "position",
            "end_offset",
            (F.col("_above") + F.coalesce("_within", F.lit(0))).cast("bigint").alias("pending"),
        )
    )


def position_regressions(ledger: DataFrame) -> DataFrame:
    """Saves whose position is lower than the save just before it.

    Saves of one group partition are ordered by ``saved_at`` then offset;
    identical rows count once. One window partition per group partition
    holds that partition's save history, which grows with time rather than
    with the data volume.
    """
    saves = ledger.dropDuplicates()
    w = Window.partitionBy("group_id", "topic", "partition_id").orderBy("saved_at", "topic_offset")
    return (
        saves.withColumn("previous_offset", F.lag("topic_offset").over(w))
        .where(F.col("topic_offset") < F.col("previous_offset"))
        .select("group_id", "topic", "partition_id", "saved_at", "previous_offset", "topic_offset", "batch_id")
    )
