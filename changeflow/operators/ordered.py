"""Ordered scans over a topic partition without funnelling it through one task.

A window partitioned by (topic, partition) would sort a whole partition in a
single task, and one partition may hold a large share of a topic. Here the
offsets are cut into fixed-width chunks: each chunk is scanned on its own,
and a small table of per-chunk summaries carries what came before (a running
maximum, a running count) into the next chunks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK = 1 << 20


def chunk_of(offset: Column, chunk: int = DEFAULT_CHUNK) -> Column:
    """The chunk an offset falls in."""
    return F.floor(offset / F.lit(chunk)).cast("bigint")


def running_max_before(
    df: DataFrame, groups: Sequence[str], order: str, value: str, out: str, chunk: int = DEFAULT_CHUNK
) -> DataFrame:
    """Add ``out``: the greatest ``value`` among rows of the same group with a
    lower ``order`` (null for the first row). ``order`` is unique per group."""
    with_chunk = df.withColumn("_chunk", chunk_of(F.col(order), chunk))
    keys = [*groups, "_chunk"]
    local = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    scanned = with_chunk.withColumn("_local", F.max(value).over(local))
    summary = with_chunk.groupBy(*keys).agg(F.max(value).alias("_chunk_max"))
    earlier = Window.partitionBy(*groups).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.withColumn("_carried", F.max("_chunk_max").over(earlier)).drop("_chunk_max")
    return (
        scanned.join(carried, keys)
        .withColumn(out, F.greatest("_local", "_carried"))
        .drop("_chunk", "_local", "_carried")
    )


def running_max_until(
    df: DataFrame, groups: Sequence[str], order: str, value: str, out: str, chunk: int = DEFAULT_CHUNK
) -> DataFrame:
    """Add ``out``: the greatest ``value`` among rows of the same group with
    the same or a lower ``order``. ``groups`` and ``order`` are never null."""
    with_chunk = df.withColumn("_chunk", chunk_of(F.col(order), chunk))
    keys = [*groups, "_chunk"]
    local = Window.partitionBy(*keys).orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    scanned = with_chunk.withColumn("_local", F.max(value).over(local))
    summary = with_chunk.groupBy(*keys).agg(F.max(value).alias("_chunk_max"))
    earlier = Window.partitionBy(*groups).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.withColumn("_carried", F.max("_chunk_max").over(earlier)).drop("_chunk_max")
    return scanned.join(carried, keys).withColumn(out, F.greatest("_local", "_carried")).drop("_chunk", "_local", "_carried")


def number_rows(
    df: DataFrame, groups: Sequence[str], order: Sequence[str], chunk_column: str, out: str, chunk: int = DEFAULT_CHUNK
) -> DataFrame:
    """Add ``out``: 0, 1, 2, ... within each group in ``order``, without gaps.

    ``chunk_column`` is a non-decreasing function of ``order`` (its first
    column) used to cut the group into chunks. The numbers depend only on the
    data, so a retried write gives the same ones.
    """
    with_chunk = df.withColumn("_chunk", chunk_of(F.col(chunk_column), chunk))
    keys = [*groups, "_chunk"]
    local = Window.partitionBy(*keys).orderBy(*order)
    scanned = with_chunk.withColumn("_local", F.row_number().over(local) - 1)
    summary = with_chunk.groupBy(*keys).agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy(*groups).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    bases = summary.withColumn("_base", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    return (
        scanned.join(bases, keys)
        .withColumn(out, (F.col("_base") + F.col("_local")).cast("bigint"))
        .drop("_chunk", "_local", "_base")
    )


def next_in_order(
    df: DataFrame, groups: Sequence[str], order: Sequence[str], chunk_column: str, out: str, chunk: int = DEFAULT_CHUNK
) -> DataFrame:
    """Add ``out``: the ``order`` values (a struct) of the next row of the same
    group, null for the last row. ``order`` is unique per group and its first
    column is ``chunk_column`` (or rises with it).

    Within a chunk the next row comes from ``lead``; the last row of a chunk
    takes the first row of the group's next chunk from a small per-chunk
    table, so a hot group is scanned chunk by chunk, never in one task.
    """
    key = F.struct(*[F.col(o) for o in order])
    with_chunk = df.withColumn("_chunk", chunk_of(F.col(chunk_column), chunk)).withColumn("_key", key)
    keys = [*groups, "_chunk"]
    local = Window.partitionBy(*keys).orderBy(*order)
    scanned = with_chunk.withColumn("_local_next", F.lead("_key").over(local))
    firsts = with_chunk.groupBy(*keys).agg(F.min("_key").alias("_first"))
    following = Window.partitionBy(*groups).orderBy("_chunk")
    carried = firsts.withColumn("_following", F.lead("_first").over(following)).drop("_first")
    return (
        scanned.join(carried, keys)
        .withColumn(out, F.coalesce("_local_next", "_following"))
        .drop("_chunk", "_key", "_local_next", "_following")
    )
