"""Topic sinks backed by files: one folder per topic.

``write_topics`` lands a whole batch DataFrame at once. Streaming jobs call
``write_batch_partition``, which writes each micro-batch into its own
``_batch`` partition with dynamic overwrite: a retried batch replaces exactly
what its failed attempt wrote, so output is written once per record even
though ``foreachBatch`` may run a batch twice. A Kafka topic takes the same
rows through ``df.write.format("kafka")`` with ``topic``, ``key`` and ``value``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.operators.ordered import number_rows


def write_topics(df: DataFrame, path: str) -> None:
    """Write records partitioned by ``topic`` to a new location."""
    df.write.mode("errorifexists").partitionBy("topic").parquet(path)


def write_kafka(df: DataFrame, bootstrap_servers: str) -> None:
    """Send records (``topic``, ``value`` and optionally ``key``) to Kafka.

    Each row names its own topic. Sends are awaited by the connector, so a
    failed send fails the batch; delivery is at least once, which the
    position-ordered upserts downstream make harmless. Needs the Kafka
    connector on the classpath.
    """
    cols = ["topic", "key", "value"] if "key" in df.columns else ["topic", "value"]
    df.select(*cols).write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).save()


def batch_tag(run: str, batch_id: int) -> str:
    """Partition value naming one micro-batch of one stream."""
    return f"{run}-{batch_id:012d}"


def write_batch_partition(
    df: DataFrame, path: str, run: str, batch_id: int, partition_by: Sequence[str] = ()
) -> None:
    """Write one micro-batch so that a retry replaces its earlier attempt."""
    (
        df.withColumn("_batch", F.lit(batch_tag(run, batch_id)))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by, "_batch")
        .parquet(path)
    )


def keyed_messages(routed: DataFrame, partitions: int = 4) -> DataFrame:
    """Keyed messages for ``ods_`` topics with per-partition offsets.

    ``routed`` has topic, source position, ``key`` and ``value``. Equal keys
    of a topic share a partition; messages without a key are spread by their
    source position. Offsets run 0, 1, 2 ... per topic partition in source
    order (source offset, then source partition), so a retried write numbers
    the same way.
    """
    part = F.when(
        F.col("key").isNotNull(), F.pmod(F.xxhash64("key"), F.lit(partitions))
    ).otherwise(F.pmod(F.xxhash64("source_partition", "source_offset"), F.lit(partitions)))
    placed = routed.withColumn("partition", part.cast("int"))
    numbered = number_rows(
        placed, ["topic", "partition"], ["source_offset", "source_partition"], "source_offset", "offset"
    )
    return numbered.select("topic", "partition", "offset", "key", "value")
