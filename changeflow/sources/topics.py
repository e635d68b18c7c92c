"""Topic logs: the records of a topic as a broker returns them.

A log is stored as Parquet in the broker record schema (``LOG_SCHEMA``) and
read either as a batch DataFrame (backfills) or as a stream (the running
jobs). A Kafka topic can be read with the same shape through
``spark.readStream.format("kafka")``, casting key and value to string; the
operators only need the six columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.schemas import LOG_SCHEMA

POSITION = ["topic", "partition", "offset"]


def read_log(spark: SparkSession, path: str, partitions: int | None = None) -> DataFrame:
    """Batch read of a topic log in the broker record schema.

    A log written as a few large row groups is scanned by as few tasks;
    ``partitions`` deals its records out to that many. The default is the
    session's ``spark.changeflow.logPartitions``, if set: a log of many files
    needs no dealing out.
    """
    records = spark.read.schema(LOG_SCHEMA).parquet(path)
    partitions = partitions or int(spark.conf.get("spark.changeflow.logPartitions", "0"))
    return records.repartition(partitions) if partitions else records


def single_file_glob(path: str) -> str:
    """A glob matching exactly the file ``path``.

    File stream sources watch a folder or a glob pattern; a single file is
    given to them as a pattern that matches it alone.
    """
    head, last = path.rstrip("/")[:-1], path.rstrip("/")[-1]
    return f"{head}[{last}]"


def read_log_stream(
    spark: SparkSession,
    path: str,
    topic: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream of a topic log (folder or glob), optionally one topic of it."""
    reader = spark.readStream.schema(LOG_SCHEMA)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    records = reader.parquet(path)
    return records if topic is None else records.where(F.col("topic") == topic)


def read_kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str, starting_offsets: str = "latest") -> DataFrame:
    """Stream of a Kafka topic in the broker record schema.

    ``starting_offsets`` is ``latest``, ``earliest`` or Kafka's JSON form of
    per-partition offsets (see ``positions_to_kafka_offsets``). Needs the Kafka
    connector on the classpath.
    """
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .load()
        .select(
            F.col("key").cast("string").alias("key"),
            F.col("value").cast("string").alias("value"),
            "topic",
            "partition",
            "offset",
            "timestamp",
        )
    )


def positions_to_kafka_offsets(topic: str, positions: DataFrame, partitions: int | None = None) -> str:
    """Kafka's ``startingOffsets`` JSON for stored positions of one topic.

    ``positions`` (partition_id, topic_offset) has one row per partition of
    the topic, a size fixed by the topic's layout, so it is collected. Kafka
    wants every partition named: given the topic's partition count, those
    without a position start at their earliest offset (-2).
    """
    import json

    offsets = {str(r["partition_id"]): int(r["topic_offset"]) for r in positions.collect()}
    for p in range(partitions or 0):
        offsets.setdefault(str(p), -2)
    return json.dumps({topic: dict(sorted(offsets.items(), key=lambda kv: int(kv[0])))})


def dedupe_positions(records: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per position. Rows repeating a position are copies of one record.

    Apply it to the narrowest projection that still has the position columns:
    the shuffle carries only the columns that are kept.
    """
    return records.dropDuplicates(keys or POSITION)


def from_positions(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Records at or after a stored position of their partition.

    ``positions`` has ``partition_id`` and ``topic_offset`` (the next offset to
    read) for one topic and consumer group, so it holds at most one row per
    partition of the topic and is broadcast. Partitions without a stored
    position are read from their first record.
    """
    start = F.broadcast(
        positions.select(F.col("partition_id").alias("_p"), F.col("topic_offset").alias("_from"))
    )
    joined = records.join(start, records["partition"] == start["_p"], "left")
    return joined.where(F.col("_from").isNull() | (F.col("offset") >= F.col("_from"))).drop("_p", "_from")
