"""The splitter: route a change topic into per-table topics.

Each micro-batch is parsed once. Accepted, non-empty changes that pass the
selection are forwarded to ``ods_<table>`` as bare row images; rejected
records go to a quarantine with their raw text. Positions that an earlier
batch stored are skipped, so the topics as written hold each record once.
Each partition's next offset is saved to the ledger last; a batch that was cut
short anywhere before runs again and replaces what it wrote.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from changeflow.operators import envelopes as E
from changeflow.operators.progress import batch_end_offsets
from changeflow.sinks.files import read_written
from changeflow.sinks.ledger import ledger_rows, write_ledger_batch
from changeflow.sinks.positions import StoredPositions
from changeflow.sinks.topics import write_batch_partition
from changeflow.streaming import run_tag, start_options

ROUTED_COLUMNS = ["topic", "source_partition", "source_offset", "value"]

# Forwarded records as stored: partitioned by topic, then by micro-batch.
FORWARDED_SCHEMA = T.StructType(
    [
        T.StructField("source_partition", T.IntegerType()),
        T.StructField("source_offset", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("topic", T.StringType()),
        T.StructField("_batch", T.StringType()),
    ]
)


QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("raw_value", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("_batch", T.StringType()),
    ]
)


def forwarded_as_log(forwarded: DataFrame) -> DataFrame:
    """Forwarded records in the broker record schema (no key)."""
    return forwarded.select(
        F.lit(None).cast("string").alias("key"),
        "value",
        "topic",
        F.col("source_partition").alias("partition"),
        F.col("source_offset").alias("offset"),
        "timestamp",
    )


def classify_batch(records: DataFrame, selected: Column, prefix: str = E.ODS_PREFIX) -> DataFrame:
    """One row per record with plain columns: position, ``kind`` (``routed``,
    ``rejected`` or ``dropped``), the routed topic and image, and the raw text
    and reason of a rejected record."""
    parsed = E.parse_envelopes(records)
    routed = ~E.is_rejected() & E.has_fields() & selected
    kind = F.when(E.is_rejected(), F.lit("rejected")).when(routed, F.lit("routed")).otherwise(F.lit("dropped"))
    return parsed.select(
        F.col("topic").alias("source_topic"),
        "partition",
        "offset",
        kind.alias("kind"),
        F.when(routed, F.concat(F.lit(prefix), F.col("table_name"))).alias("out_topic"),
        F.when(routed, E.forwarded_value()).alias("out_value"),
        F.when(E.is_rejected(), F.col("value")).alias("raw_value"),
        F.col("status").alias("reason"),
        "timestamp",
    )


def one_per_position(classified: DataFrame) -> DataFrame:
    """Classified records without the copies of a record (same position)."""
    return classified.dropDuplicates(["source_topic", "partition", "offset"])


def routed_rows(classified: DataFrame) -> DataFrame:
    """Forwarded records of classified records that are one per position."""
    return classified.where(F.col("kind") == "routed").select(
        F.col("out_topic").alias("topic"),
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
        F.col("out_value").alias("value"),
        "timestamp",
    )


def rejected_rows(classified: DataFrame) -> DataFrame:
    """Quarantined records of classified records that are one per position."""
    return classified.where(F.col("kind") == "rejected").select("partition", "offset", "raw_value", "reason")


class Splitter:
    """A splitter writing to ``output`` (topics), ``quarantine`` and ``ledger``."""

    def __init__(
        self,
        output: str,
        quarantine: str,
        ledger: str,
        checkpoint: str,
        group_id: str,
        selected: Column,
        prefix: str = E.ODS_PREFIX,
    ) -> None:
        self.output = output
        self.quarantine = quarantine
        self.ledger = ledger
        self.checkpoint = checkpoint
        self.group_id = group_id
        self.selected = selected
        self.prefix = prefix
        self.run = run_tag(checkpoint)
        self._positions: StoredPositions | None = None

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        if self._positions is None:
            self._positions = StoredPositions(batch.sparkSession, f"{self.checkpoint.rstrip('/')}_positions")
        # One shuffle drops copies; all outputs then read the persisted rows without another.
        classified = one_per_position(classify_batch(batch, self.selected, self.prefix)).withColumnRenamed("source_topic", "topic")
        classified = classified.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            new = self._positions.mark(classified.where(F.col("kind") != "dropped"), batch_id).where(~F.col("is_stored"))
            write_batch_partition(routed_rows(new), self.output, self.run, batch_id, ["topic"])
            write_batch_partition(rejected_rows(new), self.quarantine, self.run, batch_id)
            self._positions.add(new, batch_id)
            self.save_positions(classified, batch_id)
        finally:
            classified.unpersist()

    def save_positions(self, records: DataFrame, batch_id: int) -> None:
        """Save the next offset of every partition that the batch read."""
        write_ledger_batch(ledger_rows(batch_end_offsets(records), self.group_id, batch_id), self.ledger, self.run, batch_id)

    def start(self, source: DataFrame, trigger: str | None = None) -> StreamingQuery:
        """Start the stream; ``trigger`` None processes what is there and stops."""
        return (
            source.writeStream.foreachBatch(self.process_batch)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**start_options(trigger))
            .start()
        )

    def read_output(self, spark: SparkSession) -> DataFrame:
        """Everything forwarded so far, each source position once."""
        return read_written(spark, self.output, FORWARDED_SCHEMA).select(*ROUTED_COLUMNS)

    def read_output_stream(self, spark: SparkSession, topic: str) -> DataFrame:
        """The forwarded records of ``topic`` as a stream of topic records.

        Forwarding keeps each record's source partition and offset, so they
        serve as its position in the file-backed topic (with gaps), and a
        key's changes keep their order.
        """
        forwarded = (
            spark.readStream.schema(FORWARDED_SCHEMA)
            .parquet(self.output)
            .where(F.col("topic") == topic)
        )
        return forwarded_as_log(forwarded)

    def read_quarantine(self, spark: SparkSession) -> DataFrame:
        return read_written(spark, self.quarantine, QUARANTINE_SCHEMA).select("partition", "offset", "raw_value", "reason")
