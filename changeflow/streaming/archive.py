"""Archive a topic log: land raw records partitioned by topic, each once.

Nothing is parsed or trimmed. Records repeating a position are copies; the
archive as written holds one of them, whichever batches they came in.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from changeflow.schemas import LOG_SCHEMA
from changeflow.sinks.files import read_written
from changeflow.sinks.positions import StoredPositions
from changeflow.sinks.topics import write_batch_partition
from changeflow.sources.topics import POSITION, dedupe_positions
from changeflow.streaming import run_tag, start_options

ARCHIVE_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp"]
ARCHIVE_SCHEMA = T.StructType([*LOG_SCHEMA.fields, T.StructField("_batch", T.StringType())])


class Archiver:
    def __init__(self, output: str, checkpoint: str) -> None:
        self.output = output
        self.checkpoint = checkpoint
        self.run = run_tag(checkpoint)
        self._positions: StoredPositions | None = None

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        if self._positions is None:
            self._positions = StoredPositions(batch.sparkSession, f"{self.checkpoint.rstrip('/')}_positions")
        records = dedupe_positions(batch.select(*ARCHIVE_COLUMNS), POSITION).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            new = self._positions.mark(records, batch_id).where(~F.col("is_stored")).drop("is_stored")
            write_batch_partition(new, self.output, self.run, batch_id, ["topic"])
            self._positions.add(new, batch_id)
        finally:
            records.unpersist()

    def read_output(self, spark: SparkSession) -> DataFrame:
        """Every archived record."""
        return read_written(spark, self.output, ARCHIVE_SCHEMA).select(*ARCHIVE_COLUMNS)

    def start(self, source: DataFrame, trigger: str | None = None) -> StreamingQuery:
        return (
            source.writeStream.foreachBatch(self.process_batch)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**start_options(trigger))
            .start()
        )
