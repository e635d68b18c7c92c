"""The dimension loader: keep a keyed dimension current from its topic.

Each micro-batch binds its images, quarantines those it cannot apply,
upserts the rest into the keyed table by source position, removes table
versions that are no longer kept and then saves the consumer positions to the
ledger.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changeflow.operators.dimension import classify_images, image_changes
from changeflow.operators.progress import batch_end_offsets
from changeflow.sinks.keyed_table import KeyedTable
from changeflow.sinks.ledger import ledger_rows, write_ledger_batch
from changeflow.sinks.topics import write_batch_partition
from changeflow.streaming import run_tag, start_options


class DimensionLoader:
    """Upserts bound images into ``table``; quarantine and ledger beside it.

    The newest ``keep_versions`` of the table stay, so a reader has as many
    batches to finish.
    """

    def __init__(self, table: KeyedTable, quarantine: str, ledger: str, checkpoint: str, group_id: str, keep_versions: int = 20) -> None:
        self.keep_versions = keep_versions
        self.table = table
        self.quarantine = quarantine
        self.ledger = ledger
        self.checkpoint = checkpoint
        self.group_id = group_id
        self.run = run_tag(checkpoint)

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        images = classify_images(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            rejected = (
                images.where(F.col("reason").isNotNull())
                .select("partition", "offset", F.col("value").alias("raw_value"), "reason")
                .dropDuplicates(["partition", "offset"])
            )
            write_batch_partition(rejected, self.quarantine, self.run, batch_id)
            self.table.upsert(image_changes(images))
            self.table.remove_old_versions(self.keep_versions)
            ends = batch_end_offsets(images)
            write_ledger_batch(ledger_rows(ends, self.group_id, batch_id), self.ledger, self.run, batch_id)
        finally:
            images.unpersist()

    def start(self, source: DataFrame, trigger: str | None = None) -> StreamingQuery:
        return (
            source.writeStream.foreachBatch(self.process_batch)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**start_options(trigger))
            .start()
        )
