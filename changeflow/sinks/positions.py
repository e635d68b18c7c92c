"""Which positions of a topic a stream has stored, one bit each.

A row covers 32,768 consecutive offsets of a partition, gaps included, so a
record that arrives late or out of order is told from one that was stored
before. Every batch writes the bits of its own records into a folder of its
own, and asks the folders of the batches before it: a batch that runs again
sees what it saw the first time and replaces what it wrote.

Layout under ``root``::

    batch=<id>/*.parquet    positions stored by one batch
    until=<id>/*.parquet    those of all batches below <id>, merged now and then
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.sources import fs

RANGE = ["topic", "partition", "chunk"]
_SCHEMA = "topic string, partition int, chunk bigint, bits binary"


class StoredPositions:
    """The stored positions of one stream, under ``root``.

    Batches come in ascending order of their ids; only the last one may be
    repeated, with the same records. The folders of ``merge_every`` batches
    are merged into one, so a batch reads a bounded number of them.
    """

    def __init__(self, spark: SparkSession, root: str, merge_every: int = 50) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.merge_every = merge_every
        self._own: list[tuple[int, str]] = []

    def _before(self, batch_id: int) -> DataFrame | None:
        """Bits per range that batches before ``batch_id`` stored; a range may have several rows."""
        merged = batch_id - batch_id % self.merge_every
        wanted = {f"until={merged}", *(f"batch={b}" for b in range(merged, batch_id))}
        found = sorted(wanted.intersection(fs.child_names(self.spark, self.root)))
        return self.spark.read.schema(_SCHEMA).parquet(*(f"{self.root}/{name}" for name in found)) if found else None

    def mark(self, records: DataFrame, batch_id: int, out: str = "is_stored") -> DataFrame:
        """Add ``out``: whether an earlier batch stored a record of this ``topic, partition, offset``.

        ``records`` is read twice, so it should be persisted: once to find
        which offsets it spans, so that only their bits are read.
        """
        before = self._before(batch_id)
        if before is None:
            return records.withColumn(out, F.lit(False))
        placed = records.withColumn("chunk", F.bitmap_bucket_number("offset"))
        low, high = placed.agg(F.min("chunk"), F.max("chunk")).first()
        bits = before.where(F.col("chunk").between(low, high)).groupBy(*RANGE).agg(F.bitmap_or_agg("bits").alias("bits"))
        bit = F.bitmap_bit_position("offset")
        byte = F.conv(F.hex(F.substring("bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
        is_stored = F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))
        return placed.join(bits, RANGE, "left").withColumn(out, is_stored).select(*records.columns, out)

    def add(self, records: DataFrame, batch_id: int) -> None:
        """Remember the positions of the records that ``batch_id`` stored."""
        bits = F.bitmap_construct_agg(F.bitmap_bit_position("offset")).alias("bits")
        self._write(records.groupBy("topic", "partition", F.bitmap_bucket_number("offset").alias("chunk")).agg(bits), "batch", batch_id)
        if (batch_id + 1) % self.merge_every == 0:
            new = self.spark.read.schema(_SCHEMA).parquet(f"{self.root}/batch={batch_id}")
            before = self._before(batch_id)
            every = new if before is None else before.unionByName(new)
            merged = every.groupBy(*RANGE).agg(F.bitmap_or_agg("bits").alias("bits"))
            self._write(merged.sort(*reversed(RANGE)), "until", batch_id + 1)
            self._remove_merged(batch_id + 1 - self.merge_every)

    def _write(self, rows: DataFrame, kind: str, number: int) -> None:
        path = f"{self.root}/{kind}={number}"
        rows.select(*RANGE, "bits").write.mode("overwrite").parquet(path)
        self._own.append((number, path))

    def _remove_merged(self, below: int) -> None:
        """Delete this run's folders that neither the next batch nor a repeat of the last one reads."""
        for number, path in [own for own in self._own if own[0] < below]:
            fs.delete(self.spark, path)
            self._own.remove((number, path))
