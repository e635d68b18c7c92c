"""Exports of a topic landed in one table that holds each record once.

Exports may overlap, bring records out of order and be loaded again. Layout
under ``root``::

    records/topic=<topic>/_batch=<load>/*.parquet   the records, as they came
    positions/                                      which offsets are stored
    loads/_batch=<load>/*.parquet                   what each load received and stored
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.schemas import LOG_SCHEMA
from changeflow.sinks.files import read_written
from changeflow.sinks.positions import StoredPositions
from changeflow.sinks.topics import batch_tag, write_batch_partition
from changeflow.sources.topics import dedupe_positions

_RUN = "load"
_BATCH = T.StructField("_batch", T.StringType())
_LOADS = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        *[T.StructField(name, T.LongType()) for name in ("received", "repeated", "stored", "filled", "highest")],
        _BATCH,
    ]
)


class LandingTable:
    """One table for many overlapping exports; one load at a time."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.positions = StoredPositions(spark, f"{self.root}/positions")

    def load(self, export: DataFrame, number: int) -> None:
        """Store the records of ``export`` that no load before ``number`` stored.

        Loads are numbered upwards from 0. One that stopped runs again under
        its number and replaces what it wrote; an export loaded again under a
        new number stores nothing.
        """
        records = dedupe_positions(export.select(*LOG_SCHEMA.fieldNames())).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            marked = self.positions.mark(records, number)
            new = marked.where("not is_stored").drop("is_stored")
            write_batch_partition(new, f"{self.root}/records", _RUN, number, ["topic"])
            write_batch_partition(self._counts(marked, number), f"{self.root}/loads", _RUN, number)
            self.positions.add(new, number)
        finally:
            records.unpersist()

    def _counts(self, marked: DataFrame, number: int) -> DataFrame:
        """What the load brings per topic partition; ``filled`` are new records below the highest offset stored before."""
        before = self.loads().where(F.col("_batch") < batch_tag(_RUN, number)).groupBy("topic", "partition").agg(F.max("highest").alias("_before"))
        new = ~F.col("is_stored")
        return (
            marked.select("topic", "partition", "offset", "is_stored")
            .join(F.broadcast(before), ["topic", "partition"], "left")  # one row per topic partition
            .groupBy("topic", "partition")
            .agg(
                F.count("*").alias("received"),
                F.count_if("is_stored").alias("repeated"),
                F.count_if(new).alias("stored"),
                F.count_if(new & (F.col("offset") < F.col("_before"))).alias("filled"),
                F.max("offset").alias("highest"),
            )
        )

    def loads(self) -> DataFrame:
        """What each load received, repeated, stored and filled, per topic partition."""
        return read_written(self.spark, f"{self.root}/loads", _LOADS)

    def read(self) -> DataFrame:
        """Every stored record, once."""
        return read_written(self.spark, f"{self.root}/records", T.StructType([*LOG_SCHEMA.fields, _BATCH])).select(*LOG_SCHEMA.fieldNames())
