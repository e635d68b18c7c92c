"""Plain table writes that hand back a DataFrame over what was written."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from changeflow.sources import fs


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a new location and read it back.

    The read-back DataFrame has no lineage to the inputs, so later steps start
    from the written files.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_json_lines(df: DataFrame, column: str, path: str) -> None:
    """Write one JSON text per line from a string column."""
    df.select(column).write.mode("errorifexists").text(path)


def read_written(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Rows written under ``path`` in ``schema`` (partition columns included);
    no rows when nothing was written, so no schema has to be inferred."""
    if not fs.exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
