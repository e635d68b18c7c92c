"""Parallel reads of SQL databases over JDBC.

A query or table is read in ``num_partitions`` ranges of a numeric column,
one connection per range, so a large table is never pulled through a single
connection or the driver. Filters and projections on the result are pushed
into the database's SQL by Spark's JDBC source.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _as_relation(query_or_table: str) -> str:
    text = query_or_table.strip()
    return f"({text}) q" if text.lower().startswith("select") else text


def column_bounds(spark: SparkSession, url: str, relation: str, column: str, properties: Mapping[str, str]) -> tuple:
    """Smallest and largest value of ``column``, computed by the database."""
    row = (
        spark.read.jdbc(url, f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {relation}) b", properties=dict(properties))
        .select(F.col("lo").cast("long"), F.col("hi").cast("long"))
        .first()
    )
    return row[0], row[1]


def read_jdbc(
    spark: SparkSession,
    url: str,
    query_or_table: str,
    partition_column: str,
    num_partitions: int,
    properties: Mapping[str, str] | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Rows of a SQL query or table, read in parallel ranges of a numeric column.

    Bounds only split the work: rows outside them still land in the first or
    last range, so every row is read once however the read is split. Without
    bounds they are asked of the database first. A result with two columns of
    the same name is refused.
    """
    props = {"fetchsize": str(fetch_size), **(properties or {})}
    relation = _as_relation(query_or_table)
    if lower_bound is None or upper_bound is None:
        lower_bound, upper_bound = column_bounds(spark, url, relation, partition_column, props)
    if lower_bound is None:
        df = spark.read.jdbc(url, relation, properties=props)
    else:
        df = spark.read.jdbc(
            url,
            relation,
            column=partition_column,
            lowerBound=lower_bound,
            upperBound=upper_bound + 1,
            numPartitions=max(1, num_partitions),
            properties=props,
        )
    names = [n.lower() for n in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"duplicate column names in query result: {df.columns}")
    return df
