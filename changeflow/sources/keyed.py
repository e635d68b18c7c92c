"""SQL over a keyed table's current rows, with bound parameters."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def query_table(spark: SparkSession, table: DataFrame, view: str, sql: str, args: Mapping[str, Any] | None = None) -> DataFrame:
    """Run ``sql`` with ``table`` visible as view ``view``.

    Values go in as named parameters (``:name``), never spliced into the
    text. A result with two columns of the same name is refused.
    """
    table.createOrReplaceTempView(view)
    result = spark.sql(sql, args=dict(args or {}))
    if len(set(result.columns)) != len(result.columns):
        raise ValueError(f"duplicate column names in query result: {result.columns}")
    return result
