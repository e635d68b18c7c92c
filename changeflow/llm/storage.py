"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from changeflow.session import new_output_dir


def store(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and return it as read from there.

    Later steps then start from files that outlive any executor.
    """
    path = new_output_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
