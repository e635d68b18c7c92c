"""Ready-made jobs over a folder of input tables.

Each job takes a ``SparkSession`` and the folder holding the input tables
(``<name>.parquet``), runs the operators end to end, writes what the job
writes under the session's shared folder (``spark.checkpoint.dir``) and
returns the result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from changeflow.sources.tables import read_table, table_path
from changeflow.sources.topics import read_log, single_file_glob

CHANGE_TOPIC = "shop_binlog"
#: Files a stream reads per micro-batch, so that a backlog is worked off in bounded steps.
MAX_FILES_PER_BATCH = 64
PROVINCE_TABLE = "t_province"
PROVINCE_TOPIC = "ods_t_province"


def change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of the change topic."""
    return read_log(spark, table_path(data_dir, "change_log")).where(f"topic = '{CHANGE_TOPIC}'")


def stream_source_path(data_dir: str, name: str) -> str:
    """Path a file stream source watches for table ``name``."""
    return single_file_glob(table_path(data_dir, name))


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Rows written under ``path``, or none when nothing was written there."""
    from changeflow.sinks.files import read_written

    return read_written(spark, path, schema).select(*schema.fieldNames())


__all__ = ["change_log", "read_table", "read_or_empty", "stream_source_path", "CHANGE_TOPIC"]
