"""Sources: topic logs (batch and stream), stored tables and JDBC."""

from changeflow.sources.tables import read_table, table_path
from changeflow.sources.topics import (
    dedupe_positions,
    from_positions,
    read_log,
    read_log_stream,
    single_file_glob,
)

__all__ = [
    "read_table",
    "table_path",
    "read_log",
    "read_log_stream",
    "dedupe_positions",
    "from_positions",
    "single_file_glob",
]
