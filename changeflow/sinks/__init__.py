"""Sinks: topic files, keyed tables, the offset ledger and JSON exports."""

from changeflow.sinks.files import write_json_lines, write_table
from changeflow.sinks.keyed_table import KeyedTable
from changeflow.sinks.ledger import read_ledger, write_ledger_batch
from changeflow.sinks.topics import write_batch_partition, write_topics

__all__ = [
    "KeyedTable",
    "read_ledger",
    "write_ledger_batch",
    "write_batch_partition",
    "write_topics",
    "write_table",
    "write_json_lines",
]
