"""Source transactions put back together from the changes of a topic.

A source transaction is spread over tables and partitions, and its changes
may be delivered more than once. It is complete when one of its changes
carries the commit mark, the JSON value ``true`` in the field ``commit``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.functions.json import field
from changeflow.operators.audit import message_digest


def commits() -> Column:
    """Whether a parsed change carries the commit mark; a text ``"true"`` does not count."""
    mark = field(F.col("_env"), "commit")
    return F.coalesce((F.schema_of_variant(mark) == "BOOLEAN") & F.try_variant_get(mark, "$", "boolean"), F.lit(False))


def transaction_changes(parsed: DataFrame, columns: list[Column]) -> DataFrame:
    """The changes that name a transaction, with ``columns``, their ``digest`` and commit mark."""
    return parsed.where("xid is not null").select("partition", "offset", "timestamp", *columns, message_digest().alias("digest"), commits().alias("commits"))


def first_deliveries(changes: DataFrame) -> DataFrame:
    """One narrow row per message of a partition, at its lowest offset; later deliveries are repeats.

    Equal digests mean equal messages, so any of their rows gives the other columns.
    """
    return changes.groupBy("partition", "digest").agg(
        F.min("offset").alias("offset"), F.first("xid").alias("xid"), F.first("table_name").alias("table_name"), F.first("commits").alias("commits")
    )


def transactions(deliveries: DataFrame) -> DataFrame:
    """Per transaction: its number of changes, its source tables in code point order, and whether it is complete.

    All three combine before the shuffle, so a very large transaction costs
    one partial row per task.
    """
    return deliveries.groupBy("xid").agg(
        F.count("*").alias("changes"), F.sort_array(F.collect_set("table_name")).alias("source_tables"), F.bool_or("commits").alias("complete")
    )
