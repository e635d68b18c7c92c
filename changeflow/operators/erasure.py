"""Erasing deleted users from a change topic, with everything that belongs to them.

A source row is a table and a row id. What belongs to a user names them in
``user_id``; order lines and payments name an order in ``order_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.functions.json import field, scalar_text
from changeflow.operators.audit import with_row_id

USER_TABLE = "user_warn"
ORDER_TABLE = "order_warn"
TABLES_OF_USERS = [ORDER_TABLE, "cart_info", "comment_info"]
TABLES_OF_ORDERS = ["order_detail", "payment_info"]
SOURCE_ROW = ["source_table", "row_id"]


def ownership(parsed: DataFrame) -> DataFrame:
    """Position, source row, change type and the user and order it names, of every change to these tables."""
    tables = [USER_TABLE, *TABLES_OF_USERS, *TABLES_OF_ORDERS]
    return with_row_id(parsed.where(F.col("table_name").isin(tables))).select(
        "partition", "offset", F.col("table_name").alias("source_table"), "row_id", "op_type",
        scalar_text(field(F.col("_data"), "user_id")).alias("user_id"), scalar_text(field(F.col("_data"), "order_id")).alias("order_id"),
    ).dropDuplicates(["partition", "offset"])


def rows_to_erase(changes: DataFrame) -> DataFrame:
    """The source rows of deleted users and of all that ever belonged to them or to their orders.

    A user is deleted if the last change to them, by offset and then
    partition, is of type ``delete``. ``changes`` comes from ``ownership``
    and is read several times, so it should be stored.
    """
    last = F.max_by("op_type", F.struct("offset", "partition"))
    users = changes.where(F.col("source_table") == USER_TABLE).groupBy("row_id").agg(last.alias("last")).where(F.col("last") == "delete").select("row_id")

    def naming(tables: list[str], name: str, owners: DataFrame) -> DataFrame:
        found = changes.where(F.col("source_table").isin(tables)).select(*SOURCE_ROW, name).distinct()
        return found.join(owners.select(F.col("row_id").alias(name)), name, "left_semi").select(*SOURCE_ROW).distinct()

    of_users = naming(TABLES_OF_USERS, "user_id", users)
    of_orders = naming(TABLES_OF_ORDERS, "order_id", of_users.where(F.col("source_table") == ORDER_TABLE))
    return users.select(F.lit(USER_TABLE).alias("source_table"), "row_id").unionByName(of_users).unionByName(of_orders)
