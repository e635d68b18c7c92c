"""Orders as facts: first orders of users, area names as ordered, and totals rolled up the area hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.operators.ordered import running_max_until

CUSTOMER = "1"
#: Width of the time slices in which an area's orders and changes are matched, in microseconds.
SLICE = 600_000_000


def first_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """``order_id`` of the earliest order of every user who is not among ``customers`` yet.

    The earliest has the lowest ``create_time`` as text, nulls last, then the
    lowest ``order_id``. A user with very many orders is combined before the
    shuffle.
    """
    rank = F.struct(F.col("create_time").isNull().alias("undated"), "create_time", "order_id")
    earliest = orders.where("user_id is not null").groupBy("user_id").agg(F.min(rank).alias("first"))
    return earliest.join(customers.select("user_id"), "user_id", "left_anti").select("first.order_id")


def totals_by_area(orders: DataFrame, areas: DataFrame, paths: DataFrame) -> DataFrame:
    """Order count and amount of every area, those of all areas below it included.

    ``orders`` has ``province_id, total_amount``, ``areas`` ``ID, NAME, CODE``
    and ``paths`` ``ID, ancestors``. Orders are summed per area first, so the
    hierarchy only carries one row per area; each area hands its sums to
    itself and to every ancestor once. Areas without orders are left out, and
    a total without any amount is null.
    """
    own = orders.where("province_id is not null").groupBy(F.col("province_id").alias("ID")).agg(F.count("*").alias("orders"), F.try_sum("total_amount").alias("amount"))
    counted = areas.select("ID").join(own, "ID")
    above = counted.select("ID").join(paths, "ID").select("ID", F.explode("ancestors").alias("CODE"))
    by_code = areas.where("CODE is not null").select(F.col("ID").alias("to"), "CODE")
    targets = above.join(by_code, "CODE").select("ID", "to").unionByName(counted.select("ID", F.col("ID").alias("to"))).distinct()
    totals = targets.join(counted, "ID").groupBy(F.col("to").alias("ID")).agg(F.sum("orders").alias("orders"), F.try_sum("amount").alias("total_amount"))
    return totals.join(areas.select("ID", "NAME"), "ID").select("ID", "NAME", "orders", F.col("total_amount").cast("decimal(38,9)").alias("total_amount"))


def area_names_as_ordered(orders: DataFrame, areas: DataFrame, time_slice: int = SLICE) -> DataFrame:
    """``orders`` with ``area_name``: the name their area had when they were placed.

    ``orders`` has ``order_id, ordered_at, province_id``. ``areas`` has a row
    ``ID, NAME, _offset, _partition, changed_at`` for every version of an
    area, ``changed_at`` null for the one stored before all changes. Of the
    versions up to the order's time the greatest source position counts,
    whatever their order in time.

    Orders and versions of an area are lined up by time and scanned once, in
    slices, so an area with very many of both is neither paired up nor left
    to one task.
    """
    first = F.lit(-(2**62))
    version = F.struct("_offset", "_partition", "NAME")
    order = F.struct("order_id", "ordered_at")
    versions = areas.where("ID is not null").select("ID", F.coalesce(F.unix_micros("changed_at"), first).alias("at"), version.alias("version"))
    placed = orders.where("province_id is not null").select(F.col("province_id").alias("ID"), F.unix_micros("ordered_at").alias("at"), order.alias("order"))
    lined_up = versions.unionByName(placed, allowMissingColumns=True)
    scanned = running_max_until(lined_up, ["ID"], "at", "version", "current", time_slice).where("order is not null")
    found = scanned.select("order.order_id", "order.ordered_at", F.col("ID").alias("province_id"), F.col("current.NAME").alias("area_name"))
    return found.unionByName(orders.where("province_id is null").select("order_id", "ordered_at", "province_id", F.lit(None).cast("string").alias("area_name")))
