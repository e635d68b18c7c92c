"""Checks over the area dimension: parent chains, orphans, lookups.

A row's parent is the row whose ``CODE`` equals its ``PCODE`` exactly; rows
with a null ``CODE`` are nobody's parent.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

TOP = "top"
ORPHAN = "orphan"
AMBIGUOUS = "ambiguous"
LOOP = "loop"


def orphan_parents(dim: DataFrame) -> DataFrame:
    """Rows whose non-null ``PCODE`` names no ``CODE`` of the table."""
    codes = dim.where(F.col("CODE").isNotNull()).select(F.col("CODE").alias("PCODE")).distinct()
    return dim.where(F.col("PCODE").isNotNull()).join(codes, "PCODE", "left_anti").select("ID", "PCODE")


def hierarchy_paths(dim: DataFrame, save: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Each area's chain of parents, nearest first, and how it ends.

    Every area starts with its own parent. In each round a chain that is still
    open takes over the chain of the last area it reached, so chains double in
    length: one of 1,000 levels needs ten rounds. An area that comes up twice
    closes its chain as a loop; from there on only known areas would follow.

    ``save(rows, name)`` writes rows to the shared folder and returns them
    read back, which cuts the lineage; the same pass counts the open chains.

    Output: ``ID, ancestors, depth, top_code, status``.
    """
    codes = dim.where("CODE is not null").groupBy(F.col("CODE").alias("_code")).agg(F.count("*").alias("_n"))
    end = (
        F.when(F.col("PCODE").isNull(), F.lit(TOP))
        .when(F.col("_n").isNull(), F.lit(ORPHAN))
        .when(F.col("_n") > 1, F.lit(AMBIGUOUS))
        .when(F.col("PCODE") == F.col("CODE"), F.lit(LOOP))
    )
    chains = dim.join(codes, F.col("PCODE") == F.col("_code"), "left").select(
        "ID",
        F.col("CODE").alias("own_code"),
        F.when(end.isNull(), F.array("PCODE")).otherwise(F.array().cast("array<string>")).alias("ancestors"),
        end.alias("status"),
    )
    step = 0
    while True:
        still_open = Observation(f"open_chains_{step}")
        chains = save(chains.observe(still_open, F.count(F.when(F.col("status").isNull(), 1)).alias("open")), f"round={step}")
        if not still_open.get["open"]:
            break
        chains = _doubled(chains)
        step += 1
    return chains.select(
        "ID",
        "ancestors",
        F.size("ancestors").cast("int").alias("depth"),
        F.coalesce(F.try_element_at("ancestors", F.lit(-1)), F.col("own_code")).alias("top_code"),
        "status",
    )


def _doubled(chains: DataFrame) -> DataFrame:
    """Open chains extended by the chain of their last area, whose code only that area has."""
    ahead = chains.where("own_code is not null").select(
        F.col("own_code").alias("_last"), F.col("ancestors").alias("_more"), F.col("status").alias("_end")
    )
    walked = chains.where("status is null").withColumn("_last", F.element_at("ancestors", -1)).join(ahead, "_last").select(
        "ID", "own_code", F.concat(F.array("own_code"), "ancestors", "_more").alias("_walk"), "_end"
    )
    once = F.array_distinct("_walk")
    extended = walked.select(
        "ID",
        "own_code",
        F.slice(once, 2, F.size(once)).alias("ancestors"),
        F.when(F.size(once) < F.size("_walk"), F.lit(LOOP)).otherwise(F.col("_end")).alias("status"),
    )
    return extended.unionByName(chains.where("status is not null"))
