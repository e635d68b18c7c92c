"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.llm.storage import store


def _lowest(pairs: DataFrame, key: str, other: str) -> DataFrame:
    return pairs.groupBy(key).agg(F.min(other).alias("lowest"))


def _contract(edges: DataFrame) -> DataFrame:
    """One round: every node's larger neighbours, then its smaller ones, move to its lowest neighbour."""
    both = edges.select(F.col("hi").alias("node"), F.col("lo").alias("near")).unionByName(edges.select(F.col("lo").alias("node"), F.col("hi").alias("near")))
    outward = (
        both.join(_lowest(both, "node", "near"), "node")
        .where("near > node")
        .select(F.col("near").alias("hi"), F.least("lowest", "node").alias("lo"))
        .distinct()
    )
    lowest = _lowest(outward, "hi", "lo")
    inward = outward.join(lowest, "hi").where("lo <> lowest").select(F.col("lo").alias("hi"), F.col("lowest").alias("lo"))
    return inward.unionByName(lowest.select("hi", F.col("lowest").alias("lo"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links (a, b)``; the component is its smallest node.

    Links run between 64-bit ids in either direction, repeats and self links
    are harmless, and nodes without links do not appear. Each round writes its
    edges to the shared folder; rounds grow with the logarithm of the longest
    chain.
    """
    edges = store(links.where("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct(), "components")
    mark = None
    while True:
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if found == mark or not found[0]:
            break
        mark, edges = found, store(_contract(edges), "components")
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(
        edges.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    )
