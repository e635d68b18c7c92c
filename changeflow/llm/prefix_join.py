"""Near duplicates by Jaccard similarity of word shingles: a grouped prefix join.

Two sets can only reach the similarity if they share a member among the first
few of each, under any fixed order of all shingles. The order used here puts
shingles found in many documents last, so shared passages and boilerplate
rarely bring documents together.

1. Equal sets collapse to one, and sets with equal prefix and size form one
   group; only groups are compared by prefix.
2. Shingles shared by several groups are expanded to the groups' sets. Each
   list of sets first checks its members against two of them, which links a
   large family of copies without listing its pairs.
3. Only sets of one list that are not yet connected are then paired, and only
   in a list that can hold their first common shingle: a copy with many
   shingles of its own has the shared ones too late in its order to link with
   others of its size. Pairs whose common prefix rules the similarity out are
   dropped.
4. Every remaining pair is verified on whole texts, so links are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.llm.components import connected_components
from changeflow.llm.storage import store
from changeflow.llm.text import as_string, distinct_runs, hash_strings, mix, split_words, sums, text_slices, windows

#: Shingles are ordered last if at least so many documents hold them. The list
#: has a bound, so that it can be broadcast; it affects speed, never results.
COMMON_DOCUMENTS = 50
COMMON_SHINGLES = 500_000
CROWDED_GROUPS = 20
#: Turns of comparing the members of a list with two of them, before pairs are formed.
STAR_ROUNDS = 3
#: Pairs to verify are broadcast to the scan of the texts up to this many
#: rows, and joined by shuffle beyond.
BROADCAST_ROWS = 500_000
#: Sets compared with one copy of a text in one task.
STAR_SIZE = 64


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed shingles of each text, A-Z lower-cased, with their bounds."""
    words = split_words(pc.ascii_lower(texts))
    runs, bounds = windows(hash_strings(words.vocabulary)[words.ids], words.bounds, width)
    return distinct_runs(runs, bounds)


def _common_shingles(documents: DataFrame, width: int) -> np.ndarray:
    """The shingles that most documents hold, counted over all documents.

    A slice of a partition reports the shingles it holds at least twice.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            held = np.sort(shingle_sets(as_string(batch.column("text")), width)[0])
            edge = np.flatnonzero(np.concatenate([np.ones(min(1, len(held)), bool), held[1:] != held[:-1]]))
            count = np.diff(np.concatenate([edge, [len(held)]]))
            again = count > 1
            yield pa.RecordBatch.from_arrays([pa.array(held[edge[again]].view(np.int64)), pa.array(count[again])], names=["shingle", "n"])

    counted = documents.select("text").mapInArrow(run, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    return _top(counted, COMMON_DOCUMENTS)


def _crowded_shingles(signatures: DataFrame) -> np.ndarray:
    """Shingles in the prefixes of many groups after all, spread too thinly for any slice to notice."""
    counted = signatures.select(F.explode("prefix").alias("shingle")).groupBy("shingle").agg(F.count("*").alias("n"))
    return _top(counted, CROWDED_GROUPS)


def _top(counted: DataFrame, least: int) -> np.ndarray:
    top = counted.where(F.col("n") >= least).orderBy(F.desc("n"), "shingle").limit(COMMON_SHINGLES)
    return np.sort(top.select("shingle").toArrow().column(0).to_numpy().astype(np.int64).view(np.uint64))


def _signatures(documents: DataFrame, width: int, percent: int, common: np.ndarray) -> DataFrame:
    """Size, set key and group key of each document, and the prefix of its group.

    Equal groups within a slice give their prefix once.
    """
    shared = documents.sparkSession.sparkContext.broadcast(common)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = shared.value
        for batch in text_slices(batches, "text"):
            held, bounds = shingle_sets(as_string(batch.column("text")), width)
            late = last[np.minimum(np.searchsorted(last, held), len(last) - 1)] == held if len(last) else np.zeros(len(held), bool)
            size = np.diff(bounds)
            length = np.where(size > 0, size - (percent * size + 99) // 100 + 1, 0)
            order = np.argsort(np.repeat(np.arange(len(size)), size) * 2 + late, kind="stable")
            held_in_order = held[order]
            set_key = mix(sums(mix(held), bounds))
            at = np.repeat(bounds[:-1] - (np.cumsum(length) - length), length) + np.arange(length.sum())
            prefix = held_in_order[at]
            group = mix(sums(mix(prefix), np.concatenate([[0], np.cumsum(length)])) ^ mix(size))
            first = np.zeros(len(size), bool)
            first[np.unique(group, return_index=True)[1]] = True
            first &= size > 0
            kept = np.concatenate([[0], np.cumsum(np.where(first, length, 0))]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(kept), pa.array(prefix[np.repeat(first, length)].view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(size), pa.array(set_key.view(np.int64)), pa.array(group.view(np.int64)), lists],
                names=["doc_id", "n_shingles", "set_key", "group_key", "prefix"],
            )

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, set_key long, group_key long, prefix array<long>")


def _similar_sizes(a: str, b: str, percent: int) -> str:
    return f"100 * least({a}, {b}) >= {percent} * greatest({a}, {b})"


def _may_link(common: str, a: str, b: str, percent: int) -> str:
    """Whether sets of sizes ``a`` and ``b`` with ``common`` shared prefix members can be similar."""
    rest = f"({percent} * greatest({a}, {b}) + 99) div 100 - 1"
    return f"({100 + percent}) * ({common} + {rest}) >= {percent} * ({a} + {b})"


def _early_enough(a: str, b: str, at_a: str, at_b: str, percent: int) -> str:
    """Whether sets of sizes ``a`` and ``b`` whose first common member stands at these places can be similar."""
    needed = f"({percent} * ({a} + {b}) + {99 + percent}) div {100 + percent}"
    return f"{at_a} <= {a} - {needed} and {at_b} <= {b} - {needed}"


def _stars(lists: DataFrame, turn: int, percent: int) -> DataFrame:
    """Pairs of a few members of each list, others and more of them every turn, with the members not yet connected to them.

    Half of them are members that stand in many lists: a copy with few changes
    of its own shares more of its prefix with its family, so it is close to
    most of the others. The other half is random.
    """
    member = lambda k, near: F.struct(near.alias("near"), F.xxhash64("node", F.lit(turn), F.lit(k)).alias("h"), "node", "size", "component")
    chosen = {f"c{k}x": F.max(member(k, F.floor(F.col("lists") / (k + 1)))) for k in range(1 + 3 * turn)}
    chosen |= {f"c{k}y": F.max(member(k, F.lit(0))) for k in range(1 + 3 * turn)}
    ends = lists.groupBy("key").agg(*[c.alias(name) for name, c in chosen.items()])
    centres = F.array_distinct(F.transform(F.array(*chosen), lambda c: F.struct(c["node"].alias("node"), c["size"].alias("size"), c["component"].alias("component"))))
    return (
        lists.join(ends.select("key", centres.alias("centres")), "key").select("node", "size", "weight", "component", F.explode("centres").alias("centre"))
        .where("component <> centre.component").where(_similar_sizes("size", "centre.size", percent))
        .groupBy(F.col("centre.node").alias("a"), F.col("node").alias("b"), F.col("centre.size").alias("m"), F.col("size").alias("n"))
        .agg(F.sum("weight").alias("common")).where(_may_link("common", "m", "n", percent)).select("a", "b")
    )


def _verified(pairs: DataFrame, documents: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose texts reach the similarity.

    The texts of one ``a`` and up to ``STAR_SIZE`` or so of its partners meet
    in one task, which holds the set of ``a`` and streams the others.
    """
    stars = pairs.groupBy("a").agg(F.floor(F.count("*") / STAR_SIZE).alias("parts"))
    dealt = pairs.join(stars, "a").select("a", F.col("b").alias("doc_id"), F.pmod(F.xxhash64("b"), F.col("parts") + 1).alias("part"))
    needed = store(dealt.unionByName(dealt.select("a", F.col("a").alias("doc_id"), "part").distinct()), "prefix_join")
    if needed.count() <= BROADCAST_ROWS:
        needed = F.broadcast(needed)
    texts = (
        documents.select("doc_id", "text").join(needed, "doc_id")
        .repartition("a", "part").sortWithinPartitions("a", "part", F.col("doc_id") != F.col("a"))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centre, members = None, None
        for batch in text_slices(batches, "text"):
            held, bounds = shingle_sets(as_string(batch.column("text")), width)
            a, b = batch.column("a").to_numpy(), batch.column("doc_id").to_numpy()
            linked = np.zeros(len(a), bool)
            for i in range(len(a)):
                own = held[bounds[i] : bounds[i + 1]]
                if a[i] == b[i]:
                    centre, members = a[i], own
                elif centre == a[i]:
                    at = np.minimum(np.searchsorted(members, own), len(members) - 1)
                    both = int((members[at] == own).sum())
                    linked[i] = 100 * both >= percent * (len(members) + len(own) - both)
            yield pa.RecordBatch.from_arrays([pa.array(a[linked]), pa.array(b[linked])], names=["a", "b"])

    return texts.select("a", "doc_id", "text").mapInArrow(run, "a long, b long")


def near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Link documents by shingle similarity and label the connected groups.

    ``documents`` needs ``doc_id`` (64-bit, unique) and ``text``; other columns
    are ignored. Words are runs of characters other than ASCII white space,
    with A-Z lower-cased. A document's set holds its distinct runs of ``width``
    words; with fewer words, its whole sequence; a null or blank text has an
    empty set and no links. Two documents link when their intersection has at
    least ``percent`` per cent of their union.

    Returns ``doc_id, n_shingles, component_id``, one row per document:
    ``component_id`` is the smallest ``doc_id`` reachable by links. An empty
    table gives no rows. Shingles are compared by 64-bit hashes.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    common = _common_shingles(documents, width)
    crowded = _crowded_shingles(_signatures(documents, width, percent, common))
    signatures = store(_signatures(documents, width, percent, np.union1d(common, crowded)), "prefix_join")
    sets = store(
        signatures.where("n_shingles > 0").groupBy("set_key", "n_shingles", "group_key").agg(F.min("doc_id").alias("node")), "prefix_join"
    )

    # the condition on the key, which a join would add to one use only, lets all uses share one shuffle
    groups = signatures.where("size(prefix) > 0 and group_key is not null").dropDuplicates(["group_key"]).select("group_key", "prefix")
    postings = groups.select("group_key", F.posexplode("prefix").alias("place", "shingle"))
    shared = postings.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1").select("shingle")
    members = sets.select("group_key", "node", F.col("n_shingles").alias("size"))
    across = postings.join(shared, "shingle").join(members, "group_key").selectExpr("shingle as key", "group_key", "node", "size", "place", "1L as weight")
    alike = members.groupBy("group_key").agg(F.count("*").alias("n")).where("n > 1").select("group_key")
    within = members.join(alike, "group_key").selectExpr(
        "group_key as key", "null as group_key", "node", "size", "0 as place", f"size - ({percent} * size + 99) div 100 + 1 as weight"
    )
    lists = store(across.unionByName(within), "prefix_join")
    lists = store(lists.join(lists.groupBy("node").agg(F.count("*").alias("lists")), "node"), "prefix_join")

    open_lists, links = lists.withColumn("component", F.col("node")), None
    for turn in range(STAR_ROUNDS):
        found = _verified(_stars(open_lists, turn, percent), documents, width, percent)
        links = store(found if links is None else links.unionByName(found), "prefix_join")
        labelled = open_lists.drop("component").join(connected_components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
        split = labelled.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y").select("key")
        open_lists = store(labelled.join(split, "key"), "prefix_join")

    left, right = (open_lists.select("key", *[F.col(c).alias(f"{side}_{c}") for c in ("group_key", "node", "size", "place", "component")]) for side in "ab")
    pairs = (
        left.join(right, "key")
        .where("a_node < b_node and a_component <> b_component and not coalesce(a_group_key = b_group_key, false)")
        .where(_similar_sizes("a_size", "b_size", percent)).where(_early_enough("a_size", "b_size", "a_place", "b_place", percent))
        .select(F.col("a_node").alias("a"), F.col("b_node").alias("b"), "a_size", "b_size", "a_group_key", "b_group_key").distinct()
    )
    for side in "ab":
        pairs = pairs.join(groups.select(F.col("group_key").alias(f"{side}_group_key"), F.col("prefix").alias(f"{side}_prefix")), f"{side}_group_key", "left")
    common = F.size(F.array_intersect("a_prefix", "b_prefix"))
    pairs = store(
        pairs.withColumn("common", common).where("a_group_key is null or " + _may_link("common", "a_size", "b_size", percent)).select("a", "b"), "prefix_join"
    )
    every = links.unionByName(_verified(pairs, documents, width, percent))
    labels = connected_components(every)
    classes = sets.join(labels, "node", "left").select("set_key", "n_shingles", F.coalesce("component", "node").alias("component"))
    return signatures.join(classes, ["set_key", "n_shingles"], "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
