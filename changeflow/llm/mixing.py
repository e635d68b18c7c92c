"""Mixing sources to target weights, block by block.

The words of each source are laid end to end and cut into blocks of fixed
length. Output shards have a fixed number of slots; each shard draws how many
slots every source fills, and a source's slots run through its blocks in
pseudorandom order, a new order for each pass. Joining slots to blocks by
index gives the mix, and what it takes of every document.

Everything is DataFrame code: no step holds a source, or the list of its
blocks, in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeflow.llm.storage import store

BLOCK_WORDS = 128
SHARD_SLOTS = 1024
MAX_REPEATS = 2
ROWS_PER_BUCKET = 5_000
SPACE = r"[\x20\x09-\x0D]"


def word_count(text: str | Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for a null text."""
    text = F.col(text) if isinstance(text, str) else text
    inner = F.regexp_replace(text, rf"^{SPACE}+|{SPACE}+\z", "")
    return F.when(inner.isNull() | (inner == ""), 0).otherwise(F.size(F.split(inner, f"{SPACE}+"))).cast("long")


def source_targets(sized: DataFrame, weights: Sequence[float], share: float, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``source, source_size, target`` for each source of ``sized (source, size)``.

    Sources in order of code points, null last, get ``weights`` in turn. They
    share ``share`` times all words by weight; a target stops at
    ``max_repeats`` times its source, and what is left over is shared among
    the others by weight. With sources ordered by how soon they reach their
    limit, the targets follow from running sums.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    rank = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (rank % len(weights) + 1).cast("int"))
    limits = totals.withColumn("weight", weight).withColumn("limit", (max_repeats * F.col("source_size")).cast("double"))
    soonest = Window.orderBy(F.col("limit") / F.col("weight"), F.asc_nulls_last("source"))
    before, every = soonest.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = share * F.sum("source_size").over(every) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    level = left / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    levels = limits.withColumn("level", F.when(level * F.col("weight") <= F.col("limit"), level))
    common = F.first("level", ignorenulls=True).over(soonest.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return levels.withColumn("target", F.least("limit", F.coalesce(common * F.col("weight"), F.col("limit")))).select("source", "source_size", "target")


def _scrambled(index: Column, n: Column, key: Column) -> Column:
    """A keyed permutation of ``0..n-1``: Feistel rounds on two mixed-radix digits.

    The digits span slightly more than ``n`` values; an index that lands
    outside goes round again.
    """
    high = F.ceil(F.sqrt(n)).cast("long")
    low = F.ceil(n / high).cast("long")

    def rounds(x: Column) -> Column:
        a, b = F.floor(x / low), x % low
        for k in range(2):
            a = (a + F.pmod(F.xxhash64(key, F.lit(2 * k), b), high)) % high
            b = (b + F.pmod(F.xxhash64(key, F.lit(2 * k + 1), a), low)) % low
        return (a * low + b).cast("long")

    again = F.aggregate(F.sequence(F.lit(1), F.lit(24)), rounds(index), lambda x, _: F.when(x < n, x).otherwise(rounds(x)))
    return F.pmod(again, n)


def _place(sized: DataFrame) -> DataFrame:
    """Add ``start``, the number of words of the source before each row, by running sums over buckets."""
    buckets = max(1, sized.count() // ROWS_PER_BUCKET)
    rows = sized.withColumn("bucket", F.pmod(F.xxhash64("doc_id"), F.lit(buckets)))
    inside = Window.partitionBy("source", "bucket").orderBy("doc_id", "size")
    rows = rows.withColumn("place", F.row_number().over(inside)).withColumn("start", F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
    sums = sized.select("source", "size", F.pmod(F.xxhash64("doc_id"), F.lit(buckets)).alias("bucket")).groupBy("source", "bucket").agg(F.sum("size").alias("n"))
    order = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(F.col("source").alias("s"), F.col("bucket").alias("b"), F.coalesce(F.sum("n").over(order), F.lit(0)).alias("offset"))
    return rows.join(offsets, F.col("source").eqNullSafe(F.col("s")) & (F.col("bucket") == F.col("b"))).withColumn("start", F.col("start") + F.col("offset")).drop("s", "b", "offset")


def draw_slots(targets: DataFrame, block_words: int = BLOCK_WORDS, shard_slots: int = SHARD_SLOTS, seed: int = 0) -> DataFrame:
    """``source, shard, slot, block``: the blocks that fill each output shard.

    In every shard a source has the whole part of its expected slots, and the
    remaining slots are a multinomial draw by the fractions left over. Where
    these do not add up to whole slots, some shards draw one more than others,
    so that over all shards every source can expect its exact share. No
    source gives a block more than ``MAX_REPEATS`` times.
    """
    every = Window.partitionBy()
    wanted = (
        targets.where("source_size > 0")
        .withColumn("blocks", F.ceil(F.col("source_size") / block_words))
        .withColumn("slots", F.col("target") * F.col("blocks") / F.col("source_size"))
        .withColumn("shards", F.greatest(F.lit(1), F.round(F.sum("slots").over(every) / shard_slots)).cast("long"))
        .withColumn("expected", F.col("slots") / F.col("shards"))
        .withColumn("part", F.col("expected") - F.floor("expected"))
        .withColumn("parts", F.sum("part").over(every))
        .withColumn("upto", F.sum("part").over(Window.orderBy(F.asc_nulls_last("source")).rowsBetween(Window.unboundedPreceding, 0)))
    )
    uniform = lambda draw: F.pmod(F.xxhash64(F.lit(seed), F.col("shard"), draw), F.lit(1 << 40)) / float(1 << 40) * F.col("parts")
    upto_shard = lambda shard: F.floor(F.col("parts") * shard + 0.5)
    draws = (upto_shard(F.col("shard") + 1) - upto_shard(F.col("shard"))).cast("int")
    drawn = F.size(F.filter(F.sequence(F.lit(1), F.greatest(draws, F.lit(1))), lambda i: (uniform(i) >= F.col("upto") - F.col("part")) & (uniform(i) < F.col("upto"))))
    counts = (
        wanted.withColumn("shard", F.explode(F.expr("sequence(0L, shards - 1)")))
        .withColumn("count", F.floor("expected") + F.when(draws >= 1, drawn).otherwise(0))
        .withColumn("stop", F.sum("count").over(Window.partitionBy("source").orderBy("shard").rowsBetween(Window.unboundedPreceding, 0)))
        .where("count > 0")
        .repartition("source", "shard")  # a few rows stand for all slots: spread them before they unfold
    )
    slots = counts.withColumn("slot", F.explode(F.expr("sequence(stop - count, stop - 1)"))).where(F.col("slot") < MAX_REPEATS * F.col("blocks"))
    turn = F.floor(F.col("slot") / F.col("blocks"))
    block = _scrambled(F.col("slot") % F.col("blocks"), F.col("blocks"), F.xxhash64(F.lit(seed), "source", turn))
    return slots.select("source", "shard", "slot", block.alias("block"))


def _pieces(placed: DataFrame, slots: DataFrame, block_words: int) -> DataFrame:
    """Each document's words by block, with how often the mix uses the block."""
    uses = slots.groupBy(F.col("source").alias("s"), F.col("block").alias("b")).agg(F.count("*").alias("uses"))
    blocks = F.when(F.col("size") > 0, F.expr(f"sequence(start div {block_words}, (start + size - 1) div {block_words})"))
    pieces = placed.withColumn("block", F.explode_outer(blocks))
    first = F.greatest(F.col("start"), F.col("block") * block_words)
    words = F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * block_words) - first
    # Planned from the few rows that the slots unfold from, the join would broadcast them.
    joined = pieces.join(uses.hint("merge"), F.col("source").eqNullSafe(F.col("s")) & (F.col("block") == F.col("b")), "left")
    return joined.withColumns({"first": first - F.col("start"), "words": words, "uses": F.coalesce("uses", F.lit(0))})


def mix_documents(documents: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, block_words: int = BLOCK_WORDS, seed: int = 0) -> DataFrame:
    """What a mix of the sources takes of each document.

    ``documents`` needs ``doc_id``, ``source`` and ``text``. Returns one row
    per row of it: ``doc_id, source, size`` (words), ``source_size``,
    ``target`` (its source's, see ``source_targets``) and ``taken``, the words
    the mix takes of it with repeats counted, at most ``MAX_REPEATS`` times
    its size. A null source is a source of its own; null and blank texts have
    size 0 and nothing is taken of them. The same input gives the same mix.
    """
    sized = store(documents.select("doc_id", "source", word_count("text").alias("size")), "mixing")
    targets = source_targets(sized, weights, share)
    pieces = _pieces(_place(sized), draw_slots(targets, block_words, seed=seed), block_words)
    taken = pieces.groupBy("doc_id", "source", "bucket", "place", "size").agg(F.coalesce(F.sum(F.col("words") * F.col("uses")), F.lit(0)).cast("long").alias("taken"))
    facts = targets.withColumnRenamed("source", "s")
    return taken.join(facts, F.col("source").eqNullSafe(F.col("s"))).select("doc_id", "source", "size", "source_size", "target", "taken")


def mixed_texts(documents: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, block_words: int = BLOCK_WORDS, seed: int = 0) -> DataFrame:
    """The mix itself, as rows with the columns of ``documents``.

    A document appears once with all its words that the mix uses, and again
    with those that it uses twice; documents of which nothing is taken do not
    appear. White space after a word stays with it. Rows are matched by
    ``doc_id``, which must be unique.
    """
    sized = store(documents.select("doc_id", "source", word_count("text").alias("size")), "mixing")
    slots = draw_slots(source_targets(sized, weights, share), block_words, seed=seed)
    used = _pieces(_place(sized), slots, block_words).where("uses > 0")
    runs = used.groupBy("doc_id").agg(F.collect_list(F.struct("first", "words", "uses")).alias("_runs"), F.max("uses").alias("_most"), F.min("uses").alias("_least"), F.sum("words").alias("_words"), F.max("size").alias("_size"))
    copies = documents.join(runs, "doc_id").withColumn("_copy", F.explode(F.expr("sequence(1L, _most)")))
    words = F.regexp_extract_all("text", F.lit(rf"(?s)^{SPACE}*[^\x20\x09-\x0D]+{SPACE}*|[^\x20\x09-\x0D]+{SPACE}*"), F.lit(0))
    runs_in_order = F.array_sort(F.filter("_runs", lambda r: r["uses"] >= F.col("_copy")))
    kept = F.flatten(F.transform(runs_in_order, lambda r: F.slice("_all", (r["first"] + 1).cast("int"), r["words"].cast("int"))))
    whole = (F.col("_words") == F.col("_size")) & (F.col("_least") >= F.col("_copy"))
    text = F.when(whole, F.col("text")).otherwise(F.array_join(kept, ""))
    out = copies.withColumn("_all", F.when(~whole, words)).withColumn("text", text)
    if "n_chars" in documents.columns:
        out = out.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return out.select(*documents.columns)
