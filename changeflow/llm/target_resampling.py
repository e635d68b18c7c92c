"""Importance resampling towards a target distribution.

Features of a text are its runs of one to three words, hashed to buckets by
CRC-32. A bucket counts for a text by how much likelier it is in the target
texts than in the corpus; texts are drawn without replacement in proportion to
their importance, by the largest scores after adding Gumbel noise.

CRC-32 is linear over exclusive or: a span's checksum is the exclusive or of
one table entry per byte, chosen by the byte and its distance from the span's
end, and of a constant for the span's length. So the checksums of all spans of
a slice of texts come from one table lookup and one ``bitwise_xor.reduceat``.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeflow.llm.storage import store
from changeflow.llm.text import as_string, sums, text_slices

BUCKETS = 10_000
MAX_WORDS = 3
#: Bytes from a span's end that the table covers; longer spans are folded in blocks of so many bytes.
BLOCK = 64
#: Bytes looked up at once, which bounds a task's memory.
LOOKUP_BYTES = 1 << 17
SLICE_BYTES = 2 << 20

_KEPT = np.zeros(256, bool)
_KEPT[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32


@cache
def position_table() -> np.ndarray:
    """What byte ``b`` at distance ``d`` from the end adds to a checksum, at ``[d, b]``."""
    one = np.array([zlib.crc32(bytes([b])) ^ zlib.crc32(b"\0") for b in range(256)], np.uint32)
    table = np.empty((BLOCK, 256), np.uint32)
    table[0] = one
    for d in range(1, BLOCK):  # one more zero byte after it
        table[d] = (table[d - 1] >> 8) ^ one[table[d - 1] & 0xFF]
    return table


@cache
def _length_constants() -> np.ndarray:
    """Checksums of ``n`` zero bytes, for ``n`` up to a block."""
    return np.array([zlib.crc32(bytes(n)) for n in range(BLOCK + 1)], np.uint32)


def _passed(state: np.ndarray) -> np.ndarray:
    """Checksum parts after a further block of zero bytes: their four bytes act like the block's first four."""
    table = position_table()
    return table[BLOCK - 1, state & 0xFF] ^ table[BLOCK - 2, state >> 8 & 0xFF] ^ table[BLOCK - 3, state >> 16 & 0xFF] ^ table[BLOCK - 4, state >> 24]


def _byte_parts(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Exclusive or of the table entries of spans of 1 to ``BLOCK`` bytes."""
    out = np.empty(len(starts), np.uint32)
    flat, ends = position_table().ravel(), np.cumsum(lengths)
    first = 0
    while first < len(starts):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + LOOKUP_BYTES, "right")))
        size = lengths[first:last]
        until = np.cumsum(size)
        at = np.arange(until[-1])
        entry = (np.repeat(until - 1, size) - at) << 8  # distance from the span's end
        entry |= data[at + np.repeat(starts[first:last] - (until - size), size)]
        out[first:last] = np.bitwise_xor.reduceat(flat[entry], until - size)
        first = last
    return out


def span_checksums(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of every span ``data[start : start + length]``; no span is empty."""
    constants = _length_constants()
    out = np.empty(len(starts), np.uint32)
    short = lengths <= BLOCK
    out[short] = _byte_parts(data, starts[short], lengths[short]) ^ constants[lengths[short]]
    rest = np.flatnonzero(~short)
    if len(rest):
        blocks = -(-lengths[rest] // BLOCK)
        head = lengths[rest] - (blocks - 1) * BLOCK
        state = _byte_parts(data, starts[rest], head) ^ constants[head]
        at = starts[rest] + head
        for step in range(1, int(blocks.max())):
            more = np.flatnonzero(blocks > step)
            part = _byte_parts(data, at[more], np.full(len(more), BLOCK))
            # A finished checksum is inverted; the next block starts from the plain register.
            state[more] = ~(_passed(~state[more]) ^ part)
            at[more] += BLOCK
        out[rest] = state
    return out


def feature_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of every feature of every text, the features' bounds by text, and the texts' word counts."""
    texts = pa.concat_arrays([texts])
    edges = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8)[edges[0] : edges[-1]] if data else np.zeros(0, np.uint8)
    edges = edges - edges[0]
    kept = _KEPT[data]
    follows = np.zeros(len(data), bool)  # whether a byte continues the word before it
    follows[1:] = kept[:-1]
    follows[edges[:-1][edges[:-1] < len(data)]] = False
    begins = kept & ~follows
    word = np.cumsum(begins)
    n_words = np.diff(np.concatenate([[0], word])[edges])
    places = word[kept] - 1
    line = np.full(len(places) + len(np.flatnonzero(begins)), 0x20, np.uint8)  # all words, a space after each
    line[np.arange(len(places)) + places] = _LOWER[data[kept]]
    size = np.bincount(places, minlength=int(word[-1]) if len(word) else 0)
    start = np.cumsum(size + 1) - size - 1

    document = np.repeat(np.arange(len(n_words)), n_words)
    buckets, owner = [], []
    for width in range(1, MAX_WORDS + 1):
        first = np.flatnonzero(document[: len(document) - width + 1] == document[width - 1 :]) if len(document) >= width else np.zeros(0, np.int64)
        last = first + width - 1
        buckets.append(span_checksums(line, start[first], start[last] + size[last] - start[first]) % BUCKETS)
        owner.append(document[first])
    owner, buckets = np.concatenate(owner), np.concatenate(buckets)
    order = np.argsort(owner, kind="stable")
    return buckets[order].astype(np.int64), np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(n_words)))]), n_words


def bucket_counts(texts: DataFrame, text_column: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket; every partition sends one count per bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in text_slices(batches, text_column, SLICE_BYTES):
            total += np.bincount(feature_buckets(as_string(batch.column(text_column)))[0], minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    counted = texts.select(text_column).mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(BUCKETS, np.int64)
    out[counted.column("bucket").to_numpy()] = counted.column("n").to_numpy()
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log-likelihood ratio of each bucket, target against corpus, with one added to every count."""
    s, t = corpus.astype(float), target.astype(float)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + BUCKETS) / ((s + 1) * (t.sum() + BUCKETS)))).astype(np.int64)


def gumbel_noise(id_column: str, seed: int) -> Column:
    """Thousandths of a Gumbel variate that depends on the id and ``seed`` alone."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(text.cast("binary"), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0))).cast("long")


def _ranked(rows: DataFrame, drawn: int, id_column: str) -> DataFrame:
    """Add ``rank``: 1, 2, ... for the ``drawn`` highest scores, null for the rest.

    Rows are sorted in ranges of score, and each range starts from the number
    of rows in the ranges before it.
    """
    order = [F.desc("score"), F.col(id_column)]
    ranges = store(rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "target_resampling")
    sizes = ranges.groupBy("_range").agg(F.count("*").alias("_n"))
    before = F.coalesce(F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order)) + F.col("_before")
    return (
        ranges.join(F.broadcast(sizes.select("_range", before.alias("_before"))), "_range")
        .withColumn("rank", place.cast("long")).withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))).drop("_range", "_before")
    )


def resample_towards(
    documents: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Draw the documents that bring the corpus closest to ``target``'s distribution of word runs.

    Words are runs of letters, digits and non-ASCII characters, A-Z
    lower-cased. Of the documents with at least ``min_words`` words, ``percent``
    per cent are drawn, rounded down. Returns ``id_column, n_features, weight,
    score, rank``, one row per document: ``weight`` is the sum of its features'
    gains, ``score`` adds the noise, ``rank`` is null for documents not drawn.
    Equal scores go by id. A null or empty text has no features and weighs 0;
    repeated rows are counted and ranked each; an empty table gives no rows, an
    empty target leaves every text's weight to the corpus alone. Other columns
    are ignored.
    """
    gains = documents.sparkSession.sparkContext.broadcast(bucket_gains(bucket_counts(documents, text_column), bucket_counts(target, text_column)))
    kind = documents.schema[id_column].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text_column, SLICE_BYTES):
            buckets, bounds, n_words = feature_buckets(as_string(batch.column(text_column)))
            weight = sums(gains.value[buckets], bounds)
            yield pa.RecordBatch.from_arrays(
                [batch.column(id_column), pa.array(np.diff(bounds)), pa.array(weight), pa.array(n_words.astype(np.int64))],
                names=[id_column, "n_features", "weight", "_words"],
            )

    weighed = documents.select(id_column, text_column).mapInArrow(run, f"`{id_column}` {kind}, n_features long, weight long, _words long")
    scored = store(weighed.withColumn("score", F.col("weight") + gumbel_noise(id_column, seed)), "target_resampling")
    eligible = scored.where(F.col("_words") >= min_words)
    columns = [id_column, "n_features", "weight", "score", "rank"]
    ranked = _ranked(eligible, eligible.count() * percent // 100, id_column)
    return ranked.select(*columns).unionByName(scored.where(F.col("_words") < min_words).withColumn("rank", F.lit(None).cast("long")).select(*columns))
