"""Runs of words that repeat periodically, and texts without the repeats.

A run is a stretch of words with a smallest period that no neighbouring word
extends. Every run holds a Lyndon word of one period's length that is the
longest one at its place, under the order of the words or its reverse. So each
place of a text gives two candidates; suffix trees of the text and of its
reversal tell how far each extends to both sides.

Only parts in which runs of four words come back within a quarter of the
part's length are searched this way: nothing outside them can lie in a run
that repeats four times.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from changeflow.llm.suffix_tree import SuffixTree
from changeflow.llm.text import as_string, split_words, text_slices, windows

#: A run repeats its period at least so many times and has at least so many words.
MIN_REPEATS = 4
MIN_WORDS = 6
_GRAM = 4

RUN = "struct<start: bigint, length: bigint, period: bigint>"
_RUN_TYPE = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _next_past(rank: list[int]) -> tuple[list[int], list[int]]:
    """For every place, the next one of lower rank and the next one of higher rank (the end if there is none)."""
    n = len(rank)
    lower, higher = [n] * n, [n] * n
    low, high = [], []
    for i in range(n - 1, -1, -1):
        r = rank[i]
        while low and rank[low[-1]] > r:
            low.pop()
        if low:
            lower[i] = low[-1]
        low.append(i)
        while high and rank[high[-1]] < r:
            high.pop()
        if high:
            higher[i] = high[-1]
        high.append(i)
    return lower, higher


def find_runs(words: np.ndarray) -> np.ndarray:
    """All runs in a sequence of word numbers: rows of start, length and period, by start, then period."""
    n = len(words)
    symbols = np.unique(words, return_inverse=True)[1].tolist()
    forward, backward = SuffixTree(symbols), SuffixTree(symbols[::-1])
    lower, higher = _next_past(forward.rank[:n].tolist())
    place, until = np.tile(np.arange(n), 2), np.array(lower + higher)
    # The end counts as lowest, so a Lyndon word up to the end is sure under the first order alone.
    sure = (until < n) | (np.arange(2 * n) < n)
    place, until = place[sure], until[sure]
    period = until - place
    start = place - backward.common(n - place, n - until)
    length = until + forward.common(place, until) - start
    long = length >= np.maximum(MIN_WORDS, MIN_REPEATS * period)
    found = np.stack([start, length, period], axis=1)[long]
    found = found[np.lexsort(found.T[::-1])]
    # One stretch under several periods: the smallest is its period.
    first = np.ones(len(found), bool)
    first[1:] = (found[1:, :2] != found[:-1, :2]).any(axis=1)
    found = found[first]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def repetitive_parts(words: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """``(text, start, stop)`` of the parts that can hold runs, as places in ``words``."""
    texts = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    if len(words) < MIN_WORDS:
        return
    grams, inner = windows(words.astype(np.uint64), np.array([0, len(words)]), _GRAM)
    at = np.flatnonzero(texts[: len(grams)] == texts[_GRAM - 1 :])
    order = at[np.lexsort((at, grams[at], texts[at]))]
    near = np.full(len(grams), len(words) + 1)  # distance to the nearest equal gram of the text
    same = (grams[order[1:]] == grams[order[:-1]]) & (texts[order[1:]] == texts[order[:-1]])
    gap = (order[1:] - order[:-1])[same]
    near[order[1:][same]] = gap
    near[order[:-1][same]] = np.minimum(near[order[:-1][same]], gap)
    live = np.flatnonzero(near <= len(words))
    while len(live):
        new = np.ones(len(live), bool)
        new[1:] = (live[1:] > live[:-1] + _GRAM) | (texts[live[1:]] != texts[live[:-1]])
        part = np.cumsum(new) - 1
        start = live[new]
        stop = live[np.concatenate([np.flatnonzero(new)[1:] - 1, [len(live) - 1]])] + _GRAM
        size = stop - start
        kept = (MIN_REPEATS * near[live] <= size[part]) & (size[part] >= MIN_WORDS)
        if kept.all():
            yield from zip(texts[start].tolist(), start.tolist(), stop.tolist())
            return
        live = live[kept]


def _strongest(runs: np.ndarray) -> dict | None:
    """The run with most repeats, compared exactly; ties go to the smallest start, then period."""
    best = None
    for start, length, period in runs.tolist():
        if best is None or length * best[2] > best[1] * period:
            best = start, length, period
    return best and dict(zip(("start", "length", "period"), best))


def collapse_runs(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """Add ``runs``, ``strongest`` and ``collapsed`` to every row.

    Words are what ASCII white space separates, numbered from 0. ``runs``
    lists ``start, length, period`` of every run of at least ``MIN_REPEATS``
    periods and ``MIN_WORDS`` words, by start, then period; ``strongest`` is
    the one with most repeats, null if there is none; ``collapsed`` is the
    text with each run cut down to its first period, its words joined by one
    space. A null or empty text has no runs and collapses to an empty one.
    Other columns pass through, replaced if they have these names; repeated
    rows are kept and an empty table gives no rows.
    """
    documents = documents.drop("runs", "strongest", "collapsed")
    names = documents.columns
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text_column):
            words = split_words(as_string(batch.column(text_column)))
            found = [np.zeros((0, 3), np.int64)] * batch.num_rows
            kept = np.ones(len(words.ids), bool)
            for text, start, stop in repetitive_parts(words.ids, words.bounds):
                runs = find_runs(words.ids[start:stop])
                for first, length, period in runs.tolist():
                    kept[start + first + period : start + first + length] = False
                found[text] = np.concatenate([found[text], runs + [start - words.bounds[text], 0, 0]])
            ends = np.concatenate([[0], np.cumsum([len(r) for r in found])])
            flat = np.concatenate([*found, np.zeros((0, 3), np.int64)])
            listed = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays([pa.array(c) for c in np.ascontiguousarray(flat.T)], fields=list(_RUN_TYPE)))
            left = np.concatenate([[0], np.cumsum(kept)])[words.bounds]
            texts = pc.binary_join(pa.LargeListArray.from_arrays(pa.array(left), words.vocabulary.take(pa.array(words.ids[kept]))), pa.scalar(" ", pa.large_string()))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, listed, pa.array([_strongest(r) for r in found], _RUN_TYPE), texts.cast(pa.string())],
                names=[*names, "runs", "strongest", "collapsed"],
            )

    return documents.mapInArrow(run, f"{schema}, runs array<{RUN}>, strongest {RUN}, collapsed string")
