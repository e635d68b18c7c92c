"""Vectorised text helpers for Arrow batches: words, lines, hashes, shingles.

A word is a run of characters other than the ASCII white space
``\\x20 \\x09-\\x0D``. All helpers work on one bounded slice of a batch, so a
task's memory does not grow with its partition.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 4 << 20
_MIX = np.uint64(0x9E3779B97F4A7C15)


def as_string(column: pa.Array) -> pa.Array:
    """A text column as 64-bit-offset strings with nulls turned into empty texts.

    The texts are copied to an array of their own: some Arrow functions misread
    the offsets of a slice after a cast.
    """
    texts = pc.fill_null(column.cast(pa.large_string()), "")
    return pa.concat_arrays([texts, texts.slice(0, 0)])


def text_slices(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows with at most ``max_bytes`` of text (one row at least)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(size, dtype=np.int64) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), batch.num_rows]
        for start, stop in zip(cuts, cuts[1:]):
            yield batch.slice(start, stop - start)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def hash_strings(values: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string, the same in every process."""
    digest = xxhash.xxh3_64_intdigest
    return np.fromiter((digest(v) for v in values.to_pylist()), np.uint64, len(values))


@dataclass
class Words:
    """The words of a slice: ``ids`` into ``vocabulary``, document ``i`` at ``bounds[i]:bounds[i+1]``."""

    ids: np.ndarray
    bounds: np.ndarray
    vocabulary: pa.Array

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def documents(self) -> np.ndarray:
        """The document number of every word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def _encoded(lists: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    lengths = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    coded = lists.flatten().dictionary_encode()
    return coded.indices.to_numpy(zero_copy_only=False), lengths, coded.dictionary


def split_words(texts: pa.Array) -> Words:
    ids, lengths, vocabulary = _encoded(pc.ascii_split_whitespace(texts))
    bounds = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
    empty = pc.index(vocabulary, pa.scalar("", vocabulary.type)).as_py()
    if empty >= 0:  # white space at the ends of a text
        keep = ids != empty
        bounds = np.concatenate([[0], np.cumsum(keep, dtype=np.int64)])[bounds]
        ids = ids[keep]
    return Words(ids, bounds, vocabulary)


def split_lines(texts: pa.Array) -> Words:
    """As ``split_words``, for the lines between line feeds, empty ones included."""
    ids, lengths, vocabulary = _encoded(pc.split_pattern(texts, "\n"))
    return Words(ids, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]), vocabulary)


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive bounds."""
    total = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])
    return total[bounds[1:]] - total[bounds[:-1]]


def windows(hashes: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, and the runs' bounds by document.

    A document with fewer words, but at least one, has its whole sequence as
    its one run.
    """
    counts = np.diff(bounds)
    starts = np.where(counts >= width, counts - width + 1, counts > 0)
    out = np.concatenate([[0], np.cumsum(starts, dtype=np.int64)])
    first = np.repeat(bounds[:-1] - out[:-1], starts) + np.arange(out[-1])
    last = np.repeat(bounds[1:], starts)
    run = np.zeros(len(first), np.uint64)
    for k in range(width):
        at = first + k
        inside = at < last
        run = np.where(inside, (run ^ hashes[np.where(inside, at, 0)]) * _MIX, run)
        run ^= run >> np.uint64(29)
    return mix(run), out


def distinct_runs(runs: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each document's distinct runs in ascending order, with their bounds."""
    parts = [np.unique(runs[a:b]) for a, b in zip(bounds, bounds[1:])]
    sizes = np.fromiter(map(len, parts), np.int64, len(parts))
    return np.concatenate(parts) if parts else runs, np.concatenate([[0], np.cumsum(sizes)])
