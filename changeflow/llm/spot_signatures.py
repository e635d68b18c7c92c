"""Document fingerprints from spot signatures.

Common words are spread evenly through prose and rarely occur in menus or
lists. Each is an anchor: the next content words after it form a chain, and
the chain's hash is one signature. The set of a text's signatures is its
fingerprint; two texts are as alike as the Jaccard similarity of their sets.
Fingerprints are filed by set length, since sets of very different length
cannot be similar, and a comparison ends early where the lengths rule out the
similarity asked for.

Words count without punctuation around them and without case. To cover texts
in languages without a word list, the start of a text and one in sixteen other
words, chosen by hash, are anchors too.
"""

from __future__ import annotations

import base64
import math
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from changeflow.llm.text import as_string, distinct_runs, hash_strings, mix, split_words

#: Common words of English, German, French and Spanish.
ANCHORS = (
    "a an and are as at be by for from in is it of on or that the this to was with "
    "als auf das dem den der die ein eine im ist mit nicht sich und von zu "
    "au dans de des du elle en est et il la le les par pas pour que qui sur un une "
    "al con del el es la las lo los no para por se su una y"
).split()
CHAIN = 2
ROW_BYTES = 8 << 20


def signature_sets(texts: pa.Array, chain: int = CHAIN) -> tuple[np.ndarray, np.ndarray]:
    """Distinct 32-bit signatures of each text in ascending order, with their bounds."""
    words = split_words(texts)
    plain = pc.replace_substring_regex(pc.utf8_lower(words.vocabulary), r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", "")
    hashes = hash_strings(plain)
    common = pc.is_in(plain, value_set=pa.array(ANCHORS, plain.type)).to_numpy(zero_copy_only=False)
    filled = pc.not_equal(plain, "").to_numpy(zero_copy_only=False)
    content = (filled & ~common)[words.ids]
    anchor = (common | (filled & (mix(hashes) % np.uint64(16) == 0)))[words.ids]
    word = hashes[words.ids]
    spots = np.flatnonzero(content)
    place = np.concatenate([[0], np.cumsum(content)])  # content words before each position
    stops = place[words.bounds[1:]]

    documents = words.documents
    starts = np.flatnonzero(words.counts > 0)
    owner = np.concatenate([documents[anchor], starts])
    value = np.concatenate([word[anchor], np.zeros(len(starts), np.uint64)])
    following = np.concatenate([place[1:][anchor], place[words.bounds[starts]]])
    complete = np.ones(len(owner), bool)
    for _ in range(chain):
        inside = following < stops[owner]
        step = word[spots[np.where(inside, following, 0)]] if len(spots) else value
        value = np.where(inside, mix(value + np.uint64(1)) ^ step, value)
        complete &= inside
        following = following + 1
    complete[len(owner) - len(starts) :] = True  # a short text still has the chain from its start
    owner, value = owner[complete], mix(value[complete]) >> np.uint64(32)
    order = np.argsort(owner, kind="stable")
    bounds = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(texts)))])
    return distinct_runs(value[order].astype(np.uint32), bounds)


def length_partition(size: int, similarity: float = 0.8) -> int:
    """Where a set of ``size`` is filed: similar sets lie in the same or a neighbouring partition."""
    return math.floor(math.log(size) / -math.log(similarity)) + 1 if size else 0


def jaccard(a: np.ndarray, b: np.ndarray, at_least: float = 0.0) -> float:
    """Similarity of two ascending sets; 0 if their lengths show that it is below ``at_least``.

    Two empty sets are alike.
    """
    short, long = sorted((a, b), key=len)
    if not len(long):
        return 1.0
    if not len(short) or len(short) < at_least * len(long):
        return 0.0
    both = int((long[np.minimum(np.searchsorted(long, short), len(long) - 1)] == short).sum())
    found = both / (len(a) + len(b) - both)
    return found if found >= at_least else 0.0


def fingerprint_texts(
    rows: DataFrame, fingerprints: Mapping[str, str], likeness: Mapping[str, tuple[str, str]] | None = None, at_least: float = 0.0
) -> DataFrame:
    """Replace text columns by fingerprints and compare them.

    ``fingerprints`` maps each text column to the name of its fingerprint,
    the base64 text of its signatures; an empty name computes the fingerprint
    for comparison only. ``likeness`` maps new columns to pairs of text
    columns. Texts are read whole; equal texts have equal fingerprints, and a
    null text has the fingerprint of an empty one, the empty string. Each
    fingerprint ``f`` comes with ``f_partition``, its length partition. Other
    columns pass through.
    """
    likeness = likeness or {}
    kept = [f for f in rows.schema.fields if f.name not in fingerprints]
    named = {text: name for text, name in fingerprints.items() if name}
    schema = ", ".join(
        [f"`{f.name}` {f.dataType.simpleString()}" for f in kept]
        + [f"`{n}` string, `{n}_partition` int" for n in named.values()]
        + [f"`{n}` double" for n in likeness]
    )
    names = [f.name for f in kept] + [x for n in named.values() for x in (n, f"{n}_partition")] + [*likeness]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            size = sum(pc.fill_null(pc.binary_length(whole.column(c)), 0).to_numpy(zero_copy_only=False).astype(np.int64) for c in fingerprints)
            cuts = np.flatnonzero(np.diff(np.cumsum(size) // ROW_BYTES)) + 1
            for start, stop in zip([0, *cuts], [*cuts, whole.num_rows]):
                batch = whole.slice(start, stop - start)
                coded = pa.concat_arrays([as_string(batch.column(c)) for c in fingerprints]).dictionary_encode()
                held, bounds = signature_sets(coded.dictionary)
                sets = [held[a:b] for a, b in zip(bounds, bounds[1:])]
                at = dict(zip(fingerprints, coded.indices.to_numpy().reshape(len(fingerprints), -1)))
                columns = [batch.column(f.name) for f in kept]
                for text in named:
                    columns.append(pa.array([base64.b64encode(sets[i].astype("<u4").tobytes()).decode() for i in at[text]], pa.string()))
                    columns.append(pa.array([length_partition(len(sets[i])) for i in at[text]], pa.int32()))
                for a, b in likeness.values():
                    columns.append(pa.array([jaccard(sets[i], sets[j], at_least) for i, j in zip(at[a], at[b])], pa.float64()))
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return rows.mapInArrow(run, schema)
