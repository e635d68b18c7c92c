"""Toxicity by the nearest labelled examples.

Texts are vectors of TF-IDF weights over the terms that tell the labels apart:
whole words, and word beginnings of a few letters, which catch compounds and
inflected forms. A text's score comes from the labels of its nearest examples
by cosine, the nearer the more weight, put on a probability scale by a curve
fitted to the examples themselves; the nearest examples are returned as
evidence.

The examples form an inverted index in blocks. The greatest weight of a term
within a block bounds what any of its examples can score, so blocks are read
from the highest bound down and the rest is left out once it cannot hold a
nearer example. The neighbours found are exact.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.llm.prefix_join import shingle_sets
from changeflow.llm.sampling import labelled_sample
from changeflow.llm.text import as_string, mix, split_words, text_slices

#: Lengths of the word beginnings used as terms beside whole words.
STEMS = (4, 5, 6)
#: Terms kept at most, and how far from chance (chi-squared, one degree) a term's labels must be.
MAX_TERMS = 4_096
MIN_CHI_SQUARED = 20.0
#: Hash functions that find near copies among the examples.
FAMILY_HASHES = 4
BLOCK = 64
NEIGHBOURS = 16
EVIDENCE = 3

_LETTERS = re.compile(r"[^\W\d_]+")


def _terms_of(word: str) -> set[str]:
    """The terms of a lower-case word with whatever punctuation it has; a beginning is marked by a star."""
    found = set()
    for run in _LETTERS.findall(word):
        found.add(run)
        found.update(run[:n] + "*" for n in STEMS if len(run) >= n)
    return found


def count_terms(texts: pa.Array, numbers: dict[str, int], grow: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(text, term, count)`` of the terms of every text that ``numbers`` knows, sorted; ``grow`` adds unknown terms to it."""
    words = split_words(pc.utf8_lower(texts))
    known = [
        [numbers.setdefault(t, len(numbers)) for t in sorted(_terms_of(w))] if grow else [numbers[t] for t in _terms_of(w) if t in numbers]
        for w in words.vocabulary.to_pylist()
    ]
    size = np.fromiter(map(len, known), np.int64, len(known))
    start = np.cumsum(size) - size
    flat = np.fromiter((t for terms in known for t in terms), np.int64, int(size.sum()))
    used = size[words.ids] > 0
    ids, owner = words.ids[used], words.documents[used]
    each = size[ids]
    at = np.repeat(start[ids] - (np.cumsum(each) - each), each) + np.arange(each.sum())
    pairs, count = np.unique(np.repeat(owner, each) * (len(numbers) + 1) + flat[at], return_counts=True)
    return pairs // (len(numbers) + 1), pairs % (len(numbers) + 1), count


@dataclass
class ExampleIndex:
    """Examples by term, in blocks of ``BLOCK``, with the greatest weight of every term in every block."""

    numbers: dict[str, int]
    rarity: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    examples: np.ndarray
    weights: np.ndarray
    starts: np.ndarray
    highest: np.ndarray
    curve: tuple[float, float] = (0.0, 0.0)
    without: float = 0.0

    def vectors(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Terms and unit-length weights of every text."""
        owner, term, count = count_terms(texts, self.numbers)
        yield from _unit_vectors(owner, term, count, self.rarity, len(texts))

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int = NEIGHBOURS, leave_out: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` examples of highest cosine above zero and their cosines, ties to the lower number."""
        bounds = weights @ self.highest[terms]
        found, cosines, least = np.zeros(0, np.int64), np.zeros(0), 0.0
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] + 1e-9 < least or not bounds[block]:
                break
            first, last = self.starts[terms, block], self.starts[terms, block + 1]
            size = last - first
            at = np.repeat(first - (np.cumsum(size) - size), size) + np.arange(size.sum())
            total = np.bincount(self.examples[at] - block * BLOCK, self.weights[at] * np.repeat(weights, size), BLOCK)
            new = np.flatnonzero(total)
            new = new[new + block * BLOCK != leave_out]
            found, cosines = np.concatenate([found, new + block * BLOCK]), np.concatenate([cosines, np.round(total[new], 9)])
            if len(found) >= k:
                best = np.lexsort((found, -cosines))[:k]
                found, cosines = found[best], cosines[best]
                least = cosines[-1]
        best = np.lexsort((found, -cosines))
        return found[best], cosines[best]

    def vote(self, found: np.ndarray, cosines: np.ndarray) -> float:
        """Share of toxic labels among neighbours, each weighing more the nearer it is."""
        near = 1 / (1.1 - cosines)
        return float(near @ self.labels[found] / near.sum())

    def score(self, found: np.ndarray, cosines: np.ndarray) -> float:
        """Probability of a toxic label, given a text's neighbours."""
        if not len(found):
            return self.without
        slope, offset = self.curve
        return float(1 / (1 + np.exp(-np.clip(slope * self.vote(found, cosines) + offset, -30, 30))))


def _unit_vectors(owner: np.ndarray, term: np.ndarray, count: np.ndarray, rarity: np.ndarray, n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    weight = (1 + np.log(count)) * rarity[term]
    weight /= np.sqrt(np.bincount(owner, weight**2, n))[owner]
    bounds = np.searchsorted(owner, np.arange(n + 1))
    for first, last in zip(bounds, bounds[1:]):
        yield term[first:last], weight[first:last]


def _telling_terms(owner: np.ndarray, term: np.ndarray, labels: np.ndarray, n_terms: int) -> np.ndarray:
    """The terms whose presence goes with a label, most telling first."""
    n, toxic = len(labels), labels.sum()
    held, held_toxic = np.bincount(term, minlength=n_terms), np.bincount(term, labels[owner], n_terms)
    expected = held * toxic / n
    spread = expected * (1 - toxic / n) * (n - held) / n
    chi = (held_toxic - expected) ** 2 / np.maximum(spread, 1e-9)
    telling = np.flatnonzero((chi >= MIN_CHI_SQUARED) & (held >= 3))
    return telling[np.lexsort((telling, -chi[telling]))][:MAX_TERMS]


def distinct_examples(texts: pa.Array, labels: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Places of the examples left when near copies with equal labels count once, the smallest id first.

    Near copies have the same lowest word shingle under one of a few hash
    functions. Without this, rare words of a text copied often look telling.
    """
    shingles, bounds = shingle_sets(texts, 5)
    lowest = [np.minimum.reduceat(np.append(mix(shingles ^ mix(np.uint64([seed]))), ~np.uint64(0)), bounds[:-1]) for seed in range(FAMILY_HASHES)]
    seen: set[tuple[int, int, float]] = set()
    kept = []
    for i in np.argsort(ids, kind="stable"):
        keys = [(seed, int(low[i]), labels[i]) for seed, low in enumerate(lowest)] if bounds[i + 1] > bounds[i] else []
        if keys and seen.isdisjoint(keys):
            kept.append(i)
        seen.update(keys)
    return np.array(kept, np.int64)


def _fit_curve(x: np.ndarray, y: np.ndarray, share: np.ndarray) -> tuple[float, float]:
    """Logistic regression of labels on votes by Newton steps, rows weighing ``share``; the ridge keeps it finite."""
    design, found = np.stack([x, np.ones_like(x)], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ found, -30, 30)))
        slope = design.T @ (share * (p - y)) + 1e-2 * found
        bend = (design * (share * np.maximum(p * (1 - p), 1e-6))[:, None]).T @ design + 1e-2 * np.eye(2)
        found = found - np.linalg.solve(bend, slope)
    return float(found[0]), float(found[1])


def index_examples(ids: Sequence[int], texts: Sequence[str], labels: Sequence[int], shares: Sequence[float] | None = None) -> ExampleIndex:
    """Index labelled texts (label 1: toxic) and fit the curve by leaving out each in turn.

    ``shares`` says how many labelled texts each example stands for.
    """
    ids, labels = np.array(ids, np.int64), np.array(labels, float)
    shares = np.ones(len(ids)) if shares is None else np.array(shares, float)
    every: dict[str, int] = {}
    owner, term, count = count_terms(as_string(pa.array(texts, pa.large_string())), every, grow=True)
    telling = _telling_terms(owner, term, labels, len(every)) if len(ids) else np.zeros(0, np.int64)
    number = np.full(len(every) + 1, -1)
    number[telling] = np.arange(len(telling))
    kept = number[term] >= 0
    owner, term, count = owner[kept], number[term[kept]], count[kept]
    rarity = np.log(len(ids) / np.maximum(1, np.bincount(term, minlength=len(telling)))) + 1

    # Examples with the same most telling term stand together, which keeps the bounds of blocks tight.
    lead = np.full(len(ids), len(telling))
    np.minimum.at(lead, owner, term)
    order = np.lexsort((ids, lead))
    place = np.empty(len(ids), np.int64)
    place[order] = np.arange(len(ids))
    owner = place[owner]
    by_text = np.lexsort((term, owner))
    vectors = list(_unit_vectors(owner[by_text], term[by_text], count[by_text], rarity, len(ids)))

    terms = np.concatenate([t for t, _ in vectors]) if vectors else np.zeros(0, np.int64)
    weights = np.concatenate([w for _, w in vectors]) if vectors else np.zeros(0)
    examples = owner[by_text]
    by_term = np.lexsort((examples, terms))
    terms, weights, examples = terms[by_term], weights[by_term], examples[by_term]
    blocks = -(-len(ids) // BLOCK)
    highest = np.zeros((len(telling), blocks))
    np.maximum.at(highest, (terms, examples // BLOCK), weights)
    starts = np.searchsorted(terms * (blocks + 1) + examples // BLOCK, np.arange(len(telling))[:, None] * (blocks + 1) + np.arange(blocks + 1))
    names = [t for t, i in every.items() if number[i] >= 0]
    index = ExampleIndex({t: int(number[every[t]]) for t in names}, rarity, ids[order], labels[order], examples, weights, starts, highest)

    shares = shares[order]
    votes = np.full(len(ids), np.nan)
    for i, (own, weight) in enumerate(vectors):
        found = index.nearest(own, weight, leave_out=i)
        if len(found[0]):
            votes[i] = index.vote(*found)
    alone = np.isnan(votes)
    index.without = float((shares * index.labels)[alone].sum() + 0.5) / float(shares[alone].sum() + 1) if len(ids) else 0.5
    if not alone.all():
        index.curve = _fit_curve(votes[~alone], index.labels[~alone], shares[~alone])
    return index


def train_toxicity_index(documents: DataFrame, labels: DataFrame, per_label: int = 2_000) -> ExampleIndex:
    """Index about ``per_label`` documents of each value of ``labels (doc_id, toxic)``.

    Null labels, values other than 0 and 1 and empty texts are not learned
    from, and equal texts count once. Without examples every text scores 0.5.
    """
    labels = labels.where("toxic in (0, 1)").select("doc_id", "toxic")
    total = {r.toxic: r["count"] for r in labels.groupBy("toxic").count().collect()}
    chosen = labelled_sample(labels, "toxic", per_label, max_labels=2)
    ids = documents.sparkSession.createDataFrame([(r.doc_id, r.toxic) for r in chosen], "doc_id long, toxic int")
    rows = documents.select("doc_id", "text").where("text <> ''").join(F.broadcast(ids), "doc_id").collect()
    rows.sort(key=lambda r: r.doc_id)
    texts, kinds = as_string(pa.array([r.text for r in rows], pa.large_string())), np.array([r.toxic for r in rows], float)
    rows = [rows[i] for i in distinct_examples(texts, kinds, np.array([r.doc_id for r in rows], np.int64))]
    taken = {kind: sum(r.toxic == kind for r in rows) for kind in total}
    return index_examples([r.doc_id for r in rows], [r.text for r in rows], [r.toxic for r in rows], [total[r.toxic] / taken[r.toxic] for r in rows])


def score_toxicity(documents: DataFrame, index: ExampleIndex, threshold: float = 0.7, text_column: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 from ``threshold`` on) and ``evidence`` to every row, from its whole text.

    ``evidence`` lists the nearest examples: ``doc_id, toxic, cosine``. A text
    without telling terms, null and empty ones included, has no neighbours and
    scores as such examples do. Other columns pass through, replaced if they
    have these names; repeated rows are kept and an empty table gives no rows.
    """
    documents = documents.drop("score", "predicted", "evidence")
    names = documents.columns
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema.fields)
    shared = documents.sparkSession.sparkContext.broadcast(index)
    proof = pa.list_(pa.struct([("doc_id", pa.int64()), ("toxic", pa.int32()), ("cosine", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in text_slices(batches, text_column):
            near = [known.nearest(*vector) for vector in known.vectors(as_string(batch.column(text_column)))]
            scores = np.array([known.score(*n) for n in near])
            shown = [
                [{"doc_id": int(known.ids[e]), "toxic": int(known.labels[e]), "cosine": float(c)} for e, c in zip(found[:EVIDENCE], cosines)]
                for found, cosines in near
            ]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(scores), pa.array((scores >= threshold).astype(np.int32)), pa.array(shown, proof)],
                names=[*names, "score", "predicted", "evidence"],
            )

    return documents.mapInArrow(run, f"{schema}, score double, predicted int, evidence array<struct<doc_id: bigint, toxic: int, cosine: double>>")
