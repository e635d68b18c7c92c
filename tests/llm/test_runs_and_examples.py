"""Periodic runs, nearest examples and target resampling against brute force. All texts are made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa

from changeflow.llm import nearest_examples, periodic_runs, target_resampling
from changeflow.llm.suffix_tree import SuffixTree
from changeflow.llm.text import as_string

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def all_runs(words):
    """Every run by trying every period."""
    n, found = len(words), set()
    for period in range(1, n // periodic_runs.MIN_REPEATS + 1):
        i = 0
        while i + period < n:
            j = i
            while j + period < n and words[j] == words[j + period]:
                j += 1
            length = j + period - i
            if length >= max(periodic_runs.MIN_WORDS, periodic_runs.MIN_REPEATS * period):
                if not any(all(words[k] == words[k + q] for k in range(i, j + period - q)) for q in range(1, period)):
                    found.add((i, length, period))
            i = max(j, i + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def repetitive_words(rng):
    words = []
    while len(words) < rng.randint(0, 70):
        words += [rng.choice("abc"[: rng.randint(1, 3)]) for _ in range(rng.randint(1, 6))] * rng.randint(1, 6)
    return words


def test_suffix_tree_compares_all_suffixes():
    rng = random.Random(4)
    for _ in range(200):
        s = [rng.randrange(3) for _ in range(rng.randint(1, 30))]
        tree, n = SuffixTree(s), len(s)
        assert [int(i) for i in np.argsort(tree.rank)] == sorted(range(n + 1), key=lambda i: s[i:])
        pairs = [(a, b) for a in range(n + 1) for b in range(n + 1) if a != b]
        agree = [next((k for k in range(n) if max(a, b) + k >= n or s[a + k] != s[b + k]), 0) for a, b in pairs]
        assert tree.common(*np.array(pairs).T).tolist() == agree


def test_runs_match_all_periods(spark):
    rng = random.Random(5)
    texts = [" ".join(repetitive_words(rng)) for _ in range(400)]
    texts += [None, "", " \n ", "a", "a a a a a", "a a a a a a", "\ta b  a b\na b a b ", "é é é é é é x", "w" * 100_000, "go " * 20_000, "x y z " * 4 + "x", texts[0]]
    rows = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    found = periodic_runs.collapse_runs(rows).collect()
    assert len(found) == len(texts)
    for r in found:
        words = WORD.findall(texts[r.doc_id] or "")
        runs = [(0, 20_000, 1)] if len(words) == 20_000 else all_runs(words)
        assert [tuple(x) for x in r.runs] == runs
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert r.collapsed == " ".join(w for k, w in enumerate(words) if k not in gone)
        best = min(runs, key=lambda x: (-x[1] / x[2], x[0], x[2]), default=None)
        assert (r.strongest and tuple(r.strongest)) == best
    assert not periodic_runs.collapse_runs(rows.where("false")).collect()


def test_span_checksums():
    rng = random.Random(1)
    data = np.frombuffer(rng.randbytes(3000), np.uint8)
    lengths = np.array([rng.choice([1, 2, 3, 5, 63, 64, 65, 128, 129, 700]) for _ in range(400)])
    starts = np.array([rng.randrange(3000 - n) for n in lengths])
    assert target_resampling.span_checksums(data, starts, lengths).tolist() == [zlib.crc32(data[a : a + n].tobytes()) for a, n in zip(starts, lengths)]


def features(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return len(words), [zlib.crc32(" ".join(words[k : k + n]).encode()) % 10_000 for n in (1, 2, 3) for k in range(len(words) - n + 1)]


def test_resampling_matches_plain_counts(spark):
    rng = random.Random(2)
    words = ["Tide", "Sea", "é", "x1", "-", "日本", "w" * 200, "a-b", "the", "of"]
    texts = [None, "", "--", "one"] + [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(300)]
    target = ["the sea of tide " * 9, None, "x1 of the sea"]
    rows = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, score int")
    found = {r.doc_id: r for r in target_resampling.resample_towards(rows, spark.createDataFrame([(t,) for t in target], "text string"), percent=20).collect()}
    s, t = Counter(), Counter()
    for x in texts:
        s.update(features(x)[1])
    for x in target:
        t.update(features(x)[1])
    S, T = sum(s.values()), sum(t.values())
    scores = []
    for i, x in enumerate(texts):
        n_words, held = features(x)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (S + 10_000) / ((s[b] + 1) * (T + 10_000)))) for b in held)
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        assert (found[i].n_features, found[i].weight, found[i].score) == (len(held), weight, score)
        if n_words >= 20:
            scores.append((-score, i))
    drawn = {i: k + 1 for k, (_, i) in enumerate(sorted(scores)[: 20 * len(scores) // 100])}
    assert {i: r.rank for i, r in found.items() if r.rank} == drawn
    empty = rows.where("false")
    assert not target_resampling.resample_towards(empty, empty).collect()


def labelled_texts(rng, n):
    plain = [f"{a}{b}" for a in ("mor", "tel", "san", "vik", "lum") for b in ("a", "en", "ish", "ot", "ula", "ern", "im")]
    rude = ["grolk", "grolkish", "zurp", "blefter"]
    for i in range(n):
        toxic = i % 4 == 0
        yield i, " ".join(rng.choices(plain, k=rng.randint(5, 80)) + toxic * rng.choices(rude, k=rng.randint(2, 5))), int(toxic)


def test_nearest_examples_are_exact():
    rng = random.Random(7)
    rows = list(labelled_texts(rng, 900))
    index = nearest_examples.index_examples(*zip(*rows))
    vectors = list(index.vectors(as_string(pa.array([t for _, t, _ in rows]))))
    dense = np.zeros((len(rows), len(index.numbers)))
    for i, (terms, weights) in enumerate(vectors):
        dense[i, terms] = weights
    place = {int(d): i for i, d in enumerate(index.ids)}
    by_place = np.stack([dense[d] for d in index.ids])
    for i in range(0, len(rows), 7):
        cosines = np.round(by_place @ dense[i], 9)
        best = [e for e in np.lexsort((np.arange(len(rows)), -cosines))[:16] if cosines[e] > 0]
        found, near = index.nearest(*vectors[i])
        np.testing.assert_allclose(near, cosines[best], atol=1e-8)
        assert len(found) == len(best) and (not len(found) or len(found) < 16 or near[-1] >= cosines[best][-1] - 1e-8)
    assert len(place) == len(rows)


def test_toxicity_of_unseen_texts(spark):
    rng = random.Random(8)
    rows = list(labelled_texts(rng, 800))
    docs = spark.createDataFrame([(i, t, "clash") for i, t, _ in rows] + [(900, None, ""), (901, "", ""), (902, "zurp " * 50_000, "")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, y if i % 9 else None) for i, _, y in rows if i < 500], "doc_id long, toxic int")
    found = {r.doc_id: r for r in nearest_examples.score_toxicity(docs, nearest_examples.train_toxicity_index(docs, labels)).collect()}
    assert len(found) == 803 and all(0 <= r.score <= 1 for r in found.values())
    assert all(found[i].predicted == y for i, _, y in rows if i >= 500)
    assert (found[900].predicted, found[901].predicted, found[902].predicted) == (0, 0, 1)
    assert all(e.toxic == 1 for e in found[902].evidence)
    alone = nearest_examples.score_toxicity(docs, nearest_examples.train_toxicity_index(docs, labels.where("false"))).collect()
    assert {r.score for r in alone} == {0.5}
