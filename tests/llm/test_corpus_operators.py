"""Operators that compare or combine rows, against brute force. All texts and pages are made up for the tests."""

import gzip
import hashlib
import io
import random
import re
import time

import numpy as np
from pyspark.sql import functions as F

from changeflow.llm import mixing, page_text, prefix_join, web_archive
from changeflow.llm.components import connected_components
from changeflow.llm.labelled_pages import labelled_pages
from changeflow.session import new_output_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    words = WORD.findall((text or "").lower())
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(300)]
    passage = rng.choices(vocabulary, k=30)
    texts = [None, "", " ", "one two", "One TWO", "one two three"]
    for _ in range(12):  # families of copies with a few changed words, around a passage that many share
        base = rng.choices(vocabulary, k=rng.randint(20, 150)) + passage
        for _ in range(rng.randint(1, 9)):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for _ in range(len(texts)):
        for a in range(len(texts)):
            for b in range(a):
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, node string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in prefix_join.near_duplicates(docs).collect()}
    assert found == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}
    assert not prefix_join.near_duplicates(docs.where("false")).collect()


def test_near_duplicates_store_prefixes_once(spark, monkeypatch):
    stored, store = [], prefix_join.store
    monkeypatch.setattr(prefix_join, "store", lambda df, job: stored.append(df.columns) or store(df, job))
    words = [f"w{k}" for k in range(60)]
    texts = [" ".join(words), " ".join([*words, "more"]), "other words stand here alone today"]
    found = prefix_join.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in found.collect()} == {0: 0, 1: 0, 2: 2}
    assert sum("prefix" in columns for columns in stored) == 1


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (129, 50), (50, 129)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 10 for i in range(10, 41)}, **{i: 50 for i in [50, *range(100, 130)]}}


def test_archive_round_trip(spark):
    page = "<p>" + "täxt " * 40 + "</p>\r\n\r\nWARC/1.1\r\n"
    rows = [(5, "http://www.b.example/x", page), (3, "http://a.example/", page), (9, None, page), (4, "http://a.example/", None), (6, "http://a.example/", "short"), (7, "x\r\ny", "short")]
    pages = spark.createDataFrame(rows, "id long, url string, payload string").withColumn("captured", F.timestamp_seconds(1_700_000_000 - F.col("id")))
    found = web_archive.capture_history(pages).collect()
    keys = [(r.url_key, r.captured, r.id) for r in found]
    assert keys == sorted(keys) and all(r.intact for r in found)
    for r in found:
        payload = (next(p for i, _, p in rows if i == r.id) or "").encode()
        again = r.id in (5, 9)
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 3) if again else ("response", None))
    assert not web_archive.capture_history(pages.where("false")).collect()


def test_archived_records_are_found_by_offset(spark):
    rows = [(i, f"http://a.example/{i}", f"<p>{i % 4}</p>" * 60 * (1 + i % 4)) for i in range(40)]
    pages = spark.createDataFrame(rows, "id long, url string, payload string").withColumn("captured", F.timestamp_seconds("id"))
    path = new_output_dir(spark, "archive")
    web_archive.write_archive(pages.coalesce(1), path, file_bytes=10_000)
    files = {r.path.rsplit("/", 1)[-1]: r.content for r in spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).collect()}
    assert len(files) > 1
    for r in web_archive.read_archive(spark, path).collect():
        archive = gzip.open(io.BytesIO(files[r.run]))
        archive.seek(r.offset)
        fields, _, payload = next(web_archive.parse_records(archive))
        assert fields["WARC-Target-URI"] == r.url == rows[r.id][1]
        assert payload.decode() == (rows[r.id][2] if r.record_type == "response" else "")
        assert ("WARC-Profile" in fields) == (r.record_type == "revisit") == (r.id >= 4)


def test_loser_tree_merges_any_runs():
    rng = random.Random(1)
    for n in range(9):
        runs = [sorted((rng.randint(0, 20),) for _ in range(rng.randint(0, 8))) for _ in range(n)]
        assert list(web_archive.LoserTree(runs)) == sorted(x for r in runs for x in r)


def test_mix_reaches_its_targets(spark):
    rng = random.Random(2)
    sources = ["a"] * 300 + ["b"] * 40 + ["c"] * 60 + [None] * 20
    texts = [" ".join(["w"] * rng.randint(0, 900)) for _ in sources] + [None, " "]
    docs = spark.createDataFrame([(i, t, s) for i, (t, s) in enumerate(zip(texts, [*sources, "a", "d"]))], "doc_id long, text string, source string")
    found = mixing.mix_documents(docs).collect()
    assert len(found) == len(texts) and sorted(found) == sorted(mixing.mix_documents(docs).collect())
    size = {s: sum(r["size"] for r in found if r.source == s) for s in {r.source for r in found}}
    taken = {s: sum(r.taken for r in found if r.source == s) for s in size}
    order = sorted((s for s in size if s is not None)) + [None]
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    target, free = {s: 2.0 * size[s] for s in size}, set(size)
    while free:
        level = (1.5 * sum(size.values()) - sum(target[s] for s in size if s not in free)) / sum(weight[s] for s in free)
        full = {s for s in free if level * weight[s] > 2 * size[s]}
        if not full:
            target |= {s: level * weight[s] for s in free}
            break
        free -= full
    for r in found:
        assert r["size"] == len(WORD.findall(texts[r.doc_id] or "")) and 0 <= r.taken <= 2 * r["size"]
        assert abs(r.target - target[r.source]) < 1e-6 * max(1, r.target)
    assert all(abs(taken[s] - target[s]) <= 0.05 * target[s] + 300 for s in size)
    words = mixing.mixed_texts(docs).select(F.sum(mixing.word_count("text"))).first()[0]
    assert words == sum(taken.values())


def test_small_sources_get_their_share(spark):
    sized = spark.createDataFrame([("a", 40_000_000), ("b", 30_000_000), ("c", 20_000)], "source string, size long")
    targets = mixing.source_targets(sized, (3, 1, 2), 1.5).localCheckpoint()
    taken = {r.source: 128 * r["count"] for r in mixing.draw_slots(targets).groupBy("source").count().collect()}
    for r in targets.collect():
        assert abs(taken.get(r.source, 0) - r.target) < 0.2 * r.target


def test_scrambled_indexes_are_permutations(spark):
    for n in (1, 2, 3, 10, 997, 4096):
        found = spark.range(n).select(mixing._scrambled(F.col("id"), F.lit(n).cast("long"), F.lit(7)).alias("x")).collect()
        assert sorted(r.x for r in found) == list(range(n))


def test_tree_marginals_are_exact():
    rng = np.random.default_rng(0)
    parents = np.array([-1, 0, 0, 1, 1, 2])
    rows = (rng.random((6, page_text.N_FEATURES)) < 0.3).astype(float)
    model = page_text.TreeModel(rng.normal(size=page_text.N_FEATURES), rng.normal(size=(2, 2, 2)))
    kind, total = page_text.marked(rows), np.zeros((6, 2))
    for state in range(64):
        y = [state >> i & 1 for i in range(6)]
        weight = np.exp(sum(rows[i] @ model.weights * y[i] for i in range(6)) + sum(model.pairs[kind[i], y[parents[i]], y[i]] for i in range(1, 6)))
        total[np.arange(6), y] += weight
    np.testing.assert_allclose(np.exp(model.marginals(rows, parents)[0]), total / total.sum(axis=1, keepdims=True), rtol=1e-9)


def test_drawings_and_formulas_leave_the_text_around_them():
    pages = {
        '<p>One <svg class="icon"/> two</p><p>three': ["One two", "three"],
        "<p>One <svg><title>Icon</title><text>x</text></svg> two</p><p>three": ["One two", "three"],
        "<p>One <svg><path d='M0 0'></p><p>three": ["One", "three"],
        "<p>So <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x = 2</annotation></math> holds": ["So x=2 holds"],
        "<p>One <math/> two</p><p>three": ["One two", "three"],
        "<p>One <object data='a'/> two <object>No player</object></p><p>three": ["One two", "three"],
        "<p>One <object data='a'> two</p><p>three": ["One two", "three"],
    }
    for source, runs in pages.items():
        assert [text for _, text in page_text.parse_page(source).runs] == runs


def test_angle_brackets_in_text_and_long_objects():
    pages = {
        "<p>One</p> < 5 people came": ["One", "< 5 people came"],
        "<3 you all": ["<3 you all"],
        "<p>One</p>two <a href='x": ["One", "two"],
        f"<p>One <object data='a'>{'x ' * 30_000}</object> two": ["One two"],
        "<p>a < b and c > d</p>": ["a < b and c > d"],
    }
    for source, runs in pages.items():
        assert [text for _, text in page_text.parse_page(source).runs] == runs
    for part in ("<x ", "<a ", "<object>", "a<b "):  # time grows with the length alone
        started = time.monotonic()
        page_text.parse_page(part * 250_000)
        assert time.monotonic() - started < 20


def test_main_text_of_pages(spark):
    model = page_text.train_tree_model(labelled_pages(200), steps=300)
    right = every = 0
    for page, labels in labelled_pages(60, seed=99):
        alone, _ = model.marginals(page_text.features(page), np.array(page.parents))
        right, every = right + ((alone[:, 1] > alone[:, 0]) == labels).sum(), every + len(labels)
    assert right > 0.95 * every
    article = "<h1>Tide &amp; time</h1><p><b>Be.<br>So<p>The sea\n rose, and  we<i>nt</i> on.</p><div class='ad'>Buy!</div>"
    pages = [f"<html><body><nav><ul><li><a href='/'>Home</a></ul></nav><article>{article}</article><footer>(c)</footer>", None, "", "<script>x='<p>no</p>'</script>"]
    rows = spark.createDataFrame([(i, p, "clash") for i, p in enumerate(pages)], "page_id long, html string, text string")
    found = page_text.extract_main_text(rows, model).orderBy("page_id").collect()
    assert [r.text for r in found] == ["Tide & time Be. So The sea rose, and went on.", "", "", ""]
    assert not page_text.extract_main_text(rows.where("false"), model).collect()
