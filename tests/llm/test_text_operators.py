"""Operators that read texts, against plain versions or exact round trips. All texts are made up for the tests."""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from changeflow.llm import compression_quality, language_id, merge_automaton, pseudonyms, spot_signatures, token_quality
from changeflow.llm.sampling import held_out
from changeflow.llm.text import as_string, split_words, text_slices
from changeflow.session import configure

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD_TEXTS = [
    None, "", " \n\t ", "one", "a b c d e f a b c d e f", "x\n\nx\ny\n x", "Ünï\x0bcödé ＃ $ |<>|", "日本語 の テスト", "a\x1cb  c", "<|endoftext|> I'M o'clock's 123",
    "long " * 3000, "ΣΑΣ İ ß 😀👍🏽", "same words same words same words",
]


def documents(spark, texts, **columns):
    rows = [(i, t, *(v[i] for v in columns.values())) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string" + "".join(f", {c} string" for c in columns))


def test_words_of_sliced_batches():
    texts = [f"Zeile {i} für\tÄpfel  {'x' * (i % 50)} " for i in range(500)]
    batch = pa.RecordBatch.from_arrays([pa.array(texts)], names=["text"])
    seen = []
    for part in text_slices([batch], "text", 1000):
        words = split_words(pa.compute.ascii_lower(as_string(part.column("text"))))
        vocabulary = words.vocabulary.to_pylist()
        seen += [[vocabulary[k] for k in words.ids[a:b]] for a, b in zip(words.bounds, words.bounds[1:])]
    assert seen == [WORD.findall(t.replace("Z", "z")) for t in texts]


def test_measures_match_plain_counts(spark, tokenizers):
    import sentencepiece

    file = f"{tokenizers}/piece_bpe_32k.model"
    model = sentencepiece.SentencePieceProcessor(model_file=file)
    rows = {r.doc_id: r for r in token_quality.measure_texts(documents(spark, ODD_TEXTS), file).collect()}
    for i, text in enumerate(t or "" for t in ODD_TEXTS):
        words = WORD.findall(text)
        places = {}
        for k in range(len(words) - 2):
            places.setdefault(tuple(words[k : k + 3]), []).append(k)
        lines = [x for x in text.split("\n") if WORD.search(x)]
        tokens = [p for w in words for p in model.encode(w)]
        entropy = -sum(c / len(tokens) * math.log2(c / len(tokens)) for c in Counter(tokens).values())
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)))
        assert r.n_dup_lines == len(lines) - len(set(lines))
        assert r.n_repeat_words == len({k + j for found in places.values() if len(found) > 1 for k in found for j in range(3)})
        assert r.n_tokens == len(tokens) and r.token_entropy == pytest.approx(entropy, abs=1e-9)


MEASURED = "doc_id long, lang string, n_words long, n_repeat_words long, chars_per_token double, byte_share double, token_entropy double, script string, n_tokens long, text_key long"


def test_quality_bands(spark):
    usual = [(i, "en", 100, 0, 4.0 + i % 10 / 50, 0.0, 7.0, "latin") for i in range(100)]
    odd = [(100, "en", 100, 0, 2.5, 0.0, 7.0, "latin"), (101, "en", 100, 0, 4.1, 0.5, 7.0, "latin"), (102, "en", 49, 0, 4.1, 0.0, 7.0, "latin"),
           (103, "en", 100, 51, 4.1, 0.0, 7.0, "latin"), (104, None, 100, 0, 2.5, 0.0, 7.0, "latin")]
    rows = [(*r, 130, r[0]) for r in usual + odd]
    judged = {r.doc_id: r for r in token_quality.judge(spark.createDataFrame(rows, MEASURED), group="lang").collect()}
    assert len(judged) == 105 and all(judged[i].kept for i in [*range(100), 104])
    assert [judged[i].rejected_by for i in (100, 101, 102, 103)] == ["chars_per_token low", "byte_share high", None, None]
    assert [judged[i].base_failed for i in (100, 101, 102, 103)] == [False, False, True, True]


def test_copies_do_not_narrow_the_quality_bands(spark, tokenizers):
    texts = [(i, "en", 100, 0, 4.0 + i % 10 / 50, 0.0, 7.0, "latin", 130, i) for i in range(100)]
    copies = [(i, "en", 100, 0, 4.0, 0.0, 7.0, "latin", 130, 0) for i in range(100, 400)]
    alike = [(i, "de", 100, 0, 4.0 + (i == 400) / 50, 0.0, 7.0, "latin", 130, i) for i in range(400, 500)]
    assert all(r.kept for r in token_quality.judge(spark.createDataFrame(texts + copies + alike, MEASURED), group="lang").collect())

    rng = random.Random(4)
    words = [f"w{i}" for i in range(500)]
    bodies = [" ".join(rng.choices(words, k=200)) for _ in range(20)]
    rows = token_quality.measure_texts(documents(spark, bodies + bodies + [f"{b} end" for b in bodies]), f"{tokenizers}/piece_bpe_32k.model").collect()
    keys = {r.doc_id: r.text_key for r in rows}
    assert len({keys[i] for i in range(20)}) == 20 and all(keys[i] == keys[i + 20] for i in range(20))
    assert sum(keys[i] == keys[i + 40] for i in range(20)) >= 18


def test_quality_rules_agree_with_labels(spark, tokenizers):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    measured = token_quality.measure_texts(docs.repartition(8), f"{tokenizers}/piece_bpe_32k.model", keep=("lang",)).localCheckpoint()
    words = F.split("text", r"\s+")
    share = lambda pattern: F.size(F.filter(words, lambda w: w.rlike(pattern))) / F.size(words)
    kind = F.when(share(r"[&%$#*]{3}$") > 0.5, "symbols").when(share(r"^\|$") > 0.2, "table").otherwise("prose")
    judged = token_quality.judge(measured, group="lang").where(~F.col("base_failed")).join(labels.where(held_out()), "doc_id").join(docs.select("doc_id", kind.alias("kind")), "doc_id")
    kept = {(r.quality, r.kind): r.kept for r in judged.groupBy("quality", "kind").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert kept[1, "prose"] > 0.98 and kept[0, "symbols"] < 0.25 and kept[0, "table"] < 0.15


def test_automaton_encodes_and_decodes_as_the_library(spark, tokenizers):
    from tokenizers import Tokenizer

    file = f"{tokenizers}/word_bpe_49k.json"
    library = Tokenizer.from_file(file)
    rng = random.Random(5)
    pieces = [t.replace("</w>", "") for t in list(library.get_vocab())[:5000]]
    texts = ODD_TEXTS + [" ".join("".join(rng.choices(pieces, k=rng.randint(1, 4))) for _ in range(200)) for _ in range(5)]
    rows = merge_automaton.encode_texts(documents(spark, texts, token_ids=["clash"] * len(texts)), file, decode=True).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        assert np.frombuffer(r.token_ids, "<u4").tolist() == ids
        assert r.decoded == library.decode(ids, skip_special_tokens=False)


def test_pseudonyms_keep_format_and_links(spark):
    # made-up personal data
    texts = ["a 4111 1111 1111 1111, b", "4111111111111111", "4111111111111112", "born 1984-02-29 or 30.02.1999", "10.0.0.256 10.0.0.25", None, "", "x.y@example.com wrote x.y@example.com",
             "+1 (017) 555-0100", "no data, version 1.2.3"]
    rows = {r.doc_id: r for r in pseudonyms.pseudonymize(documents(spark, texts), "key").collect()}
    card = re.sub(r"\D", "", rows[0].text)
    assert card == rows[1].text != texts[1] and re.fullmatch(r"a \d{4} \d{4} \d{4} \d{4}, b", rows[0].text)
    assert sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(card))) % 10 == 0
    assert rows[2].text == texts[2] and rows[3].text.endswith("30.02.1999") and rows[4].text.startswith("10.0.0.256 ")
    assert (rows[5].text, rows[6].text, rows[9].text) == (None, "", texts[9])
    first, second = rows[7].text.split(" wrote ")
    assert first == second != "x.y@example.com" and first.endswith("@example.com")
    assert [rows[i].n_replaced for i in range(10)] == [1, 1, 0, 1, 1, 0, 0, 2, 1, 0]


def test_cards_beside_other_numbers(spark):
    # made-up card numbers
    card, other, short = "4111 1111 1111 1111", "5500 0000 0000 0004", "3782 822463 10005"
    beside = ["{} 01/27", "{} 123", "2 {}", "2027 {}", "{} 2027", "1234 5678 {} 99", "{} 192.168.300.1", "12 {} 7", "{}"]
    texts = [b.format(c) for b in beside for c in (card, card.replace(" ", ""), card.replace(" ", "-"), short)] + [f"{card} {other}", f"{other} 2027 {card} {short}", "6200 0000 0000 0000 000", "1234 5678 1234 5678"]
    rows = {r.doc_id: r for r in pseudonyms.pseudonymize(documents(spark, texts), "key").collect()}
    new = {c: rows[len(texts) - 8 + k].text for k, c in enumerate((card, card.replace(" ", ""), card.replace(" ", "-"), short))}
    assert all(a != b and len(a) == len(b) for a, b in new.items()) and len({re.sub(r"\D", "", v) for v in new.values()}) == 2
    for i, (b, c) in enumerate((b, c) for b in beside for c in new):
        assert (rows[i].text, rows[i].n_replaced) == (b.format(new[c]), 1)
    n = len(texts) - 4
    assert rows[n].text.startswith(new[card] + " ") and other not in rows[n].text and rows[n].n_replaced == 2
    assert rows[n + 1].text.endswith(f" 2027 {new[card]} {new[short]}") and rows[n + 1].n_replaced == 3
    assert rows[n + 2].text != texts[n + 2] and rows[n + 3].text == texts[n + 3]


def test_pseudonyms_are_permutations(spark):
    days = spark.range(36524).select(F.date_format(F.date_add(F.lit("1830-01-01").cast("date"), F.col("id").cast("int")), "yyyy-MM-dd").alias("v"))
    assert days.select(pseudonyms.pseudonym(F.col("v"), "k")).distinct().count() == 36524
    codes = spark.range(1000).select(pseudonyms.permute_symbols(F.lpad(F.col("id").cast("string"), 3, "0"), 10, "k").alias("p"))
    assert sorted(r.p for r in codes.collect()) == [f"{i:03d}" for i in range(1000)]


def test_fingerprints(spark):
    prose = "the quick brown fox jumps over the lazy dog and the old grey cat of a small red house "
    rows = spark.createDataFrame([(1, prose * 3, prose * 3), (2, prose, None), (3, None, ""), (4, "zebra", "zebra"), (5, prose, prose.replace("quick", "slow"))], "doc_id long, a string, b string")
    found = {r.doc_id: r for r in spot_signatures.fingerprint_texts(rows, {"a": "fa", "b": "fb"}, {"alike": ("a", "b")}).collect()}
    assert found[1].alike == found[3].alike == found[4].alike == 1.0 and found[2].alike == 0.0
    assert found[1].fa == found[1].fb and found[3].fa == "" and found[4].fa
    assert 0.3 < found[5].alike < 1.0
    a, b = np.arange(10, dtype=np.uint32), np.arange(5, dtype=np.uint32)
    assert spot_signatures.jaccard(a, b) == 0.5 and spot_signatures.jaccard(a, b, at_least=0.8) == 0.0


def test_network_gradient_and_languages(spark):
    model = language_id.ByteGru(["a", "b"], 3, seed=1)
    model.weights = {k: w.astype(np.float64) for k, w in model.weights.items()}
    segments, filled = np.random.default_rng(0).integers(0, 256, (5, 4)).astype(np.uint8), np.ones((5, 4), bool)
    labels = np.array([0, 1, 1, 0])
    _, slopes = model.gradients(segments, filled, labels)
    for name, slope in slopes.items():
        at, weight = np.unravel_index(np.abs(slope).argmax(), slope.shape), model.weights[name]
        old, sides = weight[at], []
        for step in (1e-2, -1e-2):
            weight[at] = old + step
            sides.append(model.gradients(segments, filled, labels)[0])
        weight[at] = old
        assert slope[at] == pytest.approx((sides[0] - sides[1]) / 2e-2, rel=0.02)

    rng = random.Random(0)
    words = {"xx": "the of and was with that have".split(), "yy": "der und nicht ein für über mit".split()}
    make = lambda lang, n: " ".join(rng.choices(words[lang], k=n))
    train = documents(spark, [make(x, 40) for x in ["xx", "yy"] * 40], lang=["xx", "yy"] * 40)
    fitted = language_id.train_language_model(train, steps=60)
    test = documents(spark, [make("xx", 30), make("yy", 2000), None, "123 !?", ""], lang=["?"] * 5, score=["clash"] * 5)
    found = language_id.identify_languages(test, fitted).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found] == ["xx", "yy", "und", "und", "und"]
    assert all(0 <= r.score <= 1 for r in found)


def test_compression_quality(spark):
    rng = random.Random(0)
    good = lambda: " ".join(rng.choices("morning river quiet garden letter window people answer".split(), k=120))
    bad = lambda: " ".join(rng.choices("WIN!!! $$$cash CLICK### free%%% xxx&&& BUY!!!".split(), k=120))
    texts = [f() for f in (good, bad) * 40]
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(60)] + [(60, None)], "doc_id long, quality int")
    model = compression_quality.train_quality_model(documents(spark, texts), labels)
    found = compression_quality.score_quality(documents(spark, texts[60:] + [None, ""]), model).orderBy("doc_id").collect()
    assert [r.predicted for r in found[:20]] == [1, 0] * 10
    assert found[20].score == found[21].score and 0 <= found[20].score <= 1


def test_empty_tables(spark, tokenizers):
    none = documents(spark, ["x"]).where("false")
    assert not token_quality.measure_texts(none, f"{tokenizers}/piece_bpe_32k.model").collect()
    assert not merge_automaton.encode_texts(none, f"{tokenizers}/word_bpe_49k.json").collect()
    assert not pseudonyms.pseudonymize(none, "k").collect()
    assert not language_id.identify_languages(none, language_id.train_language_model(none.withColumn("lang", F.lit("x")))).collect()
    assert not compression_quality.score_quality(none, compression_quality.fit([], [])).collect()


def test_long_codes_are_refilled_in_one_pass(spark):
    rows = spark.createDataFrame([("ab-cd " * 20_000, "1234" * 20_000), ("aB-c", "DEF"), ("ab-c", "DE1")], "value string, code string")
    found = [r[0] for r in rows.select(pseudonyms._refill(F.col("value"), "a-zA-Z", F.col("code"))).collect()]
    assert found == ["12-34 " * 20_000, "dE-f", "de-1"]


def test_workers_free_the_encoder(spark, tokenizers):
    texts = documents(spark, ["a few words of text"] * 8)
    merge_automaton.encode_texts(texts, f"{tokenizers}/word_bpe_49k.json").collect()

    def held(batches):
        import gc

        for _ in batches:
            yield pa.RecordBatch.from_arrays([pa.array([sum(type(x).__name__ == "WordEncoder" for x in gc.get_objects())])], names=["n"])

    assert texts.mapInArrow(held, "n long").agg(F.max("n")).first()[0] == 0


def test_long_texts_reach_python_in_small_batches(spark):
    configure(spark)

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows]), pa.array([batch.nbytes])], names=["rows", "bytes"])

    texts = spark.range(0, 2000, 1, 1).select(F.repeat(F.lit("two words "), 1000).alias("text"))
    rows, largest = texts.mapInArrow(sizes, "rows long, bytes long").agg(F.sum("rows"), F.max("bytes")).first()
    assert rows == 2000 and largest < 5 << 20
