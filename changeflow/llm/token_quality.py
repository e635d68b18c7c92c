"""Quality rules from a public tokenizer: how well its vocabulary fits a text.

Prose in a language the vocabulary knows needs few tokens: each covers
several characters, few fall back to single bytes, and the tokens vary. Junk
(symbols on every word, shouting, tables of fragments, one line over and
over) leaves those bands. The measures are

- ``chars_per_token``: characters in words per token;
- ``byte_share``: share of tokens that stand for a single raw byte;
- ``token_entropy``: Shannon entropy of the text's tokens, in bits.

Fixed bands hold per script; narrower limits of all three are taken from the
corpus itself, per language and length of text: the longer a text, the higher
its entropy and the closer its measures lie to those of its language.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.llm.text import Words, as_string, hash_strings, mix, split_lines, split_words, sums, text_slices, windows


@dataclass(frozen=True)
class Band:
    """Limits outside which a text is rejected."""

    min_chars_per_token: float
    max_chars_per_token: float
    max_byte_share: float
    min_token_entropy: float


#: Scripts by the pattern of their letters. A text has the script of most of its letters.
SCRIPTS = {
    "latin": r"\p{Latin}",
    "cyrillic": r"\p{Cyrillic}",
    "greek": r"\p{Greek}",
    "arabic": r"\p{Arabic}",
    "hebrew": r"\p{Hebrew}",
    "han": r"\p{Han}|\p{Hiragana}|\p{Katakana}",
    "hangul": r"\p{Hangul}",
    "devanagari": r"\p{Devanagari}",
}
BANDS = {
    "latin": Band(1.5, 9.0, 0.10, 4.0),
    "cyrillic": Band(1.2, 9.0, 0.20, 4.0),
    "greek": Band(0.8, 9.0, 0.40, 3.5),
    "arabic": Band(0.7, 9.0, 0.40, 3.5),
    "hebrew": Band(0.7, 9.0, 0.40, 3.5),
    "han": Band(0.3, 9.0, 0.85, 3.5),
    "hangul": Band(0.3, 9.0, 0.90, 3.5),
    "devanagari": Band(0.4, 9.0, 0.70, 3.5),
    "other": Band(0.2, 9.0, 1.00, 3.0),
}
SYMBOLS = "#*$%&|<>"
#: How far outside the quartiles of its language a measure may lie: so many interquartile ranges, and the least width that counts as one.
REACH = {"chars_per_token": (3.0, 0.04), "byte_share": (2.0, 0.05), "token_entropy": (1.5, 0.1)}
#: Distinct texts of one language and length that limits of their own need; fewer are held to those of the whole language.
MIN_TEXTS = 50

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_tokens long, chars_per_token double, byte_share double, token_entropy double, script string, text_key long"
)


@lru_cache(maxsize=1)
def _tokenizer(model_file: str):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    return model, np.fromiter((model.is_byte(i) for i in range(model.get_piece_size())), bool)


@lru_cache(maxsize=1)
def _script_of_code_point() -> np.ndarray:
    """The number of the script of every code point's letter; ``len(SCRIPTS)`` for none."""
    import regex

    every = "".join(chr(c) if not 0xD800 <= c < 0xE000 else " " for c in range(0x110000))
    table = np.full(len(every), len(SCRIPTS), np.uint8)
    for k, pattern in enumerate(SCRIPTS.values()):
        for run in regex.finditer(f"(?:{pattern})+", every):
            table[run.start() : run.end()] = k
    return table


def _word_facts(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Characters and symbols of each distinct word, and its letters by script."""
    codes = np.frombuffer("".join(vocabulary.to_pylist()).encode("utf-32-le"), np.uint32)
    lengths = pc.utf8_length(vocabulary).to_numpy(zero_copy_only=False).astype(np.int64)
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    symbol = np.isin(codes, np.frombuffer(SYMBOLS.encode("utf-32-le"), np.uint32))
    script = _script_of_code_point()[codes]
    present = np.flatnonzero(np.bincount(script, minlength=len(SCRIPTS))[: len(SCRIPTS)])
    letters = np.zeros((len(SCRIPTS), len(vocabulary)), np.int64)
    for k in present:
        letters[k] = sums((script == k).astype(np.int64), bounds)
    return np.vstack([lengths, sums(symbol.astype(np.int64), bounds)]), letters


def _repeated_words(ids: np.ndarray, bounds: np.ndarray, documents: np.ndarray) -> np.ndarray:
    """Per document, words lying in a 3-word window that the document holds twice or more."""
    n = len(bounds) - 1
    if len(ids) < 3:
        return np.zeros(n, np.int64)
    inside = documents[2:] == documents[:-2]
    wide = ids.astype(np.uint64)
    key = mix(mix((wide[:-2] << np.uint64(32)) | wide[1:-1]) ^ ((documents[2:].astype(np.uint64) << np.uint64(32)) | wide[2:]))
    ordered = np.sort(key[inside])
    again = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(again):
        return np.zeros(n, np.int64)
    at = np.minimum(np.searchsorted(again, key), len(again) - 1)
    hit = inside & (again[at] == key)
    covered = np.zeros(len(ids), bool)
    for k in range(3):
        covered[k : len(ids) - 2 + k] |= hit
    return sums(covered.astype(np.int64), bounds)


def _text_keys(words: Words) -> np.ndarray:
    """The smallest hash of five words in a row, per document: equal for copies, and for most copies with a few changes."""
    runs, bounds = windows(hash_strings(words.vocabulary)[words.ids], words.bounds, 5)
    keys, some = np.zeros(len(bounds) - 1, np.uint64), np.diff(bounds) > 0
    if some.any():
        keys[some] = np.minimum.reduceat(runs, bounds[:-1][some])
    return keys.view(np.int64)


def _duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = split_lines(texts)
    filled = pc.not_equal(pc.ascii_trim_whitespace(lines.vocabulary), "").to_numpy(zero_copy_only=False)
    key = lines.documents * np.int64(len(lines.vocabulary) + 1) + lines.ids
    key = key[filled[lines.ids]]
    documents = len(lines.bounds) - 1
    every = np.bincount(key // (len(lines.vocabulary) + 1), minlength=documents)
    once = np.bincount(np.unique(key) // (len(lines.vocabulary) + 1), minlength=documents)
    return every - once


def _entropy(tokens: np.ndarray, n_tokens: np.ndarray, n_pieces: int) -> np.ndarray:
    """Entropy in bits of each document's tokens, given document after document."""
    key = np.repeat(np.arange(len(n_tokens)) * n_pieces, n_tokens)
    key += tokens
    key.sort()
    edge = np.flatnonzero(np.concatenate([np.ones(min(1, len(key)), bool), key[1:] != key[:-1]]))
    count = np.diff(np.concatenate([edge, [len(key)]]))
    weighted = np.bincount(key[edge] // n_pieces, weights=count * np.log2(np.maximum(count, 1)), minlength=len(n_tokens))
    some = np.maximum(n_tokens, 1)
    return np.where(n_tokens > 0, np.log2(some) - weighted / some, 0.0)


def _measure(texts: pa.Array, model_file: str) -> list[np.ndarray | pa.Array]:
    model, is_byte = _tokenizer(model_file)
    words = split_words(texts)
    facts, letters = _word_facts(words.vocabulary)
    pieces = model.encode(words.vocabulary.to_pylist(), num_threads=1)
    lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
    flat = np.fromiter(chain.from_iterable(pieces), np.int32, int(lengths.sum()))
    first = np.concatenate([[0], np.cumsum(lengths)])

    per_word = lengths[words.ids]
    stops = np.cumsum(per_word)
    at = np.repeat(first[words.ids] - (stops - per_word), per_word)
    at += np.arange(len(at))
    n_tokens = sums(per_word, words.bounds)
    n_bytes = sums(sums(is_byte[flat].astype(np.int64), first)[words.ids], words.bounds)
    chars, symbols = (sums(fact[words.ids], words.bounds) for fact in facts)
    by_script = np.stack([sums(x[words.ids], words.bounds) if x.any() else np.zeros(len(texts), np.int64) for x in letters])
    script = np.where(by_script.max(axis=0) > 0, by_script.argmax(axis=0), len(SCRIPTS))
    some = np.maximum(n_tokens, 1)
    return [
        words.counts, chars, symbols, _duplicate_lines(texts), _repeated_words(words.ids, words.bounds, words.documents),
        n_tokens, chars / some, n_bytes / some, _entropy(flat[at], n_tokens, len(is_byte)),
        pa.array(np.array([*SCRIPTS, "other"])[script].tolist(), pa.string()), _text_keys(words),
    ]


def measure_texts(documents: DataFrame, model_file: str, id_column: str = "doc_id", text_column: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """Word, line and token measures of every whole text.

    ``model_file`` is a SentencePiece model with byte fallback, readable on
    every executor; each word is encoded by itself. A null text measures as
    an empty one: no words, no tokens, entropy 0. Repeated rows are measured
    each; columns other than the id and those of ``keep`` are dropped.
    """
    narrow = documents.select(id_column, *keep, F.col(text_column).alias("_text"))
    kept = [f for f in narrow.schema.fields if f.name != "_text"]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept) + ", " + MEASURES
    names = [x.split()[0] for x in MEASURES.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "_text"):
            measured = _measure(as_string(batch.column("_text")), model_file)
            yield pa.RecordBatch.from_arrays(
                [batch.column(f.name) for f in kept] + [x if isinstance(x, pa.Array) else pa.array(x) for x in measured],
                names=[f.name for f in kept] + names,
            )

    return narrow.mapInArrow(run, schema)


def _length_class():
    """Texts from one power of two tokens to the next are of one length."""
    return F.floor(F.log2(F.greatest("n_tokens", F.lit(1)))).cast("int")


def corpus_bands(measured: DataFrame, group: str) -> DataFrame:
    """Limits of the token measures for each value of ``group``, by length of text, from its distinct texts.

    The limits lie outside the quartiles of the texts that pass the base
    rules, as far as ``REACH`` says: junk that is a minority of its language
    falls outside, whatever the language's own fertility is. Texts with one
    ``text_key`` count once, so copies do not narrow the limits. One row per
    group value, with a map from length class to limits; class -1 holds for
    every length.
    """
    texts = (
        measured.where(~base_failed() & F.col(group).isNotNull())
        .groupBy(F.col(group).alias("_group"), "text_key")
        .agg(*(F.min(x).alias(x) for x in ("n_tokens", *REACH)))
        .withColumn("_length", F.explode(F.array(F.lit(-1), _length_class())))
    )
    quartiles = texts.groupBy("_group", "_length").agg(F.count("*").alias("n"), *(F.percentile_approx(x, [0.25, 0.75], 10_000).alias(x) for x in REACH))

    def limit(measure: str, side: int):
        times, least = REACH[measure]
        low, high = F.col(measure)[0], F.col(measure)[1]
        return (high if side > 0 else low) + side * times * F.greatest(high - low, F.lit(least))

    limits = F.struct(
        limit("chars_per_token", -1).alias("min_chars"), limit("chars_per_token", 1).alias("max_chars"),
        limit("byte_share", 1).alias("max_bytes"), limit("token_entropy", -1).alias("min_entropy"),
    )
    enough = quartiles.where((F.col("_length") < 0) | (F.col("n") >= MIN_TEXTS))
    return enough.groupBy("_group").agg(F.map_from_entries(F.collect_list(F.struct("_length", limits))).alias("_limits"))


def base_failed():
    """Texts too short to judge (under 50 words) or over half in repeated 3-word windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def judge(measured: DataFrame, bands: Mapping[str, Band] = BANDS, group: str | None = None) -> DataFrame:
    """Add ``base_failed``, ``rejected_by`` and ``kept`` to measured texts.

    A text that passes the base rules is kept if its measures lie in the band
    of its script and, with ``group`` (a language column, say), also in the
    limits of ``corpus_bands``. ``rejected_by`` names the first measure
    outside. A null group value has no such limits. ``measured`` is read twice
    then: pass a stored or checkpointed table.
    """
    chars, own = F.col("chars_per_token"), lambda name: F.lit(None)
    if group:
        limits = corpus_bands(measured, group)
        measured = measured.join(limits, F.col(group) == F.col("_group"), "left").withColumn(
            "_own", F.coalesce(F.try_element_at("_limits", _length_class()), F.try_element_at("_limits", F.lit(-1)))
        )
        own = lambda name: F.col("_own")[name]
    reason = F.lit(None).cast("string")
    for script, band in bands.items():
        reason = F.when(
            F.col("script") == script,
            F.when((chars < band.min_chars_per_token) | (chars < own("min_chars")), "chars_per_token low")
            .when((chars > band.max_chars_per_token) | (chars > own("max_chars")), "chars_per_token high")
            .when((F.col("byte_share") > band.max_byte_share) | (F.col("byte_share") > own("max_bytes")), "byte_share high")
            .when((F.col("token_entropy") < band.min_token_entropy) | (F.col("token_entropy") < own("min_entropy")), "token_entropy low"),
        ).otherwise(reason)
    judged = measured.withColumns({"base_failed": base_failed(), "rejected_by": F.when(~base_failed(), reason)})
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("rejected_by").isNull()).drop("_group", "_limits", "_own")
