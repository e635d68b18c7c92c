"""Byte-pair encoding by an automaton over tokens instead of repeated merging.

A token sequence is the encoding of a word exactly if no merge would apply
across any two neighbours. The merges are compiled one after another: merging
``u v`` into ``w`` adds a gadget that takes the arc ``v`` away from the state
after ``u`` and gives ``w`` the arcs that ``v`` had until then. States share
what they have in common: the state after ``w`` holds its own gadget arcs and
falls back to the state after ``v`` as it stood when ``w`` was made.

A word is encoded by walking the automaton, longest arc first; exactly one
walk consumes the whole word. Decoding emits the labels of the arcs.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from changeflow.llm.text import as_string, text_slices

END = "</w>"
#: Contractions, runs of letters, single digits and runs of other characters.
WORD_PARTS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: Pieces of text and words remembered by one task (some 200 MB).
CACHED_PIECES, CACHED_WORDS = 250_000, 700_000


def _byte_symbols() -> dict[int, str]:
    """The character standing for each byte: printable Latin-1 for itself, others from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + k) for k, b in enumerate(other)}


class MergeAutomaton:
    """The compiled merges of one vocabulary with word-end tokens (``...</w>``)."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        self.inner = {t: i for t, i in vocabulary.items() if not t.endswith(END)}
        self.final = {t[: -len(END)]: i for t, i in vocabulary.items() if t.endswith(END)}
        self.reach: dict[str, int] = {}  # by their first four symbols: the longest tokens
        for token in (*self.inner, *self.final):
            for start in {token[:4], token[:3]}:
                self.reach[start] = max(min(len(token), 3 if len(start) < 4 else len(token)), self.reach.get(start, 0))
        size = max(vocabulary.values()) + 1
        self.made = [-1] * size  # the step that made each token
        self.first: list[int | None] = [None] * size
        self.last: list[int | None] = [None] * size
        self.removed: list[dict[int, int]] = [{} for _ in range(size)]  # per state: arc -> step that took it away
        for step, (left, right) in enumerate(merges):
            u, v, w = vocabulary[left], vocabulary[right], vocabulary[left + right]
            self.removed[u].setdefault(v, step)
            self.made[w], self.first[w], self.last[w] = step, u, v
        self.arcs: dict[int, bool] = {}

    def has_arc(self, state: int, token: int) -> bool:
        """Whether ``token`` may follow the token that led to ``state``."""
        key = state << 32 | token
        found = self.arcs.get(key)
        if found is None:
            found = self.arcs[key] = self._find_arc(state, token)
        return found

    def _find_arc(self, state: int, token: int) -> bool:
        at, until = state, len(self.made) * 2
        while at is not None:
            gadget, part, before = self.removed[at], token, len(self.made) * 2
            while part is not None:
                step = gadget.get(part)
                if step is not None and step < until and step <= before:
                    return False
                before, part = self.made[part], self.first[part]
            until, at = self.made[at], self.last[at]
        return True

    def walk(self, word: str) -> list[int]:
        """The tokens of one word, given in byte symbols."""
        n, inner, reach, arcs = len(word), self.inner.get, self.reach.get, self.arcs.get
        path, ends, start, state = [], [0], 0, 0
        dead: set[int] = set()
        length = reach(word[:4]) or reach(word[:3], 2)
        while start < n:
            if start + length >= n:
                stop, token = n, self.final.get(word[start:])
                length = n - start
            else:
                stop = start + length
                token = inner(word[start:stop])
            while token is None or stop in dead or (path and not (self.has_arc(state, token) if (known := arcs(state << 32 | token)) is None else known)):
                length -= 1
                if not length:
                    break
                stop = start + length
                token = inner(word[start:stop])
            if length:
                path.append(token)
                ends.append(stop)
                start, state = stop, token
                length = reach(word[start : start + 4]) or reach(word[start : start + 3], 2)
            elif not path:
                raise ValueError(f"no encoding of {word!r}")
            else:  # nothing fits here: take back the last arc and try a shorter one
                dead.add(start)
                path.pop()
                ends.pop()
                start, length = ends[-1], start - ends[-1]
                state = path[-1] if path else 0
        return path


class WordEncoder(dict):
    """Token ids, as little-endian 32-bit integers, of white-space-free pieces of text, found once each."""

    def __init__(self, tokenizer_file: str):
        import regex

        with open(tokenizer_file, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.automaton = MergeAutomaton(model["vocab"], [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        every = model["vocab"] | self.special
        self.labels = [""] * (max(every.values()) + 1)
        for token, i in every.items():
            self.labels[i] = token
        self.packed = [i.to_bytes(4, "little") for i in range(len(self.labels))]
        self.parts = regex.compile(WORD_PARTS).findall
        self.symbols = _byte_symbols()
        self.known: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        text = unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower()
        found = self[piece] = b"".join(map(self._part, self.parts(text)))
        return found

    def _part(self, part: str) -> bytes:
        found = self.known.get(part)
        if found is None:
            word = part if part.isascii() and part.isprintable() else "".join(map(self.symbols.__getitem__, part.encode()))
            found = self.known[part] = b"".join(map(self.packed.__getitem__, self.automaton.walk(word)))
        return found

    def _plain(self, text: str) -> bytes:
        # str.split also splits at U+001C-001F, which are not white space to the tokenizer
        pieces = re.split(r"[^\S\x1c-\x1f]+", text) if re.search("[\x1c-\x1f]", text) else text.split()
        return b"".join(map(self.__getitem__, pieces))

    def encode(self, text: str) -> bytes:
        if len(self) > CACHED_PIECES:
            self.clear()
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
            self.automaton.arcs.clear()
        if self.special_pattern is None or not self.special_pattern.search(text):
            return self._plain(text)
        return b"".join(
            self.packed[self.special[x]] if x in self.special else self._plain(x) for x in self.special_pattern.split(text)
        )

    def decode(self, ids: bytes) -> str:
        return " ".join(map(self.labels.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode_texts(documents: DataFrame, tokenizer_file: str, text_column: str = "text", decode: bool = False) -> DataFrame:
    """Add ``token_ids`` and, if asked for, their ``decoded`` text to every row.

    ``tokenizer_file`` is a ``tokenizers`` JSON file of a lower-casing BPE
    vocabulary with word ends, readable on every executor. ``token_ids`` holds
    little-endian unsigned 32-bit integers, as the tokenizers library gives
    them without added special tokens; special tokens written out in a text
    are encoded as such. ``decoded`` is what the library's ``decode`` returns
    with special tokens kept: token labels joined by spaces. A null or empty
    text has no tokens. Other columns pass through; ones already called
    ``token_ids`` or ``decoded`` are replaced.
    """
    added = ["token_ids binary", *["decoded string"] * decode]
    documents = documents.drop(*(x.split()[0] for x in added if x.split()[0] != text_column))
    names = documents.columns
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer_file)  # ends with the task: the worker may go on to other work, which needs the memory
        for batch in text_slices(batches, text_column, 4 << 20):
            ids = [encoder.encode(t) for t in as_string(batch.column(text_column)).to_pylist()]
            columns = [pa.array(ids, pa.binary()), *[pa.array(map(encoder.decode, ids), pa.string())] * decode]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names=[*names, *(x.split()[0] for x in added)])

    return documents.mapInArrow(run, ", ".join([schema, *added]))
