"""Language identification by a bidirectional gated recurrent network over bytes.

One network reads a text's UTF-8 bytes forwards, another backwards; their
states at each byte give that position's language probabilities, and a
document's probabilities are the mean over its positions. Texts are read in
segments of ``SEGMENT`` bytes, each from a fresh state, so that many are
processed side by side. The weights are trained in numpy by backpropagation
through time, on a bounded sample collected to Spark's driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.llm.sampling import labelled_sample
from changeflow.llm.text import as_string, text_slices

SEGMENT = 128
HIDDEN = 12
LANES = 2048
UNDETERMINED = "und"


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class ByteGru:
    """Weights of both directions and of the position labels, and their use."""

    def __init__(self, languages: Sequence[str], hidden: int = HIDDEN, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.languages = list(languages)
        draw = lambda *shape, scale: rng.normal(0, scale, shape).astype(np.float32)
        self.weights = {"bias": np.zeros(len(languages), np.float32)}
        for way in ("ahead", "back"):
            self.weights |= {
                f"{way}_in": draw(256, 3 * hidden, scale=0.3),
                f"{way}_state": draw(hidden, 3 * hidden, scale=hidden**-0.5),
                f"{way}_out": draw(hidden, len(languages), scale=hidden**-0.5),
            }

    def _states(self, way: str, segments: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States after each byte; ``segments`` has one row per time step."""
        into, own = self.weights[f"{way}_in"], self.weights[f"{way}_state"]
        hidden = own.shape[0]
        steps = range(len(segments)) if way == "ahead" else range(len(segments) - 1, -1, -1)
        state = np.zeros((segments.shape[1], hidden), np.float32)
        out = np.empty((*segments.shape, hidden), np.float32)
        for t in steps:
            given, carried = into[segments[t]], state @ own
            gates = _sigmoid(given[:, : 2 * hidden] + carried[:, : 2 * hidden])
            update, reset = gates[:, :hidden], gates[:, hidden:]
            new = np.tanh(given[:, 2 * hidden :] + reset * carried[:, 2 * hidden :])
            if keep is not None:
                keep.append((t, state, update, reset, new, carried[:, 2 * hidden :]))
            state = new + update * (state - new)
            out[t] = state
        return out

    def _probabilities(self, ahead: np.ndarray, back: np.ndarray) -> np.ndarray:
        scores = ahead @ self.weights["ahead_out"]  # changed in place: copies would be as large as the states
        scores += back @ self.weights["back_out"]
        scores += self.weights["bias"]
        scores -= scores.max(axis=-1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=-1, keepdims=True)
        return scores

    def label(self, segments: np.ndarray) -> np.ndarray:
        """Language probabilities of every position of time-major byte segments."""
        return self._probabilities(self._states("ahead", segments), self._states("back", segments))

    def gradients(self, segments: np.ndarray, filled: np.ndarray, labels: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean cross-entropy over the filled positions and its gradient, through time."""
        kept: dict[str, list] = {"ahead": [], "back": []}
        states = {way: self._states(way, segments, kept[way]) for way in kept}
        found = self._probabilities(states["ahead"], states["back"])
        weight = (filled / filled.sum()).astype(np.float32)
        right = np.take_along_axis(found, labels[None, :, None], axis=2)[..., 0]
        loss = float(-(np.log(right + 1e-9) * weight).sum())
        found[:, np.arange(len(labels)), labels] -= 1
        found *= weight[..., None]
        slopes = {"bias": found.sum(axis=(0, 1))}
        for way, steps in kept.items():
            own, outer = self.weights[f"{way}_state"], self.weights[f"{way}_out"]
            hidden = own.shape[0]
            into = np.zeros_like(self.weights[f"{way}_in"])
            slopes[f"{way}_out"] = np.tensordot(states[way], found, axes=((0, 1), (0, 1)))
            slopes[f"{way}_state"] = np.zeros_like(own)
            flow = np.zeros((segments.shape[1], hidden), np.float32)
            for t, before, update, reset, new, carried in reversed(steps):
                flow = flow + found[t] @ outer.T
                to_new = flow * (1 - update) * (1 - new * new)
                to_update = flow * (before - new) * update * (1 - update)
                to_reset = to_new * carried * reset * (1 - reset)
                to_given = np.concatenate([to_update, to_reset, to_new], axis=1)
                to_carried = np.concatenate([to_update, to_reset, to_new * reset], axis=1)
                np.add.at(into, segments[t], to_given)
                slopes[f"{way}_state"] += before.T @ to_carried
                flow = flow * update + to_carried @ own.T
            slopes[f"{way}_in"] = into
        return loss, slopes

    def fit(self, segments: np.ndarray, lengths: np.ndarray, labels: np.ndarray, steps: int, batch: int = 128, rate: float = 0.02, seed: int = 0) -> ByteGru:
        """Adam over random batches of segments (one per row), drawn evenly from the languages."""
        rng = np.random.default_rng(seed)
        by_label = [np.flatnonzero(labels == k) for k in np.unique(labels)]
        mean = {k: np.zeros_like(w) for k, w in self.weights.items()}
        square = {k: np.zeros_like(w) for k, w in self.weights.items()}
        for step in range(1, steps + 1):
            rows = np.array([rng.choice(by_label[k]) for k in rng.integers(len(by_label), size=batch)])
            filled = np.arange(segments.shape[1])[:, None] < lengths[rows]
            _, slopes = self.gradients(segments[rows].T, filled, labels[rows])
            norm = np.sqrt(sum(float((g * g).sum()) for g in slopes.values()))
            for k, g in slopes.items():
                g = g * min(1.0, 1.0 / (norm + 1e-9))
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                fix = rate * (1 - step / (steps + 1)) / (1 - 0.9**step)
                self.weights[k] -= fix * mean[k] / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)
        return self


def cut_segments(texts: Sequence[bytes], width: int = SEGMENT) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All bytes of the texts as rows of ``width``, the rows' lengths and their text's number."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    rows = -(-sizes // width)
    joined = np.frombuffer(b"".join(t + bytes(-len(t) % width) for t in texts), np.uint8).reshape(-1, width)
    owner = np.repeat(np.arange(len(texts)), rows)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(rows) - rows, rows)
    return joined, np.minimum(width, sizes[owner] - place * width), owner


def train_language_model(labelled: DataFrame, per_language: int = 250, steps: int = 250, hidden: int = HIDDEN) -> ByteGru:
    """Fit a network on about ``per_language`` texts of each language of ``labelled (text, lang)``.

    Rows with a null or empty text or a null language are not learned from.
    Without any labelled row the model knows no language and predicts none.
    """
    rows = labelled_sample(labelled.select("text", "lang").where("text <> '' and lang is not null"), "lang", per_language)
    languages = sorted({r.lang for r in rows})
    model = ByteGru(languages, hidden)
    if len(languages) < 2:
        return model
    segments, lengths, owner = cut_segments([r.text.encode() for r in rows], SEGMENT // 2)
    labels = np.array([languages.index(r.lang) for r in rows])[owner]
    return model.fit(segments, lengths, labels, steps)


def _pooled(model: ByteGru, texts: Sequence[bytes]) -> np.ndarray:
    segments, lengths, owner = cut_segments(texts)
    total = np.zeros((len(texts), len(model.languages)))
    for start in range(0, len(owner), LANES):
        rows = slice(start, start + LANES)
        found = model.label(np.ascontiguousarray(segments[rows].T))
        short = lengths[rows] < SEGMENT
        found[:, short] *= (np.arange(SEGMENT)[:, None] < lengths[rows][short])[..., None]
        np.add.at(total, owner[rows], found.sum(axis=0))
    return total / np.maximum(1, np.fromiter(map(len, texts), np.int64, len(texts)))[:, None]


def identify_languages(documents: DataFrame, model: ByteGru, text_column: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row, from its whole text.

    ``score`` is the mean probability of the predicted language over all
    bytes. A text that is null or has no letter is ``und`` with score 0; so is
    every text if the model knows no language. Other columns pass through,
    replaced if they have these names.
    """
    documents = documents.drop("lang_pred", "score")
    names = documents.columns
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema.fields)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in text_slices(batches, text_column):
            texts = as_string(batch.column(text_column))
            readable = pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False) & bool(known.languages)
            best, score = np.zeros(len(texts), int), np.zeros(len(texts))
            if readable.any():
                found = _pooled(known, [t.encode() for t in texts.filter(pa.array(readable)).to_pylist()])
                best[readable], score[readable] = found.argmax(axis=1), found.max(axis=1)
            named = [known.languages[k] if ok else UNDETERMINED for k, ok in zip(best, readable)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(named, pa.string()), pa.array(np.minimum(score, 1.0))], names=[*names, "lang_pred", "score"])

    return documents.mapInArrow(run, f"{schema}, lang_pred string, score double")
