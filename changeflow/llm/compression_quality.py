"""Text quality by compression: which labelled text helps to compress this one?

One zstandard dictionary is built from text labelled good, one from text
labelled bad. A text is compressed with each, in short pieces so that the
dictionaries matter all along it; the difference of the two sizes, divided by
the text's own, is turned into a probability by a logistic curve fitted on labelled
texts that the dictionaries have not seen.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.llm.sampling import labelled_sample
from changeflow.llm.text import as_string, text_slices

PIECE_BYTES = 1024
DICTIONARY_BYTES = 256 << 10
LEVEL = 3


def _dictionary(texts: Sequence[bytes]) -> bytes:
    """Text to refer back to: an equal share of each example, cut into pieces spread over it."""
    share = max(64, DICTIONARY_BYTES // max(1, len(texts)))
    parts = []
    for text in texts:
        start = max(0, len(text) - share) // 2
        parts.append(text[start : start + share])
    return b"\n".join(parts)[-DICTIONARY_BYTES:]


@dataclass
class CompressionModel:
    """Dictionaries of good and bad text, and the curve from size difference to probability."""

    good: bytes
    bad: bytes
    slope: float = 0.0
    offset: float = 0.0

    def __getstate__(self):
        return {k: self.__dict__[k] for k in ("good", "bad", "slope", "offset")}

    @cached_property
    def _compressors(self):
        import zstandard

        return [
            zstandard.ZstdCompressor(level=LEVEL, dict_data=data, write_content_size=False, write_dict_id=False)
            for text in (self.good, self.bad)
            for data in [zstandard.ZstdCompressionDict(text, dict_type=zstandard.DICT_TYPE_RAWCONTENT)]
            if data.precompute_compress(level=LEVEL) is None
        ]

    def difference(self, text: bytes) -> float:
        """Bytes saved per byte of text by having good text at hand instead of bad."""
        good = bad = 0
        with_good, with_bad = (c.compress for c in self._compressors)
        for start in range(0, len(text), PIECE_BYTES):
            piece = text[start : start + PIECE_BYTES]
            good += len(with_good(piece))
            bad += len(with_bad(piece))
        return (bad - good) / max(1, len(text))

    def score(self, text: bytes) -> float:
        """Probability that the text is good."""
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.slope * self.difference(text) + self.offset))))


def _fit_curve(x: np.ndarray, y: np.ndarray, rounds: int = 50, ridge: float = 1e-3) -> tuple[float, float]:
    """Logistic regression of labels on one measure, by Newton steps."""
    scale = x.std() + 1e-9
    design = np.stack([x / scale, np.ones_like(x)], axis=1)
    found = np.zeros(2)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(design @ found, -30, 30)))
        slope = design.T @ (p - y) + ridge * len(y) * found
        curve = (design * np.maximum(p * (1 - p), 1e-6)[:, None]).T @ design + ridge * len(y) * np.eye(2)
        found = found - np.linalg.solve(curve, slope)
    return float(found[0] / scale), float(found[1])


def fit(good: Sequence[bytes], bad: Sequence[bytes]) -> CompressionModel:
    """Build dictionaries from every second text of each kind and calibrate on the others."""
    model = CompressionModel(_dictionary(good[::2]), _dictionary(bad[::2]))
    seen = [*good[1::2], *bad[1::2]]
    if good[1::2] and bad[1::2]:
        x = np.array([model.difference(t) for t in seen])
        model.slope, model.offset = _fit_curve(x, np.repeat([1.0, 0.0], [len(good[1::2]), len(bad[1::2])]))
    return model


def train_quality_model(documents: DataFrame, labels: DataFrame, per_label: int = 600) -> CompressionModel:
    """Fit on about ``per_label`` documents of each value of ``labels (doc_id, quality)``.

    Quality 1 is good, 0 bad; other values, null labels and empty texts are
    not learned from. With one kind missing, every text scores 0.5.
    """
    chosen = labelled_sample(labels.where("quality in (0, 1)").select("doc_id", "quality"), "quality", per_label)
    ids = documents.sparkSession.createDataFrame([(r.doc_id, r.quality) for r in chosen], "doc_id long, quality int")
    rows = documents.select("doc_id", "text").where("text <> ''").join(F.broadcast(ids), "doc_id").collect()
    rows.sort(key=lambda r: (r.doc_id, r.text))
    return fit(*([r.text.encode() for r in rows if r.quality == kind] for kind in (1, 0)))


def score_quality(documents: DataFrame, model: CompressionModel, text_column: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) to every row, from its whole text.

    A null text scores as an empty one: by the curve at no difference. Other
    columns pass through, replaced if they have these names.
    """
    documents = documents.drop("score", "predicted")
    names = documents.columns
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema.fields)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = shared.value.score
        for batch in text_slices(batches, text_column):
            found = np.array([score(t.encode()) for t in as_string(batch.column(text_column)).to_pylist()])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found), pa.array((found >= 0.5).astype(np.int32))], names=[*names, "score", "predicted"])

    return documents.mapInArrow(run, f"{schema}, score double, predicted int")
