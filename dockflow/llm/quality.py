"""Text quality from how well a text compresses with good and with bad example text.

Two zstandard dictionaries are trained, one on text labelled good and one on
text labelled bad. A text is compressed block by block with each; the
difference of the two sizes, divided by their sum, says which kind it
resembles. A logistic curve fitted on labelled texts that neither dictionary
has seen turns the difference into a probability.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.llm.sampling import seeded_sample, seeded_window

BLOCK = 2048
LEVEL = 3


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries of good and bad text, and the curve from size difference to probability."""

    good: bytes
    bad: bytes
    slope: float
    bias: float

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        return [
            zstandard.ZstdCompressor(
                level=LEVEL, dict_data=zstandard.ZstdCompressionDict(d), write_content_size=False, write_dict_id=False
            )
            for d in (self.good, self.bad)
        ]


def blocks(text: str) -> list[bytes]:
    """The whole text in blocks short enough for the dictionary to matter in each."""
    data = text.encode()
    return [data[i : i + BLOCK] for i in range(0, len(data), BLOCK)]


def size_difference(text: str | None, compressors: list[zstandard.ZstdCompressor]) -> float:
    """From -1 to 1, higher for good text; 0 for null and empty texts."""
    if not text:
        return 0.0
    good, bad = (sum(len(c.compress(b)) for b in blocks(text)) for c in compressors)
    return (bad - good) / (bad + good)


def dictionary_of(samples: list[bytes], size: int) -> bytes:
    """A trained dictionary; of too little text to train on, the text itself, which zstandard takes as well."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-size:]


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and bias of a weighted, slightly ridged logistic regression, by Newton's method."""
    scale = float(x.std()) or 1.0
    a = np.column_stack([x / scale, np.ones(len(x))])
    w = np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        gradient = a.T @ (weight * (p - y)) + 1e-3 * w
        hessian = (a * (weight * p * (1 - p))[:, None]).T @ a + 1e-3 * np.eye(2)
        w = w - np.clip(np.linalg.solve(hessian, gradient), -5, 5)
    return float(w[0] / scale), float(w[1])


def fit_quality(
    docs: DataFrame, labels: DataFrame, rows_per_class: int = 3000, sample_chars: int = 6144, dictionary_bytes: int = 32768, seed: int = 7
) -> QualityModel:
    """Fit on labelled documents (``labels``: ``doc_id``, ``quality`` 1 good or 0 bad).

    The fit is bounded: about ``rows_per_class`` documents of each label, with
    one window of ``sample_chars`` characters from anywhere in each. Half of
    them train the dictionaries, the other half the curve, weighted by how
    common the labels are. A document with both labels counts as bad.

    Where there is no text of one of the labels to learn from, all texts score
    alike: the share of good labels, counting one more of each label.
    """
    known = labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    totals = {0: 0, 1: 0} | {r["quality"]: r["count"] for r in known.groupBy("quality").count().collect()}
    chosen = [seeded_sample(known.where(F.col("quality") == q), "doc_id", rows_per_class, seed, totals[q]) for q in (0, 1)]
    sample = (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")
        .select("doc_id", "quality", seeded_window(F.col("text"), F.col("doc_id"), sample_chars, seed).alias("text"))
        .where(F.length("text") > 0)
        .collect()
    )
    sample.sort(key=lambda r: (zlib.crc32(str(r["doc_id"]).encode()), r["text"]))
    train, held = sample[::2], sample[1::2]
    if {r["quality"] for r in train} != {0, 1} or not held:
        return QualityModel(b"", b"", 0.0, float(np.log((totals[1] + 1) / (totals[0] + 1))))
    dictionaries = [
        dictionary_of([b for r in train if r["quality"] == q for b in blocks(r["text"])], dictionary_bytes)
        for q in (1, 0)
    ]
    compressors = QualityModel(*dictionaries, 0.0, 0.0).compressors()
    x = np.array([size_difference(r["text"], compressors) for r in held])
    y = np.array([r["quality"] for r in held], dtype=float)
    share = {q: totals[q] / max(1, (y == q).sum()) for q in (0, 1)}
    weight = np.where(y == 1, share[1], share[0])
    return QualityModel(*dictionaries, *fit_logistic(x, y, weight * len(y) / weight.sum()))


def quality_score(text: Column, model: QualityModel) -> Column:
    """Probability that a text is good, from its whole length; null and empty texts get the curve's middle value."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = model.compressors()
        for texts in batches:
            x = np.array([size_difference(t.as_py(), compressors) for t in texts], dtype=float)
            yield pa.array(1 / (1 + np.exp(-np.clip(model.slope * x + model.bias, -500, 500))))

    return score(text)


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """Per document: ``doc_id``, ``score`` from 0 to 1, and ``predicted`` (1 from ``threshold`` on).

    Repeated rows are scored each; an empty table gives no rows; other columns
    of ``docs`` are ignored.
    """
    scored = docs.select("doc_id", quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
