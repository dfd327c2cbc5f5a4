"""Language identification with a small convolutional network over bytes.

Lower-cased UTF-8 text is cut into windows of fixed length. Filters of several
widths slide over each window; the strongest response of each filter feeds a
softmax over the languages. A filter over one-hot bytes is a sum of one table
row per byte, so a forward pass is table lookups and additions in numpy. A
document's prediction combines the windows of its whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.llm.sampling import seeded_sample_of_each, seeded_window

WINDOW = 256
WIDTHS = (2, 3, 4)
UNDETERMINED = "und"
#: Bytes that belong to letters in lower-cased UTF-8: a to z, and every byte of longer characters.
LETTER_BYTES = np.array([97 <= b <= 122 or b >= 128 for b in range(256)])


def windows(data: bytes) -> np.ndarray:
    """All bytes as rows of ``WINDOW`` bytes, the last one filled up with zeros."""
    rows = -(-len(data) // WINDOW)
    padded = np.zeros(rows * WINDOW, np.uint8)
    padded[: len(data)] = np.frombuffer(data, np.uint8)
    return padded.reshape(rows, WINDOW)


@dataclass
class ByteNetwork:
    """``taps[i][k]``: the filters of width ``WIDTHS[i]`` at their byte ``k``, one row for each byte value."""

    languages: list[str]
    taps: list[np.ndarray]
    dense: np.ndarray
    bias: np.ndarray

    def responses(self, rows: np.ndarray) -> list[np.ndarray]:
        """For each width, filter responses as (place, window, filter): time first keeps the sums contiguous."""
        placed = np.ascontiguousarray(rows.T)
        found = []
        for taps in self.taps:
            places = len(placed) - len(taps) + 1
            total = taps[0].take(placed[:places], axis=0)
            for k in range(1, len(taps)):
                total += taps[k].take(placed[k : k + places], axis=0)
            found.append(total)
        return found

    def log_probabilities(self, pooled: np.ndarray) -> np.ndarray:
        logits = np.maximum(pooled, 0) @ self.dense + self.bias
        logits -= logits.max(axis=1, keepdims=True)
        return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))

    def predict_windows(self, rows: np.ndarray, batch: int = 64) -> np.ndarray:
        """Log-probabilities of each language for each window."""
        pooled = [
            np.concatenate([r.max(axis=0) for r in self.responses(rows[i : i + batch])], axis=1)
            for i in range(0, len(rows), batch)
        ]
        return self.log_probabilities(np.concatenate(pooled))

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """Language and score of each whole text; texts without letters are undetermined with score 0."""
        kept = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))]
        languages, scores = [UNDETERMINED] * len(texts), [0.0] * len(texts)
        if not kept or not self.languages:
            return languages, scores
        parts = [windows(texts[i].lower().encode()) for i in kept]
        rows = np.concatenate(parts)
        weight = LETTER_BYTES[rows].sum(axis=1, dtype=np.float64)[:, None]
        starts = np.cumsum([0, *(len(p) for p in parts[:-1])])
        evidence = np.add.reduceat(self.predict_windows(rows) * weight, starts)
        evidence /= np.maximum(np.add.reduceat(weight, starts), 1)
        shares = np.exp(evidence - evidence.max(axis=1, keepdims=True))
        shares /= shares.sum(axis=1, keepdims=True)
        for i, best, share in zip(kept, shares.argmax(axis=1), shares.max(axis=1)):
            languages[i], scores[i] = self.languages[best], float(share)
        return languages, scores


def train_network(
    texts: list[str], languages: list[str], filters: int = 16, epochs: int = 8, batch: int = 64, rate: float = 0.01, seed: int = 3
) -> ByteNetwork:
    """Train on the first window of each text, by gradient descent with Adam steps."""
    names = sorted(set(languages))
    rng = np.random.default_rng(seed)
    x = np.concatenate([windows(t.lower().encode()[:WINDOW] or b" ") for t in texts])
    y = np.array([names.index(v) for v in languages])
    taps = [rng.normal(0, 0.3 / w**0.5, (w, 256, filters)).astype(np.float32) for w in WIDTHS]
    dense = rng.normal(0, 0.1, (filters * len(WIDTHS), len(names))).astype(np.float32)
    net = ByteNetwork(names, taps, dense, np.zeros(len(names), np.float32))
    weights = [*net.taps, net.dense, net.bias]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(x))
        for start in range(0, len(x), batch):
            chosen = order[start : start + batch]
            rows, n = x[chosen], len(chosen)
            found = net.responses(rows)
            peaks = [r.argmax(axis=0) for r in found]
            pooled = np.concatenate([np.take_along_axis(r, p[None], axis=0)[0] for r, p in zip(found, peaks)], axis=1)
            error = np.exp(net.log_probabilities(pooled))
            error[np.arange(n), y[chosen]] -= 1
            error /= n
            back = (error @ net.dense.T) * (pooled > 0)
            gradients = []
            for i, (tap, peak) in enumerate(zip(net.taps, peaks)):
                gradient, part = np.zeros_like(tap), back[:, i * filters : (i + 1) * filters]
                for k in range(len(tap)):
                    np.add.at(gradient[k], (rows[np.arange(n)[:, None], peak + k], np.arange(filters)), part)
                gradients.append(gradient)
            gradients += [np.maximum(pooled, 0).T @ error, error.sum(axis=0)]
            step += 1
            for w, g, (m, v) in zip(weights, gradients, moments):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return net


def fit_language_network(docs: DataFrame, rows: int = 6000, seed: int = 3) -> ByteNetwork:
    """Fit on documents with a ``lang``: one window from anywhere in each text.

    About ``rows`` documents are taken, as many of each language as of any
    other, so that a rare language is learned too. If no document has a
    language and text, every text is undetermined.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sample = (
        seeded_sample_of_each(known, "doc_id", "lang", rows, seed)
        .select("doc_id", "lang", seeded_window(F.col("text"), F.col("doc_id"), WINDOW, seed).alias("text"))
        .collect()
    )
    if not sample:
        return ByteNetwork([], [], np.zeros((0, 0)), np.zeros(0))
    sample.sort(key=lambda r: (str(r["doc_id"]), r["text"], r["lang"]))
    return train_network([r["text"] for r in sample], [r["lang"] for r in sample], seed=seed)


def language_of(text: Column, network: ByteNetwork) -> Column:
    """A struct of ``lang_pred`` and ``score`` (0 to 1)."""
    fields = [("lang_pred", pa.string()), ("score", pa.float64())]

    @F.arrow_udf("lang_pred string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = network.predict(texts.to_pylist())
            yield pa.StructArray.from_arrays([pa.array(v, t) for v, (_, t) in zip(found, fields)], [n for n, _ in fields])

    # Without this a filter on the result would have every text judged twice.
    return predict.asNondeterministic()(text)


def identify_languages(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """All columns of ``docs``, with ``lang_pred`` and ``score`` put in place of any of these names.

    Null texts and texts without a letter get ``und`` and score 0. Repeated
    rows are judged each; an empty table gives no rows.
    """
    rest = [c for c in docs.columns if c not in ("lang_pred", "score")]
    judged = docs.select(*rest, language_of(F.col("text"), network).alias("_language"))
    return judged.select(*rest, "_language.lang_pred", "_language.score")
