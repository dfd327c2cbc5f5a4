"""Cross-entropy difference of documents under a target and a background model.

Both are models of pairs of tokens over the vocabulary of a public tokenizer, so
they share it, and every word is told apart by the pieces it is made of. The
background model counts the pairs of every document, the target model those of
the documents that show what is wanted. They are matched: same order, same
smoothing, and counts scaled to the same total. A document's score is the mean
difference of the losses of its tokens; the lower, the more it resembles the
target. A target document's own counts are left out of the target model while
it is scored.

Texts are tokenized once and stored as numbers. Counts of single tokens are as
many as the vocabulary has entries and go to every task. The table of pairs
grows with the corpus and is never gathered: only pairs that make up at least
one in ``FREQUENT`` of the corpus go to every task, of which there can't be more
than ``FREQUENT``. A document's other pairs are looked up by a shuffle, in which
no pair has a large share of the rows.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.llm.token_counts import load_processor
from dockflow.sinks.tables import stage

FREQUENT = 1_000_000
PAIRS_AT_ONCE = 1 << 22
TEXTS_AT_ONCE = 500
WORDS_KEPT = 1 << 18
SMOOTHING = 20.0
#: Stands before a document's first token; tokens are numbered from 1.
START = 0
BEFORE_ALL = array("i", [START - 1]).tobytes()
PIECE_BITS = 31
MODELS = ("target", "background")


class WordPieces(dict):
    """The token numbers of words, as the bytes of 32-bit integers; forgets them all when it has too many."""

    def __init__(self, tokenizer: bytes):
        super().__init__()
        self.processor = load_processor(tokenizer)

    def learn(self, words: set[str]) -> None:
        if len(self) > WORDS_KEPT:
            self.clear()
        new = list(words.difference(self))
        self.update((word, array("i", pieces).tobytes()) for word, pieces in zip(new, self.processor.encode(new, num_threads=1)))

    def tokens(self, words: list[str]) -> np.ndarray:
        """The start and the tokens of words learned before."""
        return np.frombuffer(b"".join((BEFORE_ALL, *map(self.__getitem__, words))), np.int32) + 1


def token_numbers(text: Column, tokenizer: bytes) -> Column:
    """The start, then the tokens of every word of the lower-cased text; null and empty texts have the start alone."""

    @F.arrow_udf("array<int>")
    def number(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = WordPieces(tokenizer)
        for texts in batches:
            parts = []
            for at in range(0, len(texts), TEXTS_AT_ONCE):
                lines = [(text.as_py() or "").lower().split() for text in texts[at : at + TEXTS_AT_ONCE]]
                known.learn(set(chain.from_iterable(lines)))
                parts += map(known.tokens, lines)
            ends = np.cumsum([0, *map(len, parts)], dtype=np.int32)
            yield pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int32), *parts]))

    return number(text)


def pairs_of(tokens: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Every token with the one before it, as one number, and the place of its document in ``tokens``."""
    flat = tokens.flatten().to_numpy().astype(np.int64)
    document = np.repeat(np.arange(len(tokens)), pc.list_value_length(tokens).to_numpy(zero_copy_only=False))
    inside = document[1:] == document[:-1]
    return (flat[:-1] << PIECE_BITS | flat[1:])[inside], document[1:][inside]


def split_pairs(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return pairs >> PIECE_BITS, pairs & ((1 << PIECE_BITS) - 1)


def count_pairs(docs: DataFrame) -> DataFrame:
    """Each ``pair`` with how often the ``target`` documents and all of them (``background``) have it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0

        def counted() -> pa.RecordBatch:
            pairs, background = np.unique(np.concatenate([found for found, _ in waiting]), return_counts=True)
            own, times = np.unique(np.concatenate([found[wanted] for found, wanted in waiting]), return_counts=True)
            target = np.zeros_like(background)
            target[np.searchsorted(pairs, own)] = times
            return pa.RecordBatch.from_arrays([pa.array(x) for x in (pairs, target, background)], ["pair", *MODELS])

        for part in (b.slice(at, TEXTS_AT_ONCE) for b in batches for at in range(0, b.num_rows, TEXTS_AT_ONCE)):
            found, document = pairs_of(part.column("tokens"))
            waiting.append((found, part.column("wanted").to_numpy(zero_copy_only=False)[document]))
            size += len(found)
            if size >= PAIRS_AT_ONCE:
                yield counted()
                waiting, size = [], 0
        if waiting:
            yield counted()

    counted = docs.select("tokens", "wanted").mapInArrow(count, "pair long, target long, background long")
    return counted.groupBy("pair").agg(*(F.sum(name).alias(name) for name in MODELS))


@dataclass(frozen=True)
class PairModel:
    """How likely a token follows another: counts are scaled to ``total`` and smoothed by the token's share of all ``tokens``."""

    scale: float
    total: float
    tokens: int

    @classmethod
    def of(cls, counted: float, total: float, tokens: int) -> PairModel:
        """From the number of pairs counted, which are scaled to ``total``."""
        return cls(total / max(1, counted), total, tokens)

    def backing(self, second):
        """What a pair counts for its second token alone, from how often that occurs as a second one."""
        return SMOOTHING * (second * self.scale + SMOOTHING / self.tokens) / (self.total + SMOOTHING)

    def context(self, first):
        """What all pairs with a first token count together, from how often that occurs as a first one."""
        return first * self.scale + SMOOTHING

    def likelihood(self, pair, first, second):
        """From how often the pair, its first token as a first and its second as a second one occur."""
        return (pair * self.scale + self.backing(second)) / self.context(first)


@dataclass(frozen=True)
class MatchedModels:
    """Two models over one vocabulary.

    ``pairs`` has the counts of every pair. ``singles`` has, by model, how often
    each token is the first and the second of a pair.
    """

    pairs: DataFrame
    singles: dict[str, np.ndarray]
    models: dict[str, PairModel]


def fit_models(spark: SparkSession, docs: DataFrame) -> MatchedModels:
    """Count the pairs of all documents' ``tokens``; those of ``wanted`` documents form the target."""
    pairs = stage(count_pairs(docs), spark, "token-pairs")
    places = [F.shiftright("pair", PIECE_BITS), F.col("pair").bitwiseAND(F.lit((1 << PIECE_BITS) - 1))]
    sums = [F.sum(name).alias(name) for name in MODELS]
    counts = [pairs.groupBy(place.alias("token")).agg(*sums).toArrow() for place in places]
    size = 1 + max((pc.max(c["token"]).as_py() or START for c in counts))
    singles = {name: np.zeros((2, size), np.int64) for name in MODELS}
    for name, (place, found) in ((name, x) for name in MODELS for x in enumerate(counts)):
        singles[name][place, found["token"].to_numpy()] = found[name].to_numpy()
    # Besides the tokens that occur there is any not seen yet.
    seen, total = counts[1].num_rows + 1, float(singles["target"][1].sum())
    return MatchedModels(pairs, singles, {name: PairModel.of(singles[name][1].sum(), total, seen) for name in MODELS})


def counts_at(counts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Counts of tokens; one that has no place in ``counts`` was never seen."""
    return np.where(tokens < len(counts), counts[np.minimum(tokens, len(counts) - 1)], 0)


def within(values: np.ndarray, times: np.ndarray) -> np.ndarray:
    """For each of ``values``, the sum of ``times`` over all that equal it."""
    _, group = np.unique(values, return_inverse=True)
    return np.bincount(group, times)[group]


def score_documents(docs: DataFrame, fitted: MatchedModels) -> DataFrame:
    """Per document: ``doc_id``, ``n_tokens``, mean ``target_loss`` and ``background_loss``, and their ``difference``.

    ``docs`` has ``doc_id``, ``tokens`` and whether a document is ``wanted``,
    that is, counted by the target model. Documents without tokens have null
    losses. Repeated rows are scored each; an empty table gives no rows. A
    very long document is scored whole, in one task.
    """
    total = fitted.pairs.agg(F.sum("background")).first()[0] or 0
    is_frequent = F.col("background") * FREQUENT >= total
    frequent = fitted.pairs.where(is_frequent).sort("pair").toArrow()
    table = {name: frequent[name].to_numpy() for name in ("pair", *MODELS)}
    shared = docs.sparkSession.sparkContext.broadcast((table, fitted.singles, fitted.models))
    kind = docs.schema["doc_id"].dataType.simpleString()
    numbers = [("n_tokens", pa.int64()), *((name, pa.float64()) for name in MODELS)]
    looked_up = [("pair", pa.int64()), ("times", pa.int64()), ("own", pa.int64()), *((f"{name}_backing", pa.float64()) for name in MODELS)]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, singles, models = shared.value

        def scored(found: np.ndarray, wanted: bool) -> tuple[list, list]:
            """Token count and loss sums, but for rare pairs; and these with all that their losses need besides their counts."""
            pairs, times = np.unique(found, return_counts=True)
            places = split_pairs(pairs)
            at = np.searchsorted(table["pair"], pairs)
            frequent = np.append(table["pair"], -1)[at] == pairs
            own = times * wanted
            sums, backings = [], []
            for name, model in models.items():
                left_out = own if name == "target" else 0 * own
                first, second = (counts_at(c, p) - (within(p, left_out) if left_out.any() else 0) for c, p in zip(singles[name], places))
                backing = model.backing(second)
                known = (table[name][at[frequent]] - left_out[frequent]) * model.scale + backing[frequent]
                sums.append(times @ np.log(model.context(first)) - times[frequent] @ np.log(known))
                backings.append(backing[~frequent])
            return [len(found), *sums], [x[~frequent] for x in (pairs, times, own)] + backings

        for part in (b.slice(at, TEXTS_AT_ONCE) for b in batches for at in range(0, b.num_rows, TEXTS_AT_ONCE)):
            found, document = pairs_of(part.column("tokens"))
            ends = np.searchsorted(document, np.arange(part.num_rows + 1))
            results = [scored(found[a:b], w.as_py()) for a, b, w in zip(ends, ends[1:], part.column("wanted"))]
            places = part.column("document").to_numpy()
            rare = [np.concatenate(x) for x in zip(*(r for _, r in results))]
            rows = np.repeat(places, [len(r[0]) for _, r in results])
            # A document's own row looks up a pair that doesn't exist, another one for each document.
            nothing = [-1 - places, *(np.zeros(len(places), np.int64) for _ in range(2)), *(np.ones(len(places)) for _ in MODELS)]
            columns = {"document": pa.array(np.concatenate([places, rows]))}
            columns["doc_id"] = pa.concat_arrays([part.column("doc_id"), pa.nulls(len(rows), part.column("doc_id").type)])
            for (name, dtype), values in zip(numbers, zip(*(r for r, _ in results))):
                columns[name] = pa.concat_arrays([pa.array(values, dtype), pa.nulls(len(rows), dtype)])
            for (name, dtype), none, values in zip(looked_up, nothing, rare):
                columns[name] = pa.array(np.concatenate([none, values]), dtype)
            yield pa.RecordBatch.from_pydict(columns)

    schema = ", ".join(f"{name} {'double' if dtype == pa.float64() else 'long'}" for name, dtype in numbers + looked_up)
    placed = docs.select(F.monotonically_increasing_id().alias("document"), "doc_id", "wanted", "tokens")
    parts = placed.mapInArrow(score, f"document long, doc_id {kind}, {schema}")
    counts = fitted.pairs.where(~is_frequent).withColumnsRenamed({name: f"{name}_count" for name in MODELS})
    sums = [F.max("doc_id").alias("doc_id"), F.max("n_tokens").alias("n_tokens")]
    for name, model in fitted.models.items():
        left_out = F.col("own") if name == "target" else F.lit(0)
        count = F.coalesce(f"{name}_count", F.lit(0)) - left_out
        rare = F.sum(F.col("times") * -F.log(count * model.scale + F.col(f"{name}_backing")))
        sums.append(((F.sum(name) + rare) / F.nullif(F.max("n_tokens"), F.lit(0))).alias(f"{name}_loss"))
    scored = parts.join(counts, "pair", "left").groupBy("document").agg(*sums).drop("document")
    return scored.withColumn("difference", F.col("target_loss") - F.col("background_loss"))


def score_against_target(spark: SparkSession, docs: DataFrame, wanted: Column, tokenizer: bytes) -> DataFrame:
    """Tokenize ``text`` of ``docs``, fit both models and score every document; see ``score_documents``.

    ``wanted`` tells the target's documents; null counts as false.
    """
    numbered = docs.select("doc_id", F.coalesce(wanted, F.lit(False)).alias("wanted"), token_numbers(F.col("text"), tokenizer).alias("tokens"))
    stored = stage(numbered, spark, "document-tokens")
    return score_documents(stored, fit_models(spark, stored))
