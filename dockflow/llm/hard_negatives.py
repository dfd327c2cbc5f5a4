"""Hard negatives for contrastive training, mined with an inverted multi-index.

A hard negative of an anchor and one of its positives is a row of another
label whose score with the anchor comes close to the positive's, but not so
close that it may be a positive with a wrong label.

Vectors are split into halves, each with a codebook of its own, and a cell
holds the vectors of one pair of codes. What a cell can score at most is the
sum of two half-scores: the half-anchor's product with the code, plus its
length times the radius of that code's vectors. A heap visits the cells in
order of these bounds, and stops once no further cell can change the result.
So results are exact, whatever the codebooks; these only decide how early a
search stops.

Rows are dealt to shards of bounded size by a hash of their id, so that
a vector which makes up much of the table spreads over all of them. Anchors
are searched in blocks of bounded size, each sent to all shards.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockflow.llm.sampling import seeded_sample
from dockflow.session import work_dir
from dockflow.sinks.tables import stage

#: Components count in steps of 1/256, which makes scores whole numbers that don't depend on the order of addition.
SCALE = 256
#: Rows with a larger scaled component take no part: their scores might not fit a long.
LARGEST = 2**26
CODES = 8
SHARD = "shard long, ids binary, labels binary, codes binary, ends binary, radii binary"
POSITIVES = "anchor_id long, positive_id long, positive_score long"
NEGATIVES = POSITIVES + ", negative_id long, negative_score long"


def usable_rows(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and the scaled ``code`` of rows with a label and a vector of finite numbers."""
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("int"))
    fits = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < LARGEST // SCALE))
    return vectors.where(F.col("label").isNotNull() & fits).select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), scaled.alias("code")
    )


def as_matrix(codes: pd.Series, width: int) -> np.ndarray:
    """Codes as rows of ``width`` numbers; shorter ones are filled up with zeros."""
    found = np.zeros((len(codes), width), np.int32)
    for row, code in zip(found, codes):
        row[: len(code)] = code
    return found


def nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * rows @ centres.T).argmin(axis=1)


def fit_codebook(rows: np.ndarray, codes: int = CODES, steps: int = 10) -> np.ndarray:
    """Centres of ``rows`` by k-means, from rows spread over the sample."""
    centres = rows[np.linspace(0, len(rows) - 1, codes).astype(int)].astype(float)
    for _ in range(steps):
        chosen = nearest(rows, centres)
        for k in np.unique(chosen):
            centres[k] = rows[chosen == k].mean(axis=0)
    return centres


@dataclass
class Shard:
    """Vectors in order of their cells; those of cell ``c`` lie from ``ends[c - 1]`` to ``ends[c]``."""

    ids: np.ndarray
    labels: np.ndarray
    codes: np.ndarray
    ends: np.ndarray
    radii: np.ndarray

    @classmethod
    def build(cls, rows: pd.DataFrame, width: int, codebooks: list[np.ndarray]) -> Shard:
        """Index rows (``vec_id``, ``label``, ``code``); of rows that share an id the smallest counts."""
        rows = rows.assign(order=[tuple(c) for c in rows["code"]]).sort_values(["vec_id", "label", "order"])
        rows = rows.drop_duplicates("vec_id")
        codes = as_matrix(rows["code"], width)
        cell, radii = np.zeros(len(codes), np.int64), []
        for part, centres in zip(np.array_split(codes.astype(float), 2, axis=1), codebooks):
            chosen = nearest(part, centres)
            away = np.sqrt(((part - centres[chosen]) ** 2).sum(axis=1))
            radii.append([away[chosen == k].max(initial=0) for k in range(len(centres))])
            cell = cell * len(centres) + chosen
        order = np.argsort(cell, kind="stable")
        ends = np.bincount(cell, minlength=len(codebooks[0]) * len(codebooks[1])).cumsum()
        ids, labels = rows["vec_id"].to_numpy(np.int64), rows["label"].to_numpy(np.int64)
        return cls(ids[order], labels[order], codes[order], ends.astype(np.int64), np.array(radii))

    def packed(self) -> dict[str, list[bytes]]:
        return {name: [getattr(self, name).tobytes()] for name in ("ids", "labels", "codes", "ends", "radii")}

    @classmethod
    def unpack(cls, row) -> Shard:
        ids, labels, ends = (np.frombuffer(x, np.int64) for x in (row.ids, row.labels, row.ends))
        return cls(ids, labels, np.frombuffer(row.codes, np.int32).reshape(len(ids), -1), ends, np.frombuffer(row.radii).reshape(2, -1))


def cells_by_bound(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[float, int]]:
    """All pairs of a first and a second code with the sum of their bounds, the largest sum first."""
    i_order, j_order = np.argsort(-first).tolist(), np.argsort(-second).tolist()
    a, b = first[i_order].tolist(), second[j_order].tolist()
    heap = [(-a[0] - b[0], 0, 0)]
    while heap:
        bound, i, j = heapq.heappop(heap)
        yield -bound, i_order[i] * len(b) + j_order[j]
        if j + 1 < len(b):
            heapq.heappush(heap, (-a[i] - b[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (-a[i + 1] - b[0], i + 1, 0))


@dataclass
class ScoreWindow:
    """The first ``most`` rows with scores from ``low`` to ``high``: higher scores first, then smaller ids."""

    low: float
    high: float
    most: int

    def __post_init__(self) -> None:
        self.best: list[tuple[int, int]] = []

    @property
    def needed(self) -> float:
        """Rows that score less can't enter any more."""
        return -self.best[-1][0] if len(self.best) == self.most else self.low

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        fits = (scores >= self.needed) & (scores <= self.high)
        if fits.any():
            found = zip((-scores[fits]).astype(np.int64).tolist(), ids[fits].tolist())
            self.best = sorted([*self.best, *found])[: self.most]


class Searcher:
    """Searches one shard for the rows that anchors' windows ask for."""

    def __init__(self, shard: Shard, codebooks: list[np.ndarray], anchors: np.ndarray):
        self.shard, self.codebooks = shard, codebooks
        longest = np.sqrt((shard.codes.astype(float) ** 2).sum(axis=1).max(initial=0))
        reach = longest * np.sqrt((anchors.astype(float) ** 2).sum(axis=1).max(initial=0))
        # Floating point adds whole numbers exactly as long as they have fewer bits than its fraction.
        self.number = np.float32 if reach < 2**24 else np.float64 if reach < 2**53 else np.int64
        self.codes = shard.codes.astype(self.number)

    def search(self, anchor: np.ndarray, wanted: np.ndarray, windows: list[ScoreWindow]) -> None:
        """Fill ``windows`` with scores of the ``wanted`` rows."""
        bounds = [
            part @ centres.T + np.sqrt((part**2).sum()) * radii
            for part, centres, radii in zip(np.array_split(anchor.astype(float), 2), self.codebooks, self.shard.radii)
        ]
        vector = anchor.astype(self.number)
        for bound, cell in cells_by_bound(*bounds):
            needed = min(w.needed for w in windows)
            # The slack covers rounding in the bounds.
            if bound * (1 + 1e-9) + 1 < needed:
                return
            rows = slice(self.shard.ends[cell - 1] if cell else 0, self.shard.ends[cell])
            if rows.start == rows.stop:
                continue
            scores = self.codes[rows] @ vector
            fits = wanted[rows] & (scores >= needed)
            if fits.any():
                scores, ids = scores[fits], self.shard.ids[rows][fits]
                for window in windows:
                    window.offer(scores, ids)


def search_shards(index: DataFrame, task: Callable[[Shard], pd.DataFrame], schema: str) -> DataFrame:
    """The rows that ``task`` finds in each shard."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                yield task(Shard.unpack(row))

    return index.mapInPandas(run, schema)


def first_rows(found: DataFrame, keys: list[str], score: str, other: str, most: int) -> DataFrame:
    """Of what the shards found, the first rows of each key, numbered by ``rank``."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), F.asc(other))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def build_index(spark: SparkSession, rows: DataFrame, width: int, count: int, shard_rows: int, sample_rows: int, seed: int):
    """Stored shards of all ``rows``, and the two codebooks, which learn from a sample of them."""
    sample = seeded_sample(rows, "vec_id", sample_rows, seed, count).select("vec_id", "code").toPandas().sort_values("vec_id")
    codebooks = [fit_codebook(half) for half in np.array_split(as_matrix(sample["code"], width).astype(float), 2, axis=1)]
    shards = -(-count // shard_rows)

    def build(part: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"shard": [part["shard"].iloc[0]], **Shard.build(part, width, codebooks).packed()})

    dealt = rows.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("long"))
    return stage(dealt.repartition(shards, "shard").groupBy("shard").applyInPandas(build, SHARD), spark, "vector-index"), codebooks


def mine_hard_negatives(
    spark: SparkSession,
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    low_percent: int = 50,
    high_percent: int = 95,
    anchors_at_once: int = 4096,
    shard_rows: int = 16384,
    sample_rows: int = 4096,
    seed: int = 11,
) -> DataFrame:
    """Hard negatives of ``vectors`` (``vec_id`` long, ``embedding`` array, ``label`` whole number).

    A score is the inner product of two vectors in steps of 1/256 a component.
    The positives of an anchor are its first ``positives`` other rows of the
    same label, higher scores first, ties by smaller id. For each of them, the
    first ``negatives`` rows of other labels follow that score between
    ``low_percent`` and ``high_percent`` of the positive's score. All are
    returned where there are fewer; a positive without any has no row.

    Rows with a null label, a null vector, or a null, non-finite or huge
    component take no part. Shorter vectors count as filled up with zeros. Of
    rows that share an id, one counts, whichever order they come in. Other
    columns are ignored; an empty table gives no rows. The codebooks learn from
    about ``sample_rows`` rows; all rows are indexed and every result is exact.
    """
    rows = usable_rows(vectors.where(F.col("vec_id").isNotNull()))
    rows = stage(rows.select("*", F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")), spark, "vectors")
    counts = rows.agg(F.count("*"), F.count_if("is_anchor"), F.max(F.size("code"))).first()
    count, n_anchors, width = counts[0], counts[1], max(counts[2] or 0, 2)
    path = work_dir(spark, "hard-negatives")
    schema = NEGATIVES + ", rank int"
    spark.createDataFrame([], schema).write.parquet(path)
    if not n_anchors:
        return spark.read.schema(schema).parquet(path)
    index, codebooks = build_index(spark, rows.drop("is_anchor"), width, count, shard_rows, sample_rows, seed)
    blocks = -(-n_anchors // anchors_at_once)
    for block in range(blocks):
        in_block = F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(blocks)) == block
        anchors = rows.where(F.col("is_anchor") & in_block).groupBy("vec_id").agg(F.min(F.struct("label", "code")).alias("row"))
        anchors = anchors.select("vec_id", "row.*").toPandas()
        if len(anchors):
            found = search_block(spark, index, codebooks, anchors, width, positives, negatives, low_percent, high_percent)
            found.write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)


def search_block(
    spark: SparkSession,
    index: DataFrame,
    codebooks: list[np.ndarray],
    anchors: pd.DataFrame,
    width: int,
    positives: int,
    negatives: int,
    low_percent: int,
    high_percent: int,
) -> DataFrame:
    """The hard negatives of one block of anchors: first their positives, then what lies in the positives' windows."""
    sent = spark.sparkContext.broadcast((anchors["vec_id"].tolist(), anchors["label"].tolist(), as_matrix(anchors["code"], width)))

    def find_positives(shard: Shard) -> pd.DataFrame:
        ids, labels, codes = sent.value
        searcher, found = Searcher(shard, codebooks, codes), []
        for anchor, label, code in zip(ids, labels, codes):
            window = ScoreWindow(-np.inf, np.inf, positives)
            searcher.search(code, (shard.labels == label) & (shard.ids != anchor), [window])
            found += [(anchor, other, -score) for score, other in window.best]
        return pd.DataFrame(found, columns=["anchor_id", "positive_id", "positive_score"])

    near = first_rows(search_shards(index, find_positives, POSITIVES), ["anchor_id"], "positive_score", "positive_id", positives)
    known: dict[int, list[tuple[int, int]]] = {}
    for row in near.drop("rank").collect():
        known.setdefault(row["anchor_id"], []).append((row["positive_id"], row["positive_score"]))
    sent_positives = spark.sparkContext.broadcast(known)

    def find_negatives(shard: Shard) -> pd.DataFrame:
        ids, labels, codes = sent.value
        searcher, found = Searcher(shard, codebooks, codes), []
        for anchor, label, code in zip(ids, labels, codes):
            windows = {
                (positive, score): ScoreWindow(-(-low_percent * score // 100), high_percent * score // 100, negatives)
                for positive, score in sent_positives.value.get(anchor, [])
                if low_percent * score <= high_percent * score
            }
            if windows:
                searcher.search(code, shard.labels != label, list(windows.values()))
            found += [(anchor, *key, other, -score) for key, window in windows.items() for score, other in window.best]
        return pd.DataFrame(found, columns=["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    between = search_shards(index, find_negatives, NEGATIVES)
    return first_rows(between, ["anchor_id", "positive_id", "positive_score"], "negative_score", "negative_id", negatives)
