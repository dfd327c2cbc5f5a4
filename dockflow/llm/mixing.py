"""Mix sources to target weights by fitting each source's word budget.

A source's target is taken as whole passes over the source plus a remaining
budget. For the remainder, documents are counted by exact length. Most of the
budget is spread over the lengths in proportion, and bounded-knapsack dynamic
programming finds a set of further lengths that fills it to the word. Which
documents of a length are taken is decided by a seeded hash. Only lengths with
their counts reach a single task, never documents.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockflow.llm.locators import LOCATOR, with_locator
from dockflow.sinks.tables import stage

WORD = r"[^\x20\x09-\x0D]+"
RANK_BUCKETS = 256


def share_targets(sizes: dict[str | None, int], weights: Sequence[float], most_copies: int) -> dict[str | None, float]:
    """Share the sum of all sizes over the sources by weight, none above ``most_copies`` times its size.

    Sources take the weights in turn, ordered by code point with null last.
    What a capped source can't take is shared among the others by weight.
    """
    names = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    targets, open_names, left = {}, list(names), float(sum(sizes.values()))
    while open_names:
        total = sum(weight[s] for s in open_names)
        over = [s for s in open_names if left * weight[s] / total > most_copies * sizes[s]]
        if not over:
            return targets | {s: left * weight[s] / total for s in open_names}
        targets |= {s: float(most_copies * sizes[s]) for s in over}
        left -= sum(targets[s] for s in over)
        open_names = [s for s in open_names if s not in over]
    return targets


def fill_exactly(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many of each length to take, so that they sum to the largest reachable total up to ``budget``.

    Counts are split into powers of two; ``reached_by`` holds the piece that
    first reached each sum, which gives the choice when followed back.
    """
    taken = np.zeros(len(lengths), np.int64)
    reached_by = np.full(budget + 1, -1, np.int64)
    reached = np.zeros(budget + 1, bool)
    reached[0] = True
    pieces: list[tuple[int, int]] = []
    for i in range(len(lengths)):
        left, part = min(int(counts[i]), budget // int(lengths[i])), 1
        while left > 0 and not reached[budget]:
            part = min(part, left)
            step = part * int(lengths[i])
            new = np.flatnonzero(reached[: budget + 1 - step] & ~reached[step:]) + step
            reached_by[new] = len(pieces)
            reached[new] = True
            pieces.append((i, part))
            left -= part
            part *= 2
        if reached[budget]:
            break
    total = int(np.flatnonzero(reached)[-1])
    while total:
        i, part = pieces[reached_by[total]]
        taken[i] += part
        total -= part * int(lengths[i])
    return taken


def choose_lengths(lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int) -> np.ndarray:
    """How many documents of each length fill ``budget`` words, spread evenly over the ascending ``lengths``.

    Rounding the running total of the shares keeps the sum of words within one
    longest document of its aim, so two of them are left to the exact fill.
    """
    reserve = 2 * int(lengths.max(initial=0))
    share = counts * (max(0, budget - reserve) / max(1, int((lengths * counts).sum())))
    taken = np.minimum(np.diff(np.floor(np.cumsum(share) + 0.5), prepend=0).astype(np.int64), counts)
    order = np.random.default_rng(seed).permutation(len(lengths))
    taken[order] += fill_exactly(lengths[order], (counts - taken)[order], budget - int((taken * lengths).sum()))
    return taken


def _fill_source(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("size", ignore_index=True)
    rows["chosen"] = choose_lengths(rows["size"].to_numpy(), rows["documents"].to_numpy(), int(rows["budget"].iloc[0]), int(rows["seed"].iloc[0]))
    return rows[["source", "size", "chosen"]]


def mix_sources(
    spark: SparkSession, docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most_copies: int = 3, seed: int = 11
) -> DataFrame:
    """How much of each document a mix takes, so that sources meet their target weights.

    ``docs`` is read from files and has ``doc_id``, ``source`` and ``text``. A
    document's size is its number of words; null and empty texts have 0 and
    are not taken. The targets share the size of all documents. Returns
    ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``copies``,
    ``taken`` (words, repeats counted) and the document's ``file`` and ``row``.
    Repeated rows count as documents of their own; an empty table gives no
    rows; other columns are ignored. The list of sources, one row each, is
    gathered on the driver, since weights are set for each source.
    """
    sized = stage(
        with_locator(docs.select("doc_id", "source", "text"))
        .withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"))
        .withColumn("rank_hash", F.xxhash64(F.lit(seed), "doc_id"))
        .withColumn("bucket", F.pmod("rank_hash", F.lit(RANK_BUCKETS)).cast("int"))
        .drop("text"),
        spark,
        "document-sizes",
    )
    lengths = sized.groupBy("source", "size").agg(F.count(F.lit(1)).alias("documents"))
    sizes = {r["source"]: r["n"] for r in lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("documents")).alias("n")).collect()}
    targets = share_targets(sizes, weights, most_copies)
    plan = []
    for source, size in sizes.items():
        wanted = round(targets[source])
        passes = min(wanted // size, most_copies) if size else 0
        plan.append((source, size, targets[source], passes, 0 if passes == most_copies else wanted - passes * size))
    plan = F.broadcast(
        spark.createDataFrame(plan, "plan_source string, source_size long, target double, passes long, budget long")
    )
    of_source = F.col("source").eqNullSafe(F.col("plan_source"))
    chosen = (
        lengths.where("size > 0")
        .join(plan, of_source)
        .where("budget > 0")
        .withColumn("seed", F.lit(seed))
        .groupBy("source")
        .applyInPandas(_fill_source, "source string, size long, chosen long")
        .where("chosen > 0")
    )
    group = ["source", "size", "bucket"]
    before = Window.partitionBy("source", "size").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    quotas = (
        sized.groupBy(*group)
        .agg(F.count(F.lit(1)).alias("documents"))
        .withColumn("before", F.coalesce(F.sum("documents").over(before), F.lit(0)))
        .join(chosen.withColumnsRenamed({"source": "_source", "size": "_size"}), F.col("source").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size")))
        .select(F.col("source").alias("_source"), F.col("size").alias("_size"), F.col("bucket").alias("_bucket"), (F.col("chosen") - F.col("before")).alias("quota"))
        .where("quota > 0")
    )
    ranked = sized.withColumn("place", F.row_number().over(Window.partitionBy(*group).orderBy("rank_hash", "doc_id", *LOCATOR)))
    extra = (F.col("place") <= F.coalesce("quota", F.lit(0))).cast("long")
    return (
        ranked.join(
            quotas,
            F.col("source").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size")) & (F.col("bucket") == F.col("_bucket")),
            "left",
        )
        .join(plan, of_source)
        .withColumn("copies", F.when(F.col("size") > 0, F.col("passes") + extra).otherwise(0))
        .select("doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"), *LOCATOR)
    )
