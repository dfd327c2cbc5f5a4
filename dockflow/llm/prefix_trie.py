"""The prefix trie of a set of conversations: which first turns they share.

A node stands for a sequence of first turns, and its members are the
conversations that begin with it. Caching the shared turns of a node saves
reading them again for every further member.

Every prefix has a digest that grows turn by turn. Tasks count their digests
in small count-min sketches, which are merged and sent to all tasks. The
sketch never counts too few, so an estimate of one proves that a prefix has a
single member; its node is then complete where the row is. In most tables
these are nearly all turns. Only prefixes that may be shared are shuffled and
grouped, and that grouping is exact.

No step walks the trie level by level. The smallest member of a node owns it,
so a conversation owns the last part of its own path, from some depth on.
Children, leaves and saved bytes of a node's subtree are then sums over the
node's members, which need to know that depth and nothing of each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockflow.sinks.tables import stage

#: Turns are ordered in segments of so many turn numbers, so that a very long conversation is no single task's work.
SEGMENT = 4096
SKETCH_ROWS = 4
SKETCH_BLOCK = 1 << 16
#: The sketch has about four counters of a byte for each turn and row, but never more than this many.
WIDEST = 1 << 24
PREFIX = ["prefix_a", "prefix_b"]
PARENT = ["parent_a", "parent_b"]


class PrefixTrie(NamedTuple):
    """``nodes``, and the node (``prefix_a``, ``prefix_b``) at which each conversation ends."""

    nodes: DataFrame
    ends: DataFrame


def running(rows: DataFrame, order: list[Column], totals: dict[str, tuple]) -> DataFrame:
    """Add running totals over each conversation's turns, and ``all_<name>`` over the whole of it.

    ``totals`` names an aggregate function and its column. Totals run inside a
    segment; what earlier segments add comes from one row for each of them.
    """
    inside = Window.partitionBy("conv_id", "segment").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("conv_id")
    parts = rows.groupBy("conv_id", "segment").agg(*[f(c).alias(n) for n, (f, c) in totals.items()])
    parts = parts.select(
        "conv_id",
        "segment",
        *[F.coalesce(f(n).over(earlier), F.lit(0)).alias(f"before_{n}") for n, (f, _) in totals.items()],
        *[f(n).over(whole).alias(f"all_{n}") for n, (f, _) in totals.items()],
    )
    found = rows.select("*", *[f(c).over(inside).alias(n) for n, (f, c) in totals.items()]).join(parts, ["conv_id", "segment"])
    joined = {n: F.col(n).bitwiseXOR(F.col(f"before_{n}")) if f is F.bit_xor else F.col(n) + F.col(f"before_{n}") for n, (f, _) in totals.items()}
    return found.withColumns(joined).drop(*[f"before_{n}" for n in totals])


def prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each conversation and depth, 0 included, with the digests of the prefix and of its parent.

    ``before`` has the bytes of the turns above it, ``length`` and ``bytes``
    the turns and bytes of the whole conversation.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    said = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id",
        "turn",
        F.coalesce(F.floor(F.col("turn") / SEGMENT), F.lit(-(2**62))).alias("segment"),
        F.sha2(F.concat(F.length(role).cast("string"), F.lit(" "), role, text).cast("binary"), 256).alias("said"),
        F.octet_length(text).cast("long").alias("size"),
    )
    numbered = said.withColumn("one", F.lit(1))
    order = [F.asc_nulls_first("turn"), F.col("said")]
    placed = running(numbered, order, {"depth": (F.sum, "one")}).withColumns(
        {f"turn_{x}": F.xxhash64(F.lit(x), F.col("depth"), F.col("said")) for x in "ab"}
    )
    totals = {"prefix_a": (F.bit_xor, "turn_a"), "prefix_b": (F.bit_xor, "turn_b"), "upto": (F.sum, "size")}
    found = running(placed, [F.col("depth")], totals).select(
        "conv_id",
        "depth",
        *PREFIX,
        *[F.col(f"prefix_{x}").bitwiseXOR(F.col(f"turn_{x}")).alias(f"parent_{x}") for x in "ab"],
        (F.col("upto") - F.col("size")).alias("before"),
        F.col("all_depth").alias("length"),
        F.col("all_upto").alias("bytes"),
    )
    roots = conversations.where(F.col("conv_id").isNotNull()).select("conv_id", F.lit(0).alias("length"), F.lit(0).alias("bytes"))
    roots = roots.unionByName(said.select("conv_id", F.lit(1).alias("length"), F.col("size").alias("bytes")))
    roots = roots.groupBy("conv_id").agg(F.sum("length").alias("length"), F.sum("bytes").alias("bytes"))
    zero, none = F.lit(0).cast("long"), F.lit(None).cast("long")
    roots = roots.withColumns({"depth": zero, "before": zero, **dict.fromkeys(PREFIX, zero), **dict.fromkeys(PARENT, none)})
    return found.unionByName(roots)


def sketch_slots(first: np.ndarray, second: np.ndarray, width: int) -> np.ndarray:
    """The counter of each digest in each row of a sketch; ``width`` is a power of two."""
    a, b = (np.asarray(x, np.int64).view(np.uint64) for x in (first, second))
    rows = np.arange(SKETCH_ROWS, dtype=np.uint64)[:, None]
    return ((a + rows * (b | np.uint64(1))) & np.uint64(width - 1)).astype(np.int64) + rows.astype(np.int64) * width


def count_min_sketch(digests: DataFrame, width: int) -> np.ndarray:
    """How many rows have fallen on each counter, where 2 stands for any more than one."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = np.zeros(SKETCH_ROWS * width, np.uint8)
        for batch in batches:
            slots, times = np.unique(sketch_slots(batch[PREFIX[0]], batch[PREFIX[1]], width), return_counts=True)
            counters[slots] = np.minimum(counters[slots] + times, 2)
        blocks = counters.reshape(-1, min(SKETCH_BLOCK, width))
        used = np.flatnonzero(blocks.any(axis=1))
        yield pd.DataFrame({"block": used, "counters": [blocks[i].tobytes() for i in used]})

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, total = None, None
        for batch in batches:
            for block, counters in zip(batch["block"], batch["counters"]):
                part = np.frombuffer(counters, np.uint8)
                if block == current:
                    total = np.minimum(total + part, 2)
                    continue
                if current is not None:
                    yield pd.DataFrame({"block": [current], "counters": [total.tobytes()]})
                current, total = block, part
        if current is not None:
            yield pd.DataFrame({"block": [current], "counters": [total.tobytes()]})

    schema = "block long, counters binary"
    parts = digests.select(*PREFIX).mapInPandas(count, schema)
    merged = parts.repartition("block").sortWithinPartitions("block").mapInPandas(merge, schema)
    sketch = np.zeros((SKETCH_ROWS * width // min(SKETCH_BLOCK, width), min(SKETCH_BLOCK, width)), np.uint8)
    for row in merged.toLocalIterator():
        sketch[row["block"]] = np.frombuffer(row["counters"], np.uint8)
    return sketch.ravel()


def mark_single(spark: SparkSession, rows: DataFrame, sketch: np.ndarray) -> DataFrame:
    """Add ``single`` and ``parent_single``: whether the sketch proves that a prefix has one member."""
    sent = spark.sparkContext.broadcast(sketch)

    @F.pandas_udf("boolean")
    def counted_once(first: pd.Series, second: pd.Series) -> pd.Series:
        slots = sketch_slots(first.to_numpy(), second.to_numpy(), len(sent.value) // SKETCH_ROWS)
        return pd.Series(sent.value[slots].min(axis=0) == 1)

    parent = [F.coalesce(c, F.lit(0)) for c in PARENT]
    return rows.withColumns({"single": counted_once(*PREFIX), "parent_single": counted_once(*parent)})


def build_trie(spark: SparkSession, turns: DataFrame, conversations: DataFrame | None = None) -> PrefixTrie:
    """The prefix trie of ``turns`` (``conv_id`` long, ``turn`` long, ``role``, ``text``).

    ``nodes`` has, for each distinct sequence of first turns, its smallest
    member ``conv_id`` and its ``depth``, which together name it; the smallest
    member of its parent (``parent_conv_id``, null for the root); members
    (``n_convs``), children (``n_children``), childless nodes of its subtree,
    itself included (``n_leaves``); and ``saved_bytes``: what caching saves in
    its subtree, counting each node's last text once for every member but one.

    Turns are ordered by number, null first, ties by a digest of role and
    text. Null roles and texts count as empty; repeated rows are turns of their
    own; rows without a ``conv_id`` and other columns are ignored.
    ``conversations`` (``conv_id``) may name further ones without turns, which
    end at the root. No conversations give no nodes. Texts of any length are
    read once and not moved.
    """
    everyone = turns.select("conv_id").limit(0) if conversations is None else conversations
    rows = stage(prefixes(turns, everyone), spark, "prefixes")
    width = 1 << int(np.clip(4 * rows.count(), 1 << 10, WIDEST) - 1).bit_length()
    rows = stage(mark_single(spark, rows, count_min_sketch(rows, width)), spark, "marked-prefixes")
    shared, single = rows.where("NOT single"), rows.where("single")

    owners = stage(
        shared.groupBy(*PREFIX).agg(
            F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("before").alias("before"), F.max("length").alias("longest")
        ),
        spark,
        "shared-prefixes",
    )
    owned = owners.unionByName(single.select(*PREFIX, "conv_id", "depth", "before", F.col("length").alias("longest")))
    own_parts = owned.groupBy("conv_id").agg(
        F.min(F.struct("depth", "before")).alias("own"), F.bool_or(F.col("longest") == F.col("depth")).alias("owns_leaf")
    )

    # A conversation that owns no node repeats another one or its beginning.
    own_depth = F.coalesce("own.depth", F.col("length") + 1)
    not_owned = F.coalesce("own.before", "bytes") - F.col("before")
    below = F.col("depth") + 1
    sums = shared.join(own_parts, "conv_id", "left").select(
        *PREFIX,
        *PARENT,
        "conv_id",
        "depth",
        ((own_depth <= below) & (below <= F.col("length"))).cast("long").alias("child"),
        F.coalesce("owns_leaf", F.lit(False)).cast("long").alias("leaf"),
        F.when(F.col("depth") < own_depth, not_owned).otherwise(0).alias("saved"),
    )
    grouped = sums.groupBy(*PREFIX).agg(
        *[F.min(c).alias(c) for c in (*PARENT, "conv_id", "depth")],
        F.count("*").alias("n_convs"),
        F.sum("child").alias("n_children"),
        F.sum("leaf").alias("n_leaves"),
        F.sum("saved").alias("saved_bytes"),
    )
    one, zero = F.lit(1).cast("long"), F.lit(0).cast("long")
    alone = single.select(
        *PREFIX, *PARENT, "conv_id", "depth", "parent_single", one.alias("n_convs"), (F.col("depth") < F.col("length")).cast("long").alias("n_children"), one.alias("n_leaves"), zero.alias("saved_bytes")
    )
    hanging = grouped.unionByName(alone.where("NOT parent_single OR depth = 0").drop("parent_single"))
    parents = owners.select(*[F.col(p).alias(q) for p, q in zip(PREFIX, PARENT)], F.col("conv_id").alias("parent_conv_id"))
    # A parent that isn't among the shared prefixes has the same single member.
    own_parent = F.when(F.col("depth") > 0, F.coalesce("parent_conv_id", "conv_id"))
    hung = hanging.join(parents, PARENT, "left").withColumn("parent_conv_id", own_parent)
    tails = alone.where("parent_single AND depth > 0").drop("parent_single").withColumn("parent_conv_id", F.col("conv_id"))
    nodes = hung.unionByName(tails).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", *PREFIX
    )
    return PrefixTrie(nodes, rows.where("depth = length").select("conv_id", *PREFIX))
