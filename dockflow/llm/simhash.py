"""Near duplicates by SimHash fingerprints, searched with a hierarchical index in Gray order.

Distinct fingerprints that link within ``d`` bits agree on at least two of
``d + 2`` equal parts. Each pair of parts is a mask, and the bits under it are
an upper node of the index: all fingerprints that share them are searched
together, wherever they are in the table. Inside a node, fingerprints are
sorted by their rank in the Gray code, so neighbours share long bit patterns.
Runs of neighbours form lower nodes that store the bits all members agree on.
A search adds up differing bits on its way down and leaves out a node, with
everything below it, once the sum exceeds ``d``.

One task searches an upper node. A node of more than ``NODE_CODES``
fingerprints is first split by longer masks, so no task's share grows with the
corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.llm.components import connected_components
from dockflow.llm.locators import LOCATOR, with_locator
from dockflow.sinks.tables import stage

HASH_SEED = 42
FAN_OUT = 8
PAIRS_AT_ONCE = 1 << 21
NODE_CODES = 1 << 20


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of lower-cased word shingles, each counted as often as it occurs; 0 without words.

    A bit is set if it is set in over half of the shingles' hashes.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    size = min(shingle, len(words))
    hashes = [xxhash.xxh64_intdigest(line[a:b], HASH_SEED) for a, b in zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist())]
    bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<u8")[0])


def fingerprint_of(text: Column, shingle: int) -> Column:
    """The fingerprint of a whole text as a signed long."""

    @F.arrow_udf("long")
    def fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = np.fromiter((fingerprint(t.as_py(), shingle) for t in texts), np.uint64, len(texts))
            yield pa.array(found.view(np.int64))

    return fingerprints(text)


def masks(distance: int) -> list[int]:
    """Every pair of ``distance + 2`` parts of 64 bits; fingerprints within ``distance`` agree under one of them."""
    edges = [64 * i // (distance + 2) for i in range(distance + 3)]
    parts = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    return [a | b for a, b in combinations(parts, 2)]


def longer_masks(mask: int, distance: int) -> list[int]:
    """``mask`` with one of ``distance + 1`` parts of the other bits.

    Fingerprints within ``distance`` that agree under ``mask`` agree under one of them.
    """
    free = [bit for bit in range(64) if not mask >> bit & 1]
    edges = [len(free) * i // (distance + 1) for i in range(distance + 2)]
    return [mask | sum(1 << bit for bit in free[low:high]) for low, high in zip(edges, edges[1:])]


def signed(value: int) -> int:
    return value - (1 << 64) if value >= 1 << 63 else value


def gray_rank(code: Column) -> Column:
    """The place of a 64-bit pattern in the reflected Gray code."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(F.shiftrightunsigned(code, shift))
    return code


class GrayIndex:
    """The lower nodes of many upper nodes at once, over codes sorted by upper node and Gray rank."""

    def __init__(self, codes: np.ndarray, groups: np.ndarray):
        """``groups``: each code's upper node, numbered from 0 in order."""
        self.codes, self.groups = codes, groups
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        low = high = codes
        while True:
            first = np.searchsorted(groups, groups)
            starts = np.flatnonzero((np.arange(len(groups)) - first) % FAN_OUT == 0)
            low, high = np.bitwise_and.reduceat(low, starts), np.bitwise_or.reduceat(high, starts)
            self.levels.append((starts, low, ~(low ^ high)))
            groups = groups[starts]
            if len(groups) == groups[-1] + 1:
                return

    def within(self, queries: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, later code) of positions in one upper node whose codes differ in up to ``distance`` bits."""
        nodes = self.groups[queries]
        summed = np.zeros(len(queries), np.int64)
        seen = np.zeros(len(queries), np.uint64)
        for depth in range(len(self.levels) - 1, -1, -1):
            starts, pattern, shared = self.levels[depth]
            summed += np.bitwise_count((self.codes[queries] ^ pattern[nodes]) & shared[nodes] & ~seen)
            kept = summed <= distance
            queries, nodes, summed = queries[kept], nodes[kept], summed[kept]
            seen = shared[nodes]
            below = len(self.levels[depth - 1][0]) if depth else len(self.codes)
            sizes = np.append(starts[1:], below)[nodes] - starts[nodes]
            offsets = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            queries, summed, seen = np.repeat(queries, sizes), np.repeat(summed, sizes), np.repeat(seen, sizes)
            nodes = np.repeat(starts[nodes], sizes) + offsets
        later = nodes > queries
        queries, nodes = queries[later], nodes[later]
        near = np.bitwise_count(self.codes[queries] ^ self.codes[nodes]) <= distance
        return queries[near], nodes[near]


def linked_codes(codes: np.ndarray, groups: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Each linked code with the first code it is linked to, directly or over others of its upper node."""
    index, label = GrayIndex(codes, groups), np.arange(len(codes))
    sizes = np.bincount(groups)[groups]
    queries = np.flatnonzero(sizes > 1)
    shares = np.cumsum(sizes[queries]) // PAIRS_AT_ONCE
    links = [index.within(part, distance) for part in np.split(queries, np.flatnonzero(np.diff(shares)) + 1) if len(part)]
    a, b = (np.concatenate(x) for x in zip(*links)) if links else (label[:0], label[:0])
    while (label[a] != label[b]).any():
        least = np.minimum(label[a], label[b])
        for side in (label[a], label[b]):
            np.minimum.at(label, side, least)
        label = label[label]
    joined = np.flatnonzero(label != np.arange(len(label)))
    return codes[joined], codes[label[joined]]


def search_nodes(distance: int):
    """Links inside the upper nodes of a partition sorted by node; a node may run over several batches."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def links(rows: np.ndarray) -> pa.RecordBatch:
            new = np.append(False, (rows[1:, :2] != rows[:-1, :2]).any(axis=1))
            a, b = linked_codes(np.ascontiguousarray(rows[:, 2]).view(np.uint64), np.cumsum(new), distance)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        for batch in batches:
            rows = np.column_stack([batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(3)])
            if not len(rows):
                continue
            last = int(np.flatnonzero((rows[:, :2] == rows[-1, :2]).all(axis=1))[0])
            if last or held and (held[-1][-1, :2] != rows[0, :2]).any():
                yield links(np.concatenate([*held, rows[:last]]))
                held = []
            held.append(rows[last:])
        if held:
            yield links(np.concatenate(held))

    return search


def placed_under(codes: DataFrame, masks_of: Column) -> DataFrame:
    """Each code once for every mask in ``masks_of``, with the node it belongs to: ``mask`` and ``pattern``."""
    return codes.select("code", F.explode(masks_of).alias("mask")).withColumn("pattern", F.col("code").bitwiseAND(F.col("mask")))


def upper_nodes(codes: DataFrame, distance: int, most: int) -> DataFrame:
    """``mask``, ``pattern`` and ``code`` of all upper nodes, none with more than ``most`` codes.

    Every split lengthens the masks, and a node with n bits outside its mask
    has at most 2**n codes, so splitting ends.
    """
    if most < 1 << distance:
        raise ValueError("a node must have room for all codes that differ in the searched distance")
    level, small = masks(distance), []
    placed = placed_under(codes, F.array(*(F.lit(signed(m)) for m in level)))
    while True:
        crowded = placed.groupBy("mask", "pattern").count().where(F.col("count") > most).select("mask", "pattern")
        crowded = stage(crowded, codes.sparkSession, "crowded-nodes")
        if crowded.isEmpty():
            return reduce(DataFrame.unionByName, small, placed)
        small.append(placed.join(crowded, ["mask", "pattern"], "left_anti"))
        longer = {m: longer_masks(m, distance) for m in level}
        table = F.create_map(*(x for m, parts in longer.items() for x in (F.lit(signed(m)), F.array(*(F.lit(signed(p)) for p in parts)))))
        placed = placed_under(placed.join(crowded, ["mask", "pattern"], "left_semi"), table[F.col("mask")])
        level = sorted({p for parts in longer.values() for p in parts})


def near_links(codes: DataFrame, distance: int, most: int = NODE_CODES) -> DataFrame:
    """Links ``a``, ``b`` that join all distinct values of ``code`` within ``distance`` bits into their groups."""
    return (
        upper_nodes(codes, distance, most)
        .repartition("mask", "pattern")
        .withColumn("rank", gray_rank(F.col("code")))
        .sortWithinPartitions("mask", "pattern", "rank")
        .select("mask", "pattern", "code")
        .mapInArrow(search_nodes(distance), "a long, b long")
    )


def near_duplicates(spark: SparkSession, docs: DataFrame, shingle: int, distance: int) -> DataFrame:
    """One row per document with its group of near duplicates.

    ``docs`` is read from files and has ``doc_id`` and ``text``. Documents link
    if their fingerprints differ in up to ``distance`` bits. Returns
    ``doc_id``, ``fingerprint`` (16 hexadecimal digits), ``component_id`` (the
    smallest identifier reachable over links), ``kept`` (one document of each
    group: the smallest identifier, then the first place) and the document's
    ``file`` and ``row``. Texts without words, null ones included, have
    fingerprint zero and link like any other; an empty table gives no rows;
    other columns are ignored.
    """
    printed = stage(with_locator(docs.select("doc_id", "text")).select("doc_id", *LOCATOR, fingerprint_of(F.col("text"), shingle).alias("code")), spark, "fingerprints")
    firsts = stage(printed.groupBy("code").agg(F.min(F.struct("doc_id", *LOCATOR)).alias("first")), spark, "distinct-fingerprints")
    groups = connected_components(spark, near_links(firsts.select("code"), distance))
    rooted = firsts.join(groups, F.col("code") == F.col("node"), "left").select("code", "first", F.coalesce("root", "code").alias("root"))
    rooted = stage(rooted, spark, "fingerprint-groups")
    keepers = rooted.groupBy("root").agg(F.min("first").alias("keeper"))
    keeper = F.col("keeper")
    return printed.join(rooted.select("code", "root").join(keepers, "root"), "code").select(
        "doc_id",
        F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"),
        keeper["doc_id"].alias("component_id"),
        ((F.col("file") == keeper["file"]) & (F.col("row") == keeper["row"])).alias("kept"),
        *LOCATOR,
    )
