"""Benchmark passages inside documents, by SimHash over windows as long as each item.

A window of a document has as many words as the benchmark item it is compared
with; a document with fewer words is one window. Window and item fingerprints within a radius are found through blocks:
fingerprints that differ in up to ``RADIUS`` of 64 bits differ in at most
``RADIUS // BLOCKS`` bits of at least one block, so looking up every block
misses none. Each pair found is then verified by the exact weighted overlap of
its word shingles.

Only windows that share a shingle with an item of their length are
fingerprinted; others have no overlap and could never be verified. Documents
are judged where they are read: nothing is shuffled.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.sinks.tables import stage

WORD = re.compile(r"\w+")
BLOCKS = 8
RADIUS = 16
ITEMS_AT_ONCE = 20_000
PAIRS_AT_ONCE = 1 << 22
FOUND = "array<struct<item_id: long, similarity: double, first_word: int>>"
#: For each byte, the bytes that differ from it in at most RADIUS // BLOCKS bits.
NEAR_BYTES = np.bitwise_count(np.arange(256)[:, None] ^ np.arange(256)) <= RADIUS // BLOCKS


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def bit_sums(words: list[str]) -> np.ndarray:
    """Row ``i``: for each of 64 bits, how many of the first ``i`` words' hashes have it set."""
    hashes = np.fromiter((xxhash.xxh64_intdigest(w) for w in words), np.uint64, len(words))
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
    return np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(bits, axis=0, dtype=np.int32)])


def window_prints(sums: np.ndarray, starts: np.ndarray, words: int) -> np.ndarray:
    """SimHash of each window of ``words`` words, as rows of 8 bytes."""
    return np.packbits((sums[starts + words] - sums[starts]) * 2 > words, axis=1)


class Items:
    """Benchmark items, by their number of words and by their shingles; each is known by its place in the list."""

    def __init__(self, items: list[tuple[int | None, str]], shingle: int):
        self.shingle = shingle
        self.ids = [item_id for item_id, _ in items]
        self.words = {item: words for item, (_, text) in enumerate(items) if (words := words_of(text))}
        self.vocabulary = {w: i for i, w in enumerate(sorted({w for words in self.words.values() for w in words}), 1)}
        self.shingles = {item: Counter(self._cut(self._codes(words), len(words))) for item, words in self.words.items()}
        self.lengths_with: dict[tuple[int, ...], set[int]] = defaultdict(set)
        by_length: dict[int, list[int]] = defaultdict(list)
        for item, words in self.words.items():
            by_length[len(words)].append(item)
            for s in self.shingles[item]:
                self.lengths_with[s].add(len(words))
        self.by_length = {
            n: (ids, np.concatenate([window_prints(bit_sums(self.words[i]), np.array([0]), n) for i in ids])) for n, ids in by_length.items()
        }
        self.sizes = sorted({min(shingle, n) for n in by_length})

    def _codes(self, words: list[str]) -> list[int]:
        """Word numbers; words that no item has are all 0."""
        return [self.vocabulary.get(w, 0) for w in words]

    def _cut(self, codes: list[int], words: int) -> list[tuple[int, ...]]:
        size = min(self.shingle, words)
        return [tuple(codes[i : i + size]) for i in range(len(codes) - size + 1)]

    def candidate_windows(self, codes: list[int]) -> dict[int, np.ndarray]:
        """By item length, the starts of windows that share a shingle with an item of that length."""
        known = np.array(codes) > 0
        starts: dict[int, list[np.ndarray]] = defaultdict(list)
        for size in self.sizes:
            run = np.convolve(known, np.ones(size, int))[size - 1 : len(codes)] == size
            for at in np.flatnonzero(run):
                for n in self.lengths_with.get(tuple(codes[at : at + size]), ()):
                    width = min(n, len(codes))
                    starts[n].append(np.arange(max(0, at + size - width), min(at, len(codes) - width) + 1))
        return {n: np.unique(np.concatenate(s)) for n, s in starts.items()}

    @staticmethod
    def within_radius(found: np.ndarray, prints: np.ndarray) -> Iterator[tuple[int, int]]:
        """Pairs of a window's and an item's position whose fingerprints differ in up to ``RADIUS`` bits."""
        near = np.zeros((len(found), len(prints)), bool)
        for block in range(BLOCKS):
            near |= NEAR_BYTES[found[:, block]][:, prints[:, block]]
        at, which = np.nonzero(near)
        within = np.bitwise_count(found[at] ^ prints[which]).sum(axis=1) <= RADIUS
        return zip(at[within].tolist(), which[within].tolist())

    def find(self, text: str | None, threshold: float) -> list[dict]:
        """Items with a window of at least ``threshold`` overlap, each with its best and first such window."""
        words = words_of(text)
        codes = self._codes(words)
        best: dict[int, tuple[float, int]] = {}
        windows = self.candidate_windows(codes) if words else {}
        sums = bit_sums(words) if windows else None
        for n, starts in windows.items():
            (ids, prints), width = self.by_length[n], min(n, len(words))
            step = max(1, PAIRS_AT_ONCE // len(ids))
            for part in (starts[i : i + step] for i in range(0, len(starts), step)):
                for start, item in self.within_radius(window_prints(sums, part, width), prints):
                    similarity = self.overlap(codes[part[start] : part[start] + width], ids[item])
                    if similarity >= threshold and similarity > best.get(ids[item], (0.0, 0))[0]:
                        best[ids[item]] = (similarity, int(part[start]))
        return [{"item_id": self.ids[i], "similarity": s, "first_word": at} for i, (s, at) in sorted(best.items())]

    def overlap(self, codes: list[int], item: int) -> float:
        """Shared shingles over all shingles of window and item, each weighted by how often it occurs."""
        cut, own = self._cut(codes, len(codes)), self.shingles[item]
        shared = sum((Counter(s for s in cut if s in own) & own).values())
        return shared / (len(cut) + sum(own.values()) - shared)


def find_passages(text: Column, items: list[tuple[int | None, str]], shingle: int = 5, threshold: float = 0.8) -> Column:
    """Benchmark items found in a text: ``item_id``, ``similarity`` and the window's ``first_word``."""

    @F.arrow_udf(FOUND)
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = Items(items, shingle)
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("similarity", pa.float64()), ("first_word", pa.int32())]))
        for texts in batches:
            yield pa.array([known.find(t.as_py(), threshold) for t in texts], kind)

    # Without this the optimizer would search twice: once to see whether anything is found, once for the result.
    return find.asNondeterministic()(text)


def mark_contamination(docs: DataFrame, benchmark: DataFrame, shingle: int = 5, threshold: float = 0.8, name: str = "passages") -> DataFrame:
    """All columns of ``docs``, with the benchmark items found in each text as ``name``, in place of any of that name.

    ``benchmark`` has ``item_id`` and ``text``. Every distinct row of it is an
    item of its own, also where ids repeat or are null; items without words are
    never found. Texts without words and null texts have no passages; repeated
    rows are judged each; an empty table gives no rows. Texts of any length are
    searched whole.

    Tasks hold ``ITEMS_AT_ONCE`` items at most. A larger benchmark is searched
    in blocks, one pass over the documents for each, with the documents stored
    in between.
    """
    spark = docs.sparkSession
    wanted = benchmark.where("text IS NOT NULL").select(F.col("item_id").cast("long"), "text").distinct()
    blocks = -(-wanted.count() // ITEMS_AT_ONCE)
    marked = docs.withColumn(name, F.array().cast(FOUND))
    for block in range(blocks):
        items = wanted.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        items = sorted(map(tuple, items), key=lambda item: (item[0] is None, item))
        marked = stage(marked, spark, "searched-documents") if block else marked
        marked = marked.withColumn(name, F.concat(name, find_passages(F.col("text"), items, shingle, threshold)))
    return marked
