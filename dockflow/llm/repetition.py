"""Rules on how much a document repeats itself, from a suffix array of its words.

The suffix array sorts all word positions of a text by what follows them, so
that repeated passages lie next to each other. It is built by prefix doubling:
positions are ranked by their first word, then by their first 2, 4, 8 words,
and each round ranks only those positions that are still tied. The ranks of
the rounds also give the longest common prefix of neighbours. The deepest
interval of common prefixes that holds a position is the longest passage that
starts there and occurs elsewhere too; the union of these passages is what the
maximal repeats of the text cover.

Texts of a batch are sorted together. Equal words of different texts count as
different, so no passage is ever matched across texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Texts are sorted together up to this many words; a longer text is sorted alone.
WORDS_AT_ONCE = 400_000
#: Passages of fewer than 2**2 words don't count as repeats.
SHORTEST_ROUND = 2
SHORTEST = 2**SHORTEST_ROUND
#: Words of the windows behind ``n_repeat_words``.
WINDOW = 8
WHITE_SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"

FIELDS = {
    "n_words": pa.int64(),
    "word_chars": pa.int64(),
    "n_symbols": pa.int64(),
    "n_dup_lines": pa.int64(),
    "n_repeat_words": pa.int64(),
    "n_covered_words": pa.int64(),
    "longest_repeat": pa.int64(),
}


def suffix_ranks(words: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The suffix array of ``words`` (numbers), and the ranks of each doubling round.

    ``rounds[k][i] == rounds[k][j]`` exactly if the ``2**k`` words from ``i`` and from
    ``j`` are equal. Each round has one more entry, for the end of the text.
    """
    n = len(words)
    order = np.argsort(words, kind="stable")
    tied = np.arange(n)
    keys = words[order]
    rank = np.full(n + 1, -1, np.int64)
    rounds = []
    while True:
        new = np.concatenate([[True], keys[1:] != keys[:-1]])
        rank[order[tied]] = tied[np.maximum.accumulate(np.where(new, np.arange(len(tied)), 0))]
        rounds.append(rank.astype(np.int32 if n < 2**31 else np.int64))
        alone = new & np.concatenate([new[1:], [True]])
        tied = tied[~alone]
        if not len(tied):
            return order, rounds
        at = order[tied]
        follows = np.minimum(at + 2 ** (len(rounds) - 1), n)
        keys = rank[at] * (n + 2) + rank[follows] + 1
        by_key = np.argsort(keys, kind="stable")
        order[tied], keys = at[by_key], keys[by_key]


def longest_repeats(words: np.ndarray) -> np.ndarray:
    """For each position, the length of the longest passage from there that also starts elsewhere.

    Passages of fewer than ``SHORTEST`` words count as 0.
    """
    order, rounds = suffix_ranks(words)
    longest = np.zeros(len(words), np.int64)
    if len(rounds) <= SHORTEST_ROUND:
        return longest
    ranks = rounds[SHORTEST_ROUND]
    near = np.flatnonzero(ranks[order[1:]] == ranks[order[:-1]])
    a, b = order[near], order[near + 1]
    shared = np.zeros(len(near), np.int64)
    for k in range(len(rounds) - 1, -1, -1):
        i, j = a + shared, b + shared
        inside = np.maximum(i, j) < len(words)
        same = inside & (rounds[k][np.minimum(i, len(words))] == rounds[k][np.minimum(j, len(words))])
        shared += same * 2**k
    np.maximum.at(longest, a, shared)
    np.maximum.at(longest, b, shared)
    return longest


def spanned(starts: np.ndarray, lengths: np.ndarray | int, n: int) -> np.ndarray:
    """Which of ``n`` positions lie in the union of spans."""
    edges = np.zeros(n + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + lengths, -1)
    return edges[:-1].cumsum() > 0


def repetition_counts(texts: list[list[bytes]]) -> np.ndarray:
    """For each text, given as words: words in repeated windows, words in any repeat, words of the longest repeat."""
    sizes = np.array([len(t) for t in texts])
    text_of = np.repeat(np.arange(len(texts)), sizes)
    found = np.zeros((len(texts), 3), np.int64)
    if not len(text_of):
        return found
    codes, names = pd.factorize(np.array([w for t in texts for w in t], dtype=object))
    longest = longest_repeats(text_of * len(names) + codes)
    windows, repeats = np.flatnonzero(longest >= WINDOW), np.flatnonzero(longest)
    for column, (starts, lengths) in enumerate(((windows, WINDOW), (repeats, longest[repeats]))):
        found[:, column] = np.bincount(text_of[spanned(starts, lengths, len(text_of))], minlength=len(texts))
    np.maximum.at(found[:, 2], text_of[repeats], longest[repeats])
    return found


def count_lines_again(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    return len(lines) - len(set(lines))


def measure(texts: list[str | None]) -> list[np.ndarray]:
    """The columns of ``FIELDS`` for whole texts."""
    texts = [t or "" for t in texts]
    rows, group, size = [], [], 0
    plain = np.zeros((len(texts), 4), np.int64)
    for i, text in enumerate(texts):
        # Bytes split at ASCII white space only.
        words = text.encode("utf-8", "surrogatepass").split()
        if group and size + len(words) > WORDS_AT_ONCE:
            rows.append(repetition_counts(group))
            group, size = [], 0
        group.append(words)
        size += len(words)
        blanks = sum(map(text.count, WHITE_SPACE))
        plain[i] = len(words), len(text) - blanks, sum(map(text.count, SYMBOLS)), count_lines_again(text)
    rows.append(repetition_counts(group))
    return [*plain.T, *np.concatenate(rows).T]


def repetition_of(text: Column) -> Column:
    """A struct of the counts in ``FIELDS`` for a whole text."""

    @F.arrow_udf(", ".join(f"{name} long" for name in FIELDS))
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            columns = measure(texts.to_pylist())
            yield pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, FIELDS.values())], list(FIELDS))

    return count(text)


def judge_repetition(
    docs: DataFrame,
    least_words: int = 20,
    window_percent: int = 30,
    covered_percent: int = 50,
    longest: int = 50,
) -> DataFrame:
    """All columns of ``docs`` but ``text``, with the counts of ``FIELDS``, ``base_failed`` and ``kept``, in place of any of these names.

    ``base_failed``: fewer than ``least_words`` words, or more than
    ``window_percent`` of them in windows of eight words that occur again.
    ``kept``: not so, and maximal repeats of four words or more cover at most
    ``covered_percent`` of the words, the longest having at most ``longest``
    words. Coverage also finds short phrases repeated between other words,
    which no window of eight words holds twice.

    Words are separated by ASCII white space. Null and empty texts have no
    words and fail; a text of one repeated word is one long repeat. Repeated
    rows are judged each; an empty table gives no rows. A text of any length is
    judged whole, in memory that grows with its length alone.
    """
    added = [*FIELDS, "base_failed", "kept"]
    rest = [c for c in docs.columns if c not in ("text", *added)]
    judged = docs.select(*rest, repetition_of(F.col("text")).alias("_found")).select(*rest, "_found.*")
    words = F.col("n_words")
    failed = (words < least_words) | (100 * F.col("n_repeat_words") > window_percent * words)
    repeats = (100 * F.col("n_covered_words") > covered_percent * words) | (F.col("longest_repeat") > longest)
    return judged.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & ~repeats)
