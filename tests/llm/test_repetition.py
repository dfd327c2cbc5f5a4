"""Repetition rules against a plain search for repeats, and on odd rows."""

from __future__ import annotations

import random
from collections import Counter

from dockflow.llm import repetition


def plain_counts(words: list[bytes]) -> tuple[int, int, int]:
    """The same counts by comparing every pair of positions."""
    n = len(words)
    longest = [0] * n
    for i in range(n):
        for j in range(n):
            length = 0
            while i != j and max(i, j) + length < n and words[i + length] == words[j + length]:
                length += 1
            longest[i] = max(longest[i], length)
    windows = Counter(tuple(words[i : i + 8]) for i in range(n - 7))
    again = {k for i in range(n - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(i, i + 8)}
    covered = {k for i in range(n) if longest[i] >= 4 for k in range(i, i + longest[i])}
    return len(again), len(covered), max((m for m in longest if m >= 4), default=0)


def test_repeats_equal_a_search_over_all_pairs_of_positions():
    rng = random.Random(5)
    texts = [[b"%d" % rng.randrange(rng.choice([1, 2, 9])) for _ in range(rng.choice([0, 1, 8, 9, 40]))] for _ in range(150)]
    assert [tuple(row) for row in repetition.repetition_counts(texts)] == [plain_counts(t) for t in texts]


def test_texts_sorted_in_parts_give_the_same_counts(monkeypatch):
    rng = random.Random(6)
    texts = [" ".join(rng.choices("abc", k=rng.randrange(60))) for _ in range(40)]
    whole = [c.tolist() for c in repetition.measure(texts)]
    monkeypatch.setattr(repetition, "WORDS_AT_ONCE", 50)
    assert [c.tolist() for c in repetition.measure(texts)] == whole


def test_rules_on_odd_texts(spark, invented_words):
    clean = invented_words(200, seed=1)
    passage = invented_words(60, seed=2)
    rows = [
        (1, None, 7),
        (2, "", 7),
        (3, clean, 7),
        (3, clean, 7),
        (4, "tick " * 500, 7),
        (5, "\n".join([clean, passage, invented_words(900, seed=3), passage]), 7),
        (6, " ".join(f"buy now pay much later {word}" for word in clean.split()[:20]), 7),
        (7, "#a b|\t\n \n#a b|\t\nend", 7),
    ]
    found = repetition.judge_repetition(spark.createDataFrame(rows, "doc_id long, text string, n_words int"))
    by_id = {r["doc_id"]: r for r in found.collect()}
    assert found.count() == len(rows) and found.columns.count("n_words") == 1
    assert {i for i, r in by_id.items() if r["kept"]} == {3}
    assert {i for i, r in by_id.items() if r["base_failed"]} == {1, 2, 4, 7}
    assert (by_id[4]["n_words"], by_id[4]["n_repeat_words"], by_id[4]["longest_repeat"]) == (500, 500, 499)
    assert by_id[5]["longest_repeat"] == 60
    assert (by_id[6]["n_repeat_words"], by_id[6]["n_covered_words"]) == (0, 100)
    # A no-break space is part of a word; blank lines aren't repeated lines.
    assert [by_id[7][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines")] == [3, 13, 4, 1]


def test_no_documents_give_no_rows(spark):
    assert repetition.judge_repetition(spark.createDataFrame([], "doc_id long, text string")).count() == 0
