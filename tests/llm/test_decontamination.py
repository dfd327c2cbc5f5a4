"""Benchmark passages planted in documents, whole and edited, against brute force over all windows."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from dockflow.llm import decontamination


def shingles(words):
    """How often each run of five words occurs; fewer words are one run."""
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))


def best_overlap(items, text):
    """The best similarity of every item over all windows, without fingerprints."""
    words, best = re.findall(r"\w+", text.lower()), {}
    for item, passage in items:
        own = re.findall(r"\w+", passage.lower())
        width = min(len(own), len(words))
        windows = [shingles(words[i : i + width]) for i in range(len(words) - width + 1)] if own else []
        best[item] = max(((w & shingles(own)).total() / (w | shingles(own)).total() for w in windows), default=0.0)
    return best


@pytest.fixture(scope="module")
def benchmark_rows(invented_words):
    return [(i, invented_words(12 + 3 * i, 50 + i)) for i in range(20)] + [(50, "four words are here"), (51, "")]


def test_found_passages_match_brute_force(invented_words, benchmark_rows):
    items = decontamination.Items(benchmark_rows, 5)
    for item, passage in benchmark_rows[:21]:
        words = passage.split()
        edits = [passage, passage.upper() + "!", " ".join(words[1:]), " ".join([*words[:-1], "changed"]), " ".join([*words[:4], "more", *words[4:]]), " ".join(words[: len(words) // 2])]
        for edit in edits:
            for text in (f"{invented_words(40, 7)} {edit} {invented_words(40, 8)}", edit, f"{edit} end"):
                want = {i: s for i, s in best_overlap(benchmark_rows, text).items() if s >= 0.8}
                assert {f["item_id"]: f["similarity"] for f in items.find(text, 0.8)} == pytest.approx(want)
        assert items.find(passage, 0.8)[0] == {"item_id": item, "similarity": 1.0, "first_word": 0}


def test_marks_documents_with_odd_rows(spark, invented_words, benchmark_rows):
    passage = benchmark_rows[5][1]
    rows = [(1, f"x {passage} y", "a"), (1, f"x {passage} y", "a"), (2, None, "b"), (3, "", "c"), (4, invented_words(9000, 3), "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, passages string")
    known = spark.createDataFrame([*benchmark_rows, (60, None)], "item_id long, text string")
    found = decontamination.mark_contamination(docs, known).collect()
    assert [(r.doc_id, [p.item_id for p in r.passages]) for r in found] == [(1, [5]), (1, [5]), (2, []), (3, []), (4, [])]
    assert decontamination.mark_contamination(docs, known.limit(0)).where("size(passages) > 0").count() == 0
    assert decontamination.mark_contamination(docs.limit(0), known).count() == 0


def test_items_go_out_in_blocks(spark, benchmark_rows, monkeypatch):
    monkeypatch.setattr(decontamination, "ITEMS_AT_ONCE", 4)
    docs = spark.createDataFrame([(i, t) for i, t in benchmark_rows if t], "doc_id long, text string")
    found = decontamination.mark_contamination(docs, spark.createDataFrame(benchmark_rows, "item_id long, text string")).collect()
    assert all([p.item_id for p in r.passages] == [r.doc_id] for r in found)


def test_items_that_share_an_id_or_have_none_are_all_found(spark, invented_words):
    texts = [invented_words(30, seed) for seed in range(200, 204)]
    known = spark.createDataFrame(list(zip([1, 1, None, None], texts)), "item_id long, text string")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontamination.mark_contamination(docs, known).collect()
    assert [[p.item_id for p in r.passages] for r in found] == [[1], [1], [None], [None]]


def test_an_item_without_its_last_word_is_found_as_a_document(spark, invented_words):
    item = invented_words(59, 300)
    docs = spark.createDataFrame([(1, item.rsplit(" ", 1)[0])], "doc_id long, text string")
    found = decontamination.mark_contamination(docs, spark.createDataFrame([(4, item)], "item_id long, text string")).first()
    assert [(p.item_id, round(p.similarity, 3)) for p in found.passages] == [(4, round(54 / 55, 3))]
