"""Hard negatives against a search over all pairs, on vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from dockflow.llm import hard_negatives

VECTORS = "vec_id long, embedding array<float>, label int, rank string"


def all_pairs(rows, is_anchor, positives=5, negatives=3):
    """The same rule, comparing every anchor with every row."""
    codes = {i: np.floor(np.asarray(v, np.float32).astype(float) * 256).astype(int) for i, v, _, _ in rows}
    labels = {i: label for i, _, label, _ in rows}
    found = []
    for anchor in filter(is_anchor, codes):
        scored = sorted((-int(codes[anchor] @ code), i) for i, code in codes.items() if i != anchor)
        near = [(-s, i) for s, i in scored if labels[i] == labels[anchor]][:positives]
        for score, positive in near:
            between = [(-s, i) for s, i in scored if labels[i] != labels[anchor] and 50 * score <= -100 * s <= 95 * score]
            found += [(anchor, positive, score, i, s, rank) for rank, (s, i) in enumerate(between[:negatives], 1)]
    return sorted(found)


def mined(spark, rows, **options):
    table = spark.createDataFrame(rows, VECTORS)
    return sorted(map(tuple, hard_negatives.mine_hard_negatives(spark, table, F.col("vec_id") % 10 == 0, **options).collect()))


@pytest.mark.parametrize("scale", [1.0, 40.0, 9000.0])
def test_equals_a_search_over_all_pairs(spark, scale):
    rng = np.random.default_rng(4)
    centres = rng.normal(0, 1, (12, 8))
    rows = [(i, (scale * (centres[i % 12] + rng.normal(0, 0.4, 8))).round(1).tolist(), i % 3, "") for i in range(400)]
    # A fifth of all rows is one vector, so that scores tie.
    rows += [(i, rows[5][1], i % 2, "") for i in range(400, 500)]
    want = all_pairs(rows, lambda i: i % 10 == 0)
    assert len(want) > 300
    assert mined(spark, rows) == want
    assert mined(spark, rows, anchors_at_once=20, shard_rows=90, sample_rows=30) == want


def test_cells_come_in_order_of_their_bounds():
    rng = np.random.default_rng(8)
    first, second = rng.normal(size=5), rng.normal(size=7)
    found = list(hard_negatives.cells_by_bound(first, second))
    assert [b for b, _ in found] == sorted((first[:, None] + second).ravel(), reverse=True)
    assert sorted(c for _, c in found) == list(range(35))


def test_a_search_stops_once_no_cell_can_change_the_result(monkeypatch):
    rng = np.random.default_rng(9)
    near, far = rng.normal(5, 0.1, (200, 4)), rng.normal(-5, 0.1, (200, 4))
    codes = (np.concatenate([near, far]) * 256).astype(int)
    table = pd.DataFrame({"vec_id": range(400), "label": 0, "code": list(codes)})
    books = [hard_negatives.fit_codebook(half) for half in np.array_split(codes.astype(float), 2, axis=1)]
    searcher = hard_negatives.Searcher(hard_negatives.Shard.build(table, 4, books), books, codes)
    visited = []
    every = hard_negatives.cells_by_bound
    monkeypatch.setattr(hard_negatives, "cells_by_bound", lambda a, b: (visited.append(1) or x for x in every(a, b)))
    searcher.search(codes[0], np.ones(400, bool), [hard_negatives.ScoreWindow(-np.inf, np.inf, 3)])
    assert 0 < len(visited) < 40


def test_odd_rows(spark):
    good = [(0, [1.0, 0.0, 0.0], 1, "a"), (1, [1.0, 0.0], 1, "b"), (2, [0.75], 2, "c"), (3, [], 2, "d")]
    odd = [
        (4, None, 1, None),
        (5, [1.0, None, 0.0], 2, None),
        (6, [float("nan"), 1.0, 1.0], 2, None),
        (7, [float("inf"), 1.0, 1.0], 2, None),
        (8, [0.9, 0.0, 0.0], None, None),
        (9, [1e30, 0.0, 0.0], 2, None),
        (2, [0.75], 2, "c"),
    ]
    assert mined(spark, good + odd) == [(0, 1, 65536, 2, 49152, 1)]
    assert mined(spark, odd) == []
    assert mined(spark, []) == []
