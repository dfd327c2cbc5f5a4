"""Source targets, exact budgets and seeded choice."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from dockflow.llm import mixing


def test_targets_stop_at_the_cap_and_share_the_rest():
    found = mixing.share_targets({"b": 100, None: 300, "a": 10, "c": 0}, (5, 2, 1), 3)
    assert found == {"a": 30.0, "b": pytest.approx(380 * 2 / 7) if 380 * 2 / 7 < 300 else 300.0, "c": 0.0, None: pytest.approx(380 * 5 / 7)}
    assert sum(found.values()) == pytest.approx(410)


@pytest.mark.parametrize("seed", range(12))
def test_fill_reaches_the_best_sum(seed):
    rng = np.random.default_rng(seed)
    lengths, counts = rng.choice(np.arange(2, 30), 4, replace=False), rng.integers(0, 4, 4)
    budget = int(rng.integers(0, 90))
    taken = mixing.fill_exactly(lengths, counts, budget)
    sums = {sum(int(k) * int(n) for k, n in zip(pick, lengths)) for pick in itertools.product(*(range(c + 1) for c in counts))}
    assert (taken <= counts).all() and (taken >= 0).all()
    assert int((taken * lengths).sum()) == max(s for s in sums if s <= budget)


def test_mix_meets_targets_with_odd_rows(spark, stored):
    rows = [(i, "w " * (1 + i % 37), f"s{i % 4}" if i % 5 else None, i) for i in range(3000)]
    rows += [(i, "same length", "s0", 0) for i in range(3000, 5000)] + [(5000, None, "s1", 0), (5001, "", None, 0), (1, "w", "s1", 0)]
    docs = stored(rows, "doc_id long, text string, source string, size long")
    found = mixing.mix_sources(spark, docs)
    again = mixing.mix_sources(spark, docs)
    assert found.count() == len(rows)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(map(tuple, again.collect()), key=str)
    for r in found.groupBy("source", "target").agg({"taken": "sum"}).collect():
        assert abs(r["sum(taken)"] - r["target"]) <= 1
    assert found.where("taken > 3 * size OR copies < 0 OR size = 0 AND copies > 0").count() == 0


def test_empty_table(spark, stored):
    assert mixing.mix_sources(spark, stored([], "doc_id long, text string, source string")).count() == 0
