"""Exact and near duplicates against brute force, on small rows with odd cases."""

from __future__ import annotations

import itertools
import os
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from dockflow.llm import components, exact_dedup, simhash
from dockflow.llm.locators import rows_at

#: ``file`` clashes with a column that the operators make.
SCHEMA = "doc_id long, text string, file string"
ROWS = [
    (5, "one two", "a"),
    (3, "one  two\n", "b"),
    (2, "onetwo", "c"),
    (9, None, "d"),
    (8, "", "e"),
    (7, " \t", "f"),
    (1, "other", "g"),
    (1, "other", "g"),
    (4, "no break", "h"),
    (6, "nobreak", "i"),
    (None, "nameless", "j"),
]


def expected_exact(rows):
    groups = {}
    for doc_id, text, _ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc_id))
    return {k: (min(v, key=lambda p: (p[0], p[1] is not None, p[1]))[1], len(v)) for k, v in groups.items()}


@pytest.mark.parametrize("digest", [exact_dedup.sha256, lambda c: F.substring(exact_dedup.sha256(c), 1, 1)], ids=["sha256", "colliding"])
def test_exact_groups_match_brute_force(spark, stored, digest):
    found = exact_dedup.exact_duplicates(spark, stored(ROWS, SCHEMA), digest=digest).collect()
    want = expected_exact(ROWS)
    texts = {(r[0]): re.sub(r"[\x20\x09-\x0D]", "", r[1] or "") for r in ROWS}
    assert len(found) == len(ROWS)
    assert all((r.keep_id, r.group_size) == want[texts[r.doc_id]] for r in found)
    assert sum(r.kept for r in found) == len(want)


def test_state_goes_on_with_later_documents(spark, stored, scratch):
    state = os.path.join(scratch, "state")
    first = exact_dedup.exact_duplicates(spark, stored(ROWS[:3], SCHEMA), state).collect()
    assert {(r.keep_id, r.group_size) for r in first} == {(3, 3)}
    later = exact_dedup.exact_duplicates(spark, stored([(20, "one two", ""), (21, "new", "")], SCHEMA), state).collect()
    assert {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in later} == {(20, 3, 4, False), (21, 21, 1, True)}


def test_dropping_duplicates_keeps_all_columns(spark, stored):
    kept = exact_dedup.drop_exact_duplicates(spark, stored(ROWS, SCHEMA))
    assert kept.columns == ["doc_id", "text", "file"]
    assert kept.count() == len(expected_exact(ROWS))
    assert {r.file for r in kept.where("doc_id = 3").collect()} == {"b"}


def test_empty_tables(spark, stored):
    empty = stored([], SCHEMA)
    assert exact_dedup.exact_duplicates(spark, empty).count() == 0
    assert simhash.near_duplicates(spark, empty, 3, 2).count() == 0


def plain_fingerprint(text, size=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64(" ".join(words[i : i + size]).encode(), seed=42).intdigest() for i in range(max(1, len(words) - size + 1))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [None, "", " \n", "One", "a B", "ÄÖ ä b c d", "x y z " * 400])
def test_fingerprint_matches_its_definition(text):
    assert simhash.fingerprint(text, 3) == plain_fingerprint(text)


def brute_groups(codes, distance):
    root = list(range(len(codes)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, j in itertools.combinations(range(len(codes)), 2):
        if (int(codes[i]) ^ int(codes[j])).bit_count() <= distance:
            a, b = find(i), find(j)
            root[max(a, b)] = min(a, b)
    return {frozenset(k for k in range(len(codes)) if find(k) == r) for r in {find(k) for k in range(len(codes))}}


@pytest.mark.parametrize("distance, most", [(0, simhash.NODE_CODES), (1, 2), (2, simhash.NODE_CODES), (2, 8), (4, simhash.NODE_CODES), (4, 25)])
def test_gray_index_finds_all_groups(spark, distance, most):
    rng = np.random.default_rng(distance)
    centres = rng.integers(0, 1 << 63, 12, dtype=np.uint64)
    codes = {0, (1 << 64) - 1, 1 << 63}
    for c in centres:
        for _ in range(30):
            codes.add(int(c) ^ sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 5), replace=False)))
    codes = sorted(codes)
    df = spark.createDataFrame([(simhash.signed(c),) for c in codes], "code long")
    assert all(r["count"] <= most for r in simhash.upper_nodes(df, distance, most).groupBy("mask", "pattern").count().collect())
    roots = {r.node: r.root for r in components.connected_components(spark, simhash.near_links(df, distance, most)).collect()}
    found = {}
    for i, c in enumerate(codes):
        found.setdefault(roots.get(simhash.signed(c), simhash.signed(c)), set()).add(i)
    assert {frozenset(g) for g in found.values()} == brute_groups(codes, distance)


def test_components_of_a_long_chain(spark):
    links = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).repartition(3)
    found = components.connected_components(spark, links.unionByName(links))
    assert found.count() == 300 and {r.root for r in found.select("root").distinct().collect()} == {0}


def test_near_duplicates_keep_one_row_of_each_group(spark, stored, invented_words):
    long = invented_words(400, 1)
    rows = [(4, long, ""), (2, long.upper(), ""), (2, long, ""), (7, None, ""), (6, " ", ""), (9, invented_words(300, 2), "")]
    docs = stored(rows, SCHEMA)
    found = simhash.near_duplicates(spark, docs, 3, 2)
    assert {(r.doc_id, r.component_id) for r in found.collect()} == {(4, 2), (2, 2), (7, 6), (6, 6), (9, 9)}
    kept = rows_at(docs, found.where("kept").select("file", "row"))
    assert sorted(r.doc_id for r in kept.collect()) == [2, 6, 9]
