"""The prefix trie against one built by walking every conversation, on turns made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from dockflow.llm import prefix_trie

TURNS = "conv_id long, turn long, role string, text string"
NODES = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes"]


def walked(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """All nodes, from the sets of conversations that begin alike."""
    members: dict[tuple, list[int]] = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    found = []
    for path, convs in members.items():
        below = [p for p in members if p[: len(path)] == path]
        inner = {p[:-1] for p in members if p}
        found.append(
            (
                min(convs),
                len(path),
                min(members[path[:-1]]) if path else None,
                len(convs),
                sum(len(p) == len(path) + 1 for p in below),
                sum(p not in inner for p in below),
                sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p),
            )
        )
    return sorted(found, key=str)


def built(spark, conversations, turnless=()):
    rows = [(c, i, role, text) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    everyone = spark.createDataFrame([(c,) for c in turnless], "conv_id long")
    trie = prefix_trie.build_trie(spark, spark.createDataFrame(rows, TURNS), everyone)
    return sorted((tuple(r) for r in trie.nodes.select(*NODES).collect()), key=str)


@pytest.mark.parametrize("widest", [prefix_trie.WIDEST, 16])
def test_equals_a_walked_trie(spark, monkeypatch, widest):
    """A sketch of 16 counters proves next to nothing, and changes nothing."""
    monkeypatch.setattr(prefix_trie, "WIDEST", widest)
    monkeypatch.setattr(prefix_trie, "SEGMENT", 3)
    rng = random.Random(3)
    talks = {c: [("user", rng.choice(["a", "é", "long text"])) for _ in range(rng.randrange(9))] for c in range(80)}
    talks |= {c: talks[5] for c in range(100, 140)}
    turnless = [c for c, turns in talks.items() if not turns]
    assert turnless and built(spark, talks, turnless) == walked(talks)


def test_one_conversation_and_none(spark):
    talk = {4: [("user", "hello"), ("assistant", "hi")]}
    assert built(spark, talk) == walked(talk)
    assert built(spark, {}) == []
    assert built(spark, {}, [7, 3]) == [(3, 0, None, 2, 0, 1, 0)]


def test_odd_turns(spark):
    rows = [
        (1, None, "user", "a"),
        (1, 5, None, None),
        (1, 9000, "user", "b"),
        (2, 0, "user", "a"),
        (2, 1, "", ""),
        (2, 2, "user", "b"),
        (3, 0, "usera", ""),
        (None, 0, "user", "lost"),
    ]
    table = spark.createDataFrame(rows, TURNS).withColumn("depth", F.lit("other"))
    trie = prefix_trie.build_trie(spark, table)
    found = sorted((tuple(r) for r in trie.nodes.select(*NODES).collect()), key=str)
    same = [("user", "a"), ("", ""), ("user", "b")]
    assert found == walked({1: same, 2: same, 3: [("usera", "")]})
    assert trie.ends.groupBy(*prefix_trie.PREFIX).count().orderBy("count").toPandas()["count"].tolist() == [1, 2]
