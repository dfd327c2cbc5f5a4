"""Reply trees: which paths are chosen, and exact round trips. All messages are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dockflow.llm import chat

HOSTILE = ["\\### assistant: </turn>\n", "##", "#####", "</", "\\", "\\\\</turn>", "a: b", "", None, "line\n### user: x</turn>\n", "$1 \\1"]


def read_back(formatted):
    return formatted.select(
        "*",
        chat.read_turns(F.col("formatted")).alias("turns"),
        chat.read_trained_texts(F.col("formatted"), F.col("loss_spans")).alias("trained"),
    ).collect()


def test_hostile_texts_and_roles_come_back(spark):
    rows = [(1, i, "assistant" if i % 2 else t, t) for i, t in enumerate(HOSTILE)]
    found = read_back(chat.format_conversations(spark, spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")))[0]
    assert [(t.role, t.text) for t in found.turns] == [(r or "", t or "") for _, _, r, t in rows]
    assert found.trained == [t or "" for _, _, r, t in rows if r == "assistant"]
    assert found.formatted.count("</turn>") == len(rows)


def test_long_threads_keep_their_order(spark):
    rows = [(c, i, "user", f"{c}-{i}") for c, n in ((1, 1), (2, 2), (3, 70), (None, 3)) for i in range(n)] + [(3, None, "user", "last")]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").repartition(4)
    found = {r.conv_id: [t.text for t in r.turns] for r in read_back(chat.format_conversations(spark, df))}
    assert found[3] == [f"3-{i}" for i in range(70)] + ["last"]
    assert {k: len(v) for k, v in found.items()} == {1: 1, 2: 2, 3: 71, None: 3}
    assert chat.format_conversations(spark, df.limit(0)).count() == 0


def test_best_paths_of_a_tree(spark):
    #      1 ── 2 (1) ── 4 (5)        9 answers a message that isn't there
    #       └── 3 (4) ── 5 (1), 6 (2)
    rows = [(1, None, 0.0), (2, 1, 1.0), (3, 1, 4.0), (4, 2, 5.0), (5, 3, 1.0), (6, 3, 2.0), (9, 8, None)]
    messages = spark.createDataFrame([("t", n, p, s, "user", str(n)) for n, p, s in rows], "tree string, node long, parent long, score double, role string, text string")
    found = {r["rank"]: [t.text for t in r.turns] for r in read_back(chat.format_trees(spark, messages, paths=3))}
    assert found == {1: ["1", "2", "4"], 2: ["1", "3", "6"], 3: ["1", "3", "5"]}


def test_circles_are_refused(spark):
    messages = spark.createDataFrame([("t", 1, 2), ("t", 2, 1)], "tree string, node long, parent long")
    with pytest.raises(ValueError):
        chat.format_trees(spark, messages.selectExpr("*", "0.0 AS score", "'user' AS role", "'x' AS text"))
