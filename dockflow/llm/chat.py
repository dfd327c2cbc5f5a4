"""Conversations from reply trees, formatted for training with a loss mask.

Messages point at the message they answer. Self-joins double the reach of
these pointers in each round, so a thread of n replies takes log2(n) rounds.
With them, every leaf's path to its root is followed and scored; the best
paths of each tree are chosen and spelled out, each as one conversation.

A turn reads ``### role: text</turn>`` and a line feed. Backslashes inside
texts keep the marks from appearing in them and are taken out again on
reading. Everything is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockflow.sinks.tables import stage

START, HEADER_END, END = "### ", ": ", "</turn>\n"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Break every ``##`` and ``</`` with a backslash, after doubling those already there."""
    for plain, escaped in (("\\", "\\\\"), ("##", "#\\#"), ("</", "<\\/")):
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text


def escape_role(role: Column) -> Column:
    return F.replace(escape(role), F.lit(HEADER_END), F.lit(":\\ "))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def pointer_tables(spark: SparkSession, messages: DataFrame) -> list[DataFrame]:
    """Table k has each message with the one 2**k replies above it, and the score of the messages passed."""
    known = messages.select("tree", F.col("node").alias("above"))
    first = messages.select("tree", "node", F.col("parent").alias("above"), F.col("score").alias("gain")).join(known, ["tree", "above"], "left_semi")
    tables, most = [stage(first, spark, "replies")], messages.count()
    while not tables[-1].isEmpty():
        if 1 << (len(tables) - 1) > most:
            raise ValueError("some messages answer each other in a circle")
        lower, upper = tables[-1], tables[-1].select("tree", F.col("node").alias("above"), F.col("above").alias("top"), F.col("gain").alias("more"))
        doubled = lower.join(upper, ["tree", "above"]).select("tree", "node", F.col("top").alias("above"), (F.col("gain") + F.col("more")).alias("gain"))
        tables.append(stage(doubled, spark, "replies"))
    return tables[:-1]


def best_leaves(messages: DataFrame, pointers: list[DataFrame], paths: int) -> DataFrame:
    """The leaves of the ``paths`` highest-scored root-to-leaf paths of each tree; ties go to the smaller node."""
    answered = messages.select("tree", F.col("parent").alias("node"))
    leaves = messages.join(answered, ["tree", "node"], "left_anti").select("tree", F.col("node").alias("leaf"), "node", "score")
    for table in reversed(pointers):
        leaves = leaves.join(table, ["tree", "node"], "left").select(
            "tree", "leaf", F.coalesce("above", "node").alias("node"), (F.col("score") + F.coalesce("gain", F.lit(0.0))).alias("score")
        )
    rank = F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("score"), "leaf"))
    return leaves.withColumn("rank", rank).where(F.col("rank") <= paths).select("tree", "leaf", "rank")


def spell_out(leaves: DataFrame, pointers: list[DataFrame]) -> DataFrame:
    """Every message on the path from each leaf to its root, with its number of replies above the leaf."""
    members = leaves.select("tree", "leaf", "rank", F.col("leaf").alias("node"), F.lit(0).cast("long").alias("height"))
    for k in range(len(pointers) - 1, -1, -1):
        below = F.struct("node", "height")
        above = F.struct(F.col("above").alias("node"), (F.col("height") + (1 << k)).alias("height"))
        both = F.when(F.col("above").isNull(), F.array(below)).otherwise(F.array(below, above))
        reached = members.join(pointers[k].drop("gain"), ["tree", "node"], "left")
        members = reached.select("tree", "leaf", "rank", F.explode(both).alias("member")).select("tree", "leaf", "rank", "member.*")
    return members


def format_trees(spark: SparkSession, messages: DataFrame, paths: int = 1) -> DataFrame:
    """One row per chosen root-to-leaf path of each reply tree.

    ``messages`` has ``tree``, ``node`` (unique in its tree), ``parent`` (null
    or unknown for a root), ``score``, ``role`` and ``text``. Returns ``tree``,
    ``rank`` (1 for the highest sum of scores), ``formatted`` and
    ``loss_spans``: start and length, in characters of ``formatted``, of each
    text to train on. Null roles and texts count as empty, null scores as 0;
    an empty table gives no rows; other columns are ignored.
    """
    messages = stage(
        messages.select(F.struct("tree").alias("tree"), "node", "parent", F.coalesce("score", F.lit(0)).cast("double").alias("score"), "role", "text"), spark, "messages"
    )
    pointers = pointer_tables(spark, messages)
    path = spell_out(stage(best_leaves(messages, pointers, paths), spark, "leaves"), pointers)
    role = F.coalesce("role", F.lit(""))
    turns = path.join(messages, ["tree", "node"]).select(
        "tree",
        "rank",
        (-F.col("height")).alias("place"),
        (role == TRAINED_ROLE).alias("trained"),
        F.concat(F.lit(START), escape_role(role), F.lit(HEADER_END)).alias("header"),
        escape(F.coalesce("text", F.lit(""))).alias("body"),
    )
    before = Window.partitionBy("tree", "rank").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    length = F.length("header") + F.length("body") + len(END)
    start = F.coalesce(F.sum(length).over(before), F.lit(0)) + F.length("header")
    turn = F.struct("place", F.concat("header", "body", F.lit(END)).alias("line"), F.struct(F.col("start"), F.length("body").cast("long").alias("length")).alias("span"), "trained")
    return (
        turns.withColumn("start", start)
        .groupBy("tree", "rank")
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
        .select(
            "tree.tree",
            "rank",
            F.array_join(F.col("turns.line"), "").alias("formatted"),
            F.transform(F.filter("turns", lambda t: t["trained"]), lambda t: t["span"]).alias("loss_spans"),
        )
    )


def format_conversations(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """One row per ``conv_id`` of rows (``conv_id``, ``turn``, ``role``, ``text``), each row answering the one before.

    Rows are taken by turn, unknown ones last, then by role and text, where null
    counts as empty; repeated rows are turns of their own. Returns ``conv_id``, ``formatted`` and ``loss_spans``.
    """
    order = [F.asc_nulls_last("turn"), *[F.coalesce(c, F.lit("")) for c in ("role", "text")]]
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy(*order))
    messages = rows.select(F.col("conv_id").alias("tree"), place.alias("node"), "role", "text")
    chained = messages.select("*", (F.col("node") - 1).alias("parent"), F.lit(0.0).alias("score"))
    return format_trees(spark, chained).select(F.col("tree").alias("conv_id"), "formatted", "loss_spans")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of ``role`` and ``text``, as they were before formatting."""
    lines = F.filter(F.split(formatted, END), lambda line: line != "")

    def turn(line: Column) -> Column:
        header = F.substring_index(line, HEADER_END, 1)
        text = F.substring(line, F.length(header) + len(HEADER_END) + 1, F.length(line))
        return F.struct(unescape(F.substring(header, F.lit(len(START) + 1), F.length(header))).alias("role"), unescape(text).alias("text"))

    return F.transform(lines, turn)


def read_trained_texts(formatted: Column, loss_spans: Column) -> Column:
    """The texts under the loss mask, as they were before formatting."""
    return F.transform(loss_spans, lambda s: unescape(F.substring(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int"))))
