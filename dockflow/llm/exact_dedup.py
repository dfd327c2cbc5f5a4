"""Exact duplicates by a stream with keyed state on disk.

Each document arrives as the digest of its text without white space. The
stream's state, kept by RocksDB and never expired, holds one entry for each
digest: how many documents had it, the identifier of the one that stays, and
where that document's text lies. A later run on the same state folder goes on
from there. Digests only propose duplicates: the texts of every repeated
digest are compared byte by byte, and texts that differ are told apart.

Arrivals are pre-aggregated before the state, and byte comparisons are salted
and pre-aggregated, so a text that a third of all documents share puts no load
on a single task.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.llm.locators import LOCATOR, rows_at, with_locator
from dockflow.session import work_dir
from dockflow.sinks.tables import stage

#: State lies on disk, and an executor closes its part once a batch is stored, so no local copies pile up.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}
SALTS = 32


def without_white_space(text: Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x09-\x0D\x20]+", "")


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def absorb(spark: SparkSession, arrivals: str, state: str) -> DataFrame:
    """Stream all arrivals not yet absorbed into the state; return the state's entries.

    Of equal digests stays the longest text, then the smallest identifier,
    then the first place.
    """
    before = {key: spark.conf.get(key, None) for key in STATE_SETTINGS}
    for key, value in STATE_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        stream = spark.readStream.schema(spark.read.parquet(arrivals).schema).parquet(arrivals)
        entries = stream.groupBy("digest").agg(
            F.count(F.lit(1)).alias("size"),
            F.min(F.struct((-F.col("length")).alias("shorter"), "doc_id", *LOCATOR)).alias("keeper"),
        )
        query = (
            entries.writeStream.outputMode("update").format("noop").option("checkpointLocation", state).trigger(availableNow=True).start()
        )
        query.awaitTermination()
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
    stored = spark.read.format("statestore").load(state)
    size, keeper = stored.schema["value"].dataType.names
    return stored.select(
        F.col("key.digest").alias("digest"), F.col("value")[size].alias("group_size"), F.col("value")[keeper].alias("keeper")
    )


def differing_digests(texts: DataFrame, repeated: DataFrame) -> DataFrame:
    """Digests of ``repeated`` whose texts are not all the same bytes: their smallest and largest text differ."""
    salted = repeated.select("digest", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    members = texts.withColumn("salt", F.pmod(F.xxhash64(*LOCATOR), F.lit(SALTS)).cast("int"))
    ends = (
        members.join(salted, ["digest", "salt"], "left_semi")
        .groupBy("digest", "salt")
        .agg(F.min("body").alias("least"), F.max("body").alias("most"))
        .groupBy("digest")
        .agg(F.min("least").alias("least"), F.max("most").alias("most"))
    )
    return ends.where(F.col("least") != F.col("most")).select("digest")


def exact_duplicates(spark: SparkSession, docs: DataFrame, state: str | None = None, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """One row per document: which document of the same text stays.

    ``docs`` is read from files and has ``doc_id`` and ``text``. Texts are
    equal when they are the same but for ASCII white space; null counts as
    empty. Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``,
    ``text_digest`` and the document's ``file`` and ``row``. Of repeated rows
    with one identifier a single one is kept; a null identifier counts as the
    smallest; an empty table gives no rows; other columns are ignored.

    With the ``state`` folder of an earlier run, documents seen then count too.
    Bytes are compared among the texts in ``docs``; against earlier ones, the
    digest alone decides unless ``docs`` holds them again.
    """
    located = with_locator(docs.select("doc_id", "text"))
    body = without_white_space(F.col("text"))
    texts = located.select("doc_id", *LOCATOR, F.length(F.coalesce("text", F.lit(""))).alias("length"), body.alias("body"))
    texts = texts.withColumn("digest", digest(F.col("body")))
    state, run = state or work_dir(spark, "seen-texts"), uuid.uuid4().hex
    landed = f"{state}/arrivals"
    texts.drop("body").withColumn("run", F.lit(run)).write.mode("append").parquet(landed)
    arrivals = spark.read.parquet(landed).where(F.col("run") == run).drop("run")
    entries = absorb(spark, landed, f"{state}/stream")
    differing = stage(differing_digests(texts, entries.where("group_size > 1")), spark, "differing-digests")
    classes = arrivals.join(entries, "digest")
    if not differing.isEmpty():
        classes = classes.join(differing, "digest", "left_anti").unionByName(_by_text(texts.join(differing, "digest")))
    keeper = F.col("keeper")
    return classes.select(
        "doc_id",
        keeper["doc_id"].alias("keep_id"),
        "group_size",
        ((F.col("file") == keeper["file"]) & (F.col("row") == keeper["row"])).alias("kept"),
        F.col("digest").alias("text_digest"),
        *LOCATOR,
    )


def _by_text(texts: DataFrame) -> DataFrame:
    """Classes of documents by their text itself, for digests that several texts share."""
    by_text = texts.groupBy("digest", "body").agg(
        F.count(F.lit(1)).alias("group_size"),
        F.min(F.struct((-F.col("length")).alias("shorter"), "doc_id", *LOCATOR)).alias("keeper"),
    )
    return texts.join(by_text, ["digest", "body"]).drop("body")


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs``, read from files, with one document of each text and all of its columns."""
    return rows_at(docs, exact_duplicates(spark, docs).where("kept").select(*LOCATOR))
