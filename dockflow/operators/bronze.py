"""Landed documents to bronze rows.

A dynamic feed document is an envelope ``{"data": {<key>: [record, ...]}}``
with ``stations`` for station_status and ``alerts`` for system_alerts. The
hourly compaction treats one folder hour as one batch: if any document of the
hour is not valid JSON the whole hour yields nothing and is reported as
failed. Documents with no ``data``, a null ``data``, no key or an empty list
yield no rows. Repeated documents yield their rows again; nothing is
deduplicated.

The failed-hour check is a small aggregate joined back by broadcast, so the
document bodies are parsed where they are read and never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.functions.clock import folder_day
from dockflow.functions.json import is_valid_json
from dockflow.operators.joins import broadcast_if_small
from dockflow.schemas import (
    FOLDER_COLUMNS,
    RECORD_COUNT_ENVELOPE,
    RECORD_KEYS,
    RECORD_SCHEMAS,
    WEATHER_DOCUMENT,
    envelope,
)
from dockflow.sources.documents import documents_of_feed



def hour_health(docs: DataFrame) -> DataFrame:
    """Per feed and folder hour: files and malformed files."""
    return docs.groupBy("feed", *FOLDER_COLUMNS).agg(
        F.count(F.lit(1)).alias("n_files"),
        F.count_if(~is_valid_json("body")).alias("n_malformed"),
    )


def failed_hours(docs: DataFrame) -> DataFrame:
    """Folder hours holding at least one malformed document."""
    return hour_health(docs).where(F.col("n_malformed") > 0).select("feed", *FOLDER_COLUMNS)


def explode_records(docs: DataFrame, feed: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per record of each valid document, with the document's folder values and its columns in ``keep``."""
    key = RECORD_KEYS[feed]
    fields = [f.name for f in RECORD_SCHEMAS[feed].fields]
    recs = F.from_json("body", envelope(feed)).getField("data").getField(key)
    return (
        docs.where(is_valid_json("body"))
        .select(*keep, *FOLDER_COLUMNS, F.explode(recs).alias("r"))
        .select(*keep, *[F.col("r").getField(f).alias(f) for f in fields], *FOLDER_COLUMNS)
    )


def compact_feed_hours(docs: DataFrame, feed: str) -> DataFrame:
    """Bronze rows of one dynamic feed, applying the whole-hour malformed rule."""
    mine = documents_of_feed(docs, feed)
    bad = broadcast_if_small(failed_hours(mine).drop("feed"))
    return explode_records(mine, feed).join(bad, FOLDER_COLUMNS, "left_anti")


def parsed_with_markers(docs: DataFrame, feed: str) -> DataFrame:
    """Parse each document once into one row per record, keeping every document.

    A document with records yields one row per record (``pos`` 0, 1, ...);
    a document without any (malformed, empty or no data) yields one row with
    null ``pos`` and ``r``. Each document's first row (``pos`` 0 or null) is
    its marker and carries its validity and record count, so hour checks and
    reports read the markers without parsing the bodies again.
    """
    key = RECORD_KEYS[feed]
    valid = is_valid_json("body")
    parsed = documents_of_feed(docs, feed).select(
        *FOLDER_COLUMNS,
        valid.alias("is_json"),
        F.when(valid, F.from_json("body", envelope(feed)).getField("data").getField(key)).alias("recs"),
    )
    return parsed.select(
        *FOLDER_COLUMNS,
        "is_json",
        F.coalesce(F.size("recs"), F.lit(0)).cast("long").alias("n_records"),
        F.posexplode_outer("recs").alias("pos", "r"),
    )


def is_marker() -> F.Column:
    """The first row of each document in :func:`parsed_with_markers`."""
    return F.coalesce(F.col("pos"), F.lit(0)) == 0


def compact_documents(docs: DataFrame, feed: str) -> DataFrame:
    """Bronze rows of each valid document, judged one document at a time (streaming ingest)."""
    return explode_records(documents_of_feed(docs, feed), feed)


def record_count(feed_col: str = "feed", body_col: str = "body"):
    """Records in a dynamic feed document's list; 0 when absent, null or empty."""
    data = F.from_json(body_col, RECORD_COUNT_ENVELOPE).getField("data")
    n = F.when(F.col(feed_col) == "station_status", F.size(data.getField("stations"))).when(
        F.col(feed_col) == "system_alerts", F.size(data.getField("alerts"))
    )
    return F.coalesce(n, F.lit(0)).cast("long")


def hour_report(docs: DataFrame, feeds: list[str]) -> DataFrame:
    """Per feed and folder hour: files, malformed files, records, and the outcome.

    ``status`` is ``failed`` when a malformed file blocks the hour, ``empty``
    when it holds no records, and ``ok`` otherwise.
    """
    valid = is_valid_json("body")
    counts = documents_of_feed(docs, feeds).groupBy("feed", *FOLDER_COLUMNS).agg(
        F.count(F.lit(1)).alias("n_files"),
        F.count_if(~valid).alias("n_malformed"),
        F.sum(F.when(valid, record_count())).alias("n_records"),
    )
    return counts.withColumn("n_records", F.coalesce("n_records", F.lit(0)).cast("long")).withColumn(
        "status",
        F.when(F.col("n_malformed") > 0, F.lit("failed"))
        .when(F.col("n_records") == 0, F.lit("empty"))
        .otherwise(F.lit("ok")),
    )


def weather_rows(docs: DataFrame) -> DataFrame:
    """One bronze weather row per valid document, typed by the fixed weather schema.

    ``ingest_date`` is the folder day: the load runs a few minutes into the
    hour it loads.
    """
    fields = [f.name for f in WEATHER_DOCUMENT.fields]
    w = F.from_json("body", WEATHER_DOCUMENT)
    return (
        docs.where(is_valid_json("body"))
        .select(w.alias("w"), *FOLDER_COLUMNS)
        .select(*[F.col("w").getField(f).alias(f) for f in fields], *FOLDER_COLUMNS)
        .withColumn("ingest_date", folder_day())
    )



def load_weather_documents(docs: DataFrame) -> DataFrame:
    """Bronze weather rows judged one document at a time (streaming ingest)."""
    return weather_rows(documents_of_feed(docs, "weather"))
