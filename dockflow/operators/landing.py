"""Checks on landed documents: triage, audit counts, completeness, latest static payloads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.functions.clock import folder_day, folder_hour, utc_literal
from dockflow.functions.json import is_valid_json
from dockflow.operators.bronze import record_count
from dockflow.operators.weather import hour_grid
from dockflow.schemas import DYNAMIC_FEEDS, FOLDER_COLUMNS, RECORD_COUNT_ENVELOPE
from dockflow.sinks.tables import stage


def landed_document_triage(docs: DataFrame) -> DataFrame:
    """Classify each landed document as ``ok``, ``empty``, ``no_data`` or ``malformed``."""
    data = F.from_json("body", RECORD_COUNT_ENVELOPE).getField("data")
    records = F.when(F.col("feed") == "station_status", data.getField("stations")).when(
        F.col("feed") == "system_alerts", data.getField("alerts")
    )
    dynamic = F.col("feed").isin(DYNAMIC_FEEDS)
    valid = is_valid_json("body")
    status = (
        F.when(~valid, F.lit("malformed"))
        .when(~dynamic, F.lit("ok"))
        .when(data.isNull(), F.lit("no_data"))
        .when(F.coalesce(F.size(records), F.lit(0)) <= 0, F.lit("empty"))
        .otherwise(F.lit("ok"))
    )
    out = docs.select("object_name", "feed", status.alias("status"), F.size(records).alias("n"))
    return out.select(
        "object_name",
        "feed",
        "status",
        F.when((F.col("status") == "ok") & F.col("feed").isin(DYNAMIC_FEEDS), F.col("n"))
        .otherwise(F.lit(0))
        .cast("long")
        .alias("n_records"),
    )


def malformed_documents(docs: DataFrame) -> DataFrame:
    """Documents that are not valid JSON, kept whole for quarantine."""
    return docs.where(~is_valid_json("body"))


def batch_audit_counts(docs: DataFrame) -> DataFrame:
    """Per dynamic feed and folder hour: files, malformed files, and records in the valid files."""
    valid = is_valid_json("body")
    return (
        docs.where(F.col("feed").isin(DYNAMIC_FEEDS))
        .groupBy("feed", *FOLDER_COLUMNS)
        .agg(
            F.count(F.lit(1)).alias("n_files"),
            F.count_if(~valid).alias("n_malformed"),
            F.coalesce(F.sum(F.when(valid, record_count())), F.lit(0)).cast("long").alias("n_records"),
        )
    )


def landing_completeness(
    spark: SparkSession,
    docs: DataFrame,
    start: dt.datetime,
    end: dt.datetime,
    feeds: list[str] = DYNAMIC_FEEDS,
) -> DataFrame:
    """Per dynamic feed and hour of ``[start, end)``: files landed and distinct poll minutes.

    Every hour of the window appears, including hours with no file.
    """
    hours = hour_grid(spark, start, end)
    grid = hours.select(F.explode(F.array(*[F.lit(f) for f in feeds])).alias("feed"), "data_hour")
    lo, hi = utc_literal(start), utc_literal(end)
    in_window = docs.where(F.col("feed").isin(feeds)).withColumn("data_hour", folder_hour())
    in_window = in_window.where((F.col("data_hour") >= lo) & (F.col("data_hour") < hi))
    per_minute = in_window.groupBy("feed", "data_hour", "poll_ts").agg(F.count(F.lit(1)).alias("n"))
    counts = per_minute.groupBy("feed", "data_hour").agg(
        F.sum("n").alias("n_files"), F.count(F.col("poll_ts")).alias("n_minutes")
    )
    files = F.coalesce("n_files", F.lit(0)).cast("long")
    minutes = F.coalesce("n_minutes", F.lit(0)).cast("long")
    return grid.join(counts, ["feed", "data_hour"], "left").select(
        "feed",
        "data_hour",
        files.alias("n_files"),
        minutes.alias("n_minutes"),
        (F.lit(60) - minutes).alias("n_missing"),
        (files - minutes).alias("n_repeated"),
    )


def static_feed_latest(docs: DataFrame) -> DataFrame:
    """Per static feed, the newest landed document that parses (ties: smallest object name).

    The newest times are found first, so payloads of that time alone are
    compared and sent on.
    """
    static = docs.where(F.col("hour").isNull())
    times = static.where(is_valid_json("body")).groupBy(F.col("feed").alias("of_feed")).agg(F.max("poll_ts").alias("newest"))
    times = stage(times, docs.sparkSession, "newest-documents")
    # A condition inside the aggregate runs after the join, on the few rows that are left.
    first = F.min(F.when(is_valid_json("body"), F.struct("object_name", "body")))
    return (
        static.join(times, F.col("feed").eqNullSafe(F.col("of_feed")) & F.col("poll_ts").eqNullSafe(F.col("newest")))
        .groupBy("feed", "poll_ts")
        .agg(first.alias("first"))
        .select("feed", "first.object_name", "poll_ts", "first.body")
    )


def alerts_by_station_day(alert_rows: DataFrame) -> DataFrame:
    """Per named station and folder day: distinct alerts naming it, and alert rows."""
    return (
        alert_rows.select(
            "alert_id",
            folder_day().alias("data_date"),
            F.explode(F.array_distinct("station_ids")).alias("station_id"),
        )
        .where(F.col("station_id").isNotNull())
        .groupBy("station_id", "data_date")
        .agg(F.countDistinct("alert_id").alias("n_alerts"), F.count(F.lit(1)).alias("n_records"))
    )


def hour_of(ts: dt.datetime) -> tuple[str, str, str, str]:
    """Folder text of a UTC hour."""
    return f"{ts.year:04d}", f"{ts.month:02d}", f"{ts.day:02d}", f"{ts.hour:02d}"



def duplicate_landings(docs: DataFrame) -> DataFrame:
    """Payloads landed more than once for one feed, identified by the SHA-256 of the body.

    Copies are counted and summarised by their first and last name and poll
    time, so a payload repeated many times still gives one bounded row.
    """
    return (
        docs.groupBy("feed", F.sha2("body", 256).alias("body_sha256"))
        .agg(
            F.count(F.lit(1)).alias("n_copies"),
            F.min("object_name").alias("first_object_name"),
            F.max("object_name").alias("last_object_name"),
            F.min("poll_ts").alias("first_poll_ts"),
            F.max("poll_ts").alias("last_poll_ts"),
        )
        .where(F.col("n_copies") > 1)
    )
