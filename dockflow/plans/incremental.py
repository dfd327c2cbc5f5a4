"""Incremental maintenance of stored tables.

Each function here performs one scheduled run against a stored table, and
the ``replay_*`` functions run a sequence of them in order, as a scheduler
would day by day. Every run writes only the partitions it owns, so a run that
fails part-way can simply be run again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockflow.functions.clock import folder_day, folder_hour, utc_literal
from dockflow.operators.gold import NETWORK_SITE, station_weather_hourly
from dockflow.operators.joins import broadcast_if_small
from dockflow.operators.merge import merge_station_latest, merge_weather
from dockflow.operators.silver import clean_station_status, clean_weather
from dockflow.plans import medallion
from dockflow.plans.compaction import compact_hours, load_weather_hours
from dockflow.schemas import BRONZE_STATION_STATUS, BRONZE_WEATHER
from dockflow.sinks.tables import (
    PART_DAY,
    overwrite_partitions,
    read_partitioned,
    replace_table,
    stage,
    with_part_day,
)
from dockflow.sources.documents import documents_of_feed

# ---- silver, one day at a time ---------------------------------------------------------


def replay_silver_station_status(
    spark: SparkSession, polls: DataFrame, path: str, first_day: dt.date
) -> None:
    """Build the silver station table from polls before ``first_day``, then refresh each later folder day in order."""
    medallion.refresh_silver_station_status(spark, polls.where(folder_day() < F.lit(first_day)), path)
    later = polls.select(folder_day().alias("day")).where(F.col("day") >= F.lit(first_day)).distinct()
    for day in sorted(r["day"] for r in later.collect()):
        medallion.refresh_silver_station_status(spark, polls, path, day)


def load_days(readings: DataFrame) -> list[dt.date]:
    """The distinct load days of the readings, ascending: one scheduled run each."""
    rows = readings.where(F.col("ingest_date").isNotNull()).select("ingest_date").distinct().collect()
    return sorted(r[0] for r in rows)


def replay_silver_weather(spark: SparkSession, readings: DataFrame, path: str) -> None:
    """Run the weather refresh once per load day, in order, from an empty table."""
    for day in load_days(readings):
        medallion.refresh_silver_weather(spark, readings, path, load_day=day)


def replay_silver_weather_literal(spark: SparkSession, readings: DataFrame, path: str) -> None:
    """Run the literal load-day increment once per load day, in order, from an empty table."""
    for day in load_days(readings):
        medallion.overwrite_silver_weather_literal(readings, path, day)


# ---- keyed upserts -------------------------------------------------------------------------


def upsert_weather(spark: SparkSession, readings: DataFrame, path: str, rejected_path: str) -> None:
    """Upsert readings into the weather table keyed by (city_id, dt).

    The table is partitioned by observation day. A key always falls in one
    day, so only the days touched by the batch are read, merged and
    rewritten. Rows with a null key are appended to ``rejected_path``.
    """
    batch = clean_weather(readings, keep=("ingest_date",))
    state = None
    if medallion.table_exists(spark, path):
        touched = broadcast_if_small(with_part_day(batch, "data_date").select(PART_DAY).distinct())
        state = spark.read.parquet(path).join(touched, PART_DAY, "left_semi").drop(PART_DAY)
    merged, rejected = merge_weather(state, batch)
    if state is not None:
        merged = stage(merged, spark, "weather-merge")
    overwrite_partitions(with_part_day(merged, "data_date"), path, [PART_DAY])
    rejected.write.mode("append").parquet(rejected_path)


def upsert_station_latest(spark: SparkSession, polls: DataFrame, path: str) -> None:
    """Merge bronze polls into the per-station current-state table.

    The state has one row per station, so it is rewritten whole: stored state
    and new polls are reduced together, staged (when a stored state is being
    replaced), then swapped in.
    """
    state = spark.read.parquet(path) if medallion.table_exists(spark, path) else None
    merged = merge_station_latest(state, clean_station_status(polls))
    if state is not None:
        merged = stage(merged, spark, "station-latest")
    replace_table(merged, path)


# ---- backfill and late data ----------------------------------------------------------------


def _hour_range(start: dt.datetime, end: dt.datetime):
    """Prunable equality on folder days covered by ``[start, end)``, and the exact hour bounds."""
    days, d = [], start.date()
    while dt.datetime.combine(d, dt.time()) < end:
        days.append(d)
        d += dt.timedelta(days=1)
    on_days = F.lit(False)
    for d in days:
        on_days = on_days | (
            (F.col("year") == f"{d.year:04d}") & (F.col("month") == f"{d.month:02d}") & (F.col("day") == f"{d.day:02d}")
        )
    hour = folder_hour()
    return on_days & (hour >= utc_literal(start)) & (hour < utc_literal(end))


def backfill_station_status(
    spark: SparkSession, docs: DataFrame, start: dt.datetime, end: dt.datetime, table: str, report: str
) -> None:
    """Compact every landed station_status hour in ``[start, end)`` in one job.

    Every body is parsed once. Non-empty hours are replaced in one
    dynamic-overwrite write; hours outside the range are neither read nor
    changed. Skipped hours (empty or failed on malformed JSON) are written to
    ``report``.
    """
    in_range = documents_of_feed(docs, "station_status").where(_hour_range(start, end))
    hours = compact_hours(spark, in_range, "station_status", table, f"{report}-all")
    replace_table(hours.where(F.col("status") != "ok").coalesce(1), report)


def read_bronze_station_status(spark: SparkSession, table: str) -> DataFrame:
    """The station rows of a compacted feed table, folder values as text."""
    schema = T.StructType([T.StructField("feed", T.StringType())] + BRONZE_STATION_STATUS.fields)
    df = read_partitioned(spark, table, schema)
    return df.where(F.col("feed") == "station_status").drop("feed")


def restate_hourly(
    spark: SparkSession,
    polls: DataFrame,
    landed: DataFrame,
    readings: DataFrame,
    path: str,
    city_id: int = NETWORK_SITE,
) -> None:
    """Rebuild the hourly station-weather table from compacted polls plus newly compacted ones.

    ``landed`` holds bronze station rows compacted from landed documents
    (late files for old hours included). Nothing is dropped for lateness:
    every report counts in its own UTC event hour.
    """
    all_polls = polls.unionByName(landed.select(*polls.columns))
    hourly = station_weather_hourly(clean_station_status(all_polls), clean_weather(readings), city_id)
    medallion.write_table(hourly, path, medallion.GOLD_HOURLY)


def carry_landed_to_daily(spark: SparkSession, polls: DataFrame, readings: DataFrame, docs: DataFrame, root: str) -> DataFrame:
    """Load all landed documents, then build silver and gold from them and the bronze rows there were before.

    Everything is stored under ``root``. Each folder hour of documents is
    replaced as a whole, so a second run loads none of them twice. Hours that a
    malformed document blocks add nothing and are listed in
    ``landed_polls_report`` and ``blocked_weather_hours``. Returns the daily summary.
    """
    compact_hours(spark, docs, "station_status", f"{root}/landed_polls", f"{root}/landed_polls_report")
    blocked = load_weather_hours(spark, docs, f"{root}/landed_readings", replace_hours=True)
    replace_table(blocked, f"{root}/blocked_weather_hours")
    with_landed = polls.unionByName(read_bronze_station_status(spark, f"{root}/landed_polls"))
    loaded = readings.unionByName(read_partitioned(spark, f"{root}/landed_readings", BRONZE_WEATHER))
    status, weather, hourly, daily = (
        f"{root}/{name}" for name in (medallion.SILVER_STATUS, medallion.SILVER_WEATHER, medallion.GOLD_HOURLY, medallion.GOLD_DAILY)
    )
    medallion.refresh_silver_station_status(spark, with_landed, status)
    medallion.refresh_silver_weather(spark, loaded, weather)
    medallion.build_gold_hourly(medallion.read_day_table(spark, status), medallion.read_day_table(spark, weather), hourly)
    medallion.build_gold_daily(spark, hourly, daily)
    return medallion.read_day_table(spark, daily)
