"""Incremental tables: day refreshes, load-day rebuilds and keyed upserts obey their laws."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from dockflow import jobs
from dockflow.operators import merge, silver
from dockflow.plans import incremental, medallion
from dockflow.sources.tables import read_table
from tests.compare import norm
from tests.rows import reading, readings_df

D = dt.date


def _rows(df):
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


def test_day_refresh_equals_full_build_and_reruns_change_nothing(spark, small_dir, scratch):
    polls = read_table(spark, small_dir, "station_polls")
    path = os.path.join(scratch, "silver")
    incremental.replay_silver_station_status(spark, polls, path, D(2026, 3, 1))
    replayed = _rows(medallion.read_day_table(spark, path))
    assert replayed == _rows(silver.clean_station_status(polls))
    medallion.refresh_silver_station_status(spark, polls, path, target_day=D(2026, 3, 5))
    medallion.refresh_silver_station_status(spark, polls, path, target_day=D(2031, 1, 1))
    assert _rows(medallion.read_day_table(spark, path)) == replayed


def test_late_load_keeps_earlier_readings_of_its_day(spark, scratch):
    # 2026-02-08 23:58 loaded the next day, after two readings of the 8th loaded on the 8th.
    rows = readings_df(
        spark,
        [
            reading(1770544920, 2.0, ingest=D(2026, 2, 8)),
            reading(1770548460, 1.0, ingest=D(2026, 2, 8)),
            reading(1770595080, 0.0, ingest=D(2026, 2, 9)),
        ],
    )
    fixed = os.path.join(scratch, "fixed")
    literal = os.path.join(scratch, "literal")
    incremental.replay_silver_weather(spark, rows, fixed)
    incremental.replay_silver_weather_literal(spark, rows, literal)
    assert medallion.read_day_table(spark, fixed).count() == 3
    assert medallion.read_day_table(spark, literal).count() == 1


def test_a_load_reads_only_the_days_it_touches(spark, scratch):
    start = 1770508800  # 2026-02-08 00:00 UTC
    times = [start - 1, start, start + 86399, start + 86400, start + 3 * 86400, None]
    path = os.path.join(scratch, "readings")
    readings_df(spark, [reading(t, 1.0) for t in times]).write.parquet(path)
    stored = spark.read.parquet(path)
    days = medallion.touched_days(stored.where(F.col("dt").isNull() | F.col("dt").isin(start, start + 86400)))
    assert sorted(days, key=str) == [20492, 20493, None]
    chosen = stored.where(medallion.observed_on(days))
    assert sorted((r.dt for r in chosen.collect()), key=str) == [start, start + 86399, start + 86400, None]
    assert f"GreaterThanOrEqual(dt,{start})" in chosen._jdf.queryExecution().toString()


def test_weather_upsert_in_batches_equals_one_merge(spark, small_dir, scratch):
    readings = read_table(spark, small_dir, "weather_readings")
    days = incremental.load_days(readings)
    batched = os.path.join(scratch, "batched")
    for day in days[::-1]:
        incremental.upsert_weather(spark, readings.where(F.col("ingest_date") == day), batched, os.path.join(scratch, "rej1"))
    once = os.path.join(scratch, "once")
    incremental.upsert_weather(spark, readings, once, os.path.join(scratch, "rej2"))
    incremental.upsert_weather(spark, readings, once, os.path.join(scratch, "rej2"))
    cols = merge.WEATHER_MERGE_COLUMNS
    a = _rows(medallion.read_day_table(spark, batched).select(*cols))
    b = _rows(medallion.read_day_table(spark, once).select(*cols))
    assert a == b
    assert len(b) == readings.where("id IS NOT NULL AND dt IS NOT NULL").select("id", "dt").distinct().count()


def test_station_latest_in_any_batches(spark, small_dir, scratch):
    polls = read_table(spark, small_dir, "station_polls")
    batched = os.path.join(scratch, "latest_batched")
    for day in ["2026-03-10", "2026-02-20", "2026-03-01"]:
        y, m, d = day.split("-")
        incremental.upsert_station_latest(spark, polls.where((F.col("month") == m) & (F.col("day") == d)), batched)
    rest = polls.where(~F.concat_ws("-", "year", "month", "day").isin("2026-03-10", "2026-02-20", "2026-03-01"))
    incremental.upsert_station_latest(spark, rest, batched)
    once = os.path.join(scratch, "latest_once")
    incremental.upsert_station_latest(spark, polls, once)
    cols = merge.LATEST_COLUMNS
    assert _rows(spark.read.parquet(batched).select(*cols)) == _rows(spark.read.parquet(once).select(*cols))


def test_carrying_landed_documents_twice_changes_nothing(spark, mid_dir, scratch):
    first = sorted(map(repr, jobs.landed_to_daily_summary(spark, mid_dir, scratch).collect()))
    assert first and sorted(map(repr, jobs.landed_to_daily_summary(spark, mid_dir, scratch).collect())) == first
