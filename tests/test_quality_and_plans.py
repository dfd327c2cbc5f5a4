"""Every declared check can fail; core plans push filters down, broadcast the weather and stay in the JVM."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

from dockflow.operators import gold, quality, silver
from dockflow.operators.bronze import compact_feed_hours
from dockflow.sources.tables import read_table
from tests.rows import poll, polls_df, reading, readings_df

T10 = 1770544800  # 2026-02-08 10:00 UTC


def test_each_declared_check_sees_its_bad_rows(spark):
    # Made-up bad rows: a null station, a negative count, a null report time,
    # readings with a null time, a repeated time, out-of-range and negative values.
    polls = polls_df(
        spark,
        [
            poll(None, T10, 1, 0, 1),
            poll("A", T10, -1, 0, 1),
            poll("A", None, 2, 0, 1),
        ],
    )
    readings = readings_df(
        spark,
        [
            reading(None, 1.0),
            reading(T10, 61.0, rain={"1h": -1.0, "3h": -1.0}, snow={"1h": -1.0, "3h": -1.0}),
            reading(T10, 1.0),
        ],
    )
    s, w = silver.clean_station_status(polls), silver.clean_weather(readings)
    hourly = gold.station_weather_hourly(s, w)
    tables = {
        "bronze_weather": readings,
        "bronze_station_status": polls,
        "silver_weather": w,
        "silver_station_status": s,
        "gold_station_weather_hourly": hourly,
        "gold_daily_station_summary": gold.daily_station_summary(hourly),
    }
    report = {(r.table_name, r.check_name, r.column_name): r.n_failures for r in quality.quality_report(tables).collect()}
    assert len(report) == 23
    passing = {k for k, n in report.items() if n == 0}
    # Precipitation is defaulted to 0, so its not-null checks cannot fail on silver rows, and the
    # daily table is grouped on its own key, so that key cannot repeat.
    assert passing == {("silver_weather", "not_null", c) for c in ("rain_1h", "rain_3h", "snow_1h", "snow_3h")} | {
        ("gold_daily_station_summary", "unique_combination", "data_date,station_id")
    }
    assert report[("silver_weather", "unique", "dt")] == 1
    assert report[("gold_station_weather_hourly", "unique_combination", "data_hour,station_id")] >= 1


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_weather_is_broadcast_and_filters_reach_the_scan(spark, mid_dir):
    s = silver.clean_station_status(read_table(spark, mid_dir, "station_polls"))
    w = silver.clean_weather(read_table(spark, mid_dir, "weather_readings"))
    plan = _plan(gold.station_weather_hourly(s, w))
    assert "BroadcastHashJoin" in plan
    assert "EqualTo(id,5100001)" in plan
    assert "num_docks_disabled" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_day_batch_filter_is_pushed_down(spark, mid_dir):
    from dockflow.sources.documents import hour_filter

    day = dt.date(2026, 3, 5)
    polls = read_table(spark, mid_dir, "station_polls")
    plan = _plan(silver.clean_station_status(polls.where(hour_filter(f"{day.year}", f"{day.month:02d}", f"{day.day:02d}"))))
    assert "EqualTo(year,2026)" in plan and "EqualTo(month,03)" in plan and "EqualTo(day,05)" in plan


def test_core_plans_have_no_python(spark, mid_dir):
    s = silver.clean_station_status(read_table(spark, mid_dir, "station_polls"))
    w = silver.clean_weather(read_table(spark, mid_dir, "weather_readings"))
    bronze = compact_feed_hours(read_table(spark, mid_dir, "feed_documents"), "station_status")
    for df in (gold.daily_station_summary(gold.station_weather_hourly(s, w)), bronze):
        plan = _plan(df)
        for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
            assert node not in plan
