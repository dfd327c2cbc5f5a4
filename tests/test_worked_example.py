"""The worked example: three station hours, two readings, two station days.

Station A is polled twice at 10:00 (a repeated poll), once at 10:30 with a
mixed flag and once at 11:05. Station B reports a stale 23:50 of the day
before, an hour with no weather. Expected values are computed by hand.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dockflow.operators import gold, quality, silver
from tests.rows import poll, polls_df, reading, readings_df

T10 = 1770544800  # 2026-02-08 10:00 UTC
T1030 = 1770546600
T1105 = 1770548700
B_STALE = 1770508200  # 2026-02-07 23:50 UTC


def example_polls(spark):
    return polls_df(
        spark,
        [
            poll("A", T10, 4, 1, 16),
            poll("A", T10, 4, 1, 16),
            poll("A", T1030, 10, 4, 10, flags=("1", "0", "1"), scooters=2.0),
            poll("A", T1105, 12, 0, 8, flags=("1", "0", "0"), folder=("2026", "02", "08", "11")),
            poll("B", B_STALE, 0, 0, 0, flags=("0", "0", "0")),
        ],
    )


def example_readings(spark, extra=()):
    return readings_df(
        spark,
        [
            reading(1770544920, 2.0, rain={"1h": 0.5}, conditions=["Rain", "Mist"]),
            reading(1770548460, -1.0, snow={"1h": 0.25}, conditions=["Snow"]),
            *extra,
        ],
    )


def hourly_rows(spark, readings=None):
    s = silver.clean_station_status(example_polls(spark))
    w = silver.clean_weather(readings if readings is not None else example_readings(spark))
    return gold.station_weather_hourly(s, w)


def test_silver_rows(spark):
    rows = silver.clean_station_status(example_polls(spark)).collect()
    assert len(rows) == 5
    assert {r.data_date for r in rows} == {dt.datetime(2026, 2, 8)}
    assert sorted(r.scooters_available for r in rows) == [0, 0, 0, 0, 2]
    assert {(r.year, r.month, r.day) for r in rows} == {(2026, 2, 8)}


def test_hourly_rows(spark):
    got = {(r.data_hour, r.station_id): r for r in hourly_rows(spark).collect()}
    assert len(got) == 3
    a10 = got[(dt.datetime(2026, 2, 8, 10), "A")]
    assert (a10.avg_bikes_available, a10.avg_ebikes_available, a10.avg_docks_available) == (6.0, 2.0, 14.0)
    assert (a10.is_installed, a10.is_renting, a10.is_returning) == (True, True, True)
    assert (a10.temperature, a10.weather_main, a10.rain_1h, a10.snow_1h) == (2.0, "Rain", 0.5, 0.0)
    a11 = got[(dt.datetime(2026, 2, 8, 11), "A")]
    assert (a11.avg_bikes_available, a11.is_renting, a11.is_returning) == (12.0, False, False)
    assert (a11.temperature, a11.weather_main, a11.rain_1h, a11.snow_1h) == (-1.0, "Snow", 0.0, 0.25)
    b = got[(dt.datetime(2026, 2, 7, 23), "B")]
    assert (b.avg_bikes_available, b.is_installed) == (0.0, False)
    assert b.temperature is None and b.weather_main is None and b.rain_1h is None


def test_daily_is_mean_of_hourly_means(spark):
    got = {r.station_id: r for r in gold.daily_station_summary(hourly_rows(spark)).collect()}
    a = got["A"]
    assert a.data_date == dt.datetime(2026, 2, 8)
    assert (a.daily_avg_bikes_available, a.daily_min_bikes_available, a.daily_max_bikes_available) == (9.0, 6.0, 12.0)
    assert (a.daily_avg_ebikes_available, a.daily_avg_temperature, a.daily_max_rain_1h) == (1.0, 0.5, 0.5)
    assert a.was_raining is True
    b = got["B"]
    assert b.data_date == dt.datetime(2026, 2, 7)
    assert b.daily_avg_temperature is None and b.daily_max_rain_1h is None and b.was_raining is False


def test_all_declared_checks_pass(spark):
    polls = example_polls(spark)
    readings = example_readings(spark)
    hourly = hourly_rows(spark)
    tables = {
        "bronze_weather": readings,
        "bronze_station_status": polls,
        "silver_weather": silver.clean_weather(readings),
        "silver_station_status": silver.clean_station_status(polls),
        "gold_station_weather_hourly": hourly,
        "gold_daily_station_summary": gold.daily_station_summary(hourly),
    }
    report = quality.quality_report(tables).collect()
    assert len(report) == 23
    assert all(r.passed for r in report), [r for r in report if not r.passed]


def test_second_reading_in_an_hour_doubles_rows(spark):
    extra = reading(1770547200, 5.0)  # 10:40, a second reading in hour 10
    hourly = hourly_rows(spark, example_readings(spark, [extra]))
    assert hourly.count() == 4
    repeated = quality.check_unique_combination(hourly, ["data_hour", "station_id"]).collect()
    assert [(r.station_id, r.n) for r in repeated] == [("A", 2)]
    a = gold.daily_station_summary(hourly).where("station_id = 'A'").first()
    assert a.daily_avg_bikes_available == 8.0
    assert a.daily_avg_temperature == 2.0


def test_snow_alone_is_not_rain(spark):
    readings = readings_df(
        spark,
        [
            reading(1770544920, 2.0, conditions=["Mist"]),
            reading(1770548460, -1.0, snow={"1h": 0.25}, conditions=["Snow"]),
        ],
    )
    a = gold.daily_station_summary(hourly_rows(spark, readings)).where("station_id = 'A'").first()
    assert a.was_raining is False and a.daily_max_rain_1h == 0.0


def test_empty_conditions_give_null_main(spark):
    w = silver.clean_weather(readings_df(spark, [reading(1770544920, 1.0, conditions=[]), reading(1770544921, 1.0, conditions=None)]))
    assert [r.weather_main for r in w.collect()] == [None, None]


def test_counts_and_flags_in_either_spelling(spark):
    rows = polls_df(
        spark,
        [
            poll("A", T10, 4, 1, 16, flags=("1", "1", "0")),
            poll("A", T10, 4.0, 1.0, 16.0, flags=("true", "true", "false")),
            poll("A", T10, 2.5, -2.5, -1, flags=("2", None, "x")),
        ],
    )
    got = silver.clean_station_status(rows).collect()
    assert got[0][7:] == got[1][7:]
    assert (got[2].bikes_available, got[2].ebikes_available, got[2].docks_available) == (3, -3, -1)
    assert (got[2].is_installed, got[2].is_renting, got[2].is_returning) == (True, None, None)
    assert (got[0].month, got[0].day) == (2, 8)


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Kolkata"])
def test_buckets_are_utc_in_any_session_zone(spark, zone):
    before = sorted((r.data_hour, r.station_id) for r in hourly_rows(spark).collect())
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        shifted = hourly_rows(spark).select(F.unix_seconds("data_hour").alias("t"), "station_id").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert sorted((dt.datetime.fromtimestamp(r.t, dt.timezone.utc).replace(tzinfo=None), r.station_id) for r in shifted) == before


def test_temperature_range_bounds(spark):
    temps = [-50.0, 60.0, 60.1, None, -50.1]
    w = silver.clean_weather(readings_df(spark, [reading(1770544920 + i, t) for i, t in enumerate(temps)]))
    failing = sorted(r.temperature for r in quality.check_accepted_range(w, "temperature", -50, 60).collect())
    assert failing == [-50.1, 60.1]
