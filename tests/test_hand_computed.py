"""Station, weather and feed reports on small rows made up for the tests, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import json

from dockflow.operators import feeds, insights, landing, stations, weather
from dockflow.operators.silver import clean_station_status, clean_weather
from tests.rows import document, documents_df, poll, polls_df, reading, readings_df

H10 = 1770544800  # 2026-02-08 10:00 UTC, the folder hour of polls unless stated
D7, D8, D9 = (dt.date(2026, 2, d) for d in (7, 8, 9))


def rows(df):
    """All rows as tuples, in a fixed order."""
    return sorted((tuple(r) for r in df.collect()), key=repr)


def silver(spark, *polls):
    return clean_station_status(polls_df(spark, list(polls)))


def test_reporting_lag_counts_reports_over_an_hour_old(spark):
    found = stations.station_reporting_lag(
        silver(
            spark,
            poll("A", H10 - 3600, 1, 0, 1),  # exactly an hour: not stale
            poll("A", H10 - 3601, 1, 0, 1),
            poll("A", H10 - 3601, 1, 0, 1),  # repeats count
            poll("A", H10 + 2, 1, 0, 1),  # reported inside the hour: negative age
            poll("A", None, 1, 0, 1),
            poll(None, H10, 1, 0, 1),
        )
    )
    assert rows(found) == [("A", D8, 4, 2, 3601, (3600 + 3601 + 3601 - 2) / 4)]


def test_stale_stations_are_judged_from_the_end_of_the_newest_hour(spark):
    end = H10 + 3600
    found = stations.stale_stations(
        silver(
            spark,
            poll("exact", end - 86400, 1, 0, 1),
            poll("stale", end - 86400 - 1800, 1, 0, 1),
            poll("stale", end - 90000 - 1800, 1, 0, 1),
            poll("silent", None, 1, 0, 1),
            poll(None, 5, 1, 0, 1),
        )
    )
    assert rows(found) == [("silent", None, None), ("stale", dt.datetime(2026, 2, 7, 10, 30), 24.5)]


def test_capacity_is_the_largest_full_sum(spark):
    found = stations.station_capacity_estimate(
        silver(
            spark,
            poll("A", H10, 3, 0, 5, bikes_disabled=1.0, docks_disabled=1.0),
            poll("A", H10, 10, 0, 0),
            poll("A", H10, 4, 0, 5),
            poll("A", H10, 90, 0, None),  # a missing part: not usable
            poll("B", H10, None, 0, 5),
        )
    )
    assert rows(found) == [("A", 10, 3, 2)]


def test_completeness_counts_hours_polls_and_reports_of_the_report_day(spark):
    found = stations.station_day_completeness(
        silver(
            spark,
            poll("A", H10, 1, 0, 1),
            poll("A", H10, 1, 0, 1),
            poll("A", H10 + 3599, 1, 0, 1),
            poll("A", H10 + 3600, 1, 0, 1),
            poll("A", H10 + 14 * 3600, 1, 0, 1),  # midnight belongs to the next day
            poll("A", None, 1, 0, 1),
        )
    )
    assert rows(found) == [("A", D8, 2, 4, 3), ("A", D9, 1, 1, 1)]


def test_reports_of_other_days_are_counted_by_folder_day(spark):
    midnight = H10 - 10 * 3600
    found = stations.cross_day_reports(
        silver(
            spark,
            poll("A", midnight, 1, 0, 1),
            poll("A", midnight - 1, 1, 0, 1),
            poll("A", midnight + 86400, 1, 0, 1),
            poll(None, None, 1, 0, 1),
            poll("A", midnight, 1, 0, 1, folder=("2026", "02", "07", "23")),
        )
    )
    assert rows(found) == [(D7, 1, 0, 0, 1), (D8, 4, 1, 1, 1)]


def test_id_variants_ignore_case_and_any_white_space_around(spark):
    ids = ["ab c", "AB c", "AB c", "ab c ", "\tab c", "abc", "x", "x", None]
    found = stations.station_id_variants(polls_df(spark, [poll(i, H10, 1, 0, 1) for i in ids]))
    assert rows(found) == [("ab c", ["\tab c", "AB c", "ab c", "ab c "], 5)]


def test_missing_and_doubled_weather_hours(spark):
    readings = readings_df(
        spark,
        [
            reading(H10, 1.0),
            reading(H10 + 3600, 1.0),
            reading(H10 + 7199, 1.0),
            reading(H10 + 7200, 1.0, city_id=7),
            reading(H10 + 4 * 3600, 1.0),  # at the end of the span, which is left out
            reading(None, 1.0),
        ],
    )
    start = dt.datetime(2026, 2, 8, 10)
    found = weather.weather_missing_hours(spark, clean_weather(readings), 5100001, start, start + dt.timedelta(hours=4))
    assert rows(found) == [(start.replace(hour=11), 2), (start.replace(hour=12), 0), (start.replace(hour=13), 0)]


def test_weather_day_counts_identical_reloads_once(spark):
    readings = readings_df(
        spark,
        [
            reading(H10, -2.0, rain={"1h": 0.5}),
            reading(H10, -2.0, rain={"1h": 0.5}, ingest=D9),
            reading(H10 + 3600, 4.0, snow={"1h": 0.25}),
            reading(H10 + 7200, None, rain={"1h": 1.0}),
            reading(None, 50.0),
            reading(H10, 50.0, city_id=None),
        ],
    )
    assert rows(weather.weather_daily_summary(clean_weather(readings))) == [(5100001, D8, 3, -2.0, 4.0, 1.0, 1.5, 0.25, 2)]


def test_top_stations_break_ties_by_id(spark):
    day, schema = dt.datetime(2026, 2, 8), "data_date timestamp, station_id string, daily_avg_bikes_available double"
    daily = spark.createDataFrame([(day, "b", 2.0), (day, "B", 2.0), (day, "a", 1.0), (day, "c", 3.0), (day, "d", None), (None, "e", 9.0), (day, None, 9.0)], schema)
    assert rows(insights.top_stations_daily(daily, 3)) == [(day, 1, "c", 3.0), (day, 2, "B", 2.0), (day, 3, "b", 2.0)]


def test_rollup_tells_a_missing_station_from_a_total(spark):
    day, schema = dt.datetime(2026, 2, 8), "data_date timestamp, station_id string, daily_avg_bikes_available double, was_raining boolean"
    daily = spark.createDataFrame([(day, "a", 1.0, True), (day, None, 3.0, False), (None, "a", None, None)], schema)
    assert rows(insights.availability_rollup(daily)) == sorted(
        [
            ("all", None, None, 3, 2.0, 1),
            ("day", day, None, 2, 2.0, 1),
            ("day", None, None, 1, None, 0),
            ("station_day", day, "a", 1, 1.0, 1),
            ("station_day", day, None, 1, 3.0, 0),
            ("station_day", None, "a", 1, None, 0),
        ],
        key=repr,
    )


def test_slope_needs_two_temperatures(spark):
    hourly = spark.createDataFrame(
        [("a", 1.0, 0.0), ("a", 3.0, 1.0), ("a", 5.0, 2.0), ("a", 99.0, None), ("b", 4.0, 7.0), ("b", 6.0, 7.0), ("c", None, 1.0)],
        "station_id string, avg_bikes_available double, temperature double",
    )
    assert rows(insights.bikes_temperature_slope(hourly)) == [("a", 3, 2.0, 1.0), ("b", 2, None, None)]


def test_latest_static_document_is_the_newest_that_parses(spark):
    day, later = ("2026", "03", "11", None), dt.datetime(2026, 3, 11, 9)
    early = dt.datetime(2026, 3, 11, 8)
    docs = documents_df(
        spark,
        [
            document("c", "regions", '{"n": 1}', day, later),
            document("b", "regions", '{"n": 2}', day, later),
            document("a", "regions", '{"cut', day, later),
            document("0", "regions", '{"n": 3}', day, early),
            document("d", "brand_new", "[]", day, early),
            document("e", "broken", "{", day, early),
            document("f", "station_status", "{}", poll_ts=later),
        ],
    )
    assert rows(landing.static_feed_latest(docs)) == [("brand_new", "d", early, "[]"), ("regions", "b", later, '{"n": 2}')]


def test_landing_completeness_lists_hours_without_files(spark):
    start = dt.datetime(2026, 3, 11, 8)
    minute = [start + dt.timedelta(minutes=m) for m in range(3)]
    docs = documents_df(spark, [document(str(i), "station_status", "{", poll_ts=minute[m]) for i, m in enumerate([0, 0, 1, 2])])
    found = landing.landing_completeness(spark, docs, start, start + dt.timedelta(hours=2), ["station_status"])
    assert rows(found) == [("station_status", start, 4, 3, 57, 1), ("station_status", start.replace(hour=9), 0, 0, 60, 0)]


def test_alerts_count_each_named_station_once(spark):
    folder = ("2026", "02", "08", "10")
    alerts = spark.createDataFrame(
        [("x", ["s", "s", "t", None], *folder), ("x", ["s"], *folder), (None, ["s"], *folder), ("y", [], *folder), ("z", None, *folder)],
        "alert_id string, station_ids array<string>, year string, month string, day string, hour string",
    )
    assert rows(landing.alerts_by_station_day(alerts)) == [("s", D8, 1, 3), ("t", D8, 1, 1)]


def test_manifest_changes_skip_unreadable_fetches(spark):
    def body(*names):
        return json.dumps({"data": {"en": {"feeds": [{"name": n, "url": "https://example.test/"} for n in names]}}})

    at = [dt.datetime(2026, 3, d) for d in range(1, 6)]
    fetched = [body("a", "b"), body("b", "a", "a"), body("a")[:-3], '{"data": {"fr": {}}}', body("a", "d", "c")]
    manifests = spark.createDataFrame([("s", t, "u", b) for t, b in zip(at, fetched)], "system_id string, fetched_at timestamp, url string, body string")
    assert rows(feeds.manifest_feed_changes(manifests)) == [("s", at[4], at[1], ["c", "d"], ["b"])]
