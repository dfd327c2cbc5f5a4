"""Station directory, neighbours, alert periods, flows, snapshots and field drift on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import math
import random

from pyspark.sql import functions as F

from dockflow.operators import alerts, directory, drift, neighbours, sequences
from dockflow.operators.silver import clean_station_status
from dockflow.schemas import BRONZE_SYSTEM_ALERTS
from tests.rows import document, documents_df, poll, polls_df

DAY11, DAY12 = ("2026", "03", "11", None), ("2026", "03", "12", None)
H10 = 1770544800  # 2026-02-08 10:00 UTC
HOURLY = "data_hour timestamp, station_id string, avg_bikes_available double"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def listing(key, *records, **options):
    return json.dumps({"data": {key: list(records)}}, **options)


def test_directory_keeps_stations_that_newer_documents_no_longer_list(spark):
    docs = documents_df(
        spark,
        [
            document("a", "station_information", listing("stations", {"station_id": "1", "name": "Old", "capacity": 9}, {"station_id": "2", "lat": 40, "lon": -73.5, "region_id": "r"}), DAY11),
            document("c", "station_information", listing("stations", {"station_id": "1", "name": "Later name"}, indent=1), DAY12),
            document("b", "station_information", listing("stations", {"station_id": "1", "name": "New", "capacity": 12.0}, {"station_id": "1", "name": "Again"}, {"name": "none"}), DAY12),
            document("d", "station_information", '{"data": null}', DAY12),
            document("e", "station_information", listing("stations", {"station_id": "9"})[:-2], DAY12),
            document("f", "system_regions", listing("regions", {"region_id": "r", "name": "Harbour"}), DAY11),
        ],
    )
    assert rows(directory.station_directory(docs)) == [
        ("1", "New", None, None, None, 12, None, None, dt.datetime(2026, 3, 12)),
        ("2", None, None, 40.0, -73.5, None, "r", "Harbour", dt.datetime(2026, 3, 11)),
    ]


def test_occupancy_counts_only_listed_stations_that_reported(spark):
    listed = spark.createDataFrame(
        [("a", 10, "r", "Harbour"), ("b", 30, "r", "Harbour"), ("c", 0, "r", "Harbour"), ("d", 5, None, None)],
        "station_id string, capacity long, region_id string, region_name string",
    )
    at = dt.datetime(2026, 2, 8, 10)
    later = at + dt.timedelta(hours=1)
    hourly = spark.createDataFrame([(at, "a", 5.0), (at, "b", 15.0), (later, "a", 12.0), (at, "c", 3.0), (at, "d", 1.0), (at, "x", 2.0), (None, "a", 1.0)], HOURLY)
    found = rows(directory.region_hourly_occupancy(hourly, listed))
    assert found == sorted([(at, "r", "Harbour", 2, 20.0, 40, 0.5), (later, "r", "Harbour", 1, 12.0, 10, 1.2), (at, None, None, 1, 1.0, 5, 0.2)], key=repr)
    assert rows(directory.unlisted_stations(hourly, listed)) == [("x", 1, at, at)]


def test_nearest_alternatives_equal_a_search_over_all_pairs(spark):
    """Stations lie all over the Earth, some in clusters, at a pole and on both sides of the date line."""
    rng = random.Random(2)
    places = {f"s{i}": (rng.uniform(-90, 90), rng.uniform(-180, 180)) for i in range(40)}
    places |= {f"c{i}": (40 + rng.uniform(0, 0.3), -73 + rng.uniform(0, 0.3)) for i in range(40)}
    places |= {"east": (10.0, 179.999), "west": (10.0, -179.999), "pole": (90.0, 0.0), "near pole": (89.99, 170.0)}
    places |= {"twin 1": (0.0, 0.0), "twin 2": (0.0, 0.0), "middle": (0.0, 0.5), "unplaced": (None, None)}
    hours = [dt.datetime(2026, 2, 8, h) for h in range(6)]
    bikes = {(s, h): rng.choice([0.0, 0.0, 0.4, 1.0, 7.5]) for s in [*places, "unlisted"] for h in hours[:-1]}
    bikes |= {(s, hours[-1]): 0.0 for s in places}
    bikes |= {("middle", hours[0]): 0.0, ("twin 1", hours[0]): 1.0, ("twin 2", hours[0]): 2.0}

    def apart(a, b):
        (p, q), (r, s) = [(math.radians(x), math.radians(y)) for x, y in (a, b)]
        chord = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
        return round(2 * 6371 * math.asin(min(1, math.sqrt(chord))), 6)

    want = []
    for (station, hour), n in bikes.items():
        if n == 0:
            here = places.get(station, (None, None))
            near = [(apart(here, places[o]), o, m) for (o, h), m in bikes.items() if h == hour and m >= 1 and here[0] is not None and places.get(o, (None,))[0] is not None]
            km, other, there = min(near, default=(None, None, None))
            want.append((station, hour, other, km, there))
    hourly = spark.createDataFrame([(h, s, n) for (s, h), n in bikes.items()], HOURLY)
    listed = spark.createDataFrame([(s, *p) for s, p in places.items()], "station_id string, lat double, lon double")
    found = rows(neighbours.empty_station_alternatives(spark, hourly, listed))
    assert [r[:3] + r[4:] for r in found] == [r[:3] + r[4:] for r in sorted(want, key=repr)]
    assert all(a[3] == b[3] or abs(a[3] - b[3]) < 2e-6 for a, b in zip(found, sorted(want, key=repr)))


def alert_rows(spark, *spans):
    """Spans are (alert, type, station, start, end) in seconds."""
    made = [(a, kind, None, None, None, [s, s, None], 0, [(start, end)], "2026", "03", "11", "08") for a, kind, s, start, end in spans]
    return spark.createDataFrame(made, BRONZE_SYSTEM_ALERTS)


def test_alert_periods_merge_what_overlaps_or_touches(spark):
    day = 86400
    found = alerts.station_alert_periods(
        alert_rows(
            spark,
            ("a", "MOVE", "1", 0, 5 * day),  # reaches over days without a start
            ("b", "MOVE", "1", 10, 20),
            ("c", "MOVE", "1", 3 * day, 3 * day + 1),
            ("c", "MOVE", "1", 3 * day, 3 * day + 1),
            ("d", "MOVE", "1", 5 * day, 6 * day),  # touches
            ("e", "MOVE", "1", 6 * day + 1, None),
            ("f", "MOVE", "1", 9 * day, 9 * day),
            ("g", None, "1", 5, 6),
            (None, None, "1", 6, 7),
            ("h", "MOVE", "2", None, 7),
            ("h", "MOVE", "2", 8, 7),
        )
    )
    at = lambda s: dt.datetime(1970, 1, 1) + dt.timedelta(seconds=s)
    assert rows(found) == sorted(
        [("1", "MOVE", at(0), at(6 * day), 4), ("1", "MOVE", at(6 * day + 1), None, 2), ("1", None, at(5), at(7), 1)], key=repr
    )


def test_alert_periods_never_touch(spark):
    rng = random.Random(4)
    spans = [(f"a{i}", "T", "1", s := rng.randrange(40) * 43200, s + rng.choice([0, 50000, 43200, 200000])) for i in range(60) for _ in (0,)]
    found = sorted((r["started_at"], r["ended_at"]) for r in alerts.station_alert_periods(alert_rows(spark, *spans)).collect())
    assert len(found) > 1 and all(end < start for (_, end), (start, _) in zip(found, found[1:]))
    seconds = {x for _, _, _, s, e in spans for x in range(s, e + 1, 100)}
    inside = lambda x: any((a - dt.datetime(1970, 1, 1)).total_seconds() <= x <= (b - dt.datetime(1970, 1, 1)).total_seconds() for a, b in found)
    assert all(map(inside, sorted(seconds)[:: max(1, len(seconds) // 300)]))


def test_flow_adds_up_to_the_change_of_the_whole_history(spark):
    rng = random.Random(1)
    history = sorted({(H10 + rng.randrange(5 * 86400), rng.randrange(20)) for _ in range(200)})
    reports = [poll("1", t, n, 0, 0) for t, n in history] * 2 + [poll("1", None, 3, 0, 0), poll("1", 0, 3, 0, 0), poll("1", H10, -1, 0, 0), poll("2", H10, 4, 0, 0)]
    found = sequences.station_hourly_flow(clean_station_status(polls_df(spark, reports))).collect()
    assert {r["station_id"] for r in found} == {"1"} and sum(r["n_changes"] for r in found) == len(history) - 1
    assert sum(r["bikes_returned"] - r["bikes_taken"] for r in found) == history[-1][1] - history[0][1]


def test_snapshots_repeat_the_latest_report_until_the_next(spark):
    reports = [poll("1", H10 - 9000, 1, 0, 0), poll("1", H10 + 3600, 2, 0, 0), poll("1", H10 + 3601, 3, 0, 0), poll("2", H10 + 7300, 4, 0, 0), poll("3", H10 + 99999, 5, 0, 0)]
    at = dt.datetime(2026, 2, 8, 10)
    found = sequences.station_hourly_snapshots(clean_station_status(polls_df(spark, reports)), at, at + dt.timedelta(hours=3))
    got = [(r["station_id"], r["snapshot_at"].hour, r["bikes_available"], r["age_seconds"]) for r in found.collect()]
    assert sorted(got) == [("1", 10, 1, 9000), ("1", 11, 2, 0), ("1", 12, 3, 3599), ("1", 13, 3, 7199), ("2", 13, 4, 3500)]


def test_snapshots_fill_a_gap_between_two_reports(spark):
    reports = [poll("1", H10, 1, 0, 0), poll("1", H10 + 4 * 3600, 2, 0, 0)]
    at = dt.datetime(2026, 2, 8, 10)
    found = sequences.station_hourly_snapshots(clean_station_status(polls_df(spark, reports)), at, at + dt.timedelta(hours=5))
    got = sorted((r["snapshot_at"].hour, r["bikes_available"], r["age_seconds"]) for r in found.collect())
    assert got == [(10, 1, 0), (11, 1, 3600), (12, 1, 7200), (13, 1, 10800), (14, 2, 0), (15, 2, 3600)]


def test_field_drift_tells_types_apart_at_any_depth(spark):
    body = {"a": [1, 2.0, None, {"b": True}], "c.d": {"e": "x"}, "f": [[]]}
    docs = documents_df(
        spark,
        [
            document("1", "f", json.dumps(body), DAY11),
            document("2", "f", json.dumps(body, indent=3), DAY12),
            document("3", "f", '{"a": [1e2, ' + "9" * 900 + "]}", DAY12),
            document("4", "f", '{"broken": ', DAY12),
        ],
    )
    found = {(r["field_path"], r["value_type"]): (r["n_values"], r["n_documents"]) for r in drift.feed_field_drift(docs).collect()}
    assert found == {
        ("a", "array"): (3, 3),
        ("a[]", "integer"): (3, 3),
        ("a[]", "decimal"): (3, 3),
        ("a[]", "null"): (2, 2),
        ("a[]", "object"): (2, 2),
        ("a[].b", "boolean"): (2, 2),
        ("c.d", "object"): (2, 2),
        ("c.d.e", "string"): (2, 2),
        ("f", "array"): (2, 2),
        ("f[]", "array"): (2, 2),
    }
    times = drift.feed_field_drift(docs).where("field_path = 'c.d'").select("first_poll_ts", F.col("last_poll_ts")).first()
    assert tuple(times) == (dt.datetime(2026, 3, 11), dt.datetime(2026, 3, 12))
