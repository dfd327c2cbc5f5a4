"""Feed planning, fetching through a transport, and landing under feed and time folders."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from dockflow.operators import feeds
from dockflow.sources.manifests import feed_manifest_scan, manifest_problems


def _manifests(spark, base):
    # Made up for the test: two systems at an invented host, one manifest with only a French
    # feed list and one cut off mid-way.
    names = ["station_status", "system_alerts", "system_information", "geofencing_zones"]
    body = {"data": {"en": {"feeds": [{"name": n, "url": f"https://example.test/gbfs/en/{n}.json?x=1"} for n in names]}}}
    french_only = {"data": {"fr": {"feeds": [{"name": "station_status", "url": "https://example.test/fr/s.json"}]}}}
    rows = [
        ("sys_a", dt.datetime(2026, 3, 11, 8, 0, 27), "https://example.test/gbfs.json", json.dumps(body)),
        ("sys_a", dt.datetime(2026, 3, 12, 8, 1, 3), "https://example.test/gbfs.json", json.dumps(french_only)),
        ("sys_b", dt.datetime(2026, 3, 12, 8, 1, 3), "https://example.test/gbfs.json", json.dumps(body)[:30]),
    ]
    return spark.createDataFrame(rows, "system_id string, fetched_at timestamp, url string, body string")


def test_plan_splits_dynamic_and_static(spark, scratch):
    scanned = feed_manifest_scan(_manifests(spark, scratch))
    plan = {r.name: r for r in feeds.feed_endpoint_plan(scanned).collect()}
    assert plan["station_status"].grain == "hour" and plan["geofencing_zones"].grain == "day"
    assert plan["station_status"].endpoint == "/gbfs/en/station_status.json"
    assert plan["station_status"].object_prefix == (
        "raw-data/gbfs-data/dynamic/station_status/year=2026/month=03/day=11/hour=08/station_status_20260311_080000_"
    )
    assert plan["system_information"].object_prefix == (
        "raw-data/gbfs-data/static/system_information/year=2026/month=03/day=11/system_information_20260311_080000_"
    )
    problems = sorted(r.problem for r in manifest_problems(_manifests(spark, scratch)).collect())
    assert problems == ["malformed", "no_en_feeds"]


def test_fetch_and_land_through_file_transport(spark, scratch):
    served = os.path.join(scratch, "served")
    os.makedirs(os.path.join(served, "gbfs", "en"))
    for name in ["station_status", "system_information"]:
        with open(os.path.join(served, "gbfs", "en", f"{name}.json"), "w") as fh:
            fh.write(json.dumps({"data": {"name": name}}))
    transport = feeds.HttpTransport(f"file://{served}")
    scanned = feed_manifest_scan(_manifests(spark, scratch))
    dynamic_root, static_root = os.path.join(scratch, "dynamic"), os.path.join(scratch, "static")
    dynamic = feeds.land_feeds(scanned, transport, dynamic_root, dynamic=True, staging=os.path.join(scratch, "s1"))
    static = feeds.land_feeds(scanned, transport, static_root, dynamic=False, staging=os.path.join(scratch, "s2"))
    outcome = {(r.feed, r.error is None) for r in dynamic.union(static).collect()}
    assert outcome == {
        ("station_status", True),
        ("system_alerts", False),
        ("system_information", True),
        ("geofencing_zones", False),
    }
    hourly = spark.read.schema("object_name string, body string, feed string, year string, month string, day string, hour string").parquet(dynamic_root)
    daily = spark.read.parquet(static_root)
    assert [(r.feed, r.month, r.hour) for r in hourly.collect()] == [("station_status", "03", "08")]
    assert [r.feed for r in daily.collect()] == ["system_information"] and "hour" not in daily.columns
    body = hourly.where(F.col("feed") == "station_status").first().body
    assert json.loads(body) == {"data": {"name": "station_status"}}


def test_requests_go_to_the_host_that_each_manifest_names(spark, scratch):
    # Made up for the test: two systems whose feeds have the same path on different hosts.
    at = dt.datetime(2026, 3, 11, 8, 0, 5)
    scanned = spark.createDataFrame(
        [(s, at, "station_status", f"https://{s}.test/en/s.json?v=2") for s in ("one", "two")], "system_id string, fetched_at timestamp, name string, url string"
    )
    live = feeds.HttpTransport(params={"key": "k"})
    landed = feeds.land_feeds(scanned, live.url, os.path.join(scratch, "landed"), dynamic=True, staging=os.path.join(scratch, "staged"))
    assert {(r.system_id, r.body) for r in landed.collect()} == {(s, f"https://{s}.test/en/s.json?v=2&key=k") for s in ("one", "two")}
    assert feeds.HttpTransport("https://mirror.test/").url("https://one.test/en/s.json?v=2") == "https://mirror.test/en/s.json?v=2"


def test_weather_requests(spark):
    sites = spark.createDataFrame([(1, 40.7127, -74.0059), (2, 5.0, -0.00001)], "city_id long, lat double, lon double")
    got = {r.city_id: r.path for r in feeds.weather_request_build(sites).collect()}
    assert got[1] == "/data/2.5/weather?lat=40.7127&lon=-74.0059&units=metric"
    assert got[2].startswith("/data/2.5/weather?lat=5.0000&lon=")
