"""Landing recorded payloads, live requests over several tasks, and the load of one weather hour."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from dockflow import jobs
from dockflow.operators import feeds
from dockflow.schemas import DYNAMIC_FEEDS
from dockflow.sources.tables import read_table


def advertised_feeds(manifests) -> set:
    """Feed names and days of the network's readable English manifests."""
    found = set()
    for r in manifests:
        try:
            names = [f["name"] for f in json.loads(r.body)["data"]["en"]["feeds"]]
        except (ValueError, KeyError):
            continue
        found |= {(n, r.fetched_at.date()) for n in names if r.system_id == jobs.NETWORK}
    return found


@pytest.mark.parametrize("job", [jobs.land_dynamic_feeds, jobs.land_static_feeds, jobs.land_weather])
def test_landed_bodies_equal_their_recordings(spark, mid_dir, job):
    landed = job(spark, mid_dir)
    docs = read_table(spark, mid_dir, "feed_documents")
    names = {"land_dynamic_feeds": docs.feed.isin(DYNAMIC_FEEDS), "land_static_feeds": ~docs.feed.isin(*DYNAMIC_FEEDS, "weather"), "land_weather": docs.feed == "weather"}
    recorded = {(r.feed, r.poll_ts, r.body) for r in docs.where(names[job.__name__]).collect()}
    rows = landed.collect()
    assert rows and {(r.feed, r.poll_ts, r.body) for r in rows} <= recorded
    assert len({r.object_name for r in rows}) == len(rows)
    if job is not jobs.land_weather:
        assert {r.system_id for r in rows} == {jobs.NETWORK}
        advertised = advertised_feeds(read_table(spark, mid_dir, "feed_manifests").collect())
        assert {(r.feed, r.poll_ts) for r in rows} == {(feed, at) for feed, at, _ in recorded if (feed, at.date()) in advertised}


def test_every_weather_payload_is_landed_repeated_or_unassigned(spark):
    at = dt.datetime(2026, 3, 11, 8, 0)
    good = '{"coord": {"lon": 1.5, "lat": 2.0}, "main": {"temp": 1.0}}'
    # Made up for the test: payloads that are cut off, before or after their position.
    bodies = {"a": good, "b": good, "c": good[:45], "d": good[:20], "e": good.replace("1.5", "7.5")}
    docs = spark.createDataFrame([(k, at if k != "c" else at + dt.timedelta(hours=1), v) for k, v in bodies.items()], "object_name string, poll_ts timestamp, body string")
    found = feeds.weather_position("body")
    docs = docs.withColumn("site", F.concat_ws("/", found["lat"], found["lon"]))
    requests = docs.select("site", "poll_ts").where("site = '2.0/1.5'").distinct()
    left = {(r.object_name, r.reason) for r in feeds.unlanded_recordings(docs, requests, ["site", "poll_ts"]).collect()}
    assert left == {("b", "repeated"), ("d", "unassigned"), ("e", "unassigned")}


def test_malformed_weather_is_landed(spark, mid_dir):
    docs = read_table(spark, mid_dir, "feed_documents").where("feed = 'weather'")
    assert {r.body for r in jobs.land_weather(spark, mid_dir).collect()} == {r.body for r in docs.collect()}


def test_equal_paths_of_two_systems_stay_apart(spark, scratch):
    at = dt.datetime(2026, 3, 11, 8, 0)
    # Made up for the test: two systems whose addresses differ in the host only.
    advertised = spark.createDataFrame([(s, at, "station_status", f"https://{s}.test/s.json") for s in "ab"], "system_id string, fetched_at timestamp, name string, url string")
    recorded = spark.createDataFrame([(s, "station_status", at, f"body of {s}") for s in "a"], "system_id string, feed string, poll_ts timestamp, body string")
    requests = feeds.feed_requests(advertised, recorded)
    stored = feeds.land_recorded(requests, recorded, ["system_id", "feed", "poll_ts"], f"{scratch}/landed", f"{scratch}/unanswered", "hour")
    assert [(r.system_id, r.url, r.body) for r in stored.collect()] == [("a", "https://a.test/s.json", "body of a")]
    assert [r.system_id for r in spark.read.parquet(f"{scratch}/unanswered").collect()] == ["b"]


def test_requests_run_in_several_tasks_and_keep_no_secret(spark):
    def transport(path):
        if path.endswith("7"):
            raise ValueError(f"{path}?appid=SECRET")
        return str(TaskContext.get().partitionId())

    plan = spark.range(64).coalesce(1).select(F.concat(F.lit("/"), F.col("id")).alias("endpoint"))
    rows = feeds.endpoint_fetch(plan, transport).collect()
    assert len({r.body for r in rows}) > 4
    assert {r.error for r in rows} == {None, "ValueError"}


def test_weather_hour_follows_the_run_time(spark, mid_dir):
    for run_at, hour in ((dt.datetime(2026, 3, 11, 9, 3), "08"), (dt.datetime(2026, 3, 11, 9, 5), "09")):
        docs = read_table(spark, mid_dir, "feed_documents").where(f"feed = 'weather' AND day = '11' AND hour = '{hour}'")
        rows = jobs.weather_hour_load(spark, mid_dir, run_at).collect()
        assert len(rows) in (docs.count(), 0) and {(r.day, r.hour) for r in rows} <= {("11", hour)}
    found = jobs.weather_hour_load(spark, mid_dir).collect()
    assert found and {(r.hour, r.ingest_date) for r in found} == {("23", dt.date(2026, 3, 12))}
