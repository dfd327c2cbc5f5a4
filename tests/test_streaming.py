"""Streams equal their batch counterparts and survive a stop and restart without repeats."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from dockflow.operators import bronze, gold, silver
from dockflow.schemas import BRONZE_STATION_STATUS, FEED_DOCUMENTS
from dockflow.sinks.tables import read_partitioned
from dockflow.sources.documents import stream_json_documents
from dockflow.sources.tables import read_table, stream_table
from dockflow.streaming import hourly, ingest
from dockflow.streaming import silver as silver_stream
from tests.compare import norm


def _rows(df):
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


def _land(df, folder, name, part):
    df.write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet", f"part={part}"))


def test_document_ingest_restarts_without_loss_or_repeats(spark, mid_dir, scratch):
    docs = read_table(spark, mid_dir, "feed_documents").select(*FEED_DOCUMENTS.fieldNames())
    landing_dir = os.path.join(scratch, "landing")
    first = docs.where(F.col("day") == "11")
    _land(first, landing_dir, "feed_documents", 1)
    out, quarantine, ck = (os.path.join(scratch, x) for x in ("table", "quarantine", "ck"))

    def run():
        stream = stream_table(spark, landing_dir, "feed_documents", FEED_DOCUMENTS, max_files_per_trigger=1)
        ingest.await_all(ingest.start_document_ingest(stream, "station_status", out, quarantine, ck))

    run()
    run()
    _land(docs.where(F.col("day") != "11"), landing_dir, "feed_documents", 2)
    run()
    got = read_partitioned(spark, out, BRONZE_STATION_STATUS)
    want = bronze.compact_documents(docs, "station_status")
    assert _rows(got) == _rows(want.select(*got.columns))
    n_bad = docs.where("feed = 'station_status'").where(~F.expr("coalesce(json_object_keys(body) IS NOT NULL OR get_json_object(body, '$') IS NOT NULL, false)")).count()
    assert spark.read.parquet(quarantine).count() == n_bad


def test_silver_and_hourly_streams_equal_batch(spark, small_dir, scratch):
    polls = read_table(spark, small_dir, "station_polls")
    landing_dir = os.path.join(scratch, "polls")
    _land(polls.where(F.col("day") < "05"), landing_dir, "station_polls", 1)
    _land(polls.where(F.col("day") >= "05"), landing_dir, "station_polls", 2)
    table, partials = os.path.join(scratch, "silver"), os.path.join(scratch, "partials")
    for _ in range(2):
        stream = stream_table(spark, landing_dir, "station_polls", polls.schema, max_files_per_trigger=1)
        silver_stream.start_silver_stream(stream, table, os.path.join(scratch, "ck1")).awaitTermination()
        stream = stream_table(spark, landing_dir, "station_polls", polls.schema, max_files_per_trigger=1)
        hourly.start_hourly_stream(stream, partials, os.path.join(scratch, "ck2")).awaitTermination()
    streamed = spark.read.parquet(table).drop("part_day")
    assert _rows(streamed) == _rows(silver.clean_station_status(polls).select(*streamed.columns))
    want = gold.station_hourly(silver.clean_station_status(polls), with_count=True)
    got = hourly.read_hourly(spark, partials)
    assert _rows(got) == _rows(want.select(*got.columns))
    # A batch run again after its merge (as after a failure before the commit) changes nothing.
    last = spark.read.parquet(partials).agg(F.max("batch_id")).first()[0]
    hourly.merge_batch(spark, polls.where(F.col("day") >= "05"), partials, last, run=os.path.join(scratch, "ck2"))
    assert _rows(hourly.read_hourly(spark, partials)) == _rows(want.select(*got.columns))
    # A stream with a new checkpoint starts its ids again; its polls are new ones.
    hourly.merge_batch(spark, polls, partials, 0, run="new checkpoint")
    twice = want.withColumn("n_polls", F.col("n_polls") * 2).select(*got.columns)
    assert _rows(hourly.read_hourly(spark, partials)) == _rows(twice)


def test_ingest_from_a_folder_of_json_files(spark, scratch):
    landing_dir = os.path.join(scratch, "raw-data", "gbfs-data", "dynamic", "station_status")
    hour = os.path.join(landing_dir, "year=2026", "month=03", "day=11", "hour=08")
    os.makedirs(hour)
    station = {"station_id": "S1", "last_reported": 1773216000, "num_bikes_available": 4, "is_renting": 1}

    def land(name, text):
        with open(os.path.join(hour, name), "w") as fh:
            fh.write(text)

    land("station_status_20260311_080000_a.json", json.dumps({"data": {"stations": [station]}}, indent=2))
    # made up for the test: a truncated landing
    land("station_status_20260311_080100_b.json", '{"data": {"stations": [')
    out, quarantine, ck = (os.path.join(scratch, x) for x in ("table", "quarantine", "ck"))

    def run():
        stream = stream_json_documents(spark, landing_dir, "station_status")
        ingest.await_all(ingest.start_document_ingest(stream, "station_status", out, quarantine, ck))

    run()
    land("station_status_20260311_080200_c.json", json.dumps({"data": {"stations": [station, station]}}))
    run()
    run()
    rows = read_partitioned(spark, out, BRONZE_STATION_STATUS).collect()
    assert len(rows) == 3 and {(r.station_id, r.hour, r.is_renting) for r in rows} == {("S1", "08", "1")}
    bad = spark.read.parquet(quarantine).collect()
    assert [r.object_name for r in bad] == [
        "raw-data/gbfs-data/dynamic/station_status/year=2026/month=03/day=11/hour=08/station_status_20260311_080100_b.json"
    ]
