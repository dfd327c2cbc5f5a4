"""Folder readers and writers: whole-file JSON, hour globs, string folder columns, flattening."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockflow.functions.clock import lagged_hour
from dockflow.functions.nested import flatten
from dockflow.operators import bronze
from dockflow.schemas import WEATHER_DOCUMENT
from dockflow.sinks.tables import read_partitioned, register_external_table, register_table, write_hour_files
from dockflow.sources.documents import list_folder_files, read_json_documents, read_weather_hour, union_snapshots


def _write(root, rel, text):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_whole_file_json_scan(spark, scratch):
    hour = "raw-data/gbfs-data/dynamic/station_status/year=2026/month=03/day=11/hour=08"
    station = {"station_id": "S1", "last_reported": 1773216000, "num_bikes_available": 4, "is_renting": 1}
    _write(scratch, f"{hour}/station_status_20260311_080000_a.json", json.dumps({"data": {"stations": [station]}}, indent=2))
    _write(scratch, f"{hour}/station_status_20260311_080100_b.json", json.dumps({"data": {"stations": [station, station]}}))
    docs = read_json_documents(spark, scratch, feed="station_status")
    rows = docs.collect()
    assert len(rows) == 2 and {r.hour for r in rows} == {"08"} and {r.month for r in rows} == {"03"}
    assert rows[0].object_name.startswith("raw-data/gbfs-data/dynamic/station_status/")
    assert {str(r.poll_ts) for r in rows} == {"2026-03-11 08:00:00", "2026-03-11 08:01:00"}
    assert bronze.compact_feed_hours(docs, "station_status").count() == 3


def test_weather_hour_glob_and_failfast(spark, scratch):
    doc = {"dt": 1773216000, "main": {"temp": 2.5}, "unknown": {"x": 1}, "rain": {"1h": 0.5}}
    folder = "year=2026/month=03/day=11/hour=08"
    _write(scratch, f"{folder}/nyc_weather_20260311_080000_a.json", json.dumps(doc) + "\n")
    _write(scratch, f"{folder}/other_20260311_080000_a.json", "not json at all")
    df = read_weather_hour(spark, scratch, WEATHER_DOCUMENT, "nyc_weather", "2026", "03", "11", "08")
    r = df.collect()
    assert len(r) == 1 and r[0].main.temp == 2.5 and r[0].rain["1h"] == 0.5 and r[0].month == "03"
    _write(scratch, f"{folder}/nyc_weather_20260311_083000_b.json", '{"dt": 1773216000, "main": ')
    with pytest.raises(Exception):
        read_weather_hour(spark, scratch, WEATHER_DOCUMENT, "nyc_weather", "2026", "03", "11", "08").collect()


def test_folder_values_stay_text_and_hours_are_replaced(spark, scratch):
    schema = T.StructType([T.StructField("v", T.LongType())] + [T.StructField(c, T.StringType()) for c in ("feed", "year", "month", "day", "hour")])
    first = spark.createDataFrame([(1, "f", "2026", "03", "11", "08"), (2, "f", "2026", "03", "11", "09")], schema)
    write_hour_files(first, scratch + "/t", ["feed", "year", "month", "day", "hour"])
    write_hour_files(spark.createDataFrame([(3, "f", "2026", "03", "11", "09")], schema), scratch + "/t", ["feed", "year", "month", "day", "hour"])
    got = register_table(spark, "compacted_test", scratch + "/t", schema)
    assert sorted((r.v, r.month, r.hour) for r in got.collect()) == [(1, "03", "08"), (3, "03", "09")]
    assert spark.sql("SELECT count(*) AS n FROM compacted_test WHERE month = '03'").first().n == 2
    assert read_partitioned(spark, scratch + "/t", schema).schema["month"].dataType == T.StringType()


def test_flatten_and_union(spark):
    df = spark.createDataFrame([((1.5, 2), [1, 2])], "main struct<temp:double,humidity:bigint>, tags array<int>")
    assert flatten(df).columns == ["main.temp", "main.humidity", "tags"]
    a = spark.createDataFrame([(1, 2)], "x int, y int")
    b = spark.createDataFrame([(3.5,)], "x double")
    rows = sorted(union_snapshots(a, b, a).collect(), key=lambda r: r.x)
    assert [(r.x, r.y) for r in rows] == [(1.0, 2), (1.0, 2), (3.5, None)]


def test_lagged_hour(spark):
    got = spark.range(1).select(lagged_hour(F.lit("2026-03-11 09:03:00").cast("timestamp")).alias("h")).first().h
    assert str(got) == "2026-03-11 08:00:00"


def test_folder_listing_reads_one_hour_only(spark, scratch):
    base = "dynamic/station_status/year=2026/month=03/day=11"
    _write(scratch, f"{base}/hour=08/station_status_20260311_080000_a.json", "{}")
    _write(scratch, f"{base}/hour=08/station_status_20260311_080100_b.json", "{\"data\": null}")
    _write(scratch, f"{base}/hour=09/station_status_20260311_090000_c.json", "{}")
    rows = list_folder_files(spark, scratch + "/dynamic", "station_status", "2026", "03", "11", "08").collect()
    assert sorted(os.path.basename(r.path) for r in rows) == ["station_status_20260311_080000_a.json", "station_status_20260311_080100_b.json"]
    assert sorted(r.length for r in rows) == [2, 14]


def test_external_table_over_bronze_weather(spark, scratch):
    from dockflow.schemas import BRONZE_WEATHER
    from dockflow.sinks.tables import append_partitioned
    from tests.rows import reading, readings_df

    path = scratch + "/bronze_weather"
    append_partitioned(readings_df(spark, [reading(1770544920, 2.0, rain={"1h": 0.5})]), path, ["ingest_date"])
    table = register_external_table(spark, "bronze_weather_test", path, BRONZE_WEATHER, ["ingest_date"])
    row = spark.sql("SELECT dt, rain.`1h` AS r, month FROM bronze_weather_test WHERE ingest_date = DATE'2026-02-08'").first()
    assert (row.dt, row.r, row.month) == (1770544920, 0.5, "02")
    assert table.schema["month"].dataType == T.StringType()
    spark.sql("DROP TABLE bronze_weather_test")
