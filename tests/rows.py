"""Small hand-built bronze rows for tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from dockflow.schemas import BRONZE_STATION_STATUS, BRONZE_WEATHER, FEED_DOCUMENTS


def poll(
    station: str | None,
    last_reported: int | None,
    bikes,
    ebikes,
    docks,
    flags=("1", "1", "1"),
    folder=("2026", "02", "08", "10"),
    scooters=None,
    vehicles=None,
    bikes_disabled=0.0,
    docks_disabled=0.0,
) -> tuple:
    return (
        station,
        last_reported,
        None if docks is None else float(docks),
        docks_disabled,
        None if bikes is None else float(bikes),
        bikes_disabled,
        None if ebikes is None else float(ebikes),
        scooters,
        scooters,
        *flags,
        vehicles,
        *folder,
    )


def polls_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, BRONZE_STATION_STATUS)


def reading(
    dt_sec: int | None,
    temp: float | None,
    rain: dict | None = None,
    snow: dict | None = None,
    conditions: list[str] | None = ("Clear",),
    city_id: int | None = 5100001,
    ingest: dt.date | None = None,
    folder: tuple[str, str, str, str] | None = None,
    description: str | None = None,
) -> tuple:
    when = dt.datetime.fromtimestamp(dt_sec or 0, dt.timezone.utc)
    folder = folder or (f"{when.year:04d}", f"{when.month:02d}", f"{when.day:02d}", f"{when.hour:02d}")
    weather = None if conditions is None else [
        (description or c.lower(), "01d", c, 800) for c in conditions
    ]
    return (
        200,
        "Harbor City",
        city_id,
        dt_sec,
        "stations",
        -18000,
        10000,
        (50,),
        (1.0, 180, 3.5),
        (dt_sec, 1, dt_sec, "US", 2),
        (1000, 1012, 1012, temp, temp, temp, 60, temp),
        (40.7127, -74.0059),
        None if rain is None else (rain.get("1h"), rain.get("3h")),
        None if snow is None else (snow.get("1h"), snow.get("3h")),
        weather,
        *folder,
        ingest or when.date(),
    )


def readings_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, BRONZE_WEATHER)


def document(object_name: str, feed: str, body: str, folder=("2026", "03", "11", "08"), poll_ts=None) -> tuple:
    poll_ts = poll_ts or dt.datetime(int(folder[0]), int(folder[1]), int(folder[2]), int(folder[3] or 0))
    return (object_name, feed, poll_ts, body, *folder)


def documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, FEED_DOCUMENTS)
