"""The current station directory from the landed static feeds, and reports that need it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.functions.json import is_valid_json
from dockflow.sources.documents import documents_of_feed

#: Text fields keep what the payload says; numbers are read as text too, so that a bad one spoils no other field.
STATION_FIELDS = ["name", "short_name", "lat", "lon", "capacity", "region_id"]


def listed_records(docs: DataFrame, feed: str, key: str, fields: list[str]) -> DataFrame:
    """One row per element of ``data.<key>`` in each valid document of ``feed``, with its place in the list."""
    record = ", ".join(f"`{f}`: string" for f in fields)
    records = F.from_json("body", f"data struct<`{key}`: array<struct<{record}>>>")["data"][key]
    valid = documents_of_feed(docs, feed).where(is_valid_json("body"))
    return valid.select("poll_ts", "object_name", F.posexplode(records).alias("pos", "record")).select(
        "poll_ts", "object_name", "pos", *[F.col("record")[f].alias(f) for f in fields]
    )


def latest_records(docs: DataFrame, feed: str, key: str, id_field: str, fields: list[str]) -> DataFrame:
    """Each id's fields in the newest document that lists it, and that document's ``poll_ts``.

    Ties go to the smallest object name, then to the first element. An id that
    newer documents no longer list keeps its row. Each task keeps one row per id
    before the shuffle.
    """
    records = listed_records(docs, feed, key, [id_field, *fields]).where(F.col(id_field).isNotNull())
    order = F.struct(-F.unix_micros("poll_ts"), "object_name", "pos")
    latest = records.groupBy(id_field).agg(F.min_by(F.struct("poll_ts", *fields), order).alias("latest"))
    return latest.select(id_field, "latest.*")


def station_directory(docs: DataFrame) -> DataFrame:
    """Every station ever listed with its latest name, position, capacity and region."""
    stations = latest_records(docs, "station_information", "stations", "station_id", STATION_FIELDS)
    regions = latest_records(docs, "system_regions", "regions", "region_id", ["name"])
    names = regions.select("region_id", F.col("name").alias("region_name"))
    return stations.join(names, "region_id", "left").select(
        "station_id",
        "name",
        "short_name",
        F.col("lat").try_cast("double").alias("lat"),
        F.col("lon").try_cast("double").alias("lon"),
        F.col("capacity").try_cast("double").cast("long").alias("capacity"),
        "region_id",
        "region_name",
        F.col("poll_ts").alias("last_listed_at"),
    )


def unlisted_stations(hourly: DataFrame, directory: DataFrame) -> DataFrame:
    """Stations with hourly rows that the directory lacks, with their hours and the first and last of them."""
    polled = hourly.where("station_id IS NOT NULL AND data_hour IS NOT NULL").groupBy("station_id")
    hours = polled.agg(F.count("*").alias("n_hours"), F.min("data_hour").alias("first_hour"), F.max("data_hour").alias("last_hour"))
    return hours.join(directory.select("station_id"), "station_id", "left_anti")


def region_hourly_occupancy(hourly: DataFrame, directory: DataFrame) -> DataFrame:
    """Bikes against capacity of the reporting stations of each region and hour.

    Only stations with a positive capacity count; those without a region form
    one group. A station adds its capacity to the hours it reports in.
    """
    sized = directory.where("capacity > 0").select("station_id", "capacity", "region_id", "region_name")
    reported = hourly.where("data_hour IS NOT NULL AND station_id IS NOT NULL AND avg_bikes_available IS NOT NULL")
    return (
        reported.select("data_hour", "station_id", "avg_bikes_available")
        .join(sized, "station_id")
        .groupBy("data_hour", "region_id")
        .agg(
            F.max("region_name").alias("region_name"),
            F.count("*").alias("n_stations"),
            F.sum("avg_bikes_available").alias("bikes"),
            F.sum("capacity").alias("capacity"),
        )
        .withColumn("occupancy", F.col("bikes") / F.col("capacity"))
    )
