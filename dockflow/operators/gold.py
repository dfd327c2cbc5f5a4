"""Silver to gold: hourly station availability with the weather, and daily summaries.

Stations are aggregated to hours before the join, so the join sees one row
per station-hour. The weather side is one site's readings, a few per hour;
it is broadcast after a size check. Two readings in one hour give two rows
per station (the hourly key then repeats), and an hour with no reading gives
null weather. Buckets are UTC and use the station's own report time, so a
stale or late report lands in its own event hour however old.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.functions.clock import floor_day, floor_hour
from dockflow.operators.joins import broadcast_if_small

NETWORK_SITE = 5100001

WEATHER_COLUMNS = [
    "temperature",
    "feels_like_temperature",
    "humidity_pct",
    "wind_speed",
    "weather_main",
    "weather_description",
    "rain_1h",
    "snow_1h",
]
FLAGS = ["is_installed", "is_renting", "is_returning"]


def station_hourly(silver_status: DataFrame, with_count: bool = False) -> DataFrame:
    """Per UTC report hour and station: mean bikes, e-bikes and docks; flags true if any poll is.

    Every poll counts, repeats included; a null hour or station is its own group.
    """
    aggs = [
        F.avg("bikes_available").alias("avg_bikes_available"),
        F.avg("ebikes_available").alias("avg_ebikes_available"),
        F.avg("docks_available").alias("avg_docks_available"),
        *[F.bool_or(c).alias(c) for c in FLAGS],
    ]
    if with_count:
        aggs.insert(0, F.count(F.lit(1)).alias("n_polls"))
    return silver_status.groupBy(floor_hour("reported_at").alias("data_hour"), "station_id").agg(*aggs)


def site_weather_hourly(silver_weather: DataFrame, city_id: int = NETWORK_SITE) -> DataFrame:
    """One site's readings keyed by the UTC hour of the observation."""
    return silver_weather.where(F.col("city_id") == city_id).select(
        floor_hour("data_date").alias("data_hour"), *WEATHER_COLUMNS
    )


def station_weather_hourly(
    silver_status: DataFrame, silver_weather: DataFrame, city_id: int = NETWORK_SITE
) -> DataFrame:
    """The gold hourly table: station-hours left-joined to the site's weather of the same hour."""
    weather = broadcast_if_small(site_weather_hourly(silver_weather, city_id))
    return station_hourly(silver_status).join(weather, "data_hour", "left").select(
        "data_hour",
        "station_id",
        "avg_bikes_available",
        "avg_ebikes_available",
        "avg_docks_available",
        *FLAGS,
        *WEATHER_COLUMNS,
    )


def daily_station_summary(hourly: DataFrame) -> DataFrame:
    """Per UTC day and station: statistics of the hourly means (not of polls).

    ``was_raining`` is true when the day's largest hourly rain is above 0 and
    false otherwise, including when there was no weather at all.
    """
    return (
        hourly.groupBy(floor_day("data_hour").alias("data_date"), "station_id")
        .agg(
            F.avg("avg_bikes_available").alias("daily_avg_bikes_available"),
            F.min("avg_bikes_available").alias("daily_min_bikes_available"),
            F.max("avg_bikes_available").alias("daily_max_bikes_available"),
            F.avg("avg_ebikes_available").alias("daily_avg_ebikes_available"),
            F.avg("temperature").alias("daily_avg_temperature"),
            F.max("rain_1h").alias("daily_max_rain_1h"),
        )
        .withColumn("was_raining", F.coalesce(F.col("daily_max_rain_1h") > 0, F.lit(False)))
    )
