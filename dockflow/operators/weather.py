"""Weather analytics over loaded readings and the configured sites."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.functions.clock import HOUR, day_of, floor_hour, utc_epoch
from dockflow.operators.joins import broadcast_if_small


def hour_grid(spark: SparkSession, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Every UTC hour in ``[start, end)`` as ``data_hour``; its size is set by the parameters alone."""
    return spark.range(utc_epoch(start), utc_epoch(end), HOUR).select(F.timestamp_seconds("id").alias("data_hour"))


def weather_unknown_sites(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Readings whose site id is null or not a configured site, counted per id."""
    known = broadcast_if_small(sites.select(F.col("city_id").alias("id")).distinct())
    return (
        readings.join(known, "id", "left_anti")
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("dt").alias("n_distinct_dt"))
    )


def weather_missing_hours(
    spark: SparkSession, silver_weather: DataFrame, city_id: int, start: dt.datetime, end: dt.datetime
) -> DataFrame:
    """Hours of one site in ``[start, end)`` with no reading or more than one."""
    counts = (
        silver_weather.where((F.col("city_id") == city_id) & F.col("dt").isNotNull())
        .groupBy(floor_hour("data_date").alias("data_hour"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    grid = hour_grid(spark, start, end)
    return (
        grid.join(counts, "data_hour", "left")
        .select("data_hour", F.coalesce("n", F.lit(0)).cast("long").alias("n_readings"))
        .where(F.col("n_readings") != 1)
    )


def weather_daily_summary(silver_weather: DataFrame) -> DataFrame:
    """Per site and UTC observation day: distinct readings, temperature range and precipitation."""
    return (
        silver_weather.distinct()
        .where(F.col("dt").isNotNull() & F.col("city_id").isNotNull())
        .groupBy("city_id", day_of("data_date").alias("data_date"))
        .agg(
            F.count(F.lit(1)).alias("n_readings"),
            F.min("temperature").alias("min_temperature"),
            F.max("temperature").alias("max_temperature"),
            F.avg("temperature").alias("avg_temperature"),
            F.sum("rain_1h").alias("total_rain_1h"),
            F.sum("snow_1h").alias("total_snow_1h"),
            F.count_if(F.col("rain_1h") > 0).alias("n_rainy"),
        )
    )


def weather_reloads(readings: DataFrame) -> DataFrame:
    """Readings of one site and observation time loaded more than once, with their load days."""
    return (
        readings.where(F.col("id").isNotNull() & F.col("dt").isNotNull())
        .groupBy(F.col("id").alias("city_id"), "dt")
        .agg(
            F.count(F.lit(1)).alias("n_loads"),
            F.countDistinct("ingest_date").alias("n_load_days"),
            F.min("ingest_date").alias("first_ingest_date"),
            F.max("ingest_date").alias("last_ingest_date"),
        )
        .where(F.col("n_loads") > 1)
    )
