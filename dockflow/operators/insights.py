"""Analytics over the gold hourly and daily tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rain_vs_dry_availability(hourly: DataFrame) -> DataFrame:
    """Per station: hours with a matched reading split into rainy (rain > 0) and dry (rain = 0)."""
    rainy = F.col("rain_1h") > 0
    dry = F.col("rain_1h") == 0
    return (
        hourly.where(F.col("station_id").isNotNull() & F.col("rain_1h").isNotNull())
        .groupBy("station_id")
        .agg(
            F.count_if(rainy).alias("n_rainy_hours"),
            F.count_if(dry).alias("n_dry_hours"),
            F.avg(F.when(rainy, F.col("avg_bikes_available"))).alias("avg_bikes_rainy"),
            F.avg(F.when(dry, F.col("avg_bikes_available"))).alias("avg_bikes_dry"),
        )
    )


def temperature_band_availability(hourly: DataFrame, width: float = 5.0) -> DataFrame:
    """Mean hourly bikes per temperature band ``[band_low, band_low + width)``."""
    band = (F.floor(F.col("temperature") / width) * width).cast("double")
    rows = hourly.where(F.col("temperature").isNotNull()).select(
        band.alias("band_low"), "station_id", "avg_bikes_available"
    )
    stations = (
        rows.where(F.col("station_id").isNotNull())
        .select("band_low", "station_id")
        .distinct()
        .groupBy("band_low")
        .agg(F.count(F.lit(1)).alias("n_stations"))
    )
    totals = rows.groupBy("band_low").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("avg_bikes_available").alias("avg_bikes")
    )
    return totals.join(stations, "band_low", "left").select(
        "band_low", "n_rows", F.coalesce("n_stations", F.lit(0)).alias("n_stations"), "avg_bikes"
    )


def weather_condition_availability(hourly: DataFrame) -> DataFrame:
    """Mean hourly bikes and e-bikes per primary condition; hours with no reading form the null group."""
    return hourly.groupBy("weather_main").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("avg_bikes_available").alias("avg_bikes"),
        F.avg("avg_ebikes_available").alias("avg_ebikes"),
    )


def top_stations_daily(daily: DataFrame, k: int = 10) -> DataFrame:
    """Per day, the ``k`` stations with the highest daily mean bikes (ties by station id)."""
    w = Window.partitionBy("data_date").orderBy(F.col("daily_avg_bikes_available").desc(), F.col("station_id").asc())
    return (
        daily.where(
            F.col("data_date").isNotNull()
            & F.col("station_id").isNotNull()
            & F.col("daily_avg_bikes_available").isNotNull()
        )
        .select("data_date", "station_id", "daily_avg_bikes_available", F.row_number().over(w).alias("rank"))
        .where(F.col("rank") <= k)
        .select("data_date", "rank", "station_id", "daily_avg_bikes_available")
    )


def availability_rollup(daily: DataFrame) -> DataFrame:
    """Daily summaries rolled up: per station-day, per day, and overall, told apart by ``level``."""
    gid = F.grouping_id("data_date", "station_id")
    return (
        daily.rollup("data_date", "station_id")
        .agg(
            gid.alias("gid"),
            F.count(F.lit(1)).alias("n_rows"),
            F.avg("daily_avg_bikes_available").alias("avg_bikes"),
            F.count_if(F.col("was_raining")).alias("rainy_rows"),
        )
        .select(
            F.when(F.col("gid") == 0, F.lit("station_day"))
            .when(F.col("gid") == 1, F.lit("day"))
            .otherwise(F.lit("all"))
            .alias("level"),
            "data_date",
            "station_id",
            "n_rows",
            "avg_bikes",
            "rainy_rows",
        )
    )


def bikes_temperature_slope(hourly: DataFrame) -> DataFrame:
    """Per station, the least-squares line of hourly mean bikes against temperature."""
    rows = hourly.where(
        F.col("station_id").isNotNull()
        & F.col("avg_bikes_available").isNotNull()
        & F.col("temperature").isNotNull()
    )
    stats = rows.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.covar_pop("temperature", "avg_bikes_available").alias("cov"),
        F.var_pop("temperature").alias("var"),
        F.avg("temperature").alias("mean_t"),
        F.avg("avg_bikes_available").alias("mean_b"),
    )
    slope = F.when(F.col("var") > 0, F.col("cov") / F.col("var"))
    return stats.select(
        "station_id",
        "n_rows",
        slope.alias("slope"),
        (F.col("mean_b") - slope * F.col("mean_t")).alias("intercept"),
    )


def weather_join_coverage(hourly: DataFrame) -> DataFrame:
    """Per UTC day: station-hours, how many found a weather reading, and how many rows an hour doubled.

    A matched row always has ``rain_1h`` (0 when dry); rows beyond the first
    for one (hour, station) come from an hour with several readings.
    """
    keyed = hourly.groupBy("data_hour", "station_id").agg(
        F.count(F.lit(1)).alias("n"), F.count("rain_1h").alias("matched")
    )
    return (
        keyed.groupBy(F.date_from_unix_date(F.floor(F.unix_seconds("data_hour") / 86400).cast("int")).alias("data_date"))
        .agg(
            F.count(F.lit(1)).alias("n_station_hours"),
            F.count_if(F.col("matched") > 0).alias("n_with_weather"),
            F.sum(F.col("n") - 1).alias("n_extra_rows"),
        )
        .select(
            "data_date",
            "n_station_hours",
            "n_with_weather",
            (F.col("n_station_hours") - F.col("n_with_weather")).alias("n_without_weather"),
            F.col("n_extra_rows").cast("long").alias("n_extra_rows"),
        )
    )
