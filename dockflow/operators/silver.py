"""Bronze to silver: typed, flat rows with one row per input row.

Station polls keep the folder day as ``data_date`` and the station's own
report time as ``reported_at``; polls are never deduplicated. Weather readings
keep the observation time to the second as ``data_date``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.functions.casts import flag_to_boolean, round_to_long, text_to_long, zero_if_null
from dockflow.functions.clock import epoch_to_timestamp, folder_midnight
from dockflow.functions.nested import first_element_field

STATION_COUNTS = [
    ("docks_available", "num_docks_available"),
    ("docks_disabled", "num_docks_disabled"),
    ("bikes_available", "num_bikes_available"),
    ("bikes_disabled", "num_bikes_disabled"),
]
FLAGS = ["is_installed", "is_renting", "is_returning"]


def clean_station_status(polls: DataFrame) -> DataFrame:
    """Typed station polls.

    Counts are rounded half away from zero and cast to long; the two scooter
    counts default to 0; flags accept ``1``/``0`` and ``true``/``false``.
    """
    return polls.select(
        folder_midnight().alias("data_date"),
        *[text_to_long(c).alias(c) for c in ("year", "month", "day", "hour")],
        epoch_to_timestamp("last_reported").alias("reported_at"),
        F.col("station_id").cast("string").alias("station_id"),
        *[round_to_long(src).alias(dst) for dst, src in STATION_COUNTS],
        zero_if_null(round_to_long("num_scooters_available")).alias("scooters_available"),
        zero_if_null(round_to_long("num_scooters_unavailable")).alias("scooters_unavailable"),
        round_to_long("num_ebikes_available").alias("ebikes_available"),
        *[flag_to_boolean(c).alias(c) for c in FLAGS],
    )


def clean_weather(readings: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Flat weather rows: 26 columns, precipitation defaulted to 0.

    Columns named in ``keep`` (such as ``ingest_date``) are passed through after them.
    """
    main, wind, sysc = F.col("main"), F.col("wind"), F.col("sys")
    return readings.select(
        epoch_to_timestamp("dt").alias("data_date"),
        F.col("dt").cast("long").alias("dt"),
        *[text_to_long(c).alias(c) for c in ("year", "month", "day", "hour")],
        F.col("id").cast("long").alias("city_id"),
        F.col("name").cast("string").alias("city_name"),
        F.col("timezone").cast("long").alias("timezone"),
        F.col("visibility").cast("long").alias("visibility"),
        main.getField("temp").cast("double").alias("temperature"),
        main.getField("feels_like").cast("double").alias("feels_like_temperature"),
        main.getField("pressure").cast("long").alias("pressure"),
        main.getField("humidity").cast("long").alias("humidity_pct"),
        wind.getField("speed").cast("double").alias("wind_speed"),
        wind.getField("deg").cast("long").alias("wind_direction_deg"),
        wind.getField("gust").cast("double").alias("wind_gust"),
        F.col("clouds").getField("all").cast("long").alias("cloudiness_pct"),
        epoch_to_timestamp(sysc.getField("sunrise")).alias("sunrise_ts"),
        epoch_to_timestamp(sysc.getField("sunset")).alias("sunset_ts"),
        first_element_field("weather", "main").cast("string").alias("weather_main"),
        first_element_field("weather", "description").cast("string").alias("weather_description"),
        zero_if_null(F.col("rain").getField("1h").cast("double")).alias("rain_1h"),
        zero_if_null(F.col("rain").getField("3h").cast("double")).alias("rain_3h"),
        zero_if_null(F.col("snow").getField("1h").cast("double")).alias("snow_1h"),
        zero_if_null(F.col("snow").getField("3h").cast("double")).alias("snow_3h"),
        *keep,
    )
