"""Keyed upserts into current-state tables.

Plain Parquet has no in-place update, so a merge is a grouped aggregation over
the stored rows and the new batch, in two steps. The first takes the newest
time of each key, on numbers alone, without a sort. Only the rows of that time
are then compared by the rest of the table's ordering, packed into one struct
and taken with ``min``. The winner depends only on the rows, not on batch
order, so merging in any batches gives the same table and merging a batch
twice changes nothing. Both steps combine partially before their shuffle, so a
hot key costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.operators.stations import poll_hour
from dockflow.sinks.tables import stage

LATEST_COLUMNS = [
    "station_id",
    "reported_at",
    "bikes_available",
    "ebikes_available",
    "docks_available",
    "is_installed",
    "is_renting",
    "is_returning",
]

WEATHER_MERGE_COLUMNS = [
    "city_id",
    "dt",
    "data_date",
    "city_name",
    "temperature",
    "feels_like_temperature",
    "humidity_pct",
    "wind_speed",
    "weather_main",
    "weather_description",
    "rain_1h",
    "rain_3h",
    "snow_1h",
    "snow_3h",
]


def _smallest_first(c: str, zero) -> list[Column]:
    """Ordering fields that put the smallest value first and nulls last."""
    return [F.col(c).isNull(), F.coalesce(F.col(c), F.lit(zero))]


def _winner(rows: DataFrame, keys: list[str], time: Column, order: list[Column], payload: list[str]) -> DataFrame:
    """Per key (null-free), the row with the greatest ``time``, a number; ties go by ``order``.

    The newest times are stored, so the join knows their size: few keys are
    broadcast, and the rows then stay where they are.
    """
    timed = rows.withColumn("time", time)
    newest = timed.groupBy(*keys).agg(F.max("time").alias("newest"))
    newest = stage(newest, rows.sparkSession, "newest-times")
    packed = F.struct(*[o.alias(f"o{i}") for i, o in enumerate(order)], *[F.col(c) for c in payload])
    best = timed.join(newest, keys).where(F.col("time").eqNullSafe(F.col("newest"))).groupBy(*keys).agg(F.min(packed).alias("best"))
    return best.select(*keys, *[F.col("best").getField(c).alias(c) for c in payload if c not in keys])


def station_state_rows(silver: DataFrame) -> DataFrame:
    """Silver polls shaped as current-state rows, with the folder hour kept for tie-breaking."""
    return silver.where(F.col("station_id").isNotNull() & F.col("reported_at").isNotNull()).select(
        *LATEST_COLUMNS, poll_hour().alias("poll_hour")
    )


def merge_station_latest(state: DataFrame | None, batch_silver: DataFrame) -> DataFrame:
    """Upsert polls into the per-station current state.

    The newest report wins; ties go to the latest folder hour, then the
    smallest bikes, docks and e-bikes in turn, nulls last. An older report
    never replaces a newer one.
    """
    rows = station_state_rows(batch_silver)
    if state is not None:
        rows = state.select(*LATEST_COLUMNS, "poll_hour").unionByName(rows)
    order = [
        -F.unix_seconds("poll_hour"),
        *_smallest_first("bikes_available", 0),
        *_smallest_first("docks_available", 0),
        *_smallest_first("ebikes_available", 0),
    ]
    payload = LATEST_COLUMNS + ["poll_hour"]
    return _winner(rows, ["station_id"], F.unix_micros("reported_at"), order, payload).select(*LATEST_COLUMNS, "poll_hour")


def weather_merge_rows(silver_weather_with_load: DataFrame) -> DataFrame:
    return silver_weather_with_load.select(
        *WEATHER_MERGE_COLUMNS, "ingest_date", "year", "month", "day", "hour"
    )


def merge_weather(state: DataFrame | None, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Upsert silver readings (with ``ingest_date``) keyed by (city_id, dt).

    The latest load wins, then the latest folder hour, then the smallest
    temperature and then the smallest description, nulls last. Rows with a
    null key are returned separately as rejected rows.
    """
    rows = weather_merge_rows(batch)
    keyed = F.col("city_id").isNotNull() & F.col("dt").isNotNull()
    rejected = rows.where(~keyed)
    rows = rows.where(keyed)
    if state is not None:
        rows = state.select(*rows.columns).unionByName(rows)
    folder = F.col("year") * 1000000 + F.col("month") * 10000 + F.col("day") * 100 + F.col("hour")
    order = [
        F.col("year").isNull() | F.col("month").isNull() | F.col("day").isNull() | F.col("hour").isNull(),
        -F.coalesce(folder, F.lit(0)),
        *_smallest_first("temperature", 0.0),
        *_smallest_first("weather_description", ""),
    ]
    payload = rows.columns
    merged = _winner(rows, ["city_id", "dt"], F.unix_date("ingest_date"), order, payload).select(*rows.columns)
    return merged, rejected
