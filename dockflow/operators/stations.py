"""Station analytics over cleaned (silver) station polls.

All of these are grouped aggregations. Spark combines partial aggregates
before the shuffle, so a station that holds a large share of the polls
costs no more than any other in the shuffle. Exact distinct counts are done
in two grouping steps, and the approximate ones use mergeable sketches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.functions.clock import HOUR, day_of, floor_hour, hour_of_day
from dockflow.functions.nested import vehicle_type_counts, vehicle_type_ids

HOURLY_MEANS = ["avg_bikes_available", "avg_ebikes_available", "avg_docks_available"]


def _reported(silver: DataFrame) -> DataFrame:
    return silver.where(F.col("station_id").isNotNull() & F.col("reported_at").isNotNull())


def poll_hour() -> Column:
    """Start of the folder hour of a silver poll, as a UTC timestamp."""
    return F.timestamp_seconds(F.unix_seconds(F.col("data_date")) + F.col("hour") * HOUR)


def station_empty_full_polls(silver: DataFrame) -> DataFrame:
    """Per station and UTC report day: polls, polls with no bikes, polls with no free docks."""
    return _reported(silver).groupBy("station_id", day_of("reported_at").alias("data_date")).agg(
        F.count(F.lit(1)).alias("n_polls"),
        F.count_if(F.col("bikes_available") == 0).alias("n_empty"),
        F.count_if(F.col("docks_available") == 0).alias("n_full"),
    )


def station_hour_empty_full_share(silver: DataFrame) -> DataFrame:
    """Per station and UTC hour of day: the share of polls with no bikes and with no free docks.

    High shares mark where and when bikes or docks run out, the places a
    rebalancing crew is needed. Null counts are neither empty nor full.
    """
    return (
        _reported(silver)
        .groupBy("station_id", hour_of_day("reported_at").alias("hour_of_day"))
        .agg(
            F.count(F.lit(1)).alias("n_polls"),
            F.count_if(F.col("bikes_available") == 0).alias("n_empty"),
            F.count_if(F.col("docks_available") == 0).alias("n_full"),
        )
        .select(
            "station_id",
            "hour_of_day",
            "n_polls",
            (F.col("n_empty") / F.col("n_polls")).alias("empty_share"),
            (F.col("n_full") / F.col("n_polls")).alias("full_share"),
        )
    )


def station_reporting_lag(silver: DataFrame, stale_after_seconds: int = 3600) -> DataFrame:
    """Per station and folder day: how old reports were when polled, and how many were stale."""
    age = F.unix_seconds(poll_hour()) - F.unix_seconds("reported_at")
    return (
        _reported(silver)
        .select("station_id", day_of("data_date").alias("data_date"), age.alias("age"))
        .groupBy("station_id", "data_date")
        .agg(
            F.count(F.lit(1)).alias("n_polls"),
            F.count_if(F.col("age") > stale_after_seconds).alias("n_stale"),
            F.max("age").alias("max_age_seconds"),
            F.avg("age").alias("avg_age_seconds"),
        )
    )


def stale_stations(silver: DataFrame, max_age_hours: float = 24.0) -> DataFrame:
    """Stations whose latest report is older than ``max_age_hours`` before the end of the newest polled hour.

    Stations that never reported a time are listed with null times.
    """
    as_of = silver.select(F.max(poll_hour()) + F.expr("INTERVAL 1 HOUR")).scalar()
    latest = silver.where(F.col("station_id").isNotNull()).groupBy("station_id").agg(
        F.max("reported_at").alias("last_reported_at")
    )
    age = (F.unix_seconds(as_of) - F.unix_seconds("last_reported_at")) / 3600.0
    return (
        latest.withColumn("age_hours", age)
        .where(F.col("last_reported_at").isNull() | (F.col("age_hours") > max_age_hours))
        .select("station_id", "last_reported_at", "age_hours")
    )


def station_capacity_estimate(silver: DataFrame) -> DataFrame:
    """Dock capacity per station: the largest sum of bikes and docks, available and disabled."""
    parts = ["bikes_available", "bikes_disabled", "docks_available", "docks_disabled"]
    usable = silver.where(F.col("station_id").isNotNull())
    for c in parts:
        usable = usable.where(F.col(c).isNotNull())
    total = sum((F.col(c) for c in parts[1:]), F.col(parts[0]))
    per_total = usable.groupBy("station_id", total.alias("total")).agg(F.count(F.lit(1)).alias("n"))
    return per_total.groupBy("station_id").agg(
        F.max("total").alias("capacity"),
        F.sum("n").alias("n_polls"),
        F.max_by("n", "total").alias("n_at_capacity"),
    )


def station_day_completeness(silver: DataFrame) -> DataFrame:
    """Per station and UTC report day: hours with a report, polls, and distinct reports."""
    per_report = (
        _reported(silver)
        .groupBy("station_id", "reported_at")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_report.groupBy("station_id", day_of("reported_at").alias("data_date")).agg(
        F.size(F.collect_set(hour_of_day("reported_at"))).cast("long").alias("n_hours"),
        F.sum("n").alias("n_polls"),
        F.count(F.lit(1)).alias("n_reports"),
    )


def cross_day_reports(silver: DataFrame) -> DataFrame:
    """Per folder day: polls whose report day is missing, earlier or later than the folder day."""
    folder = day_of("data_date")
    report = day_of("reported_at")
    return silver.groupBy(folder.alias("data_date")).agg(
        F.count(F.lit(1)).alias("n_polls"),
        F.count_if(F.col("reported_at").isNull()).alias("n_no_report"),
        F.count_if(report < folder).alias("n_earlier_day"),
        F.count_if(report > folder).alias("n_later_day"),
    )


def station_id_variants(polls: DataFrame) -> DataFrame:
    """Station ids that differ only in letter case or surrounding white space."""
    normal = F.lower(F.regexp_replace("station_id", r"(?U)^\s+|\s+$", ""))
    per_id = polls.where(F.col("station_id").isNotNull()).groupBy("station_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_id.groupBy(normal.alias("normalized_id"))
        .agg(F.array_sort(F.collect_list("station_id")).alias("variants"), F.sum("n").alias("n_rows"))
        .where(F.size("variants") > 1)
    )


REPORT_COLUMNS = [
    "reported_at",
    "station_id",
    "docks_available",
    "docks_disabled",
    "bikes_available",
    "bikes_disabled",
    "scooters_available",
    "scooters_unavailable",
    "ebikes_available",
    "is_installed",
    "is_renting",
    "is_returning",
]


def station_reports_deduplicated(silver: DataFrame) -> DataFrame:
    """One row per distinct station report, with how many polls carried it and the first poll hour."""
    return silver.groupBy(*REPORT_COLUMNS).agg(
        F.count(F.lit(1)).alias("n_polls"), F.min(poll_hour()).alias("first_poll_hour")
    )


def approx_station_percentiles(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of bikes available per station, from a mergeable sketch."""
    q = F.percentile_approx("bikes_available", [0.5, 0.9], accuracy)
    return (
        silver.where(F.col("station_id").isNotNull() & F.col("bikes_available").isNotNull())
        .groupBy("station_id")
        .agg(F.count(F.lit(1)).alias("n_polls"), q.alias("q"))
        .select(
            "station_id",
            "n_polls",
            F.col("q")[0].cast("long").alias("p50_bikes"),
            F.col("q")[1].cast("long").alias("p90_bikes"),
        )
    )


def approx_distinct_stations_hourly(silver: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct reporting stations per UTC report hour, from an HLL sketch.

    Small sets are counted exactly by the sketch's list mode; larger ones stay
    within about 1% at ``lg_config_k=14``. Sketches merge, so hours can be
    rolled up to days without rescanning polls.
    """
    return (
        _reported(silver)
        .groupBy(floor_hour("reported_at").alias("data_hour"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("station_id", lg_config_k)).alias("approx_stations"))
    )


def hour_of_day_profile(hourly_means: DataFrame) -> DataFrame:
    """Per station and UTC hour of day: how many hours, and the mean, min and max of hourly mean bikes."""
    return (
        hourly_means.where(F.col("data_hour").isNotNull() & F.col("station_id").isNotNull())
        .groupBy("station_id", hour_of_day("data_hour").alias("hour_of_day"))
        .agg(
            F.count(F.lit(1)).alias("n_hours"),
            F.avg("avg_bikes_available").alias("mean_bikes"),
            F.min("avg_bikes_available").alias("min_bikes"),
            F.max("avg_bikes_available").alias("max_bikes"),
        )
    )


def system_hourly_totals(hourly_means: DataFrame) -> DataFrame:
    """Network totals per hour: stations reporting and sums of their hourly means."""
    return (
        hourly_means.where(F.col("data_hour").isNotNull() & F.col("station_id").isNotNull())
        .groupBy("data_hour")
        .agg(
            F.count(F.lit(1)).alias("n_stations"),
            F.sum("avg_bikes_available").alias("total_bikes"),
            F.sum("avg_ebikes_available").alias("total_ebikes"),
            F.sum("avg_docks_available").alias("total_docks"),
        )
    )


_POLL_KEYS = ["station_id", "last_reported", "year", "month", "day", "hour"]


def vehicle_type_arrays(polls: DataFrame) -> DataFrame:
    """Per poll: parallel arrays of vehicle type counts and ids, in list order."""
    return polls.select(
        *_POLL_KEYS,
        vehicle_type_counts().alias("vehicle_type_counts"),
        vehicle_type_ids().alias("vehicle_type_ids"),
    )


def vehicle_type_rows(polls: DataFrame) -> DataFrame:
    """One row per vehicle type per poll; polls with a null or empty list give none."""
    return polls.select(*_POLL_KEYS, F.explode("vehicle_types_available").alias("v")).select(
        *_POLL_KEYS,
        F.col("v").getField("vehicle_type_id").alias("vehicle_type_id"),
        F.col("v").getField("count").alias("count"),
    )
