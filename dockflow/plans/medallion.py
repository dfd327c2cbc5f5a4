"""Stored silver and gold tables, and the refresh run that builds and tests them.

Silver tables are partitioned by the UTC day of ``data_date`` and can be
refreshed a day at a time. Gold tables are rebuilt whole from all of silver,
so a late or stale report always lands in its own event hour. The daily table
is computed from the stored hourly table, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.functions.clock import DAY, day_of, epoch_to_timestamp
from dockflow.operators.gold import NETWORK_SITE, daily_station_summary, station_weather_hourly
from dockflow.operators.quality import DECLARED_RULES, quality_report
from dockflow.operators.silver import clean_station_status, clean_weather
from dockflow.sinks.tables import PART_DAY, replace_table, write_day_clustered
from dockflow.sources.documents import hour_filter

SILVER_STATUS = "silver_station_status"
SILVER_WEATHER = "silver_weather"
GOLD_HOURLY = "gold_station_weather_hourly"
GOLD_DAILY = "gold_daily_station_summary"
QUALITY = "quality_report"
BUILT_TABLES = [SILVER_STATUS, SILVER_WEATHER, GOLD_HOURLY, GOLD_DAILY]

# Physical clustering key of each stored table within its day partitions.
CLUSTER_BY = {
    SILVER_STATUS: ["station_id"],
    SILVER_WEATHER: ["weather_main"],
    GOLD_HOURLY: ["station_id"],
    GOLD_DAILY: ["station_id"],
}
DAY_COLUMN = {SILVER_STATUS: "data_date", SILVER_WEATHER: "data_date", GOLD_HOURLY: "data_hour", GOLD_DAILY: "data_date"}


def read_day_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a day-partitioned table, hiding its partition column."""
    return spark.read.parquet(path).drop(PART_DAY)


def table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def write_table(df: DataFrame, path: str, name: str, mode: str = "overwrite") -> None:
    write_day_clustered(df, path, DAY_COLUMN[name], CLUSTER_BY[name], mode=mode)


# ---- silver station status ------------------------------------------------------------


def refresh_silver_station_status(
    spark: SparkSession, polls: DataFrame, path: str, target_day: dt.date | None = None
) -> None:
    """Build or refresh the silver station table from bronze polls.

    Without a target day, or when the table does not exist yet, the table is
    rebuilt from all given polls. With a target day only the polls of that
    folder day are cleaned and only the days present in them are replaced; an
    empty batch changes nothing.
    """
    if target_day is None or not table_exists(spark, path):
        write_table(clean_station_status(polls), path, SILVER_STATUS)
        return
    batch = polls.where(
        hour_filter(f"{target_day.year:04d}", f"{target_day.month:02d}", f"{target_day.day:02d}")
    )
    write_table(clean_station_status(batch), path, SILVER_STATUS, mode="partitions")


# ---- silver weather --------------------------------------------------------------------


def touched_days(readings: DataFrame) -> list[int | None]:
    """The UTC observation days of the readings, as days since 1970; ``None`` stands for readings without a time."""
    day = F.unix_date(day_of(epoch_to_timestamp("dt")))
    return [r[0] for r in readings.select(day).distinct().collect()]


def observed_on(days: list[int | None]) -> F.Column:
    """Whether ``dt`` falls on one of the days, as ranges by which a scan skips row groups."""
    chosen = F.col("dt").isNull() if None in days else F.lit(False)
    known = sorted(d for d in days if d is not None)
    starts = [d for d in known if d - 1 not in days]
    ends = [d for d in known if d + 1 not in days]
    for first, last in zip(starts, ends):
        chosen = chosen | F.col("dt").between(first * DAY, (last + 1) * DAY - 1)
    return chosen


def refresh_silver_weather(
    spark: SparkSession, readings: DataFrame, path: str, load_day: dt.date | None = None
) -> None:
    """Build or refresh the silver weather table.

    Without a load day the table is rebuilt from all readings. With a load day
    the observation days touched by that day's loads are rebuilt from every
    reading loaded up to and including it, so a reading loaded after midnight
    never removes the earlier readings of its day. Other days stay.
    """
    if load_day is None or not table_exists(spark, path):
        visible = readings if load_day is None else readings.where(F.col("ingest_date") <= F.lit(load_day))
        write_table(clean_weather(visible), path, SILVER_WEATHER)
        return
    day = F.lit(load_day)
    touched = touched_days(readings.where(F.col("ingest_date") == day))
    rebuilt = readings.where((F.col("ingest_date") <= day) & observed_on(touched))
    write_table(clean_weather(rebuilt), path, SILVER_WEATHER, mode="partitions")


def overwrite_silver_weather_literal(readings: DataFrame, path: str, load_day: dt.date) -> None:
    """The literal load-day increment.

    Readings loaded on the load day replace the observation days they fall in,
    and earlier-loaded readings of those days are lost.
    """
    batch = readings.where(F.col("ingest_date") == F.lit(load_day))
    write_table(clean_weather(batch), path, SILVER_WEATHER, mode="partitions")


# ---- gold ---------------------------------------------------------------------------------


def build_gold_hourly(
    silver_status: DataFrame, silver_weather: DataFrame, path: str, city_id: int = NETWORK_SITE
) -> None:
    """Replace the hourly station-weather table from all of silver."""
    write_table(station_weather_hourly(silver_status, silver_weather, city_id), path, GOLD_HOURLY)


def build_gold_daily(spark: SparkSession, hourly_path: str, path: str) -> None:
    """Replace the daily summary from the stored hourly table."""
    write_table(daily_station_summary(read_day_table(spark, hourly_path)), path, GOLD_DAILY)


# ---- the refresh run ------------------------------------------------------------------


def refresh_and_test(
    spark: SparkSession,
    polls: DataFrame,
    readings: DataFrame,
    root: str,
    city_id: int = NETWORK_SITE,
) -> DataFrame:
    """Build silver, gold hourly and gold daily under ``root``, then run every declared check.

    The quality report is stored at ``<root>/quality_report``; failed checks
    are reported and do not stop the run. Returns ``(table_name, n_rows)`` of
    the four built tables as stored after the run.
    """
    paths = {name: f"{root.rstrip('/')}/{name}" for name in BUILT_TABLES + [QUALITY]}
    refresh_silver_station_status(spark, polls, paths[SILVER_STATUS])
    refresh_silver_weather(spark, readings, paths[SILVER_WEATHER])
    build_gold_hourly(
        read_day_table(spark, paths[SILVER_STATUS]),
        read_day_table(spark, paths[SILVER_WEATHER]),
        paths[GOLD_HOURLY],
        city_id,
    )
    build_gold_daily(spark, paths[GOLD_HOURLY], paths[GOLD_DAILY])
    tables = {name: read_day_table(spark, paths[name]) for name in BUILT_TABLES}
    tables["bronze_station_status"] = polls
    tables["bronze_weather"] = readings
    replace_table(quality_report(tables, DECLARED_RULES).coalesce(1), paths[QUALITY])
    counts = [
        read_day_table(spark, paths[name]).agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows"
        )
        for name in BUILT_TABLES
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
