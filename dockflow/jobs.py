"""Runnable jobs: each takes a session and a data folder and returns its result.

A data folder holds the landed tables as ``<name>.parquet``: ``feed_manifests``,
``feed_documents``, ``station_polls``, ``weather_readings`` and
``weather_sites``. Jobs that store tables write them under a new folder of
the shared work area (``spark.checkpoint.dir``) and return what they stored,
read back. Every job pins the session clock to UTC first, so buckets,
formatted folder names and returned times do not depend on the caller's zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockflow.functions.json import is_valid_json
from dockflow.functions.paths import WEATHER_ROOT, object_prefix, weather_request_path
from dockflow.operators import (
    alerts,
    bronze,
    directory,
    drift,
    feeds,
    gold,
    history,
    insights,
    landing,
    merge,
    models,
    neighbours,
    quality,
    rebalancing,
    recovery,
    sequences,
    silver,
    stations,
    weather,
)
from dockflow.plans import compaction, incremental, medallion
from dockflow.schemas import BRONZE_STATION_STATUS, BRONZE_SYSTEM_ALERTS, BRONZE_WEATHER, FEED_DOCUMENTS
from dockflow.session import limit_scan_tasks, split_shuffles, use_utc, work_dir
from dockflow.sinks.tables import append_partitioned, read_partitioned, register_table, replace_table, stage, write_hour_files
from dockflow.sources.documents import partition_file_listing as _listing
from dockflow.sources.manifests import feed_manifest_scan as _manifest_scan
from dockflow.sources.manifests import manifest_problems
from dockflow.sources.tables import read_table, stream_table
from dockflow.streaming import hourly as hourly_stream
from dockflow.streaming import ingest
from dockflow.streaming import silver as silver_stream


def _polls(spark: SparkSession, data_dir: str) -> DataFrame:
    limit_scan_tasks(spark)
    polls = read_table(spark, data_dir, "station_polls")
    split_shuffles(spark, polls)
    return polls


def _poll_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    limit_scan_tasks(spark)
    return stream_table(spark, data_dir, "station_polls")


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_readings")


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_documents")


def _silver_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.clean_station_status(_polls(spark, data_dir))


def _silver_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.clean_weather(_readings(spark, data_dir))


def _hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.station_weather_hourly(_silver_status(spark, data_dir), _silver_weather(spark, data_dir))


# ---- silver and gold ---------------------------------------------------------------------


def silver_station_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all station polls into the day-partitioned silver table and return it."""
    use_utc(spark)
    path = work_dir(spark, medallion.SILVER_STATUS)
    medallion.refresh_silver_station_status(spark, _polls(spark, data_dir), path)
    return medallion.read_day_table(spark, path)


def silver_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all weather readings into the day-partitioned silver table and return it."""
    use_utc(spark)
    path = work_dir(spark, medallion.SILVER_WEATHER)
    medallion.refresh_silver_weather(spark, _readings(spark, data_dir), path)
    return medallion.read_day_table(spark, path)


def gold_station_weather_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the hourly station-weather table from the cleaned polls and readings."""
    use_utc(spark)
    path = work_dir(spark, medallion.GOLD_HOURLY)
    medallion.build_gold_hourly(_silver_status(spark, data_dir), _silver_weather(spark, data_dir), path)
    return medallion.read_day_table(spark, path)


def gold_daily_station_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the hourly table, then build the daily summary from it, read back."""
    use_utc(spark)
    hourly_path = work_dir(spark, medallion.GOLD_HOURLY)
    daily_path = work_dir(spark, medallion.GOLD_DAILY)
    medallion.build_gold_hourly(_silver_status(spark, data_dir), _silver_weather(spark, data_dir), hourly_path)
    medallion.build_gold_daily(spark, hourly_path, daily_path)
    return medallion.read_day_table(spark, daily_path)


def daily_station_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily summary computed in one plan, without storing the hourly table."""
    use_utc(spark)
    return gold.daily_station_summary(_hourly(spark, data_dir))


def refresh_and_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver, gold hourly and gold daily, run all checks; return each table's row count."""
    use_utc(spark)
    root = work_dir(spark, "refresh")
    return medallion.refresh_and_test(spark, _polls(spark, data_dir), _readings(spark, data_dir), root)


# ---- quality -----------------------------------------------------------------------------


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All declared checks over bronze, silver and gold; the report is stored and returned."""
    use_utc(spark)
    root = work_dir(spark, "quality")
    status, weather = _silver_status(spark, data_dir), _silver_weather(spark, data_dir)
    hourly_path, daily_path = f"{root}/{medallion.GOLD_HOURLY}", f"{root}/{medallion.GOLD_DAILY}"
    medallion.build_gold_hourly(status, weather, hourly_path)
    medallion.build_gold_daily(spark, hourly_path, daily_path)
    tables = {
        "bronze_weather": _readings(spark, data_dir),
        "bronze_station_status": _polls(spark, data_dir),
        "silver_weather": weather,
        "silver_station_status": status,
        "gold_station_weather_hourly": medallion.read_day_table(spark, hourly_path),
        "gold_daily_station_summary": medallion.read_day_table(spark, daily_path),
    }
    report_path = f"{root}/{medallion.QUALITY}"
    replace_table(quality.quality_report(tables).coalesce(1), report_path)
    return spark.read.parquet(report_path)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze station rows with a null station_id."""
    use_utc(spark)
    return quality.check_not_null(_polls(spark, data_dir), "station_id")


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observation times seen more than once in silver weather."""
    use_utc(spark)
    return quality.check_unique(_silver_weather(spark, data_dir), "dt")


def check_accepted_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver weather rows with a temperature outside -50..60 degrees."""
    use_utc(spark)
    rows = quality.check_accepted_range(_silver_weather(spark, data_dir), "temperature", -50, 60)
    return rows.select("dt", "city_id", "temperature")


def check_unique_combination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated (data_hour, station_id) keys of the hourly station-weather table."""
    use_utc(spark)
    return quality.check_unique_combination(_hourly(spark, data_dir), ["data_hour", "station_id"])


# ---- bronze ------------------------------------------------------------------------------

_DYNAMIC_KEYS = ["feed", "year", "month", "day", "hour"]


def _compact(spark: SparkSession, data_dir: str, feed: str, schema) -> DataFrame:
    use_utc(spark)
    root = work_dir(spark, f"bronze_{feed}")
    compaction.compact_hours(spark, _documents(spark, data_dir), feed, f"{root}/table", f"{root}/hour_report")
    table = register_table(spark, f"bronze_{feed}", f"{root}/table", _with_feed(schema))
    return table.where(table.feed == feed).drop("feed")


def _with_feed(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField("feed", T.StringType())] + schema.fields)


def bronze_station_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact landed station_status documents into hour files; return the stored rows."""
    use_utc(spark)
    return _compact(spark, data_dir, "station_status", BRONZE_STATION_STATUS)


def bronze_system_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact landed system_alerts documents into hour files; return the stored rows."""
    use_utc(spark)
    return _compact(spark, data_dir, "system_alerts", BRONZE_SYSTEM_ALERTS)


def bronze_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load landed weather documents and append them by load day; return the stored rows."""
    use_utc(spark)
    path = work_dir(spark, "bronze_weather")
    compaction.load_weather_hours(spark, _documents(spark, data_dir), path)
    return read_partitioned(spark, path, BRONZE_WEATHER)


def failed_hour_recovery(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Recover station records of hours that a malformed document blocked, and add them to the bronze table once."""
    use_utc(spark)
    root = root or work_dir(spark, "recovered")
    found = stage(recovery.recover_failed_hours(_documents(spark, data_dir)), spark, "recovered-records")
    rows = found.drop("object_name", "was_cut").withColumn("feed", F.lit("station_status"))
    write_hour_files(rows, f"{root}/table", _DYNAMIC_KEYS)
    return found


# ---- landed documents -------------------------------------------------------------------

LANDING_WINDOW = (dt.datetime(2026, 3, 11), dt.datetime(2026, 3, 13))
LISTED_HOUR = dt.datetime(2026, 3, 11, 8)


def partition_file_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files landed for station_status in the folder hour 2026-03-11 08, with byte lengths."""
    use_utc(spark)
    year, month, day, hour = landing.hour_of(LISTED_HOUR)
    return _listing(_documents(spark, data_dir), "station_status", year, month, day, hour)


def landed_document_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every landed document; malformed ones are copied to a quarantine folder."""
    use_utc(spark)
    docs = _documents(spark, data_dir)
    landing.malformed_documents(docs).write.mode("overwrite").parquet(work_dir(spark, "quarantine"))
    return landing.landed_document_triage(docs)


def batch_audit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files, malformed files and records per dynamic feed and folder hour."""
    use_utc(spark)
    return landing.batch_audit_counts(_documents(spark, data_dir))


def landing_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files and distinct poll minutes per dynamic feed and hour of 2026-03-11..13."""
    use_utc(spark)
    return landing.landing_completeness(spark, _documents(spark, data_dir), *LANDING_WINDOW)


def static_feed_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest parseable landed document of each static feed."""
    use_utc(spark)
    return landing.static_feed_latest(_documents(spark, data_dir))


def feed_hour_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dynamic feed and folder hour: files, malformed files, records and the outcome."""
    use_utc(spark)
    return bronze.hour_report(_documents(spark, data_dir), ["station_status", "system_alerts"])


def duplicate_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payloads landed more than once under different names, per feed."""
    use_utc(spark)
    return landing.duplicate_landings(_documents(spark, data_dir))


def alerts_by_station_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the landed alerts, then count distinct alerts naming each station per folder day."""
    use_utc(spark)
    return landing.alerts_by_station_day(_compact(spark, data_dir, "system_alerts", BRONZE_SYSTEM_ALERTS))


def station_alert_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the landed alerts, then merge them into the periods during which each station was affected."""
    use_utc(spark)
    return alerts.station_alert_periods(_compact(spark, data_dir, "system_alerts", BRONZE_SYSTEM_ALERTS))


def alert_availability_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bikes at each alert's station while it lasted, against what is usual there at those hours."""
    use_utc(spark)
    periods = stage(station_alert_periods(spark, data_dir), spark, "alert-periods")
    polls = _polls(spark, data_dir).unionByName(_compact(spark, data_dir, "station_status", BRONZE_STATION_STATUS))
    return alerts.alert_availability_effect(periods, silver.clean_station_status(polls))


def feed_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field of the landed feeds with its value types and when each was seen."""
    use_utc(spark)
    return drift.feed_field_drift(_documents(spark, data_dir))


# ---- station directory -------------------------------------------------------------------


def station_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name, position, capacity and region of every station that the static feeds ever listed."""
    use_utc(spark)
    return directory.station_directory(_documents(spark, data_dir))


def _station_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.station_hourly(_silver_status(spark, data_dir))


def static_record_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions of every station, region, vehicle type and price plan, with what changed when."""
    use_utc(spark)
    return history.static_record_history(_documents(spark, data_dir))


def region_hourly_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bikes against capacity per region and hour; polled stations that the directory lacks are stored apart."""
    use_utc(spark)
    hourly = stage(_station_hours(spark, data_dir), spark, "station-hours")
    listed = stage(station_directory(spark, data_dir), spark, "station-directory")
    directory.unlisted_stations(hourly, listed).write.parquet(work_dir(spark, "unlisted-stations"))
    return directory.region_hourly_occupancy(hourly, listed)


def empty_station_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every hour in which a station had no bikes, the nearest other station that had some."""
    use_utc(spark)
    return neighbours.empty_station_alternatives(spark, _station_hours(spark, data_dir), station_directory(spark, data_dir))


def rebalancing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which bikes to move between which stations so that all are filled alike."""
    use_utc(spark)
    return rebalancing.rebalancing_plan(spark, station_latest_status(spark, data_dir), station_directory(spark, data_dir))


# ---- manifests and requests -------------------------------------------------------------


def _manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_manifests")


def feed_manifest_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per advertised English feed; unreadable manifests are reported to a side folder."""
    use_utc(spark)
    manifests = _manifests(spark, data_dir)
    manifest_problems(manifests).write.mode("overwrite").parquet(work_dir(spark, "manifest_problems"))
    return _manifest_scan(manifests)


def feed_endpoint_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grain, request path and landing prefix of every advertised feed."""
    use_utc(spark)
    return feeds.feed_endpoint_plan(_manifest_scan(_manifests(spark, data_dir)))


def manifest_feed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feeds added or removed between consecutive readable manifest fetches."""
    use_utc(spark)
    return feeds.manifest_feed_changes(_manifests(spark, data_dir))


def weather_request_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The metric weather request path of every configured site."""
    use_utc(spark)
    return feeds.weather_request_build(read_table(spark, data_dir, "weather_sites"))


# ---- station analytics ------------------------------------------------------------------


def station_empty_full_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polls per station and report day with no bikes or no free docks."""
    use_utc(spark)
    return stations.station_empty_full_polls(_silver_status(spark, data_dir))


def station_hour_empty_full_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of polls with no bikes or no free docks per station and hour of day."""
    use_utc(spark)
    return stations.station_hour_empty_full_share(_silver_status(spark, data_dir))


def station_reporting_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How old station reports were when polled, per station and folder day."""
    use_utc(spark)
    return stations.station_reporting_lag(_silver_status(spark, data_dir))


def stale_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations whose latest report is more than a day before the end of the newest polled hour."""
    use_utc(spark)
    return stations.stale_stations(_silver_status(spark, data_dir))


def station_capacity_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's dock capacity: the largest sum of bikes and docks, available and disabled."""
    use_utc(spark)
    return stations.station_capacity_estimate(_silver_status(spark, data_dir))


def station_day_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours with a report, polls and distinct reports per station and report day."""
    use_utc(spark)
    return stations.station_day_completeness(_silver_status(spark, data_dir))


def cross_day_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per folder day, polls whose report falls on another day or has no time."""
    use_utc(spark)
    return stations.cross_day_reports(_silver_status(spark, data_dir))


def station_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station ids that differ only in case or surrounding white space."""
    use_utc(spark)
    return stations.station_id_variants(_polls(spark, data_dir))


def station_reports_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated polls of one station report collapsed, with their count and first poll hour."""
    use_utc(spark)
    return stations.station_reports_deduplicated(_silver_status(spark, data_dir))


def station_status_changes_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, only the reports whose availability or flags changed."""
    use_utc(spark)
    return sequences.station_status_changes_only(_silver_status(spark, data_dir))


def station_outage_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, periods with renting off, from the first such report to the next renting one."""
    use_utc(spark)
    return sequences.station_outage_sessions(_silver_status(spark, data_dir))


def station_hourly_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bikes taken from and returned to each station per hour, from the changes between its reports."""
    use_utc(spark)
    return sequences.station_hourly_flow(_silver_status(spark, data_dir))


SNAPSHOT_HOURS = (dt.datetime(2026, 2, 20, 1), dt.datetime(2026, 3, 11))


def station_hourly_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's latest report at every full hour from 2026-02-20 01:00 to 2026-03-11 00:00."""
    use_utc(spark)
    return sequences.station_hourly_snapshots(_silver_status(spark, data_dir), *SNAPSHOT_HOURS)


def approx_station_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of bikes available per station."""
    use_utc(spark)
    return stations.approx_station_percentiles(_silver_status(spark, data_dir))


def approx_distinct_stations_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct reporting stations per report hour."""
    use_utc(spark)
    return stations.approx_distinct_stations_hourly(_silver_status(spark, data_dir))


def hour_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and UTC hour of day, statistics of hourly mean bikes."""
    use_utc(spark)
    return stations.hour_of_day_profile(gold.station_hourly(_silver_status(spark, data_dir)))


def system_hourly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Network-wide stations reporting and summed hourly means, per hour."""
    use_utc(spark)
    return stations.system_hourly_totals(gold.station_hourly(_silver_status(spark, data_dir)))


def vehicle_type_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per poll, parallel arrays of per-type vehicle counts and ids."""
    use_utc(spark)
    return stations.vehicle_type_arrays(_polls(spark, data_dir))


def vehicle_type_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per vehicle type per poll."""
    use_utc(spark)
    return stations.vehicle_type_rows(_polls(spark, data_dir))


# ---- weather and gold analytics ---------------------------------------------------------

MISSING_HOURS_SPAN = (dt.datetime(2026, 2, 20), dt.datetime(2026, 3, 11))


def weather_unknown_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per site id that is missing or not configured."""
    use_utc(spark)
    return weather.weather_unknown_sites(_readings(spark, data_dir), read_table(spark, data_dir, "weather_sites"))


def weather_reloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings of one site and time loaded more than once."""
    use_utc(spark)
    return weather.weather_reloads(_readings(spark, data_dir))


def weather_missing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours of the network site from 2026-02-20 to 2026-03-11 with no reading or several."""
    use_utc(spark)
    return weather.weather_missing_hours(
        spark, _silver_weather(spark, data_dir), gold.NETWORK_SITE, *MISSING_HOURS_SPAN
    )


def weather_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and observation day, distinct readings summarised."""
    use_utc(spark)
    return weather.weather_daily_summary(_silver_weather(spark, data_dir))


def rain_vs_dry_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, mean hourly bikes in rainy versus dry hours."""
    use_utc(spark)
    return insights.rain_vs_dry_availability(_hourly(spark, data_dir))


def temperature_band_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean hourly bikes per five-degree temperature band."""
    use_utc(spark)
    return insights.temperature_band_availability(_hourly(spark, data_dir))


def weather_condition_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean hourly bikes and e-bikes per primary weather condition."""
    use_utc(spark)
    return insights.weather_condition_availability(_hourly(spark, data_dir))


def bikes_temperature_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, the least-squares line of hourly mean bikes against temperature."""
    use_utc(spark)
    return insights.bikes_temperature_slope(_hourly(spark, data_dir))


def weather_join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, station-hours with and without a weather reading, and rows doubled by repeated readings."""
    use_utc(spark)
    return insights.weather_join_coverage(_hourly(spark, data_dir))


def top_stations_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten stations with the highest daily mean bikes, per day."""
    use_utc(spark)
    return insights.top_stations_daily(gold.daily_station_summary(_hourly(spark, data_dir)))


def availability_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily summaries rolled up to days and a grand total."""
    use_utc(spark)
    return insights.availability_rollup(gold.daily_station_summary(_hourly(spark, data_dir)))


# ---- incremental tables ------------------------------------------------------------------

FIRST_INCREMENTAL_DAY = dt.date(2026, 3, 1)
BACKFILL_RANGE = (dt.datetime(2026, 3, 11), dt.datetime(2026, 3, 12))


def silver_station_status_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver station status up to 2026-03-01, then refresh it one folder day at a time."""
    use_utc(spark)
    path = work_dir(spark, "silver_station_status_incremental")
    incremental.replay_silver_station_status(spark, _polls(spark, data_dir), path, FIRST_INCREMENTAL_DAY)
    return medallion.read_day_table(spark, path)


def silver_weather_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load day, rebuild the observation days it touches from every reading loaded so far."""
    use_utc(spark)
    path = work_dir(spark, "silver_weather_incremental")
    incremental.replay_silver_weather(spark, _readings(spark, data_dir), path)
    return medallion.read_day_table(spark, path)


def silver_weather_ingest_day_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load day, replace the observation days it touches with that day's loads only."""
    use_utc(spark)
    path = work_dir(spark, "silver_weather_literal")
    incremental.replay_silver_weather_literal(spark, _readings(spark, data_dir), path)
    return medallion.read_day_table(spark, path)


def silver_weather_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all readings into a weather table keyed by (city_id, dt)."""
    use_utc(spark)
    root = work_dir(spark, "silver_weather_merge")
    incremental.upsert_weather(spark, _readings(spark, data_dir), f"{root}/table", f"{root}/rejected")
    return medallion.read_day_table(spark, f"{root}/table").select(*merge.WEATHER_MERGE_COLUMNS)


def station_latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all polls into the per-station current-state table."""
    use_utc(spark)
    path = work_dir(spark, "station_latest_status")
    incremental.upsert_station_latest(spark, _polls(spark, data_dir), path)
    return spark.read.parquet(path).select(*merge.LATEST_COLUMNS)


def backfill_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact every landed station_status hour of 2026-03-11 in one job."""
    use_utc(spark)
    root = work_dir(spark, "backfill")
    incremental.backfill_station_status(
        spark, _documents(spark, data_dir), *BACKFILL_RANGE, f"{root}/table", f"{root}/skipped_hours"
    )
    return incremental.read_bronze_station_status(spark, f"{root}/table")


def late_data_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the hourly station-weather table with late landed polls in their own event hours."""
    use_utc(spark)
    path = work_dir(spark, "restated_hourly")
    landed = _compact(spark, data_dir, "station_status", BRONZE_STATION_STATUS)
    incremental.restate_hourly(spark, _polls(spark, data_dir), landed, _readings(spark, data_dir), path)
    return medallion.read_day_table(spark, path)


def landed_to_daily_summary(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Carry everything received so far, landed documents included, through all layers to the daily summary."""
    use_utc(spark)
    root = root or work_dir(spark, "landed-to-daily")
    return incremental.carry_landed_to_daily(spark, _polls(spark, data_dir), _readings(spark, data_dir), _documents(spark, data_dir), root)


# ---- streams -----------------------------------------------------------------------------


def _document_stream_job(spark: SparkSession, data_dir: str, feed: str, schema: T.StructType) -> DataFrame:
    use_utc(spark)
    root = work_dir(spark, f"{feed}_stream")
    stream = stream_table(spark, data_dir, "feed_documents", FEED_DOCUMENTS)
    queries = ingest.start_document_ingest(stream, feed, f"{root}/table", f"{root}/quarantine", f"{root}/checkpoint")
    ingest.await_all(queries)
    return read_partitioned(spark, f"{root}/table", schema)


def incremental_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream landed station_status documents into bronze, each once; malformed ones are quarantined."""
    use_utc(spark)
    return _document_stream_job(spark, data_dir, "station_status", BRONZE_STATION_STATUS)


def incremental_weather_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream landed weather documents into bronze weather, each once."""
    use_utc(spark)
    return _document_stream_job(spark, data_dir, "weather", BRONZE_WEATHER)


def alert_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream landed alert documents into bronze alerts, each once."""
    use_utc(spark)
    return _document_stream_job(spark, data_dir, "system_alerts", BRONZE_SYSTEM_ALERTS)


def station_status_stream_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream station polls into the silver station table."""
    use_utc(spark)
    root = work_dir(spark, "silver_stream")
    polls = _poll_stream(spark, data_dir)
    silver_stream.start_silver_stream(polls, f"{root}/table", f"{root}/checkpoint").awaitTermination()
    return medallion.read_day_table(spark, f"{root}/table")


def hourly_availability_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly station availability from the poll stream."""
    use_utc(spark)
    root = work_dir(spark, "hourly_stream")
    polls = _poll_stream(spark, data_dir)
    hourly_stream.start_hourly_stream(polls, f"{root}/partials", f"{root}/checkpoint").awaitTermination()
    return hourly_stream.read_hourly(spark, f"{root}/partials")


# ---- learned summaries -------------------------------------------------------------------


def station_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations by the shape of their 24-hour availability profile."""
    use_utc(spark)
    return models.station_profile_clusters(gold.station_hourly(_silver_status(spark, data_dir)))


def next_hour_availability_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each station's mean bikes for the hour after its latest report hour."""
    use_utc(spark)
    features = models.forecast_features(
        gold.station_hourly(_silver_status(spark, data_dir)), gold.site_weather_hourly(_silver_weather(spark, data_dir))
    )
    return models.next_hour_forecast(features)


#: The bike system whose payloads are in ``feed_documents``.
NETWORK = "harbor_cycle"


def _land_recorded_feeds(spark: SparkSession, data_dir: str, dynamic: bool) -> DataFrame:
    use_utc(spark)
    docs = _documents(spark, data_dir).where(F.col("feed") != "weather")
    scanned = _manifest_scan(read_table(spark, data_dir, "feed_manifests"))
    chosen = feeds.dynamic_feeds(scanned) if dynamic else feeds.static_feeds(scanned)
    keys = ["system_id", "feed", "poll_ts"]
    recorded = feeds.first_recordings(docs.withColumn("system_id", F.lit(NETWORK)), keys)
    root, unanswered = work_dir(spark, "landed"), work_dir(spark, "unanswered")
    return feeds.land_recorded(feeds.feed_requests(chosen, docs), recorded, keys, root, unanswered, "hour" if dynamic else "day")


def land_dynamic_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land each minute's recorded payload of the minute feeds that manifests advertise; return the stored table."""
    return _land_recorded_feeds(spark, data_dir, dynamic=True)


def land_static_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land each day's recorded payload of every other advertised feed; return the stored table."""
    return _land_recorded_feeds(spark, data_dir, dynamic=False)


def land_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the recorded weather of every configured site and polled minute; return the stored table.

    Malformed payloads are landed like others. Those of no configured site, and
    repeated ones, are stored apart with the reason.
    """
    use_utc(spark)
    docs = _documents(spark, data_dir).where(F.col("feed") == "weather")
    position = feeds.weather_position("body")
    path = F.when(position["lat"].isNotNull() & position["lon"].isNotNull(), weather_request_path(position["lat"], position["lon"]))
    asked = docs.withColumn("endpoint", path)
    sites = read_table(spark, data_dir, "weather_sites")
    polls = asked.select("endpoint", "poll_ts").distinct()
    prefix = object_prefix(F.lit(WEATHER_ROOT), F.lit("weather"), F.col("poll_ts"), True, name_folder=False)
    requests = (
        sites.select("city_id", weather_request_path("lat", "lon").alias("endpoint"), F.lit("weather").alias("feed"))
        .join(polls, "endpoint")
        .withColumn("object_prefix", prefix)
    )
    keys = ["endpoint", "poll_ts"]
    feeds.unlanded_recordings(asked, requests, keys).write.parquet(work_dir(spark, "unlanded-weather"))
    root, unanswered = work_dir(spark, "landed-weather"), work_dir(spark, "unanswered")
    return feeds.land_recorded(requests, feeds.first_recordings(asked, keys), keys, root, unanswered, "hour")


def weather_hour_load(spark: SparkSession, data_dir: str, run_at: dt.datetime = dt.datetime(2026, 3, 12, 0, 4)) -> DataFrame:
    """Load the weather documents of the hour that a run refers to: its UTC time less five minutes.

    Only that hour's documents are read. If one of them isn't valid JSON,
    nothing loads. A row with the hour's outcome is stored beside the table.
    """
    use_utc(spark)
    hour = run_at - dt.timedelta(minutes=5)
    folders = {"year": f"{hour:%Y}", "month": f"{hour:%m}", "day": f"{hour:%d}", "hour": f"{hour:%H}"}
    docs = _documents(spark, data_dir).where(F.col("feed") == "weather")
    for column, value in folders.items():
        docs = docs.where(F.col(column) == value)
    name = F.substring_index("object_name", "/", -1)
    docs = docs.where(name.startswith(f"weather_{hour:%Y%m%d_%H}") & name.endswith(".json"))
    failed = not docs.where(~is_valid_json("body")).isEmpty()
    rows = bronze.weather_rows(docs.limit(0) if failed else docs).withColumn("ingest_date", F.lit(run_at.date()))
    table, report = work_dir(spark, "weather-hour"), work_dir(spark, "weather-hour-report")
    append_partitioned(rows, table, ["ingest_date"])
    spark.createDataFrame([(*folders.values(), "failed" if failed else "loaded")], "year string, month string, day string, hour string, status string").write.parquet(report)
    return read_partitioned(spark, table, BRONZE_WEATHER)
