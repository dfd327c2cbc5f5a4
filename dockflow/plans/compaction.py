"""Hourly compaction of landed documents that parses every body once.

Parsing JSON bodies is the most expensive step of the bronze layer, and the
whole-hour rule needs to know about every document of an hour before any of
its records may be written. The documents are therefore parsed once into
their records plus one marker row per document and staged as Parquet in the
shared work area; the hour report and the failed hours are read off the small
marker rows, and the records are written from the staged rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.functions.clock import folder_day
from dockflow.functions.json import is_valid_json
from dockflow.operators.bronze import is_marker, parsed_with_markers
from dockflow.operators.joins import broadcast_if_small
from dockflow.schemas import FOLDER_COLUMNS, RECORD_SCHEMAS, WEATHER_DOCUMENT
from dockflow.session import work_dir
from dockflow.sinks.tables import append_partitioned, overwrite_partitions, replace_table, write_hour_files
from dockflow.sources.documents import documents_of_feed


def hour_report_from_markers(markers: DataFrame, feed: str) -> DataFrame:
    """Per folder hour: files, malformed files, records in valid files, and the outcome."""
    report = markers.groupBy(*FOLDER_COLUMNS).agg(
        F.count(F.lit(1)).alias("n_files"),
        F.count_if(~F.col("is_json")).alias("n_malformed"),
        F.coalesce(F.sum(F.when(F.col("is_json"), F.col("n_records"))), F.lit(0)).cast("long").alias("n_records"),
    )
    return report.select(
        F.lit(feed).alias("feed"),
        *FOLDER_COLUMNS,
        "n_files",
        "n_malformed",
        "n_records",
        F.when(F.col("n_malformed") > 0, F.lit("failed"))
        .when(F.col("n_records") == 0, F.lit("empty"))
        .otherwise(F.lit("ok"))
        .alias("status"),
    )


def compact_hours(spark: SparkSession, docs: DataFrame, feed: str, table: str, report_path: str) -> DataFrame:
    """Compact one dynamic feed's documents into hour files of ``table`` and write the hour report.

    Returns the report. Hours with a malformed document or without records
    write nothing, so their stored files (if any) stay as they were.
    """
    staged_path = work_dir(spark, f"parsed-{feed}")
    parsed_with_markers(docs, feed).write.mode("overwrite").parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    report = hour_report_from_markers(staged.where(is_marker()), feed)
    replace_table(report, report_path)
    report = spark.read.parquet(report_path)
    bad = broadcast_if_small(report.where(F.col("status") == "failed").select(*FOLDER_COLUMNS))
    fields = [f.name for f in RECORD_SCHEMAS[feed].fields]
    rows = (
        staged.where(F.col("pos").isNotNull())
        .select(*[F.col("r").getField(f).alias(f) for f in fields], *FOLDER_COLUMNS)
        .join(bad, FOLDER_COLUMNS, "left_anti")
        .withColumn("feed", F.lit(feed))
    )
    write_hour_files(rows, table, ["feed", *FOLDER_COLUMNS])
    return report


def load_weather_hours(spark: SparkSession, docs: DataFrame, table: str, replace_hours: bool = False) -> DataFrame:
    """Append weather documents to ``table`` by load day, parsing each body once.

    A folder hour holding a malformed document loads nothing; these hours are
    returned. The load day is the folder day. With ``replace_hours`` the table
    is also partitioned by hour, and hours loaded before are replaced, so that
    a rerun adds nothing twice.
    """
    staged_path = work_dir(spark, "parsed-weather")
    valid = is_valid_json("body")
    documents_of_feed(docs, "weather").select(
        *FOLDER_COLUMNS, valid.alias("is_json"), F.when(valid, F.from_json("body", WEATHER_DOCUMENT)).alias("w")
    ).write.mode("overwrite").parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    bad = broadcast_if_small(staged.where(~F.col("is_json")).select(*FOLDER_COLUMNS).distinct())
    fields = [f.name for f in WEATHER_DOCUMENT.fields]
    rows = (
        staged.where(F.col("is_json"))
        .join(bad, FOLDER_COLUMNS, "left_anti")
        .select(*[F.col("w").getField(f).alias(f) for f in fields], *FOLDER_COLUMNS)
        .withColumn("ingest_date", folder_day())
    )
    if replace_hours:
        overwrite_partitions(rows, table, ["ingest_date", "hour"])
    else:
        append_partitioned(rows, table, ["ingest_date"])
    return bad
