"""Landed documents: one row per landed file.

Landed payloads are kept as rows ``(object_name, feed, poll_ts, body, year,
month, day, hour)``: the object name is the full landing path and the folder
values are zero-padded text. Folders of JSON files in the same layout can be
read into the same shape with :func:`read_json_documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockflow.schemas import FOLDER_COLUMNS

__all__ = [
    "documents_of_feed",
    "hour_filter",
    "list_folder_files",
    "partition_file_listing",
    "read_json_documents",
    "read_weather_hour",
    "stream_json_documents",
    "union_snapshots",
]


def documents_of_feed(docs: DataFrame, feed: str | list[str]) -> DataFrame:
    """Documents of one feed, or of several."""
    feeds = [feed] if isinstance(feed, str) else list(feed)
    return docs.where(F.col("feed").isin(feeds))


def hour_filter(year: str, month: str, day: str, hour: str | None = None):
    """Equality on the folder text of one hour (or one day when hour is None)."""
    cond = (F.col("year") == year) & (F.col("month") == month) & (F.col("day") == day)
    if hour is not None:
        cond = cond & (F.col("hour") == hour)
    return cond


def partition_file_listing(
    docs: DataFrame, feed: str, year: str, month: str, day: str, hour: str
) -> DataFrame:
    """Files landed for one feed and folder hour, with their UTF-8 byte length.

    Only the folder and name columns and the body length are read; the filter
    on the feed and folder text reaches the scan.
    """
    return (
        docs.where((F.col("feed") == feed) & hour_filter(year, month, day, hour))
        .select(F.col("object_name").alias("path"), F.octet_length("body").cast("long").alias("length"))
    )


def list_folder_files(
    spark: SparkSession, root: str, feed: str, year: str, month: str, day: str, hour: str | None = None
) -> DataFrame:
    """Files under one feed's folder hour (or day) of a landing folder, with their sizes.

    Only the one folder is listed and file contents are never read.
    """
    folder = f"{root.rstrip('/')}/{feed}/year={year}/month={month}/day={day}"
    if hour is not None:
        folder += f"/hour={hour}"
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return files.select("path", "length")


def read_json_documents(
    spark: SparkSession, root: str, feed: str | None = None, glob: str = "*.json"
) -> DataFrame:
    """Read a landing folder of JSON files into landed-document rows.

    Each file is read whole, so pretty-printed files parse and a truncated one
    is caught later by validation. The ``key=value`` folders become string
    columns; the poll time is parsed from the ``_YYYYMMDD_HHMMSS_`` part of
    the file name.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(root)
        .select("path", "content")
    )
    out = _rows_from_paths(files, F.col("path"), F.col("content").cast("string"), feed)
    return out.withColumn(
        "feed", F.when(F.col("object_name").contains("weather-data/"), F.lit("weather")).otherwise(F.col("feed"))
    )


def _rows_from_paths(df: DataFrame, path_col: F.Column, body_col: F.Column, feed: str | None) -> DataFrame:
    rel = F.regexp_extract(path_col, r"((raw-data|processed-data)/.*)$", 1)
    return df.select(
        F.when(rel != "", rel).otherwise(path_col).alias("object_name"),
        (F.lit(feed) if feed else F.regexp_extract(path_col, r"/([^/=]+)/year=", 1)).alias("feed"),
        F.to_timestamp(F.regexp_extract(path_col, r"_(\d{8}_\d{6})_[^/]*$", 1), "yyyyMMdd_HHmmss").alias("poll_ts"),
        body_col.alias("body"),
        *[F.nullif(F.regexp_extract(path_col, rf"/{k}=([^/]+)/", 1), F.lit("")).alias(k) for k in FOLDER_COLUMNS],
    )


def stream_json_documents(
    spark: SparkSession, root: str, feed: str, glob: str = "*.json", max_files_per_trigger: int | None = None
) -> DataFrame:
    """A file stream of one feed's landing folder as landed-document rows.

    Each new file is read whole (pretty-printed documents parse, a truncated
    one is caught by validation downstream) and taken exactly once, tracked by
    the checkpoint of the query that consumes the stream.
    """
    reader = (
        spark.readStream.format("text")
        .option("wholetext", "true")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.load(root)
    return _rows_from_paths(files, F.col("_metadata.file_path"), F.col("value"), feed)


def read_weather_hour(
    spark: SparkSession, root: str, schema: T.StructType, prefix: str, year: str, month: str, day: str, hour: str
) -> DataFrame:
    """Newline-delimited weather documents of one folder hour against a fixed schema.

    The hour is picked by its folder and by the ``<prefix>_YYYYMMDD_HH*`` file
    pattern; a malformed line fails the read.
    """
    folder = f"{root.rstrip('/')}/year={year}/month={month}/day={day}/hour={hour}"
    return (
        spark.read.schema(schema)
        .option("mode", "FAILFAST")
        .option("pathGlobFilter", f"{prefix}_{year}{month}{day}_{hour}*.json")
        .json(folder)
        .withColumns({"year": F.lit(year), "month": F.lit(month), "day": F.lit(day), "hour": F.lit(hour)})
    )


def union_snapshots(*frames: DataFrame) -> DataFrame:
    """Stack snapshots by column name: duplicates stay, absent columns become null, numbers widen."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
