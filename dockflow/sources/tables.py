"""Named Parquet tables inside a data folder.

A data folder holds one ``<name>.parquet`` per table, for example
``feed_documents``, ``station_polls``, ``weather_readings``, ``weather_sites``
and ``feed_manifests``. Folder values (``year``, ``month``, ``day``, ``hour``)
are kept as the zero-padded text they carry in ``key=value`` folder names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one named table; Parquet gives column pruning and filter pushdown."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: T.StructType | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read one named table as a file stream.

    The stream watches the data folder and picks the table's files by name, so
    files added later under the same name pattern (``<name>.parquet`` or a
    folder of that name) are taken once each, tracked by the checkpoint.
    """
    path = table_path(data_dir, name)
    if schema is None:
        schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    remote = "://" in path and not path.startswith("file:")
    if remote or os.path.isdir(path):
        # A folder of files (local or on shared storage) is watched as it is.
        return reader.parquet(path)
    folder, file_name = os.path.split(path)
    return reader.option("pathGlobFilter", file_name).parquet(folder)
