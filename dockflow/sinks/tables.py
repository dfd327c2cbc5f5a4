"""Parquet table writers.

Tables are plain partitioned Parquet folders. Day-partitioned tables carry a
derived ``part_day`` date column in their folder names, which readers drop.
Writes that replace part of a table use dynamic partition overwrite, so only
the partitions present in the written rows change and an empty write changes
nothing. Layout is balanced with the ``rebalance`` hint: adaptive execution
splits an oversized partition into several tasks and merges tiny ones, so a
hot day or hour never lands on a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

from dockflow.functions.clock import day_of
from dockflow.session import work_dir

PART_DAY = "part_day"


def with_part_day(df: DataFrame, ts_col: str | Column) -> DataFrame:
    """Add the UTC day of a timestamp as the ``part_day`` partition column."""
    return df.withColumn(PART_DAY, day_of(ts_col))


def _dynamic(writer):
    return writer.option("partitionOverwriteMode", "dynamic")


def write_day_clustered(
    df: DataFrame, path: str, ts_col: str, cluster_by: list[str], mode: str = "overwrite"
) -> None:
    """Partition by the UTC day of ``ts_col`` and sort rows by ``cluster_by`` within each file.

    Rows are balanced on the day: adaptive execution writes a normal day as
    one file and splits an oversized day over as many tasks as its size
    needs; each file is sorted by the clustering key, so Parquet min/max
    statistics skip files and row groups. ``mode="overwrite"`` replaces the whole table;
    ``mode="partitions"`` replaces only the days present in ``df``;
    ``mode="append"`` adds files.
    """
    out = (
        with_part_day(df, ts_col)
        .hint("rebalance", PART_DAY)
        .sortWithinPartitions(PART_DAY, *cluster_by)
    )
    writer = out.write.partitionBy(PART_DAY)
    if mode == "partitions":
        _dynamic(writer.mode("overwrite")).parquet(path)
    else:
        writer.mode(mode).parquet(path)


def write_hour_files(df: DataFrame, path: str, keys: list[str]) -> None:
    """One file per partition (normally one per feed-hour); rewriting an hour replaces only it."""
    out = df.hint("rebalance", *keys)
    _dynamic(out.write.mode("overwrite").partitionBy(*keys)).parquet(path)


def overwrite_partitions(df: DataFrame, path: str, keys: list[str]) -> None:
    """Replace exactly the partitions present in ``df``; keep all others."""
    _dynamic(df.hint("rebalance", *keys).write.mode("overwrite").partitionBy(*keys)).parquet(path)


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the whole table with ``df``."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append_partitioned(df: DataFrame, path: str, keys: list[str]) -> None:
    """Append new files; nothing already stored is touched or deduplicated."""
    df.hint("rebalance", *keys).write.mode("append").partitionBy(*keys).parquet(path)


def read_partitioned(
    spark: SparkSession, path: str, schema: T.StructType, drop: list[str] | None = None
) -> DataFrame:
    """Read a partitioned table with declared types, so ``month=02`` stays the text ``"02"``."""
    df = spark.read.schema(schema).parquet(path)
    return df.drop(*drop) if drop else df


def register_table(spark: SparkSession, name: str, path: str, schema: T.StructType) -> DataFrame:
    """Expose a partitioned folder as a queryable view with its declared schema."""
    df = read_partitioned(spark, path, schema)
    df.createOrReplaceTempView(name)
    return df


def ddl_type(data_type: T.DataType) -> str:
    """A type as DDL text, with every struct field name quoted (names such as ``1h`` need it)."""
    if isinstance(data_type, T.StructType):
        return "struct<" + ", ".join(f"`{f.name}`: {ddl_type(f.dataType)}" for f in data_type.fields) + ">"
    if isinstance(data_type, T.ArrayType):
        return f"array<{ddl_type(data_type.elementType)}>"
    if isinstance(data_type, T.MapType):
        return f"map<{ddl_type(data_type.keyType)}, {ddl_type(data_type.valueType)}>"
    return data_type.simpleString()


def register_external_table(
    spark: SparkSession, name: str, path: str, schema: T.StructType, partition_by: list[str]
) -> DataFrame:
    """Declare a catalog table over a partitioned Parquet folder and load its partitions.

    The columns and partition keys are declared, so folder values keep their
    declared types; partitions already on storage are registered, and queries
    on the partition keys prune folders.
    """
    columns = ", ".join(f"`{f.name}` {ddl_type(f.dataType)}" for f in schema.fields)
    keys = ", ".join(f"`{k}`" for k in partition_by)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet PARTITIONED BY ({keys}) LOCATION '{path}'")
    spark.catalog.recoverPartitions(name)
    return spark.table(name)


def stage(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    """Write ``df`` to a new folder in the shared work area and read it back.

    This cuts lineage, and lets a job overwrite a table it has just read.
    """
    path = work_dir(spark, f"stage-{name}")
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a working folder that the caller made in this run, on whatever storage it lies."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
