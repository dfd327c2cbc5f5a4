"""Per-station hourly availability maintained from the poll stream.

Reports can arrive any time after their hour, so no watermark can close an
hour, and a state store would have to keep every hour forever. Instead each
micro-batch is reduced to mergeable partial sums per (hour, station): poll
count, sums and counts of the three measures, and the any-true of the flags.
``foreachBatch`` merges them into a table partitioned by the UTC day of the
hour, rewriting only the days the batch touches.

Every row of a rewritten day records the checkpoint and the id of the batch
that rewrote it. A batch that is run again after a failure skips the days that
already carry both, so each batch is counted exactly once, even when an earlier
attempt had replaced only some of its days. A stream with a new checkpoint
starts its ids again, and its polls are counted as new ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dockflow.functions.clock import day_of, floor_hour
from dockflow.operators.silver import clean_station_status
from dockflow.plans.medallion import table_exists
from dockflow.session import work_dir
from dockflow.sinks.tables import PART_DAY, overwrite_partitions, remove_folder

MEASURES = {"bikes": "bikes_available", "ebikes": "ebikes_available", "docks": "docks_available"}
FLAGS = ["is_installed", "is_renting", "is_returning"]
KEYS = ["data_hour", "station_id"]


def partial_hourly(silver: DataFrame) -> DataFrame:
    """Mergeable partial sums per UTC report hour and station."""
    aggs = [F.count(F.lit(1)).alias("n_polls")]
    for short, col in MEASURES.items():
        aggs += [F.sum(col).alias(f"sum_{short}"), F.count(col).alias(f"n_{short}")]
    aggs += [F.bool_or(c).alias(c) for c in FLAGS]
    return silver.groupBy(floor_hour("reported_at").alias("data_hour"), "station_id").agg(*aggs)


def _merge_sums(partials: DataFrame) -> DataFrame:
    aggs = [F.sum("n_polls").alias("n_polls")]
    for short in MEASURES:
        aggs += [F.sum(f"sum_{short}").alias(f"sum_{short}"), F.sum(f"n_{short}").alias(f"n_{short}")]
    aggs += [F.bool_or(c).alias(c) for c in FLAGS]
    return partials.groupBy(*KEYS).agg(*aggs)


def combine_partials(partials: DataFrame) -> DataFrame:
    """Reduce partial sums to hourly means and flags."""
    merged = _merge_sums(partials)
    return merged.select(
        *KEYS,
        "n_polls",
        *[(F.col(f"sum_{short}") / F.col(f"n_{short}")).alias(f"avg_{col}") for short, col in MEASURES.items()],
        *FLAGS,
    )


def _of_days(stored: DataFrame, partial: DataFrame) -> DataFrame:
    """Stored rows of the days in ``partial``, reading only those days' folders."""
    days = [r[0] for r in partial.select(PART_DAY).distinct().collect()]
    known = F.col(PART_DAY).isin([d for d in days if d is not None])
    return stored.where(known | F.col(PART_DAY).isNull() if None in days else known)


def merge_batch(spark: SparkSession, batch: DataFrame, table: str, batch_id: int, run: str = "") -> None:
    """Merge one micro-batch of polls into the stored partial sums, idempotently.

    ``run`` names the stream's checkpoint. The batch's own sums are stored
    first, so its polls are read once; stored copies are removed at the end.
    """
    sums, merged_path = work_dir(spark, "hourly-batch"), work_dir(spark, "hourly-merge")
    partial_hourly(clean_station_status(batch)).withColumn(PART_DAY, day_of("data_hour")).write.parquet(sums)
    partial = spark.read.parquet(sums)
    if table_exists(spark, table):
        stored = _of_days(spark.read.parquet(table), partial)
        done = stored.where((F.col("run") == run) & (F.col("batch_id") >= batch_id)).select(PART_DAY).distinct()
        partial = partial.join(F.broadcast(done), partial[PART_DAY].eqNullSafe(done[PART_DAY]), "left_anti")
        partial = _of_days(stored, partial).drop("batch_id", "run").unionByName(partial)
    merged = _merge_sums(partial).withColumns(
        {PART_DAY: day_of("data_hour"), "batch_id": F.lit(batch_id).cast("long"), "run": F.lit(run)}
    )
    merged.write.parquet(merged_path)
    overwrite_partitions(spark.read.schema(merged.schema).parquet(merged_path), table, [PART_DAY])
    for made_here in (sums, merged_path):
        remove_folder(spark, made_here)


def start_hourly_stream(polls: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start merging each micro-batch of polls into the hourly partial-sum table."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch.sparkSession, batch, table, batch_id, run=checkpoint)

    writer = polls.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_hourly(spark: SparkSession, table: str) -> DataFrame:
    """The current hourly table: means and flags from the stored partial sums."""
    return combine_partials(spark.read.parquet(table).drop(PART_DAY, "batch_id", "run"))
