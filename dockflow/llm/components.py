"""Connected components of a large graph by alternating star operations.

Each round hangs every node's larger neighbours on its smallest one, then its
smaller neighbours too. The links end as stars around the smallest node of
each component, after a number of rounds that grows with the logarithm of the
graph's size. Links and components stay in tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.sinks.tables import stage


def _hang(links: DataFrame) -> DataFrame:
    """For each ``a``, its ``b`` with the smallest node among ``a`` and all its ``b``."""
    least = links.groupBy("a").agg(F.min("b").alias("least")).select(F.col("a").alias("centre"), F.least("a", "least").alias("least"))
    return links.join(least, F.col("a") == F.col("centre")).select("a", "b", "least")


def _round(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    large = _hang(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    hung = _hang(large)
    small = hung.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(hung.select("a", F.col("least").alias("b")))
    return small.where("a != b").distinct()


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node that isn't its own root.

    ``links`` has node columns ``a`` and ``b`` in any order; repeats and links
    of a node with itself change nothing; no links give no rows.
    """
    sign = F.struct(F.count(F.lit(1)), F.coalesce(F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")), F.lit(0))).alias("sign")
    ordered = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    current, before = stage(ordered, spark, "links"), None
    while (now := current.select(sign).first()["sign"]) != before and now[0]:
        before, current = now, stage(_round(current), spark, "links")
    return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
