"""Session settings and shared working folders.

Every job calls :func:`use_utc` first: hour and day buckets are UTC, and the
formatted folder names must not depend on the caller's zone. Working folders
for staged writes and stream checkpoints live under the folder the cluster
names in ``spark.checkpoint.dir``; only a local session without that setting
gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session clock to UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


#: Most bytes of files that one task reads when rows are stored as densely as station polls.
DENSE_SCAN_BYTES = 32 * 1024 * 1024


def limit_scan_tasks(spark: SparkSession, most: int = DENSE_SCAN_BYTES) -> None:
    """Let one task read at most ``most`` bytes of files; a session that asks for less keeps its own limit.

    Columns that repeat a lot take many times their stored size as rows, and a
    task's sorts and partial groups can hold all rows that it reads.
    """
    key = "spark.sql.files.maxPartitionBytes"
    now = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(spark.conf.get(key))
    if now > most:
        spark.conf.set(key, str(most))


def split_shuffles(spark: SparkSession, rows: DataFrame) -> None:
    """Split shuffles into at least as many parts as there are tasks that read ``rows``.

    Where most groups have a single row, the tasks after a shuffle hold as much
    as those before it, so their number has to grow with the input too. Adaptive
    execution merges parts that turn out small; a session that asks for more
    parts keeps its own number.
    """
    key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = max(usual, rows.rdd.getNumPartitions())
    if parts > int(spark.conf.get(key, None) or usual):
        spark.conf.set(key, str(parts))


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a local master with no setting, a new temporary folder is made and
    registered as the checkpoint folder. On a cluster the setting is required,
    since a machine-local folder is not visible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="dockflow-"))
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/dockflow/{name}-{uuid.uuid4().hex[:12]}"
