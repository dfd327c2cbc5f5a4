"""Working folders live under the shared checkpoint folder; jobs pin the clock to UTC."""

from __future__ import annotations

from dockflow.session import shared_root, use_utc, work_dir


def test_work_dirs_are_unique_under_the_checkpoint_folder(spark):
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    root = shared_root(spark)
    assert configured and root == configured.rstrip("/")
    a, b = work_dir(spark, "silver"), work_dir(spark, "silver")
    assert a != b and a.startswith(f"{root}/dockflow/silver-") and b.startswith(f"{root}/dockflow/silver-")


def test_use_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    use_utc(spark)
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
