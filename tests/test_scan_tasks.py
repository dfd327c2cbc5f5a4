"""Station polls are read in tasks of limited size, however much a session lets one task read."""

from __future__ import annotations

import os

import pytest

from dockflow import jobs
from dockflow.session import limit_scan_tasks, split_shuffles
from tests.rows import poll, polls_df

LIMIT = "spark.sql.files.maxPartitionBytes"
PARTS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
N_FILES = 40
REPORTED = 1772000000


@pytest.fixture()
def polls_dir(spark, scratch):
    """Polls in 40 files, of which Spark counts each as 4 MB at least; by default one task takes up to 128 MB."""
    rows = [poll("A", REPORTED + i, i, 0, 1) for i in range(N_FILES)]
    polls_df(spark, spark.sparkContext.parallelize(rows, N_FILES)).write.parquet(os.path.join(scratch, "station_polls.parquet"))
    before = spark.conf.get(LIMIT)
    spark.conf.set(LIMIT, "128m")
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    yield scratch
    spark.conf.set(LIMIT, before)
    spark.conf.unset("spark.sql.files.minPartitionNum")


def test_a_smaller_limit_of_the_session_stays(spark, polls_dir):
    limit_scan_tasks(spark)
    assert spark.conf.get(LIMIT) == str(32 * 1024 * 1024)
    spark.conf.set(LIMIT, "1m")
    limit_scan_tasks(spark)
    assert spark.conf.get(LIMIT) == "1m"


def test_the_silver_stream_sorts_few_files_per_task(spark, polls_dir):
    streamed = jobs.station_status_stream_silver(spark, polls_dir)
    assert streamed.count() == N_FILES
    assert len(streamed.inputFiles()) >= 5  # each task writes a file of its own


@pytest.mark.parametrize(
    "job, n_rows",
    [
        ("station_reports_deduplicated", N_FILES),
        ("station_day_completeness", 1),
        ("station_hourly_snapshots", 330),  # full hours from 2026-02-25 07:00 to 2026-03-11 00:00
    ],
)
def test_polls_are_grouped_from_few_files_per_task(spark, polls_dir, job, n_rows):
    context = spark.sparkContext
    context.setJobGroup(polls_dir, job)
    assert len(getattr(jobs, job)(spark, polls_dir).collect()) == n_rows
    context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [s for j in tracker.getJobIdsForGroup(polls_dir) for s in tracker.getJobInfo(j).stageIds]
    assert max(tracker.getStageInfo(s).numTasks for s in stages) >= 5


@pytest.fixture()
def unmerged_parts(spark):
    """Two parts a shuffle unless a job asks for more, and none of them merged for being small."""
    settings = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
    }
    before = {key: spark.conf.get(key) for key in settings}
    spark.conf.unset(PARTS)
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)
    spark.conf.unset(PARTS)


def test_reports_are_grouped_in_as_many_tasks_as_read_them(spark, polls_dir, unmerged_parts):
    context = spark.sparkContext
    context.setJobGroup(polls_dir, "shuffled")
    [row] = jobs.station_day_completeness(spark, polls_dir).collect()
    context.setLocalProperty("spark.jobGroup.id", None)
    assert (row.n_hours, row.n_polls, row.n_reports) == (1, N_FILES, N_FILES)
    tracker = context.statusTracker()
    stages = {s for j in tracker.getJobIdsForGroup(polls_dir) for s in tracker.getJobInfo(j).stageIds}
    tasks = [info.numTasks for info in map(tracker.getStageInfo, stages) if info and info.numCompletedTasks]
    assert len([n for n in tasks if n >= 5]) == 2  # one stage reads the polls, the next counts each report


def test_a_larger_number_of_parts_of_the_session_stays(spark, polls_dir, unmerged_parts):
    polls = spark.read.parquet(os.path.join(polls_dir, "station_polls.parquet"))
    spark.conf.set(PARTS, "500")
    split_shuffles(spark, polls)
    assert spark.conf.get(PARTS) == "500"
    spark.conf.set("spark.sql.shuffle.partitions", "600")
    split_shuffles(spark, polls)
    assert spark.conf.get(PARTS) == "600"


def test_snapshots_read_the_polls_once(spark, polls_dir):
    context = spark.sparkContext
    context.setJobGroup(polls_dir, "snapshots")
    assert len(jobs.station_hourly_snapshots(spark, polls_dir).collect()) == 330
    context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = {s for j in tracker.getJobIdsForGroup(polls_dir) for s in tracker.getJobInfo(j).stageIds}
    tasks = [info.numTasks for info in map(tracker.getStageInfo, stages) if info and info.numCompletedTasks]
    assert len([n for n in tasks if n >= 5]) == 1  # later stages have few rows and so one task
