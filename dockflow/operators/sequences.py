"""Ordered per-station histories: change records and outage sessions.

A station's history is split into UTC-day segments. Ordered windows run
inside a (station, day) segment, so no task ever holds more than one
station-day however busy the station is. The one value that crosses a
segment boundary (the previous segment's last row, or the next segment's
first renting report) comes from a small per-segment summary with one row per
station-day, windowed per station and joined back on the segment key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockflow.functions.clock import HOUR, day_of, floor_hour, utc_literal
from dockflow.operators.stations import poll_hour

CHANGE_VALUES = ["bikes_available", "ebikes_available", "docks_available", "is_installed", "is_renting", "is_returning"]


def station_status_changes_only(silver: DataFrame) -> DataFrame:
    """Per station, the reports whose availability or flags differ from the previous report.

    Reports are made distinct, then ordered by report time, then bikes, docks
    and e-bikes ascending with nulls first. The first report of a station is
    always kept; nulls compare equal to nulls.
    """
    rows = (
        silver.where(F.col("station_id").isNotNull() & F.col("reported_at").isNotNull())
        .select("station_id", "reported_at", *CHANGE_VALUES)
        .distinct()
        .withColumn("seg", day_of("reported_at"))
    )
    order = [
        F.col("reported_at").asc(),
        F.col("bikes_available").asc_nulls_first(),
        F.col("docks_available").asc_nulls_first(),
        F.col("ebikes_available").asc_nulls_first(),
        *[F.col(c).asc_nulls_first() for c in ("is_installed", "is_renting", "is_returning")],
    ]
    state = F.struct("reported_at", *CHANGE_VALUES)
    w = Window.partitionBy("station_id", "seg").orderBy(*order)
    marked = rows.select("*", F.lag(state).over(w).alias("prev_in_seg"))
    # The last row of each segment in the same order: struct comparison is
    # field by field with nulls first, matching the window order above.
    ordered_state = F.struct(
        "reported_at", "bikes_available", "docks_available", "ebikes_available",
        "is_installed", "is_renting", "is_returning",
    )
    tails = marked.groupBy("station_id", "seg").agg(F.max(ordered_state).alias("t")).select(
        "station_id", "seg", F.struct(*[F.col("t").getField(c).alias(c) for c in ["reported_at", *CHANGE_VALUES]]).alias("tail")
    )
    prev_tail = tails.select(
        "station_id", "seg", F.lag("tail").over(Window.partitionBy("station_id").orderBy("seg")).alias("prev_tail")
    )
    joined = marked.join(prev_tail, ["station_id", "seg"], "left").withColumn(
        "prev", F.coalesce("prev_in_seg", "prev_tail")
    )
    changed = F.col("prev").isNull()
    for c in CHANGE_VALUES:
        changed = changed | ~F.col(c).eqNullSafe(F.col("prev").getField(c))
    return joined.where(changed).select(
        "station_id",
        "reported_at",
        "bikes_available",
        "ebikes_available",
        "docks_available",
        "is_installed",
        "is_renting",
        "is_returning",
        F.col("prev").getField("reported_at").alias("prev_reported_at"),
    )


def station_outage_sessions(silver: DataFrame) -> DataFrame:
    """Per station, maximal runs of reports with renting off.

    Reports are made distinct on (station, time, renting) and ordered by time,
    not renting before renting at equal times. A run starts at its first
    report and ends at the next renting report, or stays open (null end) when
    none follows. Every report of one run has the same next renting report,
    so runs are found by grouping on it.
    """
    rows = (
        silver.where(
            F.col("station_id").isNotNull() & F.col("reported_at").isNotNull() & F.col("is_renting").isNotNull()
        )
        .select("station_id", "reported_at", "is_renting")
        .distinct()
        .withColumn("seg", day_of("reported_at"))
    )
    renting_at = F.when(F.col("is_renting"), F.col("reported_at"))
    in_seg = Window.partitionBy("station_id", "seg").orderBy("reported_at", "is_renting")
    # Latest first, so the rows that follow are a growing frame and cost one step each.
    latest_first = Window.partitionBy("station_id", "seg").orderBy(F.desc("reported_at"), F.desc("is_renting"))
    following = latest_first.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole_seg = in_seg.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    windowed = rows.select(
        "*",
        F.min(renting_at).over(following).alias("next_in_seg"),
        F.min(renting_at).over(whole_seg).alias("first_renting"),
    )
    # Both branches start from the same windowed rows, so the shuffle that
    # feeds the window is computed once and reused.
    marked = windowed.where(~F.col("is_renting"))
    segs = windowed.groupBy("station_id", "seg").agg(F.min("first_renting").alias("first_renting"))
    later = Window.partitionBy("station_id").orderBy(F.desc("seg")).rowsBetween(Window.unboundedPreceding, -1)
    next_after = segs.select("station_id", "seg", F.min("first_renting").over(later).alias("next_after"))
    ended = marked.join(next_after, ["station_id", "seg"], "left").withColumn(
        "ended_at", F.coalesce("next_in_seg", "next_after")
    )
    return (
        ended.groupBy("station_id", "ended_at")
        .agg(F.min("reported_at").alias("started_at"), F.count(F.lit(1)).alias("n_reports"))
        .select(
            "station_id",
            "started_at",
            "ended_at",
            "n_reports",
            (F.unix_seconds("ended_at") - F.unix_seconds("started_at")).alias("duration_seconds"),
        )
    )


def station_hourly_flow(silver: DataFrame) -> DataFrame:
    """Bikes taken from and returned to each station per hour, from the changes between successive reports.

    Reports are made distinct on (station, time, bikes) and ordered by time,
    then bikes. A change counts in the hour of the later report, however old
    the earlier one is. Reports without a time (or with epoch 0) or without a
    count of bikes are left out.
    """
    known = "station_id IS NOT NULL AND unix_seconds(reported_at) <> 0 AND bikes_available >= 0"
    rows = silver.where(known).select("station_id", "reported_at", "bikes_available").distinct()
    rows = rows.withColumn("seg", day_of("reported_at"))
    in_seg = Window.partitionBy("station_id", "seg").orderBy("reported_at", "bikes_available")
    last = F.max(F.struct("reported_at", "bikes_available"))["bikes_available"]
    segs = rows.groupBy("station_id", "seg").agg(last.alias("last_bikes"))
    before = segs.select("station_id", "seg", F.lag("last_bikes").over(Window.partitionBy("station_id").orderBy("seg")).alias("carried"))
    previous = rows.withColumn("previous", F.lag("bikes_available").over(in_seg)).join(before, ["station_id", "seg"])
    change = F.col("bikes_available") - F.coalesce("previous", "carried")
    return (
        previous.select("station_id", floor_hour("reported_at").alias("data_hour"), change.alias("change"))
        .where("change IS NOT NULL")
        .groupBy("station_id", "data_hour")
        .agg(
            F.count("*").alias("n_changes"),
            F.sum(F.greatest(-F.col("change"), F.lit(0))).alias("bikes_taken"),
            F.sum(F.greatest("change", F.lit(0))).alias("bikes_returned"),
        )
    )


def station_hourly_snapshots(silver: DataFrame, first: dt.datetime, last: dt.datetime) -> DataFrame:
    """Each station's latest report at every full hour from ``first`` to ``last``, however old it is.

    Reports are first reduced to the one that counts for the next full hour, as
    in the current-state table: the newest, ties to the latest folder hour, then
    the fewest bikes, docks and e-bikes, nulls last. Each of these is
    repeated until the hour before the next one, so the ordered step holds at
    most one row per station and hour, and none for the gaps.
    """
    counts = ["bikes_available", "docks_available", "ebikes_available"]
    ranked = [F.struct(F.col(c).isNull(), F.col(c)) for c in counts]
    order = F.struct(-F.unix_seconds("reported_at"), -F.unix_seconds(poll_hour()), *ranked)
    next_hour = F.timestamp_seconds(F.ceil(F.unix_seconds("reported_at") / HOUR) * HOUR)
    latest = (
        silver.where("station_id IS NOT NULL AND unix_seconds(reported_at) <> 0")
        .withColumn("snapshot_at", F.greatest(next_hour, utc_literal(first)))
        .where(F.col("snapshot_at") <= utc_literal(last))
        .groupBy("station_id", "snapshot_at")
        .agg(F.min_by(F.struct("reported_at", *counts), order).alias("latest"))
    )
    following = F.lead("snapshot_at").over(Window.partitionBy("station_id").orderBy("snapshot_at"))
    until = F.coalesce(following - F.expr("INTERVAL 1 HOUR"), utc_literal(last))
    series = latest.withColumn("until", until).select(
        "station_id", "latest", F.explode(F.sequence("snapshot_at", "until", F.expr("INTERVAL 1 HOUR"))).alias("snapshot_at")
    )
    return series.select(
        "station_id",
        "snapshot_at",
        "latest.reported_at",
        (F.unix_seconds("snapshot_at") - F.unix_seconds("latest.reported_at")).alias("age_seconds"),
        "latest.bikes_available",
        "latest.ebikes_available",
        "latest.docks_available",
    )
