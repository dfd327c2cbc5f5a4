"""Periods during which alerts affected stations, merged from the alerts of successive polls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockflow.functions.clock import DAY, hour_of_day

OPEN_END = 2**62


def _so_far(rows: DataFrame, value: Column, name: str, last: int) -> DataFrame:
    """Add the greatest ``value`` of a series up to ``last`` rows from each row (0 the row itself, -1 the one before).

    Windows run inside one day of a series; what earlier days add comes from
    one row for each of them, so a busy series is no single task's work.
    """
    order = Window.partitionBy("station_id", "kind", "day").orderBy("start", "end", "alert_id")
    days = rows.groupBy("station_id", "kind", "day").agg(F.max(value).alias("of_day"))
    earlier = Window.partitionBy("station_id", "kind").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("station_id", "kind", "day", F.max("of_day").over(earlier).alias("of_earlier"))
    inside = F.max(value).over(order.rowsBetween(Window.unboundedPreceding, last))
    found = rows.withColumn("inside", inside).join(days, ["station_id", "kind", "day"])
    return found.withColumn(name, F.greatest("inside", "of_earlier")).drop("inside", "of_earlier")


def station_alert_periods(alert_rows: DataFrame) -> DataFrame:
    """Per station and alert type, the unbroken periods that its alerts cover.

    An alert covers every station it names for each of its times; a null end
    leaves the period open. Periods that overlap or touch are one. Times
    without a start or that end before it are ignored. Alerts repeated in later
    polls or landed twice change nothing.
    """
    times = alert_rows.select("alert_id", "type", F.explode(F.array_distinct("station_ids")).alias("station_id"), "times")
    spans = (
        times.where("station_id IS NOT NULL")
        .select("station_id", "type", "alert_id", F.inline("times"))
        .where("start IS NOT NULL AND (end IS NULL OR end >= start)")
        .distinct()
        .withColumns(
            {
                "end": F.coalesce("end", F.lit(OPEN_END)),
                "day": F.floor(F.col("start") / DAY),
                # Null is a type of its own, which joins by equality need as a value.
                "kind": F.coalesce(F.concat(F.lit("="), "type"), F.lit("")),
            }
        )
    )
    reached = _so_far(spans, F.col("end"), "reached", last=-1)
    begins = F.when(F.col("reached").isNull() | (F.col("start") > F.col("reached")), F.col("start"))
    periods = _so_far(reached.withColumn("begins", begins), F.col("begins"), "period", last=0)
    merged = periods.groupBy("station_id", "type", F.col("period").alias("started")).agg(
        F.max("end").alias("ended"), F.countDistinct("alert_id").alias("n_alerts")
    )
    return merged.select(
        "station_id",
        "type",
        F.timestamp_seconds("started").alias("started_at"),
        F.timestamp_seconds(F.when(F.col("ended") < OPEN_END, F.col("ended"))).alias("ended_at"),
        "n_alerts",
    )


def alert_availability_effect(periods: DataFrame, silver: DataFrame) -> DataFrame:
    """Per alert period, the bikes at its station while it lasted, and what is usual there at those hours.

    ``periods`` are those of :func:`station_alert_periods`. A poll belongs to
    every period of its station that holds its report time, ends included. What
    is usual is the station's mean at the same hour of day over the polls
    outside all of its periods; hours without such polls are skipped. Polls and
    periods meet by station and day, and polls are summed per period and hour
    of day before anything else is joined.
    """
    known = "station_id IS NOT NULL AND bikes_available IS NOT NULL AND unix_seconds(reported_at) <> 0"
    polls = silver.where(known).select(
        "station_id",
        F.unix_seconds("reported_at").alias("at"),
        F.floor(F.unix_seconds("reported_at") / DAY).alias("day"),
        hour_of_day("reported_at").alias("hour_of_day"),
        "bikes_available",
        "is_renting",
    )
    bounds = polls.agg(F.min("day"), F.max("day")).first()
    first, last = (F.lit(b or 0).cast("long") for b in bounds)
    begins, ends = F.unix_seconds("started_at"), F.coalesce(F.unix_seconds("ended_at"), F.lit(OPEN_END))
    from_day, to_day = F.greatest(F.floor(begins / DAY), first), F.least(F.floor(ends / DAY), last)
    days = F.when(from_day <= to_day, F.sequence(from_day, to_day))
    spans = periods.select("station_id", "type", "started_at", begins.alias("begins"), ends.alias("ends"), F.explode(days).alias("day"))
    during = F.col("at").between(F.col("begins"), F.col("ends"))

    inside = spans.select(F.col("station_id").alias("place"), F.col("day").alias("on_day"), "begins", "ends")
    affected_poll = (F.col("station_id") == F.col("place")) & (F.col("day") == F.col("on_day")) & during
    usual = polls.join(inside, affected_poll, "left_anti").groupBy("station_id", "hour_of_day").agg(F.avg("bikes_available").alias("usual"))
    affected = (
        polls.join(spans, ["station_id", "day"])
        .where(during)
        .groupBy("station_id", "type", "started_at", "hour_of_day")
        .agg(F.count("*").alias("n"), F.count_if(~F.col("is_renting")).alias("not_renting"), F.sum("bikes_available").alias("bikes"))
        .join(usual, ["station_id", "hour_of_day"], "left")
        .groupBy("station_id", "type", "started_at")
        .agg(
            F.sum("n").alias("n_polls"),
            F.sum("not_renting").alias("n_not_renting"),
            (F.sum("bikes") / F.sum("n")).alias("avg_bikes"),
            (F.sum(F.col("usual") * F.col("n")) / F.sum(F.when(F.col("usual").isNotNull(), F.col("n")))).alias("usual_bikes"),
        )
    )
    affected = affected.withColumnsRenamed({"station_id": "place", "type": "of_type", "started_at": "since"})
    same = (F.col("station_id") == F.col("place")) & F.col("type").eqNullSafe(F.col("of_type")) & (F.col("started_at") == F.col("since"))
    return periods.join(affected, same, "left").select(
        "station_id",
        "type",
        "started_at",
        "ended_at",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_polls", "n_not_renting")],
        "avg_bikes",
        "usual_bikes",
    )
