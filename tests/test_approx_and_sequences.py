"""Approximate answers meet their bounds; segmented sequences equal a brute-force walk."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd

from dockflow.operators import sequences, silver, stations
from dockflow.sources.tables import read_table
from tests.rows import poll, polls_df


def test_percentiles_within_rank_bound(spark, mid_dir):
    clean = silver.clean_station_status(read_table(spark, mid_dir, "station_polls"))
    got = {r.station_id: r for r in stations.approx_station_percentiles(clean).collect()}
    pdf = clean.where("station_id IS NOT NULL AND bikes_available IS NOT NULL").select("station_id", "bikes_available").toPandas()
    for sid, g in pdf.groupby("station_id"):
        values = sorted(g.bikes_available.tolist())
        n = len(values)
        r = got[sid]
        assert r.n_polls == n
        for q, v in ((0.5, r.p50_bikes), (0.9, r.p90_bikes)):
            slack = max(1.0, 0.01 * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and any(abs(k - q * n) <= slack for k in ranks), (sid, q, v)


def test_distinct_stations_within_bound(spark, mid_dir):
    clean = silver.clean_station_status(read_table(spark, mid_dir, "station_polls"))
    got = {r.data_hour: r.approx_stations for r in stations.approx_distinct_stations_hourly(clean).collect()}
    exact = (
        clean.where("station_id IS NOT NULL AND reported_at IS NOT NULL")
        .selectExpr("date_trunc('hour', reported_at) AS h", "station_id")
        .distinct()
        .groupBy("h")
        .count()
        .collect()
    )
    assert len(got) == len(exact)
    for r in exact:
        if r["count"] <= 20:
            assert got[r.h] == r["count"]
        else:
            assert math.floor(0.95 * r["count"]) <= got[r.h] <= math.ceil(1.05 * r["count"])


def _walk_changes(pdf: pd.DataFrame) -> set:
    out = set()
    cols = ["bikes_available", "ebikes_available", "docks_available", "is_installed", "is_renting", "is_returning"]
    for sid, g in pdf.groupby("station_id"):
        g = g.drop_duplicates().sort_values(
            ["reported_at", "bikes_available", "docks_available", "ebikes_available", "is_installed", "is_renting", "is_returning"],
            na_position="first",
        )
        prev = None
        for row in g.itertuples(index=False):
            vals = tuple(None if pd.isna(getattr(row, c)) else getattr(row, c) for c in cols)
            if prev is None or vals != prev[1]:
                out.add((sid, row.reported_at, *vals, None if prev is None else prev[0]))
            prev = (row.reported_at, vals)
    return out


def test_changes_only_equals_walk(spark, small_dir):
    clean = silver.clean_station_status(read_table(spark, small_dir, "station_polls"))
    got = {
        tuple(None if v is None else v for v in r)
        for r in sequences.station_status_changes_only(clean).collect()
    }
    pdf = (
        clean.where("station_id IS NOT NULL AND reported_at IS NOT NULL")
        .select("station_id", "reported_at", "bikes_available", "ebikes_available", "docks_available", "is_installed", "is_renting", "is_returning")
        .toPandas()
        .astype(object)
    )
    pdf["reported_at"] = [t.to_pydatetime() for t in pdf["reported_at"]]
    assert got == _walk_changes(pdf)


def test_outage_sessions_across_days(spark):
    base = 1770544800  # 2026-02-08 10:00 UTC
    day = 86400
    rows = [
        poll("S", base, 1, 0, 1, flags=("1", "1", "1")),
        poll("S", base + 600, 1, 0, 1, flags=("1", "0", "1")),
        poll("S", base + day, 1, 0, 1, flags=("1", "0", "1")),  # still off the next day
        poll("S", base + 2 * day, 1, 0, 1, flags=("1", "1", "1")),
        poll("S", base + 2 * day + 60, 1, 0, 1, flags=("1", "0", "1")),
        poll("S", base + 2 * day + 60, 1, 0, 1, flags=("1", "1", "1")),  # off before on at the same time
        poll("S", base + 3 * day, 1, 0, 1, flags=("1", "0", "1")),  # open at the end
    ]
    got = sorted(
        sequences.station_outage_sessions(silver.clean_station_status(polls_df(spark, rows))).collect(),
        key=lambda r: r.started_at,
    )
    ts = lambda s: dt.datetime.fromtimestamp(s, dt.timezone.utc).replace(tzinfo=None)
    assert [(r.started_at, r.ended_at, r.n_reports, r.duration_seconds) for r in got] == [
        (ts(base + 600), ts(base + 2 * day), 2, 2 * day - 600),
        (ts(base + 2 * day + 60), ts(base + 2 * day + 60), 1, 0),
        (ts(base + 3 * day), None, 1, None),
    ]


def test_outage_of_a_busy_day_ends_at_the_next_renting_report(spark):
    rows = spark.range(40_000).selectExpr("'s' AS station_id", "timestamp_seconds(1773187200 + id * 2) AS reported_at", "id % 10000 = 9999 AS is_renting")
    found = sequences.station_outage_sessions(rows).orderBy("started_at").collect()
    assert [(r.n_reports, r.duration_seconds) for r in found] == [(9999, 19998)] + [(9999, 19998)] * 3
