"""Landed documents: envelopes, malformed hours, triage and audit counts."""

from __future__ import annotations

import json

from dockflow.operators import bronze, landing
from tests.rows import document, documents_df

STATION = {
    "station_id": "S1",
    "last_reported": 1773216000,
    "num_bikes_available": 4,
    "num_ebikes_available": 1,
    "num_docks_available": 16,
    "num_docks_disabled": 0,
    "num_bikes_disabled": 0,
    "is_installed": 1,
    "is_renting": True,
    "is_returning": 1,
    "legacy_id": "S1",
}


def status_body(stations, pretty=False):
    doc = {"last_updated": 1, "ttl": 60, "data": {"stations": stations}}
    return json.dumps(doc, indent=2 if pretty else None)


def docs(spark):
    hour8 = ("2026", "03", "11", "08")
    hour9 = ("2026", "03", "11", "09")
    return documents_df(
        spark,
        [
            document("a8", "station_status", status_body([STATION]), hour8),
            document("b8", "station_status", status_body([STATION, dict(STATION, station_id="S2", num_bikes_available=4.0)], pretty=True), hour8),
            document("c8", "station_status", "{}", hour8),
            document("d8", "station_status", '{"data": {}}', hour8),
            document("e8", "station_status", '{"data": {"stations": []}}', hour8),
            document("f8", "station_status", '{"data": null}', hour8),
            document("a9", "station_status", status_body([STATION]), hour9),
            # made up for the test: a document cut off mid-way
            document("b9", "station_status", status_body([STATION])[:40], hour9),
        ],
    )


def test_compaction_rules(spark):
    rows = bronze.compact_feed_hours(docs(spark), "station_status").collect()
    assert sorted(r.station_id for r in rows) == ["S1", "S1", "S2"]
    assert {r.hour for r in rows} == {"08"}
    s1 = [r for r in rows if r.station_id == "S1"][0]
    assert (s1.is_installed, s1.is_renting, s1.num_bikes_available, s1.month) == ("1", "true", 4.0, "03")


def test_per_document_ingest_keeps_other_documents_of_a_bad_hour(spark):
    rows = bronze.compact_documents(docs(spark), "station_status").collect()
    assert sorted((r.hour, r.station_id) for r in rows) == [("08", "S1"), ("08", "S1"), ("08", "S2"), ("09", "S1")]


def test_triage_and_audit(spark):
    triage = {r.object_name: (r.status, r.n_records) for r in landing.landed_document_triage(docs(spark)).collect()}
    assert triage == {
        "a8": ("ok", 1),
        "b8": ("ok", 2),
        "c8": ("no_data", 0),
        "d8": ("empty", 0),
        "e8": ("empty", 0),
        "f8": ("no_data", 0),
        "a9": ("ok", 1),
        "b9": ("malformed", 0),
    }
    audit = {r.hour: (r.n_files, r.n_malformed, r.n_records) for r in landing.batch_audit_counts(docs(spark)).collect()}
    assert audit == {"08": (6, 0, 3), "09": (2, 1, 1)}
    report = {r.hour: r.status for r in bronze.hour_report(docs(spark), ["station_status"]).collect()}
    assert report == {"08": "ok", "09": "failed"}


def test_recompacting_an_hour_takes_a_late_file_once(spark, scratch):
    from pyspark.sql import functions as F

    from dockflow.plans.incremental import read_bronze_station_status
    from dockflow.sinks.tables import write_hour_files

    table = f"{scratch}/bronze"
    hour8 = ("2026", "03", "11", "08")
    first = [document("a8", "station_status", status_body([STATION]), hour8)]
    late = first + [document("z8", "station_status", status_body([dict(STATION, station_id="S9")]), hour8)]
    keys = ["feed", "year", "month", "day", "hour"]
    for batch in (first, late, late):
        rows = bronze.compact_feed_hours(documents_df(spark, batch), "station_status")
        write_hour_files(rows.withColumn("feed", F.lit("station_status")), table, keys)
    assert sorted(r.station_id for r in read_bronze_station_status(spark, table).collect()) == ["S1", "S9"]


def test_single_parse_compaction_equals_the_operators(spark, mid_dir, scratch):
    from dockflow.plans.compaction import compact_hours
    from dockflow.plans.incremental import read_bronze_station_status
    from dockflow.sources.tables import read_table
    from tests.compare import norm

    docs = read_table(spark, mid_dir, "feed_documents")
    report = compact_hours(spark, docs, "station_status", f"{scratch}/t", f"{scratch}/r")
    rows = lambda df: sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)
    stored = read_bronze_station_status(spark, f"{scratch}/t")
    want = bronze.compact_feed_hours(docs, "station_status")
    assert rows(stored) == rows(want.select(*stored.columns))
    lazy = bronze.hour_report(docs, ["station_status"])
    assert rows(report) == rows(lazy.select(*report.columns))
