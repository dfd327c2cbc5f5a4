"""Record histories and recovered hours, on documents made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from dockflow import jobs
from dockflow.operators import bronze, history, recovery
from dockflow.sources.tables import read_table
from tests.rows import document, documents_df


def test_every_cut_of_a_document_yields_its_whole_records():
    stations = [{"station_id": "a\\\"}", "n": [1.5e3, {"x": None}]}, {"station_id": "büé", "ok": True}, {}]
    body = json.dumps({"ttl": -1, "extra": {"stations": [{"no": 1}]}, "data": {"stations": stations}, "end": "x"}, indent=1)
    ends = []
    for size in range(len(body)):
        found = recovery.cut_records(body[:size], "stations")
        kept = json.loads(found)["data"]["stations"]
        assert kept == stations[: len(kept)]
        ends.append(len(kept))
    assert ends == sorted(ends) and ends[0] == 0 and ends[-1] == 3


def test_other_malformed_documents_yield_nothing():
    for body in ('{"data": ]', '{"data": {"stations": [{}]}} extra', "{'data': 1", '{"a" 1', '{"a": 01', "nothing", '{"a": tru}', "}"):
        assert recovery.cut_records(body, "stations") is None, body


def test_only_failed_hours_are_recovered(spark):
    body = json.dumps({"data": {"stations": [{"station_id": "1", "num_bikes_available": 3, "is_renting": True}, {"station_id": "2"}]}})
    hour = ("2026", "03", "11", "09")
    docs = documents_df(
        spark,
        [
            document("good", "station_status", body),
            document("whole", "station_status", body, hour),
            document("cut", "station_status", body[:-6], hour),
            document("broken", "station_status", body + "]", hour),
            document("empty", "station_status", "{}", hour),
        ],
    )
    found = recovery.recover_failed_hours(docs)
    assert sorted((r.object_name, r.was_cut, r.station_id, r.num_bikes_available, r.is_renting, r.hour) for r in found.collect()) == [
        ("cut", True, "1", 3.0, "true", "09"),
        ("whole", False, "1", 3.0, "true", "09"),
        ("whole", False, "2", None, None, "09"),
    ]
    assert {r.hour for r in bronze.compact_feed_hours(docs, "station_status").collect()} == {"08"}
    assert recovery.recover_failed_hours(docs.where("hour = '08'")).count() == 0


def test_recovered_rows_enter_the_table_once(spark, mid_dir, scratch):
    found = jobs.failed_hour_recovery(spark, mid_dir, scratch)
    assert jobs.failed_hour_recovery(spark, mid_dir, scratch).count() == found.count() > 0
    assert spark.read.parquet(f"{scratch}/table").count() == found.count()
    documents = read_table(spark, mid_dir, "feed_documents").where("feed = 'station_status'")
    assert found.join(documents, "object_name", "left_anti").count() == 0


def test_history_follows_values_and_gaps(spark):
    plan = lambda **more: {"plan_id": "p", "price": 4, "terms": {"a": 1, "b": [2.50]}, **more}
    lists = {
        1: [plan(), {"plan_id": None}, {"plan_id": 7}],
        2: [{"terms": {"b": [2.5], "a": 1.0}, "price": 4.0, "plan_id": "p"}],
        3: [plan(price=5, new=None), plan(price=6)],
        4: [{"plan_id": "q"}],
        5: [plan(price=5, new=None)],
    }
    docs = [document(f"d{day}", "system_pricing_plans", json.dumps({"data": {"plans": rows}}, indent=day % 2), ("2026", "03", f"{day:02d}", None)) for day, rows in lists.items()]
    docs += [document("again", "system_pricing_plans", json.dumps({"data": {"plans": [plan(price=5, new=None)]}}), ("2026", "03", "03", None))]
    docs += [document("none", "system_pricing_plans", body, ("2026", "03", "04", None), dt.datetime(2026, 3, 4, 5)) for body in ('{"data": {"plans": []}}', "{", "[]", '{"data": 3}')]
    found = history.static_record_history(documents_df(spark, docs)).collect()
    day = lambda r: (r.record_id, r.valid_from.day, r.valid_to and r.valid_to.day, r.changed_fields)
    assert sorted(map(day, found), key=repr) == sorted(
        [("7", 1, 2, None), ("p", 1, 3, None), ("p", 3, 4, ["new", "price"]), ("p", 5, None, []), ("q", 4, 5, None)], key=repr
    )
    first = next(r for r in found if r.record_id == "p" and r.valid_from.day == 1)
    assert json.loads(first.record) == plan()
