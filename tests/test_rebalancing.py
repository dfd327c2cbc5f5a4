"""Rebalancing plans against moves settled one by one."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from dockflow.operators.neighbours import distance_km
from dockflow.operators.rebalancing import rebalancing_plan

LISTED = "station_id string, lat double, lon double, capacity int"


@pytest.mark.parametrize("seed", [1, 2])
def test_plan_equals_moves_settled_one_by_one(spark, seed):
    rng = random.Random(seed)
    # Positions on a coarse grid, so that many distances tie; one station lies far away.
    rows = [(f"s{i}", 40 + rng.randrange(6) / 100, -74 + rng.randrange(6) / 100, rng.choice([10, 20, 35])) for i in range(40)]
    rows += [("far", 10.0, 20.0, 30), ("nowhere", None, 1.0, 10), ("no docks", 40.0, -74.0, 0), ("unknown", 40.0, -74.0, None)]
    bikes = {r[0]: rng.choice([0, 0, 3, 10, 35]) for r in rows} | {"far": 0}
    directory = spark.createDataFrame([*rows, ("silent", 40.0, -74.0, 10), ("odd", 40.0, -74.0, 10)], LISTED)
    latest = spark.createDataFrame([*bikes.items(), ("silent", None), ("odd", -1), ("unlisted", 9)], "station_id string, bikes_available int")
    found = rebalancing_plan(spark, latest, directory).collect()

    taking_part = [r for r in rows if r[1] is not None and r[3]]
    total, docks = sum(bikes[r[0]] for r in taking_part), sum(r[3] for r in taking_part)
    surplus = {r[0]: bikes[r[0]] - r[3] * total // docks for r in taking_part}
    a, b = (spark.createDataFrame(taking_part, LISTED).alias(x) for x in "ab")
    apart = distance_km(F.col("a.lat"), F.col("a.lon"), F.col("b.lat"), F.col("b.lon"))
    pairs = a.crossJoin(b).select(apart, "a.station_id", "b.station_id").collect()
    expected = set()
    for km, giver, taker in sorted(tuple(p) for p in pairs if surplus[p[1]] > 0 > surplus[p[2]]):
        moved = min(surplus[giver], -surplus[taker])
        if moved > 0:
            expected.add((giver, taker, km, moved))
            surplus[giver] -= moved
            surplus[taker] += moved
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected
    assert min(surplus.values()) == 0


def test_plan_without_stations_is_empty(spark):
    latest = spark.createDataFrame([], "station_id string, bikes_available int")
    assert rebalancing_plan(spark, latest, spark.createDataFrame([], LISTED)).count() == 0
