"""Nearest stations, searched in growing rings instead of comparing all pairs.

Positions are points on a sphere in kilometres. A cube grid as wide as the
ring's radius puts every station within that radius into the same or a
touching cube, at the poles and the date line too. What a ring finds is the
nearest there is, so only searches that found nothing go on to the next,
wider ring.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.session import work_dir
from dockflow.sinks.tables import stage

EARTH_RADIUS_KM = 6371.0
#: The last ring reaches around the whole Earth.
RINGS_KM = (2, 8, 32, 128, 512, 2048, 20100)


def distance_km(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Great-circle distance, rounded to 6 decimals."""
    lat, other_lat = F.radians(lat), F.radians(other_lat)
    half = lambda x: F.pow(F.sin(x / 2), 2)
    chord = half(other_lat - lat) + F.cos(lat) * F.cos(other_lat) * half(F.radians(other_lon) - F.radians(lon))
    return F.round(2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0)))), 6)


def grid_cell(width: float) -> list[Column]:
    """The cube of a position (``lat``, ``lon``), counted along three axes from the Earth's centre."""
    lat, lon = F.radians("lat"), F.radians("lon")
    axes = F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)
    return [F.floor(a * (EARTH_RADIUS_KM / width)).cast("int") for a in axes]


def pairs_within(stations: DataFrame, others: DataFrame, km: float) -> DataFrame:
    """Pairs of a station and another at most ``km`` apart, both with ``station_id``, ``lat`` and ``lon``."""
    # Rounding moves a distance by less than a metre.
    x, y, z = grid_cell(km + 0.001)
    steps = F.array(*[F.struct(*[F.lit(s).alias(a) for s, a in zip(step, "xyz")]) for step in product((-1, 0, 1), repeat=3)])
    around = stations.select("station_id", "lat", "lon", F.explode(steps).alias("step"))
    around = around.select("station_id", "lat", "lon", *[(c + F.col("step")[a]).alias(a) for c, a in zip((x, y, z), "xyz")])
    placed = others.select(*[c.alias(a) for c, a in zip((x, y, z), "xyz")], F.col("station_id").alias("other_id"), F.col("lat").alias("other_lat"), F.col("lon").alias("other_lon"))
    apart = distance_km(F.col("lat"), F.col("lon"), F.col("other_lat"), F.col("other_lon"))
    near = around.join(placed, ["x", "y", "z"]).where("station_id <> other_id")
    return near.select("station_id", "other_id", apart.alias("distance_km")).where(F.col("distance_km") <= km)


def empty_station_alternatives(
    spark: SparkSession, hourly: DataFrame, directory: DataFrame, least_bikes: float = 1.0, rings: tuple[float, ...] = RINGS_KM
) -> DataFrame:
    """For each hour in which a station had no bikes, the nearest other station with ``least_bikes`` on average.

    Ties go to the smallest station id. Empty stations without a position, and
    hours in which no other station had bikes, keep a row with nulls. Rings are
    searched until every other row has its alternative.
    """
    positions = stage(directory.where("lat IS NOT NULL AND lon IS NOT NULL").select("station_id", "lat", "lon"), spark, "positions")
    rows = hourly.where("data_hour IS NOT NULL AND station_id IS NOT NULL").select("station_id", "data_hour", "avg_bikes_available")
    rows = stage(rows.where(f"avg_bikes_available = 0 OR avg_bikes_available >= {least_bikes}"), spark, "empty-or-open")
    empty = rows.where("avg_bikes_available = 0").select("station_id", "data_hour")
    open_now = rows.where(F.col("avg_bikes_available") >= least_bikes).join(positions, "station_id", "left_semi")
    open_now = open_now.select("data_hour", F.col("station_id").alias("other_id"), F.col("avg_bikes_available").alias("bikes"))

    found_path = work_dir(spark, "alternatives")
    schema = "station_id string, data_hour timestamp, alternative_station_id string, distance_km double, alternative_bikes double"
    spark.createDataFrame([], schema).write.parquet(found_path)
    searched = empty.join(positions, "station_id", "left_semi").join(open_now.select("data_hour").distinct(), "data_hour", "left_semi")
    searched = stage(searched.select("station_id", "data_hour"), spark, "searched")
    for km in rings:
        if searched.isEmpty():
            break
        here = positions.join(searched.select("station_id").distinct(), "station_id", "left_semi")
        near = searched.join(pairs_within(here, positions, km), "station_id").join(open_now, ["data_hour", "other_id"])
        nearest = near.groupBy("station_id", "data_hour").agg(F.min(F.struct("distance_km", "other_id", "bikes")).alias("found"))
        ring = stage(nearest, spark, "ring")
        ring.select("station_id", "data_hour", F.col("found.other_id").alias("alternative_station_id"), "found.distance_km", F.col("found.bikes").alias("alternative_bikes")).write.mode("append").parquet(found_path)
        searched = stage(searched.join(ring, ["station_id", "data_hour"], "left_anti"), spark, "searched")
    return empty.join(spark.read.schema(schema).parquet(found_path), ["station_id", "data_hour"], "left")
