"""Which bikes to move between which stations, so that all are filled alike.

Moves are settled by distance, the nearest pair of stations first. A pair only
has to wait for nearer pairs that share one of its stations, so each pass over
the pairs settles every one that has nothing left to wait for, all over the
network at once. Pairs are searched in growing rings, and only for stations
that nearer rings left with too many or too few bikes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockflow.operators.neighbours import RINGS_KM, pairs_within
from dockflow.session import work_dir
from dockflow.sinks.tables import stage

PLAN = "from_station_id string, to_station_id string, distance_km double, n_bikes bigint"


def surplus_bikes(spark: SparkSession, latest: DataFrame, directory: DataFrame) -> DataFrame:
    """Stations with more bikes than their share of all bikes by capacity (``surplus`` above 0) or fewer (below)."""
    listed = directory.where("lat IS NOT NULL AND lon IS NOT NULL AND capacity > 0")
    stocked = latest.where("bikes_available >= 0").selectExpr("station_id", "CAST(bikes_available AS BIGINT) AS bikes")
    stations = stage(stocked.join(listed.selectExpr("station_id", "lat", "lon", "CAST(capacity AS BIGINT) AS capacity"), "station_id"), spark, "stocked")
    bikes, capacity = stations.agg(F.coalesce(F.sum("bikes"), F.lit(0)), F.coalesce(F.sum("capacity"), F.lit(1))).first()
    surplus = F.expr(f"bikes - (capacity * {bikes}L) div {capacity}L")
    return stations.select("station_id", "lat", "lon", surplus.alias("surplus")).where("surplus <> 0")


def settled_moves(pairs: DataFrame, stations: DataFrame) -> DataFrame:
    """The moves of all pairs that wait for no other pair.

    A station serves the first of its pairs in turn for as long as each has it
    as the nearest choice too; what earlier ones take is no longer there for later ones.
    """
    giving = stations.where("surplus > 0").select(F.col("station_id").alias("from_station_id"), F.col("surplus").alias("spare"))
    taking = stations.where("surplus < 0").select(F.col("station_id").alias("to_station_id"), (-F.col("surplus")).alias("missing"))
    by_giver = Window.partitionBy("from_station_id").orderBy("distance_km", "to_station_id")
    by_taker = Window.partitionBy("to_station_id").orderBy("distance_km", "from_station_id")
    ranked = pairs.join(giving, "from_station_id").join(taking, "to_station_id")
    ranked = ranked.withColumns({"choice_of_giver": F.row_number().over(by_giver), "choice_of_taker": F.row_number().over(by_taker)})

    def in_turn(order, others_choice, offered, wanted):
        so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        earlier = order.rowsBetween(Window.unboundedPreceding, -1)
        left = F.col(offered) - F.coalesce(F.sum(wanted).over(earlier), F.lit(0))
        return F.when(F.max(others_choice).over(so_far) == 1, F.greatest(F.least(left, F.col(wanted)), F.lit(0)))

    moved = F.coalesce(in_turn(by_giver, "choice_of_taker", "spare", "missing"), in_turn(by_taker, "choice_of_giver", "missing", "spare"))
    return ranked.select("from_station_id", "to_station_id", "distance_km", moved.alias("n_bikes")).where("n_bikes > 0")


def rebalancing_plan(spark: SparkSession, latest: DataFrame, directory: DataFrame, rings: tuple[float, ...] = RINGS_KM) -> DataFrame:
    """Moves that leave no station below its share of all bikes, by capacity and rounded down.

    Stations without a position, a positive capacity or a bike count take no
    part. Ties go to the smaller id of the giving, then of the taking station.
    """
    path = work_dir(spark, "rebalancing")
    spark.createDataFrame([], PLAN).write.parquet(path)
    stations = stage(surplus_bikes(spark, latest, directory), spark, "unbalanced")
    for km in rings:
        if stations.where("surplus < 0").isEmpty():
            break
        near = pairs_within(stations.where("surplus > 0"), stations.where("surplus < 0"), km)
        pairs = stage(near.withColumnsRenamed({"station_id": "from_station_id", "other_id": "to_station_id"}), spark, "near-pairs")
        while not pairs.isEmpty():
            moves = stage(settled_moves(pairs, stations), spark, "moves")
            moves.write.mode("append").parquet(path)
            changes = moves.selectExpr("from_station_id AS station_id", "-n_bikes AS change").unionAll(moves.selectExpr("to_station_id", "n_bikes"))
            changed = stations.join(changes.groupBy("station_id").agg(F.sum("change").alias("change")), "station_id", "left")
            changed = changed.select("station_id", "lat", "lon", (F.col("surplus") + F.coalesce("change", F.lit(0))).alias("surplus"))
            stations = stage(changed.where("surplus <> 0"), spark, "unbalanced")
            for side in ("from_station_id", "to_station_id"):
                pairs = pairs.join(stations.select(F.col("station_id").alias(side)), side, "left_semi")
            pairs = stage(pairs.select("from_station_id", "to_station_id", "distance_km"), spark, "near-pairs")
    return spark.read.schema(PLAN).parquet(path)
