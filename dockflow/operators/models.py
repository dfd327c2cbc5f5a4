"""Learned summaries of station behaviour, with Spark ML.

* Profile clusters: each station's 24-hour availability profile, scaled by
  its own mean so that clusters group shapes rather than sizes, clustered by
  k-means (Lloyd's iterations until the centres move less than ``tol``).
* Next-hour forecast: a linear model of a station's next-hour mean bikes from
  its current and previous hour, the hour of day and the weather. Lag
  features come from equi-joins on (station, hour), so a busy station is
  spread over many tasks.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.functions.clock import HOUR, hour_of_day
from dockflow.operators.joins import broadcast_if_small

def station_profiles(hourly_means: DataFrame) -> DataFrame:
    """Per station: 24 mean bikes by UTC hour of day, scaled by the station's own mean.

    Hours a station never reported take the station's mean (1.0 after scaling).
    Each station collects at most 24 values, one per hour of day.
    """
    by_hour = (
        hourly_means.where(F.col("station_id").isNotNull() & F.col("data_hour").isNotNull())
        .groupBy("station_id", hour_of_day("data_hour").alias("hod"))
        .agg(F.avg("avg_bikes_available").alias("m"))
        .where(F.col("m").isNotNull())
    )
    per_station = by_hour.groupBy("station_id").agg(
        F.map_from_entries(F.collect_list(F.struct("hod", "m"))).alias("by_hod"),
        F.count(F.lit(1)).alias("n_hours_seen"),
        F.avg("m").alias("mean_bikes"),
    )
    scaled = F.transform(
        F.sequence(F.lit(0), F.lit(23)),
        lambda h: F.when(F.col("mean_bikes") > 0, F.coalesce(F.element_at("by_hod", h), F.col("mean_bikes")) / F.col("mean_bikes")).otherwise(F.lit(1.0)),
    )
    return per_station.select("station_id", "n_hours_seen", "mean_bikes", scaled.alias("profile"))


def station_profile_clusters(hourly_means: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster stations by profile shape; returns the cluster, distance to its centre and the profile.

    Iterates until no centre moves by more than a billionth, however long that takes.
    """
    profiles = station_profiles(hourly_means).withColumn("features", array_to_vector("profile"))
    kmeans = KMeans(k=k, seed=seed, maxIter=2**31 - 1, tol=1e-9, featuresCol="features", predictionCol="cluster")
    model = kmeans.fit(profiles)
    centers = model.clusterCenters()
    centre = F.element_at(
        F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centers]), F.col("cluster") + 1
    )
    sq = F.zip_with("profile", centre, lambda a, b: (a - b) * (a - b))
    dist = F.sqrt(F.aggregate(sq, F.lit(0.0), lambda acc, x: acc + x))
    return model.transform(profiles).select(
        "station_id",
        F.col("cluster").cast("int").alias("cluster"),
        dist.alias("distance"),
        "n_hours_seen",
        "mean_bikes",
        "profile",
    )


def forecast_features(station_hours: DataFrame, site_weather: DataFrame) -> DataFrame:
    """Per station-hour: current and previous hour bikes, hour of day, weather, and next-hour bikes.

    ``station_hours`` holds ``data_hour, station_id, avg_bikes_available``;
    ``site_weather`` holds ``data_hour, temperature, rain_1h`` (several
    readings of one hour are averaged first).
    """
    base = station_hours.where(F.col("station_id").isNotNull() & F.col("data_hour").isNotNull()).select(
        "station_id", "data_hour", F.col("avg_bikes_available").alias("bikes_now")
    )
    shifted = lambda hours, name: base.select(
        "station_id",
        F.timestamp_seconds(F.unix_seconds("data_hour") + hours * HOUR).alias("data_hour"),
        F.col("bikes_now").alias(name),
    )
    weather = site_weather.groupBy("data_hour").agg(
        F.avg("temperature").alias("temperature"), F.max("rain_1h").alias("rain_1h")
    )
    hod = hour_of_day("data_hour")
    angle = hod * (2 * math.pi / 24)
    return (
        base.join(shifted(1, "bikes_prev"), ["station_id", "data_hour"], "left")
        .join(shifted(-1, "bikes_next"), ["station_id", "data_hour"], "left")
        .join(broadcast_if_small(weather), "data_hour", "left")
        .select(
            "station_id",
            "data_hour",
            "bikes_now",
            F.coalesce("bikes_prev", "bikes_now").alias("bikes_prev"),
            F.sin(angle).alias("hod_sin"),
            F.cos(angle).alias("hod_cos"),
            F.col("temperature").isNotNull().cast("double").alias("has_weather"),
            F.coalesce("temperature", F.lit(0.0)).alias("temperature"),
            F.coalesce("rain_1h", F.lit(0.0)).alias("rain_1h"),
            "bikes_next",
        )
        .where(F.col("bikes_now").isNotNull())
    )


FEATURES = ["bikes_now", "bikes_prev", "hod_sin", "hod_cos", "has_weather", "temperature", "rain_1h"]


def fit_forecast(features: DataFrame):
    """Fit the next-hour linear model on rows whose next hour is known."""
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    lr = LinearRegression(featuresCol="features", labelCol="bikes_next", predictionCol="predicted_bikes", regParam=0.01)
    return Pipeline(stages=[assembler, lr]).fit(features.where(F.col("bikes_next").isNotNull()))


def next_hour_forecast(features: DataFrame, model=None) -> DataFrame:
    """For each station's latest hour, the predicted mean bikes of the following hour."""
    model = model or fit_forecast(features)
    latest = features.groupBy("station_id").agg(F.max("data_hour").alias("data_hour"))
    rows = features.join(latest, ["station_id", "data_hour"], "left_semi")
    return model.transform(rows).select(
        "station_id",
        "data_hour",
        F.timestamp_seconds(F.unix_seconds("data_hour") + HOUR).alias("forecast_hour"),
        "bikes_now",
        F.greatest(F.col("predicted_bikes"), F.lit(0.0)).alias("predicted_bikes"),
    )
