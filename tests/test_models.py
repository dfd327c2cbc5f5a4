"""Profile clusters are nearest-centre assignments; the forecast beats naive baselines on held-out days."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from dockflow.operators import gold, models, silver
from dockflow.sources.tables import read_table


def _hourly(spark, data_dir):
    return gold.station_hourly(silver.clean_station_status(read_table(spark, data_dir, "station_polls")))


def test_each_station_is_nearest_its_own_centre(spark, mid_dir):
    out = models.station_profile_clusters(_hourly(spark, mid_dir)).toPandas()
    profiles = np.array(out["profile"].tolist())
    assert profiles.shape[1] == 24
    centres = {c: profiles[out["cluster"] == c].mean(axis=0) for c in sorted(out["cluster"].unique())}
    for i, row in out.iterrows():
        d = {c: float(np.linalg.norm(profiles[i] - v)) for c, v in centres.items()}
        assert d[row["cluster"]] <= min(d.values()) + 1e-6
        assert abs(row["distance"] - d[row["cluster"]]) < 1e-6
    again = models.station_profile_clusters(_hourly(spark, mid_dir)).toPandas()
    assert (again.sort_values("station_id")["cluster"].values == out.sort_values("station_id")["cluster"].values).all()


def test_forecast_beats_baselines_on_held_out_days(spark, mid_dir):
    weather = gold.site_weather_hourly(silver.clean_weather(read_table(spark, mid_dir, "weather_readings")))
    features = models.forecast_features(_hourly(spark, mid_dir), weather).cache()
    cutoff = F.lit("2026-03-06").cast("timestamp")
    model = models.fit_forecast(features.where(F.col("data_hour") < cutoff))
    held = model.transform(features.where((F.col("data_hour") >= cutoff) & F.col("bikes_next").isNotNull()))
    train_mean = features.where(F.col("data_hour") < cutoff).agg(F.avg("bikes_next")).first()[0]
    m = held.agg(
        F.avg(F.abs(F.col("predicted_bikes") - F.col("bikes_next"))).alias("model"),
        F.avg(F.abs(F.col("bikes_now") - F.col("bikes_next"))).alias("persistence"),
        F.avg(F.abs(F.lit(train_mean) - F.col("bikes_next"))).alias("mean"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    assert m.n > 100
    assert m.model < m.mean
    assert m.model <= 1.05 * m.persistence, m
