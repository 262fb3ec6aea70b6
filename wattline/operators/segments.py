"""Groups of meters whose average days have the same shape."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.functions import local_hour, valid_zone
from wattline.operators.forecast import SEED

SEGMENTS = 4
# Grouping starts anew so many times; the tightest groups are kept.
STARTS = 4

_HOURS = range(24)


def daily_profiles(readings: DataFrame, meters: DataFrame, areas: DataFrame, zones: list[str]) -> DataFrame:
    """``meter_id, profile``: mean load by local hour, as shares of the greatest absolute one.

    Hours follow the clock of the meter's area, UTC where that is unknown.  Meters that
    lack an hour, or only ever had no load, are left out.
    """
    clocks = meters.join(areas.select("area_code", valid_zone("time_zone", zones).alias("zone")), "area_code").select("meter_id", "zone")
    hour = local_hour("ts", F.coalesce("zone", F.lit("UTC")))
    hourly = readings.join(clocks, "meter_id", "left").groupBy("meter_id", hour.alias("hour")).agg(F.avg("mw").alias("mw"))
    days = hourly.groupBy("meter_id").agg(F.array(*[F.max(F.when(F.col("hour") == h, F.col("mw"))) for h in _HOURS]).alias("loads"))
    greatest = F.array_max(F.transform("loads", F.abs))
    whole = days.where(F.forall("loads", lambda x: x.isNotNull())).withColumn("greatest", greatest).where("greatest > 0")
    return whole.select("meter_id", F.transform("loads", lambda x: x / F.col("greatest")).alias("profile"))


def segment_profiles(profiles: DataFrame, k: int = SEGMENTS, seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """``meter_id, segment, profile, distance`` of every meter, and each segment's ``centre``.

    Segments are numbered from 1.  With at most ``k`` different profiles each is a segment.
    A centre is the mean profile of its meters, ``distance`` the way to it.
    """
    different = profiles.select("profile").distinct().limit(k + 1).collect()
    if len(different) <= k:
        named = profiles.sparkSession.createDataFrame([(i, r.profile) for i, r in enumerate(sorted(different), 1)], "segment int, profile array<double>")
        placed = profiles.join(F.broadcast(named), "profile")
    else:
        points = profiles.withColumn("features", array_to_vector("profile"))
        fits = [KMeans(k=k, seed=seed + i, maxIter=200, tol=0.0, predictionCol="segment").fit(points) for i in range(STARTS)]
        full = [m for m in fits if len(m.clusterCenters()) == k and min(m.summary.clusterSizes) > 0]
        best = min(full or fits, key=lambda m: m.summary.trainingCost)
        placed = best.transform(points).withColumn("segment", F.col("segment") + 1)
    centres = placed.groupBy("segment").agg(F.array(*[F.avg(F.get("profile", F.lit(h))) for h in _HOURS]).alias("centre")).checkpoint()
    away = F.zip_with("profile", "centre", lambda a, b: (a - b) * (a - b))
    distance = F.sqrt(F.aggregate(away, F.lit(0.0), lambda total, x: total + x))
    return placed.join(F.broadcast(centres), "segment").select("meter_id", "segment", "profile", distance.alias("distance")), centres
