"""The coming day's load of each series, hour by hour.

A forecast made now knows loads up to now, so for a time up to 24 hours ahead it knows
the load one day, two days and up to a week earlier.  A series is cut into days of 24
hours that count back from its end; every hour of a day is forecast with what was known
before the day.  The model learns the difference from the load 24 hours earlier, in
units of the series' typical change from day to day, so that one model serves all series.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattline.functions import day_of_week, hour_of_day, is_weekend
from wattline.operators.features import MIN_HISTORY, lower_median
from wattline.operators.forecast import HOLDOUT_DAYS, SEED, split_time

HORIZON = 24
# The same hour of the last seven days.
DAY_LAGS = tuple(range(24, 169, 24))

_HOUR = 3_600_000_000


@dataclass(frozen=True)
class DayAheadModel:
    """A trained model and each training series' typical change from day to day."""

    model: GBTRegressionModel
    scales: DataFrame  # area, scale

    def save(self, path: str) -> None:
        """Write model and scales below ``path``."""
        self.model.write().save(f"{path}/model")
        self.scales.write.parquet(f"{path}/scales")

    @staticmethod
    def load(spark: SparkSession, path: str) -> DayAheadModel:
        """Read what :meth:`save` wrote."""
        return DayAheadModel(GBTRegressionModel.load(f"{path}/model"), spark.read.parquet(f"{path}/scales"))


def day_features(series: DataFrame, end: Column) -> DataFrame:
    """Add what is known of each hour before its day begins; days count back from ``end``, the last hour of one.

    ``series`` has ``area, ts, mw`` on a gap-free hourly grid.  ``anchor`` is the load 24
    hours earlier; where that is missing, the latest one known at the same hour of the
    week before, else the last load before the day.  The features are differences from
    it (0 where unknown) and calendar fields.
    """
    hours = F.floor((F.unix_micros(end) - F.unix_micros("ts")) / _HOUR)
    rows = series.select("area", "ts", "mw", F.floor(hours / HORIZON).alias("day"), (HORIZON - F.pmod(hours, F.lit(HORIZON))).cast("int").alias("horizon"))
    # One row per series and day: what the days before it tell.
    earlier = Window.partitionBy("area").orderBy(F.desc("day"))
    days = rows.groupBy("area", "day").agg(F.avg("mw").alias("mean"), F.max_by("mw", F.when(F.col("mw").isNotNull(), F.col("ts"))).alias("latest"))
    before = days.select(
        "area", "day", F.lag("mean", 1).over(earlier).alias("mean_1"), F.lag("mean", 2).over(earlier).alias("mean_2"),
        F.lag("mean", 7).over(earlier).alias("mean_7"),
        F.last("latest", ignorenulls=True).over(earlier.rowsBetween(Window.unboundedPreceding, -1)).alias("latest"))
    hourly = Window.partitionBy("area").orderBy("ts")
    lagged = rows.select("*", *[F.lag("mw", k).over(hourly).alias(f"lag_{k}") for k in DAY_LAGS])
    known = lagged.join(before, ["area", "day"])
    lags = F.array_compact(F.array(*[f"lag_{k}" for k in DAY_LAGS]))
    usual = F.aggregate(lags, F.lit(0.0), lambda a, x: a + x) / F.nullif(F.size(lags), F.lit(0))
    return known.select(
        "area", "ts", "mw", "lag_24", "horizon", F.coalesce(*[f"lag_{k}" for k in DAY_LAGS], "latest").alias("anchor"),
        usual.alias("usual"), "lag_48", "lag_168", "latest", "mean_1", "mean_2", "mean_7")


def change_scales(series: DataFrame) -> DataFrame:
    """``area, scale``: the lower median of absolute changes from one day to the next."""
    lag = F.lag("mw", 24).over(Window.partitionBy("area").orderBy("ts"))
    changes = series.select("area", F.abs(F.col("mw") - lag).alias("change"))
    return changes.groupBy("area").agg(lower_median("change").alias("scale"))


def _model_rows(known: DataFrame, scales: DataFrame) -> DataFrame:
    rows = known.join(scales, "area", "left").withColumn("scale", F.coalesce("scale", F.lit(0.0)))
    apart = lambda a, b: F.coalesce(F.asinh((F.col(a) - F.col(b)) / F.nullif(F.col("scale"), F.lit(0.0))), F.lit(0.0))
    features = [F.col("horizon"), hour_of_day("ts"), day_of_week("ts"), is_weekend("ts"), apart("usual", "anchor"), apart("lag_48", "anchor"),
                apart("lag_168", "anchor"), apart("mean_1", "mean_2"), apart("mean_1", "mean_7"), apart("latest", "mean_1")]
    return rows.where("anchor is not null").withColumn("features", array_to_vector(F.array(*[f.cast("double") for f in features])))


def _forecast(model: GBTRegressionModel, rows: DataFrame) -> DataFrame:
    # A series that never changed so far, or has no two days yet, is expected to stay as it is.
    return model.transform(rows).withColumn("prediction", F.col("anchor") + F.sinh("change") * F.col("scale"))


def train_day_ahead(series: DataFrame, holdout_days: int = HOLDOUT_DAYS, max_iter: int = 15, max_depth: int = 4,
                    step_size: float = 0.2, seed: int = SEED) -> tuple[DayAheadModel, DataFrame]:
    """Train on all hours but the last ``holdout_days``; return the model and the forecasts of those.

    The holdout is forecast day by day, each day from what precedes it: ``area, ts, mw,
    lag_24, prediction`` of its hours.  Hours without a load, or before any load of their
    series, do not train.
    """
    split = split_time(series, holdout_days)
    known = day_features(series, split)
    scales = change_scales(series.where(F.col("ts") <= split)).checkpoint()
    rows = _model_rows(known, scales).withColumn("target", F.asinh((F.col("mw") - F.col("anchor")) / F.nullif(F.col("scale"), F.lit(0.0)))).cache()
    gbt = GBTRegressor(featuresCol="features", labelCol="target", predictionCol="change", maxIter=max_iter, maxDepth=max_depth,
                       stepSize=step_size, seed=seed, minInstancesPerNode=100)
    model = gbt.fit(rows.where((F.col("ts") <= split) & F.col("target").isNotNull()))
    held_out = _forecast(model, rows.where(F.col("ts") > split)).select("area", "ts", "mw", "lag_24", "prediction").checkpoint()
    rows.unpersist()
    return DayAheadModel(model, scales), held_out


def holdout_errors(held_out: DataFrame) -> DataFrame:
    """``n_test, rmse_model, rmse_day_before`` over the hours whose load and load 24 hours earlier are known."""
    off = lambda c: F.sqrt(F.avg((F.col(c) - F.col("mw")) ** 2))
    return held_out.where("mw is not null and lag_24 is not null").agg(
        F.count(F.lit(1)).alias("n_test"), off("prediction").alias("rmse_model"), off("lag_24").alias("rmse_day_before"))


def coming_day(series: DataFrame, trained: DayAheadModel, min_hours: int = MIN_HISTORY, after: Column | None = None) -> DataFrame:
    """``area, ts, horizon, prediction`` of the 24 hours after each series' latest one, or after the time ``after``.

    Series with fewer than ``min_hours`` known loads are left out.  A series that is too
    new for the trained model's statistics takes them from its own history.
    """
    one_hour = F.expr("INTERVAL 1 HOUR")
    ends = series.groupBy("area").agg(F.max("ts").alias("seen"), F.count("mw").alias("known")).where(F.col("known") >= min_hours)
    start = F.col("seen") if after is None else after
    ends = ends.select("area", "seen", start.alias("start"), (start + F.make_dt_interval(hours=F.lit(HORIZON))).alias("end"))
    future = ends.select("area", F.explode(F.sequence(F.col("seen") + one_hour, "end", one_hour)).alias("ts"), F.lit(None).cast("double").alias("mw"))
    whole = series.select("area", "ts", "mw").unionByName(future).join(ends, "area")
    known = day_features(whole, F.col("end")).join(ends.select("area", "start"), "area").where("ts > start")
    new = change_scales(series).join(trained.scales, "area", "left_anti")
    return _forecast(trained.model, _model_rows(known, trained.scales.unionByName(new))).select("area", "ts", "horizon", "prediction")
