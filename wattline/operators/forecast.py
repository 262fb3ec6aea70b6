"""Scoring and training of next-hour load models.

Two scorers share one shape, ``load_id, area, ts, prediction``:

* :func:`score_fixed_ensemble` - a fixed two-tree ensemble over per-area
  z-scores; exact, so downstream reports can be checked value for value.
* a gradient-boosted-tree regressor trained by :func:`train_gbt` and applied
  with :func:`score_saved_model`.

The trained model forecasts the next hour.  Its target is the next hour's
load minus the row's own load (the 4-row mean when that is missing), in
units of the area's typical hourly change (the lower median of absolute
hour-to-hour changes, which feed spikes do not inflate): the trees learn the correction to
"next hour equals this hour", and one model serves areas whose levels
differ by orders of magnitude.  The correction is learned on an inverse
hyperbolic sine scale, which is linear for ordinary changes and logarithmic for
the rare jumps of a feed spike, so every row can train without a few jumps
deciding the trees.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattline.operators.features import (
    FEATURES,
    lower_median,
    MEDIAN_FILLED,
    MIN_HISTORY,
    feature_medians,
    fill_from_current,
    fill_with_medians,
    latest_n,
    raw_features,
)
from wattline.operators.scaling import (
    complete_flag,
    exact_mean,
    feature_moments_wide,
    standardize_columns,
    standardize_with,
    to_vector,
    zscore,
)
from wattline.sources.load_table import reading_order

Z_FEATURES = tuple(f"z_{c}" for c in FEATURES)
HOLDOUT_DAYS = 14
SEED = 42
# Part of a saved model's key: raise it when training changes, so that older models are not reused.
TRAINING_VERSION = 3
# Training runs hundreds of short jobs over all rows; so many rows are worth a task.
ROWS_PER_TASK = 250_000


# ---------------------------------------------------------------- fixed ensemble

def fixed_ensemble(z_lag_1: Column, z_hour_of_day: Column, z_avg_4: Column) -> Column:
    """An invented two-tree ensemble over z-scores, used as an exact test scorer."""
    tree_1 = F.when(z_lag_1 <= 0.25, F.lit(1100.0)).otherwise(F.lit(1300.0))
    tree_2 = (F.when(z_hour_of_day <= 0.5, F.lit(-50.0))
              .when(z_avg_4 <= 1.25, F.lit(25.0))
              .otherwise(F.lit(85.0)))
    return tree_1 + F.lit(0.1) * tree_2


def score_fixed_ensemble(features: DataFrame, keys: Sequence[str] = ("load_id", "area", "ts")) -> DataFrame:
    """Score feature rows with :func:`fixed_ensemble` after per-area standardization.

    Statistics are over the area's feature rows; rows with a missing feature
    are not scored.
    """
    z = standardize_columns(features)
    return z.where(complete_flag()).select(
        *keys, fixed_ensemble(F.col("z_lag_1"), F.col("z_hour_of_day"), F.col("z_avg_4")).alias("prediction")
    )


# ---------------------------------------------------------------- training

@dataclass(frozen=True)
class TrainedModel:
    """A trained next-hour model and the statistics it needs at scoring time."""

    model: GBTRegressionModel
    medians: DataFrame  # area, median_<c> for the imputed columns (training rows)
    moments: DataFrame  # area, mean_<c>, std_<c> for features and mw (training rows)

    def save(self, path: str) -> None:
        """Write model, medians and moments under ``path``."""
        self.model.write().overwrite().save(f"{path}/model")
        self.medians.write.mode("overwrite").parquet(f"{path}/medians")
        self.moments.write.mode("overwrite").parquet(f"{path}/moments")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "TrainedModel":
        """Read what :meth:`save` wrote; the model is read once."""
        return TrainedModel(
            GBTRegressionModel.load(f"{path}/model"),
            spark.read.parquet(f"{path}/medians"),
            spark.read.parquet(f"{path}/moments"),
        )


def with_next_hour_label(raw: DataFrame, oldest_first: Sequence[Column] | None = None) -> DataFrame:
    """Add ``label``: the next row's load when that row is exactly one hour later."""
    order = list(oldest_first) if oldest_first is not None else reading_order()
    w = Window.partitionBy("area").orderBy(*order)
    nxt_ts = F.lead("ts", 1).over(w)
    nxt_mw = F.lead("mw", 1).over(w)
    return raw.withColumn(
        "label", F.when(nxt_ts == F.col("ts") + F.expr("INTERVAL 1 HOUR"), nxt_mw)
    )


def with_hourly_change(rows: DataFrame) -> DataFrame:
    """Add ``_abs_change``, |load - previous load|, the input of :func:`load_scale`."""
    return rows.withColumn("_abs_change", F.abs(F.col("mw") - F.col("lag_1")))


def load_scale() -> Column:
    """An area's typical hourly change: lower median of ``_abs_change``.

    Use as an aggregate or as a window over the area.  Unlike the standard
    deviation it ignores rare spikes of a hundred times the load.
    """
    return lower_median("_abs_change")


def _anchor() -> Column:
    # The load the forecast is a correction of: the row's own load, else its 4-row mean.
    return F.coalesce(F.col("mw"), F.col("avg_4"))


def _unit(std: Column) -> Column:
    return F.when(std != 0, std).otherwise(F.lit(1.0))


def _target(label: Column, anchor: Column, std: Column) -> Column:
    return F.asinh((label - anchor) / _unit(std))


def _from_target(pred: Column, anchor: Column, std: Column) -> Column:
    return anchor + F.sinh(pred) * _unit(std)


def prepare_for_model(features: DataFrame, moments: DataFrame) -> DataFrame:
    """Standardize features with saved moments and add the model vector and scale columns."""
    z = standardize_with(features.join(moments.select("area", "mean_mw", "scale_mw"), "area"), moments.drop("mean_mw", "scale_mw"))
    return z.withColumn("features", to_vector(F.array(*[F.col(c) for c in Z_FEATURES])))


def split_time(readings: DataFrame, holdout_days: int = HOLDOUT_DAYS) -> Column:
    """Start of the holdout: the data's latest time minus ``holdout_days`` times 24 hours.

    The one value that reaches the driver is a number, so no time zone of the driver can shift it.
    """
    latest = readings.agg(F.unix_micros(F.max("ts"))).first()[0]
    return F.timestamp_micros(F.lit((latest or 0) - holdout_days * 86_400_000_000))


def training_rows(raw: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Model rows of all usable ``raw`` rows, and the medians and moments of those marked ``_train``.

    ``raw`` has features before imputation, ``label`` and ``_train``.  Rows that lack a
    label, or a feature after imputation, are not used.
    """
    # The per-area statistics are written once (reliable checkpoints), so the
    # model rows and the saved copies read them instead of recomputing them.
    medians = feature_medians(raw.where("_train")).where(
        F.col(f"median_{MEDIAN_FILLED[0]}").isNotNull()).checkpoint(eager=True)
    filled = fill_with_medians(fill_from_current(raw.join(medians, "area")))
    usable = filled.where(complete_flag() & F.col("label").isNotNull())
    train_rows = usable.where("_train")
    moments = feature_moments_wide(train_rows).join(
        with_hourly_change(train_rows).groupBy("area").agg(
            exact_mean("mw").alias("mean_mw"), load_scale().alias("scale_mw")),
        "area",
    ).checkpoint(eager=True)
    prepared = prepare_for_model(usable, moments).withColumn(
        "target", _target(F.col("label"), _anchor(), F.col("scale_mw")))
    return prepared, medians, moments


def fit_trees(rows: DataFrame, max_iter: int, max_depth: int, step_size: float, seed: int = SEED,
              loss: str = "squared", min_rows: int = 100) -> GBTRegressionModel:
    """Fit boosted trees to the ``features`` and ``target`` of model rows.

    Every level of every tree is a job with a task per partition, each of which reports to the
    driver.  So the rows are dealt anew, by their number.  Their order is fixed, because split
    candidates come from a sample that depends on it.
    """
    rows = rows.select("area", "ts", "features", "target")
    parts = max(1, -(-rows.count() // ROWS_PER_TASK))
    rows = rows.repartition(parts, "area", "ts").sortWithinPartitions("area", "ts", "target").cache()
    gbt = GBTRegressor(featuresCol="features", labelCol="target", predictionCol="z_prediction",
                       maxIter=max_iter, maxDepth=max_depth, stepSize=step_size, seed=seed,
                       lossType=loss, minInstancesPerNode=min_rows)
    model = gbt.fit(rows)
    rows.unpersist()
    return model


def error_report(model: GBTRegressionModel, prepared: DataFrame) -> DataFrame:
    """``n_train, n_test, rmse_model, rmse_persistence``: errors on the rows not marked ``_train``."""
    scored = model.transform(prepared).withColumn(
        "prediction", _from_target(F.col("z_prediction"), _anchor(), F.col("scale_mw")))
    test = ~F.col("_train")
    return scored.agg(
        F.count(F.when(F.col("_train"), 1)).alias("n_train"),
        F.count(F.when(test, 1)).alias("n_test"),
        F.sqrt(F.avg(F.when(test, (F.col("prediction") - F.col("label")) ** 2))).alias("rmse_model"),
        F.sqrt(F.avg(F.when(test, (F.col("mw") - F.col("label")) ** 2))).alias("rmse_persistence"),
    )


def train_gbt(readings: DataFrame, oldest_first: Sequence[Column] | None = None,
              holdout_days: int = HOLDOUT_DAYS, max_iter: int = 30, max_depth: int = 5,
              step_size: float = 0.2, seed: int = SEED,
              loss: str = "squared", min_rows: int = 100) -> tuple[TrainedModel, DataFrame]:
    """Train a next-hour GBT over every area's full history; return it and a report.

    Rows later than the latest time minus ``holdout_days`` are held out.
    Medians and moments come from training rows only, and all other rows with
    every feature and a label train.  A leaf needs ``min_rows`` of them, so the few
    hours after a spike cannot set a correction for others.  The report has one row: ``n_train, n_test,
    rmse_model, rmse_persistence`` on the holdout, persistence being the row's
    own load (rows without one do not count there).
    """
    split = split_time(readings, holdout_days)
    raw = with_next_hour_label(raw_features(readings, oldest_first), oldest_first)
    prepared, medians, moments = training_rows(raw.withColumn("_train", F.col("ts") <= split))
    prepared = prepared.cache()
    model = fit_trees(prepared.where("_train"), max_iter=max_iter, max_depth=max_depth, step_size=step_size, seed=seed,
                      loss=loss, min_rows=min_rows)
    report = error_report(model, prepared).checkpoint(eager=True)
    prepared.unpersist()
    return TrainedModel(model, medians, moments), report


# ---------------------------------------------------------------- scoring

def score_saved_model(features: DataFrame, model: GBTRegressionModel,
                      keys: Sequence[str] = ("load_id", "area", "ts"),
                      moments: DataFrame | None = None) -> DataFrame:
    """Score feature rows; statistics per area from ``moments`` or from all the rows themselves.

    Rows with a missing feature are skipped, but what they have counts in the statistics.
    """
    if moments is None:
        g = Window.partitionBy("area")
        rows = with_hourly_change(standardize_columns(features)).select(
            "*",
            (F.sum(F.col("mw").cast("decimal(38,6)")).over(g).cast("double") / F.count("mw").over(g)).alias("mean_mw"),
            load_scale().over(g).alias("scale_mw"),
        ).where(complete_flag()).withColumn("features", to_vector(F.array(*[F.col(c) for c in Z_FEATURES])))
    else:
        rows = prepare_for_model(features.where(complete_flag()), moments)
    scored = model.transform(rows)
    return scored.select(*keys, _from_target(F.col("z_prediction"), _anchor(), F.col("scale_mw")).alias("prediction"))


def newest_feature_rows(readings: DataFrame, medians: DataFrame,
                        oldest_first: Sequence[Column] | None = None,
                        newest_first: Sequence[Column] | None = None) -> DataFrame:
    """Each area's newest row with features imputed by saved medians.

    Only the newest 169 rows matter for the newest row's lags and means, so
    only those are kept (a per-area group limit before the shuffle) instead
    of windowing the full history.
    """
    newest = list(newest_first) if newest_first is not None else reading_order(descending=True)
    tail = latest_n(readings, MIN_HISTORY, newest)
    raw = raw_features(tail, oldest_first)
    last = F.row_number().over(Window.partitionBy("area").orderBy(*newest))
    rows = raw.withColumn("_last", last).where(F.col("_last") == 1).drop("_last")
    return fill_with_medians(fill_from_current(rows.join(medians, "area")))


def area_forecast_accuracy(readings: DataFrame, trained: TrainedModel,
                           oldest_first: Sequence[Column] | None = None,
                           holdout_days: int = HOLDOUT_DAYS) -> DataFrame:
    """``area, n_test, rmse_model, rmse_persistence`` on the holdout, per area.

    The holdout rows and their features are those :func:`train_gbt` scores
    for its pooled report (same split, saved medians and moments), so the
    per-area counts add up to its ``n_test`` and the squared errors pool to
    its two figures.  Features use the full history; only the scored rows are
    restricted to the holdout, after the per-area windows.
    """
    split = split_time(readings, holdout_days)
    raw = with_next_hour_label(raw_features(readings, oldest_first), oldest_first)
    held = raw.where(F.col("ts") > split)
    filled = fill_with_medians(fill_from_current(held.join(trained.medians, "area")))
    usable = filled.where(complete_flag() & F.col("label").isNotNull())
    scored = score_saved_model(usable, trained.model, keys=("area", "mw", "label"), moments=trained.moments)
    return scored.groupBy("area").agg(
        F.count(F.lit(1)).alias("n_test"),
        F.sqrt(F.avg((F.col("prediction") - F.col("label")) ** 2)).alias("rmse_model"),
        F.sqrt(F.avg((F.col("mw") - F.col("label")) ** 2)).alias("rmse_persistence"),
    )


def next_hour_forecast(readings: DataFrame, trained: TrainedModel,
                       oldest_first: Sequence[Column] | None = None,
                       newest_first: Sequence[Column] | None = None) -> DataFrame:
    """``area, ts, prediction``: forecast of the hour after each area's newest reading."""
    newest = newest_feature_rows(readings, trained.medians, oldest_first, newest_first)
    scored = score_saved_model(newest, trained.model, keys=("area", "ts"), moments=trained.moments)
    return scored.select("area", (F.col("ts") + F.expr("INTERVAL 1 HOUR")).alias("ts"), "prediction")


def model_trees(model: GBTRegressionModel) -> list[tuple[int, float, int, int]]:
    """``(tree, weight, depth, nodes)`` of each tree of a loaded model."""
    return [(i, float(w), t.depth, t.numNodes)
            for i, (t, w) in enumerate(zip(model.trees, model.treeWeights))]
