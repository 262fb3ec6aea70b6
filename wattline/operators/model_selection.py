"""Choosing the next-hour model's settings without touching its holdout.

Settings are tried on successive weeks before the holdout, each time with a model and
statistics that know only what came before the week.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.operators.features import raw_features
from wattline.operators.forecast import HOLDOUT_DAYS, TrainedModel, error_report, fit_trees, split_time, training_rows, with_next_hour_label


@dataclass(frozen=True)
class TreeSettings:
    """How many trees are boosted, how deep they are, and how much each one adds."""

    max_iter: int
    max_depth: int
    step_size: float


# A few deep trees against more shallow ones.
CANDIDATES = (TreeSettings(8, 5, 0.3), TreeSettings(16, 3, 0.3))
FOLDS = 3
FOLD_HOURS = 168

REPORT_SCHEMA = "candidate int, fold int, n_train long, n_valid long, rmse_model double, rmse_persistence double"


def select_model(readings: DataFrame, candidates: Sequence[TreeSettings] = CANDIDATES, folds: int = FOLDS,
                 oldest_first: Sequence[Column] | None = None, holdout_days: int = HOLDOUT_DAYS) -> tuple[TrainedModel, DataFrame]:
    """The best candidate refitted on all rows up to the holdout, and a report of all.

    Fold ``k`` of ``folds`` validates on the ``k``-th of the last weeks before the
    holdout and trains on everything earlier; medians and scaling come from its training
    rows alone.  The report has ``candidate, fold, n_train, n_valid, rmse_model,
    rmse_persistence, selected``; the lowest mean error over the folds wins.
    """
    spark = readings.sparkSession
    holdout = split_time(readings, holdout_days)
    raw = with_next_hour_label(raw_features(readings, oldest_first), oldest_first).where(F.col("ts") <= holdout).checkpoint()
    results = []
    for fold in range(1, folds + 1):
        start, end = (holdout - F.make_dt_interval(hours=F.lit((folds + 1 - fold - done) * FOLD_HOURS)) for done in (0, 1))
        prepared, _, _ = training_rows(raw.where(F.col("ts") <= end).withColumn("_train", F.col("ts") <= start))
        prepared = prepared.cache()
        for number, settings in enumerate(candidates, 1):
            if prepared.where("_train").isEmpty():
                results.append((number, fold, 0, prepared.count(), None, None))
                continue
            model = fit_trees(prepared.where("_train"), **asdict(settings))
            results.append((number, fold, *error_report(model, prepared).first()))
        prepared.unpersist()
    errors = {n: sum(r[4] if r[4] is not None else float("inf") for r in results if r[0] == n) for n in range(1, len(candidates) + 1)}
    best = min(errors, key=lambda n: (errors[n], n))
    prepared, medians, moments = training_rows(raw.withColumn("_train", F.lit(True)))
    trained = TrainedModel(fit_trees(prepared, **asdict(candidates[best - 1])), medians, moments)
    report = spark.createDataFrame(results, REPORT_SCHEMA).withColumn("selected", F.col("candidate") == best)
    return trained, report
