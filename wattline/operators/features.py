"""The ten model features of an hourly load series, with imputation.

Feature order is fixed, since a saved model depends on it: five UTC calendar
fields, three row lags and two trailing means.  Lags count rows, not hours,
and the means include the current load; callers who want clock lags put the
series on an hourly grid first (:func:`wattline.operators.series.regularize_hourly`).

Everything is a window over one specification, ``partitionBy(area)`` ordered
oldest first, so the whole table costs one shuffle on ``area`` and one sort.
Trailing means come from running decimal sums (linear in the series length
and exact), not from re-summing each frame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions import day_of_week, hour_of_day, is_weekend, month_of_year, week_of_year
from wattline.functions.numbers import LOAD_DECIMAL
from wattline.operators.series import DEFAULT_WORKING_SET, latest_n
from wattline.sources.load_table import reading_order

CALENDAR_FEATURES = ("hour_of_day", "day_of_week", "month_of_year", "week_of_year", "is_weekend")
LAG_FEATURES = ("lag_1", "lag_24", "lag_168")
MEAN_FEATURES = ("avg_4", "avg_169")
FEATURES = CALENDAR_FEATURES + LAG_FEATURES + MEAN_FEATURES
# Features imputed with the area's lower median; lag_1 takes the row's own load.
MEDIAN_FILLED = ("lag_24", "lag_168", "avg_4", "avg_169")

LAGS = {"lag_1": 1, "lag_24": 24, "lag_168": 168}
# Trailing-mean widths in rows, the current row included.
MEAN_WIDTHS = {"avg_4": 4, "avg_169": 169}

# Fewest rows for which the week lag has a value, so that every imputed
# feature has a median.
MIN_HISTORY = 169


def _order(oldest_first: Sequence[Column] | None) -> list[Column]:
    return list(oldest_first) if oldest_first is not None else reading_order()


def calendar_features(series: DataFrame) -> DataFrame:
    """Add the five UTC calendar fields of ``ts``."""
    return series.select(
        "*",
        hour_of_day("ts").alias("hour_of_day"),
        day_of_week("ts").alias("day_of_week"),
        month_of_year("ts").alias("month_of_year"),
        week_of_year("ts").alias("week_of_year"),
        is_weekend("ts").alias("is_weekend"),
    )


def lag_features(series: DataFrame, oldest_first: Sequence[Column] | None = None,
                 lags: dict[str, int] = LAGS) -> DataFrame:
    """Add ``lag_k``: the load ``k`` rows earlier in the area; null before the start."""
    w = Window.partitionBy("area").orderBy(*_order(oldest_first))
    return series.select("*", *[F.lag("mw", k).over(w).alias(name) for name, k in lags.items()])


def mean_features(series: DataFrame, oldest_first: Sequence[Column] | None = None,
                  widths: dict[str, int] = MEAN_WIDTHS) -> DataFrame:
    """Add trailing means of the non-null loads over ``width`` rows ending at each row.

    Running sums and counts are taken once; the frame sum of width ``k`` is the
    running sum minus the running sum ``k`` rows back.  Sums are decimal, so
    the mean is exact before its final division; null when the frame holds no
    load.
    """
    w = Window.partitionBy("area").orderBy(*_order(oldest_first))
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    load = F.coalesce(F.col("mw").cast(LOAD_DECIMAL), F.lit(0).cast(LOAD_DECIMAL))
    with_running = series.select(
        "*",
        F.sum(load).over(running).alias("_run_sum"),
        F.count("mw").over(running).alias("_run_cnt"),
    )
    means = []
    for name, k in widths.items():
        frame_sum = F.col("_run_sum") - F.coalesce(F.lag("_run_sum", k).over(w), F.lit(0))
        frame_cnt = F.col("_run_cnt") - F.coalesce(F.lag("_run_cnt", k).over(w), F.lit(0))
        means.append(F.when(frame_cnt > 0, frame_sum.cast("double") / frame_cnt).alias(name))
    return with_running.select("*", *means).drop("_run_sum", "_run_cnt")


def lower_median(c: str) -> Column:
    """Lower median of the non-null values: position ceil(k/2) of k sorted values.

    A discrete percentile, so the result is always one of the values (1, 2, 3,
    4 gives 2); null when there is none.
    """
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY `{c}`)")


def raw_features(series: DataFrame, oldest_first: Sequence[Column] | None = None) -> DataFrame:
    """Calendar fields, lags and trailing means, before any imputation."""
    return mean_features(lag_features(calendar_features(series), oldest_first), oldest_first)


def feature_medians(raw: DataFrame, columns: Sequence[str] = MEDIAN_FILLED) -> DataFrame:
    """One row per area: the lower median of each column over the area's rows."""
    return raw.groupBy("area").agg(*[lower_median(c).alias(f"median_{c}") for c in columns])


def add_median_columns(raw: DataFrame, columns: Sequence[str] = MEDIAN_FILLED) -> DataFrame:
    """Add ``median_<c>`` for each column as a window over the area.

    It reuses the partitioning and sort already in place for the lags, so it
    adds no shuffle.
    """
    g = Window.partitionBy("area")
    return raw.select("*", *[lower_median(c).over(g).alias(f"median_{c}") for c in columns])


def fill_from_current(df: DataFrame) -> DataFrame:
    """A null ``lag_1`` takes the row's own load."""
    return df.withColumn("lag_1", F.coalesce("lag_1", "mw"))


def fill_with_medians(df: DataFrame, columns: Sequence[str] = MEDIAN_FILLED) -> DataFrame:
    """Null or NaN values of each column take the ``median_<c>`` column beside them."""
    filled = {c: F.coalesce(F.nanvl(F.col(c), F.lit(None).cast("double")), F.col(f"median_{c}"))
              for c in columns}
    return df.withColumns(filled)


def ready_flag(columns: Sequence[str] = MEDIAN_FILLED) -> Column:
    """True when every imputation median is present."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(f"median_{c}").isNotNull()
    return cond


def imputed_with_readiness(series: DataFrame, n: int | None = DEFAULT_WORKING_SET,
                           oldest_first: Sequence[Column] | None = None,
                           newest_first: Sequence[Column] | None = None) -> DataFrame:
    """Feature rows of each area's newest ``n`` rows, imputed, with a ``_ready`` flag.

    ``n=None`` uses the whole history.  Medians are taken over the same rows
    the features are computed on.
    """
    working = latest_n(series, n, newest_first)
    raw = raw_features(working, oldest_first)
    with_medians = add_median_columns(raw)
    filled = fill_with_medians(fill_from_current(with_medians))
    return filled.withColumn("_ready", ready_flag()).drop(*[f"median_{c}" for c in MEDIAN_FILLED])


def feature_table(series: DataFrame, n: int | None = DEFAULT_WORKING_SET,
                  oldest_first: Sequence[Column] | None = None,
                  newest_first: Sequence[Column] | None = None,
                  strict: bool = False) -> DataFrame:
    """Imputed feature rows of every area with enough history.

    Areas whose working set lacks a value for some imputed feature (fewer
    than 169 rows leaves the week lag empty) are left out; with ``strict`` the
    query fails on them instead.  :func:`history_check` reports them.
    """
    rows = imputed_with_readiness(series, n, oldest_first, newest_first)
    if strict:
        rows = rows.where(
            F.when(F.col("_ready"), F.lit(True)).otherwise(
                F.raise_error(F.concat(F.lit("not enough history for area "), F.col("area")))
            )
        )
    else:
        rows = rows.where(F.col("_ready"))
    return rows.drop("_ready")


def working_set_medians(series: DataFrame, n: int | None = DEFAULT_WORKING_SET,
                        oldest_first: Sequence[Column] | None = None,
                        newest_first: Sequence[Column] | None = None) -> DataFrame:
    """``area, median_lag_24, median_lag_168, median_avg_4, median_avg_169, n_rows``."""
    raw = raw_features(latest_n(series, n, newest_first), oldest_first)
    return raw.groupBy("area").agg(
        *[lower_median(c).alias(f"median_{c}") for c in MEDIAN_FILLED],
        F.count(F.lit(1)).cast("int").alias("n_rows"),
    )


def history_check(series: DataFrame, n: int | None = DEFAULT_WORKING_SET,
                  oldest_first: Sequence[Column] | None = None,
                  newest_first: Sequence[Column] | None = None) -> DataFrame:
    """``area, n_rows, ready``: whether each area's working set can be imputed."""
    return working_set_medians(series, n, oldest_first, newest_first).select(
        "area", "n_rows", ready_flag().alias("ready")
    )


def approx_feature_medians(series: DataFrame, oldest_first: Sequence[Column] | None = None,
                           accuracy: int = 10000) -> DataFrame:
    """Approximate lower medians of the imputed columns over each area's full history.

    ``percentile_approx`` keeps a bounded sketch per area, so memory does not
    grow with history; its rank error is at most count / ``accuracy``.
    """
    raw = raw_features(series, oldest_first)
    return raw.groupBy("area").agg(
        *[F.percentile_approx(c, 0.5, accuracy).alias(f"median_{c}") for c in MEDIAN_FILLED]
    )
