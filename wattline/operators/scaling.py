"""Feature vectors and per-area standardization.

MLlib's ``StandardScaler`` fits one set of statistics for the whole input;
load levels differ by orders of magnitude between areas, so statistics here
are grouped by area with SQL aggregates.  Means are exact (decimal sums);
a zero or undefined deviation gives a z-score of 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions.numbers import LOAD_DECIMAL
from wattline.operators.features import FEATURES


def exact_mean(c: str | Column) -> Column:
    """Mean of the non-null values, summed exactly in decimal."""
    col = F.col(c) if isinstance(c, str) else c
    return F.sum(col.cast(LOAD_DECIMAL)).cast("double") / F.count(col)


def zscore(x: Column, mean: Column, std: Column) -> Column:
    """(x - mean) / std, 0 where std is 0 or null; null when x is null."""
    return F.when(x.isNull(), F.lit(None).cast("double")).when(
        std.isNotNull() & (std != 0), (x - mean) / std
    ).otherwise(F.lit(0.0))


def feature_moments_wide(features: DataFrame, columns: Sequence[str] = FEATURES) -> DataFrame:
    """One row per area: ``mean_<c>`` and ``std_<c>`` (sample) of each feature."""
    aggs = []
    for c in columns:
        aggs += [exact_mean(c).alias(f"mean_{c}"), F.stddev_samp(c).alias(f"std_{c}")]
    return features.groupBy("area").agg(*aggs)


def feature_moments(features: DataFrame, columns: Sequence[str] = FEATURES) -> DataFrame:
    """``area, feature, mean, std``: one row per area and feature."""
    wide = feature_moments_wide(features, columns)
    pairs = [F.struct(F.lit(c).alias("feature"), F.col(f"mean_{c}").alias("mean"),
                      F.col(f"std_{c}").alias("std")) for c in columns]
    return wide.select("area", F.explode(F.array(*pairs)).alias("m")).select(
        "area", "m.feature", "m.mean", "m.std"
    )


def standardize_columns(features: DataFrame, columns: Sequence[str] = FEATURES,
                        prefix: str = "z_") -> DataFrame:
    """Add ``z_<c>`` per feature, standardized over the area's rows.

    The statistics are window aggregates over ``area``; after the feature
    windows the data is already partitioned by area, so no shuffle is added.
    """
    g = Window.partitionBy("area")
    zs = []
    for c in columns:
        mean = (F.sum(F.col(c).cast(LOAD_DECIMAL)).over(g).cast("double") / F.count(c).over(g))
        std = F.stddev_samp(c).over(g)
        zs.append(zscore(F.col(c), mean, std).alias(f"{prefix}{c}"))
    return features.select("*", *zs)


def standardize_with(features: DataFrame, moments_wide: DataFrame,
                     columns: Sequence[str] = FEATURES, prefix: str = "z_") -> DataFrame:
    """Add ``z_<c>`` using saved per-area statistics (``mean_<c>``, ``std_<c>``)."""
    joined = features.join(moments_wide, "area")
    zs = [zscore(F.col(c), F.col(f"mean_{c}"), F.col(f"std_{c}")).alias(f"{prefix}{c}")
          for c in columns]
    stats = [f"{k}_{c}" for c in columns for k in ("mean", "std")]
    return joined.select("*", *zs).drop(*stats)


def complete_flag(columns: Sequence[str] = FEATURES) -> Column:
    """True when no feature is null or NaN."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))
    return cond


def feature_array(columns: Sequence[str] = FEATURES) -> Column:
    """The features as ``array<double>`` in model order."""
    return F.array(*[F.col(c).cast("double") for c in columns])


def assemble_features(features: DataFrame, keys: Sequence[str] = ("load_id", "area"),
                      columns: Sequence[str] = FEATURES, strict: bool = False,
                      out: str = "features") -> DataFrame:
    """``keys, features``: the ten features of each complete row as an array.

    Rows with a null or NaN feature are skipped (see :func:`incomplete_rows`);
    with ``strict`` the query fails on the first such row instead.
    """
    ok = complete_flag(columns)
    if strict:
        rows = features.where(F.when(ok, F.lit(True)).otherwise(
            F.raise_error(F.lit("feature row with a missing value"))))
    else:
        rows = features.where(ok)
    return rows.select(*keys, feature_array(columns).alias(out))


def incomplete_rows(features: DataFrame, keys: Sequence[str] = ("load_id", "area"),
                    columns: Sequence[str] = FEATURES) -> DataFrame:
    """The rows :func:`assemble_features` skips, with the names of their missing features."""
    missing = F.filter(
        F.array(*[F.when(F.col(c).isNull() | F.isnan(F.col(c).cast("double")), F.lit(c))
                  for c in columns]),
        lambda x: x.isNotNull(),
    )
    return features.where(~complete_flag(columns)).select(*keys, missing.alias("missing"))


def standardize_arrays(vectors: DataFrame, col: str = "features", out: str = "scaled",
                       width: int = len(FEATURES)) -> DataFrame:
    """Standardize each array position per area: (x - mean) / sample std, 0 if std is 0."""
    g = Window.partitionBy("area")
    parts = []
    for i in range(width):
        x = F.col(col)[i]
        mean = F.sum(x.cast(LOAD_DECIMAL)).over(g).cast("double") / F.count(x).over(g)
        parts.append(zscore(x, mean, F.stddev_samp(x).over(g)))
    return vectors.select("*", F.array(*parts).alias(out))


def to_vector(c: str | Column) -> Column:
    """An ``array<double>`` column as an MLlib dense vector."""
    return array_to_vector(F.col(c) if isinstance(c, str) else c)
