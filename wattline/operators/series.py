"""Per-area series operators: newest readings, ordering, latest time, 24-hour tail.

Input is a readings table ``area, ts, mw`` plus optional tie-break columns;
every operator works on all areas at once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions import cutoff_before, nan_to_null
from wattline.functions.numbers import LOAD_DECIMAL
from wattline.sources.load_table import reading_order

DEFAULT_WORKING_SET = 392
DEFAULT_TAIL_HOURS = 24


def latest_n(readings: DataFrame, n: int | None = DEFAULT_WORKING_SET,
             newest_first: Sequence[Column] | None = None) -> DataFrame:
    """Each area's newest ``n`` rows (all when fewer, all rows when ``n`` is None).

    ``row_number() <= n`` lets Spark insert a per-partition group limit before
    the shuffle, so at most ``n`` rows per area and input partition move.
    """
    if n is None:
        return readings
    order = list(newest_first) if newest_first is not None else reading_order(descending=True)
    rank = F.row_number().over(Window.partitionBy("area").orderBy(*order))
    return readings.withColumn("_rank", rank).where(F.col("_rank") <= n).drop("_rank")


def sort_chronological(readings: DataFrame, oldest_first: Sequence[Column] | None = None) -> DataFrame:
    """All rows ordered by area and time, with ``seq`` the 1-based position in the area."""
    order = list(oldest_first) if oldest_first is not None else reading_order()
    seq = F.row_number().over(Window.partitionBy("area").orderBy(*order))
    return readings.withColumn("seq", seq.cast("int")).orderBy(F.col("area"), *order)


def latest_timestamp(readings: DataFrame) -> DataFrame:
    """``area, latest``: the newest start time of each area (partial aggregation first)."""
    return readings.groupBy("area").agg(F.max("ts").alias("latest"))


def cutoff_timestamp(readings: DataFrame, hours: int = DEFAULT_TAIL_HOURS) -> DataFrame:
    """``area, latest, cutoff``: cutoff is exactly ``hours`` hours before latest."""
    return latest_timestamp(readings).withColumn("cutoff", cutoff_before("latest", hours))


def filter_after_cutoff(readings: DataFrame, cutoff: dt.datetime | Column) -> DataFrame:
    """Rows strictly later than ``cutoff`` (an aware datetime or a column)."""
    bound = F.lit(cutoff) if isinstance(cutoff, dt.datetime) else cutoff
    return readings.where(F.col("ts") > bound)


def project_series(readings: DataFrame, keys: Sequence[str] = ("load_id",)) -> DataFrame:
    """``keys, area, time, MW``: the series shape, named whatever the case setting."""
    return readings.select(*keys, "area", F.col("ts").alias("time"), F.col("mw").alias("MW"))


def trailing_hours(readings: DataFrame, hours: int = DEFAULT_TAIL_HOURS, latest: DataFrame | None = None) -> DataFrame:
    """Rows of each area with ``ts`` in ``(latest - hours, latest]``, per-area latest.

    With ``latest``, a stored table of :func:`latest_timestamp`, a long history is
    only filtered.  Without it the latest time is a window maximum over the area,
    which reads the input once but shuffles it: right for series that cost more to
    derive than to move.
    """
    if latest is not None:
        kept = readings.join(latest.withColumnRenamed("latest", "_latest"), "area")
        return kept.where(F.col("ts") > cutoff_before("_latest", hours)).select(*readings.columns)
    newest = F.max("ts").over(Window.partitionBy("area"))
    return readings.withColumn("_cutoff", cutoff_before(newest, hours)) \
        .where(F.col("ts") > F.col("_cutoff")).drop("_cutoff")


def trailing_demand(readings: DataFrame, hours: int = DEFAULT_TAIL_HOURS,
                    keys: Sequence[str] = ("load_id",), latest: DataFrame | None = None) -> DataFrame:
    """The trailing ``hours`` of each area as ``keys, area, time, MW``."""
    return project_series(trailing_hours(readings, hours, latest), keys)


def first_reading_time(series: DataFrame) -> DataFrame:
    """``area, first_time``: the earliest ``time`` of each area's series rows."""
    return series.groupBy("area").agg(F.min("time").alias("first_time"))


def regularize_hourly(readings: DataFrame) -> DataFrame:
    """Put each area's readings on a gap-free hourly grid: ``area, ts, mw, n_rows``.

    Hours run from the area's first to its last reading.  ``mw`` is the mean
    of the non-null loads at that hour (repeats averaged, summed exactly) and
    null for a gap; ``n_rows`` counts the readings, 0 for a gap.  Gap hours
    are generated between consecutive hours of an area in one pass.
    """
    from wattline.operators.meter_load import fill_hour_gaps

    hourly = readings.groupBy("area", "ts").agg(
        F.sum(nan_to_null("mw").cast(LOAD_DECIMAL)).alias("_sum"),
        F.count(nan_to_null("mw")).alias("_cnt"),
        F.count(F.lit(1)).cast("int").alias("n_rows"),
    ).select(
        "area",
        "ts",
        F.when(F.col("_cnt") > 0, F.col("_sum").cast("double") / F.col("_cnt")).alias("mw"),
        "n_rows",
    )
    return fill_hour_gaps(hourly, {"mw": None, "n_rows": 0})
