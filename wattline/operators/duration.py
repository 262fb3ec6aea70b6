"""Load duration curves from daily summaries.

A summary is a quantile sketch of one area's loads of one UTC day.  Summaries merge, so
the curve of any period of whole days comes from them, without the readings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.functions import utc_date

# A sketch of this size keeps up to about a month of hours as they are; beyond that,
# ranks are off by less than half a percent, however long the period.
SKETCH_SIZE = 1000
EXCEED_PERCENT = tuple(range(0, 101, 5))

SUMMARY_SCHEMA = "area string, day date, n_hours long, loads binary"


def daily_summaries(loads: DataFrame) -> DataFrame:
    """``area, day, n_hours, loads``: a sketch of the finite loads of each area and UTC day."""
    finite = loads.where(F.abs("mw") < float("inf"))
    return finite.groupBy("area", utc_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_hours"), F.kll_sketch_agg_double("mw", F.lit(SKETCH_SIZE)).alias("loads"))


def duration_curves(summaries: DataFrame, period: Column, percents: Sequence[int] = EXCEED_PERCENT) -> DataFrame:
    """``area, period, exceed_pct, n_hours, mw``: the load exceeded for a share of each period's hours.

    ``period`` names the period of each ``day``.  The curve's ends are the exact highest
    and lowest loads.
    """
    merged = summaries.groupBy("area", period.alias("period")).agg(
        F.sum("n_hours").alias("n_hours"), F.kll_merge_agg_double("loads", F.lit(SKETCH_SIZE)).alias("loads"))
    ranks = F.array(*[F.lit(1 - p / 100) for p in percents])
    points = F.arrays_zip(F.array(*[F.lit(p) for p in percents]).alias("exceed_pct"), F.kll_sketch_get_quantile_double("loads", ranks).alias("mw"))
    return merged.select("area", "period", "n_hours", F.inline(points).alias("exceed_pct", "mw")).select("area", "period", "exceed_pct", "n_hours", "mw")
