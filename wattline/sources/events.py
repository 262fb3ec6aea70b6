"""Hourly load series from a generic event stream.

Any stream of typed, valued events becomes a set of hourly series: the event
type plays the area and the hourly sum of values the load.  Useful for
running the feature and forecasting operators on non-metering data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

EVENT_VALUE_DECIMAL = "decimal(38,2)"


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """Read the event table (``ts`` is a wall time without zone, read as UTC)."""
    return spark.read.parquet(path)


def _hour_instant(ts_ntz: str) -> F.Column:
    # The stored wall time, truncated to the hour and read as UTC.
    c = F.col(ts_ntz)
    return F.make_timestamp(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c),
                            F.lit(0), F.lit(0), F.lit("UTC"))


def hourly_event_load(events: DataFrame) -> DataFrame:
    """``area, ts, mw``: per event type and hour, the exact sum of values.

    Each value is rounded half away from zero to cents and summed in decimal.
    Null, NaN and infinite values are ignored; an hour with only ignored
    values has null load.  Rows without a type or time are left out.
    """
    v = F.col("value")
    finite = F.when(~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))), v)
    return events.where(F.col("event_type").isNotNull() & F.col("ts").isNotNull()).groupBy(
        F.col("event_type").alias("area"), _hour_instant("ts").alias("ts")
    ).agg(F.sum(F.round(finite, 2).cast(EVENT_VALUE_DECIMAL)).cast("double").alias("mw"))


def dense_event_load(hourly: DataFrame) -> DataFrame:
    """Every area on every hour from the overall first to last hour; missing hours 0.

    The grid is generated per area from the global bounds, which are taken
    over the one-row-per-area table, not over the events.
    """
    per_area = hourly.groupBy("area").agg(F.min("ts").alias("lo"), F.max("ts").alias("hi"))
    everyone = Window.partitionBy()
    bounds = per_area.select("area", F.min("lo").over(everyone).alias("lo"),
                             F.max("hi").over(everyone).alias("hi"))
    grid = bounds.select("area", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("ts"))
    joined = grid.join(hourly.withColumn("_present", F.lit(True)), ["area", "ts"], "left")
    return joined.select(
        "area", "ts",
        F.when(F.col("_present").isNull(), F.lit(0.0)).otherwise(F.col("mw")).alias("mw"),
    )
