"""Plausible meter readings without short gaps, and the longer gaps that remain.

A telemetry feed now and then sends a load a hundred times too large, or nothing for
an hour or two.  Either would distort an area's load, so readings beyond what their
meter can carry are set aside, and short gaps get estimates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions import utc_date
from wattline.operators.incremental import DAY_COLUMN

# A load may exceed its meter's rated capacity by this factor.
CAPACITY_FACTOR = 3.0
# Readings at most so many hours apart have their gap filled.
LONGEST_FILLED_HOURS = 4

CLEAN_SCHEMA = "meter_id long, ts timestamp, area string, mw double, estimated boolean"

_HOUR = 3_600_000_000


def implausible(mw: Column, capacity: Column, factor: float = CAPACITY_FACTOR) -> Column:
    """Whether a load is infinite or beyond ``factor`` times the capacity; an unknown capacity sets no limit."""
    beyond = ~F.isnan(capacity) & (F.abs(mw) > factor * capacity)
    return (F.abs(mw) == float("inf")) | F.coalesce(beyond, F.lit(False))


def clean_readings(current: DataFrame, meters: DataFrame, factor: float = CAPACITY_FACTOR,
                   longest_hours: int = LONGEST_FILLED_HOURS) -> DataFrame:
    """Current readings with estimates in short gaps: ``meter_id, ts, area, mw, estimated, reading_id, quarantined``.

    ``quarantined`` marks implausible readings; they take no part in estimates.
    Readings without a load are left out.  Between two neighbouring plausible readings
    of a meter at most ``longest_hours`` apart, each full hour after the first gets a
    load on the straight line between them, and the first one's area.

    Both kinds come from one pass: neighbours are found within each kind, over one
    shuffle by meter, or none if ``current`` has each meter's readings together.  A meter has at most one reading per time, so its share of a task
    is bounded by the time covered.
    """
    rated = current.where(F.col("mw").isNotNull()).join(meters.select("meter_id", "capacity_mw"), "meter_id", "left")
    flagged = rated.withColumn("quarantined", implausible(F.col("mw"), F.col("capacity_mw"), factor))
    following = F.lead(F.struct("ts", "mw")).over(Window.partitionBy("meter_id", "quarantined").orderBy("ts"))
    start, end = F.unix_micros("ts"), F.unix_micros("_next.ts")
    one_hour = F.expr("INTERVAL 1 HOUR")
    short = ~F.col("quarantined") & (end - start > _HOUR) & (end - start <= longest_hours * _HOUR)
    hours = F.when(short, F.sequence(F.col("ts") + one_hour, F.col("_next.ts") - F.expr("INTERVAL 1 MICROSECOND"), one_hour))

    def estimate(ts: Column) -> Column:
        mw = F.col("mw") + (F.col("_next.mw") - F.col("mw")) * ((F.unix_micros(ts) - start) / (end - start))
        return F.struct(ts.alias("ts"), mw.alias("mw"), F.lit(True).alias("estimated"), F.lit(None).cast("long").alias("reading_id"))

    own = F.struct("ts", "mw", F.lit(False).alias("estimated"), "reading_id")
    rows = F.concat(F.array(own), F.transform(F.coalesce(hours, F.array().cast("array<timestamp>")), estimate))
    found = flagged.withColumn("_next", following).select("meter_id", "area", "quarantined", F.explode(rows).alias("r"))
    return found.select("meter_id", "r.ts", "area", "r.mw", "r.estimated", "r.reading_id", "quarantined")


def write_clean_readings(cleaned: DataFrame, path: str) -> tuple[str, str]:
    """Write readings and quarantine by interval day, in one job; return their folders."""
    cleaned.withColumn(DAY_COLUMN, utc_date("ts")).hint("rebalance", "quarantined", DAY_COLUMN) \
        .write.partitionBy("quarantined", DAY_COLUMN).parquet(path)
    return f"{path}/quarantined=false", f"{path}/quarantined=true"


def _hour_start(ts: Column) -> Column:
    # In microseconds; a whole UTC hour whatever the session's time zone.
    micros = F.unix_micros(ts)
    return micros - F.pmod(micros, F.lit(_HOUR))


def meter_outages(kept: DataFrame, meters: DataFrame) -> DataFrame:
    """Runs of hours in which a meter in service has no reading: ``meter_id, area_code, start_ts, end_ts, n_hours, ongoing``.

    ``kept`` are plausible readings.  A meter is expected to report in every whole UTC
    hour from its installation to its retirement, within the hours that the readings of
    all meters span.  ``ongoing`` runs reach the last of those hours.

    No grid of hours is made: each hour with a reading, and one made up before a
    meter's first expected hour, looks ahead to the next one.
    """
    span = kept.agg(F.min(_hour_start(F.col("ts"))), F.max(_hour_start(F.col("ts"))) + _HOUR).first()
    first, last = (F.lit(edge).cast("long") for edge in span)
    begin = F.greatest(first, -_hour_start(F.timestamp_micros(-F.unix_micros("installed_at"))))
    finish = F.least(last, _hour_start(F.col("retired_at")))
    expected = meters.select("meter_id", "area_code", begin.alias("begin"), finish.alias("finish")).where("begin < finish")
    present = kept.select("meter_id", _hour_start(F.col("ts")).alias("hour")).distinct()
    heard = present.join(expected, "meter_id").where("hour >= begin and hour < finish")
    rows = heard.unionByName(expected.withColumn("hour", F.col("begin") - _HOUR))
    following = F.lead("hour").over(Window.partitionBy("meter_id").orderBy("hour"))
    runs = rows.select("meter_id", "area_code", (F.col("hour") + _HOUR).alias("start"), F.coalesce(following, "finish").alias("end"))
    return runs.where("end > start").select(
        "meter_id", "area_code", F.timestamp_micros("start").alias("start_ts"), F.timestamp_micros("end").alias("end_ts"),
        F.expr(f"(end - start) div {_HOUR}").alias("n_hours"), (F.col("end") == last).alias("ongoing"))
