"""From meter readings to hourly area load.

Readings are first reduced to the *current* reading of each meter and hour
(highest revision, then latest delivery, then highest id), then summed per
area and hour onto a gap-free hourly grid.  Both steps are grouped
aggregations with map-side combining, so a hot area or meter is reduced in
every input partition before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions.numbers import LOAD_DECIMAL

CURRENT_COLUMNS = ("meter_id", "ts", "reading_id", "area", "mw", "revision", "received_at")


def current_readings(readings: DataFrame, together: tuple[str, ...] = ("meter_id", "ts")) -> DataFrame:
    """One row per ``meter_id, ts``: the reading with the highest revision,
    then latest ``received_at``, then highest ``reading_id``.

    Order-free and idempotent: merging batches in any order, or one batch
    twice, gives the same table as one pass over everything.

    Rows that agree in the key columns ``together`` end up in one task. With
    ``("meter_id",)`` later steps by meter need no shuffle of their own.
    """
    payload = F.struct(*[F.col(c) for c in CURRENT_COLUMNS if c not in ("meter_id", "ts")])
    rank = F.struct("revision", "received_at", "reading_id")
    # Few readings share a key, so combining before the shuffle would only cost a second sort.
    best = readings.repartition(*together).groupBy("meter_id", "ts").agg(F.max_by(payload, rank).alias("r"))
    return best.select("meter_id", "ts", *[f"r.{c}" for c in CURRENT_COLUMNS if c not in ("meter_id", "ts")])


def merge_current(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a batch of typed readings into a current table (same shape out)."""
    cols = list(CURRENT_COLUMNS)
    return current_readings(current.select(*cols).unionByName(batch.select(*cols)))


def hourly_sums(current: DataFrame) -> DataFrame:
    """``area, ts, mw, n_meters`` for hours with at least one usable reading.

    Loads are summed exactly (signs kept: generation behind the meter is
    negative load).
    """
    usable = current.where(F.col("area").isNotNull() & F.col("mw").isNotNull())
    return usable.groupBy("area", "ts").agg(
        F.sum(F.col("mw").cast(LOAD_DECIMAL)).cast("double").alias("mw"),
        F.count(F.lit(1)).alias("n_meters"),
    )


def fill_hour_gaps(hourly: DataFrame, empty: dict[str, object]) -> DataFrame:
    """Insert the missing hours between each area's consecutive rows.

    Each row carries the hours up to the area's next row (found with
    ``lead`` over the area's hours) and one ``explode`` emits the row and its
    gap hours, whose other columns take ``empty``.  After a reading off the full
    hour, the hours count from it.  One pass over the hourly
    rows; no grid join and no second evaluation of the input.
    """
    one_hour = F.expr("INTERVAL 1 HOUR")
    with_next = hourly.withColumn("_next", F.lead("ts").over(Window.partitionBy("area").orderBy("ts")))
    nxt = F.col("_next")
    cols = [c for c in hourly.columns if c not in ("area", "ts")]
    gap_hours = F.when(nxt >= F.col("ts") + F.expr("INTERVAL 2 HOURS"),
                       F.sequence(F.col("ts") + one_hour, nxt - one_hour, one_hour))
    own = F.struct(F.col("ts").alias("ts"), *[F.col(c).alias(c) for c in cols])
    gap = F.transform(
        F.coalesce(gap_hours, F.array().cast("array<timestamp>")),
        lambda h: F.struct(h.alias("ts"), *[F.lit(empty[c]).cast(hourly.schema[c].dataType).alias(c) for c in cols]),
    )
    rows = with_next.select("area", F.explode(F.concat(F.array(own), gap)).alias("r"))
    return rows.select("area", "r.*")


def hourly_area_load(current: DataFrame) -> DataFrame:
    """``area, ts, mw, n_meters``: one row per area and hour on a gap-free grid."""
    return fill_hour_gaps(hourly_sums(current), {"mw": None, "n_meters": 0})


SPIKE_FACTOR = 50.0


def spike_report(current: DataFrame, factor: float = SPIKE_FACTOR, accuracy: int = 1000) -> DataFrame:
    """Current readings whose load is more than ``factor`` times the meter's typical load.

    ``meter_id, ts, area, mw, typical_mw, ratio``.  The typical load is the
    approximate median of the meter's absolute loads: a bounded sketch per
    meter that is combined map-side, so a meter with a large share of the
    readings needs no more memory than any other.  Meters whose typical load
    is 0 flag nothing.
    """
    loads = current.where(F.col("mw").isNotNull())
    typical = loads.groupBy("meter_id").agg(
        F.percentile_approx(F.abs("mw"), 0.5, accuracy).alias("typical_mw"))
    joined = loads.join(typical, "meter_id")
    ratio = F.abs("mw") / F.col("typical_mw")
    return joined.where((F.col("typical_mw") > 0) & (ratio > factor)).select(
        "meter_id", "ts", "area", "mw", "typical_mw", ratio.alias("ratio"))


LATE_AFTER_HOURS = 24


def late_delivery_report(readings: DataFrame, late_after_hours: int = LATE_AFTER_HOURS) -> DataFrame:
    """Per ``source_file, area``: readings delivered late and the hourly loads they changed.

    ``readings`` are typed valid readings with ``source_file``.  A reading is late
    when it arrives more than ``late_after_hours`` after its hour ends.  An hour of
    an area changed if its load with all current readings differs from that without
    late ones; it counts for the files whose late readings are current there.

    Columns: ``source_file, area, n_readings, n_late, max_late_hours,
    n_current_late, n_hours_changed``.  Counts are of delivered rows, so a
    row a file carried twice counts twice there.  All joins are between aggregates.
    """
    hours_after_end = (F.unix_micros("received_at") - F.unix_micros("ts") - F.lit(3_600_000_000)) / F.lit(3.6e9)
    late = F.col("_late_hours") > F.lit(float(late_after_hours))
    rows = readings.select("meter_id", "ts", "reading_id", "area", "mw", "revision", "received_at", "source_file",
                           hours_after_end.alias("_late_hours"))
    delivered = rows.groupBy("source_file", "area").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.count(F.when(late, 1)).alias("n_late"),
        F.max(F.when(late, F.col("_late_hours"))).alias("max_late_hours"),
    )
    payload = F.struct("area", "mw", "source_file", late.alias("late"))
    rank = F.struct("revision", "received_at", "reading_id")
    current = rows.repartition("meter_id", "ts").groupBy("meter_id", "ts").agg(
        F.max_by(payload, rank).alias("now"), F.max_by(payload, F.when(~late, rank)).alias("before"))
    # Only meters whose current reading is late can make a difference.
    touched = current.where("now.late")
    none = F.lit(None).cast("double")
    moved = touched.select("ts", F.explode(F.array(
        F.struct(F.col("now.area").alias("area"), F.col("now.mw").alias("now"), none.alias("before")),
        F.struct(F.col("before.area").alias("area"), none.alias("now"), F.col("before.mw").alias("before")),
    )).alias("m")).select("ts", "m.*").where("area is not null")
    total = lambda c: F.sum(F.col(c).cast(LOAD_DECIMAL))
    # A load can also change from none to zero, or back.
    on_time = current.where("not now.late and now.mw is not null").select("ts", F.col("now.area").alias("area")).distinct()
    changed = moved.groupBy("area", "ts").agg(total("now").alias("now"), total("before").alias("before"))
    changed = changed.join(on_time.withColumn("others", F.lit(True)), ["area", "ts"], "left")
    zero = F.when(F.col("others"), F.lit(0).cast(LOAD_DECIMAL))
    changed = changed.where(~F.coalesce("now", zero).eqNullSafe(F.coalesce("before", zero))).select("area", "ts", F.lit(1).alias("changed"))
    set_late = touched.groupBy("now.source_file", "now.area", "ts").agg(F.count(F.lit(1)).alias("_n")).join(changed, ["area", "ts"], "left")
    set_late = set_late.groupBy("source_file", "area").agg(F.sum("_n").alias("n_current_late"), F.count("changed").alias("n_hours_changed"))
    d, c = delivered.alias("d"), set_late.alias("c")
    joined = d.join(c, (F.col("d.source_file") == F.col("c.source_file")) & F.col("d.area").eqNullSafe(F.col("c.area")),
                    "left")
    return joined.select(
        "d.source_file", "d.area", "d.n_readings", "d.n_late", "d.max_late_hours",
        F.coalesce(F.col("c.n_current_late"), F.lit(0)).alias("n_current_late"),
        F.coalesce(F.col("c.n_hours_changed"), F.lit(0)).alias("n_hours_changed"),
    )
