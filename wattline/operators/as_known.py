"""Load features as the feed had delivered them when a forecast was due.

Readings arrive late and are corrected, so a feature table built today knows more about
the past than a forecaster did.  A model trained on it looks better than it will be.
Here every value is the one known at that time.

An hour's load changes only when a reading of it arrives, so it is kept as a few versions,
each valid for a range of ages.  A feature looks at an hour at one age: the load three
hours ago is always seen at the same age.  Each version therefore tells by itself which
rows see it, and a mean over a week is a running sum of versions that come and go.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions.numbers import LOAD_DECIMAL
from wattline.operators.features import LAGS, MEAN_WIDTHS

# A row's features are those known so many hours after its hour began.
KNOWN_AFTER_HOURS = 2

_HOUR = 3_600_000_000


def load_changes(readings: DataFrame, known_after: int = KNOWN_AFTER_HOURS) -> DataFrame:
    """``area, ts, age, mw, n``: by how much the load of an hour, and its number of readings, change at an age.

    ``age`` counts the hours from when the hour's own features are due; what arrives by
    then has age 0.  A correction takes back the reading it replaces, also in another area.
    """
    arrival = Window.partitionBy("meter_id", "ts").orderBy("received_at", "revision", "reading_id")
    current = F.max(F.struct("revision", "received_at", "reading_id", "area", "mw")).over(arrival.rowsBetween(Window.unboundedPreceding, 0))
    seen = readings.select("meter_id", "ts", "received_at", "revision", "reading_id", current.alias("now"))
    seen = seen.withColumn("before", F.lag("now").over(arrival)).where("before is null or now.reading_id <> before.reading_id or now.revision <> before.revision")
    late = F.ceil((F.unix_micros("received_at") - F.unix_micros("ts")) / _HOUR) - known_after
    side = lambda c, sign: F.struct(F.col(f"{c}.area").alias("area"), (F.col(f"{c}.mw") * sign).alias("mw"), F.lit(sign).alias("n"))
    moves = seen.select("ts", F.greatest(F.lit(0), late).cast("int").alias("age"), F.inline(F.array(side("now", 1), side("before", -1))))
    finite = moves.where(F.col("area").isNotNull() & (F.abs("mw") < float("inf")))
    return finite.groupBy("area", "ts", "age").agg(F.sum(F.col("mw").cast(LOAD_DECIMAL)).alias("mw"), F.sum("n").alias("n"))


def features_as_known(readings: DataFrame, known_after: int = KNOWN_AFTER_HOURS) -> DataFrame:
    """``area, ts, known_at, mw, lag_1, lag_24, lag_168, avg_4, avg_169, next_mw`` of each area's hours with a load.

    ``readings`` are typed valid readings; redelivered copies change nothing.  Lags and
    means go by the clock, not by rows, and nothing is imputed.  ``next_mw``, the value to
    forecast, is the next hour's load with all that ever arrived.
    """
    by_age = Window.partitionBy("area", "ts").orderBy("age")
    so_far = by_age.rowsBetween(Window.unboundedPreceding, 0)
    versions = load_changes(readings, known_after).select(
        "area", "ts", F.col("age").alias("since"), F.lead("age").over(by_age).alias("until"), F.sum("mw").over(so_far).alias("mw"), F.sum("n").over(so_far).alias("n"))
    versions = versions.where("n > 0")

    def piece(hours: Column | int, name: str, when: Column, sign: int = 1) -> Column:
        hours = F.lit(hours) if isinstance(hours, int) else hours
        return F.when(when, F.struct(hours.cast("int").alias("hours"), F.lit(name).alias("name"), (F.col("mw") * sign).cast(LOAD_DECIMAL).alias("value"), F.lit(sign).alias("n")))

    since, until = F.col("since"), F.col("until")
    pieces = [piece(k, name, (since <= k) & (until.isNull() | (until > k))) for name, k in {"mw": 0, **LAGS}.items()]
    for name, width in MEAN_WIDTHS.items():
        pieces += [piece(since, name, since < width), piece(F.least(until, F.lit(width)), name, since < width, -1)]
    pieces += [piece(0, "final", until.isNull()), piece(-1, "next_mw", until.isNull())]
    seen = versions.select("area", "ts", F.inline(F.array_compact(F.array(*pieces))))
    seen = seen.withColumn("ts", F.timestamp_micros(F.unix_micros("ts") + F.col("hours") * F.lit(_HOUR)))
    value = lambda name: F.when(F.col("name") == name, F.col("value"))
    rows = seen.groupBy("area", "ts").agg(
        *[F.max(value(name)).cast("double").alias(name) for name in ("mw", *LAGS, "final", "next_mw")],
        *[F.coalesce(F.sum(value(name)), F.lit(0)).alias(f"sum_{name}") for name in MEAN_WIDTHS],
        *[F.coalesce(F.sum(F.when(F.col("name") == name, F.col("n"))), F.lit(0)).alias(f"n_{name}") for name in MEAN_WIDTHS])
    # Readings off the full hour have a grid of their own.
    running = Window.partitionBy("area", F.pmod(F.unix_micros("ts"), F.lit(_HOUR))).orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)
    means = [(F.sum(f"sum_{name}").over(running).cast("double") / F.nullif(F.sum(f"n_{name}").over(running), F.lit(0))).alias(name) for name in MEAN_WIDTHS]
    known_at = (F.col("ts") + F.make_dt_interval(hours=F.lit(known_after))).alias("known_at")
    return rows.select("area", "ts", known_at, "mw", *LAGS, *means, "next_mw", "final").where("final is not null").drop("final")
