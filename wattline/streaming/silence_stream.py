"""Watching a stream of deliveries for meters that fall silent.

What a meter has delivered is kept as stretches without a silence, ``start`` to
``last``.  Merging new deliveries into the stretches gives the same result in any order
and however often, so a micro-batch that is replayed after a stop neither loses an alert
nor raises it twice.  An alert needs no later delivery of its meter: it follows from the
last one and the latest delivery of any meter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattline.plans.storage import read_stored, written_once
from wattline.streaming.load_stream import latest_version, version_path
from wattline.streaming.meter_stream import read_delivered

SILENT_AFTER_HOURS = 3
# Deliveries may reach the stream out of order by so many hours; older silences are settled.
SETTLED_AFTER_HOURS = 168

STRETCH_SCHEMA = "meter_id long, start timestamp, last timestamp"
SILENCE_SCHEMA = "meter_id long, last_received_at timestamp, resumed_at timestamp"


def _hours(n: int):
    return F.make_dt_interval(hours=F.lit(n))


def merge_stretches(stretches: DataFrame, silent_after: int = SILENT_AFTER_HOURS) -> DataFrame:
    """Join a meter's stretches that are at most ``silent_after`` hours apart."""
    in_order = Window.partitionBy("meter_id").orderBy("start", "last")
    heard = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(heard.isNull() | (F.col("start") > heard + _hours(silent_after)), 1).otherwise(0)
    numbered = stretches.withColumn("_new", begins).withColumn("_stretch", F.sum("_new").over(in_order))
    return numbered.groupBy("meter_id", "_stretch").agg(F.min("start").alias("start"), F.max("last").alias("last")).drop("_stretch")


def deliveries_as_stretches(readings: DataFrame, silent_after: int = SILENT_AFTER_HOURS) -> DataFrame:
    """Deliveries within one span of ``silent_after`` hours as one stretch, so a busy meter shuffles few rows."""
    span = F.floor(F.unix_micros("received_at") / (silent_after * 3_600_000_000))
    return readings.groupBy("meter_id", span.alias("_span")).agg(F.min("received_at").alias("start"), F.max("received_at").alias("last")).drop("_span")


def silences(stretches: DataFrame, silent_after: int = SILENT_AFTER_HOURS) -> DataFrame:
    """``meter_id, last_received_at, resumed_at`` after each stretch that ended before the stream's present."""
    present = stretches.agg(F.unix_micros(F.max("last"))).first()[0]
    resumed = F.lead("start").over(Window.partitionBy("meter_id").orderBy("start"))
    found = stretches.select("meter_id", F.col("last").alias("last_received_at"), resumed.alias("resumed_at"))
    return found.where(F.col("last_received_at") + _hours(silent_after) < F.timestamp_micros(F.lit(present).cast("long")))


def silence_stream(spark: SparkSession, landing: str, root: str, silent_after: int = SILENT_AFTER_HOURS,
                   settled_after: int = SETTLED_AFTER_HOURS, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process all files delivered so far; return every silence found since the stream began.

    The state below ``root`` holds the stretches that can still change: each meter's last
    one, and those whose silence ended less than ``settled_after`` hours ago.  Settled
    silences are written once, under their micro-batch.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        new = deliveries_as_stretches(batch, silent_after)
        previous = latest_version(session, root, batch_id)
        known = new if previous is None else session.read.parquet(previous).unionByName(new)
        merged = written_once(merge_stretches(known, silent_after), "delivery_stretches")
        present = merged.agg(F.unix_micros(F.max("last"))).first()[0]
        resumed = F.lead("start").over(Window.partitionBy("meter_id").orderBy("start"))
        limit = F.timestamp_micros(F.lit(present).cast("long")) - _hours(settled_after)
        marked = merged.withColumn("resumed_at", resumed).withColumn("_settled", F.coalesce(F.col("resumed_at") < limit, F.lit(False)))
        marked.where("_settled").select("meter_id", F.col("last").alias("last_received_at"), "resumed_at") \
            .write.mode("overwrite").parquet(f"{root}/settled/batch={batch_id}")
        marked.where("not _settled").select("meter_id", "start", "last").write.mode("overwrite").parquet(version_path(root, batch_id))

    query = (read_delivered(spark, landing, max_files_per_trigger).writeStream.foreachBatch(apply)
             .option("checkpointLocation", f"{root}/_checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    latest = latest_version(spark, root)
    if latest is None:
        return spark.createDataFrame([], SILENCE_SCHEMA)
    return silences(spark.read.schema(STRETCH_SCHEMA).parquet(latest), silent_after).unionByName(read_stored(spark, f"{root}/settled", SILENCE_SCHEMA))


def silent_meter_alerts(found: DataFrame, meters: DataFrame, silent_after: int = SILENT_AFTER_HOURS) -> DataFrame:
    """``meter_id, last_received_at, alert_at, resumed_at, in_service``: silences as alerts.

    A meter is in service if it was installed by the time of the alert and not yet retired.
    """
    service = meters.select("meter_id", "installed_at", "retired_at")
    alert = F.col("last_received_at") + _hours(silent_after)
    in_service = (F.col("installed_at") <= alert) & (F.col("retired_at").isNull() | (F.col("retired_at") > alert))
    return found.join(service, "meter_id", "left").select(
        "meter_id", "last_received_at", alert.alias("alert_at"), "resumed_at", F.coalesce(in_service, F.lit(False)).alias("in_service"))
