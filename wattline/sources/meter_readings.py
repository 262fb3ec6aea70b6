"""Telemetry meter readings: declared schema, parsing, validation and quarantine.

The feed delivers hourly readings in batch files.  A reading may be
delivered twice (identical copies share ``reading_id``), corrected later
(``revision`` 1), sent with local-time interval text, or carry unparseable
text.  Ingest turns it into typed readings keyed by ``reading_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattline.functions import canonical_area, nan_to_null, parse_iso_offset, utc_date

METER_READINGS_SCHEMA = T.StructType(
    [
        T.StructField("reading_id", T.LongType(), False),
        T.StructField("meter_id", T.LongType(), False),
        T.StructField("tac_area_name", T.StringType(), True),
        T.StructField("interval_start_gmt", T.StringType(), True),
        T.StructField("mw", T.DoubleType(), True),
        T.StructField("predicted", T.DoubleType(), True),
        T.StructField("quality_flag", T.StringType(), True),
        T.StructField("revision", T.IntegerType(), False),
        T.StructField("received_at", T.TimestampType(), False),
        T.StructField("source_file", T.StringType(), False),
        T.StructField("comment", T.StringType(), True),
    ]
)

TYPED_SCHEMA = ("reading_id long, meter_id long, area string, ts timestamp, mw double, quality_flag string, "
                "revision int, received_at timestamp")
TYPED_COLUMNS = ("reading_id", "meter_id", "area", "ts", "mw", "quality_flag", "revision", "received_at")


def read_meter_readings(spark: SparkSession, path: str) -> DataFrame:
    """Read delivered readings from Parquet with the declared schema."""
    return spark.read.schema(METER_READINGS_SCHEMA).parquet(path)


def parse_readings(raw: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Typed columns plus ``_valid``; the long free-text comment is never read.

    ``carry`` names raw columns passed through unchanged (``source_file`` for
    delivery audits).

    ``ts`` is the UTC instant of the interval text, ``area`` the canonical
    name (null stays null), ``mw`` with NaN as null.
    """
    ts = parse_iso_offset("interval_start_gmt")
    return raw.select(
        "reading_id",
        "meter_id",
        canonical_area("tac_area_name").alias("area"),
        ts.alias("ts"),
        nan_to_null("mw").alias("mw"),
        "quality_flag",
        "revision",
        "received_at",
        *carry,
    ).withColumn("_valid", F.col("ts").isNotNull())


def split_readings(raw: DataFrame, drop_copies: bool = True) -> tuple[DataFrame, DataFrame]:
    """Typed valid readings and the quarantine (``reading_id, interval_start_gmt, reason``).

    With ``drop_copies`` redelivered copies are removed first (one row per
    ``reading_id``); an upsert downstream makes that step unnecessary, as
    copies tie on every ordering key.
    """
    parsed = parse_readings(raw)
    valid = parsed.where("_valid").select(*TYPED_COLUMNS)
    # Copies are identical, so deduplicating after the split gives the same
    # rows; the quarantine's shuffle then carries only the few bad rows.
    bad = raw.where(parse_iso_offset("interval_start_gmt").isNull()).select(
        "reading_id", "interval_start_gmt", F.lit("bad_ts").alias("reason"))
    if drop_copies:
        # Partitioned by the key first, so that one sort serves both steps of the aggregation.
        valid = valid.repartition("reading_id").dropDuplicates(["reading_id"])
        bad = bad.dropDuplicates(["reading_id"])
    return valid, bad


def write_ingested_readings(raw: DataFrame, readings_path: str, quarantine_path: str) -> None:
    """Write typed readings, partitioned by interval day, and the quarantine."""
    valid, quarantine = split_readings(raw)
    # Rebalance on the day: a few evenly sized files per day instead of one per task and day.
    valid.withColumn("ts_date", utc_date("ts")).hint("rebalance", "ts_date").write.mode("overwrite") \
        .partitionBy("ts_date").parquet(readings_path)
    quarantine.write.mode("overwrite").parquet(quarantine_path)
