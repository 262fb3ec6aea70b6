"""The published hourly load table: declared schema, reading and conforming.

A published load row carries an area name, the start of its hour, a market
run (``ACTUAL`` metered or ``DAM`` day-ahead) and the load in MW.  Downstream
operators work on the *readings*: ACTUAL rows with a start time, the area name
canonicalized and NaN loads made null, with columns ``load_id, area, ts, mw``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattline.functions import canonical_area, nan_to_null, trim_spaces

AREA_LOAD_SCHEMA = T.StructType(
    [
        T.StructField("load_id", T.LongType(), False),
        T.StructField("tac_area_name", T.StringType(), True),
        T.StructField("interval_start_time", T.TimestampType(), True),
        T.StructField("interval_end_time", T.TimestampType(), True),
        T.StructField("opr_date", T.DateType(), True),
        T.StructField("opr_hr", T.IntegerType(), True),
        T.StructField("market_run_id", T.StringType(), True),
        T.StructField("mw", T.DoubleType(), True),
        T.StructField("predicted", T.DoubleType(), True),
    ]
)

ACTUAL_RUN = "ACTUAL"
DAY_AHEAD_RUN = "DAM"

# Order of an area's readings: time, then load with nulls first, then row id.
# The last two break ties between repeated hours so results never depend on
# input order.
READING_ORDER = ("ts", "mw", "load_id")


def reading_order(descending: bool = False) -> list[Column]:
    """Sort keys for an area's readings, oldest first (or newest first)."""
    if descending:
        return [F.col("ts").desc(), F.col("mw").desc_nulls_last(), F.col("load_id").desc()]
    return [F.col("ts").asc(), F.col("mw").asc_nulls_first(), F.col("load_id").asc()]


def read_area_load(spark: SparkSession, path: str) -> DataFrame:
    """Read the load table from Parquet with its declared schema (no inference)."""
    return spark.read.schema(AREA_LOAD_SCHEMA).parquet(path)


def read_area_load_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    num_partitions: int,
    lower_id: int,
    upper_id: int,
) -> DataFrame:
    """Read the load table from a relational database in parallel ranges of ``load_id``.

    Filters applied afterwards are pushed into the database's WHERE clause.
    """
    df = spark.read.jdbc(
        url,
        table,
        column="load_id",
        lowerBound=lower_id,
        upperBound=upper_id,
        numPartitions=num_partitions,
        properties=properties,
    )
    return df.select([F.col(f.name).cast(f.dataType) for f in AREA_LOAD_SCHEMA.fields])


def drop_predicted(load: DataFrame) -> DataFrame:
    """Remove the stale vendor ``predicted`` column; a no-op when it is absent."""
    return load.drop("predicted")


def conform_schema(load: DataFrame) -> DataFrame:
    """Map stored columns onto ``load_id, area, ts, mw, market_run_id``.

    Rows without a start time are dropped; NaN loads become null; the area
    name is kept exactly as stored.
    """
    return load.where(F.col("interval_start_time").isNotNull()).select(
        "load_id",
        F.col("tac_area_name").alias("area"),
        F.col("interval_start_time").alias("ts"),
        nan_to_null("mw").alias("mw"),
        "market_run_id",
    )


def canonical_readings(load: DataFrame, run: str = ACTUAL_RUN) -> DataFrame:
    """Readings of one market run: ``load_id, area, ts, mw``.

    Keeps rows of ``run`` with a start time, canonicalizes the area name and
    turns NaN loads into null.  Repeated hours stay as separate rows.
    """
    return load.where(
        (F.col("market_run_id") == run) & F.col("interval_start_time").isNotNull()
    ).select(
        "load_id",
        canonical_area("tac_area_name").alias("area"),
        F.col("interval_start_time").alias("ts"),
        nan_to_null("mw").alias("mw"),
    )


def filter_area(load: DataFrame, area: str) -> DataFrame:
    """Rows whose stored name equals ``area`` exactly (pushed into the scan)."""
    return load.where(F.col("tac_area_name") == area)


def trim_area(load: DataFrame) -> DataFrame:
    """``load_id`` and the name with outer U+0020 spaces stripped."""
    return load.select("load_id", trim_spaces("tac_area_name").alias("area"))


def filter_trimmed_area(load: DataFrame, area: str) -> DataFrame:
    """Rows whose name, stripped of outer U+0020 spaces, equals ``area``.

    The ``contains`` test is implied by the equality; it is added because a
    string-contains predicate reaches the Parquet reader while the trimmed
    comparison cannot.
    """
    trimmed = trim_spaces("tac_area_name")
    return load.where(F.col("tac_area_name").contains(area) & (trimmed == area)).select(
        "load_id",
        trimmed.alias("area"),
        "interval_start_time",
        "market_run_id",
        "mw",
    )


def split_ingest(load: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split published load into clean ACTUAL readings and a quarantine.

    Clean rows are ``load_id, area, ts, mw`` as in :func:`canonical_readings`.
    ACTUAL rows without a start time go to the quarantine as
    ``load_id, reason`` with reason ``null_ts``.  DAM rows go to neither.
    """
    clean = canonical_readings(load)
    quarantine = load.where(
        (F.col("market_run_id") == ACTUAL_RUN) & F.col("interval_start_time").isNull()
    ).select("load_id", F.lit("null_ts").alias("reason"))
    return clean, quarantine


def write_ingested_load(load: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write the clean readings table and its quarantine as Parquet.

    Clean rows are clustered by area and time inside each file so that
    min/max statistics let later area and time filters skip row groups.
    """
    clean, quarantine = split_ingest(load)
    clean.sortWithinPartitions("area", "ts").write.mode("overwrite").parquet(clean_path)
    quarantine.write.mode("overwrite").parquet(quarantine_path)
