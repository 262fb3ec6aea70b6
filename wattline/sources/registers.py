"""Reference tables: metering points and grid areas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattline.functions import canonical_area

METERS_SCHEMA = ("meter_id long, area_code string, resource_type string, serial_no string, capacity_mw double, "
                 "installed_at timestamp, retired_at timestamp")
AREAS_SCHEMA = ("area_code string, tac_area_name string, balancing_authority string, time_zone string, parent_area_code string, "
                "active_from date, retired_on date, peak_mw_rating double")


def read_meters(spark: SparkSession, path: str) -> DataFrame:
    """Metering points, one row each, with the declared schema."""
    return spark.read.schema(METERS_SCHEMA).parquet(path)


def read_areas(spark: SparkSession, path: str) -> DataFrame:
    """Grid areas, one row per code, with ``area`` the name as readings carry it once cleaned."""
    return spark.read.schema(AREAS_SCHEMA).parquet(path).withColumn("area", canonical_area("tac_area_name"))
