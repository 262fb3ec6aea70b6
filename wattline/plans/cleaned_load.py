"""Jobs over cleaned meter readings: outages, and demand of areas by hour, day and peak."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattline.functions.times import region_zone_ids
from wattline.operators import areas as ar
from wattline.operators import cleaning
from wattline.operators.segments import daily_profiles, segment_profiles
from wattline.plans.meters import current_readings
from wattline.plans.storage import read_stored, run_dir
from wattline.sources.registers import read_areas, read_meters


def _meters(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_meters(spark, f"{data_dir.rstrip('/')}/meters.parquet")


def _areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_areas(spark, f"{data_dir.rstrip('/')}/tac_areas.parquet")


def clean_meter_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write plausible readings with short gaps estimated, and a quarantine; return the readings."""
    cleaned = cleaning.clean_readings(current_readings(spark, data_dir, ("meter_id",)), _meters(spark, data_dir))
    readings, _ = cleaning.write_clean_readings(cleaned, run_dir(spark, "clean_meter_readings"))
    return read_stored(spark, readings, cleaning.CLEAN_SCHEMA)


def meter_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run of hours in which a meter in service delivered no usable load."""
    kept = clean_meter_readings(spark, data_dir).where("not estimated")
    return cleaning.meter_outages(kept, _meters(spark, data_dir))


def enclosing_area_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly load of every area together with all areas it encloses."""
    return ar.enclosing_load(clean_meter_readings(spark, data_dir), ar.member_names(_areas(spark, data_dir)))


def daily_area_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy, peak hour and solar generation of every area and local day."""
    return ar.daily_demand(clean_meter_readings(spark, data_dir), _meters(spark, data_dir), _areas(spark, data_dir), region_zone_ids(spark))


def coincident_peak_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each meter's part in the monthly peak of every area that holds it."""
    areas = _areas(spark, data_dir)
    return ar.coincident_peaks(clean_meter_readings(spark, data_dir), ar.member_names(areas), areas, region_zone_ids(spark))


def meter_load_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group meters by the shape of their average day; the segments' centres are saved."""
    profiles = daily_profiles(clean_meter_readings(spark, data_dir), _meters(spark, data_dir), _areas(spark, data_dir), region_zone_ids(spark)).checkpoint()
    placed, centres = segment_profiles(profiles)
    centres.write.parquet(run_dir(spark, "meter_load_segments"))
    return placed
