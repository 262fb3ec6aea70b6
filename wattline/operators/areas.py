"""Load of grid areas that enclose each other, by hour, day and meter.

Readings carry the name of the area they were metered in.  An area's total is the
load of its own name and of all areas it encloses, over any number of levels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.functions import local_date, valid_zone

# Loads are compared to this many decimals, so that noise in a sum decides no peak.
PEAK_DECIMALS = 6
SOLAR = "SOLAR_BTM"


def enclosed_areas(areas: DataFrame) -> DataFrame:
    """``area_code, member_code``: each area with itself and every area it encloses.

    Each join doubles the number of levels followed, and the joins end when nothing
    new is reached, so links that form a loop do no harm.
    """
    codes = areas.select("area_code", F.col("area_code").alias("member_code"))
    links = areas.select(F.col("parent_area_code").alias("area_code"), F.col("area_code").alias("member_code"))
    reached = codes.union(links.join(codes, "area_code", "left_semi")).distinct().checkpoint()
    known = 0
    while (size := reached.count()) > known:
        known = size
        onward = reached.select(F.col("area_code").alias("member_code"), F.col("member_code").alias("next"))
        reached = reached.join(onward, "member_code").select("area_code", F.col("next").alias("member_code")).distinct().checkpoint()
    return reached


def member_names(areas: DataFrame) -> DataFrame:
    """``area_code, area, own``: the names whose readings count for each area, each once; ``own`` marks its own name."""
    names = areas.select(F.col("area_code").alias("member_code"), "area")
    own = areas.select("area_code", F.col("area").alias("own_name"))
    rows = enclosed_areas(areas).join(names, "member_code").select("area_code", "area").where("area is not null").distinct()
    return rows.join(own, "area_code").select("area_code", "area", F.coalesce(F.col("area") == F.col("own_name"), F.lit(False)).alias("own"))


def enclosing_load(readings: DataFrame, members: DataFrame) -> DataFrame:
    """``area_code, ts, mw, own_mw, n_areas``: load of each area with all it encloses.

    ``members`` is a :func:`member_names` table.  Readings are summed per name and time
    before areas multiply them.
    """
    named = readings.groupBy("area", "ts").agg(F.sum("mw").alias("mw"))
    return named.join(members, "area").groupBy("area_code", "ts").agg(
        F.sum("mw").alias("mw"), F.sum(F.when(F.col("own"), F.col("mw"))).alias("own_mw"), F.count(F.lit(1)).alias("n_areas"))


def _earliest_peak(load: str) -> Column:
    # The highest load, and among equal ones the earliest time.
    return F.max(F.struct(F.round(load, PEAK_DECIMALS).alias("mw"), (-F.unix_micros("ts")).alias("before")))


def _peak_time(peak: str) -> Column:
    return F.timestamp_micros(-F.col(f"{peak}.before"))


def daily_demand(readings: DataFrame, meters: DataFrame, areas: DataFrame, zones: list[str]) -> DataFrame:
    """``area_code, day, n_hours, energy_mwh, peak_mw, peak_ts, solar_mwh`` per local calendar day.

    Days follow the clock of the area (UTC if its zone is not one of ``zones``), so the
    days on which clocks change have 23 or 25 hours.  Each time stands for one hour of
    its load.  ``solar_mwh`` is what meters behind rooftop panels fed in.
    """
    kinds = meters.select("meter_id", (F.col("resource_type") == SOLAR).alias("solar"))
    hourly = readings.join(kinds, "meter_id", "left").groupBy("area", "ts").agg(
        F.sum("mw").alias("load"), F.sum(F.when(F.col("solar"), F.col("mw"))).alias("solar"))
    places = areas.select("area_code", "area", valid_zone("time_zone", zones).alias("zone"))
    daily = hourly.join(places, "area").groupBy("area_code", local_date("ts", F.col("zone")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_hours"), F.sum("load").alias("energy_mwh"), _earliest_peak("load").alias("peak"),
        F.coalesce(F.lit(0.0) - F.sum("solar"), F.lit(0.0)).alias("solar_mwh"))
    return daily.select("area_code", "day", "n_hours", "energy_mwh", F.col("peak.mw").alias("peak_mw"), _peak_time("peak").alias("peak_ts"), "solar_mwh")


def coincident_peaks(readings: DataFrame, members: DataFrame, areas: DataFrame, zones: list[str]) -> DataFrame:
    """``area_code, month, meter_id, peak_ts, peak_mw, meter_mw, share``: each meter's part in its areas' monthly peaks.

    Months follow the area's clock.  Only the readings at a peak are joined to it.
    """
    load = enclosing_load(readings, members).join(areas.select("area_code", valid_zone("time_zone", zones).alias("zone")), "area_code")
    month = F.trunc(local_date("ts", F.col("zone")), "month")
    highest = F.max_by(F.col("mw"), F.struct(F.round("mw", PEAK_DECIMALS), -F.unix_micros("ts")))
    peaks = load.groupBy("area_code", month.alias("month")).agg(highest.alias("peak_mw"), _earliest_peak("mw").alias("peak"))
    at_peak = peaks.select("area_code", "month", _peak_time("peak").alias("peak_ts"), "peak_mw").join(members.drop("own"), "area_code")
    parts = readings.withColumnRenamed("ts", "peak_ts").join(at_peak, ["area", "peak_ts"])
    share = F.when(F.round("peak_mw", PEAK_DECIMALS) != 0, F.col("mw") / F.col("peak_mw"))
    return parts.select("area_code", "month", "meter_id", "peak_ts", "peak_mw", F.col("mw").alias("meter_mw"), share.alias("share"))
