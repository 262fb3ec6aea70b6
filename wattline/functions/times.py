"""Time expressions that never depend on the session time zone.

Spark's calendar functions read a ``timestamp`` in the session zone.  Load
features are defined in UTC and chart fields in a viewer's zone, so every
expression here first turns the instant into an explicit wall-clock
``timestamp_ntz`` (UTC or a named zone) and reads fields from that.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 interval text as the telemetry feed sends it: date, 'T', time to
# whole seconds and a signed hh:mm offset ('-00:00' means UTC).
ISO_OFFSET_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}\z"

_EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_wall_time(ts: str | Column) -> Column:
    """The UTC wall-clock time of an instant, as ``timestamp_ntz``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)), F.expr(_EPOCH_NTZ))


def local_wall_time(ts: str | Column, zone: str | Column) -> Column:
    """Wall-clock time of an instant in ``zone`` (daylight saving included)."""
    z = F.lit(zone) if isinstance(zone, str) else zone
    return F.convert_timezone(F.lit("UTC"), z, utc_wall_time(ts))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of the instant in UTC."""
    return F.to_date(utc_wall_time(ts))


def hour_of_day(ts: str | Column) -> Column:
    """Hour 0-23 in UTC."""
    return F.hour(utc_wall_time(ts))


def day_of_week(ts: str | Column) -> Column:
    """Day of week in UTC, Sunday 1 to Saturday 7."""
    return F.dayofweek(utc_wall_time(ts))


def month_of_year(ts: str | Column) -> Column:
    """Month 1-12 in UTC."""
    return F.month(utc_wall_time(ts))


def week_of_year(ts: str | Column) -> Column:
    """ISO-8601 week 1-53 in UTC (weeks start Monday)."""
    return F.weekofyear(utc_wall_time(ts))


def is_weekend(ts: str | Column) -> Column:
    """1 on Saturday or Sunday in UTC, else 0."""
    return F.when(day_of_week(ts).isin(1, 7), F.lit(1)).otherwise(F.lit(0))


def local_hour(ts: str | Column, zone: str | Column) -> Column:
    """Hour 0-23 of the instant's wall-clock time in ``zone``."""
    return F.hour(local_wall_time(ts, zone))


def local_date(ts: str | Column, zone: str | Column) -> Column:
    """Calendar date of the instant's wall-clock time in ``zone``."""
    return F.to_date(local_wall_time(ts, zone))


def cutoff_before(latest: str | Column, hours: int = 24) -> Column:
    """The instant ``hours`` hours before ``latest``: exact, no calendar shift."""
    return _col(latest) - F.make_dt_interval(F.lit(0), F.lit(hours))


def format_iso_utc(ts: str | Column) -> Column:
    """'yyyy-MM-ddTHH:mm:ss+00:00' in UTC, fractions of a second dropped."""
    w = utc_wall_time(ts)
    text = F.format_string(
        "%04d-%02d-%02dT%02d:%02d:%02d+00:00",
        F.year(w), F.month(w), F.dayofmonth(w), F.hour(w), F.minute(w), F.second(w),
    )
    return F.when(_col(ts).isNotNull(), text)


def parse_iso_offset(c: str | Column) -> Column:
    """Parse ISO-8601 text with a signed offset into the UTC instant.

    Null for null or empty text, a missing 'T' or offset, or an impossible
    date or hour; never raises.
    """
    text = _col(c)
    # A cast reads this form several times faster than a formatter with a pattern.
    return F.when(text.rlike(ISO_OFFSET_PATTERN), text.try_cast("timestamp"))


def valid_zone(zone: str | Column, known_zones: list[str], default: str = "UTC") -> Column:
    """``zone`` when it is one of ``known_zones`` (IANA region ids), else ``default``."""
    z = _col(zone)
    return F.when(z.isin(known_zones), z).otherwise(F.lit(default))


def region_zone_ids(spark) -> list[str]:
    """IANA region ids known to the JVM that evaluates the zone conversions."""
    return sorted(str(z) for z in spark.sparkContext._jvm.java.time.ZoneId.getAvailableZoneIds())
