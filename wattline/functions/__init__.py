"""Column expressions: names, times, numbers. All JVM-side built-ins."""

from wattline.functions.names import canonical_area, trim_spaces
from wattline.functions.numbers import exact_sum, nan_to_null, round_half_away
from wattline.functions.times import (
    cutoff_before,
    day_of_week,
    format_iso_utc,
    hour_of_day,
    is_weekend,
    local_date,
    local_hour,
    local_wall_time,
    month_of_year,
    parse_iso_offset,
    utc_date,
    utc_wall_time,
    valid_zone,
    week_of_year,
)

__all__ = [
    "canonical_area",
    "trim_spaces",
    "exact_sum",
    "nan_to_null",
    "round_half_away",
    "cutoff_before",
    "day_of_week",
    "format_iso_utc",
    "hour_of_day",
    "is_weekend",
    "local_date",
    "local_hour",
    "local_wall_time",
    "month_of_year",
    "parse_iso_offset",
    "utc_date",
    "utc_wall_time",
    "valid_zone",
    "week_of_year",
]
