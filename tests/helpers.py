import datetime as dt

from pyspark.sql import functions as F

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 1, 1, tzinfo=UTC)
READINGS = "load_id long, area string, ts timestamp, mw double"


def ramp(spark, n=400, area="A", start=T0, skip=(), base=1000.0, first_id=0):
    """Hourly loads base + i for i in range(n), minus the hours in ``skip``."""
    rows = [(first_id + i, area, start + dt.timedelta(hours=i), base + i) for i in range(n) if i not in skip]
    return spark.createDataFrame(rows, READINGS)


def readings_df(spark, rows):
    return spark.createDataFrame(rows, READINGS)


def by_id(df, key="load_id"):
    return {r[key]: r for r in df.collect()}


def hours(h):
    return dt.timedelta(hours=h)


def col_values(df, c, order="ts"):
    return [r[c] for r in df.orderBy(order).collect()]


__all__ = ["F", "UTC", "T0", "ramp", "readings_df", "by_id", "hours", "col_values"]
