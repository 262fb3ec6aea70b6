import datetime as dt

from pyspark.sql import functions as F

from wattline.functions import (
    canonical_area,
    day_of_week,
    format_iso_utc,
    hour_of_day,
    is_weekend,
    local_date,
    local_hour,
    month_of_year,
    nan_to_null,
    parse_iso_offset,
    round_half_away,
    trim_spaces,
    week_of_year,
)
from wattline.functions.times import region_zone_ids, valid_zone

UTC = dt.timezone.utc


def _one(spark, expr, value, schema):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("x")).first()["x"]


def test_canonical_area_maps_every_dirty_copy(spark):
    names = ["VALLEY GRID-TAC", " VALLEY GRID-TAC ", "\tVALLEY GRID-TAC", "VALLEY GRID-TAC ",
             "valley grid-tac", "VALLEY GRID - TAC", None]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    out = [r[0] for r in df.select(canonical_area("n")).collect()]
    assert out == ["VALLEY GRID-TAC"] * 6 + [None]
    twice = [r[0] for r in df.select(canonical_area(canonical_area("n"))).collect()]
    assert twice == out


def test_trim_spaces_strips_only_u0020(spark):
    df = spark.createDataFrame([("A",), (" A ",), ("\tA",), ("A ",), (None,)], "n string")
    out = [r[0] for r in df.select(trim_spaces("n")).collect()]
    assert out == ["A", "A", "\tA", "A ", None]
    assert [r[0] for r in df.select(trim_spaces(trim_spaces("n"))).collect()] == out


def test_parse_iso_offset_accepts_offsets_and_rejects_junk(spark):
    texts = ["2024-01-01T08:00:00-00:00", "2024-01-01T00:00:00-08:00", "2024-01-01T09:00:00+01:00",
             "2024-01-01 08:00:00-00:00", "", "N/A", None, "2024-02-30T00:00:00-00:00",
             "2024-01-01T24:00:00-00:00", "2024-01-01T08:00:00", "2024-01-01T08:00:00Z"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    out = [r[0] for r in df.select(parse_iso_offset("t")).collect()]
    eight = dt.datetime(2024, 1, 1, 8)
    assert out[:3] == [eight, eight, eight]
    assert out[3:] == [None] * 8


def test_calendar_fields_ignore_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        days = [dt.datetime(2021, 1, 1, 1, tzinfo=UTC), dt.datetime(2024, 1, 6, 1, tzinfo=UTC),
                dt.datetime(2024, 1, 7, 1, tzinfo=UTC), dt.datetime(2024, 12, 30, 1, tzinfo=UTC)]
        df = spark.createDataFrame([(d,) for d in days], "ts timestamp")
        rows = df.select(day_of_week("ts"), week_of_year("ts"), hour_of_day("ts"), is_weekend("ts"),
                         month_of_year("ts")).collect()
        assert [r[0] for r in rows] == [6, 7, 1, 2]
        assert [r[1] for r in rows] == [53, 1, 1, 1]
        assert [r[2] for r in rows] == [1, 1, 1, 1]
        assert [r[3] for r in rows] == [0, 1, 1, 0]
        assert [r[4] for r in rows] == [1, 1, 1, 12]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_local_hour_follows_daylight_saving(spark):
    zone = "America/Los_Angeles"
    ts = [dt.datetime(2024, 3, 10, 9, tzinfo=UTC), dt.datetime(2024, 3, 10, 10, tzinfo=UTC),
          dt.datetime(2024, 11, 3, 8, tzinfo=UTC), dt.datetime(2024, 11, 3, 9, tzinfo=UTC)]
    df = spark.createDataFrame([(t,) for t in ts], "ts timestamp")
    rows = df.select(local_hour("ts", zone), local_date("ts", zone)).collect()
    assert [r[0] for r in rows] == [1, 3, 1, 1]
    assert [r[1] for r in rows] == [dt.date(2024, 3, 10)] * 2 + [dt.date(2024, 11, 3)] * 2


def test_format_iso_utc_round_trips(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        t = dt.datetime(2024, 1, 1, 8, 0, 0, 123456, tzinfo=UTC)
        df = spark.createDataFrame([(t,), (None,)], "ts timestamp")
        out = df.select(format_iso_utc("ts").alias("s")).select("s", parse_iso_offset("s").alias("back")).collect()
        assert out[0]["s"] == "2024-01-01T08:00:00+00:00"
        assert out[1]["s"] is None
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_round_half_away_from_zero(spark):
    df = spark.createDataFrame([(2.5,), (-2.5,), (1308.5,), (0.49,), (float("nan"),), (None,)], "p double")
    assert [r[0] for r in df.select(round_half_away("p")).collect()] == [3, -3, 1309, 0, None, None]


def test_nan_to_null(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,)], "x double")
    assert [r[0] for r in df.select(nan_to_null("x")).collect()] == [1.0, None, None]


def test_valid_zone_falls_back_to_utc(spark):
    zones = region_zone_ids(spark)
    df = spark.createDataFrame([("Europe/Zurich",), ("Mars/Olympus",), (None,)], "z string")
    assert [r[0] for r in df.select(valid_zone("z", zones)).collect()] == ["Europe/Zurich", "UTC", "UTC"]
