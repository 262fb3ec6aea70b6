import datetime as dt

import pytest
from pyspark.errors import PySparkException

from tests.helpers import T0, hours, ramp, readings_df
from wattline.operators import features as feat
from wattline.operators import series


def test_golden_ramp_features(spark):
    rows = feat.feature_table(ramp(spark)).orderBy("ts").collect()
    assert len(rows) == 392
    old, new = rows[0], rows[-1]
    assert old["ts"] == dt.datetime(2024, 1, 1, 8) and new["ts"] == dt.datetime(2024, 1, 17, 15)
    assert (old.hour_of_day, old.day_of_week, old.month_of_year, old.week_of_year, old.is_weekend) == (8, 2, 1, 1, 0)
    assert (new.hour_of_day, new.day_of_week, new.month_of_year, new.week_of_year, new.is_weekend) == (15, 4, 1, 3, 0)
    assert (old.lag_1, old.lag_24, old.lag_168, old.avg_4, old.avg_169) == (1008, 1191, 1119, 1008, 1008)
    assert (new.lag_1, new.lag_24, new.lag_168, new.avg_4, new.avg_169) == (1398, 1375, 1231, 1397.5, 1315)


def test_golden_ramp_medians_and_tail(spark):
    m = feat.working_set_medians(ramp(spark)).first()
    assert (m.median_lag_24, m.median_lag_168, m.median_avg_4, m.median_avg_169, m.n_rows) == (1191, 1119, 1201.5, 1119, 392)
    tail = series.trailing_demand(ramp(spark)).orderBy("time").collect()
    assert len(tail) == 24 and tail[0]["time"] == dt.datetime(2024, 1, 16, 16)
    assert [r["MW"] for r in tail] == [float(x) for x in range(1376, 1400)]


def test_lags_count_rows_not_hours(spark):
    raw = feat.raw_features(ramp(spark, n=10, skip={5})).orderBy("ts").collect()
    after_gap = [r for r in raw if r["ts"] == dt.datetime(2024, 1, 1, 6)][0]
    assert after_gap["lag_1"] == 1004.0


def test_short_mean_includes_current_row(spark):
    df = readings_df(spark, [(i, "A", T0 + hours(i), float(i + 1)) for i in range(5)])
    assert [r["avg_4"] for r in feat.raw_features(df).orderBy("ts").collect()] == [1, 1.5, 2, 2.5, 3.5]


def test_limit_before_windows_leaves_early_lags_empty(spark):
    raw = feat.raw_features(series.latest_n(ramp(spark), 392))
    counts = raw.selectExpr("count_if(lag_1 is null)", "count_if(lag_24 is null)", "count_if(lag_168 is null)").first()
    assert tuple(counts) == (1, 24, 168)


def test_lower_median(spark):
    df = spark.createDataFrame([("a", float(x)) for x in (4, 1, 3, 2)] + [("b", None)], "area string, x double")
    got = {r[0]: r[1] for r in df.groupBy("area").agg(feat.lower_median("x")).collect()}
    assert got == {"a": 2.0, "b": None}


def test_history_check_and_short_areas(spark):
    short = series.latest_n(ramp(spark), 168)
    enough = series.latest_n(ramp(spark), 169)
    assert feat.history_check(short).first()["ready"] is False
    assert feat.feature_table(short).count() == 0
    with pytest.raises(PySparkException):
        feat.feature_table(short, strict=True).collect()
    assert feat.working_set_medians(enough).first()["median_lag_168"] == 1231
    assert series.trailing_demand(short).count() == 24


def test_nan_and_null_loads(spark):
    rows = [(i, "A", T0 + hours(i), 1000.0 + i) for i in range(200)]
    rows[100] = (100, "A", T0 + hours(100), None)
    rows[150] = (150, "A", T0 + hours(150), None)
    rows[151] = (151, "A", T0 + hours(151), None)
    out = {r.load_id: r for r in feat.feature_table(readings_df(spark, rows), n=None).collect()}
    assert out[101]["lag_1"] == out[101]["lag_1"] and out[101]["lag_1"] is not None
    assert out[151]["lag_1"] is None
    assert all(out[i]["lag_24"] is not None for i in out)


def test_result_ignores_input_order_and_partitioning(spark):
    rows = [(i, "A", T0 + hours(i // 2), float((i * 37) % 11)) for i in range(420)]
    rows += [(1000 + i, "B", T0 + hours(i), float(i % 7)) for i in range(300)]
    a = readings_df(spark, rows)
    b = readings_df(spark, list(reversed(rows))).repartition(7)
    left = sorted(tuple(r) for r in feat.feature_table(a).collect())
    right = sorted(tuple(r) for r in feat.feature_table(b).select(*feat.feature_table(a).columns).collect())
    assert left == right
    solo = sorted(tuple(r) for r in feat.feature_table(readings_df(spark, [r for r in rows if r[1] == "B"])).collect())
    assert solo == sorted(t for t in left if t[1] == "B")


def test_empty_input_keeps_schema(spark):
    empty = readings_df(spark, [])
    out = feat.feature_table(empty)
    assert out.count() == 0
    assert out.columns[:4] == ["load_id", "area", "ts", "mw"] and out.columns[4:] == list(feat.FEATURES)
    assert series.trailing_demand(empty).columns == ["load_id", "area", "time", "MW"]


def test_each_area_has_its_own_cutoff(spark):
    a = ramp(spark, n=30, area="A")
    b = ramp(spark, n=30, area="B", start=T0 + hours(5), first_id=100)
    tail = series.trailing_hours(a.unionByName(b))
    got = {r[0]: (r[1], r[2]) for r in tail.groupBy("area").agg({"ts": "min", "*": "count"}).select(
        "area", "min(ts)", "count(1)").collect()}
    assert got["A"] == (dt.datetime(2024, 1, 1, 6), 24)
    assert got["B"] == (dt.datetime(2024, 1, 1, 11), 24)


def test_regularize_fills_gaps(spark):
    df = readings_df(spark, [(1, "A", T0, 1.0), (2, "A", T0, 3.0), (3, "A", T0 + hours(3), None)])
    out = series.regularize_hourly(df).orderBy("ts").collect()
    assert [(r.mw, r.n_rows) for r in out] == [(2.0, 2), (None, 0), (None, 0), (None, 1)]


def test_case_sensitive_session_keeps_series_names(spark):
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        assert series.trailing_demand(ramp(spark, n=30)).columns == ["load_id", "area", "time", "MW"]
    finally:
        spark.conf.set("spark.sql.caseSensitive", "false")


def test_null_start_times_never_reach_readings(spark, sf0001):
    from wattline.plans import area_load
    assert area_load.readings(spark, sf0001).where("ts is null").count() == 0
