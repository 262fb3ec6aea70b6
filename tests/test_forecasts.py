"""Day-ahead and reconciled forecasts, and the choice of model settings."""

import itertools
import math
import os
import random

import numpy as np
import pytest

from tests.conftest import data_root
from tests.helpers import F, T0, hours, readings_df
from wattline.operators import day_ahead, model_selection
from wattline.operators import features as feat
from wattline.operators import forecast as fc
from wattline.operators.reconcile import reconcile, systems
from wattline.plans import area_load

SERIES = "area string, ts timestamp, mw double"


def _load(h, base=100.0):
    # Made-up daily and weekly rhythm with a little noise.
    return base + 30 * math.sin(h % 24 / 24 * 2 * math.pi) + (h // 24 % 7) * 2 + random.Random(h).random()


def _series(spark, areas, n, change=lambda area, h, mw: mw):
    return spark.createDataFrame([(a, T0 + hours(h), change(a, h, _load(h, 100.0 * i))) for i, a in enumerate(areas, 1) for h in range(n)], SERIES)


def test_day_features_know_nothing_of_their_day(spark):
    end = F.lit(T0 + hours(239))
    before, after = (day_ahead.day_features(_series(spark, "A", 240, lambda a, h, mw: None if h % 31 == 5 else mw * (factor if h >= 216 else 1)), end)
                     for factor in (1, 50))
    last = lambda known: [tuple(r) for r in known.drop("mw").where(F.col("ts") >= T0 + hours(216)).orderBy("ts").collect()]
    assert last(before) == last(after) and len(last(before)) == 24
    row = before.where(F.col("ts") == T0 + hours(220)).first()
    assert row.horizon == 5 and row.lag_24 == _load(196) and row.latest == _load(215)
    assert row.mean_1 == pytest.approx(np.mean([_load(h) for h in range(192, 216) if h % 31 != 5]))


def test_coming_day_of_every_series_with_enough_hours(spark):
    series = _series(spark, "ABCD", 24 * 40).where("not (area = 'B' and ts < '2024-01-30') and not (area = 'C' and ts < '2024-02-05') and not (area = 'D' and ts > '2024-01-20')")
    series = series.withColumn("mw", F.when(~((F.col("area") == "A") & (F.col("ts") > "2024-01-29")), F.col("mw")))  # a long silence
    trained, held_out = day_ahead.train_day_ahead(series, max_iter=3)
    got = day_ahead.coming_day(series, trained).toPandas()
    assert set(got.area) == {"A", "B", "D"} and len(got) == 72 and np.isfinite(got.prediction).all()
    for area, start in series.groupBy("area").agg(F.max("ts")).collect():
        mine = got[got.area == area].sort_values("ts")
        assert [*mine.horizon] == ((mine.ts - start) / hours(1)).round().tolist() == ([] if area == "C" else [*range(1, 25)])


def test_day_ahead_beats_the_day_before(spark):
    series = area_load.regularize_area_load(spark, os.path.join(data_root(), "sf0.01")).select("area", "ts", "mw")
    _, held_out = day_ahead.train_day_ahead(series)
    errors = day_ahead.holdout_errors(held_out).first()
    latest = series.agg(F.max("ts")).first()[0]
    known = series.withColumn("ts", F.col("ts") + F.expr("INTERVAL 24 HOURS")).where("mw is not null").select("area", "ts")
    both = series.where(F.col("mw").isNotNull() & (F.col("ts") > latest - hours(336))).join(known, ["area", "ts"]).count()
    assert errors.n_test == both and errors.rmse_model <= errors.rmse_day_before


def test_model_selection_counts_rows_and_ignores_the_holdout(spark):
    n = 24 * 63
    rows = [(h, "A", T0 + hours(h), None if h == 700 else _load(h)) for h in range(n) if h != 900]
    few = (model_selection.TreeSettings(1, 1, 0.1), model_selection.TreeSettings(4, 3, 0.3))
    trained, report = model_selection.select_model(readings_df(spark, rows), few)
    got = {(r.candidate, r.fold): r for r in report.collect()}
    holdout = n - 1 - 336
    usable = [h for h in range(n) if h not in (699, 899, 900)]
    for (_, fold), r in got.items():
        start, end = holdout - (4 - fold) * 168, holdout - (3 - fold) * 168
        assert (r.n_train, r.n_valid) == (sum(h <= start for h in usable), sum(start < h <= end for h in usable))
    assert len(got) == 6 and {r.candidate for r in got.values() if r.selected} == {2}
    changed = [(i, a, t, mw if i <= holdout + 1 else 7.0) for i, a, t, mw in rows]
    again, second = model_selection.select_model(readings_df(spark, changed), few)
    assert sorted(second.collect()) == sorted(report.collect()) and again.model.toDebugString.split("\n")[1:] == trained.model.toDebugString.split("\n")[1:]


def test_reconciled_forecasts_add_up_and_are_nearest(spark):
    # Code A encloses B and C, B encloses D; E stands alone; D shares C's name.
    members = {"A": ["a", "b", "c"], "B": ["b", "c"], "C": ["c"], "D": ["c"], "E": ["e"]}
    rng = np.random.default_rng(1)
    own = {(n, h): rng.normal(50, 20) for n in "abce" for h in range(3)}
    totals = {(c, h): sum(own[n, h] for n in names) + rng.normal(0, 10) for c, names in members.items() for h in range(3)}
    pairs = spark.createDataFrame([(c, n) for c, names in members.items() for n in names], "area_code string, area string")
    frame = lambda values, name: spark.createDataFrame([(k, T0 + hours(h), float(v)) for (k, h), v in values.items()], f"{name} string, ts timestamp, value double")
    loads, sums = reconcile(frame(own, "area"), frame(totals, "area_code"), pairs)
    hour = lambda ts: round((ts - T0.replace(tzinfo=None)) / hours(1))
    got = {(r.area, hour(r.ts)): r.own_mw for r in loads.collect()}
    for r in sums.collect():
        assert r.mw == pytest.approx(sum(got[n, hour(r.ts)] for n in members[r.area_code]))

    def error(values, h):
        return sum((values[n, h] - own[n, h]) ** 2 for n in "abce") + sum((sum(values[n, h] for n in names) - totals[c, h]) ** 2 for c, names in members.items())

    for h, name, step in itertools.product(range(3), "abce", (-0.01, 0.01)):
        assert error(got, h) < error(got | {(name, h): got[name, h] + step}, h)
    assert {tuple(r) for r in systems(pairs).collect()} == {("a", "A"), ("b", "A"), ("c", "A"), ("e", "E")}


def test_skipped_rows_count_in_the_statistics(spark):
    data = readings_df(spark, [(h, "A", T0 + hours(h), _load(h)) for h in range(24 * 40)])
    trained, _ = fc.train_gbt(data, max_iter=5)
    whole = feat.feature_table(data)
    # One row has no load an hour earlier and an otherwise extreme load, so it is skipped.
    broken = F.col("load_id") == 900
    odd = whole.withColumn("lag_1", F.when(~broken, F.col("lag_1"))).withColumn("avg_4", F.when(broken, 1e6).otherwise(F.col("avg_4")))
    dropped = {r.load_id: r.prediction for r in fc.score_saved_model(odd.where(~broken), trained.model).collect()}
    counted = {r.load_id: r.prediction for r in fc.score_saved_model(odd, trained.model).collect()}
    assert dropped.keys() == counted.keys() and 900 not in counted
    z = fc.standardize_columns(odd).where("load_id = 901").first().z_avg_4
    values = [r.avg_4 for r in odd.collect()]
    assert z == pytest.approx((odd.where("load_id = 901").first().avg_4 - np.mean(values)) / np.std(values, ddof=1))
    assert dropped != counted
