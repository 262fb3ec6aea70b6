import datetime as dt
import math
import time

import pytest
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from tests.helpers import T0, hours, ramp, readings_df
from tests.tree_walk import score_with_tree_walk
from wattline.operators import features as feat
from wattline.operators import forecast as fc
from wattline.operators import reports, scaling


def test_standardize_values_constant_and_single(spark):
    df = spark.createDataFrame([(1, "a", [1.0, 5.0]), (2, "a", [2.0, 5.0]), (3, "a", [3.0, 5.0]), (4, "b", [7.0, 1.0])],
                               "load_id long, area string, features array<double>")
    out = {r.load_id: r.scaled for r in scaling.standardize_arrays(df, width=2).collect()}
    assert out == {1: [-1.0, 0.0], 2: [0.0, 0.0], 3: [1.0, 0.0], 4: [0.0, 0.0]}


def test_standardize_matches_mllib_for_one_area(spark):
    vectors = scaling.assemble_features(feat.feature_table(ramp(spark)))
    ours = {r.load_id: r.scaled for r in scaling.standardize_arrays(vectors).collect()}
    vec = vectors.withColumn("v", array_to_vector("features"))
    model = StandardScaler(inputCol="v", outputCol="s", withMean=True, withStd=True).fit(vec)
    theirs = {r.load_id: r.s for r in model.transform(vec).select("load_id", vector_to_array("s").alias("s")).collect()}
    for k, v in ours.items():
        assert v == pytest.approx(theirs[k], abs=1e-9)


def test_assemble_skips_or_fails_on_missing(spark):
    rows = [(i, "A", T0 + hours(i), 1000.0 + i) for i in range(200)]
    rows[150] = (150, "A", T0 + hours(150), None)
    rows[151] = (151, "A", T0 + hours(151), None)
    ft = feat.feature_table(readings_df(spark, rows), n=None)
    assert scaling.assemble_features(ft).count() == 199
    missing = scaling.incomplete_rows(ft).collect()
    assert [(r.load_id, r.missing) for r in missing] == [(151, ["lag_1"])]
    with pytest.raises(Exception):
        scaling.assemble_features(ft, strict=True).collect()


def test_fixed_ensemble_on_ramp(spark):
    preds = fc.score_fixed_ensemble(feat.feature_table(ramp(spark))).orderBy("ts").collect()
    assert preds[0]["prediction"] == 1095.0 and preds[-1]["prediction"] == 1308.5
    first = reports.first_prediction(fc.score_fixed_ensemble(feat.feature_table(ramp(spark)))).first()
    assert first["ts"] == dt.datetime(2024, 1, 1, 8) and first["prediction"] == 1095.0


def test_area_summary_on_ramp(spark):
    feats = feat.feature_table(ramp(spark))
    from wattline.operators import series
    s = reports.area_summary(fc.score_fixed_ensemble(feats), series.trailing_demand(ramp(spark))).first()
    assert s.first_prediction_mw == 1095
    assert len(s.hours) == len(s.loads) == 24 and s.loads[-1] == 1399.0


def _two_area_readings(spark, n=24 * 40):
    rows = []
    for a, (base, amp) in {"A": (1000.0, 300.0), "B": (50.0, 10.0)}.items():
        for i in range(n):
            mw = base + amp * math.sin(2 * math.pi * (i % 24) / 24) + (i % 5)
            rows.append((len(rows), a, T0 + hours(i), round(mw, 2)))
    return readings_df(spark, rows)


@pytest.fixture(scope="module")
def trained(spark, tmp_path_factory):
    data = _two_area_readings(spark)
    model, report = fc.train_gbt(data, max_iter=15, max_depth=4)
    path = str(tmp_path_factory.mktemp("model"))
    model.save(path)
    return data, path, report.first()


def test_training_report_and_quality(trained):
    _, _, rep = trained
    assert rep.n_train > 0 and rep.n_test > 0
    assert rep.rmse_model <= rep.rmse_persistence


def test_saved_model_round_trip_and_tree_walk(spark, trained):
    data, path, _ = trained
    loaded = fc.TrainedModel.load(spark, path)
    feats = feat.feature_table(data)
    a = {r.load_id: r.prediction for r in fc.score_saved_model(feats, loaded.model).collect()}
    b = {r.load_id: r.prediction for r in score_with_tree_walk(spark, feats, path).collect()}
    assert a.keys() == b.keys() and len(a) == feats.count()
    for k in a:
        assert a[k] == pytest.approx(b[k], rel=1e-12, abs=1e-9)


def test_next_hour_forecast_stamps_next_hour(spark, trained):
    data, path, _ = trained
    out = {r.area: r for r in fc.next_hour_forecast(data, fc.TrainedModel.load(spark, path)).collect()}
    assert set(out) == {"A", "B"}
    assert out["A"]["ts"] == dt.datetime(2024, 1, 1) + dt.timedelta(hours=24 * 40)


def test_area_accuracy_pools_to_training_report(spark, trained):
    data, path, rep = trained
    rows = fc.area_forecast_accuracy(data, fc.TrainedModel.load(spark, path)).collect()
    assert {r.area for r in rows} == {"A", "B"}
    n = sum(r.n_test for r in rows)
    assert n == rep.n_test
    pooled_model = math.sqrt(sum(r.n_test * r.rmse_model ** 2 for r in rows) / n)
    pooled_persistence = math.sqrt(sum(r.n_test * r.rmse_persistence ** 2 for r in rows) / n)
    assert pooled_model == pytest.approx(rep.rmse_model, rel=1e-9)
    assert pooled_persistence == pytest.approx(rep.rmse_persistence, rel=1e-9)


def test_other_areas_do_not_change_predictions(spark, trained):
    data, path, _ = trained
    model = fc.TrainedModel.load(spark, path).model
    both = {r.load_id: r.prediction for r in fc.score_saved_model(feat.feature_table(data), model).collect()}
    alone = {r.load_id: r.prediction for r in
             fc.score_saved_model(feat.feature_table(data.where(F.col("area") == "B")), model).collect()}
    assert all(both[k] == pytest.approx(v) for k, v in alone.items())


@pytest.mark.parametrize("source", ["area_load", "meters"])
def test_trained_model_beats_persistence_on_tables(spark, sf001, source):
    from wattline.plans import area_load, meters
    if source == "area_load":
        series, order = area_load.readings(spark, sf001), None
    else:
        series, order = meters.hourly_area_load(spark, sf001).select("area", "ts", "mw"), meters.hour_order()
    _, report = fc.train_gbt(series, oldest_first=order)
    row = report.first()
    assert row.n_test > 0 and row.rmse_model <= row.rmse_persistence


def test_training_uses_every_labelled_row_in_any_time_zone(spark, monkeypatch):
    # 30 days of one area; a gap after hour 500, and one hour without load.
    rows = [(i, "A", T0 + hours(i), None if i == 400 else 100.0 + i % 24) for i in range(720) if i != 501]
    latest = 719
    labelled = [i for i, _, _, _ in rows if i not in (399, 500, 719)]
    want = (sum(i <= latest - 336 for i in labelled), sum(i > latest - 336 for i in labelled))
    for zone in ("UTC", "Europe/Berlin"):
        monkeypatch.setenv("TZ", zone)
        time.tzset()
        try:
            _, report = fc.train_gbt(readings_df(spark, rows), max_iter=2, max_depth=2)
            got = report.first()
        finally:
            monkeypatch.undo()
            time.tzset()
        assert (got.n_train, got.n_test) == want


def test_training_does_not_depend_on_how_rows_are_dealt(spark):
    # Enough rows that split candidates come from a sample.
    rows = spark.range(12_000).select(F.lit("A").alias("area"), F.timestamp_seconds(F.col("id") * 3600).alias("ts"),
                                      array_to_vector(F.array(F.sin("id"), F.cos(F.col("id") * 3))).alias("features"),
                                      (F.sin("id") * F.cos(F.col("id") * 3)).alias("target"))
    sc, trees = spark.sparkContext, []
    for parts in (3, 60):
        sc.setJobGroup(f"training-{parts}", "")
        trees.append(fc.fit_trees(rows.repartition(parts), max_iter=3, max_depth=3, step_size=0.2).toDebugString.split("\n", 1)[1])
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert trees[0] == trees[1]
    # Few stages have a task for each of the 60 parts: those before the rows are dealt anew.
    tracker = sc.statusTracker()
    stages = {s for job in tracker.getJobIdsForGroup("training-60") for s in tracker.getJobInfo(job).stageIds}
    assert sum(info.numTasks >= 60 for s in stages if (info := tracker.getStageInfo(s))) <= 4 < len(stages)
