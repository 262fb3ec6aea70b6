"""Small tables whose results are worked out by hand."""

import datetime as dt
import math
import os

import pytest

from tests.conftest import data_root
from tests.helpers import T0, hours, ramp
from wattline.operators import features as feat
from wattline.operators import scaling
from wattline.plans import area_load
from wattline.sources.events import dense_event_load, hourly_event_load
from wattline.sources.load_table import AREA_LOAD_SCHEMA, split_ingest

START = dt.datetime(2024, 1, 1)


def _load(spark, rows):
    # Made-up published rows: (name, hour, run, mw).
    full = [(i, a, None if h is None else T0 + hours(h), T0 + hours((h or 0) + 1), START.date(), 1, run, mw, None) for i, (a, h, run, mw) in enumerate(rows)]
    return spark.createDataFrame(full, AREA_LOAD_SCHEMA)


def test_feature_moments(spark):
    rows = spark.createDataFrame([("A", 1.0, 5.0), ("A", 2.0, 5.0), ("A", None, 5.0), ("A", 6.0, 5.0), ("B", 7.0, None)], "area string, x double, y double")
    got = {(r.area, r.feature): (r["mean"], r["std"]) for r in scaling.feature_moments(rows, ("x", "y")).collect()}
    # Deviations of 1, 2 and 6 from 3 are 2, 1 and 3: 14 in squares, halved for the sample.
    assert got == {("A", "x"): (3.0, pytest.approx(math.sqrt(7))), ("A", "y"): (5.0, 0.0), ("B", "x"): (7.0, None), ("B", "y"): (None, None)}


def test_ingest_parts_clean_rows_from_bad_ones(spark):
    rows = [("\tvalley - x ", 0, "ACTUAL", math.nan), ("B", None, "ACTUAL", 1.0), ("B", 1, "DAM", 1.0), ("B", None, "DAM", 1.0), ("B", 2, "ACTUAL", 3.0)]
    clean, quarantine = split_ingest(_load(spark, rows))
    assert sorted(tuple(r) for r in clean.collect()) == [(0, "VALLEY-X", START, None), (4, "B", START + hours(2), 3.0)]
    assert [tuple(r) for r in quarantine.collect()] == [(1, "null_ts")]


def test_loads_from_events(spark):
    minute = lambda m: START + dt.timedelta(minutes=m)
    rows = [("view", minute(5), 0.105), ("view", minute(59), 0.2), ("view", minute(125), math.inf), ("buy", minute(190), 3.0), ("buy", None, 4.0), (None, minute(1), 5.0)]
    hourly = hourly_event_load(spark.createDataFrame(rows, "event_type string, ts timestamp_ntz, value double"))
    assert {(r.area, r.ts): r.mw for r in hourly.collect()} == {("view", START): 0.31, ("view", START + hours(2)): None, ("buy", START + hours(3)): 3.0}
    dense = {(r.area, (r.ts - START) / hours(1)): r.mw for r in dense_event_load(hourly).collect()}
    assert dense == {("view", 0): 0.31, ("view", 1): 0.0, ("view", 2): None, ("view", 3): 0.0, ("buy", 0): 0.0, ("buy", 1): 0.0, ("buy", 2): 0.0, ("buy", 3): 3.0}


def test_approximate_medians_of_a_ramp(spark):
    (r,) = feat.approx_feature_medians(ramp(spark, n=400)).collect()
    # Loads 1000 to 1399: lags drop the last 24 or 168 of them.
    assert (r.median_lag_24, r.median_lag_168) == (1187.0, 1115.0)


def test_saved_model_lists_the_trees_it_holds(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    rows = area_load.load_saved_model(spark, data_dir).orderBy("tree").collect()
    model = area_load.fc.GBTRegressionModel.load(f"{area_load.trained_model_dir(spark, data_dir)}/model")
    assert [r.tree for r in rows] == list(range(model.getNumTrees)) and sum(r.nodes for r in rows) == model.totalNumNodes
    assert [r.weight for r in rows] == list(model.treeWeights) and all(r.depth <= model.getMaxDepth() for r in rows)
