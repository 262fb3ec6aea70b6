"""Segments of meters by the shape of their day."""

import math
import os

import numpy as np
import pytest

from tests.conftest import data_root
from tests.helpers import T0, hours
from tests.test_cleaned_load import CLEAN, _areas, _meters
from wattline.operators.segments import daily_profiles, segment_profiles
from wattline.plans import cleaned_load


def test_profiles_follow_the_local_clock(spark):
    # Made-up meters: 1 peaks at noon in Honolulu (22:00 UTC), 2 has no area, 3 lacks an hour, 4 never had a load.
    load = {1: lambda h: 4.0 if h % 24 == 22 else -1.0, 2: lambda h: float(h % 24), 3: lambda h: 1.0, 4: lambda h: 0.0}
    rows = [(m, T0 + hours(h), "A", f(h), False) for m, f in load.items() for h in range(48) if not (m == 3 and h % 24 == 7)]
    areas = _areas(spark, [("C1", "A", None, "Pacific/Honolulu"), ("C3", "A", None, "nowhere")])
    got = {r.meter_id: r.profile for r in daily_profiles(spark.createDataFrame(rows, CLEAN), _meters(spark, [(1, 1.0, 0, None)]), areas,
                                                        ["Pacific/Honolulu", "UTC"]).collect()}
    assert got == {1: [1.0 if h == 12 else -0.25 for h in range(24)], 2: [h / 23 for h in range(24)]}


def test_few_different_profiles_are_a_segment_each(spark):
    shapes = [[float(i == j) for j in range(24)] for i in range(3)]
    placed, centres = segment_profiles(spark.createDataFrame([(m, shapes[m % 3]) for m in range(8)], "meter_id long, profile array<double>"))
    rows = placed.collect()
    assert {(r.meter_id % 3, r.segment) for r in rows} == {(0, 3), (1, 2), (2, 1)} and {r.distance for r in rows} == {0.0}
    assert segment_profiles(placed.select("meter_id", "profile").limit(0))[0].count() == 0


def test_segments_of_the_tables_are_tight(spark):
    rows = cleaned_load.meter_load_segments(spark, os.path.join(data_root(), "sf0.01")).collect()
    profiles, segment = np.array([r.profile for r in rows]), np.array([r.segment for r in rows])
    assert set(segment) == {1, 2, 3, 4} and len({r.meter_id for r in rows}) == len(rows)
    centres = np.array([profiles[segment == s].mean(0) for s in range(1, 5)])
    away = np.linalg.norm(profiles[:, None] - centres, axis=2)
    assert [r.distance for r in rows] == pytest.approx(away[np.arange(len(rows)), segment - 1])
    assert (away.min(1) >= away[np.arange(len(rows)), segment - 1] - 1e-6).all()
    assert sum(r.distance ** 2 for r in rows) <= ((profiles - profiles.mean(0)) ** 2).sum() / 4
    assert not any(math.isnan(r.distance) for r in rows)
