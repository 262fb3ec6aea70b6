"""Duration curves against sorted loads."""

import math
import random

import pytest

from tests.helpers import F, T0, hours
from wattline.operators import duration


@pytest.mark.parametrize("days", [1, 31, 500])
def test_curves_from_daily_summaries_are_within_one_percent(spark, days):
    rng = random.Random(days)
    loads = {a: [round(rng.gauss(100, 30), rng.choice([0, 3])) for _ in range(24 * days)] for a in "AB"}
    rows = [(a, T0 + hours(h), mw) for a, all_mw in loads.items() for h, mw in enumerate(all_mw)]
    rows += [("A", T0, math.inf), ("A", T0, None), ("C", T0, -math.inf), ("B", T0, math.nan)]
    summaries = duration.daily_summaries(spark.createDataFrame(rows, "area string, ts timestamp, mw double").repartition(7)).checkpoint()
    assert summaries.count() == 2 * days
    got = {}
    for r in duration.duration_curves(summaries, F.lit("all")).collect():
        got.setdefault(r.area, {})[r.exceed_pct] = r.mw
        assert r.n_hours == 24 * days
    assert got.keys() == loads.keys()
    for area, curve in got.items():
        mine = loads[area]
        assert curve[0] == max(mine) and curve[100] == min(mine) and [curve[p] for p in sorted(curve)] == sorted(curve.values(), reverse=True)
        for p, mw in curve.items():
            assert mw in mine
            assert sum(x > mw for x in mine) <= (p + 1) / 100 * len(mine) and sum(x >= mw for x in mine) >= (p - 1) / 100 * len(mine)
