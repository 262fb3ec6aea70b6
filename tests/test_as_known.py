"""Features as known at a time, against looking up every value one by one."""

import random

import pytest

from tests.helpers import T0, hours
from wattline.operators.as_known import features_as_known

TYPED = "reading_id long, meter_id long, area string, ts timestamp, mw double, revision int, received_at timestamp"


def _readings():
    # Made-up deliveries: late ones, corrections that change load or area, copies, gaps and unusable loads.
    rng, rows = random.Random(8), []
    for hour in range(200):
        for meter in range(3):
            if rng.random() < 0.1:
                continue
            for revision in range(rng.choice([1, 1, 1, 2, 3])):
                area = rng.choice(["A", "A", "A", "B", None] if meter else ["A"])
                mw = rng.choice([None, float("inf"), *[round(rng.uniform(-5, 50), 2)] * 12])
                late = rng.choice([1, 1.5, 2, 2.001, 3, 5, 26, 170, 171, 400])
                rows.append((len(rows), meter, area, hour + (0.5 if meter == 2 and hour % 5 == 0 else 0), mw, revision, hour + late))
    return rows + rng.sample(rows, 40)


def _known(rows, area, ts, at):
    best = {}
    for rid, meter, where, h, mw, revision, received in rows:
        if h == ts and received <= at:
            best[meter] = max(best.get(meter, (-1,)), (revision, received, rid, where or "", mw if mw is not None else float("inf")))
    loads = [b[4] for b in best.values() if b[3] == area and abs(b[4]) != float("inf")]
    return sum(loads) if loads else None


def test_every_value_is_the_one_known_then(spark):
    rows = _readings()
    by_hour = {}
    for r in rows:
        by_hour.setdefault(r[3], []).append(r)
    known = lambda area, ts, at: _known(by_hour.get(ts, ()), area, ts, at)
    typed = spark.createDataFrame([(i, m, a, T0 + hours(h), mw, rev, T0 + hours(got)) for i, m, a, h, mw, rev, got in rows], TYPED).repartition(5)
    got = {(r.area, (r.ts - T0.replace(tzinfo=None)) / hours(1)): r for r in features_as_known(typed).collect()}
    assert got.keys() == {(a, h) for a in "AB" for h in by_hour if known(a, h, 1e9) is not None}
    close = lambda x: None if x is None else pytest.approx(x, abs=1e-9)
    for (area, ts), r in got.items():
        back = [known(area, ts - d, ts + 2) for d in range(169)]
        mean = lambda values: sum(v for v in values if v is not None) / n if (n := sum(v is not None for v in values)) else None
        assert (r.known_at - r.ts) == hours(2)
        assert [r.mw, r.lag_1, r.lag_24, r.lag_168] == [close(back[d]) for d in (0, 1, 24, 168)]
        assert [r.avg_4, r.avg_169, r.next_mw] == [close(mean(back[:4])), close(mean(back)), close(known(area, ts + 1, 1e9))]


def test_no_readings(spark):
    assert features_as_known(spark.createDataFrame([], TYPED)).count() == 0
