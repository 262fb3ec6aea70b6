"""Cleaned readings, outages and load of areas, on small tables worked out by hand or by brute force."""

import datetime as dt
import random

import pytest

from tests.helpers import T0, hours
from wattline.operators import areas as ar
from wattline.operators import cleaning
from wattline.sources.registers import AREAS_SCHEMA, METERS_SCHEMA

INF, NAN = float("inf"), float("nan")
CLEAN = cleaning.CLEAN_SCHEMA


def _meters(spark, rows):
    # (meter_id, capacity, installed hour, retired hour)
    full = [(m, f"C{m}", "LOAD", "s", cap, T0 + hours(a), None if b is None else T0 + hours(b)) for m, cap, a, b in rows]
    return spark.createDataFrame(full, METERS_SCHEMA)


def _areas(spark, rows):
    # (code, cleaned name, parent, zone)
    full = [(c, n, "ba", z, p, dt.date(2020, 1, 1), None, 1.0, n) for c, n, p, z in rows]
    return spark.createDataFrame(full, AREAS_SCHEMA + ", area string")


def _hour(ts):
    return (ts - T0.replace(tzinfo=None)) / hours(1)


def test_outages_match_checking_every_hour(spark):
    rng = random.Random(4)
    service = {m: (rng.choice([-500, rng.randint(-5, 40) + rng.choice([0, 0.5])]), rng.choice([None, rng.randint(10, 70) + rng.choice([0, 0.25])]))
               for m in range(30)}
    heard = {(m, h) for m in range(28) for h in range(60) if rng.random() < 0.6} | {(99, -1), (99, 62)}  # 28 and 29 stay silent
    kept = spark.createDataFrame([(m, T0 + hours(h + rng.choice([0, 0.4])), "A", 1.0, False) for m, h in heard], CLEAN)
    want = set()
    for m, (a, b) in service.items():
        missing = [h for h in range(-1, 63) if h >= a and (b is None or h + 1 <= b) and (m, h) not in heard]
        for h in missing:
            if h - 1 not in missing:
                end = next(e for e in range(h + 1, 99) if e not in missing)
                want.add((m, f"C{m}", h, end, end - h, end == 63))
    got = cleaning.meter_outages(kept, _meters(spark, [(m, 1.0, a, b) for m, (a, b) in service.items()])).collect()
    assert {(r.meter_id, r.area_code, _hour(r.start_ts), _hour(r.end_ts), r.n_hours, r.ongoing) for r in got} == want and len(got) == len(want)


def test_enclosed_areas_over_levels_and_loops(spark):
    links = [("A", "A", None), ("B", "B", "A"), ("C", "C", "B"), ("D", "D", "C"), ("E", "E", "D"), ("X", "X", "Y"), ("Y", "Y", "X"), ("Z", "Z", "gone")]
    got = {}
    for r in ar.enclosed_areas(_areas(spark, [(*r, "UTC") for r in links])).collect():
        got.setdefault(r.area_code, []).append(r.member_code)
    want = {"A": "ABCDE", "B": "BCDE", "C": "CDE", "D": "DE", "E": "E", "X": "XY", "Y": "XY", "Z": "Z"}
    assert {k: "".join(sorted(v)) for k, v in got.items()} == want


def test_enclosing_load_counts_a_shared_name_once(spark):
    areas = _areas(spark, [("A", "ONE", None, "UTC"), ("B", "TWO", "A", "UTC"), ("C", "TWO", "B", "UTC"), ("D", "ONE", "C", "UTC")])
    readings = spark.createDataFrame([(1, T0, "ONE", 1.0, False), (2, T0, "TWO", 10.0, True), (3, T0, "TWO", -4.0, False), (4, T0, "OTHER", 7.0, False),
                                      (5, T0 + hours(1), "TWO", 5.0, False), (6, T0, None, 9.0, False)], CLEAN)
    got = {(r.area_code, _hour(r.ts)): (r.mw, r.own_mw, r.n_areas) for r in ar.enclosing_load(readings, ar.member_names(areas)).collect()}
    assert got == {("A", 0): (7.0, 1.0, 2), ("B", 0): (7.0, 6.0, 2), ("C", 0): (7.0, 6.0, 2), ("D", 0): (1.0, 1.0, 1),
                   ("A", 1): (5.0, None, 1), ("B", 1): (5.0, 5.0, 1), ("C", 1): (5.0, 5.0, 1)}


def test_days_on_which_clocks_change(spark):
    # Los Angeles: 10 March 2024 has 23 hours, 3 November 25.
    start = {day: dt.datetime(2024, *day, utc, tzinfo=dt.timezone.utc) for day, utc in (((3, 10), 8), ((11, 3), 7))}
    rows = [(m, t + hours(h), "A", (1.0 + h % 20) if m == 1 else -0.5, False) for t in start.values() for h in range(30) for m in (1, 2)]
    meters = spark.createDataFrame([(1, "A", "LOAD", "s", 1.0, T0, None), (2, "A", "SOLAR_BTM", "s", 1.0, T0, None)], METERS_SCHEMA)
    areas = _areas(spark, [("A", "A", None, "America/Los_Angeles"), ("U", "A", None, "no such zone")])
    got = {(r.area_code, r.day.month, r.day.day): r for r in
           ar.daily_demand(spark.createDataFrame(rows, CLEAN), meters, areas, ["America/Los_Angeles", "UTC"]).collect()}
    for (month, day), n in (((3, 10), 23), ((11, 3), 25)):
        r = got["A", month, day]
        assert r.n_hours == n and r.solar_mwh == n / 2 and r.energy_mwh == sum(0.5 + h % 20 for h in range(n))
        assert r.peak_mw == 19.5 and r.peak_ts == (start[month, day] + hours(19)).replace(tzinfo=None)
        assert got["A", month, day + 1].n_hours == 30 - n
    assert got["U", 3, 10].n_hours == 16


def test_peak_shares_add_up_in_every_enclosing_area(spark):
    areas = _areas(spark, [("A", "ONE", None, "UTC"), ("B", "TWO", "A", "UTC")])
    readings = spark.createDataFrame([(1, T0, "ONE", 6.0, False), (2, T0, "TWO", 4.0, False), (2, T0 + hours(1), "TWO", 5.0, True), (1, T0 + hours(1), "ONE", 5.0, False),
                                      (3, T0 + hours(2), "TWO", 2.5, False), (4, T0 + hours(2), "TWO", -2.5, False)], CLEAN)
    got = {(r.area_code, r.meter_id): (_hour(r.peak_ts), r.peak_mw, r.meter_mw, r.share) for r in
           ar.coincident_peaks(readings, ar.member_names(areas), areas, ["UTC"]).collect()}
    assert got == {("A", 1): (0, 10.0, 6.0, 0.6), ("A", 2): (0, 10.0, 4.0, 0.4), ("B", 2): (1, 5.0, 5.0, 1.0)}
    flat = ar.coincident_peaks(readings.where("meter_id > 2"), ar.member_names(areas), areas, ["UTC"]).collect()
    assert {(r.area_code, r.meter_id, r.share) for r in flat} == {(a, m, None) for a in "AB" for m in (3, 4)}
