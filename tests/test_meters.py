import datetime as dt
import itertools
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from wattline.operators import meter_load
from wattline.plans import meters
from wattline.sources.meter_readings import METER_READINGS_SCHEMA, parse_readings, split_readings

UTC = dt.timezone.utc
R0 = dt.datetime(2024, 1, 1, tzinfo=UTC)


def _raw(spark, rows):
    # Made-up telemetry rows: (reading_id, meter_id, name, interval text, mw, revision, received hour).
    full = [(rid, mid, name, text, mw, None, "A", rev, R0 + dt.timedelta(hours=recv), "feed/b1.csv", None)
            for rid, mid, name, text, mw, rev, recv in rows]
    return spark.createDataFrame(full, METER_READINGS_SCHEMA)


ROWS = [
    (1, 10, "A-TAC", "2024-01-01T00:00:00-00:00", 5.0, 0, 1),
    (1, 10, "A-TAC", "2024-01-01T00:00:00-00:00", 5.0, 0, 1),      # redelivered copy
    (2, 10, "A-TAC", "2024-01-01T00:00:00-00:00", 6.0, 1, 30),     # correction
    (3, 11, " a-tac", "2023-12-31T17:00:00-07:00", -2.0, 0, 2),    # local time, same hour
    (4, 11, "A-TAC", "2024-01-01T03:00:00-00:00", 1.0, 0, 5),
    (5, 12, "A-TAC", "N/A", 1.0, 0, 5),                            # unparseable
    (6, 12, "B-TAC", "2024-01-01T01:00:00+00:00", float("nan"), 0, 5),
    (7, 12, "B-TAC", "2024-01-01T02:00:00+00:00", 4.0, 0, 60),
    (8, 13, None, "2024-01-01T02:00:00+00:00", 4.0, 0, 6),
]


def _typed(spark, rows=ROWS):
    valid, _ = split_readings(_raw(spark, rows), drop_copies=False)
    return valid


def test_split_quarantines_bad_text_and_drops_copies(spark):
    valid, quarantine = split_readings(_raw(spark, ROWS))
    assert sorted(r.reading_id for r in valid.collect()) == [1, 2, 3, 4, 6, 7, 8]
    assert [(r.reading_id, r.reason) for r in quarantine.collect()] == [(5, "bad_ts")]


def test_current_picks_latest_revision(spark):
    cur = {(r.meter_id, r.ts): r for r in meter_load.current_readings(_typed(spark)).collect()}
    assert cur[(10, dt.datetime(2024, 1, 1))].mw == 6.0
    assert len(cur) == 6


def test_hourly_grid_sums_signed_loads(spark):
    out = meter_load.hourly_area_load(meter_load.current_readings(_typed(spark))).orderBy("area", "ts").collect()
    a = [(r.ts.hour, r.mw, r.n_meters) for r in out if r.area == "A-TAC"]
    assert a == [(0, 4.0, 2), (1, None, 0), (2, None, 0), (3, 1.0, 1)]
    b = [(r.ts.hour, r.mw, r.n_meters) for r in out if r.area == "B-TAC"]
    assert b == [(2, 4.0, 1)]


def _rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_each_reading_is_parsed_in_its_own_batch_only(spark, monkeypatch):
    folder, split, parsed = _meter_folder(spark, ROWS), meters.mr.split_readings, []

    def counting(raw, **how):
        parsed.append(raw.count())
        return split(raw, **how)

    monkeypatch.setattr(meters.mr, "split_readings", counting)
    meters.incremental_hourly_area_load(spark, folder, n_batches=3)
    assert len(parsed) == 3 and sum(parsed) == len(ROWS)


def test_spike_report_matches_brute_force(spark):
    # Made-up loads: meter 1 has one reading 100 times its usual load.
    rows = [(1, R0 + dt.timedelta(hours=h), 100 + h, "A", 2.0 + 0.01 * h, 0, R0) for h in range(20)]
    rows.append((1, R0 + dt.timedelta(hours=20), 200, "A", 210.0, 0, R0))
    rows += [(2, R0 + dt.timedelta(hours=h), 300 + h, "A", 0.0, 0, R0) for h in range(5)]
    rows.append((3, R0, 400, "B", None, 0, R0))
    cur = spark.createDataFrame(rows, "meter_id long, ts timestamp, reading_id long, area string, mw double, "
                                      "revision int, received_at timestamp")
    got = [(r.meter_id, r.mw) for r in meter_load.spike_report(cur).collect()]
    expected = []
    for m in {1, 2, 3}:
        vals = [r[4] for r in rows if r[0] == m and r[4] is not None]
        if not vals:
            continue
        typical = sorted(abs(v) for v in vals)[(len(vals) + 1) // 2 - 1]
        expected += [(m, v) for v in vals if typical > 0 and abs(v) / typical > 50]
    assert sorted(got) == sorted(expected) == [(1, 210.0)]


def test_late_delivery_report_matches_brute_force(spark):
    # A late reading that a higher revision overrides, and a second made-up batch file.
    rows = ROWS + [(9, 10, "A-TAC", "2024-01-01T00:00:00-00:00", 5.5, 0, 40)]
    raw = _raw(spark, rows).withColumn(
        "source_file", F.when(F.col("reading_id").isin(2, 7), "feed/late.csv").otherwise("feed/b1.csv"))
    typed = parse_readings(raw, carry=("source_file",)).where("_valid")
    got = {(r.source_file, r.area): tuple(r)[2:] for r in meter_load.late_delivery_report(typed).collect()}

    rs = typed.collect()
    late = {r.reading_id: (r.received_at - r.ts).total_seconds() / 3600 - 1 for r in rs}
    best = {}
    for r in rs:
        k = (r.meter_id, r.ts)
        if k not in best or (r.revision, r.received_at, r.reading_id) > (best[k].revision, best[k].received_at, best[k].reading_id):
            best[k] = r
    ontime = {}
    for r in rs:
        k = (r.meter_id, r.ts)
        rank = lambda x: (x.revision, x.received_at, x.reading_id)
        if late[r.reading_id] <= 24 and (k not in ontime or rank(r) > rank(ontime[k])):
            ontime[k] = r

    def load(chosen, area, ts):
        loads = [x.mw for x in chosen.values() if x.area == area and x.ts == ts and x.mw is not None]
        return sum(loads) if area and loads else None

    want = {}
    for r in rs:
        key = (r.source_file, r.area)
        n, n_late, mx = want.get(key, (0, 0, None))[:3]
        h = late[r.reading_id]
        if h > 24:
            n_late += 1
            mx = h if mx is None else max(mx, h)
        want[key] = (n + 1, n_late, mx)
    for key in want:
        cur = [b for b in best.values() if (b.source_file, b.area) == key and late[b.reading_id] > 24]
        want[key] = want[key] + (len(cur), len({b.ts for b in cur if load(best, b.area, b.ts) != load(ontime, b.area, b.ts)}))
    assert got == want
    assert got[("feed/late.csv", "A-TAC")] == (1, 1, 29.0, 1, 1)
    assert got[("feed/b1.csv", "A-TAC")][1:4] == (1, 39.0, 0)


def test_only_late_readings_that_change_a_load_count(spark):
    # All three arrive late: without load, without area, and with a load.
    rows = [(1, 1, "A-TAC", "2024-01-01T00:00:00-00:00", None, 0, 40), (2, 2, None, "2024-01-01T01:00:00-00:00", 5.0, 0, 40),
            (3, 3, "A-TAC", "2024-01-01T02:00:00-00:00", 5.0, 0, 40)]
    typed = parse_readings(_raw(spark, rows), carry=("source_file",)).where("_valid")
    got = {r.area: (r.n_current_late, r.n_hours_changed) for r in meter_load.late_delivery_report(typed).collect()}
    assert got == {"A-TAC": (2, 1), None: (1, 0)}


def _meter_folder(spark, rows):
    folder = tempfile.mkdtemp(prefix="wattline-meters-", dir="/tmp")
    _raw(spark, rows).write.parquet(f"{folder}/meter_readings.parquet")
    return folder


def test_revision_that_empties_an_edge_hour_shrinks_the_stored_series(spark):
    # The only load of the last day becomes null by a later correction.
    rows = ROWS + [(20, 30, "A-TAC", "2024-01-03T00:00:00-00:00", 3.0, 0, 50), (21, 30, "A-TAC", "2024-01-03T00:00:00-00:00", None, 1, 90)]
    folder = _meter_folder(spark, rows)
    got = _rows_of(meters.incremental_hourly_area_load(spark, folder, n_batches=5))
    assert got == _rows_of(meters.hourly_area_load(spark, folder))
    assert max(r[1] for r in got) == dt.datetime(2024, 1, 1, 3)


def test_stopped_run_resumes_and_repeated_batches_change_nothing(spark, monkeypatch):
    folder, root = _meter_folder(spark, ROWS), tempfile.mkdtemp(prefix="wattline-resume-", dir="/tmp")
    refresh, calls = meters.refresh_hourly, []

    def stop_in_second(*args):
        calls.append(args)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        refresh(*args)

    monkeypatch.setattr(meters, "refresh_hourly", stop_in_second)
    with pytest.raises(RuntimeError):
        meters.incremental_hourly_area_load(spark, folder, folder=root)
    # The second batch is applied again, after its readings were written already.
    got = _rows_of(meters.incremental_hourly_area_load(spark, folder, folder=root))
    assert got == _rows_of(meters.hourly_area_load(spark, folder))
    assert len(calls) == 5


def test_empty_deliveries_give_empty_tables(spark):
    folder = _meter_folder(spark, [])
    for job in (meters.ingest_meter_readings, meters.upsert_meter_readings, meters.hourly_area_load,
                meters.incremental_hourly_area_load, meters.late_delivery_report, meters.meter_load_feature_table):
        out = job(spark, folder)
        assert out.columns and out.count() == 0


def test_half_hour_readings_do_not_break_the_grid(spark):
    hours = spark.createDataFrame([("A", R0, 1.0), ("A", R0 + dt.timedelta(minutes=90), 2.0)], "area string, ts timestamp, mw double")
    assert [r.mw for r in meter_load.fill_hour_gaps(hours, {"mw": None}).orderBy("ts").collect()] == [1.0, 2.0]
