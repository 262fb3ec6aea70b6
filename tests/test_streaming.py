import random
import tempfile

from tests.helpers import T0, hours
from wattline.operators import series
from wattline.sources.load_table import canonical_readings, read_area_load
from wattline.sources.meter_readings import METER_READINGS_SCHEMA, read_meter_readings, split_readings
from wattline.sources.registers import METERS_SCHEMA
from wattline.streaming.load_stream import trailing_demand_stream
from wattline.streaming.silence_stream import (SILENCE_SCHEMA, STRETCH_SCHEMA, deliveries_as_stretches, merge_stretches, silence_stream,
                                               silences, silent_meter_alerts)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _stage(df, landing, n, order):
    df.repartitionByRange(n, order).write.mode("append").parquet(landing)


def test_trailing_stream_equals_batch(spark, sf0001):
    load = read_area_load(spark, f"{sf0001}/area_load.parquet")
    root = tempfile.mkdtemp(prefix="wattline-stream-", dir="/tmp")
    load.repartition(5).write.parquet(f"{root}/landing")
    out = trailing_demand_stream(spark, f"{root}/landing", f"{root}/state", max_files_per_trigger=2)
    expected = series.trailing_demand(canonical_readings(load))
    assert _rows(out) == _rows(expected)


def _delivered(spark, rows):
    # Made-up deliveries: (meter_id, hour received).
    full = [(i, m, "A", None, None, None, None, 0, T0 + hours(h), "f", None) for i, (m, h) in enumerate(rows)]
    return spark.createDataFrame(full, METER_READINGS_SCHEMA)


def test_silences_across_restarts(spark):
    # Meter 1 falls silent for good, 2 returns, 3 delivers exactly every three hours, 4 is the clock.
    rows = [(1, 0), (1, 1), (2, 0), (2, 2), (2, 9), (3, 0), (3, 3), (3, 6), (3, 9), (3, 12), *((4, h) for h in range(13)), (5, 9), (6, 9 - 1e-6)]
    want = {(1, 1, None), (2, 2, 9), (6, 9 - 1e-6, None)}
    hour = lambda ts: None if ts is None else (ts - T0.replace(tzinfo=None)) / hours(1)
    for cuts in ((99,), (1.5, 4.0, 99), (0, 2.5, 8.5, 9, 99)):
        for settled_after in (1, 168):
            root, seen = tempfile.mkdtemp(prefix="wattline-stream-", dir="/tmp"), -1
            for cut in cuts:
                # Every stop leaves the stream between two deliveries; files are delivered twice.
                batch = _delivered(spark, [r for r in rows if seen < r[1] <= cut])
                batch.union(batch).coalesce(1).write.mode("append").parquet(f"{root}/landing")
                found, seen = silence_stream(spark, f"{root}/landing", f"{root}/state", settled_after=settled_after), cut
            got = [(r.meter_id, hour(r.last_received_at), hour(r.resumed_at)) for r in found.collect()]
            assert len(got) == 3 and {(m, round(a, 9), b) for m, a, b in got} == {(m, round(a, 9), b) for m, a, b in want}


def test_stretches_merge_in_any_order(spark):
    rng = random.Random(6)
    times = sorted(rng.sample(range(400), 90))
    want = [(a, b) for a, b in zip(times, times[1:]) if b - a > 3]
    rng.shuffle(times)
    known = spark.createDataFrame([], STRETCH_SCHEMA)
    for part in (times[:30], times[30:60], times[20:90]):
        known = merge_stretches(known.unionByName(deliveries_as_stretches(_delivered(spark, [(1, h) for h in part])))).checkpoint()
    got = [((r.last_received_at - T0.replace(tzinfo=None)) / hours(1), (r.resumed_at - T0.replace(tzinfo=None)) / hours(1)) for r in silences(known).collect()]
    assert sorted(got) == want


def test_alerts_of_meters_in_service(spark):
    found = spark.createDataFrame([(m, T0, None) for m in range(5)], SILENCE_SCHEMA)
    service = {0: (3, None), 1: (4, None), 2: (0, 3), 3: (0, 4)}
    meters = spark.createDataFrame([(m, "A", "LOAD", "s", 1.0, T0 + hours(a), b and T0 + hours(b)) for m, (a, b) in service.items()], METERS_SCHEMA)
    assert {r.meter_id: r.in_service for r in silent_meter_alerts(found, meters).collect()} == {0: True, 1: False, 2: False, 3: True, 4: False}
