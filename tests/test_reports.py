import datetime as dt
import json

from tests.helpers import T0, hours, readings_df
from wattline.operators import reports, series
from wattline.functions.times import region_zone_ids


def test_series_records_round_trip(spark):
    df = readings_df(spark, [(1, "A", T0, 12.5), (2, "A", T0 + hours(1), None)])
    recs = {r.load_id: r.record for r in reports.series_records(series.project_series(df)).collect()}
    assert recs[1] == '{"time":"2024-01-01T00:00:00+00:00","MW":12.5}'
    back = json.loads(recs[2])
    assert list(back) == ["time", "MW"] and back["MW"] is None


def test_prediction_arrays_in_time_order(spark):
    preds = spark.createDataFrame([(2, "A", T0 + hours(1), 2.0), (1, "A", T0, 1.0), (3, "A", T0 + hours(1), 3.0)],
                                  "load_id long, area string, ts timestamp, prediction double")
    row = reports.prediction_arrays(preds).first()
    assert json.loads(row.predictions) == [1.0, 2.0, 3.0] and row.n == 3


def test_json_writers_write_one_folder_per_area(spark, tmp_path):
    df = readings_df(spark, [(1, "A", T0, 1.0), (2, "B", T0, 2.0)])
    reports.write_series_json(series.project_series(df), str(tmp_path / "s"))
    back = spark.read.text(str(tmp_path / "s")).collect()
    assert sorted(r.area for r in back) == ["A", "B"]
    assert sorted(json.loads(r.value)["MW"] for r in back) == [1.0, 2.0]


def test_serve_requests_unknown_area_and_bad_zone(spark):
    summary = spark.createDataFrame(
        [("A-TAC", 1095, None, None, None, dt.datetime(2024, 3, 30, 6, tzinfo=dt.timezone.utc), 1)],
        "area string, first_prediction_mw bigint, chart_date date, hours array<int>, loads array<double>, "
        "first_time timestamp, n_points int")
    req = spark.createDataFrame([(1, " a-tac", "Asia/Tokyo", "/"), (2, "A-TAC", "Mars/Olympus", "/demand-chart"),
                                 (3, "UNKNOWN-TAC", None, "/")],
                                "request_id long, tac_area_name string, viewer_time_zone string, route string")
    out = {r.request_id: r for r in reports.serve_viewer_requests(req, summary, region_zone_ids(spark)).collect()}
    assert (out[1].area, out[1].zone, out[1].headline_mw, out[1].chart_date, out[1].n_points) == \
        ("A-TAC", "Asia/Tokyo", 1095, dt.date(2024, 3, 30), 1)
    assert (out[2].zone, out[2].headline_mw, out[2].chart_date) == ("UTC", None, dt.date(2024, 3, 30))
    assert (out[3].area, out[3].headline_mw, out[3].n_points) == (None, None, None)
