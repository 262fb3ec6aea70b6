"""Jobs over the published hourly load table (``area_load.parquet``).

Most jobs start from the *readings*: ACTUAL rows with a start time, area
names canonicalized, NaN loads as null, ordered within an area by time,
load (nulls first) and row id.  The working set is each area's newest 392
readings; features, medians and scoring statistics are computed inside it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.functions import (
    day_of_week as day_of_week_expr,
    format_iso_utc,
    hour_of_day as hour_of_day_expr,
    is_weekend as is_weekend_expr,
    local_date as local_date_expr,
    local_hour as local_hour_expr,
    month_of_year as month_of_year_expr,
    week_of_year as week_of_year_expr,
)
from wattline.functions.times import region_zone_ids
from wattline.operators import duration
from wattline.operators import features as feat
from wattline.operators import forecast as fc
from wattline.operators import quality
from wattline.operators import reports
from wattline.operators import scaling
from wattline.operators import series
from wattline.plans.storage import input_fingerprint, keyed_dir, path_exists, run_dir
from wattline.sources import load_table as lt
from wattline.sources.viewer_requests import read_viewer_requests

EXAMPLE_AREA = "VALLEY GRID-TAC"
EXAMPLE_CUTOFF = dt.datetime(2024, 3, 30, tzinfo=dt.timezone.utc)
CHART_ZONE = reports.DEFAULT_ZONE


def area_load_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/area_load.parquet"


def load_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return lt.read_area_load(spark, area_load_path(data_dir))


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """``load_id, area, ts, mw``: the canonical ACTUAL readings."""
    return lt.canonical_readings(load_table(spark, data_dir))


# ------------------------------------------------------------------ scans and filters

def scan_load_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every column of the load table as stored."""
    return load_table(spark, data_dir)


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """``load_id, area, ts, mw, market_run_id`` for rows with a start time."""
    return lt.conform_schema(load_table(spark, data_dir))


def ingest_area_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean readings table and its quarantine; return the clean table."""
    out = run_dir(spark, "ingest_area_load")
    lt.write_ingested_load(lt.drop_predicted(load_table(spark, data_dir)), f"{out}/clean", f"{out}/quarantine")
    return spark.read.parquet(f"{out}/clean").select("load_id", "area", "ts", "mw")


def filter_area(spark: SparkSession, data_dir: str, area: str = EXAMPLE_AREA) -> DataFrame:
    """Rows stored under exactly ``area``."""
    return lt.filter_area(load_table(spark, data_dir), area).select(
        "load_id", "tac_area_name", "interval_start_time", "market_run_id", "mw")


def drop_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """The load table without its ``predicted`` column."""
    return lt.drop_predicted(load_table(spark, data_dir))


def filter_trimmed_area(spark: SparkSession, data_dir: str, area: str = EXAMPLE_AREA) -> DataFrame:
    """Rows whose name, stripped of outer spaces, is ``area``."""
    return lt.filter_trimmed_area(load_table(spark, data_dir), area)


def trim_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """``load_id, area`` with outer spaces stripped from the name."""
    return lt.trim_area(load_table(spark, data_dir))


def filter_after_cutoff(spark: SparkSession, data_dir: str,
                        cutoff: dt.datetime = EXAMPLE_CUTOFF) -> DataFrame:
    """Readings strictly after ``cutoff``."""
    return series.filter_after_cutoff(readings(spark, data_dir), cutoff)


def project_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings as ``load_id, area, time, MW``."""
    return series.project_series(readings(spark, data_dir))


# ------------------------------------------------------------------ calendar and local time

def _calendar(spark: SparkSession, data_dir: str, name: str, expr) -> DataFrame:
    return readings(spark, data_dir).select("load_id", "ts", expr("ts").alias(name))


def hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return _calendar(spark, data_dir, "hour_of_day", hour_of_day_expr)


def day_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return _calendar(spark, data_dir, "day_of_week", day_of_week_expr)


def month_of_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return _calendar(spark, data_dir, "month_of_year", month_of_year_expr)


def week_of_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return _calendar(spark, data_dir, "week_of_year", week_of_year_expr)


def is_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    return _calendar(spark, data_dir, "is_weekend", is_weekend_expr)


def local_hour(spark: SparkSession, data_dir: str, zone: str = CHART_ZONE) -> DataFrame:
    return readings(spark, data_dir).select("load_id", local_hour_expr("ts", zone).alias("local_hour"))


def local_date(spark: SparkSession, data_dir: str, zone: str = CHART_ZONE) -> DataFrame:
    return readings(spark, data_dir).select("load_id", local_date_expr("ts", zone).alias("local_date"))


def format_iso_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings(spark, data_dir).select("load_id", format_iso_utc("ts").alias("ts_text"))


# ------------------------------------------------------------------ series

def latest_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.latest_timestamp(readings(spark, data_dir))


def cutoff_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.cutoff_timestamp(readings(spark, data_dir))


def latest_n_readings(spark: SparkSession, data_dir: str, n: int = series.DEFAULT_WORKING_SET) -> DataFrame:
    return series.latest_n(readings(spark, data_dir), n)


def sort_chronological(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.sort_chronological(readings(spark, data_dir))


def trailing_24h_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each area's readings after its latest time minus 24 hours, as ``time, MW``."""
    table = readings(spark, data_dir)
    # One row per area, written once: Spark then knows its size and needn't shuffle the readings.
    path = run_dir(spark, "latest_timestamps")
    series.latest_timestamp(table).write.parquet(path)
    return series.trailing_demand(table, latest=spark.read.schema("area string, latest timestamp").parquet(path))


def first_reading_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.first_reading_time(trailing_24h_demand(spark, data_dir))


def regularize_area_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.regularize_hourly(readings(spark, data_dir))


# ------------------------------------------------------------------ features

def _window_raw(spark: SparkSession, data_dir: str, n: int | None = series.DEFAULT_WORKING_SET) -> DataFrame:
    return feat.raw_features(series.latest_n(readings(spark, data_dir), n))


def lag_prev_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return _window_raw(spark, data_dir, None).select("load_id", "area", "ts", F.col("lag_1").alias("lag"))


def lag_prev_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return _window_raw(spark, data_dir, None).select("load_id", "area", "ts", F.col("lag_24").alias("lag"))


def lag_prev_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return _window_raw(spark, data_dir, None).select("load_id", "area", "ts", F.col("lag_168").alias("lag"))


def moving_avg_short(spark: SparkSession, data_dir: str) -> DataFrame:
    return _window_raw(spark, data_dir, None).select("load_id", "area", "ts", F.col("avg_4").alias("avg"))


def moving_avg_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return _window_raw(spark, data_dir, None).select("load_id", "area", "ts", F.col("avg_169").alias("avg"))


def fill_from_current(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = feat.lag_features(readings(spark, data_dir), lags={"lag_1": 1})
    return feat.fill_from_current(rows).select("load_id", "area", "ts", "lag_1")


def fill_with_median(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = feat.raw_features(readings(spark, data_dir))
    filled = feat.fill_with_medians(feat.add_median_columns(raw))
    return filled.select("load_id", "area", *feat.MEDIAN_FILLED)


def _median(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    return feat.working_set_medians(readings(spark, data_dir)).select("area", f"median_{column}")


def median_lag_24(spark: SparkSession, data_dir: str) -> DataFrame:
    return _median(spark, data_dir, "lag_24")


def median_lag_168(spark: SparkSession, data_dir: str) -> DataFrame:
    return _median(spark, data_dir, "lag_168")


def median_avg_4(spark: SparkSession, data_dir: str) -> DataFrame:
    return _median(spark, data_dir, "avg_4")


def median_avg_169(spark: SparkSession, data_dir: str) -> DataFrame:
    return _median(spark, data_dir, "avg_169")


def approx_feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.approx_feature_medians(readings(spark, data_dir))


def history_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """``area, n_rows, ready`` for every area's working set."""
    return feat.history_check(readings(spark, data_dir))


FEATURE_COLUMNS = ("load_id", "area", "ts", "mw") + feat.FEATURES


def load_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imputed features of each area's newest 392 readings; short areas left out
    (see :func:`history_check` for which)."""
    return feat.feature_table(readings(spark, data_dir)).select(*FEATURE_COLUMNS)


def report_left_out_areas(spark: SparkSession, data_dir: str) -> str:
    """Write the areas the feature table leaves out (``area, n_rows``); return the folder."""
    out = run_dir(spark, "left_out_areas")
    feat.history_check(readings(spark, data_dir)).where(~F.col("ready")).select("area", "n_rows") \
        .write.mode("overwrite").parquet(out)
    return out


def feature_table_with_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`load_feature_table` after writing the report of left-out areas."""
    report_left_out_areas(spark, data_dir)
    return load_feature_table(spark, data_dir)


def load_feature_table_full_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.feature_table(readings(spark, data_dir), n=None).select(*FEATURE_COLUMNS)


def feature_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    return scaling.feature_moments(load_feature_table(spark, data_dir))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature arrays of complete rows; rows with a missing feature are written
    to a side output (``load_id, area, missing``) first."""
    feats = load_feature_table(spark, data_dir)
    scaling.incomplete_rows(feats).write.mode("overwrite").parquet(run_dir(spark, "incomplete_feature_rows"))
    return scaling.assemble_features(feats)


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    vectors = scaling.assemble_features(load_feature_table(spark, data_dir))
    return scaling.standardize_arrays(vectors).select("load_id", "area", "scaled")


# ------------------------------------------------------------------ fixed-ensemble scoring and reports

def score_fixed_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.score_fixed_ensemble(load_feature_table(spark, data_dir))


def project_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_fixed_ensemble(spark, data_dir).select("load_id", "area", "ts", "prediction")


def first_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.first_prediction(score_fixed_ensemble(spark, data_dir))


def round_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.round_prediction(score_fixed_ensemble(spark, data_dir))


def series_arrays(spark: SparkSession, data_dir: str, zone: str = CHART_ZONE) -> DataFrame:
    return reports.series_arrays(trailing_24h_demand(spark, data_dir), zone)


def area_summary(spark: SparkSession, data_dir: str, zone: str = CHART_ZONE) -> DataFrame:
    return reports.area_summary(score_fixed_ensemble(spark, data_dir), trailing_24h_demand(spark, data_dir), zone)


def export_series_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the trailing 24 hours as JSON lines per area; return the records."""
    tail = trailing_24h_demand(spark, data_dir)
    reports.write_series_json(tail, run_dir(spark, "export_series_json"))
    return reports.series_records(tail)


def export_predictions_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each area's predictions as one JSON array; return the arrays."""
    preds = score_fixed_ensemble(spark, data_dir)
    reports.write_prediction_json(preds, run_dir(spark, "export_predictions_json"))
    return reports.prediction_arrays(preds)


def serve_viewer_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = read_viewer_requests(spark, f"{data_dir.rstrip('/')}/viewer_requests.parquet")
    summary = reports.area_summary(score_fixed_ensemble(spark, data_dir), trailing_24h_demand(spark, data_dir),
                                   CHART_ZONE, with_series_stats=True)
    return reports.serve_viewer_requests(requests, summary, region_zone_ids(spark))


# ------------------------------------------------------------------ quality

def dedupe_area_load_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated load table; return it."""
    out = run_dir(spark, "dedupe_area_load_corrections")
    quality.dedupe_corrections(load_table(spark, data_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def area_load_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quality_report(load_table(spark, data_dir))


def dam_vs_actual_error(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dam_vs_actual(load_table(spark, data_dir))


# ------------------------------------------------------------------ trained model

def trained_model_dir(spark: SparkSession, data_dir: str) -> str:
    """Train (once per input version) and save the next-hour model; return its folder."""
    path = keyed_dir(spark, "next_hour_model", str(fc.TRAINING_VERSION), input_fingerprint(spark, area_load_path(data_dir)))
    if not path_exists(spark, f"{path}/report/_SUCCESS"):
        trained, report = fc.train_gbt(readings(spark, data_dir))
        trained.save(path)
        report.write.mode("overwrite").parquet(f"{path}/report")
    return path


def train_gbt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the model; return ``n_train, n_test, rmse_model, rmse_persistence``."""
    out = run_dir(spark, "train_gbt")
    trained, report = fc.train_gbt(readings(spark, data_dir))
    trained.save(out)
    report.write.mode("overwrite").parquet(f"{out}/report")
    return spark.read.parquet(f"{out}/report")


def load_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the saved model once; return ``tree, weight, depth, nodes`` per tree."""
    model = fc.GBTRegressionModel.load(f"{trained_model_dir(spark, data_dir)}/model")
    return spark.createDataFrame(fc.model_trees(model), "tree int, weight double, depth int, nodes int")


def batch_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each area's working set with the saved model (loaded once)."""
    model = fc.GBTRegressionModel.load(f"{trained_model_dir(spark, data_dir)}/model")
    return fc.score_saved_model(load_feature_table(spark, data_dir), model)


def score_gbt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each area's working set with the saved ensemble and the statistics saved with it."""
    trained = fc.TrainedModel.load(spark, trained_model_dir(spark, data_dir))
    return fc.score_saved_model(load_feature_table(spark, data_dir), trained.model, moments=trained.moments)


def area_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area, holdout error of the saved next-hour model beside persistence."""
    trained = fc.TrainedModel.load(spark, trained_model_dir(spark, data_dir))
    return fc.area_forecast_accuracy(readings(spark, data_dir), trained)


def next_hour_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the hour after each area's newest reading with the saved model."""
    trained = fc.TrainedModel.load(spark, trained_model_dir(spark, data_dir))
    return fc.next_hour_forecast(readings(spark, data_dir), trained)


# ------------------------------------------------------------------ load duration

def load_duration_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a summary per area and day; return each month's curve, made from the summaries alone."""
    out = run_dir(spark, "daily_load_summaries")
    duration.daily_summaries(regularize_area_load(spark, data_dir)).write.parquet(out)
    summaries = spark.read.schema(duration.SUMMARY_SCHEMA).parquet(out)
    curves = duration.duration_curves(summaries, F.trunc("day", "month"))
    return curves.withColumnRenamed("period", "month")
