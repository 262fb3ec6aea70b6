"""Jobs that forecast published load beyond the next hour, and choose the models for it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.operators import day_ahead
from wattline.operators.areas import member_names
from wattline.operators.features import MIN_HISTORY
from wattline.operators.meter_load import fill_hour_gaps
from wattline.operators.model_selection import select_model
from wattline.operators.reconcile import reconcile, total_load
from wattline.plans.area_load import readings, regularize_area_load
from wattline.plans.storage import run_dir
from wattline.sources.registers import read_areas


def select_forecast_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose the next-hour model's settings on the weeks before its holdout; save the chosen model and the report."""
    out = run_dir(spark, "select_forecast_model")
    trained, report = select_model(readings(spark, data_dir))
    trained.save(out)
    report.write.parquet(f"{out}/report")
    return spark.read.parquet(f"{out}/report")


def _hourly_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    # Small, and used by training and forecasting alike.
    return regularize_area_load(spark, data_dir).select("area", "ts", "mw").checkpoint()


def day_ahead_load_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast every area's coming day; the model, its statistics and its holdout error are saved."""
    out = run_dir(spark, "day_ahead_load_forecast")
    loads = _hourly_loads(spark, data_dir)
    trained, held_out = day_ahead.train_day_ahead(loads)
    trained.save(out)
    day_ahead.holdout_errors(held_out).write.parquet(f"{out}/report")
    return day_ahead.coming_day(loads, trained)


def reconciled_area_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the coming day of every area and of all it encloses, so that parts add up.

    ``area_code, ts, base_own_mw, base_mw, own_mw, mw``.  The report saved beside the
    model has the holdout error of the totals before and after reconciling, and that of
    the load 24 hours earlier.
    """
    out = run_dir(spark, "reconciled_area_forecasts")
    loads = _hourly_loads(spark, data_dir)
    enough = loads.groupBy("area").agg(F.count("mw").alias("n")).where(F.col("n") >= MIN_HISTORY).select("area")
    areas = read_areas(spark, f"{data_dir.rstrip('/')}/tac_areas.parquet")
    members = member_names(areas).join(enough, "area").select("area_code", "area").checkpoint()
    own = loads.join(members.select("area").distinct(), "area")
    totals = fill_hour_gaps(total_load(loads, members).withColumnRenamed("area_code", "area"), {"mw": None})
    # One model for both kinds of series; their keys are told apart by the first letter.
    key = lambda kind: F.concat(F.lit(kind), "area").alias("area")
    series = own.select(key("n"), "ts", "mw").union(totals.select(key("c"), "ts", "mw")).checkpoint()
    trained, held_out = day_ahead.train_day_ahead(series)
    trained.save(out)

    def split(forecasts: DataFrame) -> tuple[DataFrame, DataFrame]:
        kind = lambda letter, name: forecasts.where(F.col("area").startswith(letter)).select(
            F.expr("substring(area, 2)").alias(name), "ts", F.col("prediction").alias("value"))
        return kind("n", "area"), kind("c", "area_code")

    _, after = reconcile(*split(held_out), members)
    truth = held_out.where("area like 'c%'").withColumn("area_code", F.expr("substring(area, 2)"))
    compared = truth.join(after.withColumnRenamed("mw", "reconciled"), ["area_code", "ts"]).where("mw is not null and lag_24 is not null")
    off = lambda c: F.sqrt(F.avg((F.col(c) - F.col("mw")) ** 2))
    compared.agg(F.count(F.lit(1)).alias("n_test"), off("prediction").alias("rmse_before"), off("reconciled").alias("rmse_after"),
                 off("lag_24").alias("rmse_day_before")).write.parquet(f"{out}/report")

    latest = loads.agg(F.unix_micros(F.max("ts"))).first()[0] or 0
    base = day_ahead.coming_day(series, trained, min_hours=1, after=F.timestamp_micros(F.lit(latest))).checkpoint()
    base_own, base_total = split(base)
    # A total that was never known whole is forecast as the sum of its parts.
    summed = total_load(base_own.withColumnRenamed("value", "mw"), members)
    base_total = summed.join(base_total, ["area_code", "ts"], "left").select("area_code", "ts", F.coalesce("value", "mw").alias("value"))
    own_mw, total_mw = reconcile(base_own, base_total, members)
    named = base_own.withColumnRenamed("value", "base_own_mw").join(own_mw, ["area", "ts"])
    rows = total_mw.join(base_total.withColumnRenamed("value", "base_mw"), ["area_code", "ts"]).join(areas.select("area_code", "area"), "area_code")
    return rows.join(named, ["area", "ts"], "left").select("area_code", "ts", "base_own_mw", "base_mw", "own_mw", "mw")
