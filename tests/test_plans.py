"""Physical plans: filters reach the scan, no Python in the hot path, one shuffle for features."""

from pyspark.sql import functions as F

from wattline.operators.cleaning import clean_readings
from wattline.plans import area_load, meters
from wattline.plans.storage import written_once


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_area_filter_reaches_parquet_scan(spark, sf0001):
    plan = _plan(area_load.filter_area(spark, sf0001))
    assert "PushedFilters: [IsNotNull(tac_area_name), EqualTo(tac_area_name,VALLEY GRID-TAC)]" in plan


def test_run_filter_and_column_pruning_reach_the_scan(spark, sf0001):
    plan = _plan(area_load.readings(spark, sf0001))
    assert "EqualTo(market_run_id,ACTUAL)" in plan
    assert "predicted" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_no_python_udf_in_queries(spark, sf0001):
    for job in (area_load.load_feature_table, area_load.score_fixed_ensemble, area_load.area_summary,
                meters.hourly_area_load, meters.meter_load_feature_table):
        plan = _plan(job(spark, sf0001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_feature_table_shuffles_once_and_limits_before_shuffle(spark, sf0001):
    df = area_load.load_feature_table(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert "WindowGroupLimit" in plan


def test_meter_comment_column_is_never_read(spark, sf0001):
    plan = _plan(meters.hourly_area_load(spark, sf0001))
    for line in plan.split("\n"):
        if "ReadSchema" in line:
            assert "comment" not in line and "predicted" not in line


def test_time_filter_reaches_parquet_scan(spark, sf0001):
    plan = _plan(area_load.filter_after_cutoff(spark, sf0001))
    pushed = plan.split("PushedFilters: [")[1].split("]")[0]
    # The plan text abbreviates long filter lists; the comparison follows the not-null test.
    assert "IsNotNull(interval_start_time), Greater" in pushed


def test_current_readings_are_sorted_once(spark, sf0001):
    plan = _plan(meters.current_readings(spark, sf0001))
    assert plan.count("Sort [") == 1 and plan.count("Exchange ") == 1


def test_cleaning_shuffles_the_readings_once(spark, sf0001):
    rated = spark.createDataFrame([(1, 5.0)], "meter_id long, capacity_mw double")
    plan = _plan(clean_readings(meters.current_readings(spark, sf0001, ("meter_id",)), F.broadcast(rated)))
    assert plan.count("Exchange hashpartitioning") == 1


def test_trailing_demand_filters_the_history_without_shuffling_it(spark, sf0001):
    assert "Exchange hashpartitioning" not in _plan(area_load.trailing_24h_demand(spark, sf0001))


def test_delivery_time_filter_reaches_parquet_scan(spark, sf0001):
    batch = meters.typed_readings(spark, sf0001).where(F.col("received_at") > F.timestamp_seconds(F.lit(1_704_100_000)))
    assert "GreaterThan(received_at" in _plan(batch)


def test_rows_written_once_are_computed_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def count(parts):
        for part in parts:
            seen.add(len(part))
            yield part

    rows = written_once(spark.range(50).mapInPandas(count, "id long"), "computed_once")
    assert rows.count() == 50 and rows.agg({"id": "sum"}).first()[0] == 1225
    assert seen.value == 50
