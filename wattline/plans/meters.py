"""Jobs over delivered meter readings (``meter_readings.parquet``).

Readings become a current table (one reading per meter and hour), then one
hourly load series per area; the load-series features, fixed-ensemble
scoring, dashboard summary and next-hour model run on those series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.operators import features as feat
from wattline.operators import forecast as fc
from wattline.operators import meter_load
from wattline.operators import reports
from wattline.operators import series
from wattline.operators.as_known import features_as_known
from wattline.operators.incremental import current_table, gap_free_hours, hourly_table, refresh_hourly, stage_readings, upsert_readings
from wattline.plans.storage import input_fingerprint, keyed_dir, path_exists, read_stored, run_dir, written_once
from wattline.sources import meter_readings as mr



def hour_order(descending: bool = False) -> list:
    """Hourly series have one row per area and hour, so time alone orders them."""
    return [F.col("ts").desc() if descending else F.col("ts").asc()]

FEATURE_COLUMNS = ("area", "ts", "mw") + feat.FEATURES


def meter_readings_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/meter_readings.parquet"


def raw_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return mr.read_meter_readings(spark, meter_readings_path(data_dir))


def parse_iso_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """``reading_id, ts``: the interval text of each distinct reading as a UTC instant."""
    from wattline.functions import parse_iso_offset
    # Parsed first, so that only ids and times are compared.
    parsed = raw_readings(spark, data_dir).select("reading_id", parse_iso_offset("interval_start_gmt").alias("ts"))
    return parsed.dropDuplicates(["reading_id"])


def ingest_meter_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write typed readings (by interval day) and the quarantine; return the readings."""
    out = run_dir(spark, "ingest_meter_readings")
    mr.write_ingested_readings(raw_readings(spark, data_dir), f"{out}/readings", f"{out}/quarantine")
    return read_stored(spark, f"{out}/readings", mr.TYPED_SCHEMA)


def typed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid typed readings; redelivered copies are left to the upsert."""
    return _typed(raw_readings(spark, data_dir))


def _typed(raw: DataFrame) -> DataFrame:
    valid, _ = mr.split_readings(raw, drop_copies=False)
    return valid


def current_readings(spark: SparkSession, data_dir: str, together: tuple[str, ...] = ("meter_id", "ts")) -> DataFrame:
    return meter_load.current_readings(typed_readings(spark, data_dir), together)


def upsert_meter_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all readings into a fresh current table (by interval day); return it."""
    table = current_table(spark, run_dir(spark, "upsert_meter_readings"))
    upsert_readings(table, typed_readings(spark, data_dir))
    return table.read()


def hourly_area_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """``area, ts, mw, n_meters`` on a gap-free hourly grid per area."""
    return meter_load.hourly_area_load(current_readings(spark, data_dir))


def meter_spike_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current readings more than 50 times their meter's typical load (feed spikes)."""
    return meter_load.spike_report(current_readings(spark, data_dir))


def late_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source file and area: late readings and the hourly rows whose current value they set."""
    parsed = mr.parse_readings(raw_readings(spark, data_dir), carry=("source_file",))
    return meter_load.late_delivery_report(parsed.where("_valid"))


def incremental_hourly_area_load(spark: SparkSession, data_dir: str, n_batches: int = 4, folder: str | None = None) -> DataFrame:
    """Apply the readings in ``n_batches`` delivery-time batches to stored tables.

    Each batch upserts the current readings and sums only the areas and hours it
    touches.  The times that part the batches (delivery-time quantiles) and the
    batches done are recorded in ``folder``, so a stopped run that is started again
    with the same folder goes on where it stopped.  By default the folder is new.
    """
    root = folder or run_dir(spark, "incremental_hourly_area_load")
    delivered = raw_readings(spark, data_dir)
    edges_path = f"{root}/_progress/edges"
    if not path_exists(spark, f"{edges_path}/_SUCCESS"):
        seconds = delivered.select(F.unix_seconds("received_at").alias("s"))
        inner = seconds.approxQuantile("s", [i / n_batches for i in range(1, n_batches)], 0.001)
        spark.createDataFrame([(i, int(s)) for i, s in enumerate(inner)], "i int, s long").write.mode("overwrite").parquet(edges_path)
    edges = [r["s"] for r in spark.read.schema("i int, s long").parquet(edges_path).orderBy("i").collect()]
    current, hourly = current_table(spark, f"{root}/current"), hourly_table(spark, f"{root}/hourly")
    for i, (after, until) in enumerate(zip([None, *edges], [*edges, None])):
        marker = f"{root}/_progress/batch={i}"
        if path_exists(spark, f"{marker}/_SUCCESS"):
            continue
        # Chosen before parsing, so that each reading is parsed once, in its own batch.
        # The column itself is compared, so that Parquet can skip what lies outside.
        batch = delivered
        if after is not None:
            batch = batch.where(F.col("received_at") > F.timestamp_seconds(F.lit(after)))
        if until is not None:
            batch = batch.where(F.col("received_at") <= F.timestamp_seconds(F.lit(until)))
        if staged := stage_readings(current, _typed(batch)):
            refresh_hourly(staged, hourly)
            staged.commit()
        spark.createDataFrame([(i,)], "batch int").write.mode("overwrite").parquet(marker)
    return gap_free_hours(hourly)


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each area's load features as they were known when a forecast was due; return them."""
    out = run_dir(spark, "point_in_time_features")
    features_as_known(typed_readings(spark, data_dir)).write.parquet(out)
    return spark.read.parquet(out)


def _hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_area_load(spark, data_dir).select("area", "ts", "mw")


def _materialized_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    # For jobs that use the series more than once: one row per area and hour,
    # written once to the shared folder instead of re-deriving it
    # from the readings in every branch.
    return written_once(_hourly_series(spark, data_dir), "hourly_series")


def trailing_24h_meter_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each area's last 24 hourly rows from meter-built load, as ``area, time, MW``."""
    return series.trailing_demand(_hourly_series(spark, data_dir), keys=())


def meter_load_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten imputed features over every area's whole hourly series."""
    return feat.feature_table(_hourly_series(spark, data_dir), n=None, oldest_first=hour_order(),
                              newest_first=hour_order(True)).select(*FEATURE_COLUMNS)


def meter_area_summary(spark: SparkSession, data_dir: str, zone: str = reports.DEFAULT_ZONE) -> DataFrame:
    """Dashboard summary per area from meter-built hourly load."""
    hourly = _materialized_hourly_series(spark, data_dir)
    feats = feat.feature_table(hourly, n=None, oldest_first=hour_order(), newest_first=hour_order(True))
    recent = series.latest_n(feats, series.DEFAULT_WORKING_SET, hour_order(True))
    preds = fc.score_fixed_ensemble(recent, keys=("area", "ts"))
    tail = series.trailing_demand(hourly, keys=())
    return reports.area_summary(preds, tail, zone, tiebreak=(), first_order=("ts",))


def _meter_model_dir(spark: SparkSession, data_dir: str, hourly: DataFrame) -> str:
    path = keyed_dir(spark, "meter_next_hour_model", str(fc.TRAINING_VERSION), input_fingerprint(spark, meter_readings_path(data_dir)))
    if not path_exists(spark, f"{path}/report/_SUCCESS"):
        trained, report = fc.train_gbt(hourly, oldest_first=hour_order())
        trained.save(path)
        report.write.mode("overwrite").parquet(f"{path}/report")
    return path


def meter_next_hour_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-hour forecast per area from a model trained on meter-built series."""
    hourly = _materialized_hourly_series(spark, data_dir)
    trained = fc.TrainedModel.load(spark, _meter_model_dir(spark, data_dir, hourly))
    return fc.next_hour_forecast(hourly, trained, oldest_first=hour_order(), newest_first=hour_order(True))
