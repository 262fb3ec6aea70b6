"""Streaming trailing 24-hour demand from published load files.

State is small: per area only the rows of its last 24 hours.  Each
micro-batch merges its rows into the previous state version and writes the
next version under the batch id, so a replayed batch rewrites the same
version and a restart reads the last completed one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.operators.series import DEFAULT_TAIL_HOURS, project_series, trailing_hours
from wattline.plans.storage import list_children, path_exists
from wattline.sources.load_table import AREA_LOAD_SCHEMA, canonical_readings

STATE_COLUMNS = ("load_id", "area", "ts", "mw")


def version_path(root: str, batch_id: int) -> str:
    """Where the state after a micro-batch is kept."""
    return f"{root}/state/v={batch_id:012d}"


def latest_version(spark: SparkSession, root: str, before: int | None = None) -> str | None:
    """The newest completed state version older than ``before`` (of all when None)."""
    done = []
    for name in list_children(spark, f"{root}/state"):
        if name.startswith("v=") and path_exists(spark, f"{root}/state/{name}/_SUCCESS"):
            b = int(name[2:])
            if before is None or b < before:
                done.append(b)
    return version_path(root, max(done)) if done else None


def trailing_demand_stream(spark: SparkSession, landing: str, root: str,
                           hours: int = DEFAULT_TAIL_HOURS,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep every area's trailing ``hours`` of readings current from delivered load files.

    Returns ``load_id, area, time, MW`` after all delivered files.
    """
    reader = spark.readStream.schema(AREA_LOAD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(landing)

    def apply(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        new_rows = canonical_readings(batch).select(*STATE_COLUMNS)
        previous = latest_version(session, root, batch_id)
        rows = new_rows if previous is None else session.read.parquet(previous).unionByName(new_rows)
        trailing_hours(rows, hours).select(*STATE_COLUMNS).write.mode("overwrite").parquet(
            version_path(root, batch_id))

    q = (stream.writeStream.foreachBatch(apply)
         .option("checkpointLocation", f"{root}/_checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    latest = latest_version(spark, root)
    if latest is None:
        return spark.createDataFrame([], "load_id bigint, area string, time timestamp, MW double")
    return project_series(spark.read.parquet(latest))
