"""Jobs turning the shared event stream (``events.parquet``) into hourly load series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattline.sources import events as ev


def load_from_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """``area, ts, mw``: per event type and hour, the exact sum of values."""
    return ev.hourly_event_load(ev.read_events(spark, f"{data_dir.rstrip('/')}/events.parquet"))


def dense_load_from_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same on a full hourly grid shared by all types, missing hours as 0."""
    return ev.dense_event_load(load_from_events(spark, data_dir))
