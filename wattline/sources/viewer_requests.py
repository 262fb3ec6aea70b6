"""Dashboard page views asking for an area's chart and headline forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

VIEWER_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), False),
        T.StructField("tac_area_name", T.StringType(), False),
        T.StructField("requested_at", T.TimestampType(), False),
        T.StructField("viewer_time_zone", T.StringType(), True),
        T.StructField("route", T.StringType(), False),
    ]
)


def read_viewer_requests(spark: SparkSession, path: str) -> DataFrame:
    """Read page views with the declared schema."""
    return spark.read.schema(VIEWER_REQUESTS_SCHEMA).parquet(path)
