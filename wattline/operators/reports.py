"""Dashboard outputs: headline prediction, chart arrays, JSON exports, page views.

The dashboard shows each area's first scored prediction rounded to whole MW
and a chart of the trailing 24 hours in the viewer's time zone.  Here these
are per-area tables; nothing is assembled on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.functions import canonical_area, format_iso_utc, local_date, local_hour, round_half_away
from wattline.functions.times import valid_zone

DEFAULT_ZONE = "America/Los_Angeles"
HEADLINE_ROUTE = "/"


def first_prediction(predictions: DataFrame, order: Sequence[str] = ("ts", "load_id")) -> DataFrame:
    """``area, ts, prediction`` of each area's oldest scored row (by ``order``).

    ``min_by`` is combined map-side, so only one row per area and partition
    reaches the shuffle.
    """
    first = F.min_by(F.struct("ts", "prediction"), F.struct(*order))
    return predictions.groupBy("area").agg(first.alias("f")).select("area", "f.ts", "f.prediction")


def round_prediction(predictions: DataFrame, keys: Sequence[str] = ("load_id",)) -> DataFrame:
    """``keys, prediction_mw``: predictions rounded to whole MW, halves away from zero."""
    return predictions.select(*keys, round_half_away("prediction").alias("prediction_mw"))


def with_local_time(readings: DataFrame, zone: str | Column = DEFAULT_ZONE,
                    ts: str = "ts") -> DataFrame:
    """Add ``local_hour`` and ``local_date`` of ``ts`` in ``zone``."""
    return readings.select("*", local_hour(ts, zone).alias("local_hour"),
                           local_date(ts, zone).alias("local_date"))


def _ordered_points(series: DataFrame, tiebreak: Sequence[str]) -> Column:
    # An area's 24-hour rows sorted by time then tie-break key; bounded by the
    # tail length, so collecting them per area is safe.
    return F.array_sort(F.collect_list(F.struct("time", *tiebreak, "MW")))


def series_arrays(series: DataFrame, zone: str = DEFAULT_ZONE,
                  tiebreak: Sequence[str] = ("load_id",)) -> DataFrame:
    """``area, hours, loads``: aligned local hours and loads of each area's series rows."""
    pts = series.groupBy("area").agg(_ordered_points(series, tiebreak).alias("pts"))
    return pts.select(
        "area",
        F.transform("pts", lambda p: local_hour(p["time"], zone)).alias("hours"),
        F.transform("pts", lambda p: p["MW"]).alias("loads"),
    )


def area_summary(predictions: DataFrame, series: DataFrame, zone: str = DEFAULT_ZONE,
                 tiebreak: Sequence[str] = ("load_id",),
                 first_order: Sequence[str] = ("ts", "load_id"),
                 with_series_stats: bool = False) -> DataFrame:
    """``area, first_prediction_mw, chart_date, hours, loads`` for areas in both inputs.

    With ``with_series_stats`` it also keeps ``first_time`` and ``n_points`` of
    the series, which page views need in their own zone.
    """
    head = first_prediction(predictions, first_order).select(
        "area", round_half_away("prediction").alias("first_prediction_mw"))
    pts = series.groupBy("area").agg(
        F.min("time").alias("first_time"), _ordered_points(series, tiebreak).alias("pts"))
    stats = [F.col("first_time"), F.size("pts").alias("n_points")] if with_series_stats else []
    chart = pts.select(
        "area",
        local_date("first_time", zone).alias("chart_date"),
        F.transform("pts", lambda p: local_hour(p["time"], zone)).alias("hours"),
        F.transform("pts", lambda p: p["MW"]).alias("loads"),
        *stats,
    )
    return head.join(chart, "area")


def series_records(series: DataFrame, keys: Sequence[str] = ("load_id",)) -> DataFrame:
    """``keys, area, record``: one JSON object ``{"time": ..., "MW": ...}`` per row.

    ``time`` is ISO-8601 UTC to whole seconds; a null load is written as null.
    """
    obj = F.struct(format_iso_utc("time").alias("time"), F.col("MW").alias("MW"))
    return series.select(*keys, "area", F.to_json(obj, {"ignoreNullFields": "false"}).alias("record"))


def write_series_json(series: DataFrame, path: str) -> None:
    """Write one JSON record per line, one folder per area."""
    series_records(series).select("area", "record").write.mode("overwrite").partitionBy("area").text(path)


def prediction_arrays(predictions: DataFrame, tiebreak: Sequence[str] = ("load_id",)) -> DataFrame:
    """``area, predictions, n``: each area's predictions as a time-ordered JSON array."""
    pts = predictions.groupBy("area").agg(
        F.array_sort(F.collect_list(F.struct("ts", *tiebreak, "prediction"))).alias("pts"))
    values = F.transform("pts", lambda p: p["prediction"])
    return pts.select("area", F.to_json(values).alias("predictions"), F.size(values).cast("bigint").alias("n"))


def write_prediction_json(predictions: DataFrame, path: str) -> None:
    """Write one JSON array document per area, one folder per area."""
    prediction_arrays(predictions).select("area", "predictions").write.mode("overwrite") \
        .partitionBy("area").text(path)


def serve_viewer_requests(requests: DataFrame, summary: DataFrame, known_zones: list[str]) -> DataFrame:
    """Answer each page view with its area's headline and chart date in its zone.

    ``summary`` is :func:`area_summary` with ``with_series_stats``.  Output is
    ``request_id, area, zone, headline_mw, chart_date, n_points``.  Unknown
    areas get null area, headline, date and count; an invalid or missing zone
    falls back to UTC; the headline is only for the ``/`` route.  The summary
    has one row per area, so adaptive execution broadcasts it after
    measuring it.
    """
    per_area = summary.select(F.col("area").alias("_area"), "first_prediction_mw", "first_time",
                              F.col("n_points").cast("int").alias("n_points"))
    req = requests.select(
        "request_id", "route",
        canonical_area("tac_area_name").alias("area"),
        valid_zone("viewer_time_zone", known_zones).alias("zone"),
    )
    joined = req.join(per_area, F.col("area") == F.col("_area"), "left")
    return joined.select(
        "request_id",
        F.col("_area").alias("area"),
        "zone",
        F.when(F.col("route") == HEADLINE_ROUTE, F.col("first_prediction_mw")).alias("headline_mw"),
        local_date("first_time", F.col("zone")).alias("chart_date"),
        "n_points",
    )
