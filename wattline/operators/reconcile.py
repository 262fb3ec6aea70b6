"""Forecasts of areas that add up to the forecasts of the areas that enclose them.

Own loads and totals are forecast one by one, so the parts do not sum to the whole.
The reconciled forecasts do, and lie as near to the given ones as that allows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def total_load(loads: DataFrame, members: DataFrame) -> DataFrame:
    """``area_code, ts, mw``: the sum of the loads of all an area's names, null at times when one is unknown."""
    names = members.groupBy("area_code").agg(F.count(F.lit(1)).alias("names"))
    summed = loads.join(members, "area").groupBy("area_code", "ts").agg(F.sum("mw").alias("mw"), F.count("mw").alias("known"))
    return summed.join(names, "area_code").select("area_code", "ts", F.when(F.col("known") == F.col("names"), F.col("mw")).alias("mw"))


def systems(members: DataFrame) -> DataFrame:
    """``area, system``: names that some chain of enclosing areas connects share the smallest of their codes."""
    found = members.groupBy("area").agg(F.min("area_code").alias("system")).checkpoint()
    while True:
        codes = members.join(found, "area").groupBy("area_code").agg(F.min("system").alias("system"))
        lower = members.join(codes, "area_code").groupBy("area").agg(F.min("system").alias("system")).checkpoint()
        if lower.exceptAll(found).isEmpty():
            return lower
        found = lower


def _nearest_sums(base: pd.DataFrame) -> pd.DataFrame:
    # Each forecast is of the sum of some names; least squares finds the names' loads.
    own = base[base["own"]].sort_values("key")
    place = {name: i for i, name in enumerate(own["key"])}
    known = base[[set(names) <= place.keys() for names in base["names"]]]
    parts = np.zeros((len(known), len(place)))
    for row, names in enumerate(known["names"]):
        parts[row, [place[name] for name in names]] = 1
    loads = np.linalg.lstsq(parts, known["value"].to_numpy(float), rcond=None)[0]
    return pd.DataFrame({"area": own["key"], "ts": own["ts"], "own_mw": loads})


def reconcile(own: DataFrame, totals: DataFrame, members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Reconciled forecasts of names (``area, ts, own_mw``) and of areas (``area_code, ts, mw``).

    ``own`` has ``area, ts, value``, one forecast per name, and ``totals`` ``area_code,
    ts, value``.  The sum of squared differences from all of them is the least possible
    for loads that add up.  At times when a name has no forecast, totals that hold it are
    left out.  Areas that no chain of enclosing areas connects are worked out apart, each
    in a task with as many numbers as it has areas.
    """
    group = systems(members)
    names = members.groupBy("area_code").agg(F.collect_list("area").alias("names"), F.min("area").alias("area"))
    rows = own.select("area", "ts", "value", F.col("area").alias("key"), F.lit(True).alias("own"), F.array("area").alias("names")).unionByName(
        totals.join(names, "area_code").select("area", "ts", "value", F.col("area_code").alias("key"), F.lit(False).alias("own"), "names"))
    loads = rows.join(group, "area").groupBy("system", "ts").applyInPandas(_nearest_sums, "area string, ts timestamp, own_mw double").checkpoint()
    return loads, total_load(loads.withColumnRenamed("own_mw", "mw"), members)
