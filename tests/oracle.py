"""Compare a Spark result with a DuckDB statement of the same query."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("area_load", "meter_readings", "meters", "tac_areas", "viewer_requests", "events")


def duckdb_frame(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).df()


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, np.ndarray):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if v is pd.NaT:
        return None
    return v


def _rows(df: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_norm_value(v) for v in r) for r in df.itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: repr(tuple(_round_key(x) for x in r)))


def _round_key(x):
    if isinstance(x, float):
        return round(x, 6)
    if isinstance(x, tuple):
        return tuple(_round_key(y) for y in x)
    return x


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, (float, int)) and isinstance(b, (float, int)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, dt.datetime) != isinstance(b, dt.datetime) and isinstance(a, dt.date) and isinstance(b, dt.date):
        # A date column can come back as midnight timestamps.
        da = a.date() if isinstance(a, dt.datetime) else a
        db = b.date() if isinstance(b, dt.datetime) else b
        return da == db and all(getattr(x, "hour", 0) == 0 for x in (a, b))
    return a == b


def compare(spark_df, sql: str, data_dir: str, rel: float = 1e-9) -> list[str]:
    """Differences between the Spark rows and the SQL rows (empty when equal)."""
    left = spark_df.toPandas()
    right = duckdb_frame(sql, data_dir)
    problems = []
    if list(left.columns) != list(right.columns):
        problems.append(f"columns {list(left.columns)} != {list(right.columns)}")
        return problems
    a, b = _rows(left), _rows(right)
    if len(a) != len(b):
        problems.append(f"row count {len(a)} != {len(b)}")
    bad = [(x, y) for x, y in zip(a, b) if not all(_close(p, q, rel) for p, q in zip(x, y))]
    if bad:
        problems.append(f"{len(bad)} rows differ, first: {bad[0]}")
    return problems
