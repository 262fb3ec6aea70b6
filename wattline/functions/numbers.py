"""Numeric helpers that keep results independent of row order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Loads are published with at most four decimals; six keeps every digit and
# lets sums be exact, so a sum never depends on partitioning or row order.
LOAD_DECIMAL = "decimal(38,6)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null; other values, null included, pass unchanged."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def exact_sum(c: str | Column) -> Column:
    """Sum of a double column computed exactly in decimal and returned as double.

    Null when every value is null (as SQL ``sum``).
    """
    return F.sum(_col(c).cast(LOAD_DECIMAL)).cast("double")


def round_half_away(c: str | Column) -> Column:
    """Round to a whole number, halves away from zero, as ``bigint``; NaN gives null."""
    return F.round(nan_to_null(c), 0).cast("bigint")
