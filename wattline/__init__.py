"""wattline: hourly electricity-load features and forecasting on Spark.

Every public operator is a function from DataFrame to DataFrame (or a small
writer around one), so callers compose them with ``DataFrame.transform`` and
Catalyst plans the whole chain as one query.
"""

__version__ = "0.1.0"
