"""Ready-to-run jobs: each reads the tables under a data folder and returns a DataFrame.

Every job takes ``(spark, data_dir)``; jobs that write (clean tables,
quarantines, models, JSON exports, streaming state) write below the shared
folder the session names in ``spark.checkpoint.dir``.
"""
