"""Reading a corpus folder's tables and writing intermediate tables where all executors see them."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.plans.storage import remove_own_folder, run_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once below the shared folder and read it back.

    This cuts the lineage: a lost executor costs a reread, not a recomputation.
    """
    return _stored_at(df, run_dir(df.sparkSession, job))


def _stored_at(df: DataFrame, path: str) -> DataFrame:
    # These tables often hold whole texts or token ids and stay until their readers are done.
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Gives a function like :func:`stored` whose tables are removed at the end.

    What is made of them must be written by then, with :func:`stored`.
    """
    folders = []

    def store(df: DataFrame, job: str) -> DataFrame:
        folders.append(run_dir(spark, job))
        return _stored_at(df, folders[-1])

    try:
        yield store
    finally:
        for folder in folders:
            remove_own_folder(spark, folder)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or it with underscores appended until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def crc_fold(key: str, folds: int) -> Column:
    """Stable fold number of a row: crc32 of the key written as text, modulo ``folds``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds
