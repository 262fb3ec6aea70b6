"""Where jobs write: a fresh folder per run under the session's shared folder.

On a cluster ``spark.checkpoint.dir`` names a folder every executor can
reach; jobs never fall back to a machine-local temporary folder.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the context)."""
    root = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_DIR_CONF} is not set; point it at a folder all executors can reach"
        )
    return root.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job``."""
    return f"{shared_root(spark)}/wattline/{job}/{uuid.uuid4().hex}"


def keyed_dir(spark: SparkSession, job: str, *key: str) -> str:
    """A folder named after ``key`` so a later run with the same key finds it."""
    digest = hashlib.sha256("\x1f".join(key).encode()).hexdigest()[:16]
    return f"{shared_root(spark)}/wattline/{job}/{digest}"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def input_fingerprint(spark: SparkSession, path: str) -> str:
    """Path, size and newest modification time of an input, to key derived artifacts."""
    fs, p = _fs_path(spark, path)
    summary = fs.getContentSummary(p)
    newest, files = fs.getFileStatus(p).getModificationTime(), fs.listFiles(p, True)
    while files.hasNext():
        newest = max(newest, files.next().getModificationTime())
    return f"{fs.makeQualified(p).toString()}|{summary.getLength()}|{newest}"


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def read_stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A stored Parquet table with its declared columns; empty if nothing has been written yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    # Columns that the folders are named after aren't part of the table.
    return spark.read.schema(schema).parquet(path).select(*StructType.fromDDL(schema).names)


def written_once(rows: DataFrame, job: str) -> DataFrame:
    """The same rows, written to a new folder and read from there.

    For rows that are used several times.  A checkpoint would run their last stage twice, and
    each use would read whole rows.
    """
    path = run_dir(rows.sparkSession, job)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller made in this run."""
    fs, p = _fs_path(spark, path)
    fs.delete(p, True)
