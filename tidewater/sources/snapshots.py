"""Versioned snapshots of a table: each change is written as a new numbered folder.

Files on a distributed store cannot be updated in place, so a collection lives as a
sequence of immutable versions ``<store>/v00001``, ``<store>/v00002``, ... The latest
version is the current table; older ones stay readable. Listing uses the Hadoop
file system of the store, so it works the same on local disk, HDFS or object stores.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^v(\d{5})$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def versions(spark: SparkSession, store: str) -> list[int]:
    """Committed version numbers under ``store`` (a version counts once its _SUCCESS marker exists)."""
    fs, root = _fs(spark, store)
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        m = _VERSION.match(status.getPath().getName())
        if m and fs.exists(status.getPath().suffix("/_SUCCESS")):
            found.append(int(m.group(1)))
    return sorted(found)


def version_path(store: str, version: int) -> str:
    return f"{store.rstrip('/')}/v{version:05d}"


def latest(spark: SparkSession, store: str) -> DataFrame | None:
    """The current version of the table, or None when nothing was written yet."""
    vs = versions(spark, store)
    return spark.read.parquet(version_path(store, vs[-1])) if vs else None


def write_version(df: DataFrame, store: str) -> str:
    """Write ``df`` as the next version; an existing version folder is never overwritten."""
    vs = versions(df.sparkSession, store)
    path = version_path(store, (vs[-1] if vs else 0) + 1)
    df.write.mode("errorifexists").parquet(path)
    return path
