"""Small helpers over table folders, through Hadoop's file system API so they work on any
storage the cluster can reach."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to `path` finished (its _SUCCESS marker is present)."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def versions(spark: SparkSession, root: str, prefix: str = "v=") -> list[int]:
    """Version numbers of the `v=N` sub-folders of `root`, ascending."""
    fs, hpath = _fs(spark, root)
    if not fs.exists(hpath):
        return []
    found = []
    for status in fs.listStatus(hpath):
        m = re.fullmatch(re.escape(prefix) + r"(\d+)", status.getPath().getName())
        if m and status.isDirectory():
            found.append(int(m.group(1)))
    return sorted(found)
