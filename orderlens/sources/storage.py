"""File operations on the shared storage behind Spark's paths.

Uses the Hadoop FileSystem that Spark itself reads and writes through, so
the same call works for local folders, HDFS and object stores.
"""

from __future__ import annotations

import hashlib
import os
import re

from pyspark.sql import SparkSession


def _hadoop(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def remove_tree(spark: SparkSession, path: str) -> None:
    """Delete a folder and everything under it (callers pass only folders they created)."""
    files, hadoop_path = _hadoop(spark, path)
    files.delete(hadoop_path, True)


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Paths of the files and folders that match a pattern with wildcards."""
    files, hadoop_path = _hadoop(spark, pattern)
    return [str(found.getPath()) for found in files.globStatus(hadoop_path) or ()]


def location_key(path: str) -> str:
    """A short name for a folder, the same wherever a job starts.

    Relative local paths are completed; paths with a scheme, such as ``hdfs://``, already are.
    """
    whole = path.rstrip("/") if re.match(r"[A-Za-z][A-Za-z0-9+.-]*:/", path) else os.path.abspath(path)
    return hashlib.sha1(whole.encode("utf-8")).hexdigest()[:12]
