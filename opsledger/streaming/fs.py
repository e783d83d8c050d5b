"""Small file-system operations through Hadoop's API.

Going through Hadoop's ``FileSystem`` keeps these working on any storage
Spark reads (local disk, HDFS, object stores), from the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists."""
    fs, hadoop_path = _filesystem(spark, path)
    return bool(fs.exists(hadoop_path))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside ``path`` (empty when it is missing)."""
    fs, hadoop_path = _filesystem(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file at ``path``, replacing any existing one."""
    fs, hadoop_path = _filesystem(spark, path)
    fs.create(hadoop_path, True).close()


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has written itself in this run."""
    fs, hadoop_path = _filesystem(spark, path)
    fs.delete(hadoop_path, True)
