"""Questions about paths, asked of the Hadoop file system that holds them
(local disk, HDFS or an object store alike)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _fs_and_path(spark, path)
    return bool(fs.exists(hadoop_path))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _fs_and_path(spark, path)
    return bool(fs.getFileStatus(hadoop_path).isDirectory())


def make_directory(spark: SparkSession, path: str) -> str:
    """Make the folder ``path`` unless it exists; returns it."""
    fs, hadoop_path = _fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    return path
