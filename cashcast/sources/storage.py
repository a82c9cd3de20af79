"""Looks into folders on any storage that Spark writes to, through Hadoop's file systems."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _located(spark: SparkSession, path: str):
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), target


def join(base: str, *parts: str) -> str:
    """A path below ``base``, which may be a URI."""
    return "/".join([base.rstrip("/"), *parts])


def exists(spark: SparkSession, path: str) -> bool:
    files, target = _located(spark, path)
    return files.exists(target)


def is_written(spark: SparkSession, path: str) -> bool:
    """True once a job has finished writing the table at ``path``."""
    return exists(spark, join(path, "_SUCCESS"))


def names(spark: SparkSession, path: str) -> list[str]:
    """The names of what lies in a folder; none if there is no such folder."""
    files, target = _located(spark, path)
    return sorted(x.getPath().getName() for x in files.listStatus(target)) if files.exists(target) else []
