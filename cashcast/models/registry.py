"""Where saved models, scaler statistics and reports live.

A registry is a folder under the shared workspace, one per landing folder, so
models fitted on one data set are found by name by every later job on it.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

from cashcast.session import workspace
from cashcast.sources.storage import exists


def registry_dir(spark: SparkSession, data_dir: str) -> str:
    whole = data_dir.rstrip("/") if "://" in data_dir else os.path.abspath(data_dir)
    tag = hashlib.sha1(whole.encode()).hexdigest()[:12]
    return workspace(spark, "registry", tag)


def model_path(spark: SparkSession, data_dir: str, name: str) -> str:
    return os.path.join(registry_dir(spark, data_dir), "models", name)


def report_path(spark: SparkSession, data_dir: str, name: str) -> str:
    return os.path.join(registry_dir(spark, data_dir), "reports", name)


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    return os.path.join(registry_dir(spark, data_dir), "tables", name)


def load_model(spark: SparkSession, data_dir: str, name: str):
    """The saved model called ``name``, or None when it was never saved."""
    from pyspark.ml import PipelineModel
    path = model_path(spark, data_dir, name)
    if not exists(spark, path):
        return None
    return PipelineModel.load(path)
