"""Spark session defaults and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "cashcast",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    On a cluster leave ``master`` unset so the launcher decides; size
    ``shuffle_partitions`` to the data (AQE coalesces small ones).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Only when a local session has none is a fresh folder made and registered; on a
    cluster, executors could not see such a folder, so there it must be set.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        path = tempfile.mkdtemp(prefix="cashcast-ckpt-")
        spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def workspace(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared checkpoint folder for tables, models and stream state.

    ``spark.cashcast.workspace`` overrides the location.
    """
    base = spark.conf.get("spark.cashcast.workspace", None) or os.path.join(
        ensure_checkpoint_dir(spark).replace("file:", ""), "cashcast")
    return os.path.join(base, *parts)


def fresh_workspace(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run (stream checkpoints, incremental state)."""
    return workspace(spark, "runs", f"{name}-{uuid.uuid4().hex[:12]}")
