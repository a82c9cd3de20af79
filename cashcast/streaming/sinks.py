"""A keyed result table that micro-batches update, with exactly-once replays.

Each micro-batch writes a complete new version ``v=<batch_id>`` of the table:
the previous version without the batch's keys, plus the batch's rows. A replayed
batch (after a restart) rewrites the same version, so replays are idempotent;
readers take the newest version that finished writing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cashcast.sources import storage


def _versions(spark: SparkSession, path: str) -> list[int]:
    return sorted(int(name[2:]) for name in storage.names(spark, path)
                  if name.startswith("v=") and storage.is_written(spark, storage.join(path, name)))


def latest_version(spark: SparkSession, path: str) -> str | None:
    v = _versions(spark, path)
    return os.path.join(path, f"v={v[-1]}") if v else None


def read_latest(spark: SparkSession, path: str, schema) -> DataFrame:
    v = latest_version(spark, path)
    if v is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(v)


def upsert_batch(batch: DataFrame, batch_id: int, path: str, keys: list[str]) -> None:
    """Merge one micro-batch of updated rows into the versioned table at ``path``."""
    spark = batch.sparkSession
    previous = [v for v in _versions(spark, path) if v < batch_id]
    merged = batch
    if previous:
        old = spark.read.schema(batch.schema).parquet(os.path.join(path, f"v={previous[-1]}"))
        merged = old.join(batch.select(*keys), keys, "left_anti").unionByName(batch)
    merged.write.mode("overwrite").parquet(os.path.join(path, f"v={batch_id}"))
