"""Keeps the forecast-variation monitor current as forecast log rows stream in."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cashcast.operators.evaluation import distinct_log, forecast_variation
from cashcast.schema import FORECAST_LOG_SCHEMA
from cashcast.streaming.sinks import read_latest, upsert_batch
from cashcast.streaming.statements import run_available

VARIATION_SCHEMA = ("agent_id bigint, model string, total_tests bigint, unique_values bigint, min_value double, "
                    "max_value double, value_range double, mean_value double, std_dev double, cv double, status string")
KEYS = ["agent_id", "model"]


def update_variation(batch: DataFrame, batch_id: int, log_dir: str, table_dir: str) -> None:
    """Store a micro-batch's log rows and recompute the agents and models that they name.

    A batch has its own folder, which a replay after a stop writes again, so no row
    is lost or counted twice.
    """
    spark = batch.sparkSession
    folder = os.path.join(log_dir, f"batch={batch_id}")
    batch.write.mode("overwrite").parquet(folder)
    touched = distinct_log(spark.read.schema(FORECAST_LOG_SCHEMA).parquet(folder)).select(KEYS).distinct()
    stored = distinct_log(spark.read.schema(FORECAST_LOG_SCHEMA).parquet(log_dir).drop("batch"))
    upsert_batch(forecast_variation(stored.join(touched, KEYS, "left_semi")), batch_id, table_dir, KEYS)


def run_forecast_variation(spark: SparkSession, source: str, base_dir: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Process all log rows that have landed since the last run; returns the current table."""
    reader = spark.readStream.schema(FORECAST_LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    log_dir, table_dir, checkpoint = (os.path.join(base_dir, d) for d in ("log", "table", "checkpoint"))
    run_available(reader.parquet(source).writeStream.foreachBatch(
        lambda batch, batch_id: update_variation(batch, batch_id, log_dir, table_dir)), checkpoint)
    return read_latest(spark, table_dir, VARIATION_SCHEMA)
