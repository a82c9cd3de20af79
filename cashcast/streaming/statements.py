"""Streams over landing statement lines and forecast requests.

Lines arrive as parquet files in a landing folder. Every stream keeps a
checkpoint, so a restart resumes without loss or double counting; results do
not depend on how the input is cut into micro-batches.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashcast.functions.dates import statement_day
from cashcast.functions.money import is_plain_decimal, strict_money, strict_money_or_zero
from cashcast.schema import FORECAST_REQUESTS_SCHEMA, STATEMENT_LINES_SCHEMA
from cashcast.streaming.sinks import read_latest, upsert_batch

DAILY_TOTALS_SCHEMA = ("agent_id bigint, TransactionDate date, debit_total double, credit_total double, "
                       "line_count bigint, last_loaded_at timestamp")
LATEST_BALANCE_SCHEMA = "agent_id bigint, balance double, as_of_row_seq bigint, as_of_loaded_at timestamp"


def read_line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(STATEMENT_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def distinct_line_stream(lines: DataFrame) -> DataFrame:
    """Lines with re-delivered copies dropped whenever they arrive (keyed state on
    (agent_id, row_seq), kept in the checkpoint)."""
    return lines.dropDuplicates(["agent_id", "row_seq"])


def run_available(query_builder, checkpoint: str, available_now: bool = True):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    q = writer.start()
    q.awaitTermination()
    return q


def run_dedupe_lines(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Append each distinct line once to a parquet sink; returns the sink read back."""
    stream = distinct_line_stream(read_line_stream(spark, source, max_files_per_trigger))
    run_available(stream.writeStream.format("parquet").option("path", out_dir).outputMode("append"), checkpoint)
    return spark.read.schema(STATEMENT_LINES_SCHEMA).parquet(out_dir)


def daily_totals_stream(lines: DataFrame) -> DataFrame:
    d = distinct_line_stream(lines).withColumn("TransactionDate", statement_day("TransactionDate"))
    d = d.where(F.col("TransactionDate").isNotNull())
    return d.groupBy("agent_id", "TransactionDate").agg(
        F.sum(strict_money_or_zero("Debit")).cast("double").alias("debit_total"),
        F.sum(strict_money_or_zero("Credit")).cast("double").alias("credit_total"),
        F.count(F.lit(1)).alias("line_count"),
        F.max("loaded_at").alias("last_loaded_at"))


def run_daily_totals(spark: SparkSession, source: str, table_dir: str, checkpoint: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep per-agent daily debit and credit totals current; late lines update their day."""
    agg = daily_totals_stream(read_line_stream(spark, source, max_files_per_trigger))
    writer = (agg.writeStream.outputMode("update")
              .foreachBatch(lambda df, bid: upsert_batch(df, bid, table_dir, ["agent_id", "TransactionDate"])))
    run_available(writer, checkpoint)
    return read_latest(spark, table_dir, DAILY_TOTALS_SCHEMA)


def latest_balance_stream(lines: DataFrame) -> DataFrame:
    with_bal = lines.where(is_plain_decimal("Balance")).withColumn("_bal", strict_money("Balance").cast("double"))
    agg = with_bal.groupBy("agent_id").agg(
        F.max_by(F.struct(F.col("_bal").alias("balance"), F.col("loaded_at").alias("as_of_loaded_at")),
                 F.col("row_seq")).alias("_latest"),
        F.max("row_seq").alias("as_of_row_seq"))
    return agg.select("agent_id", F.col("_latest.balance").alias("balance"), "as_of_row_seq",
                      F.col("_latest.as_of_loaded_at").alias("as_of_loaded_at"))


def run_latest_balance(spark: SparkSession, source: str, table_dir: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep each agent's latest known balance (highest row_seq with a parseable balance)."""
    agg = latest_balance_stream(read_line_stream(spark, source, max_files_per_trigger))
    writer = agg.writeStream.outputMode("update").foreachBatch(
        lambda df, bid: upsert_batch(df, bid, table_dir, ["agent_id"]))
    run_available(writer, checkpoint)
    return read_latest(spark, table_dir, LATEST_BALANCE_SCHEMA)


def run_request_baselines(spark: SparkSession, source: str, plan: DataFrame, out_dir: str, checkpoint: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Answer each arriving request with the agent's baseline plan (a static table)."""
    reader = spark.readStream.schema(FORECAST_REQUESTS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    requests = reader.parquet(source)
    p = plan.select("agent_id", "predicted_withdrawal", "recommended_reserve", "risk_level")
    answers = requests.join(p, "agent_id", "left").select(
        "request_id", "agent_id", "target_date", "predicted_withdrawal", "recommended_reserve", "risk_level")
    run_available(answers.writeStream.format("parquet").option("path", out_dir).outputMode("append"), checkpoint)
    return spark.read.parquet(out_dir)


def paths(base: str, name: str) -> tuple[str, str]:
    return os.path.join(base, name, "table"), os.path.join(base, name, "checkpoint")
