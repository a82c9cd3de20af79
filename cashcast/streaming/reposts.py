"""Warns of transactions posted twice as statement lines land, remembering one week of lines.

A line is final once later lines have landed, since lines of one delivery may be split
over micro-batches in any order. Final lines are compared with the week before them and
the warnings appended; the newest delivery waits, and readers see its warnings too.

State of a stream: ``recent/v=<batch>`` holds the lines of the last week, ``warnings/batch=<batch>``
what each batch added. A batch that is repeated after a stop writes the same folders again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cashcast.operators.statements import valid_lines, with_amounts
from cashcast.sources import storage
from cashcast.streaming.sinks import latest_version
from cashcast.streaming.statements import read_line_stream, run_available

DAYS = 7
LINE = ["agent_id", "row_seq"]
POSTING = ["agent_id", "Reference", "Debit", "Credit"]
WARNING_SCHEMA = "agent_id bigint, row_seq bigint, original_row_seq bigint, Reference string, Debit double, Credit double, loaded_at timestamp"
RECENT_SCHEMA = "agent_id bigint, row_seq bigint, Reference string, Debit double, Credit double, loaded_at timestamp, final boolean"


def postings(lines: DataFrame) -> DataFrame:
    """Dated lines with money and a reference that are no reversals."""
    valid = valid_lines(with_amounts(lines)).where(F.col("Reference").isNotNull() & ~F.col("is_reversal"))
    return valid.select("agent_id", "row_seq", "Reference", F.col("debit").cast("double").alias("Debit"), F.col("credit").cast("double").alias("Credit"), "loaded_at")


def repeated_postings(lines: DataFrame, days: int = DAYS) -> DataFrame:
    """Lines that repeat one of at most ``days`` before, with the first such line."""
    at = F.unix_micros("loaded_at")
    week = Window.partitionBy(*POSTING).orderBy(at).rangeBetween(-days * 86_400_000_000, 0)
    first = F.min(F.struct(at.alias("at"), F.col("row_seq"))).over(week)
    return lines.withColumn("original_row_seq", first["row_seq"]).where(F.col("original_row_seq") != F.col("row_seq"))


def add_batch(batch: DataFrame, batch_id: int, base_dir: str, days: int = DAYS) -> None:
    """Take in one micro-batch of statement lines."""
    spark = batch.sparkSession
    versions = [int(n[2:]) for n in storage.names(spark, storage.join(base_dir, "recent")) if n.startswith("v=") and int(n[2:]) < batch_id]
    before = (spark.read.schema(RECENT_SCHEMA).parquet(storage.join(base_dir, "recent", f"v={max(versions)}")) if versions
              else spark.createDataFrame([], RECENT_SCHEMA))
    new = postings(batch).dropDuplicates(LINE).join(before.select(LINE), LINE, "left_anti").withColumn("final", F.lit(False))
    lines = before.unionByName(new)
    newest = F.lit(lines.agg(F.max("loaded_at")).first()[0]).cast("timestamp")
    now_final = F.col("loaded_at") < newest
    columns = [c.split()[0] for c in WARNING_SCHEMA.split(", ")]
    repeated_postings(lines, days).where(~F.col("final") & now_final).select(columns).write.mode("overwrite").parquet(storage.join(base_dir, "warnings", f"batch={batch_id}"))
    kept = lines.where(F.col("loaded_at") >= newest - F.expr(f"interval {days} days")).withColumn("final", now_final)
    kept.write.mode("overwrite").parquet(storage.join(base_dir, "recent", f"v={batch_id}"))


def read_warnings(spark: SparkSession, base_dir: str, days: int = DAYS) -> DataFrame:
    """All warnings so far, those of the newest delivery included."""
    recent = latest_version(spark, storage.join(base_dir, "recent"))
    if recent is None:
        return spark.createDataFrame([], WARNING_SCHEMA)
    told = spark.read.schema(WARNING_SCHEMA).parquet(storage.join(base_dir, "warnings")).drop("batch")
    waiting = repeated_postings(spark.read.schema(RECENT_SCHEMA).parquet(recent), days).where(~F.col("final"))
    return told.unionByName(waiting.select(told.columns))


def run_reposted_lines(spark: SparkSession, source: str, base_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process all lines that have landed since the last run; returns all warnings."""
    stream = read_line_stream(spark, source, max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(lambda batch, batch_id: add_batch(batch, batch_id, base_dir)), storage.join(base_dir, "checkpoint"))
    return read_warnings(spark, base_dir)
