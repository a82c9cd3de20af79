"""Landing-folder jobs: triage every landed file, conform uploads, build one daily table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashcast.operators.daily import daily_features
from cashcast.operators.decisions import liquidity_plan
from cashcast.operators.joins import maybe_broadcast
from cashcast.session import fresh_workspace
from cashcast.sources import landing, statement_csv, tables, workbooks
from cashcast.sources.sinks import write_table


def upload_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which columns and cells agents have to mend before their uploaded daily tables can be accepted."""
    return landing.upload_errors(tables.statement_files(spark, data_dir), tables.upload_rows(spark, data_dir))


def detect_file_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kind of every landed file from its header."""
    return landing.detect_file_kinds(tables.statement_files(spark, data_dir))


def _conform(spark: SparkSession, data_dir: str):
    return landing.conform_uploads(tables.statement_files(spark, data_dir), tables.upload_rows(spark, data_dir))


def conform_uploaded_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploaded daily tables repaired and conformed to the canonical schema."""
    return _conform(spark, data_dir)[0]


def statement_part(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rows built from the lines of files whose header is a raw statement."""
    files = tables.statement_files(spark, data_dir)
    raw = (files.where(landing.file_kind(F.col("header")) == landing.RAW_STATEMENT)
           .select("file_id", F.col("agent_id").alias("_file_agent")))
    lines = tables.statement_lines(spark, data_dir).join(maybe_broadcast(raw), "file_id")
    lines = lines.withColumn("agent_id", F.col("_file_agent")).drop("_file_agent")
    return daily_features(lines, tables.agents(spark, data_dir))


def ingest_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """One canonical daily table from raw statements and conformed uploads."""
    stmt = statement_part(spark, data_dir).select(
        "agent_id", F.lit(None).cast("bigint").alias("source_file_id"),
        F.lit(None).cast("bigint").alias("source_row_no"), *[c for c in _canonical()])
    conformed = conform_uploaded_tables(spark, data_dir).select(
        "agent_id", F.col("file_id").alias("source_file_id"), F.col("row_no").alias("source_row_no"),
        *[c for c in _canonical()])
    return stmt.unionByName(conformed)


def _canonical():
    from cashcast.schema import CANONICAL_COLUMNS
    return CANONICAL_COLUMNS


def run_ingest_landing_files(spark: SparkSession, landing_dir: str, out_dir: str) -> DataFrame:
    """Ingest a landing folder: write the daily table, the quarantine list and the repair log
    under ``out_dir`` (``daily``, ``quarantine``, ``repair_log``)."""
    _, quarantine, repair_log = _conform(spark, landing_dir)
    daily = write_table(ingest_landing_files(spark, landing_dir), os.path.join(out_dir, "daily"))
    write_table(quarantine, os.path.join(out_dir, "quarantine"))
    write_table(repair_log, os.path.join(out_dir, "repair_log"))
    return daily


def read_statement_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statement lines of all spreadsheet statements received by mail, in sheet row order."""
    return workbooks.read_statement_workbooks(tables.statement_workbooks(spark, data_dir))


def unreadable_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spreadsheet statements that cannot be read, with the reason."""
    return workbooks.unreadable_workbooks(tables.statement_workbooks(spark, data_dir))


def csv_statements_to_daily_features(spark: SparkSession, folder: str, agents: DataFrame | None = None) -> DataFrame:
    """The daily table of every agent from a folder of CSV statements."""
    return daily_features(statement_csv.in_statement_order(statement_csv.read_statement_csv(spark, folder)), agents)


def answer_mailed_statements(spark: SparkSession, data_dir: str, csv_dir: str | None = None) -> DataFrame:
    """A cash plan for the next day from each spreadsheet statement alone, or why there is none.

    With ``csv_dir``, each statement's daily table is exported there as headered CSV, in a folder of its own.
    """
    books = tables.statement_workbooks(spark, data_dir)
    base = fresh_workspace(spark, "mailed_statements")
    parsed = write_table(workbooks.parsed_workbooks(books), os.path.join(base, "lines"))
    lines = parsed.where(F.col("problem").isNull()).drop("problem")
    daily = write_table(daily_features(lines, tables.agents(spark, data_dir), keys=["workbook_id"]), os.path.join(base, "daily"))
    if csv_dir:
        daily.withColumn("statement", F.col("workbook_id")).write.mode("overwrite").option("header", True).partitionBy("statement").csv(csv_dir)
    days = daily.groupBy("workbook_id").agg(F.count(F.lit(1)).alias("days"))
    plan = liquidity_plan(daily, keys=["workbook_id"]).select("workbook_id", "plan_date", "predicted_withdrawal", "recommended_reserve", "risk_level")
    unreadable = parsed.where(F.col("problem").isNotNull()).select("workbook_id", F.lit(True).alias("_unreadable"))
    status = F.when(F.col("_unreadable"), "unreadable").when(F.col("days").isNull(), "no_days").otherwise("ok")
    return (books.select("workbook_id", "agent_id").join(unreadable, "workbook_id", "left").join(days, "workbook_id", "left").join(plan, "workbook_id", "left")
            .select("workbook_id", "agent_id", status.alias("status"), F.coalesce("days", F.lit(0)).alias("days"), "plan_date", "predicted_withdrawal", "recommended_reserve", "risk_level"))
