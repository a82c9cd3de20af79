"""Statement jobs: the canonical daily table and the line-level side tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cashcast.operators import balances
from cashcast.operators import daily as daily_ops
from cashcast.operators import intraday
from cashcast.operators import statements as st
from cashcast.session import fresh_workspace
from cashcast.sources import tables
from cashcast.sources.feature_tables import read_feature_table
from cashcast.sources.sinks import write_csv, write_table


def daily_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The canonical 50-column daily table of every agent, from raw statement lines."""
    return daily_ops.daily_features(tables.statement_lines(spark, data_dir), tables.agents(spark, data_dir))


def stored_daily_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily table written once and loaded by column name, for jobs that read it many times."""
    path = fresh_workspace(spark, "daily")
    write_table(daily_table(spark, data_dir), path)
    return read_feature_table(spark, path)


def statement_to_daily_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw statement lines to one row per agent and active day with next-day targets."""
    return daily_table(spark, data_dir)


def run_statement_to_daily_features(spark: SparkSession, data_dir: str, out_dir: str,
                                    csv_dir: str | None = None) -> DataFrame:
    """Write the daily table (replacing earlier output) and, on request, a headered CSV copy."""
    df = daily_table(spark, data_dir)
    written = write_table(df, out_dir)
    if csv_dir:
        write_csv(written, csv_dir)
    return written


def classify_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The category of every distinct statement line."""
    return st.classify_transactions(tables.statement_lines(spark, data_dir), tables.agents(spark, data_dir))


def dedupe_keep_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dated, non-empty lines that survive de-duplication (reversals always do)."""
    return st.dedupe_report(tables.statement_lines(spark, data_dir))


def statement_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per agent: copies, undated, empty, de-duplicated and unparsed lines."""
    return st.statement_quality_report(tables.statement_lines(spark, data_dir))


def run_statement_quality_report(spark: SparkSession, data_dir: str, daily_dir: str) -> DataFrame:
    """Write the quality report beside the daily table (``{daily_dir}_quality``)."""
    return write_table(statement_quality_report(spark, data_dir), daily_dir.rstrip("/") + "_quality")


def amount_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per agent: money the strict reading zeroes and lenient reading would recover."""
    return st.amount_parse_audit(tables.statement_lines(spark, data_dir))


def statement_balance_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per statement file: stated balances that its lines do not explain."""
    return balances.statement_balance_audit(tables.statement_lines(spark, data_dir))


def intraday_liquidity_need(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cash and float that each agent needed at the start of each day."""
    return intraday.intraday_liquidity_need(tables.statement_lines(spark, data_dir), tables.agents(spark, data_dir))
