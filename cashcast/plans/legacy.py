"""Jobs of the older cleaner and 21-column daily table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cashcast.operators import legacy as lg
from cashcast.operators import statements as st
from cashcast.sources import tables


def legacy_clean_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statement lines cleaned the older way and renumbered in date and time order."""
    return lg.clean_statements(tables.statement_lines(spark, data_dir))


def legacy_transaction_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """withdrawal / deposit / other label of every distinct line from its narration."""
    return st.legacy_types(tables.statement_lines(spark, data_dir))


def legacy_daily_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return lg.legacy_daily_features(lg.clean_statements(tables.statement_lines(spark, data_dir)))


def legacy_daily_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The older 21-column daily table with its stored risk label."""
    return legacy_daily_table(spark, data_dir)


def weekday_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven weekday indicators of the older daily table."""
    return lg.weekday_one_hot(legacy_daily_table(spark, data_dir))
