"""Read the landed tables with declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cashcast.schema import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table (``{data_dir}/{name}.parquet``).

    Known tables are read with their declared schema, never inferred, so a
    landed file with a drifting type fails loudly instead of changing meaning.
    """
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def statement_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "statement_lines")


def agents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "agents")


def statement_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "statement_files")


def upload_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "upload_rows")


def forecast_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forecast_requests")


def forecast_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forecast_log")


def statement_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "statement_workbooks")
