"""Writers: tables (parquet), CSV and JSON reports, appended logs."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as parquet (replacing earlier output by default) and return the
    written table read back, which also cuts the lineage of later steps."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Headered CSV export, replacing earlier output."""
    df.write.mode("overwrite").option("header", True).csv(path)


def read_csv(spark, path: str, schema=None) -> DataFrame:
    reader = spark.read.option("header", True)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def write_json(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").json(path)


def append_table(df: DataFrame, path: str) -> None:
    df.write.mode("append").parquet(path)
