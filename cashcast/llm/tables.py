"""Reading text tables, and keeping intermediate results in the shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashcast.session import ensure_checkpoint_dir

#: White space that separates words and is stripped from lines.
SPACES = " \t\n\x0b\x0c\r"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under ``spark.checkpoint.dir`` and read back.

    Later steps then start from files that every executor can read, so the loss
    of an executor never repeats the work before them. The folder is new for
    each call and is left to whoever cleans the checkpoint folder.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def strip_spaces(column):
    """``column`` without white space at either end."""
    return F.btrim(column, F.lit(SPACES))


def lower_ascii(column):
    """``column`` with only A to Z lower-cased."""
    return F.translate(column, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def hash_sample(df: DataFrame, rows: int, key: str = "doc_id", total: int | None = None) -> DataFrame:
    """About ``rows`` rows of ``df``, picked by a hash of ``key``: all of them if there are fewer."""
    total = df.count() if total is None else total
    share = min(1.0, rows / max(total, 1))
    return df.where(F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1 << 40)) < int(share * (1 << 40)))
