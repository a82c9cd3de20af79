"""Loads stored daily tables, written as Parquet or as headered CSV, for training and scoring.

Columns are taken by name, in any order. Cells that don't fit their column's type send
their row to a quarantine table, so one bad row never stops or bends a training run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashcast.schema import CANONICAL_COLUMNS, KEY, canonical_type
from cashcast.session import fresh_workspace
from cashcast.sources.csv_records import read_records
from cashcast.sources.sinks import write_table
from cashcast.sources.storage import join


def _missing(columns: list[str]) -> None:
    missing = [c for c in (KEY, *CANONICAL_COLUMNS) if c not in columns]
    if missing:
        raise ValueError(f"daily table lacks canonical columns: {missing}")


def read_feature_table(spark: SparkSession, path: str, form: str = "parquet") -> DataFrame:
    """The daily table at ``path`` with canonical columns, order and types; for CSV, its good rows."""
    if form == "csv":
        return read_feature_csv(spark, path)[0]
    table = spark.read.parquet(path)
    _missing(table.columns)
    return table.select(F.col(KEY).cast("bigint").alias(KEY), *(F.col(c).cast(canonical_type(c)).alias(c) for c in CANONICAL_COLUMNS))


def read_feature_csv(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """(good rows, quarantine). The quarantine names file, row, column, reason and cell of each fault."""
    # Stored once, so that taking records apart is not repeated for each of their columns.
    base = fresh_workspace(spark, "feature_csv")
    records = write_table(read_records(spark, path), join(base, "records"))
    for r in records.select("header").distinct().toLocalIterator():
        _missing(r["header"])
    position = lambda c: F.array_position("header", c).cast("int") - 1
    types = {KEY: "bigint", **{c: canonical_type(c).simpleString() for c in CANONICAL_COLUMNS}}
    text = {c: F.get("cells", position(c)) for c in types}
    whole = {c: F.expr(f"try_cast(try_cast(`_{c}` as decimal(38, 9)) as bigint)") for c in types}
    named = records.select("file", "row_seq", F.size("cells").alias("_size"), F.size("header").alias("_width"), *(t.alias(f"_{c}") for c, t in text.items()))
    value = lambda c: whole[c] if types[c] == "bigint" else F.expr(f"try_cast(`_{c}` as {types[c]})")
    typed = named.withColumns({c: value(c) for c in types})
    bad = lambda c: F.col(f"_{c}").isNotNull() & F.col(c).isNull() | (F.lit(c in (KEY, "TransactionDate")) & F.col(c).isNull())
    faults = F.filter(F.array(
        F.when(F.col("_size") != F.col("_width"), F.struct(F.lit(None).cast("string").alias("column_name"), F.lit("wrong number of cells").alias("reason"), F.lit(None).cast("string").alias("cell"))),
        *(F.when(bad(c), F.struct(F.lit(c).alias("column_name"), F.lit(f"no {types[c]}").alias("reason"), F.col(f"_{c}").alias("cell"))) for c in types)), lambda x: x.isNotNull())
    checked = write_table(typed.select("file", "row_seq", *types, faults.alias("_faults")), join(base, "checked"))
    return (checked.where(F.size("_faults") == 0).select(*types),
            checked.where(F.size("_faults") > 0).select("file", "row_seq", F.inline("_faults")))
