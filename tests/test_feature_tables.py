import pytest
from pyspark.sql import functions as F

from cashcast.plans.statements import daily_table
from cashcast.sources.feature_tables import read_feature_csv, read_feature_table
from cashcast.sources.sinks import write_csv, write_table


def test_stored_tables_load_by_name(spark, sf_small, tmp_path):
    daily = write_table(daily_table(spark, sf_small), str(tmp_path / "daily"))
    rows = sorted(map(tuple, daily.collect()))
    shuffled = daily.select(*reversed(daily.columns), F.lit("x").alias("note"))
    write_table(shuffled, str(tmp_path / "shuffled"))
    write_csv(shuffled, str(tmp_path / "csv"))
    for path, form in (("daily", "parquet"), ("shuffled", "parquet"), ("csv", "csv")):
        got = read_feature_table(spark, str(tmp_path / path), form)
        assert got.columns == daily.columns and got.dtypes == daily.dtypes
        assert sorted(map(tuple, got.collect())) == rows


def test_bad_rows_go_to_quarantine_and_missing_columns_fail(spark, sf_small, tmp_path):
    daily = daily_table(spark, sf_small).limit(20).select("*", F.monotonically_increasing_id().alias("n")).cache()
    text = daily.select(*(F.col(c).cast("string").alias(c) for c in daily.columns))
    spoilt = text.withColumns({"Total_Debit": F.when(F.col("n") == 3, "abc").otherwise(F.col("Total_Debit")),
                               "Month": F.when(F.col("n") == 4, "1.5x").otherwise(F.col("Month")),
                               "TransactionDate": F.when(F.col("n") == 4, None).otherwise(F.col("TransactionDate"))})
    write_csv(spoilt.coalesce(1), str(tmp_path / "bad"))
    good, quarantine = read_feature_csv(spark, str(tmp_path / "bad"))
    assert good.count() == daily.count() - 2
    assert {(r["column_name"], r["reason"], r["cell"]) for r in quarantine.collect()} == {
        ("Total_Debit", "no double", "abc"), ("Month", "no bigint", "1.5x"), ("TransactionDate", "no date", None)}
    write_csv(daily.drop("Quarter"), str(tmp_path / "short"))
    write_table(daily.drop("Quarter"), str(tmp_path / "short_table"))
    for path, form in (("short", "csv"), ("short_table", "parquet")):
        with pytest.raises(ValueError, match="Quarter"):
            read_feature_table(spark, str(tmp_path / path), form)
