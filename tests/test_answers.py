from pyspark.sql import functions as F

from cashcast.operators.daily import daily_features
from cashcast.operators.decisions import liquidity_plan
from cashcast.plans import landing
from cashcast.schema import CANONICAL_COLUMNS
from cashcast.sources import tables
from cashcast.sources.landing import upload_errors


def test_each_mailed_statement_is_answered_alone(spark, sf_small, tmp_path):
    got = {r["workbook_id"]: r for r in landing.answer_mailed_statements(spark, sf_small, str(tmp_path / "csv")).collect()}
    books = tables.statement_workbooks(spark, sf_small)
    assert got.keys() == {r["workbook_id"] for r in books.select("workbook_id").collect()}
    bad = {r["workbook_id"] for r in landing.unreadable_workbooks(spark, sf_small).collect()}
    assert {k for k, r in got.items() if r["status"] == "unreadable"} == bad
    one = next(r for r in got.values() if r["status"] == "ok")
    lines = landing.read_statement_workbooks(spark, sf_small).where(F.col("workbook_id") == one["workbook_id"])
    daily = daily_features(lines, tables.agents(spark, sf_small))
    plan = liquidity_plan(daily).first()
    assert one["days"] == daily.count()
    assert [one[c] for c in ("plan_date", "predicted_withdrawal", "recommended_reserve", "risk_level")] == [
        plan[c] for c in ("plan_date", "predicted_withdrawal", "recommended_reserve", "risk_level")]
    exported = spark.read.option("header", True).csv(str(tmp_path / "csv")).where(F.col("statement") == one["workbook_id"])
    assert exported.count() == one["days"] and set(CANONICAL_COLUMNS) <= set(exported.columns)


def test_every_fault_of_an_upload_is_told(spark):
    header = [c for c in CANONICAL_COLUMNS if c not in ("Quarter", "Net_Flow")] + ["note"]
    row = lambda **cells: [cells.get(c, "05/01/2024" if c == "TransactionDate" else "1") for c in header]
    files = spark.createDataFrame([(1, 9, header), (2, 9, CANONICAL_COLUMNS), (3, 9, ["x"])], "file_id long, agent_id long, header array<string>")
    rows = spark.createDataFrame([(1, 1, row(note="abc")), (1, 2, row(TransactionDate="2024-01-05", Month=" 1,5 ")), (1, 3, row(Month="")), (1, 3, row(Month="")),
                                  (1, 4, row(TransactionDate="  "))], "file_id long, row_no long, cells array<string>")
    assert {(r["row_no"], r["column_name"], r["fault"], r["cell"]) for r in upload_errors(files, rows).collect()} == {
        (0, "Quarter", "missing_column", None), (2, "Month", "not_a_number", " 1,5 "), (2, "TransactionDate", "not_a_date", "2024-01-05")}


def test_files_with_faults_are_those_not_accepted(spark, sf_mid):
    faulty = {r["file_id"] for r in landing.upload_error_report(spark, sf_mid).select("file_id").distinct().collect()}
    accepted = {r["file_id"] for r in landing.conform_uploaded_tables(spark, sf_mid).select("file_id").distinct().collect()}
    assert accepted and not accepted & faulty
