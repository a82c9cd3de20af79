import datetime as dt

from pyspark.sql import functions as F

from cashcast.schema import CANONICAL_COLUMNS, STATEMENT_FILES_SCHEMA, UPLOAD_ROWS_SCHEMA
from cashcast.sources import landing

RAW = ["TransactionDate", "TransactionTime", "Narration", "Reference", "Debit", "Credit", "Balance"]


def _files(spark, headers):
    now = dt.datetime(2024, 1, 1)
    return spark.createDataFrame([(i, 1, f"f{i}", "csv", h, now) for i, h in enumerate(headers)], STATEMENT_FILES_SCHEMA)


def test_detect_kinds(spark):
    headers = [CANONICAL_COLUMNS[::-1] + ["extra"], RAW, CANONICAL_COLUMNS[:12], CANONICAL_COLUMNS[:10],
               CANONICAL_COLUMNS[:9], ["foo", "bar"], [c.lower() for c in RAW], RAW + RAW]
    got = [r["kind"] for r in landing.detect_file_kinds(_files(spark, headers)).orderBy("file_id").collect()]
    assert got == ["FEATURE_ENGINEERED", "RAW_STATEMENT", "PARTIALLY_ENGINEERED", "PARTIALLY_ENGINEERED",
                   "UNKNOWN", "UNKNOWN", "UNKNOWN", "RAW_STATEMENT"]


def _upload_header():
    renamed = {"Target_Next_Day_Withdrawal_Amount": "Target_Withdrawal_Tomorrow", "Credit_Debit_Ratio": "Cash_Flow_Ratio"}
    cols = [renamed.get(c, c) for c in CANONICAL_COLUMNS if c != "Net_Flow"]
    return list(reversed(cols)) + ["Notes"]


def _cells(header, date_text, count_text="4.0", debit="10"):
    vals = {c: "1" for c in header}
    vals.update({"TransactionDate": date_text, "Transaction_Count": count_text, "Total_Debit": debit,
                 "Total_Credit": "25.5", "Notes": "anything", "Closing_Balance": " "})
    return [vals[c] for c in header]


def test_conform_uploads(spark):
    header = _upload_header()
    files = _files(spark, [header, header, header])
    rows = [(0, 1, _cells(header, "05/01/2024")), (0, 2, _cells(header, "06/01/2024", "-2.7")),
            (0, 2, _cells(header, "06/01/2024", "-2.7")),
            (1, 1, _cells(header, "2024-01-05", debit="abc")), (2, 1, _cells(header, "2024-13-45"))]
    conformed, quarantine, log = landing.conform_uploads(files, spark.createDataFrame(rows, UPLOAD_ROWS_SCHEMA))
    out = {r["row_no"]: r for r in conformed.collect()}
    assert sorted(out) == [1, 2]
    first = out[1]
    assert first["TransactionDate"] == dt.date(2024, 1, 5)
    assert first["Transaction_Count"] == 4 and out[2]["Transaction_Count"] == -2
    assert first["Net_Flow"] == 15.5 and first["Closing_Balance"] is None
    assert first["Target_Next_Day_Withdrawal_Amount"] == 1.0
    assert conformed.columns == ["agent_id", "file_id", "row_no", *CANONICAL_COLUMNS]
    reasons = {r["file_id"]: r["reason"] for r in quarantine.collect()}
    assert reasons == {1: "non-numeric values", 2: "unparseable dates"}
    steps = {(r["file_id"], r["step"], r["detail"]) for r in log.where(F.col("file_id") == 0).collect()}
    assert (0, "repair_dates", "dd/MM/yyyy") in steps
    assert (0, "repair_column_names", "Cash_Flow_Ratio -> Credit_Debit_Ratio") in steps
    assert any(s[1] == "repair_net_flow" for s in steps)


def test_conform_is_order_free_and_repeatable(spark):
    header = _upload_header()
    other = list(reversed(header))
    files = _files(spark, [header, other])
    rows = [(0, 1, _cells(header, "2024-01-05")), (1, 1, _cells(other, "2024-01-05"))]
    conformed, _, _ = landing.conform_uploads(files, spark.createDataFrame(rows, UPLOAD_ROWS_SCHEMA))
    a, b = [r.asDict() for r in conformed.orderBy("file_id").collect()]
    a.pop("file_id"), b.pop("file_id")
    assert a == b


def test_file_kinds_match_reference_sql(spark, sf_mid):
    import duckdb

    from cashcast.plans.landing import detect_file_kinds
    from cashcast.sources.tables import table_path
    con = duckdb.connect()
    con.execute(f"CREATE VIEW statement_files AS SELECT * FROM read_parquet('{table_path(sf_mid, 'statement_files')}')")
    want = sorted(con.execute(landing.FILE_KINDS_SQL).fetchall())
    got = sorted(tuple(r) for r in detect_file_kinds(spark, sf_mid).collect())
    assert got == want
