import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from cashcast.functions.classify import legacy_transaction_type, transaction_category
from cashcast.operators import legacy as lg
from fixtures import golden_lines


def _ramp(spark, n=40):
    rows = [(1, dt.date(2024, 1, 1) + dt.timedelta(days=i), 1000.0 + i, 2000.0 + i, 5, 10000.0, 3, 2) for i in range(n)]
    return spark.createDataFrame(rows, "agent_id bigint, TransactionDate date, Total_Debit double, Total_Credit double, "
                                       "Transaction_Count bigint, Closing_Balance double, Withdrawal_Count bigint, "
                                       "Deposit_Count bigint")


def test_legacy_ramp(spark):
    out = lg.legacy_daily_features(_ramp(spark)).orderBy("TransactionDate").collect()
    assert len(out) == 39
    assert [r["Target_Next_Day_Withdrawal_Amount"] for r in out] == [1001.0 + i for i in range(39)]
    first = out[0]
    assert first["Credit_Debit_Ratio"] == 0.5 and abs(first["Transaction_Intensity"] - 0.005) < 1e-12
    assert first["Lag_1_Withdrawal_Amount"] is None and out[1]["Lag_1_Withdrawal_Amount"] == 1000
    bands = [r["Liquidity_Risk"] for r in out]
    assert bands.count("Low") == 13 and bands.count("Medium") == 13 and bands.count("High") == 13
    assert first["DayOfWeek"] == "Monday" and first["Rolling_7_Day_Withdrawal_Amount"] == 1000


def test_legacy_clean_is_idempotent(spark):
    once = lg.clean_statements(golden_lines(spark, copies=True))
    as_text = once.select("agent_id", "row_seq", F.lit(10).cast("bigint").alias("file_id"),
                          F.col("TransactionDate").cast("string").alias("TransactionDate"), "TransactionTime",
                          "Narration", "Reference", *[F.col(c).cast("string").alias(c) for c in ("Debit", "Credit", "Balance")],
                          F.current_timestamp().alias("loaded_at"))
    twice = lg.clean_statements(as_text)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    seqs = sorted(r["row_seq"] for r in once.collect())
    assert seqs == list(range(1, len(seqs) + 1))
    amounts = {r["Reference"]: r["Credit"] for r in once.collect()}
    assert amounts["WTH6"] == 1000.0


def test_legacy_type_rule(spark):
    df = spark.createDataFrame([("Cash DEPOSIT",), ("transfer in",), ("airtime",), (None,), ("POS purchase",)], "n string")
    got = [r[0] for r in df.select(legacy_transaction_type("n")).collect()]
    assert got == ["withdrawal", "deposit", "other", "other", "withdrawal"]


def test_category_precedence_and_agent_values(spark):
    rows = [
        ("airtime topup", "WTH1", 100.0, 0.0, "Airtime"),
        ("x", "wth1_rvsl", 0.0, 1.0, "Reversal"),
        ("kasapo rewards may", "X1", 0.0, 5.0, "Commission"),
        ("WITHDRAWAL FROM *****1 TO *****2", "X2", 0.0, 5.0, "Withdrawal"),
        (" WITHDRAWAL FROM *****1 TO *****2", "X2", 0.0, 5.0, "Other"),
        ("deposit from *****2 to *****1", "X3", 5.0, 0.0, "Deposit"),
        ("x", "DEP9", 0.0, 5.0, "Other"),
        ("inward", "TRF1", 0.0, 5.0, "Transfer"),
        ("deposit inward", "TRF1", 0.0, 5.0, "Other"),
        ("mobile app transfer", "X", 1.0, 0.0, "Transfer"),
        ("wallet transfer", "X", 1.0, 0.0, "WalletTransfer"),
    ]
    df = spark.createDataFrame([r[:4] for r in rows], "n string, r string, d double, c double")
    got = [x[0] for x in df.select(transaction_category("n", "r", "d", "c", F.lit("Kasapo"), F.lit("*****1"),
                                                         F.lit("*****2"))).collect()]
    assert got == [r[4] for r in rows]
    unknown = df.select(transaction_category("n", "r", "d", "c")).collect()
    assert unknown[2][0] == "Other" and unknown[3][0] == "Other"


def _series(spark, pairs):
    return spark.createDataFrame([(1, dt.date(2024, 1, d), v) for d, v in pairs],
                                 "agent_id bigint, TransactionDate date, Target_Next_Day_Withdrawal_Amount double")
