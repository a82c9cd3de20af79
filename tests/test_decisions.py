from pyspark.sql import functions as F

from cashcast.operators import decisions as dec
from cashcast.operators.daily import daily_features
from fixtures import golden_lines


def test_liquidity_plan_golden(spark):
    plan = dec.liquidity_plan(daily_features(golden_lines(spark))).first()
    assert plan["model_name"] == "Historical Baseline"
    assert plan["predicted_withdrawal"] == 600
    assert abs(plan["recommended_reserve"] - 690) < 1e-9
    assert plan["risk_level"] == "MEDIUM"
    assert plan["predicted_deposit"] == 0 and plan["float_top_up"] == 0
    assert plan["plan_date"].isoformat() == "2024-01-09"


def test_baselines_golden(spark):
    daily = daily_features(golden_lines(spark))
    k = dec.overview_kpis(daily).first()
    assert (k["baseline_withdrawal"], k["recent_deposit_mean"], k["days"]) == (600, 400, 3)
    assert dec.deposit_baseline_active(daily).first()["deposit_baseline"] == 400


def test_recent_vs_active_deposit_baseline(spark):
    # 40 days: deposits only on the first five, so the last 30 rows hold none.
    rows = [(1, i, 100.0 if i < 5 else 0.0) for i in range(40)]
    df = spark.createDataFrame(rows, "agent_id bigint, i int, Deposit_Amount double").select(
        "agent_id", F.date_add(F.lit("2024-01-01").cast("date"), F.col("i")).alias("TransactionDate"),
        F.lit(1.0).alias("Withdrawal_Amount"), "Deposit_Amount")
    b = dec.agent_baselines(df).first()
    assert b["recent_deposit_mean"] == 0 and b["deposit_baseline"] == 100


def test_two_stage_gate(spark):
    df = spark.createDataFrame([(0, 123.45), (1, 123.45), (1, -5.0)], "cls bigint, amount double")
    got = [r[0] for r in df.select(dec.gate_deposit("cls", "amount")).collect()]
    assert got == [0.0, 123.45, 0.0]


def test_reserve_and_top_up(spark):
    r = spark.range(1).select(dec.recommended_reserve(F.lit(1000.0)).alias("r"),
                              dec.float_top_up(F.lit(100.0)).alias("t")).first()
    assert abs(r["r"] - 1150) < 1e-9 and abs(r["t"] - 110) < 1e-9


def test_risk_labels_monotone_and_no_medium_on_ties(spark):
    rows = [(1, i, float(i)) for i in range(30)] + [(2, i, 5.0) for i in range(10)]
    df = spark.createDataFrame(rows, "agent_id bigint, i int, Target_Next_Day_Withdrawal_Amount double").withColumn(
        "TransactionDate", F.date_add(F.lit("2024-01-01").cast("date"), F.col("i")))
    out = {(r["agent_id"], r["TransactionDate"]): r["Liquidity_Risk"] for r in dec.risk_labels(df).collect()}
    order = {"Low": 0, "Medium": 1, "High": 2}
    ranks = [order[out[(1, d)]] for d in sorted(d for a, d in out if a == 1)]
    assert ranks == sorted(ranks)
    assert {out[k] for k in out if k[0] == 2} == {"Low"}


def test_prediction_risk_nulls(spark):
    daily = spark.createDataFrame([(1, 1.0), (1, 2.0), (1, 3.0)], "agent_id bigint, Target_Next_Day_Withdrawal_Amount double")
    preds = spark.createDataFrame([(1, 1, None), (2, 1, float("nan")), (3, 9, 2.0), (4, 1, 10.0)],
                                  "log_id bigint, agent_id bigint, predicted_withdrawal double")
    got = {r["log_id"]: r["risk_level"] for r in dec.prediction_risk(preds, daily).collect()}
    assert got == {1: None, 2: None, 3: None, 4: "High"}
