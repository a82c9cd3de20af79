import itertools
import random

from pyspark.sql import functions as F

from cashcast.operators import evaluation as ev
from cashcast.operators import splits as sp


def _days(spark, n, agent=1):
    return spark.range(n).select(F.lit(agent).cast("bigint").alias("agent_id"),
                                 F.date_add(F.lit("2024-01-01").cast("date"), F.col("id").cast("int")).alias("TransactionDate"),
                                 F.col("id").cast("double").alias("value"))


def _sizes(df):
    c = {r["split"]: r["count"] for r in df.groupBy("split").count().collect()}
    return c.get("train", 0), c.get("validation", 0), c.get("test", 0)


def test_chronological_split_sizes(spark):
    for n, want in [(13, (9, 2, 2)), (90, (62, 14, 14)), (1513, (1059, 227, 227)), (100, (70, 15, 15))]:
        assert _sizes(sp.with_chronological_split(_days(spark, n))) == want


def test_fractional_split_sizes(spark):
    for n, want in [(13, (9, 1, 3)), (90, (62, 13, 15)), (1513, (1059, 226, 228))]:
        assert _sizes(sp.with_fractional_split(_days(spark, n))) == want


def test_split_order(spark):
    df = sp.with_chronological_split(_days(spark, 50)).orderBy("TransactionDate")
    labels = [r["split"] for r in df.collect()]
    assert labels == sorted(labels, key=["train", "validation", "test"].index)


def test_expanding_folds(spark):
    f = sp.expanding_cv_folds(_days(spark, 100))
    tests = f.where(F.col("role") == "test").groupBy("fold").agg(F.count(F.lit(1)).alias("n"), F.min("TransactionDate").alias("d"))
    got = sorted((r["fold"], r["n"], (r["d"].toordinal() - 738886)) for r in tests.collect())
    assert got == [(0, 16, 20), (1, 16, 36), (2, 16, 52), (3, 16, 68), (4, 16, 84)]
    assert sp.expanding_cv_folds(_days(spark, 5)).count() == 0


def test_pooled_split_is_one_cut(spark):
    df = sp.with_pooled_date_split(_days(spark, 40, 1).unionByName(_days(spark, 20, 2)))
    mx = {r["split"]: (r["lo"], r["hi"]) for r in df.groupBy("split").agg(
        F.min("TransactionDate").alias("lo"), F.max("TransactionDate").alias("hi")).collect()}
    assert mx["train"][1] < mx["validation"][0] and mx["validation"][1] < mx["test"][0]


def test_regression_metrics_worked_case(spark):
    df = spark.createDataFrame([(100.0, 110.0), (200.0, 190.0), (300.0, 310.0)], "y double, p double")
    m = ev.regression_metrics(df, []).first()
    assert abs(m["MAE"] - 10) < 1e-9 and abs(m["RMSE"] - 10) < 1e-9
    assert abs(m["MAPE"] - 6.111111) < 1e-5 and abs(m["R2"] - 0.985) < 1e-9


def test_regression_metrics_constant_actuals(spark):
    df = spark.createDataFrame([("a", 5.0, 5.0), ("a", 5.0, 5.0), ("b", 0.0, 1.0), ("b", 0.0, 0.0)], "g string, y double, p double")
    got = {r["g"]: (r["R2"], r["MAPE"]) for r in ev.regression_metrics(df, ["g"]).collect()}
    assert got == {"a": (1.0, 0.0), "b": (0.0, 0.0)}


def test_auc_matches_pairs(spark):
    rng = random.Random(7)
    rows = [(g, rng.choice([0, 1]), float(rng.randint(0, 5))) for g in range(3) for _ in range(40)] + [(9, 1, 1.0)]
    df = spark.createDataFrame(rows, "g bigint, y bigint, score double")
    got = {r["g"]: r["auc"] for r in ev.roc_auc(df, ["g"]).collect()}
    for g in range(3):
        pos = [s for gg, y, s in rows if gg == g and y == 1]
        neg = [s for gg, y, s in rows if gg == g and y == 0]
        wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
        assert abs(got[g] - wins / (len(pos) * len(neg))) < 1e-12
    assert got[9] == 0.0


def test_weighted_f1_matches_definition(spark):
    rng = random.Random(3)
    labels = ["Low", "Medium", "High"]
    rows = [(1, rng.choice(labels), rng.choice(labels)) for _ in range(60)]
    df = spark.createDataFrame(rows, "g bigint, actual string, predicted string")
    got = ev.weighted_f1(df, ["g"]).first()
    total = 0.0
    for c in labels:
        tp = sum(1 for _, a, p in rows if a == c and p == c)
        sup = sum(1 for _, a, _ in rows if a == c)
        npred = sum(1 for _, _, p in rows if p == c)
        f1 = 2 * tp / (sup + npred) if sup + npred else 0.0
        total += f1 * sup
    assert abs(got["weighted_f1"] - total / 60) < 1e-12
    assert abs(got["accuracy"] - sum(a == p for _, a, p in rows) / 60) < 1e-12


def test_binary_metrics_zero_denominators(spark):
    df = spark.createDataFrame([(0, 0), (0, 0)], "y bigint, p bigint")
    m = ev.binary_metrics(df, []).first()
    assert (m["accuracy"], m["precision"], m["recall"], m["f1"]) == (1.0, 0.0, 0.0, 0.0)


def test_forecast_variation_status(spark):
    rows = [(1, 1, "M", 10.0), (2, 1, "M", 10.2), (3, 1, " m ", 10.0), (3, 1, " m ", 10.0),
            (4, 2, "x", 100.0), (5, 2, "x", 150.0), (6, 3, "y", 10.4), (7, 3, "y", 10.45)]
    df = spark.createDataFrame(rows, "log_id bigint, agent_id bigint, model_name string, predicted_withdrawal double")
    got = {(r["agent_id"], r["model"]): (r["total_tests"], r["unique_values"], r["status"])
           for r in ev.forecast_variation(df).collect()}
    assert got[(1, "m")] == (3, 1, "FIXED")
    assert got[(2, "x")][2] == "OK"
    assert got[(3, "y")] == (2, 1, "FIXED")


def test_weighted_f1_reads_rows_once(spark):
    rows = spark.createDataFrame([(1, "Low", "Low"), (1, "High", "Low"), (1, None, "Low")], "g int, actual string, predicted string")
    got = ev.weighted_f1(rows, ["g"])
    assert got._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 1
    assert [round(v, 9) for v in got.first()] == [1, 3, round(1 / 3, 9), round(0.5 / 3, 9)]
