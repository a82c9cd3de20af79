import datetime as dt
import random

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from cashcast.models import trees
from cashcast.models.registry import model_path
from cashcast.schema import CANONICAL_COLUMNS, canonical_struct


def _planted(spark, n=240):
    rng = random.Random(5)
    rows = []
    for i in range(n):
        w = float(rng.randint(0, 100))
        vals = {c: 0 for c in CANONICAL_COLUMNS}
        vals.update({"TransactionDate": dt.date(2024, 1, 1) + dt.timedelta(days=i), "Withdrawal_Amount": w,
                     "Deposit_Amount": float(i % 3), "Target_Next_Day_Withdrawal_Amount": 3.0 * w + rng.random()})
        for c in vals:
            if canonical_struct()[c].dataType.simpleString() == "double":
                vals[c] = float(vals[c])
        rows.append((1, *[vals[c] for c in CANONICAL_COLUMNS]))
    return spark.createDataFrame(rows, canonical_struct())


def test_forest_recovers_planted_signal_and_round_trips(spark, tmp_path):
    spark.conf.set("spark.cashcast.workspace", str(tmp_path))
    daily = _planted(spark)
    report = trees.train_and_report(spark, daily, "planted", "rf_withdrawal").first()
    test = trees.model_rows(daily, trees.SPECS["rf_withdrawal"]).where(F.col("split") == "test")
    y = [r["label"] for r in test.select("label").collect()]
    mean_rmse = (sum((v - sum(y) / len(y)) ** 2 for v in y) / len(y)) ** 0.5
    assert report["RMSE"] < 0.5 * mean_rmse and report["R2"] > 0.5 and report["RMSE"] >= report["MAE"] >= 0
    saved = PipelineModel.load(model_path(spark, "planted", "rf_withdrawal"))
    again = trees.score(saved, test).select("p").collect()
    first = trees.score(saved, test).select("p").collect()
    assert sorted(again) == sorted(first)  # rows of a table come in no fixed order
    imp = trees.feature_importance(spark, "planted", ["rf_withdrawal"]).collect()
    assert len(imp) == 46 and abs(sum(r["importance"] for r in imp) - 1) < 1e-9
    top = max(imp, key=lambda r: r["importance"])
    assert top["feature"] in ("Withdrawal_Amount", "Average_Withdrawal_Size")
    spark.conf.unset("spark.cashcast.workspace")


def test_trees_train_in_no_more_tasks_than_needed(spark):
    cores, rows = spark.sparkContext.defaultParallelism, spark.range(1000).repartition(40)
    assert trees.in_few_tasks(rows, 1000).rdd.getNumPartitions() == cores
    assert trees.in_few_tasks(rows, 20 * trees.ROWS_PER_TASK + 1).rdd.getNumPartitions() == 21
    assert trees.in_few_tasks(spark.range(0, 1000, 1, 1), 1000).rdd.getNumPartitions() == 1
