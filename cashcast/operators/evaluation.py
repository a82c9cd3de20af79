"""Forecast and classifier metrics as grouped aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cashcast.schema import DATE

KEYS = ["agent_id"]


def regression_metrics(df: DataFrame, group: list[str], y: str = "y", p: str = "p") -> DataFrame:
    """n, MAE, RMSE, R2 and MAPE (percent, over non-zero actuals, 0 if none) per group.

    R2 with constant actuals is 1 for a perfect forecast, else 0.
    """
    err = F.col(y) - F.col(p)
    agg = df.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(err)).alias("MAE"),
        F.sqrt(F.avg(err * err)).alias("RMSE"),
        F.sum(err * err).alias("_sse"),
        (F.var_pop(y) * F.count(F.lit(1))).alias("_sst"),
        F.avg(F.when(F.col(y) != 0, F.abs(err) / F.abs(F.col(y)))).alias("_mape"),
    )
    r2 = (F.when(F.col("_sst") == 0, F.when(F.col("_sse") == 0, 1.0).otherwise(0.0))
          .otherwise(1.0 - F.col("_sse") / F.col("_sst")))
    return agg.select(*group, "n", "MAE", "RMSE", r2.alias("R2"),
                      F.coalesce(100.0 * F.col("_mape"), F.lit(0.0)).alias("MAPE"))


def _safe_ratio(num, den):
    return F.when(den > 0, num.cast("double") / den).otherwise(F.lit(0.0))


def binary_metrics(df: DataFrame, group: list[str], y: str = "y", p: str = "p") -> DataFrame:
    """n, accuracy, and precision / recall / F1 of class 1 (0 when undefined)."""
    yv, pv = F.col(y), F.col(p)
    agg = df.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(yv == pv).alias("_hit"),
        F.count_if((yv == 1) & (pv == 1)).alias("_tp"),
        F.count_if((yv != 1) & (pv == 1)).alias("_fp"),
        F.count_if((yv == 1) & (pv != 1)).alias("_fn"),
    )
    tp, fp, fn = F.col("_tp"), F.col("_fp"), F.col("_fn")
    return agg.select(*group, "n", _safe_ratio(F.col("_hit"), F.col("n")).alias("accuracy"),
                      _safe_ratio(tp, tp + fp).alias("precision"), _safe_ratio(tp, tp + fn).alias("recall"),
                      _safe_ratio(2 * tp, 2 * tp + fp + fn).alias("f1"))


def roc_auc(df: DataFrame, group: list[str], label: str = "y", score: str = "score") -> DataFrame:
    """Area under the ROC curve per group: the share of (positive, negative) pairs where
    the positive scores higher, ties counting one half; 0 with a single class.

    Counts by distinct score, then a running sum of negatives over the scores:
    no pair is ever formed.
    """
    by_score = df.groupBy(*group, F.col(score).alias("_s")).agg(
        F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) != 1).alias("_neg"))
    w = Window.partitionBy(*group).orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    below = F.coalesce(F.sum("_neg").over(w), F.lit(0))
    pairs = by_score.withColumn("_wins", F.col("_pos") * (below + 0.5 * F.col("_neg")))
    agg = pairs.groupBy(*group).agg(F.sum("_pos").alias("positives"), F.sum("_neg").alias("negatives"),
                                    F.sum("_wins").alias("_wins"))
    pos, neg = F.col("positives"), F.col("negatives")
    auc = F.when((pos > 0) & (neg > 0), F.col("_wins") / (pos * neg)).otherwise(0.0)
    return agg.select(*group, pos.cast("bigint").alias("positives"), neg.cast("bigint").alias("negatives"),
                      auc.alias("auc"))


def weighted_f1(df: DataFrame, group: list[str], actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """Multiclass accuracy and support-weighted F1 per group."""
    a, p = F.col(actual), F.col(predicted)
    # Rows are read once: counts of each pair of classes say all that is needed.
    pairs = df.groupBy(*group, a.alias("_a"), p.alias("_p")).agg(F.count(F.lit(1)).alias("_rows"))
    none, rows = F.lit(0).cast("bigint"), F.col("_rows")
    hit = F.when(F.col("_a") == F.col("_p"), rows).otherwise(none)
    per_class = pairs.select(*group, F.inline(F.array(
        F.struct(F.col("_a").alias("_c"), rows.alias("_support"), none.alias("_npred"), hit.alias("_tp")),
        F.struct(F.col("_p").alias("_c"), none.alias("_support"), rows.alias("_npred"), none.alias("_tp"))))
    ).groupBy(*group, "_c").agg(*[F.sum(c).alias(c) for c in ("_support", "_npred", "_tp")])
    f1 = F.when(F.col("_c").isNotNull(), _safe_ratio(2 * F.col("_tp"), F.col("_support") + F.col("_npred"))).otherwise(0.0)
    summed = per_class.groupBy(*group).agg(F.sum("_support").alias("n"), F.sum("_tp").alias("_hit"),
                                           F.sum(f1 * F.col("_support")).alias("_wf1"))
    return summed.select(*group, "n", (F.col("_hit") / F.col("n")).alias("accuracy"),
                         (F.col("_wf1") / F.col("n")).alias("weighted_f1"))


def distinct_log(log: DataFrame) -> DataFrame:
    """Forecast log rows once per log_id, with ``model`` = trimmed, lower-cased name."""
    return log.dropDuplicates(["log_id"]).withColumn("model", F.lower(F.trim(F.col("model_name"))))


def finite(col: str):
    """Neither null, NaN (which sorts above infinity) nor infinite."""
    return F.col(col).isNotNull() & (F.abs(F.col(col)) < float("inf"))


def forecast_accuracy(log: DataFrame, daily: DataFrame) -> DataFrame:
    """Logged forecasts scored against the withdrawals that happened, per model."""
    logs = distinct_log(log).where(finite("predicted_withdrawal"))
    actual = daily.select("agent_id", F.col(DATE).alias("target_date"), F.col("Withdrawal_Amount").alias("y"))
    scored = logs.join(actual, ["agent_id", "target_date"]).withColumn("p", F.col("predicted_withdrawal"))
    return regression_metrics(scored, ["model"])


def model_ranking(accuracy: DataFrame) -> DataFrame:
    w = Window.orderBy(F.col("RMSE").asc(), F.col("model").asc())
    rank = F.row_number().over(w).cast("bigint")
    return accuracy.select("model", "RMSE", rank.alias("model_rank")).withColumn(
        "is_best", F.col("model_rank") == 1)


def metrics_long(accuracy: DataFrame) -> DataFrame:
    return accuracy.select("model", "MAE", "RMSE", "MAPE").unpivot(
        ["model"], ["MAE", "RMSE", "MAPE"], "metric", "value")


def naive_forecast_metrics(test_rows: DataFrame, target: str) -> DataFrame:
    """Persistence (today's amount) and 7-day mean as next-day forecasts, pooled."""
    cand = F.array(F.struct(F.lit("persistence").alias("model"), F.col("Withdrawal_Amount").alias("p")),
                   F.struct(F.lit("rolling_7").alias("model"), F.col("Rolling_7_Day_Withdrawal_Amount").alias("p")))
    long = test_rows.select(F.col(target).alias("y"), F.inline(cand))
    return regression_metrics(long, ["model"])


def forecast_variation(log: DataFrame) -> DataFrame:
    """Per agent and model: how much logged forecasts vary across dates.

    FIXED with one distinct rounded value, OK when the coefficient of variation
    exceeds 0.01, else LIMITED.
    """
    logs = distinct_log(log).where(finite("predicted_withdrawal"))
    v = F.col("predicted_withdrawal")
    agg = logs.groupBy("agent_id", "model").agg(
        F.count(F.lit(1)).alias("total_tests"),
        F.count_distinct(F.bround(v, 0)).alias("unique_values"),
        F.min(v).alias("min_value"), F.max(v).alias("max_value"),
        F.avg(v).alias("mean_value"), F.stddev_pop(v).alias("std_dev"))
    cv = F.when(F.col("mean_value") == 0, 0.0).otherwise(F.col("std_dev") / F.col("mean_value"))
    status = (F.when(F.col("unique_values") == 1, "FIXED")
              .when((F.col("unique_values") > 1) & (F.col("cv") > 0.01), "OK").otherwise("LIMITED"))
    return (agg.withColumn("value_range", F.col("max_value") - F.col("min_value")).withColumn("cv", cv)
            .withColumn("status", status)
            .select("agent_id", "model", "total_tests", "unique_values", "min_value", "max_value", "value_range",
                    "mean_value", "std_dev", "cv", "status"))
