"""Model jobs: training reports, importances, saved-model evaluation and scoring."""

from __future__ import annotations

from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashcast.models import explanations, leafwise, retraining, scoring, selection, trees, tuning
from cashcast.models.registry import load_model, report_path, table_path
from cashcast.operators.evaluation import binary_metrics, regression_metrics
from cashcast.plans.statements import stored_daily_table
from cashcast.sources.sinks import read_csv, write_csv, write_table


def _train(spark: SparkSession, data_dir: str, names: list[str]) -> DataFrame:
    daily = stored_daily_table(spark, data_dir)
    reports = [trees.train_and_report(spark, daily, data_dir, n) for n in names]
    return reduce(lambda a, b: a.unionByName(b), reports)


def withdrawal_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest for next-day withdrawal: fit, save, reload, test-error report."""
    return _train(spark, data_dir, ["rf_withdrawal"])


def withdrawal_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees (depth 3) for next-day withdrawal."""
    return _train(spark, data_dir, ["xgb_withdrawal"])


def withdrawal_boosted_deep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deeper boosted trees (depth 4, 20 rows per leaf) for next-day withdrawal."""
    return _train(spark, data_dir, ["lgbm_withdrawal"])


def deposit_classifier_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-balanced random forest for tomorrow's deposit flag."""
    return _train(spark, data_dir, ["rf_deposit_classifier"])


def deposit_classifier_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two boosted classifiers for tomorrow's deposit flag, positives weighted."""
    return _train(spark, data_dir, ["xgb_deposit_classifier", "lgbm_deposit_classifier"])


def deposit_regressors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three regressors for next-day deposit amount on deposit days."""
    return _train(spark, data_dir, ["rf_deposit_regressor", "xgb_deposit_regressor", "lgbm_deposit_regressor"])


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of each feature in every tree model (training any never saved)."""
    trees.ensure_models(spark, stored_daily_table(spark, data_dir), data_dir, list(trees.SPECS))
    return trees.feature_importance(spark, data_dir)


EVALUATION_COLUMNS = ["task", "model", "n_test", "MAE", "RMSE", "R2", "MAPE",
                      "accuracy", "precision", "recall", "f1", "roc_auc"]


def evaluate_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload every saved tree model, score its test split, and write one comparison
    CSV per task (read back for display). Models never saved give no row."""
    daily = stored_daily_table(spark, data_dir)
    parts = []
    for name, spec in trees.SPECS.items():
        model = load_model(spark, data_dir, name)
        if model is None:
            continue
        test = trees.model_rows(daily, spec).where(F.col("split") == "test")
        scored = trees.score(model, test).withColumn("y", F.col("label"))
        if spec.classifier:
            m = binary_metrics(scored, []).select("n", "accuracy", "precision", "recall", "f1")
            auc = trees.exact_auc(scored)
            m = m.select(F.lit(spec.task).alias("task"), F.lit(name).alias("model"), F.col("n").alias("n_test"),
                         *[F.lit(None).cast("double").alias(c) for c in ("MAE", "RMSE", "R2", "MAPE")],
                         "accuracy", "precision", "recall", "f1", F.lit(auc).alias("roc_auc"))
        else:
            m = regression_metrics(scored, []).select(
                F.lit(spec.task).alias("task"), F.lit(name).alias("model"), F.col("n").alias("n_test"),
                "MAE", "RMSE", "R2", "MAPE",
                *[F.lit(None).cast("double").alias(c) for c in ("accuracy", "precision", "recall", "f1", "roc_auc")])
        parts.append(m)
    if not parts:
        schema = ", ".join(f"{c} {'string' if c in ('task', 'model') else 'bigint' if c == 'n_test' else 'double'}"
                           for c in EVALUATION_COLUMNS)
        return spark.createDataFrame([], schema)
    table = reduce(lambda a, b: a.unionByName(b), parts)
    table = write_table(table, report_path(spark, data_dir, "comparison_table"))
    schema = table.schema
    for task in ("withdrawal", "deposit_classifier", "deposit_regressor"):
        write_csv(table.where(F.col("task") == task), report_path(spark, data_dir, f"comparison_{task}"))
    back = [read_csv(spark, report_path(spark, data_dir, f"comparison_{t}"), schema)
            for t in ("withdrawal", "deposit_classifier", "deposit_regressor")]
    return reduce(lambda a, b: a.unionByName(b), back)


def score_withdrawals(spark: SparkSession, data_dir: str, model_name: str = "rf_withdrawal") -> DataFrame:
    """Every daily row scored with a saved withdrawal model (trained first if never saved)."""
    daily = stored_daily_table(spark, data_dir)
    trees.ensure_models(spark, daily, data_dir, [model_name])
    return scoring.score_withdrawals(daily, load_model(spark, data_dir, model_name))


PLAN_MODELS = ["rf_withdrawal", "rf_deposit_classifier", "rf_deposit_regressor"]


def liquidity_plan_with_models(spark: SparkSession, data_dir: str, train_missing: bool = True) -> DataFrame:
    """The flagship plan from saved models with baseline fallbacks.

    ``train_missing`` fits any of the three plan models that was never saved;
    with it off, missing models fall back to the baselines.
    """
    daily = stored_daily_table(spark, data_dir)
    if train_missing:
        trees.ensure_models(spark, daily, data_dir, PLAN_MODELS)
    models = [load_model(spark, data_dir, n) for n in PLAN_MODELS]
    return scoring.liquidity_plan_with_models(daily, *models)


def tune_time_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random search over forest and boosted-tree settings on five expanding date folds."""
    return tuning.tune(spark, stored_daily_table(spark, data_dir))


def quarterly_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test error per quarter of a retrained, a never-retrained and a baseline withdrawal forecast."""
    return retraining.compare_quarterly_retraining(spark, stored_daily_table(spark, data_dir), data_dir)


def explain_withdrawal_forecasts(spark: SparkSession, data_dir: str, model_name: str = "xgb_withdrawal", train_missing: bool = True) -> DataFrame:
    """What each feature adds to every withdrawal forecast of a saved tree model; its mean effect is written as a report."""
    daily = stored_daily_table(spark, data_dir)
    if train_missing:
        trees.ensure_models(spark, daily, data_dir, [model_name])
    explained = explanations.explain(daily, load_model(spark, data_dir, model_name))
    explained = write_table(explained, table_path(spark, data_dir, f"{model_name}_explained"))
    write_csv(explanations.mean_contributions(explained), report_path(spark, data_dir, f"{model_name}_contributions"))
    return explained


def best_model_per_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best forecast model of every agent; the choices are saved with the models for later forecasts."""
    names = ["rf_withdrawal", "xgb_withdrawal", "lgbm_withdrawal"]
    daily = stored_daily_table(spark, data_dir)
    trees.ensure_models(spark, daily, data_dir, names)
    chosen = selection.best_model_per_agent(daily, {n: load_model(spark, data_dir, n) for n in names})
    return write_table(chosen, table_path(spark, data_dir, "best_model_per_agent"))


def leafwise_deposit_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """The boosted deposit models grown by leaf and by level: their size and test error."""
    daily = stored_daily_table(spark, data_dir)
    return reduce(DataFrame.unionByName, [leafwise.compare_growth(spark, daily, data_dir, name)
                                          for name in ("lgbm_deposit_classifier", "lgbm_deposit_regressor")])
