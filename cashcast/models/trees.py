"""Pooled tree models for next-day withdrawal and deposit, fitted with MLlib.

Every model is a ``Pipeline`` of a ``VectorAssembler`` over the 46 features
and one estimator, fitted once on the pooled training days of all agents
(``pooled_date_split``), saved by name, reloaded and scored on the test days.

Learning rates: MLlib's squared-error boosting moves each prediction by twice
``stepSize`` times the residual, so a rate of 0.08 is ``stepSize=0.04`` for
the regressors. Classifiers keep ``stepSize=0.08``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashcast.models.registry import load_model, model_path, report_path
from cashcast.operators.evaluation import binary_metrics, regression_metrics
from cashcast.operators.splits import with_pooled_date_split
from cashcast.schema import FEATURE_COLUMNS, TARGET_DEPOSIT, TARGET_HAS_DEPOSIT, TARGET_WITHDRAWAL
from cashcast.sources.sinks import write_csv, write_json

SEED = 42
#: Training rows of a task once every core has one.
ROWS_PER_TASK = 500_000


@dataclass(frozen=True)
class TreeSpec:
    name: str
    task: str                     # withdrawal | deposit_classifier | deposit_regressor
    label: str
    make: object                  # () -> estimator
    deposit_days_only: bool = False
    weighted: str | None = None   # None | "balanced" | "scale_pos"
    params: dict = field(default_factory=dict)

    @property
    def classifier(self) -> bool:
        return self.task == "deposit_classifier"


def _rf_reg(trees, depth):
    return lambda: RandomForestRegressor(numTrees=trees, maxDepth=depth, featureSubsetStrategy="all", seed=SEED)


def _gbt_reg(depth, min_leaf=1):
    return lambda: GBTRegressor(maxIter=80, maxDepth=depth, stepSize=0.04, lossType="squared",
                                minInstancesPerNode=min_leaf, seed=SEED)


def _gbt_cls(depth):
    return lambda: GBTClassifier(maxIter=80, maxDepth=depth, stepSize=0.08, seed=SEED, weightCol="weight")


SPECS = {s.name: s for s in [
    TreeSpec("rf_withdrawal", "withdrawal", TARGET_WITHDRAWAL, _rf_reg(80, 10)),
    TreeSpec("xgb_withdrawal", "withdrawal", TARGET_WITHDRAWAL, _gbt_reg(3)),
    TreeSpec("lgbm_withdrawal", "withdrawal", TARGET_WITHDRAWAL, _gbt_reg(4, 20)),
    TreeSpec("rf_deposit_classifier", "deposit_classifier", TARGET_HAS_DEPOSIT,
             lambda: RandomForestClassifier(numTrees=100, maxDepth=30, seed=SEED, weightCol="weight"),
             weighted="balanced"),
    TreeSpec("xgb_deposit_classifier", "deposit_classifier", TARGET_HAS_DEPOSIT, _gbt_cls(3), weighted="scale_pos"),
    TreeSpec("lgbm_deposit_classifier", "deposit_classifier", TARGET_HAS_DEPOSIT, _gbt_cls(5), weighted="scale_pos"),
    TreeSpec("rf_deposit_regressor", "deposit_regressor", TARGET_DEPOSIT, _rf_reg(100, 10), deposit_days_only=True),
    TreeSpec("xgb_deposit_regressor", "deposit_regressor", TARGET_DEPOSIT, _gbt_reg(3), deposit_days_only=True),
    TreeSpec("lgbm_deposit_regressor", "deposit_regressor", TARGET_DEPOSIT, _gbt_reg(5), deposit_days_only=True),
]}

REGRESSION_COLUMNS = ["model", "target", "n_train", "n_test", "MAE", "RMSE", "R2", "MAPE"]
CLASSIFICATION_COLUMNS = ["model", "n_train", "n_test", "accuracy", "precision", "recall", "f1", "roc_auc"]


def assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="features", handleInvalid="keep")


def model_rows(daily: DataFrame, spec: TreeSpec) -> DataFrame:
    """Daily rows for a model: deposit-day filter (before the split), pooled split, label."""
    rows = daily.where(F.col("Deposit_Amount") > 0) if spec.deposit_days_only else daily
    rows = with_pooled_date_split(rows)
    return rows.withColumn("label", F.col(spec.label).cast("double"))


def with_weights(train: DataFrame, spec: TreeSpec) -> DataFrame:
    """Attach ``weight``: balanced n/(2 n_class) or the positive weight max(neg,1)/max(pos,1),
    from class counts of the pooled train rows (a one-row aggregate, cross-joined)."""
    if spec.weighted is None:
        return train
    counts = train.agg(F.count_if(F.col("label") == 1).alias("_pos"), F.count_if(F.col("label") == 0).alias("_neg"))
    j = train.crossJoin(F.broadcast(counts))
    pos, neg, n = F.col("_pos"), F.col("_neg"), (F.col("_pos") + F.col("_neg")).cast("double")
    if spec.weighted == "balanced":
        w = F.when(F.col("label") == 1, n / (2.0 * pos)).otherwise(n / (2.0 * neg))
    else:
        w = F.when(F.col("label") == 1, F.greatest(neg, F.lit(1)).cast("double") / F.greatest(pos, F.lit(1))).otherwise(1.0)
    return j.withColumn("weight", w).drop("_pos", "_neg")


def in_few_tasks(train: DataFrame, n_train: int) -> DataFrame:
    """``train`` in no more partitions than its size and the cores call for.

    In each of hundreds of steps every task hands on sums for all open nodes of all trees,
    however few rows it holds, so needless partitions multiply what is shuffled.
    """
    return train.coalesce(max(train.sparkSession.sparkContext.defaultParallelism, -(-n_train // ROWS_PER_TASK)))


def fit(train: DataFrame, spec: TreeSpec) -> PipelineModel:
    est = spec.make()
    return Pipeline(stages=[assembler(), est]).fit(train)


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``p`` (prediction) and, for classifiers, ``score`` (probability of class 1)."""
    out = model.transform(rows)
    out = out.withColumn("p", F.col("prediction"))
    if "probability" in out.columns:
        out = out.withColumn("score", vector_to_array("probability")[1])
    return out


def exact_auc(scored: DataFrame) -> float:
    """Exact ROC AUC (ties count one half) from distributed sorted counts; 0 with one class."""
    counts = scored.agg(F.count_if(F.col("label") == 1).alias("p"), F.count_if(F.col("label") != 1).alias("n")).first()
    if not counts["p"] or not counts["n"]:
        return 0.0
    ev = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label",
                                       metricName="areaUnderROC", numBins=0)
    return float(ev.evaluate(scored))


def metrics(spark: SparkSession, spec: TreeSpec, scored: DataFrame, n_train: int) -> DataFrame:
    """One metrics row for a scored test set."""
    if spec.classifier:
        m = binary_metrics(scored.withColumn("y", F.col("label")), [])
        auc = exact_auc(scored)
        return m.select(F.lit(spec.name).alias("model"), F.lit(n_train).cast("bigint").alias("n_train"),
                        F.col("n").alias("n_test"), "accuracy", "precision", "recall", "f1",
                        F.lit(auc).alias("roc_auc"))
    m = regression_metrics(scored.withColumn("y", F.col("label")), [])
    target = "withdrawal" if spec.task == "withdrawal" else "deposit"
    return m.select(F.lit(spec.name).alias("model"), F.lit(target).alias("target"),
                    F.lit(n_train).cast("bigint").alias("n_train"), F.col("n").alias("n_test"),
                    "MAE", "RMSE", "R2", "MAPE")


def empty_metrics(spark: SparkSession, spec: TreeSpec, n_train: int, n_test: int) -> DataFrame:
    cols = CLASSIFICATION_COLUMNS if spec.classifier else REGRESSION_COLUMNS
    row = {"model": spec.name, "target": "withdrawal" if spec.task == "withdrawal" else "deposit",
           "n_train": n_train, "n_test": n_test}
    schema = ", ".join(f"{c} {'string' if c in ('model', 'target') else 'bigint' if c.startswith('n_') else 'double'}"
                       for c in cols)
    return spark.createDataFrame([tuple(row.get(c) for c in cols)], schema)


def train_and_report(spark: SparkSession, daily: DataFrame, data_dir: str, name: str) -> DataFrame:
    """Fit one model on pooled train rows, save it under its name (replacing an older
    one), reload it, score the test rows, and write the metrics as CSV and JSON."""
    spec = SPECS[name]
    rows = model_rows(daily, spec).persist()
    train = rows.where(F.col("split") == "train")
    n_train = train.count()
    train = in_few_tasks(with_weights(train, spec), n_train).persist()
    test = rows.where(F.col("split") == "test")
    try:
        if n_train == 0:
            return empty_metrics(spark, spec, 0, test.count())
        model = fit(train, spec)
        path = model_path(spark, data_dir, name)
        model.write().overwrite().save(path)
        reloaded = PipelineModel.load(path)
        scored = score(reloaded, test).select("label", "p", *(["score"] if spec.classifier else [])).persist()
        report = metrics(spark, spec, scored, n_train)
        report = spark.createDataFrame(report.collect(), report.schema)
        scored.unpersist()
        out = report_path(spark, data_dir, name)
        write_csv(report, out + "_csv")
        write_json(report, out + "_json")
        return report
    finally:
        train.unpersist()
        rows.unpersist()


def ensure_models(spark: SparkSession, daily: DataFrame, data_dir: str, names) -> None:
    """Train the named models that have never been saved."""
    for name in names:
        if load_model(spark, data_dir, name) is None:
            train_and_report(spark, daily, data_dir, name)


def feature_importance(spark: SparkSession, data_dir: str, names=None) -> DataFrame:
    """Normalised impurity importance of each feature in every saved tree model."""
    rows = []
    for name in names or SPECS:
        model = load_model(spark, data_dir, name)
        if model is None:
            continue
        imp = model.stages[-1].featureImportances.toArray()
        total = float(imp.sum())
        for f, v in zip(FEATURE_COLUMNS, imp):
            rows.append((name, f, float(v) / total if total > 0 else 0.0))
    return spark.createDataFrame(rows, "model string, feature string, importance double")
