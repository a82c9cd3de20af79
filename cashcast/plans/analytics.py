"""Analytics and decision jobs over the daily table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cashcast.functions.bands import band_inclusive
from cashcast.operators import analytics as an
from cashcast.operators import decisions as dec
from cashcast.operators import evaluation as ev
from cashcast.operators import features as fe
from cashcast.operators import network, quantiles
from cashcast.operators import splits as sp
from cashcast.operators import timeseries as ts
from cashcast.plans.statements import daily_table
from cashcast.schema import DATE, TARGET_HAS_DEPOSIT, TARGET_WITHDRAWAL
from cashcast.session import fresh_workspace
from cashcast.sources import tables
from cashcast.sources.sinks import write_table


# Profiles ------------------------------------------------------------------

def weekday_withdrawal_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean withdrawal amount by weekday per agent (weekly demand chart)."""
    return an.weekday_mean(daily_table(spark, data_dir), "Withdrawal_Amount", "mean_withdrawal")


def weekday_deposit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of days with a deposit by weekday per agent."""
    return an.weekday_mean(daily_table(spark, data_dir), "Has_Deposit", "deposit_rate")


def weekday_transaction_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily transaction count by weekday per agent."""
    return an.weekday_mean(daily_table(spark, data_dir), "Transaction_Count", "mean_transactions")


def deposit_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days with and without deposits compared, per agent."""
    return an.deposit_day_profile(daily_table(spark, data_dir))


def category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time amount and count per category per agent, long form."""
    return an.category_totals(daily_table(spark, data_dir))


def monthly_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box statistics of daily debit and credit by month of year per agent."""
    return an.monthly_distribution(daily_table(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of numeric daily columns per agent."""
    return an.correlation_matrix(daily_table(spark, data_dir))


def network_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of numeric daily columns over all agents' days."""
    return network.network_correlation(daily_table(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Withdrawal, deposit and count totals per agent and calendar month."""
    return an.monthly_trend(daily_table(spark, data_dir))


def trend_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's date-ordered long series."""
    return an.trend_series(daily_table(spark, data_dir))


def iqr_outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tukey fences and outlier-day counts per agent and numeric column."""
    return an.iqr_outlier_report(daily_table(spark, data_dir))


def network_outlier_bounds_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Network-wide approximate quartiles and fences per numeric column."""
    return an.network_outlier_bounds_approx(daily_table(spark, data_dir))


def network_outlier_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact network-wide quartiles, fences and outlying days per numeric column."""
    stored = write_table(daily_table(spark, data_dir), fresh_workspace(spark, "network_outlier_bounds") + "/daily")
    return quantiles.network_outlier_bounds(stored)


def approx_weekday_withdrawal_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Network-wide approximate 33rd, 66th and 90th withdrawal percentiles by weekday."""
    return an.approx_weekday_quantiles(daily_table(spark, data_dir))


def profile_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, type, role and null count of every daily-table column."""
    return an.profile_feature_table(daily_table(spark, data_dir))


# Decisions -----------------------------------------------------------------

def liquidity_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tomorrow's baseline cash plan for every agent (no saved models)."""
    return dec.liquidity_plan(daily_table(spark, data_dir))


def run_liquidity_plan(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the plan table, replacing the previous plan."""
    return write_table(liquidity_plan(spark, data_dir), out_dir)


def reserve_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The baseline reserve replayed over every past day at safety buffers of 0 to 100%."""
    return dec.reserve_backtest(daily_table(spark, data_dir))


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures per agent."""
    return dec.overview_kpis(daily_table(spark, data_dir))


def deposit_baseline_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fallback deposit forecast per agent."""
    return dec.deposit_baseline_active(daily_table(spark, data_dir))


def two_stage_deposit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deposit gate applied per day to stand-in classifier and amount outputs."""
    return dec.two_stage_deposit_naive(daily_table(spark, data_dir))


def risk_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Low / Medium / High label of each day's next-day withdrawal target."""
    return dec.risk_labels(daily_table(spark, data_dir))


def prediction_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk band of every logged withdrawal forecast."""
    logs = tables.forecast_log(spark, data_dir).dropDuplicates(["log_id"])
    banded = dec.prediction_risk(logs, daily_table(spark, data_dir))
    return banded.select("log_id", "agent_id", "risk_level")


def regional_reserve_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline reserves and risk bands summed per area."""
    return dec.regional_reserve_rollup(liquidity_plan(spark, data_dir), tables.agents(spark, data_dir))


def area_daily_withdrawals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Withdrawals, deposits and active agents per area and day."""
    return dec.area_daily_withdrawals(daily_table(spark, data_dir), tables.agents(spark, data_dir))


# Time series ---------------------------------------------------------------

def densify_forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regular daily withdrawal-target series, last value carried over gaps."""
    return ts.densify_forward_fill(daily_table(spark, data_dir))


def densify_interpolate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regular daily withdrawal-target series, gaps interpolated linearly."""
    return ts.densify_interpolate(daily_table(spark, data_dir))


def seasonal_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly trend, weekday pattern and residual of each agent's target series."""
    return ts.seasonal_decomposition(ts.densify_interpolate(daily_table(spark, data_dir)))


def seasonal_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounded weekday and month adjustment per forecast request."""
    return ts.seasonal_adjustment(tables.forecast_requests(spark, data_dir), daily_table(spark, data_dir))


def future_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature row a model scores for each requested date."""
    return ts.future_feature_rows(tables.forecast_requests(spark, data_dir), daily_table(spark, data_dir))


# Splits and features -------------------------------------------------------

def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train / validation / test label per agent day at 70% and 85%."""
    return sp.with_chronological_split(daily_table(spark, data_dir)).select("agent_id", DATE, "split")


def fractional_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The variant split with a separately sized validation part."""
    return sp.with_fractional_split(daily_table(spark, data_dir)).select("agent_id", DATE, "split")


def expanding_cv_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five expanding-window folds per agent."""
    return sp.expanding_cv_folds(daily_table(spark, data_dir))


def pooled_date_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """One network-wide date cut applied to every agent's days."""
    return sp.with_pooled_date_split(daily_table(spark, data_dir)).select("agent_id", DATE, "split")


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 46 features as per-agent z-scores from the training split."""
    return fe.standardize_features(sp.with_chronological_split(daily_table(spark, data_dir)))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deposit-tomorrow class counts and weights on each agent's training split."""
    return fe.class_weights(sp.with_chronological_split(daily_table(spark, data_dir)))


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model-ready matrix with the withdrawal label and the pooled split."""
    return fe.feature_matrix(sp.with_pooled_date_split(daily_table(spark, data_dir)))


def sequence_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty-day windows of unscaled features paired with the withdrawal target."""
    rows = sp.with_chronological_split(daily_table(spark, data_dir))
    return fe.sequence_windows(rows, fe.feature_array())


# Evaluation ----------------------------------------------------------------

def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged withdrawal forecasts scored against what happened, per model."""
    return ev.forecast_accuracy(tables.forecast_log(spark, data_dir), daily_table(spark, data_dir))


def model_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Models ranked by realised RMSE, best marked."""
    return ev.model_ranking(forecast_accuracy(spark, data_dir))


def metrics_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE, RMSE and MAPE per model in long form."""
    return ev.metrics_long(forecast_accuracy(spark, data_dir))


def naive_forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of persistence and 7-day-mean forecasts on the test splits."""
    rows = sp.with_chronological_split(daily_table(spark, data_dir)).where(F.col("split") == "test")
    return ev.naive_forecast_metrics(rows, TARGET_WITHDRAWAL)


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Today's deposit flag as tomorrow's forecast, scored per agent on its test split."""
    rows = sp.with_chronological_split(daily_table(spark, data_dir)).where(F.col("split") == "test")
    scored = rows.select("agent_id", F.col(TARGET_HAS_DEPOSIT).alias("y"), F.col("Has_Deposit").alias("p"))
    return ev.binary_metrics(scored, ["agent_id"])


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC of the 7-day deposit mean as a deposit-tomorrow score, per agent."""
    d = daily_table(spark, data_dir).select(
        "agent_id", F.col(TARGET_HAS_DEPOSIT).alias("y"), F.col("Rolling_7_Day_Deposit_Amount").alias("score"))
    return ev.roc_auc(d, ["agent_id"])


def weighted_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk band of today's withdrawal as the forecast of the target's band, per agent."""
    # Quantiles beside the days they come from, so that the daily table is built once.
    agent = Window.partitionBy("agent_id")
    banded = daily_table(spark, data_dir).select(
        "agent_id", TARGET_WITHDRAWAL, "Withdrawal_Amount", F.percentile(TARGET_WITHDRAWAL, 0.33).over(agent).alias("q_low"),
        F.percentile(TARGET_WITHDRAWAL, 0.67).over(agent).alias("q_high"))
    scored = banded.select(
        "agent_id",
        band_inclusive(F.col(TARGET_WITHDRAWAL), F.col("q_low"), F.col("q_high")).alias("actual"),
        band_inclusive(F.col("Withdrawal_Amount"), F.col("q_low"), F.col("q_high")).alias("predicted"))
    return ev.weighted_f1(scored, ["agent_id"])


def forecast_variation(spark: SparkSession, data_dir: str) -> DataFrame:
    """FIXED / LIMITED / OK flag of how logged forecasts vary across dates."""
    return ev.forecast_variation(tables.forecast_log(spark, data_dir))
