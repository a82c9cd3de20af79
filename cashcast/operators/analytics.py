"""Profiles of the daily table behind the analytics pages."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cashcast.schema import CANONICAL_COLUMNS, CATEGORIES, DATE, KEY, NUMERIC_COLUMNS, column_role

KEYS = ["agent_id"]


def _long(daily: DataFrame, ids: list[str], columns: list[str], name: str, value: str = "value") -> DataFrame:
    cast = daily.select(*ids, *[F.col(c).cast("double").alias(c) for c in columns])
    return cast.unpivot(ids, columns, name, value)


def weekday_mean(daily: DataFrame, column: str, out: str, keys: list[str] = KEYS) -> DataFrame:
    return daily.groupBy(*keys, "DayOfWeek").agg(F.avg(column).alias(out))


def deposit_day_profile(daily: DataFrame, keys: list[str] = KEYS) -> DataFrame:
    return daily.groupBy(*keys, "Has_Deposit").agg(
        F.avg("Total_Debit").alias("mean_total_debit"),
        F.avg("Total_Credit").alias("mean_total_credit"),
        F.avg("Transaction_Count").alias("mean_transaction_count"),
        F.avg("Deposit_Amount").alias("mean_deposit_amount"),
    )


def category_totals(daily: DataFrame, keys: list[str] = KEYS) -> DataFrame:
    """All-time amount and count per category, long form, zeros included."""
    sums = daily.groupBy(*keys).agg(
        *[F.sum(f"{c}_Amount").alias(f"{c}_Amount") for c in CATEGORIES],
        *[F.sum(f"{c}_Count").alias(f"{c}_Count") for c in CATEGORIES])
    pairs = F.array(*[F.struct(F.lit(c).alias("category"), F.col(f"{c}_Amount").alias("total_amount"),
                               F.col(f"{c}_Count").cast("bigint").alias("total_count")) for c in CATEGORIES])
    return sums.select(*keys, F.inline(pairs))


def monthly_trend(daily: DataFrame, keys: list[str] = KEYS) -> DataFrame:
    return daily.groupBy(*keys, F.trunc(DATE, "month").alias("month_start")).agg(
        F.sum("Withdrawal_Amount").alias("withdrawal_amount"),
        F.sum("Deposit_Amount").alias("deposit_amount"),
        F.sum("Transaction_Count").alias("transaction_count"),
        F.count(F.lit(1)).alias("active_days"),
    )


TREND_SERIES = ["Total_Debit", "Total_Credit", "Net_Flow", "Transaction_Count", "Withdrawal_Amount",
                "Deposit_Amount", "Rolling_7_Day_Withdrawal_Amount", "Rolling_30_Day_Withdrawal_Amount"]


def trend_series(daily: DataFrame, keys: list[str] = KEYS) -> DataFrame:
    """Date-ordered long series behind the dashboard charts."""
    long = _long(daily, [*keys, DATE], TREND_SERIES, "series")
    return long.select(*keys, "series", DATE, "value").sortWithinPartitions(*keys, "series", DATE)


def _quantile(ordered: np.ndarray, n: np.ndarray, share: float) -> np.ndarray:
    """Per column, the quantile of its first ``n`` values, linear between neighbours."""
    at = np.maximum(n - 1, 0) * share
    low, high = np.floor(at), np.ceil(at)
    below, above = (np.take_along_axis(ordered, i.astype(int)[None], axis=0)[0] for i in (low, high))
    return np.where(below == above, below, (high - at) * below + (at - low) * above)


def _fences(keys: list[str], columns: list[str]):
    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        values = np.sort(pdf[columns].to_numpy("float64"), axis=0)      # missing ones last
        n = (~np.isnan(values)).sum(axis=0)
        q1, q3 = _quantile(values, n, 0.25), _quantile(values, n, 0.75)
        lower, upper = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        return pd.DataFrame({**{k: [pdf[k].iloc[0]] * len(columns) for k in keys}, "column_name": columns, "lower_bound": lower,
                             "upper_bound": upper, "outlier_count": ((values < lower) | (values > upper)).sum(axis=0)})
    return fn


def iqr_outlier_report(daily: DataFrame, keys: list[str] = KEYS, columns: list[str] = NUMERIC_COLUMNS) -> DataFrame:
    """Per agent and column: Tukey fences from exact quartiles and days strictly outside.

    An agent's days, bounded by the calendar, are moved once as they are, not once per column.
    """
    schema = T.StructType([*(daily.schema[k] for k in keys), T.StructField("column_name", T.StringType()),
                           T.StructField("lower_bound", T.DoubleType()), T.StructField("upper_bound", T.DoubleType()),
                           T.StructField("outlier_count", T.LongType())])
    days = daily.select(*keys, *[F.col(c).cast("double").alias(c) for c in columns])
    return days.groupBy(*keys).applyInPandas(_fences(keys, columns), schema)


def network_outlier_bounds_approx(daily: DataFrame, columns: list[str] = NUMERIC_COLUMNS,
                                  accuracy: int = 10_000) -> DataFrame:
    """Network-wide approximate quartiles (rank error <= n / accuracy) and fences.

    Quantile sketches merge map-side, so no agent or column gathers in one task.
    """
    long = _long(daily, [], columns, "column_name")
    agg = long.groupBy("column_name").agg(
        F.count("value").alias("n"),
        F.percentile_approx("value", [0.25, 0.75], accuracy).alias("_q"))
    q1, q3 = F.col("_q")[0], F.col("_q")[1]
    return agg.select("column_name", "n", q1.alias("q1"), q3.alias("q3"),
                      (q1 - 1.5 * (q3 - q1)).alias("lower_bound"), (q3 + 1.5 * (q3 - q1)).alias("upper_bound"))


def approx_weekday_quantiles(daily: DataFrame, column: str = "Withdrawal_Amount",
                             accuracy: int = 10_000) -> DataFrame:
    agg = daily.groupBy("DayOfWeek").agg(
        F.count(column).alias("n"),
        F.percentile_approx(column, [0.33, 0.66, 0.90], accuracy).alias("_q"))
    return agg.select("DayOfWeek", "n", F.col("_q")[0].alias("p33"), F.col("_q")[1].alias("p66"),
                      F.col("_q")[2].alias("p90"))


def monthly_distribution(daily: DataFrame, keys: list[str] = KEYS,
                         measures: tuple[str, ...] = ("Total_Debit", "Total_Credit")) -> DataFrame:
    """Box-plot statistics by month of year (years pooled) per agent and measure."""
    long = _long(daily, [*keys, "Month"], list(measures), "measure")
    w = Window.partitionBy(*keys, "Month", "measure")
    q1, q3 = F.percentile("value", 0.25).over(w), F.percentile("value", 0.75).over(w)
    med = F.percentile("value", 0.5).over(w)
    x = long.withColumns({"_q1": q1, "_med": med, "_q3": q3})
    lo = F.col("_q1") - 1.5 * (F.col("_q3") - F.col("_q1"))
    hi = F.col("_q3") + 1.5 * (F.col("_q3") - F.col("_q1"))
    v = F.col("value")
    return x.groupBy(*keys, "Month", "measure").agg(
        F.count(v).alias("n"), F.first("_q1").alias("q1"), F.first("_med").alias("median"),
        F.first("_q3").alias("q3"),
        F.min(F.when(v >= lo, v)).alias("whisker_low"), F.max(F.when(v <= hi, v)).alias("whisker_high"),
        F.count_if((v < lo) | (v > hi)).alias("outlier_count"))


CORRELATION_SCHEMA = T.StructType([
    T.StructField("agent_id", T.LongType()), T.StructField("column_a", T.StringType()),
    T.StructField("column_b", T.StringType()), T.StructField("correlation", T.DoubleType())])


def _pairwise_corr(columns: list[str]):
    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        x = pdf[columns].astype("float64")
        c = x.corr(method="pearson", min_periods=2).to_numpy()
        c = np.clip(c, -1.0, 1.0)
        diag = np.diag(c).copy()
        np.fill_diagonal(c, np.where(np.isnan(diag), np.nan, 1.0))
        k = len(columns)
        return pd.DataFrame({
            "agent_id": np.repeat(pdf["agent_id"].iloc[0], k * k),
            "column_a": np.repeat(columns, k),
            "column_b": np.tile(columns, k),
            "correlation": c.reshape(-1),
        })
    return fn


def correlation_matrix(daily: DataFrame, columns: list[str] = NUMERIC_COLUMNS) -> DataFrame:
    """Pearson correlation of every ordered column pair per agent over pairwise-complete
    days; null for constant columns or fewer than two days.

    Runs per agent on a numeric block of at most (calendar days x columns);
    the agent's daily rows are bounded by the calendar, not by its volume.
    """
    sel = daily.select("agent_id", *[F.col(c).cast("double").alias(c) for c in columns])
    return sel.groupBy("agent_id").applyInPandas(_pairwise_corr(columns), CORRELATION_SCHEMA)


def profile_feature_table(daily: DataFrame) -> DataFrame:
    """Each column's position, type, role and null count, with the table's row count."""
    missing = [c for c in CANONICAL_COLUMNS if c not in daily.columns]
    if missing:
        raise ValueError(f"daily table lacks canonical columns: {missing}")
    cols = [KEY, *CANONICAL_COLUMNS]
    types = {f.name: f.dataType.simpleString() for f in daily.schema.fields}
    counts = daily.agg(F.count(F.lit(1)).alias("row_count"),
                       *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)])
    meta = F.array(*[F.struct(F.lit(i).cast("bigint").alias("column_position"), F.lit(c).alias("column_name"),
                              F.lit(types[c]).alias("data_type"), F.lit(column_role(c)).alias("role"),
                              F.col(f"n{i}").alias("null_count")) for i, c in enumerate(cols)])
    return counts.select("row_count", F.inline(meta)).select(
        "column_position", "column_name", "data_type", "role", "row_count", "null_count")
