"""Date-ordered train / validation / test splits and expanding folds.

Cuts are computed in IEEE double arithmetic (``floor(0.7 * n)``), as the
trainers compute them; a bare SQL literal would be decimal and can differ by a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cashcast.schema import DATE

KEYS = ["agent_id"]
TRAIN_SIZE = 0.70
VALIDATION_SIZE = 0.15


def _rank_and_size(df: DataFrame, keys: list[str]):
    w = Window.partitionBy(*keys).orderBy(DATE)
    return (F.row_number().over(w) - 1), F.count(F.lit(1)).over(Window.partitionBy(*keys))


def _label(r, a, b):
    return F.when(r < a, "train").when(r < b, "validation").otherwise("test")


def with_chronological_split(daily: DataFrame, keys: list[str] = KEYS, train: float = TRAIN_SIZE,
                             validation: float = VALIDATION_SIZE) -> DataFrame:
    """Add ``split``: cuts at floor(train*n) and floor((train+validation)*n) per agent."""
    r, n = _rank_and_size(daily, keys)
    nd = n.cast("double")
    a = F.floor(nd * F.lit(float(train)))
    b = F.floor(nd * F.lit(float(train + validation)))
    return daily.withColumn("split", _label(r, a, b))


def with_fractional_split(daily: DataFrame, keys: list[str] = KEYS, train: float = TRAIN_SIZE,
                          validation: float = VALIDATION_SIZE) -> DataFrame:
    """Add ``split`` with cuts a = floor(t*n) and a + floor(v*n); 0 < t < 1, 0 <= v < 1."""
    if not 0 < train < 1 or not 0 <= validation < 1:
        raise ValueError("need 0 < train < 1 and 0 <= validation < 1")
    r, n = _rank_and_size(daily, keys)
    nd = n.cast("double")
    a = F.floor(nd * F.lit(float(train)))
    b = a + F.floor(nd * F.lit(float(validation)))
    return daily.withColumn("split", _label(r, a, b))


def expanding_cv_folds(daily: DataFrame, keys: list[str] = KEYS, k: int = 5) -> DataFrame:
    """k expanding-window folds per agent: with m = n div (k+1), fold i tests rows
    [n-(k-i)m, n-(k-i-1)m) and trains on every earlier row. Agents with n < k+1
    give no rows."""
    r, n = _rank_and_size(daily, keys)
    ranked = daily.select(*keys, DATE, r.alias("_r"), n.alias("_n")).where(F.col("_n") >= k + 1)
    m = F.floor(F.col("_n") / (k + 1))
    folds = ranked.withColumn("fold", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(k - 1).cast("bigint"))))
    start = F.col("_n") - (F.lit(k) - F.col("fold")) * m
    end = F.col("_n") - (F.lit(k - 1) - F.col("fold")) * m
    role = F.when(F.col("_r") < start, "train").when(F.col("_r") < end, "test")
    return folds.withColumn("role", role).where(F.col("role").isNotNull()).select(*keys, "fold", DATE, "role")


def with_pooled_date_split(daily: DataFrame, train: float = TRAIN_SIZE,
                           validation: float = VALIDATION_SIZE) -> DataFrame:
    """One network-wide cut on the distinct dates, joined back to every row, so no
    agent's training day follows another agent's test day.

    The distinct-date table is bounded by the calendar span; it is labelled in
    one small window, and AQE broadcasts it once its measured size is known.
    """
    dates = daily.select(DATE).distinct()
    w = Window.orderBy(DATE)
    r = F.row_number().over(w) - 1
    n = F.count(F.lit(1)).over(Window.partitionBy()).cast("double")
    labelled = dates.select(DATE, _label(r, F.floor(n * F.lit(float(train))),
                                         F.floor(n * F.lit(float(train + validation)))).alias("split"))
    return daily.join(labelled, DATE, "left")
