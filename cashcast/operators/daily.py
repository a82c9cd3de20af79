"""The canonical daily feature table (50 columns per agent and active day).

Pipeline: strict money, balance carried forward over every line, valid days,
non-empty lines, de-duplication keeping reversals, categories, one daily
aggregate, calendar and ratio features, then lags, rolling means and next-day
targets over each agent's active days, and the last day dropped.

Scale: line-level work is split by (agent, row_seq block) and partial
aggregates; only the daily table - bounded per agent by the calendar, not by
the agent's volume - is windowed per agent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cashcast.functions.dates import calendar_columns
from cashcast.functions.money import MONEY_SCALE
from cashcast.operators.scan import DEFAULT_BLOCK_WIDTH, forward_fill_with_copies_removed
from cashcast.operators.statements import dedupe_keep_reversals, valid_lines, with_amounts, with_category
from cashcast.schema import (CANONICAL_COLUMNS, CATEGORIES, DATE, TARGET_DEPOSIT, TARGET_HAS_DEPOSIT,
                             TARGET_WITHDRAWAL, canonical_type)

KEYS = ["agent_id"]


def kept_lines(lines: DataFrame, agents: DataFrame | None, keys: list[str] = KEYS,
               block_width: int = DEFAULT_BLOCK_WIDTH) -> DataFrame:
    """Lines that reach the daily aggregate, with ``balance_carried`` and ``category``, a place in ``CATEGORIES``.

    Texts are read before the first shuffle, so that only numbers and the reference travel.
    ``debit`` and ``credit`` are whole numbers of 1/10,000 naira: exact, and cheaper to
    compare, move and add up than decimals. Lines without a day drop out, so theirs are 0.
    """
    number = F.array_position(F.array(*map(F.lit, CATEGORIES)), F.col("category")).cast("int") - 1
    parsed = with_category(with_amounts(lines), agents).select(
        *keys, "row_seq", "Reference", "day", _units("debit").alias("debit"), _units("credit").alias("credit"),
        F.col("balance").cast("double").alias("balance"), "is_reversal", number.alias("category"))
    carried = forward_fill_with_copies_removed(parsed, keys, "row_seq", "balance", "balance_carried",
                                               default=0, block_width=block_width)
    return dedupe_keep_reversals(valid_lines(carried).drop("balance"), keys)


def _units(col: str):
    return F.when(F.col("day").isNotNull(), (F.col(col) * F.lit(MONEY_SCALE)).cast("bigint")).otherwise(0)


def _money(units):
    return units.cast("double") / F.lit(float(MONEY_SCALE))


def daily_totals(kept: DataFrame, keys: list[str] = KEYS) -> DataFrame:
    """One row per (keys, day): totals, closing balance and the 22 category columns.

    A single partial + final aggregate; a busy day never needs one task. Amounts
    are summed as exact long counts of 1/10,000 naira, which is exact like a
    decimal sum but runs on primitive longs.
    """
    debit, credit = F.col("debit"), F.col("credit")
    amount_any = F.when(credit > 0, credit).otherwise(debit)
    aggs = [
        F.sum(debit).alias("_debit"),
        F.sum(credit).alias("_credit"),
        F.count(F.lit(1)).alias("Transaction_Count"),
        F.max_by("balance_carried", "row_seq").alias("_closing"),
    ]
    for number, cat in enumerate(CATEGORIES):
        is_cat = F.col("category") == number
        amount = {"Withdrawal": credit, "Deposit": debit}.get(cat, amount_any)
        aggs.append(F.coalesce(F.sum(F.when(is_cat, amount)), F.lit(0).cast("bigint")).alias(f"_{cat}_amt"))
        aggs.append(F.count_if(is_cat).alias(f"{cat}_Count"))
    daily = kept.groupBy(*keys, F.col("day").alias(DATE)).agg(*aggs)
    cols = {
        "Total_Debit": _money(F.col("_debit")),
        "Total_Credit": _money(F.col("_credit")),
        "Closing_Balance": F.col("_closing"),
        "Net_Flow": _money(F.col("_credit") - F.col("_debit")),
    }
    for cat in CATEGORIES:
        cols[f"{cat}_Amount"] = _money(F.col(f"_{cat}_amt"))
    # Days whose signed amounts cancel to zero on both sides are not active.
    return (daily.where(~((F.col("_debit") == 0) & (F.col("_credit") == 0)))
            .withColumns(cols))


def with_day_features(daily: DataFrame) -> DataFrame:
    """Calendar, average ticket sizes, credit/debit ratio and the deposit flag."""
    w_amt, w_cnt = F.col("Withdrawal_Amount"), F.col("Withdrawal_Count")
    d_amt, d_cnt = F.col("Deposit_Amount"), F.col("Deposit_Count")
    debit, credit = F.col("Total_Debit"), F.col("Total_Credit")
    return daily.withColumns({
        **calendar_columns(DATE),
        "Average_Withdrawal_Size": F.when(w_cnt > 0, w_amt / w_cnt).otherwise(0.0),
        "Average_Deposit_Size": F.when(d_cnt > 0, d_amt / d_cnt).otherwise(0.0),
        "Credit_Debit_Ratio": (F.when(debit > 0, credit / debit)
                               .when(credit > 0, F.lit(999.0)).otherwise(F.lit(0.0))),
        "Has_Deposit": (d_amt > 0).cast("bigint"),
    })


def with_history_features(daily: DataFrame, keys: list[str] = KEYS, keep_unlabelled: bool = False) -> DataFrame:
    """Lags 1/7/30 (missing 0), rolling means of the previous 7 and 30 active days
    (today excluded, first day 0) and next-day targets; offsets count active days.

    The last day per agent has no target and is dropped unless ``keep_unlabelled``.
    """
    w = Window.partitionBy(*keys).orderBy(DATE)
    cols = {}
    for n in (1, 7, 30):
        cols[f"Lag_{n}_Withdrawal_Amount"] = F.lag("Withdrawal_Amount", n, 0.0).over(w)
        cols[f"Lag_{n}_Deposit_Amount"] = F.lag("Deposit_Amount", n, 0.0).over(w)
    for n in (7, 30):
        frame = w.rowsBetween(-n, -1)
        cols[f"Rolling_{n}_Day_Withdrawal_Amount"] = F.coalesce(F.avg("Withdrawal_Amount").over(frame), F.lit(0.0))
        cols[f"Rolling_{n}_Day_Deposit_Amount"] = F.coalesce(F.avg("Deposit_Amount").over(frame), F.lit(0.0))
    cols[TARGET_WITHDRAWAL] = F.lead("Withdrawal_Amount", 1).over(w)
    cols[TARGET_DEPOSIT] = F.lead("Deposit_Amount", 1).over(w)
    cols[TARGET_HAS_DEPOSIT] = F.lead("Has_Deposit", 1).over(w)
    out = daily.withColumns(cols)
    if not keep_unlabelled:
        out = out.where(F.col(TARGET_WITHDRAWAL).isNotNull())
    return out


def conform(daily: DataFrame, keys: list[str] = KEYS) -> DataFrame:
    """Select the key and the 50 canonical columns in stored order with canonical types.

    Fails, listing them, when canonical columns are missing.
    """
    missing = [c for c in CANONICAL_COLUMNS if c not in daily.columns]
    if missing:
        raise ValueError(f"daily table lacks canonical columns: {missing}")
    return daily.select(*keys, *[F.col(c).cast(canonical_type(c)).alias(c) for c in CANONICAL_COLUMNS])


def daily_features(lines: DataFrame, agents: DataFrame | None = None, keys: list[str] = KEYS,
                   keep_unlabelled: bool = False, block_width: int = DEFAULT_BLOCK_WIDTH) -> DataFrame:
    """Raw statement lines (text) to the canonical 50-column daily table per agent."""
    kept = kept_lines(lines, agents, keys, block_width)
    daily = with_day_features(daily_totals(kept, keys))
    return conform(with_history_features(daily, keys, keep_unlabelled), keys)
