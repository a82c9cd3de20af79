"""The older statement cleaner and 21-column daily table.

Differences from the canonical table: money is read leniently (',' and '₦'
removed), withdrawal demand is the day's total debit, rolling means include
today, missing lags stay null, the ratio is debit / credit, the weekday is an
English name and each day carries a stored three-band risk label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cashcast.functions.bands import band_inclusive
from cashcast.functions.classify import legacy_transaction_type
from cashcast.functions.dates import statement_day, weekday_name, week_of_month
from cashcast.functions.money import MONEY_TYPE, lenient_money
from cashcast.functions.text import strip_text
from cashcast.operators.statements import distinct_lines
from cashcast.schema import DATE, LEGACY_COLUMNS, TARGET_WITHDRAWAL

KEYS = ["agent_id"]
CLEAN_COLUMNS = [DATE, "TransactionTime", "Narration", "Reference", "Debit", "Credit", "Balance"]
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def clean_statements(lines: DataFrame, keys: list[str] = KEYS) -> DataFrame:
    """Lenient money (else 0), stripped text, valid ISO days only, whole-row duplicates
    collapsed, and ``row_seq`` renumbered 1, 2, ... per agent in (date, time with
    empty times last, original row_seq) order.

    Collapsing is a partial aggregate. Renumbering counts lines per agent-day,
    takes a running sum over the agent's days (bounded by the calendar) and
    numbers lines within each agent-day, so no agent's statement is sorted in
    one task.
    """
    zero = F.lit(0).cast(MONEY_TYPE)
    cleaned = distinct_lines(lines, keys).select(
        *keys, "row_seq",
        statement_day("TransactionDate").alias(DATE),
        strip_text("TransactionTime").alias("TransactionTime"),
        strip_text("Narration").alias("Narration"),
        strip_text("Reference").alias("Reference"),
        F.coalesce(lenient_money("Debit"), zero).alias("Debit"),
        F.coalesce(lenient_money("Credit"), zero).alias("Credit"),
        F.coalesce(lenient_money("Balance"), zero).alias("Balance"),
    ).where(F.col(DATE).isNotNull())
    collapsed = cleaned.groupBy(*keys, *CLEAN_COLUMNS).agg(F.min("row_seq").alias("_orig"))
    per_day = collapsed.groupBy(*keys, DATE).agg(F.count(F.lit(1)).alias("_n"))
    offsets = per_day.select(*keys, DATE, (F.sum("_n").over(
        Window.partitionBy(*keys).orderBy(DATE).rowsBetween(Window.unboundedPreceding, -1))).alias("_off"))
    in_day = Window.partitionBy(*keys, DATE).orderBy(
        (F.col("TransactionTime") == "").asc(), F.col("TransactionTime").asc(), F.col("_orig").asc())
    numbered = collapsed.join(offsets, [*keys, DATE]).withColumn(
        "row_seq", (F.coalesce(F.col("_off"), F.lit(0)) + F.row_number().over(in_day)).cast("bigint"))
    return numbered.select(*keys, "row_seq", DATE, "TransactionTime", "Narration", "Reference",
                           *[F.col(c).cast("double").alias(c) for c in ("Debit", "Credit", "Balance")])


def legacy_daily_totals(clean: DataFrame, keys: list[str] = KEYS) -> DataFrame:
    """Per agent-day: debit and credit sums, line count, the last line's balance and
    withdrawal / deposit counts by the three-way narration rule."""
    kind = legacy_transaction_type("Narration")
    return clean.groupBy(*keys, DATE).agg(
        F.sum("Debit").alias("Total_Debit"), F.sum("Credit").alias("Total_Credit"),
        F.count(F.lit(1)).alias("Transaction_Count"),
        F.max_by("Balance", "row_seq").alias("Closing_Balance"),
        F.count_if(kind == "withdrawal").alias("Withdrawal_Count"),
        F.count_if(kind == "deposit").alias("Deposit_Count"),
    )


def legacy_features(daily: DataFrame, keys: list[str] = KEYS) -> DataFrame:
    """Calendar, liquidity and history features, next-day target and risk label on
    a table of daily totals; the last day per agent is dropped."""
    w = Window.partitionBy(*keys).orderBy(DATE)
    debit, credit = F.col("Total_Debit"), F.col("Total_Credit")
    x = daily.withColumns({
        "DayOfWeek": weekday_name(DATE),
        "Month": F.month(DATE).cast("bigint"),
        "WeekOfMonth": week_of_month(DATE),
        "IsWeekend": (F.weekday(DATE) >= 5).cast("bigint"),
        "Net_Flow": credit - debit,
        "Rolling_7_Day_Withdrawal_Amount": F.avg(debit).over(w.rowsBetween(-6, 0)),
        "Rolling_30_Day_Withdrawal_Amount": F.avg(debit).over(w.rowsBetween(-29, 0)),
        "Lag_1_Withdrawal_Amount": F.lag(debit, 1).over(w),
        "Lag_7_Withdrawal_Amount": F.lag(debit, 7).over(w),
        "Lag_30_Withdrawal_Amount": F.lag(debit, 30).over(w),
        "Credit_Debit_Ratio": F.when(credit != 0, debit / credit).otherwise(0.0),
        TARGET_WITHDRAWAL: F.lead(debit, 1).over(w),
    })
    r7 = F.col("Rolling_7_Day_Withdrawal_Amount")
    x = x.withColumn("Transaction_Intensity",
                     F.when(r7 != 0, F.col("Transaction_Count") / r7).otherwise(0.0))
    x = x.where(F.col(TARGET_WITHDRAWAL).isNotNull())
    wa = Window.partitionBy(*keys)
    risk = band_inclusive(F.col(TARGET_WITHDRAWAL), F.percentile(TARGET_WITHDRAWAL, 0.33).over(wa),
                          F.percentile(TARGET_WITHDRAWAL, 0.67).over(wa))
    x = x.withColumn("Liquidity_Risk", risk)
    types = {"Transaction_Count": "bigint", "Withdrawal_Count": "bigint", "Deposit_Count": "bigint"}
    out = []
    for c in LEGACY_COLUMNS:
        col = F.col(c)
        if c in types:
            col = col.cast(types[c])
        elif c not in (DATE, "DayOfWeek", "Liquidity_Risk", "Month", "WeekOfMonth", "IsWeekend"):
            col = col.cast("double")
        out.append(col.alias(c))
    return x.select(*keys, *out)


def legacy_daily_features(source: DataFrame, keys: list[str] = KEYS) -> DataFrame:
    """Build the older table from cleaned lines, or straight from a daily table that
    already holds both totals and the transaction count."""
    have = {"Total_Debit", "Total_Credit", "Transaction_Count"} <= set(source.columns)
    daily = source if have else legacy_daily_totals(source, keys)
    for c in ("Closing_Balance", "Withdrawal_Count", "Deposit_Count"):
        if c not in daily.columns:
            daily = daily.withColumn(c, F.lit(0))
    return legacy_features(daily, keys)


def weekday_one_hot(legacy: DataFrame, keys: list[str] = KEYS) -> DataFrame:
    """Seven 0/1 weekday indicator columns from the weekday name."""
    return legacy.select(*keys, DATE, *[(F.col("DayOfWeek") == d).cast("bigint").alias(f"DayOfWeek_{d}")
                                        for d in WEEKDAYS])
