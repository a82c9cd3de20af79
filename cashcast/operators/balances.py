"""Checks a statement's running balance against the money its lines move."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cashcast.functions.money import MONEY_TYPE, lenient_money
from cashcast.operators.scan import BLOCK, DEFAULT_BLOCK_WIDTH, with_block
from cashcast.operators.statements import KEYS, distinct_lines

BREAK_FROM = 1   # naira; smaller gaps are rounding

# The same audit in DuckDB SQL, over whole statements.
BALANCE_AUDIT_SQL = r"""
WITH texts AS (
    SELECT *, trim(translate(Debit, ',₦', '')) AS d, trim(translate(Credit, ',₦', '')) AS c,
           trim(translate(Balance, ',₦', '')) AS b,
           row_number() OVER (PARTITION BY agent_id, Reference, Debit, Credit ORDER BY row_seq) AS posting
    FROM (SELECT DISTINCT * FROM statement_lines)
), amounts AS (
    SELECT agent_id, file_id, row_seq,
           CASE WHEN regexp_full_match(b, '-?[0-9]+(\.[0-9]+)?') THEN b::DECIMAL(24, 4) END AS balance,
           coalesce(CASE WHEN regexp_full_match(c, '-?[0-9]+(\.[0-9]+)?') THEN c::DECIMAL(24, 4) END, 0)
           - coalesce(CASE WHEN regexp_full_match(d, '-?[0-9]+(\.[0-9]+)?') THEN d::DECIMAL(24, 4) END, 0) AS net
    FROM texts WHERE posting = 1 OR Reference IS NULL OR upper(Reference) LIKE '%RVSL%'
), bases AS (
    SELECT *, balance - sum(net) OVER (PARTITION BY agent_id ORDER BY row_seq) AS base FROM amounts
), gaps AS (
    SELECT *, abs(base - lag(base) OVER (PARTITION BY agent_id ORDER BY row_seq)) AS gap FROM bases WHERE base IS NOT NULL
)
SELECT agent_id, file_id, count(*) AS checked_lines, count(*) FILTER (gap >= 1) AS breaks,
       coalesce(sum(gap) FILTER (gap >= 1), 0)::DOUBLE AS unexplained_amount,
       min(row_seq) FILTER (gap >= 1) AS first_break_row_seq
FROM gaps WHERE gap IS NOT NULL GROUP BY agent_id, file_id
"""


def without_repeated_postings(lines: DataFrame, keys: list[str] = KEYS) -> DataFrame:
    """Leave out lines whose Reference, Debit and Credit texts repeat an earlier line's.

    Reversals and lines without a reference always stay.
    """
    can_repeat = F.col("Reference").isNotNull() & ~F.upper("Reference").contains("RVSL")
    firsts = (lines.where(can_repeat).groupBy(*keys, "Reference", "Debit", "Credit")
              .agg(F.min("row_seq").alias("row_seq"))
              .select(*keys, "row_seq", F.lit(True).alias("_first")))
    return (lines.join(firsts, [*keys, "row_seq"], "left")
            .where(~F.coalesce(can_repeat, F.lit(False)) | F.col("_first").isNotNull())
            .drop("_first"))


def statement_balance_audit(lines: DataFrame, keys: list[str] = KEYS,
                            block_width: int = DEFAULT_BLOCK_WIDTH) -> DataFrame:
    """Per agent and file: balances checked, breaks, the money they leave unexplained
    and where the first one is.

    A balance less all money moved up to its line is constant while a statement is
    complete; a gap is a change of that base from one stated balance to the next.
    Bases are computed inside blocks of the statement and the last one is carried
    from block to block, so no agent's statement is sorted as a whole.
    """
    zero = F.lit(0).cast(MONEY_TYPE)
    net = F.coalesce(lenient_money("Credit"), zero) - F.coalesce(lenient_money("Debit"), zero)
    kept = without_repeated_postings(distinct_lines(lines, keys), keys).select(
        *keys, "file_id", "row_seq", net.alias("_net"), lenient_money("Balance").alias("_balance"))

    in_block = Window.partitionBy(*keys, BLOCK).orderBy("row_seq")
    moved = F.sum("_net").over(in_block.rowsBetween(Window.unboundedPreceding, 0))
    based = with_block(kept, "row_seq", block_width).withColumn("_base", F.col("_balance") - moved)
    based = based.withColumn("_previous", F.last("_base", ignorenulls=True).over(
        in_block.rowsBetween(Window.unboundedPreceding, -1)))

    earlier = Window.partitionBy(*keys).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    blocks = (based.groupBy(*keys, BLOCK)
              .agg(F.sum("_net").alias("_total"),
                   F.max_by("_base", F.when(F.col("_base").isNotNull(), F.col("row_seq"))).alias("_last"))
              .withColumn("_before", F.coalesce(F.sum("_total").over(earlier), zero))
              .withColumn("_since_start", F.col("_last") - F.col("_before"))
              .select(*keys, BLOCK, (F.last("_since_start", ignorenulls=True).over(earlier)
                                     + F.col("_before")).alias("_carried")))

    gap = F.abs(F.col("_base") - F.coalesce("_previous", "_carried"))
    checked = based.join(blocks, [*keys, BLOCK]).withColumn("_gap", gap).where(F.col("_gap").isNotNull())
    is_break = F.col("_gap") >= BREAK_FROM
    return checked.groupBy(*keys, "file_id").agg(
        F.count(F.lit(1)).alias("checked_lines"),
        F.count_if(is_break).alias("breaks"),
        F.coalesce(F.sum(F.when(is_break, F.col("_gap"))), zero).cast("double").alias("unexplained_amount"),
        F.min(F.when(is_break, F.col("row_seq"))).alias("first_break_row_seq"))
