"""How much cash and wallet float an agent needed in the morning to serve every customer in turn."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cashcast.functions.money import MONEY_TYPE
from cashcast.operators.scan import BLOCK, DEFAULT_BLOCK_WIDTH, with_block
from cashcast.operators.statements import KEYS, dedupe_keep_reversals, distinct_lines, valid_lines, with_amounts, with_category
from cashcast.schema import DATE


def intraday_liquidity_need(lines: DataFrame, agents: DataFrame | None, keys: list[str] = KEYS, block_width: int = DEFAULT_BLOCK_WIDTH) -> DataFrame:
    """Per agent and day, the furthest that cash and float fall below their level at the start.

    A day is followed in blocks of its statement. Each block gives its lowest point and
    its total; the totals of earlier blocks lift or lower the points of later ones, so a
    busy agent's day is never sorted in one task.
    """
    kept = dedupe_keep_reversals(with_category(valid_lines(with_amounts(distinct_lines(lines, keys))), agents), keys)
    zero = F.lit(0).cast(MONEY_TYPE)
    withdrawn = F.when(F.col("category") == "Withdrawal", F.col("credit")).otherwise(zero)
    moves = with_block(kept, "row_seq", block_width).select(
        *keys, F.col("day").alias(DATE), BLOCK, "row_seq", withdrawn.alias("_withdrawn"),
        (F.when(F.col("category") == "Deposit", F.col("debit")).otherwise(zero) - withdrawn).alias("_cash"), (F.col("credit") - F.col("debit")).alias("_float"))
    so_far = Window.partitionBy(*keys, DATE, BLOCK).orderBy("row_seq").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*keys, DATE).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    kinds = ("cash", "float")
    blocks = (moves.withColumns({f"_{k}_level": F.sum(f"_{k}").over(so_far) for k in kinds}).groupBy(*keys, DATE, BLOCK)
              .agg(F.sum("_withdrawn").alias("_withdrawn"), *(F.sum(f"_{k}").alias(f"_{k}") for k in kinds), *(F.min(f"_{k}_level").alias(f"_{k}_low") for k in kinds))
              .withColumns({f"_{k}_low": F.coalesce(F.sum(f"_{k}").over(earlier), zero) + F.col(f"_{k}_low") for k in kinds}))
    needed = lambda k: F.round(F.greatest(-F.min(f"_{k}_low"), zero), 2).cast("double").alias(f"{k}_needed")
    return blocks.groupBy(*keys, DATE).agg(needed("cash"), needed("float"), F.round(F.sum("_withdrawn"), 2).cast("double").alias("withdrawal_amount"))
