"""Ordered scans over a statement that may be far larger than one task.

A statement is ordered by ``row_seq``. Per-agent windows over raw lines would
put a hot agent's whole statement in one task, so ordered work is split into
blocks of ``row_seq`` (``row_seq div block_width``): since ``row_seq`` is unique
per agent, a block holds at most ``block_width`` distinct lines whatever the
agent's size. A carry-forward value is then a two-level prefix scan: the last
value of each block (a partial aggregate), carried across blocks on the small
block table, and finished inside each block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK_WIDTH = 1 << 20
BLOCK = "_block"


def with_block(df: DataFrame, order_col: str = "row_seq", block_width: int = DEFAULT_BLOCK_WIDTH) -> DataFrame:
    return df.withColumn(BLOCK, F.floor(F.col(order_col) / F.lit(block_width)).cast("bigint"))


def block_carry(df: DataFrame, keys: list[str], order_col: str, value: Column, carry_name: str) -> DataFrame:
    """Per (keys, block): the last non-null ``value`` of all earlier blocks.

    ``df`` must carry the block column. The result has one row per block and is
    tiny next to the lines.
    """
    last_in_block = (df.groupBy(*keys, BLOCK)
                     .agg(F.max_by(value, F.when(value.isNotNull(), F.col(order_col))).alias("_last")))
    w = Window.partitionBy(*keys).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    return last_in_block.select(*keys, BLOCK, F.last("_last", ignorenulls=True).over(w).alias(carry_name))


def forward_fill_with_copies_removed(df: DataFrame, keys: list[str], order_col: str, value_col: str,
                                     filled_col: str, default=0,
                                     block_width: int = DEFAULT_BLOCK_WIDTH) -> DataFrame:
    """Drop rows repeating (keys, order_col) and add ``filled_col``: the last non-null
    ``value_col`` at or before each row in ``order_col`` order, else ``default``.

    One shuffle of the rows on (keys, block) serves the join with the carry
    table and the in-block window; the carry table is a partial aggregate.
    """
    blocked = with_block(df, order_col, block_width)
    carry = block_carry(blocked, keys, order_col, F.col(value_col), "_carry")
    joined = blocked.join(carry, [*keys, BLOCK], "left")
    w = Window.partitionBy(*keys, BLOCK).orderBy(order_col)
    filled = F.coalesce(F.last(value_col, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)),
                        F.col("_carry"), F.lit(default).cast(df.schema[value_col].dataType))
    return (joined
            .withColumn("_repeat", F.coalesce(F.lag(order_col).over(w) == F.col(order_col), F.lit(False)))
            .withColumn(filled_col, filled)
            .where(~F.col("_repeat"))
            .drop("_repeat", "_carry", BLOCK))
