"""Shuffled shards: a keyed permutation of row numbers says where every document goes.

Documents are numbered 0 to n-1 in a fixed order. A Feistel network permutes these
numbers; the permuted number p lies in shard ``p mod shards`` at slot
``p div shards``. Shard sizes so differ by at most one, the order is as good as
random, and the same seed gives the same places again, without a global sort.

The network works on pairs of digits (high, low) in a grid of at least n cells.
A result outside 0 to n-1 is permuted again until it lies inside (cycle walking).

Odd input: null texts and ids are numbered like any other row; rows equal in
the key columns get neighbouring numbers, in any order. An empty table gives an empty result.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

ROUNDS = 6
#: Rows that are numbered together in one task, about.
BLOCK_ROWS = 20_000


def row_numbers(docs: DataFrame, keys: tuple[str, ...], name: str = "row_number") -> tuple[DataFrame, int]:
    """``docs`` with a number from 0 that depends on ``keys``, which tell rows apart, and how many rows there are.

    Rows are dealt to blocks by hash and numbered inside their block; each block
    starts where those before it end. Only the sizes of blocks are gathered.
    """
    n = docs.count()
    blocks = max(1, math.ceil(n / BLOCK_ROWS))
    digest = F.xxhash64(*keys)
    hashed = docs.withColumn("_digest", digest).withColumn("_block", F.pmod("_digest", F.lit(blocks)))
    sizes = docs.select(F.pmod(digest, F.lit(blocks)).alias("_b")).groupBy("_b").agg(F.count("*").alias("_n"))
    before = sizes.select("_b", (F.sum("_n").over(Window.orderBy("_b")) - F.col("_n")).alias("_before"))
    own = F.row_number().over(Window.partitionBy("_block").orderBy("_digest", *keys)) - 1
    numbered = (hashed.withColumn("_own", own).join(before, F.col("_block") == F.col("_b"))
                .withColumn(name, (F.col("_before") + F.col("_own")).cast("long")))
    return numbered.drop("_digest", "_block", "_own", "_b", "_before"), n


def permuted(number: Column, n: int, seed: int = 0) -> Column:
    """The place of ``number`` in a keyed permutation of 0 to n-1."""
    high = max(1, math.isqrt(max(n, 1) - 1) + 1)
    low = max(1, -(-n // high))
    mix = lambda value, turn, size: F.pmod(F.xxhash64(value, turn, F.lit(seed)), F.lit(size).cast("long"))

    def network(p: Column) -> Column:
        start = F.struct(F.floor(p / low).cast("long").alias("a"), F.pmod(p, F.lit(low).cast("long")).alias("b"))
        turn = lambda s, i: F.when(i % 2 == 0, F.struct(F.pmod(s["a"] + mix(s["b"], i, high), F.lit(high).cast("long")).alias("a"), s["b"].alias("b"))).otherwise(
            F.struct(s["a"].alias("a"), F.pmod(s["b"] + mix(s["a"], i, low), F.lit(low).cast("long")).alias("b")))
        return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn, lambda s: s["a"] * low + s["b"])

    # The grid has fewer than `high` cells too many, so a walk leaves them after as many steps at most.
    # A step stays outside with a chance below 1 / sqrt(n): 64 steps are enough for any n, and checked.
    steps = min(high * low - n, 64)
    first = network(number)
    if not steps:
        return first
    walked = F.aggregate(F.sequence(F.lit(1), F.lit(steps)), first, lambda p, _: F.when(p < n, p).otherwise(network(p)))
    return F.when(walked < n, walked).otherwise(F.raise_error(F.lit("a walk did not end; choose another seed")).cast("long"))


def shard(docs: DataFrame, shards: int = 16, seed: int = 0, keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``docs`` with ``shard`` (0 to shards-1) and ``slot`` (from 0, without gaps)."""
    numbered, n = row_numbers(docs, keys, "_number")
    return (numbered.withColumn("_place", permuted(F.col("_number"), n, seed))
            .withColumn("shard", F.pmod("_place", F.lit(shards)).cast("int"))
            .withColumn("slot", F.floor(F.col("_place") / shards).cast("long"))
            .drop("_number", "_place"))
