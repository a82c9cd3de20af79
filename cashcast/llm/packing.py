"""Best-fit packing of tokenised documents into sequences of a fixed length.

How many pieces there are of each length is all that a packing depends on, and
that table has at most ``capacity`` rows. From it, sequences are planned by
minimum bin slack: each takes the longest piece left and, by subset sums held as
bits of one integer, the fullest combination of other lengths beside it. As many
equal sequences are made at once as the lengths allow, so the plan stays small
however many documents there are.

The pieces then find their place by their length and their number among the
pieces of that length.

Odd input: a null or empty text is a document of the end token alone; null and
repeated ids are packed like any others; an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cashcast.llm.tables import saved
from cashcast.llm.tokens import encoder, vocabulary

#: Pieces that are ranked in one task, and that are handed to Spark together, about.
BLOCK_ROWS, ROWS_TOGETHER = 20_000, 1000


def token_pieces(docs: DataFrame, capacity: int = 1024, end_id: int = 2, tokenizer: str | None = None,
                 doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's ids and an end token, cut where they exceed ``capacity``: all pieces but the first are full.

    Returns doc_id, piece, start, length and ids (little-endian unsigned 32-bit).
    """
    contents = vocabulary(tokenizer)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["doc_id", "piece", "start", "length", "ids"]
        for batch in batches:
            rows = []
            for key, ids in zip(batch["doc_id"], encoder(contents).encode(batch["text"])):
                if len(rows) >= ROWS_TOGETHER:  # so that a batch's ids are not all held at once
                    yield pd.DataFrame(rows, columns=columns)
                    rows = []
                ids = np.append(ids, end_id).astype("<u4")
                first = (len(ids) - 1) % capacity + 1
                bounds = [0, *range(first, len(ids) + 1, capacity)]
                rows += [(key, i, a, b - a, ids[a:b].tobytes()) for i, (a, b) in enumerate(zip(bounds, bounds[1:]))]
            yield pd.DataFrame(rows, columns=columns)

    given = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = given.schema["doc_id"].dataType.simpleString()
    nullable = given.withColumn("doc_id", F.col("doc_id").cast("string"))
    made = nullable.mapInPandas(cut, "doc_id string, piece int, start long, length long, ids binary")
    return made.withColumn("doc_id", F.col("doc_id").cast(kind))


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many of each length make up the largest sum within ``room``; long pieces are preferred."""
    fitting = sorted(length for length, n in counts.items() if n and length <= room)
    within = (1 << room + 1) - 1
    sums, steps = 1, []  # bit s: the sum s can be made
    for length in fitting:
        steps.append(sums)
        left, take = min(counts[length], room // length), 1
        while left:
            take = min(take, left)
            sums |= sums << take * length & within
            left, take = left - take, take * 2
    total, used = sums.bit_length() - 1, {}
    for length, before in zip(reversed(fitting), reversed(steps)):
        k = min(counts[length], total // length)
        while not before >> total - k * length & 1:
            k -= 1
        if k:
            used[length] = k
            total -= k * length
    return used


def plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go: (length, first, last, per sequence, first sequence, offset)."""
    left, taken, sequence, rows = dict(counts), dict.fromkeys(counts, 0), 0, []
    while left:
        longest = max(left)
        left[longest] -= 1
        used = fullest(left, capacity - longest)
        left[longest] += 1
        used[longest] = used.get(longest, 0) + 1
        times, offset = min(left[length] // k for length, k in used.items()), 0
        for length, k in sorted(used.items(), reverse=True):
            rows.append((length, taken[length], taken[length] + times * k, k, sequence, offset))
            taken[length] += times * k
            left[length] -= times * k
            offset += k * length
            if not left[length]:
                del left[length]
        sequence += times
    return rows


def pack(pieces: DataFrame, capacity: int = 1024, keys: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; ``length`` must lie between 1 and ``capacity``.

    ``pieces`` is read more than once and should be a stored table.
    """
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    if counts and not 0 < min(counts) <= max(counts) <= capacity:
        raise ValueError(f"piece lengths must lie between 1 and {capacity}")
    places = pieces.sparkSession.createDataFrame(
        plan(counts, capacity), "_length long, _first long, _last long, _each long, _sequence long, _offset long")
    block = F.pmod(F.xxhash64(*keys), F.lit(max(1, math.ceil(sum(counts.values()) / BLOCK_ROWS))))
    sizes = pieces.select(F.col("length").alias("_l"), block.alias("_b")).groupBy("_l", "_b").agg(F.count("*").alias("_n"))
    before = sizes.select("_l", "_b", (F.sum("_n").over(Window.partitionBy("_l").orderBy("_b")) - F.col("_n")).alias("_before"))
    own = F.row_number().over(Window.partitionBy("length", "_block").orderBy(*keys)) - 1
    ranked = (pieces.withColumn("_block", block).withColumn("_own", own)
              .join(before, (F.col("length") == F.col("_l")) & (F.col("_block") == F.col("_b")))
              .withColumn("_rank", F.col("_before") + F.col("_own")))
    # The plan has a few rows for each length at most, so it can always be broadcast.
    placed = ranked.join(F.broadcast(places), (F.col("length") == F.col("_length")) & (F.col("_rank") >= F.col("_first")) & (F.col("_rank") < F.col("_last")))
    nth = F.col("_rank") - F.col("_first")
    return placed.select(*pieces.columns, (F.col("_sequence") + F.floor(nth / F.col("_each"))).cast("long").alias("sequence_id"),
                         (F.col("_offset") + nth % F.col("_each") * F.col("length")).cast("long").alias("offset"))


def pack_documents(docs: DataFrame, capacity: int = 1024, end_id: int = 2, tokenizer: str | None = None) -> DataFrame:
    """Tokenise and pack ``docs``: every piece with its ids and its place in a sequence.

    A full piece is a sequence by itself, with a negative number. Others are ranked and
    placed without their ids, which join them at the end.
    """
    pieces = saved(token_pieces(docs, capacity, end_id, tokenizer).withColumn("_piece", F.monotonically_increasing_id()), "pieces")
    full, rest = pieces.where(F.col("length") == capacity), pieces.where(F.col("length") < capacity)
    placed = pack(rest.select("_piece", "length"), capacity, keys=("_piece",)).select("_piece", "sequence_id", "offset")
    alone = full.withColumns({"sequence_id": -1 - F.col("_piece"), "offset": F.lit(0).cast("long")})
    return alone.unionByName(rest.join(placed, "_piece")).drop("_piece")
