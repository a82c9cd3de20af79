"""How filters of a corpus overlap, and what each removes in every order of applying them.

For each part of the corpus and each filter, the ids of the documents that fail it are
kept as sorted posting lists, cut into ranges of ids. One k-way merge per range passes
all lists of a part at once: where a single list holds the next ids, it gallops to the
end of that run. It counts the ids of each combination of lists, and from these the
sizes of all unions and differences follow by addition. So every order of the filters is
known after one pass, and a large part is merged range by range in many tasks.

Odd input: a null text is an empty one, a null part is the part with the empty name;
rows without an id are documents like others, which no label fits and which count as
later than all with an id; documents with equal ids are counted one by one.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashcast.llm.tables import saved

#: Ids of one range share all but their last bits.
RANGE_BITS = 12
CAPITALS, SIGNS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#$%&*|"
#: Filters on a text alone: too short, too repetitive, shouting, marked up.
TEXT_FILTERS = ("A", "B", "C", "D")
COPY_FILTER = "E"


def text_failures(text: str | None) -> list[bool]:
    """Which of ``TEXT_FILTERS`` a text fails."""
    raw = (text or "").encode()
    words = raw.split()  # bytes are split at ASCII white space alone
    lacks = lambda signs: len(raw) - len(raw.translate(None, signs))
    return [len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * lacks(CAPITALS) > 5 * len(text or ""), lacks(SIGNS) > 0]


def failures(docs: DataFrame, part: str = "source", doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``row`` (a number of its own), ``doc_id``, ``part`` and a flag for each filter that it fails.

    The copy filter fails documents whose text one with a smaller id has too. The first
    of each text is found by partial aggregates and matched by text and id together, so
    many copies of one text never meet in one task.
    """
    @F.pandas_udf("array<boolean>")
    def failed(texts: pd.Series) -> pd.Series:
        return texts.map(text_failures, na_action=None)

    clean = F.coalesce(F.col(text), F.lit(""))
    measured = saved(docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
                                 F.unhex(F.md5(clean)).alias("digest"), failed(F.col(text)).alias("failed")), "text-failures")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"))).alias("first")
    firsts = measured.groupBy("digest").agg(first).select(F.col("digest").alias("_digest"), F.col("first.id").alias("_id"))
    matched = measured.join(firsts, (F.col("digest") == F.col("_digest")) & F.col("doc_id").eqNullSafe(F.col("_id")), "left")
    return matched.select("row", "doc_id", "part", *(F.col("failed")[i].alias(f) for i, f in enumerate(TEXT_FILTERS)), F.col("_digest").isNull().alias(COPY_FILTER))


def posting_lists(flags: DataFrame, names: list[str]) -> DataFrame:
    """Sorted ids of the rows that bear each flag, by part and range of ids."""
    held = F.filter(F.array(*(F.when(F.col(n), F.lit(i)) for i, n in enumerate(names))), lambda x: x.isNotNull())
    return (flags.select("part", "row", F.explode(held).alias("list"))
            .groupBy("part", F.shiftright("row", RANGE_BITS).alias("range"), "list").agg(F.sort_array(F.collect_list("row")).alias("ids")))


def gallop(ids: list[int], start: int, limit: int) -> int:
    """The first place from ``start`` whose id is not below ``limit``, found by steps that double."""
    step = 1
    while start + step < len(ids) and ids[start + step] < limit:
        step *= 2
    return bisect_left(ids, limit, start + step // 2, min(start + step, len(ids)))


def merge(lists: dict[int, list[int]]) -> Counter:
    """How many ids each combination of sorted lists holds; bit i of a combination stands for list i."""
    found, at = Counter(), {i: 0 for i, ids in lists.items() if ids}
    while at:
        heads = {i: lists[i][k] for i, k in at.items()}
        least = min(heads.values())
        holders = [i for i, head in heads.items() if head == least]
        if len(holders) == 1:
            i = holders[0]
            end = gallop(lists[i], at[i], min((head for k, head in heads.items() if k != i), default=lists[i][-1] + 1))
            found[1 << i] += end - at[i]
            at[i] = end
        else:
            found[sum(1 << i for i in holders)] += 1
            for i in holders:
                at[i] += 1
        for i in holders:
            if at[i] == len(lists[i]):
                del at[i]
    return found


def combinations(lists: DataFrame) -> DataFrame:
    """How many documents of each part stand in each combination of posting lists."""
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = [(part, held, n) for part, ranged in zip(frame["part"], frame["lists"]) for held, n in merge({x["list"]: np.asarray(x["ids"]).tolist() for x in ranged}).items()]
            yield pd.DataFrame(rows, columns=["part", "held", "n"])

    ranged = lists.groupBy("part", "range").agg(F.collect_list(F.struct("list", "ids")).alias("lists"))
    return ranged.select("part", "lists").mapInPandas(count, "part string, held int, n long").groupBy("part", "held").agg(F.sum("n").alias("n"))


def audit(flags: DataFrame, filters: list[str], tracked: list[str]) -> DataFrame:
    """What each filter does at each step of every order of ``filters``, by part.

    ``flags`` has ``row``, ``part``, and a boolean for each filter and for each ``tracked`` kind of document.
    Returns part, filter_order, step, kept, removed, redundant, unique_fails, shapley and, for each tracked kind, ``{kind}_lost``.
    The size does not grow with the corpus: a row for each part, order and step.
    """
    kinds = filters + tracked
    orders = [(order, step) for order in permutations(range(len(filters))) for step in range(len(filters))]
    own = np.array([1 << order[step] for order, step in orders])
    before = np.array([sum(1 << i for i in order[:step]) for order, step in orders])
    names, steps = ["".join(filters[i] for i in order) for order, _ in orders], [step + 1 for _, step in orders]
    counts = ["kept", "removed", "redundant", "unique_fails", "shapley", *(f"{kind}_lost" for kind in tracked)]

    def report(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for part, total, found in zip(frame["part"], frame["total"], frame["found"]):
                held, n = (np.array([x[k] for x in found], dtype=np.int64) if found is not None else np.zeros(0, np.int64) for k in ("held", "n"))
                fails = (held & own[:, None]) > 0
                earlier = (held & before[:, None]) > 0
                removed = (fails & ~earlier) @ n
                share = {f: int(removed[own == f].sum()) for f in set(own.tolist())}
                yield pd.DataFrame({
                    "part": part, "filter_order": names, "step": steps, "kept": total - (fails | earlier) @ n, "removed": removed,
                    "redundant": (fails & earlier) @ n, "unique_fails": ((held & (1 << len(filters)) - 1) == own[:, None]) @ n, "shapley": [share[f] for f in own.tolist()],
                    **{f"{kind}_lost": (fails & ~earlier & ((held >> len(filters) + i & 1) > 0)) @ n for i, kind in enumerate(tracked)}})

    flags = saved(flags.select("row", "part", *kinds), "filter-flags")
    lists = saved(posting_lists(flags, kinds), "posting-lists")
    found = combinations(lists).groupBy("part").agg(F.collect_list(F.struct("held", "n")).alias("found"))
    totals = flags.groupBy("part").agg(F.count("*").alias("total")).join(found, "part", "left")
    return totals.select("part", "total", "found").mapInPandas(report, "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in counts))
