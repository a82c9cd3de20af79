"""Line deduplication that can be undone: an index of long lines that follows the corpus.

A line's key is its text without outer white space, A to Z lower-cased. Long keys
that enough documents hold lose all their lines, except in the document with the
largest id. The index has

* ``references``: one row for each long key and document that holds it,
* ``counts``: how many documents hold a key and which has the largest id, exactly,
* ``filters``: for each shard of keys, a cuckoo filter over the repeated ones.

Documents can be added and deleted; both change the counts of the keys concerned
and the filters of their shards alone. When lines are dropped, the filters first
sort out lines that are surely unique; what is left is held against the exact counts.

Odd input: a null text is one empty line; rows without an id neither count nor
lose lines; equal rows count once; an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cashcast.llm import cuckoo
from cashcast.llm.tables import lower_ascii, saved, strip_spaces

SHARD_KEYS = 50_000
#: Parts over which the documents holding one very common line are spread.
SALTS = 16


@dataclass(frozen=True)
class LineIndex:
    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    shards: int
    min_chars: int
    min_documents: int


def _key(line: Column) -> Column:
    return lower_ascii(strip_spaces(line))


def _references(docs: DataFrame, min_chars: int, doc_id: str, text: str) -> DataFrame:
    """The different long keys of each document, as 128-bit digests."""
    keys = F.filter(F.array_distinct(F.transform(F.split(F.coalesce(F.col(text), F.lit("")), "\n"), _key)), lambda k: F.length(k) >= min_chars)
    return (docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).alias("doc_id"), F.explode(keys).alias("key"))
            .select(F.unhex(F.md5("key")).alias("key"), "doc_id"))


def _counts(references: DataFrame) -> DataFrame:
    return references.groupBy("key").agg(F.count_distinct("doc_id").alias("n"), F.max("doc_id").alias("keeper"))


def _sharded(keys: DataFrame, shards: int) -> DataFrame:
    return keys.select(F.xxhash64("key").alias("hash")).withColumn("shard", F.pmod("hash", F.lit(shards)))


def _hashes(frame: pd.DataFrame) -> np.ndarray:
    return frame["hash"].to_numpy("int64").view("uint64")


FILTER_SCHEMA = "shard long, filter binary"


def build_index(docs: DataFrame, min_chars: int = 20, min_documents: int = 3, doc_id: str = "doc_id", text: str = "text") -> LineIndex:
    references = saved(_references(docs, min_chars, doc_id, text), "line-references")
    counts = saved(_counts(references), "line-counts")
    repeated = counts.where(F.col("n") >= min_documents)
    shards = max(1, math.ceil(repeated.count() / SHARD_KEYS))

    def fill(frame: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"shard": frame["shard"][:1], "filter": [cuckoo.build(_hashes(frame)).tobytes()]})

    filters = saved(_sharded(repeated, shards).groupBy("shard").applyInPandas(fill, FILTER_SCHEMA), "line-filters")
    return LineIndex(references, counts, filters, shards, min_chars, min_documents)


def _updated(index: LineIndex, references: DataFrame, touched: DataFrame) -> LineIndex:
    """``index`` after its references changed for the ``touched`` keys."""
    old = index.counts.join(touched, "key", "left_semi")
    new = saved(_counts(references.join(touched, "key", "left_semi")), "line-counts")
    counts = saved(index.counts.join(touched, "key", "left_anti").unionByName(new), "line-counts")
    many = lambda c: c.where(F.col("n") >= index.min_documents).select("key")
    added, gone = many(new).join(many(old), "key", "left_anti"), many(old).join(many(new), "key", "left_anti")
    changes = _sharded(added, index.shards).withColumn("added", F.lit(True)).unionByName(_sharded(gone, index.shards).withColumn("added", F.lit(False)))
    known = _sharded(many(counts), index.shards)

    def change(key: tuple, changed: pd.DataFrame, before: pd.DataFrame) -> pd.DataFrame:
        if before.empty:
            table = cuckoo.build(_hashes(changed[changed["added"]]))
        else:
            table = np.frombuffer(before["filter"].iloc[0], dtype=np.uint16).reshape(-1, cuckoo.SLOTS).copy()
            table = cuckoo.delete(table, _hashes(changed[~changed["added"].astype(bool)]))
            table = cuckoo.insert(table, _hashes(changed[changed["added"].astype(bool)]))
        return pd.DataFrame({"shard": [key[0]], "filter": [None if table is None else table.tobytes()]})

    def fill(frame: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"shard": frame["shard"][:1], "filter": [cuckoo.build(_hashes(frame)).tobytes()]})

    changed = saved(changes.groupBy("shard").cogroup(index.filters.groupBy("shard")).applyInPandas(change, FILTER_SCHEMA), "line-filters")
    full = changed.where("filter is null").select("shard")  # tables that the new keys overflow are built anew
    rebuilt = known.join(full, "shard", "left_semi").groupBy("shard").applyInPandas(fill, FILTER_SCHEMA)
    filters = saved(changed.where("filter is not null").unionByName(rebuilt), "line-filters")
    return replace(index, references=references, counts=counts, filters=filters)


def add_documents(index: LineIndex, docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> LineIndex:
    """The index with new documents; ids it has already are not added twice."""
    new = _references(docs, index.min_chars, doc_id, text).join(index.references.select("doc_id").distinct(), "doc_id", "left_anti")
    new = saved(new.select("key", "doc_id"), "line-references")
    return _updated(index, index.references.unionByName(new), new.select("key").distinct())


def delete_documents(index: LineIndex, ids: DataFrame, doc_id: str = "doc_id") -> LineIndex:
    """The index without the documents whose ids are given; lines that only they repeated are unique again."""
    gone = ids.select(F.col(doc_id).alias("doc_id")).distinct()
    touched = saved(index.references.join(gone, "doc_id", "left_semi").select("key").distinct(), "line-keys")
    return _updated(index, saved(index.references.join(gone, "doc_id", "left_anti").select("key", "doc_id"), "line-references"), touched)


def _maybe_repeated(index: LineIndex, references: DataFrame) -> DataFrame:
    """``references``, with a ``salt``, without those whose key surely isn't repeated.

    References are dealt by shard and salt, and each filter comes to every such group
    ahead of its references. So a task holds one filter at a time and lets the references
    stream past it, however many there are of either. A shard has at least ``SHARD_KEYS`` / 2
    repeated keys, so that filters are few next to references.
    """
    kind = references.schema["doc_id"].dataType.simpleString()
    own_hash = F.xxhash64("key")
    hashed = references.select("key", "doc_id", own_hash.alias("hash"), F.pmod(own_hash, F.lit(index.shards)).alias("shard"),
                               F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int").alias("salt"))
    tables = index.filters.select(F.lit(None).cast("binary").alias("key"), F.lit(None).cast(kind).alias("doc_id"), F.lit(0).cast("long").alias("hash"), "shard",
                                  F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"), "filter")
    dealt = (hashed.withColumn("filter", F.lit(None).cast("binary")).unionByName(tables)
             .repartition("shard", "salt").sortWithinPartitions("shard", "salt", F.col("filter").isNull()))

    def test(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, table = None, None
        for frame in frames:
            shards, filters, found = frame["shard"].to_numpy(), frame["filter"], np.zeros(len(frame), dtype=bool)
            given = np.flatnonzero(filters.notna())
            for start, end in zip([0, *given.tolist()], [*given.tolist(), len(frame)]):
                if start in given:
                    shard, table = shards[start], np.frombuffer(filters.iloc[start], dtype=np.uint16).reshape(-1, cuckoo.SLOTS)
                    start += 1
                own = np.arange(start, end)[shards[start:end] == shard]  # shards without repeated keys have no filter
                if len(own):
                    found[own] = cuckoo.contains(table, frame["hash"].to_numpy("int64")[own].view("uint64"))
            yield frame.loc[found, ["key", "doc_id", "salt"]]

    return dealt.mapInPandas(test, f"key binary, doc_id {kind}, salt int")


def _without_repeated(index: LineIndex, docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """For each row of ``docs``: the row itself, its lines, those that stay and its new text."""
    repeated = index.counts.where(F.col("n") >= index.min_documents).select(
        F.col("key").alias("_key"), "keeper", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("_salt"))
    lost = (_maybe_repeated(index, index.references).join(repeated, (F.col("key") == F.col("_key")) & (F.col("salt") == F.col("_salt")))
            .where("doc_id != keeper").groupBy(F.col("doc_id").alias("_lost_by")).agg(F.collect_set("key").alias("_lost")))
    whole = F.col("_row")[text]
    lines = F.split(F.coalesce(whole, F.lit("")), "\n")
    long_key = lambda x: F.when(F.length(_key(x)) >= index.min_chars, F.unhex(F.md5(_key(x))))
    stay = F.filter(lines, lambda x: ~F.coalesce(F.array_contains("_lost", long_key(x)), F.lit(False)))
    joined = docs.select(F.struct(*docs.columns).alias("_row")).join(lost, F.col("_row")[doc_id] == F.col("_lost_by"), "left")
    kept = joined.select("_row", "_lost", lines.alias("_lines"), F.when(F.col("_lost").isNull(), lines).otherwise(stay).alias("_stay"))
    return kept.withColumn("_text", F.when(F.col("_lost").isNull(), whole).otherwise(F.array_join("_stay", "\n")))


def drop_repeated_lines(index: LineIndex, docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs``, which the index must hold, without their repeated lines, and with ``n_lines`` and ``n_dropped``.

    Columns of ``docs`` with these two names are left out.
    """
    names = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return _without_repeated(index, docs, doc_id, text).select(
        *((F.col("_text") if c == text else F.col("_row")[c]).alias(c) for c in names), F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size("_stay")).cast("long").alias("n_dropped"))


def apply_index(index: LineIndex, docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs``, which the index must hold, without their repeated lines and with no other change."""
    return _without_repeated(index, docs, doc_id, text).select(*((F.col("_text") if c == text else F.col("_row")[c]).alias(c) for c in docs.columns))
