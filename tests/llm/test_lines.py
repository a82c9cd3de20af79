import random
import re
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from cashcast.llm import cuckoo, lines

SCHEMA = "doc_id long, text string"


def _plain(rows):
    key = lambda x: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in re.sub(r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", "", x))
    held = defaultdict(set)
    for i, t in rows:
        for x in (t or "").split("\n"):
            held[key(x)].add(i)
    lose = lambda i, x: len(key(x)) >= 20 and len(held[key(x)]) >= 3 and i != max(held[key(x)])
    return {i: "\n".join(x for x in (t or "").split("\n") if not lose(i, x)) for i, t in rows}


def _rows(rng, ids):
    pool = [f"{'Line' if k % 2 else 'line'} number {k % 20} of the common stock " for k in range(40)] + ["short", "", " x ", "Énough letters in this line é"]
    return [(i, "\n".join(rng.choice(pool) for _ in range(rng.randrange(6)))) for i in ids]


def _dropped(index, df):
    return {r["doc_id"]: r["text"] or "" for r in lines.drop_repeated_lines(index, df).collect()}


def test_cuckoo_filter_has_no_false_negatives_and_forgets():
    rng = np.random.default_rng(1)
    keys = rng.integers(0, 2**64, 5000, dtype="uint64")
    table = cuckoo.build(keys)
    assert cuckoo.contains(table, keys).all()
    assert cuckoo.contains(table, rng.integers(0, 2**64, 20000, dtype="uint64")).mean() < 0.002
    table = cuckoo.delete(table, keys[:2500])
    assert cuckoo.contains(table, keys[2500:]).all() and cuckoo.contains(table, keys[:2500]).mean() < 0.002


def test_lines_follow_additions_and_deletions(spark, monkeypatch):
    monkeypatch.setattr(lines, "SHARD_KEYS", 5)
    rng = random.Random(6)
    rows, more = _rows(rng, range(30)), _rows(rng, range(100, 125))
    frame = lambda r: spark.createDataFrame(r, SCHEMA)
    index = lines.build_index(frame(rows))
    assert _dropped(index, frame(rows)) == _plain(rows)
    larger = lines.add_documents(index, frame(more))
    assert _dropped(larger, frame(rows + more)) == _plain(rows + more)
    again = lines.delete_documents(larger, frame(more))
    assert _dropped(again, frame(rows)) == _plain(rows)


def test_filters_stay_with_their_references_over_many_batches(spark, monkeypatch):
    monkeypatch.setattr(lines, "SHARD_KEYS", 2)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        rows = _rows(random.Random(7), range(60)) + [(i, f"a long line that only document {i} holds") for i in range(60, 90)]
        df = spark.createDataFrame(rows, SCHEMA)
        index = lines.build_index(df)
        assert _dropped(index, df) == _plain(rows)
        assert lines._maybe_repeated(index, index.references).count() < index.references.count()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)


def test_odd_rows(spark):
    long = "a line that is long enough to count"
    rows = [(None, long), (1, long), (1, long), (2, long), (3, None), (4, f"{long}\n" * 5000), (5, "")]
    df = spark.createDataFrame(rows, SCHEMA).withColumn("key", F.lit("k")).withColumn("n", F.lit(0))
    got = lines.drop_repeated_lines(lines.build_index(df), df)
    assert sorted((r["doc_id"] or 0, r["n_lines"], r["n_dropped"]) for r in got.collect()) == [(0, 1, 0), (1, 1, 1), (1, 1, 1), (2, 1, 1), (3, 1, 0), (4, 5001, 0), (5, 1, 0)]
    assert lines.drop_repeated_lines(lines.build_index(df.limit(0)), df.limit(0)).count() == 0
