import pytest
from pyspark.sql import functions as F

from cashcast.llm import sharding


@pytest.mark.parametrize("n", [1, 2, 3, 7, 100, 1000])
def test_permutation_covers_every_number_once(spark, n):
    got = [r[0] for r in spark.range(n).select(sharding.permuted(F.col("id"), n, seed=3)).collect()]
    assert sorted(got) == list(range(n))
    assert n < 100 or sum(abs(a - b) == 1 for a, b in zip(got, got[1:])) < n / 10


def test_shards_are_even_gapless_and_reproducible(spark, monkeypatch):
    monkeypatch.setattr(sharding, "BLOCK_ROWS", 50)
    df = spark.range(1003).select(F.col("id").alias("doc_id"), F.lit("x").alias("shard_key"))
    rows = sharding.shard(df, 16).collect()
    slots = {}
    for r in rows:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert sorted(slots) == list(range(16)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    place = lambda found: {r["doc_id"]: (r["shard"], r["slot"]) for r in found}
    assert place(rows) == place(sharding.shard(df.repartition(7, "shard_key"), 16).collect())
    assert place(rows) != place(sharding.shard(df, 16, seed=1).collect())


def test_odd_rows(spark):
    df = spark.createDataFrame([(None, None), (None, None), (1, "a"), (1, "a")], "doc_id long, text string")
    rows = sharding.shard(df, 3, keys=("doc_id", "text")).collect()
    assert sorted((r["shard"], r["slot"]) for r in rows) == [(0, 0), (0, 1), (1, 0), (2, 0)]
    assert sharding.shard(df.limit(0), 3).count() == 0
