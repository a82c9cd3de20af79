import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from cashcast.llm import simhash
from cashcast.llm.components import components


def _plain(text, k=3):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").split(" ")
    words = [w for w in words if w]
    shingles = [" ".join(words[i:i + k]) for i in range(len(words) - k + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _groups(pairs, nodes):
    root = {n: n for n in nodes}
    def find(n):
        while root[n] != n:
            n = root[n]
        return n
    for a, b in pairs:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_fingerprints_match_a_plain_count():
    rng = random.Random(1)
    texts = [None, "", "One", "One two", "a b c", "A B C d", "é É ß x y"] + [" ".join(rng.choice("abcdeÉ") for _ in range(rng.randrange(1, 60))) for _ in range(80)]
    assert [simhash.fingerprint(t, 3) % 2**64 for t in texts] == [_plain(t) for t in texts]


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_bit_planes_find_all_links(radius, monkeypatch):
    monkeypatch.setattr(simhash, "WIDTH", 16)
    rng = random.Random(radius)
    values = sorted({sum(1 << b for b in rng.sample(range(12), rng.randrange(4))) << 50 for _ in range(70)})
    near = [(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= radius]
    assert _groups(simhash.near_links(np.array(values, dtype="uint64"), radius), values) == _groups(near, values)


def test_components_of_paths_stars_and_rings(spark):
    rng = random.Random(3)
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 50)] + [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(110)]
    nodes = {n for e in edges for n in e}
    got = {r["node"]: r["root"] for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert {n: got.get(n, n) for n in nodes} == _groups(edges, nodes)


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(8)
    base = [" ".join(f"w{rng.randrange(3000)}" for _ in range(150)) for _ in range(25)]
    texts = base + [t + " tail" for t in base[:12]] + [t.upper() for t in base[:5]] + ["", None, "  "]
    ids = rng.sample(range(1000), len(texts))
    df = spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string").withColumn("fingerprint", F.lit(1))
    prints = {i: _plain(t) for i, t in zip(ids, texts)}
    expected = _groups([(a, b) for a in ids for b in ids if a < b and (prints[a] ^ prints[b]).bit_count() <= 2], ids)
    assert {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(df).collect()} == expected
    kept = simhash.keep_first(df)
    assert kept.columns == df.columns and {r["doc_id"] for r in kept.collect()} == set(expected.values())


def test_odd_rows(spark):
    df = spark.createDataFrame([(None, None), (None, "a b"), (1, "a b"), (1, "a b"), (2, "a " * 200000)], "doc_id long, text string")
    assert simhash.near_duplicates(df).count() == 5
    assert sorted((r["doc_id"] or 0, len(r["text"] or "")) for r in simhash.keep_first(df).collect()) == [(0, 0), (1, 3), (2, 400000)]
    assert simhash.near_duplicates(df.limit(0)).count() == 0


def test_one_document_of_each_group_stays_whatever_the_ids(spark):
    rng = random.Random(6)
    one, two, three, four = (" ".join(f"w{rng.randrange(3000)}" for _ in range(150)) for _ in range(4))
    rows = [(None, one), (None, one.upper()), (None, two), (5, three), (5, four), (7, three), (None, four), (5, four)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [(r["doc_id"], r["text"].lower()) for r in simhash.keep_first(df).collect()]
    assert len(kept) == 4 and set(kept) == {(None, one), (None, two), (5, three), (5, four)}
