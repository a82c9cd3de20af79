"""Near-duplicates by SimHash: fingerprints that differ in few bits link their documents.

Candidates are found by bit blocks. The 64 bits are cut into eight blocks; two
fingerprints that differ in at most ``radius`` bits agree in ``8 - radius`` of
them, so each fingerprint is filed once for each choice of that many blocks. A
file then has at most ``8 * radius`` free bits: for a radius of 2, at most 65,536
different fingerprints, however many documents there are.

Inside a file the fingerprints are stored as bit planes: one long integer holds
bit k of them all. One query's distances to a whole block of them are counted
together, in carry-save counters, and the block is left as soon as all of them
lie beyond the radius. Of the links found, a file reports a spanning forest.

Odd input: null and blank texts have fingerprint zero, null ids keep their
fingerprint and take the smallest id of their group, and an empty table gives an
empty result. Other columns of the input are ignored.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashcast.llm.components import components
from cashcast.llm.tables import saved

SEED = 42
BLOCKS = 8
#: Fingerprints whose distances are counted together.
WIDTH = 4096
#: Shingles whose bits are counted at once, which bounds memory for long texts.
CHUNK = 1 << 16
BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.int64)


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash over the word shingles of one text, repeats included, as a signed 64-bit number."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    parts = [words[i:] for i in range(shingle)] if len(words) > shingle else [[b" ".join(words)]]
    hashes = np.fromiter((xxhash.xxh64_intdigest(x, SEED) for x in map(b" ".join, zip(*parts))) if len(parts) > 1
                         else (xxhash.xxh64_intdigest(x, SEED) for x in parts[0]), dtype="<u8")
    counts = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), CHUNK):
        octets = hashes[i:i + CHUNK].view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
        counts += (np.bincount(octets.ravel(), minlength=2048).reshape(8, 256) @ BITS).ravel()
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return docs.select(F.col(doc_id).alias("doc_id"), of(F.col(text)).alias("fingerprint"))


def near_links(values: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that join all of the different ``values`` (unsigned) within ``radius`` bits of each other, as (value, root)."""
    varying = int(np.bitwise_or.reduce(values ^ values[0]))
    bits = [k for k in range(64) if varying >> k & 1]
    root = list(range(len(values)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    counters = radius.bit_length()
    preset = (1 << counters) - 1 - radius  # so that a counter overflows right beyond the radius
    numbers = values.tolist()
    for start in range(0, len(values), WIDTH):
        block = values[start:start + WIDTH]
        full = (1 << len(block)) - 1
        planes = [int.from_bytes(np.packbits((block >> np.uint64(k) & np.uint64(1)).astype(bool), bitorder="little").tobytes(), "little") for k in bits]
        for i in range(min(len(values), start + len(block))):
            count = [full if preset >> c & 1 else 0 for c in range(counters)]
            far = (1 << max(0, i + 1 - start)) - 1  # each pair is compared once
            for k, plane in zip(bits, planes):
                carry = plane ^ full if numbers[i] >> k & 1 else plane
                for c in range(counters):
                    count[c], carry = count[c] ^ carry, count[c] & carry
                far |= carry
                if far == full:
                    break
            near = full & ~far
            while near:
                low = near & -near
                a, b = find(i), find(start + low.bit_length() - 1)
                root[max(a, b)] = min(a, b)
                near ^= low
    return [(numbers[i], numbers[find(i)]) for i in range(len(values)) if find(i) != i]


def link_fingerprints(values: DataFrame, radius: int = 2) -> DataFrame:
    """``a`` and ``b``: links between the different fingerprints in ``values`` that connect all within ``radius`` bits."""
    width = 64 // BLOCKS
    masks = [sum(((1 << width) - 1) << width * k for k in kept) for kept in combinations(range(BLOCKS), BLOCKS - radius)]
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    files = F.array(*(F.struct(F.lit(i).alias("file"), F.col("fingerprint").bitwiseAND(F.lit(signed(m))).alias("agreed")) for i, m in enumerate(masks)))

    @F.pandas_udf("array<struct<a:long,b:long>>")
    def links(members: pd.Series) -> pd.Series:
        return pd.Series([[{"a": a, "b": b} for a, b in np.array(near_links(np.sort(m.astype("int64").view("uint64")), radius), dtype="uint64").reshape(-1, 2).view("int64").tolist()]
                          for m in members])

    filed = values.select("fingerprint", F.explode(files).alias("at")).groupBy("at.file", "at.agreed").agg(F.collect_list("fingerprint").alias("members"))
    return filed.where(F.size("members") > 1).select(F.explode(links("members")).alias("x")).select("x.a", "x.b").distinct()


def _grouped(marked: DataFrame, key: str, radius: int) -> DataFrame:
    """``own`` and ``root``: each fingerprint in ``marked`` and the one that stands for its group, with the smallest ``key`` that has it as ``first``."""
    firsts = marked.groupBy("fingerprint").agg(F.min(key).alias("first"))
    roots = components(link_fingerprints(firsts, radius))
    return firsts.join(roots, firsts["fingerprint"] == roots["node"], "left").select(
        firsts["fingerprint"].alias("own"), F.coalesce("root", "fingerprint").alias("root"), "first")


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``: the smallest id that links of at most ``radius`` bits reach."""
    marked = saved(fingerprints(docs, shingle, doc_id, text), "fingerprints")
    grouped = _grouped(marked, "doc_id", radius)
    smallest = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    of = grouped.select("own", F.col("root").alias("of_root")).join(smallest, F.col("of_root") == F.col("root")).select("own", "component_id")
    return marked.join(of, marked["fingerprint"] == of["own"]).select("doc_id", "fingerprint", "component_id")


def keep_first(docs: DataFrame, shingle: int = 3, radius: int = 2, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The document with the smallest id of each group of near-duplicates.

    Documents without an id come last in their group, and a hash of the text tells
    documents of the same id apart, so every group keeps exactly one.
    """
    key = F.struct(F.col(doc_id).isNull().alias("unnamed"), F.col(doc_id).alias("id"), F.xxhash64(text).alias("text_hash"))
    marked = saved(fingerprints(docs.select(key.alias("key"), F.col(text).alias("text")), shingle, "key", "text").withColumnRenamed("doc_id", "key"), "fingerprints")
    first = saved(_grouped(marked, "key", radius).groupBy("root").agg(F.min("first").alias("first"))
                  .select(F.col("first.id").alias("_kept"), F.col("first.text_hash").alias("_kept_hash")), "groups")
    kept = docs.join(first, F.col(doc_id).eqNullSafe(F.col("_kept")) & (F.xxhash64(text) == F.col("_kept_hash")), "left_semi")
    copied = marked.groupBy("key").count().where("count > 1").select("key.id", "key.text_hash")
    unique = copied.join(first, F.col("id").eqNullSafe(F.col("_kept")) & (F.col("text_hash") == F.col("_kept_hash")), "left_semi").isEmpty()
    return kept if unique else kept.dropDuplicates([doc_id, text])  # equal rows are rare, and whole texts costly to compare
