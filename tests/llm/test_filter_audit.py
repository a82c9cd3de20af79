import re
from collections import defaultdict
from itertools import permutations

import numpy as np
from pyspark.sql import functions as F

from cashcast.llm import filter_audit, jobs


def brute_force(docs, labels):
    """Applies every order of the filters to whole documents, one by one."""
    good, toxic = ({d for d, *marks in labels if marks[k] == 1} for k in (0, 1))
    ids = defaultdict(list)
    for doc_id, text, _ in docs:
        ids[text or ""].append(doc_id)
    parts = defaultdict(list)
    for doc_id, text, source in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
                 "D": bool(re.search("[#$%&*|]", text)),
                 "E": any(x is not None and (doc_id is None or x < doc_id) for x in ids[text])}
        parts[source or ""].append((doc_id, {f for f, bad in fails.items() if bad}))
    rows = set()
    for part, found in parts.items():
        removed_by, report = defaultdict(int), []
        for order in map("".join, permutations("ABCDE")):
            left = found
            for step, f in enumerate(order, 1):
                removed = [d for d, fails in left if f in fails]
                left = [x for x in left if f not in x[1]]
                removed_by[f] += len(removed)
                report.append((part, order, step, len(left), len(removed), sum(f in x for _, x in found) - len(removed), sum(x == {f} for _, x in found),
                               sum(d in good for d in removed), sum(d in toxic for d in removed), f))
        rows |= {(*r[:-1], removed_by[r[-1]]) for r in report}
    return rows


def test_merge_counts_every_combination():
    rng = np.random.default_rng(3)
    lists = {i: sorted(rng.choice(3000, size, replace=False).tolist()) for i, size in enumerate((0, 5, 800, 2500, 1))}
    found = filter_audit.merge(lists)
    held = defaultdict(int)
    for x in range(3000):
        held[sum(1 << i for i, ids in lists.items() if x in ids)] += 1
    del held[0]
    assert found == held
    assert filter_audit.merge({}) == {} and filter_audit.merge({2: [7, 8, 9]}) == {4: 3}
    assert [filter_audit.gallop([1, 3, 5, 7, 9], k, 7) for k in range(4)] == [3, 3, 3, 3]


def test_audit_equals_applying_the_filters(spark, tmp_path):
    long = " ".join(f"word{i}" for i in range(60))
    docs = [(1, long, "a"), (2, long, "a"), (3, long, None), (4, None, "a"), (5, "", ""), (6, "SHOUT # " * 60, "b"), (7, "shout " * 60, "b"), (8, long + " | x", "b"),
            (9, long.upper(), "a"), (None, long, "a"), (None, "only here", "c"), (None, "only here", "c"), (8, "again", "c"), (10, long + " " * 9000, "d")]
    labels = [(1, 1, 0), (2, 1, 1), (6, 0, 1), (7, 1, None), (99, 1, 1)]
    spark.createDataFrame(docs, "doc_id long, text string, source string").withColumn("row", F.lit("clash")).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    found = jobs.audit_filters(spark, str(tmp_path))
    assert {tuple(r) for r in found.collect()} == brute_force(docs, labels)


def test_audit_of_landed_documents(spark, sf_mid):
    docs = [tuple(r) for r in spark.read.parquet(f"{sf_mid}/documents.parquet").select("doc_id", "text", "source").collect()]
    labels = [tuple(r) for r in spark.read.parquet(f"{sf_mid}/labels.parquet").select("doc_id", "quality", "toxic").collect()]
    found = [tuple(r) for r in jobs.audit_filters(spark, sf_mid).collect()]
    assert len(found) == len(set(found)) and set(found) == brute_force(docs, labels)


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, source string")
    assert filter_audit.audit(filter_audit.failures(empty), list("ABCDE"), []).count() == 0
