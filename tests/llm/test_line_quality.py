import numpy as np
import pytest
from pyspark.sql import functions as F

from cashcast.llm import jobs, line_quality
from cashcast.llm.line_quality import chances, logistic

GOOD = "The harbour was quiet in the morning.\nTwo boats left for the islands, and a third came back with nets."
MENU = "home | about | contact | login\nhome | news | sport | weather\nnext | back | top"


def brute_force(odds, pairs):
    """Marginals and expected pairs of one chain by going through all labellings."""
    n, good, both, total = len(odds), np.zeros(len(odds)), np.zeros((2, 2)), 0.0
    for code in range(2 ** n):
        labels = [code >> i & 1 for i in range(n)]
        weight = np.exp(sum(o * y for o, y in zip(odds, labels)) + sum(pairs[a, b] for a, b in zip(labels, labels[1:])))
        total += weight
        good += weight * np.array(labels)
        for a, b in zip(labels, labels[1:]):
            both[a, b] += weight
    return good / total, both / total


def test_chances_equal_those_of_all_labellings():
    rng = np.random.default_rng(1)
    pairs, sizes = rng.normal(size=(2, 2)), np.array([3, 1, 7, 3, 2])
    odds = rng.normal(size=sizes.sum()) * 2
    good, both = chances(odds, sizes, pairs)
    parts = [brute_force(part, pairs) for part in np.split(odds, np.cumsum(sizes)[:-1])]
    assert np.allclose(good, np.concatenate([g for g, _ in parts]))
    assert np.allclose(both, sum(b for _, b in parts))
    assert np.allclose(chances(odds[:1], np.array([1]), pairs)[0], logistic(odds[:1]))


def made_up(spark, n=60):
    """Made-up labelled documents: sentences are good, menus are not."""
    rows = [(i, (MENU if i % 3 == 0 else GOOD) + f"\nNumber {i}.", int(i % 3 != 0)) for i in range(n)]
    return spark.createDataFrame(rows, "doc_id long, text string, quality int")


def test_neighbours_and_odd_texts(spark):
    labelled = made_up(spark)
    field = line_quality.train(labelled.drop("quality"), labelled.select("doc_id", "quality"))
    texts = [GOOD, MENU, GOOD + "\n" + "home | about", None, "", "\n\n", "a" * 200_000 + "\n" * 5000, GOOD]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").withColumn("p", line_quality.score(F.col("text"), field))
    p = [r["p"] for r in rows.orderBy("i").collect()]
    assert p[0] > 0.9 and p[1] < 0.1 and p[1] < p[2] and p[0] == p[7]
    assert p[3] == p[4] and all(0 <= x <= 1 for x in p)
    again = line_quality.train(labelled.drop("quality").repartition(5), labelled.select("doc_id", "quality"))
    assert np.array_equal(again.weights, field.weights)


def test_few_or_no_labels(spark):
    docs = made_up(spark, 6).drop("quality")
    for quality, low, high in ((1, 0.9, 1), (0, 0, 0.1), (None, 0.4, 0.6)):
        field = line_quality.train(docs, docs.select("doc_id", F.lit(quality).cast("int").alias("quality")))
        scores = [r["p"] for r in docs.select(line_quality.score(F.col("text"), field).alias("p")).collect()]
        assert len(set(scores)) == 1 and low <= scores[0] <= high
    assert docs.where("false").select(line_quality.score(F.col("text"), field)).count() == 0


def test_held_out_documents(spark, sf_mid):
    found = jobs.score_line_quality(spark, sf_mid)
    assert found.columns == ["doc_id", "held_out", "score", "predicted"]
    marked = found.where("held_out").join(spark.read.parquet(f"{sf_mid}/labels.parquet"), "doc_id").select("quality", "predicted").collect()
    assert len(marked) > 50
    assert sum(r["quality"] == r["predicted"] for r in marked) >= 0.95 * len(marked)
    assert found.count() == spark.read.parquet(f"{sf_mid}/documents.parquet").count()
