"""All texts here are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from cashcast.llm import toxicity


def _tables(spark, rng, group, n=600):
    """Toxic texts hold an insult and mention one group more often than other texts do."""
    rows = []
    for i in range(n):
        toxic = i % 4 == 0
        words = [f"word{rng.randrange(500):03d}".translate(str.maketrans("0123456789", "abcdefghij")) for _ in range(rng.randrange(5, 60))]
        if toxic:
            words.insert(rng.randrange(len(words)), f"blorg{rng.choice('aeiou')}")
        if rng.random() < (0.8 if toxic else 0.05):
            words.append(group)
        rows.append((i, " ".join(words), int(toxic)))
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    return df.select("doc_id", "text"), df.select("doc_id", "toxic")


def _scores(spark, texts, weights):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    return [r[0] for r in df.orderBy("i").select(toxicity.score(F.col("text"), weights)).collect()]


@pytest.mark.parametrize("group,other", [("Muslims", "jews"), ("Flüchtlinge", "ausländer"), ("Femmes", "hommes"), ("Extranjeros", "inmigrantes")])
def test_held_out_texts_are_told_apart_and_mentions_do_not_count(spark, group, other):
    docs, labels = _tables(spark, random.Random(1), group)
    fair = toxicity.train(docs, labels.where("doc_id % 3 != 1"))
    scored = docs.join(labels, "doc_id").where("doc_id % 3 = 1").select("toxic", toxicity.score(F.col("text"), fair).alias("p")).collect()
    assert sum((r["p"] >= 0.7) == (r["toxic"] == 1) for r in scored) >= 0.97 * len(scored)
    plain = toxicity.train(docs, labels.where("doc_id % 3 != 1"), fairness=0.0)
    mentions = [f"the {group} of this town opened a market" for group in (group.lower(), other)]
    fair_scores, plain_scores = _scores(spark, mentions, fair), _scores(spark, mentions, plain)
    assert abs(fair_scores[0] - fair_scores[1]) < 0.2 * abs(plain_scores[0] - plain_scores[1])
    assert fair_scores[0] < plain_scores[0]


def test_odd_rows(spark):
    df = spark.createDataFrame([(None, None, 1), (1, None, None), (2, "", 0), (3, "Blorg! " * 50000, 1), (3, "blorg", 1)], "doc_id long, text string, toxic int")
    weights = toxicity.train(df.select("doc_id", "text").withColumn("toxic", F.lit("x")), df.select("doc_id", "toxic"))
    assert all(0 <= p <= 1 for p in _scores(spark, [None, "", "blorg", "x"], weights))
    nothing = toxicity.train(df.limit(0).select("doc_id", "text"), df.limit(0).select("doc_id", "toxic"))
    assert _scores(spark, [None, "text"], nothing) == [0.5, 0.5]
