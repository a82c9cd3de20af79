import random

from pyspark.sql import functions as F

from cashcast.llm import language


def _phrases(text, known):
    n, i = 0, 0
    while i < len(text):
        k = i + 1
        while k < len(text) and text[i:k + 1] in known:
            k += 1
        n, i = n + 1, k
    return n


def test_phrases_match_plain_parsing(monkeypatch):
    monkeypatch.setattr(language, "PIECE", 50)
    rng = random.Random(1)
    word = lambda letters: "".join(rng.choice(letters) for _ in range(rng.randrange(1, 5)))
    samples = {k: language.plain(" ".join(word(s) for _ in range(60))) for k, s in {"a": "abc", "b": "abé"}.items()}
    texts = [language.plain(" ".join(word("abcéx") for _ in range(rng.randrange(1, 40)))) for _ in range(40)]
    expected = [[sum(_phrases(t[i:i + 50], samples[k]) for i in range(0, len(t), 50)) for k in "ab"] for t in texts]
    assert language.Parser(samples).phrases(texts).tolist() == expected


def test_held_out_texts_and_odd_rows(spark):
    rng = random.Random(2)
    parts = {"x": ["ka", "to", "mi"], "y": ["ke", "ta", "mu"], "z": ["él", "to", "ça"]}
    text = lambda k: " ".join("".join(rng.choice(parts[k]) for _ in range(3)) for _ in range(rng.randrange(3, 300)))
    rows = [(i, text(k), k) for i, k in enumerate(rng.choices("xyz", [8, 1, 1], k=300))]
    odd = [(None, None, None), (901, "", "x"), (902, "12 $ _ ½ ² ①", "y"), (903, "ПРИВЕТ", None), (904, "KATOMI " * 50000, "x")]
    df = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string").withColumn("score", F.lit("s"))
    samples = language.labelled_samples(df.where("doc_id % 2 = 0"))
    got = {r["doc_id"]: r for r in df.select("doc_id", "lang", language.predict(F.col("text"), samples).alias("p")).select("doc_id", "lang", "p.*").collect()}
    assert sum(got[i]["lang_pred"] == k for i, _, k in rows) >= 0.99 * len(rows)
    assert [got[i]["lang_pred"] for i in (None, 901, 902, 904)] == ["und", "und", "und", "x"] and got[903]["lang_pred"] in parts
    assert all(0 <= r["score"] <= 1 for r in got.values())
    assert df.select(language.predict(F.col("text"), {})["lang_pred"]).distinct().collect() == [("und",)]


def test_a_long_opening_in_another_language_does_not_hide_a_language(spark):
    rng = random.Random(3)
    parts = {"x": ["ka", "to", "mi"], "y": ["ke", "ta", "mu"]}
    text = lambda k, n: " ".join("".join(rng.choice(parts[k]) for _ in range(3)) for _ in range(n))
    opening = text("x", 60)
    rows = [(i, text("x", 150), "x") for i in range(100)] + [(i, f"{opening} {text('y', 150)}", "y") for i in range(100, 200)]
    samples = language.labelled_samples(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    new = spark.createDataFrame([(k, text(k, 40)) for k in "xy" * 20], "lang string, text string")
    assert new.where(language.predict(F.col("text"), samples)["lang_pred"] != F.col("lang")).count() == 0
