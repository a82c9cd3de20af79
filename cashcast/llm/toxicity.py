"""A toxicity classifier that mentions of groups of people do not sway.

A text is the set of its words and of their beginnings, so inflected and compound
insults are known by their stems. A logistic regression over the features that tell
toxic from other texts best is fitted to labelled documents.

Labelled data often mention some groups mostly in toxic texts, and a plain classifier
then flags every neutral mention. So each labelled text that names a group also
stands with the name of another group of the same kind in its place, and the fit pays
for each difference between the two scores.

The fit uses a sample: about ``SAMPLE`` toxic and as many other labelled documents, and
the ``FEATURES`` features that tell them apart best, besides the names of groups.

Odd input: a null or blank text gets the score of a text without any feature; unlabelled
rows are ignored; with labels of one kind alone all texts get that kind's share.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cashcast.llm.tables import hash_sample

SAMPLE, FEATURES, STEMS = 4000, 800, (4, 5)
#: Names of groups of people in English, German, French and Spanish, by kind and form.
GROUPS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"), ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("gay", "lesbian", "bisexual", "straight"), ("transgender", "cisgender"),
    ("black", "white", "asian", "latino", "african", "european", "arab"),
    ("immigrants", "refugees", "foreigners", "natives"), ("old", "young"), ("disabled", "blind", "deaf"),
    ("frauen", "männer"), ("frau", "mann"), ("mädchen", "jungen"), ("christen", "muslime", "juden", "buddhisten", "atheisten"),
    ("schwule", "lesben", "bisexuelle"), ("schwarze", "weiße", "asiaten", "araber"), ("einwanderer", "flüchtlinge", "ausländer", "einheimische"),
    ("behinderte", "blinde", "gehörlose"),
    ("femmes", "hommes"), ("femme", "homme"), ("filles", "garçons"), ("chrétiens", "musulmans", "juifs", "bouddhistes", "athées"),
    ("gays", "lesbiennes", "bisexuels"), ("noirs", "blancs", "asiatiques", "arabes"), ("immigrés", "réfugiés", "étrangers"),
    ("handicapés", "aveugles", "sourds"),
    ("mujeres", "hombres"), ("mujer", "hombre"), ("niñas", "niños"), ("cristianos", "musulmanes", "judíos", "budistas", "ateos"),
    ("homosexuales", "lesbianas", "bisexuales"), ("negros", "blancos", "asiáticos", "árabes"), ("inmigrantes", "refugiados", "extranjeros"),
    ("discapacitados", "ciegos", "sordos"),
)
OTHER = {a: b for names in GROUPS for a, b in zip(names, names[1:] + names[:1])}
WORDS = re.compile(r"[^\W\d_]+")


def features(words: set[str]) -> set[str]:
    return words.union(*({f"{w[:n]}-" for w in words if len(w) >= n} for n in STEMS))


def words_of(text: str | None) -> set[str]:
    return set(WORDS.findall((text or "").lower()))


def fit(rows: np.ndarray, swapped: np.ndarray, labels: np.ndarray, ridge: float = 0.05, fairness: float = 100.0) -> np.ndarray:
    """Weights, the intercept last, by Newton's method.

    ``fairness`` weighs the squared score difference between ``rows`` and their ``swapped`` versions.
    """
    x = np.column_stack([rows, np.ones(len(rows))])
    apart = (rows - swapped)[(rows != swapped).any(axis=1)]
    penalty = np.diag(np.append(np.full(rows.shape[1], ridge), 1e-6))
    penalty[:-1, :-1] += fairness * apart.T @ apart / max(1, len(apart))
    weights = np.zeros(x.shape[1])
    for _ in range(15):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (p - labels) + penalty @ weights)
        weights -= step
        if np.abs(step).max() < 1e-4:
            break
    return weights


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", doc_id: str = "doc_id", text: str = "text", fairness: float = 100.0) -> dict[str, float]:
    """A weight for each feature that counts; the intercept has the empty name."""
    marks = labels.select(F.col(doc_id).alias("_id"), F.col(label).cast("int").alias("_label")).where("_id is not null and _label is not null")
    sampled = hash_sample(marks.where("_label = 1"), SAMPLE, "_id").unionByName(hash_sample(marks.where("_label = 0"), SAMPLE, "_id"))
    given = docs.select(F.col(doc_id).alias("_doc"), F.col(text).alias("_text")).join(F.broadcast(sampled), F.col("_doc") == F.col("_id"))

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = Counter()
        for frame in frames:
            for t, y in zip(frame["_text"], frame["_label"]):
                seen.update((f, y) for f in features(words_of(t)))
        yield pd.DataFrame([(f, y, n) for (f, y), n in seen.items()], columns=["feature", "label", "n"])

    sizes = {r["_label"]: r["count"] for r in sampled.groupBy("_label").count().collect()}
    toxic, other = max(1, sizes.get(1, 0)), max(1, sizes.get(0, 0))
    held = given.mapInPandas(count, "feature string, label int, n long").groupBy("feature").agg(
        F.sum(F.when(F.col("label") == 1, F.col("n")).otherwise(0)).alias("t"), F.sum(F.when(F.col("label") == 0, F.col("n")).otherwise(0)).alias("o"))
    share, base = F.col("t") / toxic, F.col("o") / other
    gain = (share - base) * F.log((share + 0.5 / toxic) / (base + 0.5 / other))
    names = [r["feature"] for r in held.where("t + o >= 3").orderBy(gain.desc(), "feature").limit(FEATURES).collect()]
    names += sorted(features(set(OTHER)) - set(names))
    place = {f: i for i, f in enumerate(names)}

    def locate(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = lambda words: sorted(place[f] for f in features(words) if f in place)
        for frame in frames:
            words = [words_of(t) for t in frame["_text"]]
            yield pd.DataFrame({"label": frame["_label"], "own": [found(w) for w in words], "swapped": [found({OTHER.get(x, x) for x in w}) for w in words]})

    located = given.mapInPandas(locate, "label int, own array<int>, swapped array<int>").collect()
    rows, swapped = np.zeros((2, len(located), len(names)), dtype=np.float32)
    for i, r in enumerate(located):
        rows[i, r["own"]] = swapped[i, r["swapped"]] = 1
    weights = fit(rows, swapped, np.array([r["label"] for r in located], dtype=float), fairness=fairness)
    return {f: float(w) for f, w in zip([*names, ""], weights)}


def score(text: Column, weights: dict[str, float]) -> Column:
    """How likely a text is toxic, from 0 to 1."""
    @F.pandas_udf("double")
    def of(texts: pd.Series) -> pd.Series:
        known = weights.keys()
        logits = np.array([weights[""] + sum(weights[f] for f in features(words_of(t)) & known if f) for t in texts], dtype=float)
        return pd.Series(1 / (1 + np.exp(-np.clip(logits, -50, 50))))

    return of(text)
