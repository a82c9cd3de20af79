"""Document quality from the quality of its lines.

A good page may carry a menu, and a poor one a clean sentence, so a linear-chain
conditional random field labels every line good or bad. It sees how long a line is,
what signs, capitals and repeated words it holds, the same of the lines before and
after it, and which labels follow each other. A document's quality is the mean of its
lines' chances to be good, weighted by their length, brought to the scale of the labels.

Labels are given for whole documents. Each line of a labelled document first takes its
label; the field learns from them which lines deserve it.

The fit uses a sample: about ``SAMPLE`` good and as many poor labelled documents, with
all their lines.

Odd input: a null text, and one without a word, scores as a single empty line;
unlabelled rows are ignored; with labels of one kind alone, or none, all texts score alike.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cashcast.llm.tables import hash_sample

SAMPLE, ROUNDS = 2000, 80
SHARES = (0.0, 0.01, 0.03, 0.06, 0.1, 0.2, 0.4, 0.6, 0.8, 0.95)
CAPITALS, DIGITS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789"
MARKS, SIGNS = b".,;:!?'\"()-", b"#$%&*+/<=>@[\\]^_`{|}~"
#: Traits of a line, and the levels that each can take.
TRAITS, LEVELS = 9, 16
NO_LINE = TRAITS * LEVELS


def traits(line: bytes, seen: set[bytes]) -> list[int]:
    """The level of each trait of a line that follows the lines ``seen``."""
    words = line.split()
    share = lambda signs: bisect_left(SHARES, (len(line) - len(line.translate(None, signs))) / max(len(line), 1))
    levels = [min(len(line).bit_length(), LEVELS - 1), min(len(words).bit_length(), LEVELS - 1), share(CAPITALS), share(DIGITS), share(MARKS), share(SIGNS),
              bisect_left(SHARES, len(set(words)) / max(len(words), 1)), int(line.rstrip()[-1:] in b".!?:;\""), int(line in seen)]
    return [i * LEVELS + level for i, level in enumerate(levels)]


def described(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The traits and the length of each line of a text."""
    rows, seen = [], set()
    lines = (text or "").encode().split(b"\n")
    for line in lines:
        rows.append(traits(line, seen))
        if line:
            seen.add(line)
    return np.array(rows, dtype=np.uint8), np.fromiter(map(len, lines), dtype=np.int64, count=len(lines))


def with_neighbours(rows: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Each line's traits, then those of the line before and after it in its document.

    ``rows`` holds the lines of all documents in turn, ``sizes`` how many each has.
    """
    ends = np.cumsum(sizes)
    before, after = np.full((2, len(rows), TRAITS), NO_LINE)
    before[1:], after[:-1] = rows[:-1], rows[1:]
    before[ends - sizes], after[ends - 1] = NO_LINE, NO_LINE
    return np.hstack([rows.astype(np.int64), before + NO_LINE + 1, after + 2 * (NO_LINE + 1)])


def chances(odds: np.ndarray, sizes: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How likely each line is good, and how often each pair of labels is expected.

    The forward-backward algorithm with log-odds of good against bad, a step of all
    documents at a time. ``odds`` are those of each line by itself, ``pairs`` the
    weights of (label, next label).
    """
    order = np.argsort(-sizes, kind="stable")
    starts, falling = (np.cumsum(sizes) - sizes)[order], -sizes[order]
    forward, backward = odds.copy(), np.zeros_like(odds)
    steps = [starts[:np.searchsorted(falling, -t)] + t for t in range(1, int(sizes.max(initial=1)))]
    for at in steps:
        past = forward[at - 1]
        forward[at] += np.logaddexp(pairs[0, 1], past + pairs[1, 1]) - np.logaddexp(pairs[0, 0], past + pairs[1, 0])
    for at in reversed(steps):
        rest = odds[at] + backward[at]
        backward[at - 1] = np.logaddexp(pairs[1, 0], rest + pairs[1, 1]) - np.logaddexp(pairs[0, 0], rest + pairs[0, 1])
    later = np.concatenate(steps) if steps else np.zeros(0, dtype=np.int64)
    both = pairs[:, :, None] + np.array([0, 1])[:, None, None] * forward[later - 1] + np.array([0, 1])[None, :, None] * (odds + backward)[later]
    both = np.exp(both - both.max(axis=(0, 1), initial=-np.inf))
    return logistic(forward + backward), (both / both.sum(axis=(0, 1))).sum(axis=2)


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def weighted_mean(good: np.ndarray, chars: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Log-odds of the mean chance of each document's lines, by length."""
    starts = np.cumsum(sizes) - sizes
    mean = np.add.reduceat(good * (chars + 1), starts) / np.add.reduceat(chars + 1, starts)
    return np.log(np.clip(mean, 1e-6, 1)) - np.log(np.clip(1 - mean, 1e-6, 1))


@dataclass(frozen=True)
class LineField:
    """Weights of traits and of pairs of labels, and the scale that brings means to labels."""

    weights: np.ndarray
    pairs: np.ndarray
    slope: float
    shift: float

    def score(self, documents: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        if not documents:
            return np.zeros(0)
        sizes = np.array([len(chars) for _, chars in documents])
        found = with_neighbours(np.concatenate([rows for rows, _ in documents]), sizes)
        good, _ = chances(self.weights[found].sum(axis=1), sizes, self.pairs)
        return logistic(self.slope * weighted_mean(good, np.concatenate([chars for _, chars in documents]), sizes) + self.shift)


def fit(documents: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, ridge: float = 1.0) -> LineField:
    """The field that makes the labels of the documents' lines likeliest."""
    if len(set(labels.tolist())) < 2:
        share = 0.5 if not len(labels) else float(labels[0])
        return LineField(np.zeros(3 * (NO_LINE + 1)), np.zeros((2, 2)), 0.0, 8 * (2 * share - 1))
    sizes = np.array([len(chars) for _, chars in documents])
    found = with_neighbours(np.concatenate([rows for rows, _ in documents]), sizes)
    gold = np.repeat(labels.astype(float), sizes)
    weights, pairs = np.zeros(3 * (NO_LINE + 1)), np.zeros((2, 2))
    # Labels never change inside a labelled document, so all its pairs are of one kind.
    gold_pairs = np.diag([((sizes - 1) * (labels == k)).sum() for k in (0, 1)]).astype(float)
    past = np.full(weights.shape, 1e-8), np.full(pairs.shape, 1e-8)
    for _ in range(ROUNDS):
        good, expected = chances(weights[found].sum(axis=1), sizes, pairs)
        slopes = (np.bincount(found.ravel(), np.repeat(gold - good, found.shape[1]), len(weights)) - ridge * weights, gold_pairs - expected - ridge * pairs)
        for value, slope, total in zip((weights, pairs), slopes, past):
            total += slope ** 2
            value += 0.2 * slope / np.sqrt(total)
    good, _ = chances(weights[found].sum(axis=1), sizes, pairs)
    x = np.column_stack([weighted_mean(good, np.concatenate([chars for _, chars in documents]), sizes), np.ones(len(labels))])
    scale = np.zeros(2)
    for _ in range(30):
        p = logistic(x @ scale)
        scale += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(2), x.T @ (labels - p) - scale)
    return LineField(weights, pairs, float(scale[0]), float(scale[1]))


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", doc_id: str = "doc_id", text: str = "text") -> LineField:
    marks = labels.select(F.col(doc_id).alias("_id"), F.col(label).cast("int").alias("_label")).where("_id is not null and _label is not null")
    sampled = hash_sample(marks.where("_label = 1"), SAMPLE, "_id").unionByName(hash_sample(marks.where("_label = 0"), SAMPLE, "_id"))
    given = docs.select(F.col(doc_id).alias("_doc"), F.col(text).alias("_text")).join(F.broadcast(sampled), F.col("_doc") == F.col("_id"))

    def describe(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            lines = [described(t) for t in frame["_text"]]
            yield pd.DataFrame({"id": frame["_doc"].astype(str), "label": frame["_label"], "rows": [rows.tobytes() for rows, _ in lines],
                                "chars": [chars.tobytes() for _, chars in lines]})

    # Sorted, so that the fit does not depend on the order in which tasks end.
    found = sorted(given.mapInPandas(describe, "id string, label int, rows binary, chars binary").collect())
    documents = [(np.frombuffer(r["rows"], np.uint8).reshape(-1, TRAITS), np.frombuffer(r["chars"], np.int64)) for r in found]
    return fit(documents, np.array([r["label"] for r in found]))


def score(text: Column, field: LineField) -> Column:
    """How likely a document is good, from 0 to 1."""
    @F.pandas_udf("double")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(field.score([described(t) for t in texts]))

    return of(text)
