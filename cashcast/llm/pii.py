"""Personal data in texts: fixed patterns, and a conditional random field for what they miss.

The patterns find e-mail addresses, IP addresses, card numbers that pass the Luhn test
and international phone numbers. A linear-chain conditional random field over the shapes
of words adds phone numbers in national form, bank accounts, keys and passwords, and anything
else that looks like its labelled examples. What patterns found stays; a span of the field that
overlaps it is dropped.

Only words with a digit or an @, and those given as a password, can be personal data here. So
the field reads runs of such words, with the word before them as context. It is trained on the driver from a
small table of examples, and decodes the runs of many texts at once.

Odd input: null and empty texts have no spans. Positions count code points, ends exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from cashcast.llm.pii_examples import EXAMPLES

KINDS = ("email", "ip", "card", "phone", "secret", "iban")
LABELS = ("O", *(f"{p}{k}" for k in KINDS for p in ("B-", "I-")))
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TOLD = re.compile(r"[0-9@]")
WORD = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+")
#: A word without a digit that follows "password:" or the like, in the languages of the examples.
GIVEN = re.compile(r"[:=]\s*+([^\s0-9@]++)(?![0-9@])")
PASSWORD = re.compile(r"(?i)(?:passw(?:or[dt]|d)|passphrase|pwd|contraseña|mot de passe)\s*$")
#: The last word, but for a verb that links it to what follows, as in "my password is".
BEFORE = re.compile(r"([^\W\d_]+)(?:\s+(?:is|was|ist|war|est|es))?[^\w]*$")
EDGES = "\"'`,.;:!?#$%&*<>|[]{}="
#: Runs of words that are decoded together.
TOGETHER = 2048


def _digits(text: str) -> str:
    return "".join(c for c in text if c in "0123456789")


def luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all that the patterns find, in order."""
    spans, last, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            last = domain.end()
            spans.append((start, 0, last))
        at = text.find("@", max(last, at + 1))
    if TOLD.search(text):
        spans += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p[-3:]) < 256 for p in m[0].split("."))]
        spans += [(m.start(), 2, m.end()) for m in CARD.finditer(text) if 12 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
        spans += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(spans)


def word_runs(text: str) -> Iterator[list[tuple[int, int, tuple[str, ...]]]]:
    """Runs of neighbouring words that may be personal data: (start, end, features), without signs at the edges."""
    run, end = [], 0
    words = [(m.start(), m[0]) for m in WORD.finditer(text)]
    named = [(m.start(1), m[1]) for m in GIVEN.finditer(text) if PASSWORD.search(text[max(0, m.start() - 20):m.start()])]
    for at, word in sorted(words + named) if named else words:
        if run and not text[end:at].isspace():
            yield run
            run = []
        end = at + len(word)
        core = word.strip(EDGES)
        # What stands before a colon or an equals sign names the value behind it.
        name, _, value = core.rpartition("=") if "=" in core else core.rpartition(":") if re.match(r"[a-z]+:", core) else ("", "", core)
        value = value.strip(EDGES)
        start = at + word.find(core) + len(core) - len(value) if value else at
        before = BEFORE.search(text[max(0, at - 40):at]) if not name else BEFORE.search(name)
        run.append((start, start + len(value), word_features(value, before[1].lower() if before else "")))
    if run:
        yield run


@lru_cache(100_000)
def word_features(word: str, before: str) -> tuple[str, ...]:
    digits = len(_digits(word))
    shape = re.sub(r"[^\W\d_]+", "a", re.sub(r"[0-9]+", "9", word))
    mixed = len(re.findall(r"(?<=[0-9])[A-Za-z]|(?<=[A-Za-z])[0-9]", word))
    return ("bias", f"shape {shape if len(shape) <= 12 else 'long'}", f"digits {min(digits, 20) if digits < 12 else 12 + (digits > 19)}",
            f"length {min(len(word) // 4, 8)}", f"before {before}", f"mixed {min(mixed, 4)}", f"plain {word.isdigit()}",
            f"mail {'@' in word and bool(DOMAIN.search(word))}", f"luhn {12 <= digits <= 19 and luhn(_digits(word))}")


class Field:
    """A linear-chain conditional random field: label weights for features and for pairs of neighbours."""

    def __init__(self, runs: list[list[tuple[str, ...]]], labels: list[list[int]], rounds: int = 400, ridge: float = 0.02):
        names = sorted({f for run in runs for word in run for f in word})
        self.place = {f: i for i, f in enumerate(names)}
        self.weights = np.zeros((len(names), len(LABELS)))
        self.pairs = np.zeros((len(LABELS), len(LABELS)))
        size = max(map(len, runs))
        x = np.zeros((len(runs), size, len(names)))
        gold = np.zeros((len(runs), size, len(LABELS)))
        for i, (run, tags) in enumerate(zip(runs, labels)):
            for t, (word, tag) in enumerate(zip(run, tags)):
                x[i, t, [self.place[f] for f in word]] = 1
                gold[i, t, tag] = 1
        there = gold.sum(axis=2)
        gold_pairs = np.einsum("ita,itb->ab", gold[:, :-1], gold[:, 1:])
        speed = [np.full_like(self.weights, 1e-8), np.full_like(self.pairs, 1e-8)]
        for _ in range(rounds):
            one, two = self._expected(x @ self.weights, there)
            slopes = (np.einsum("itf,itk->fk", x, gold - one) - ridge * self.weights, gold_pairs - two - ridge * self.pairs)
            for value, slope, past in zip((self.weights, self.pairs), slopes, speed):
                past += slope ** 2
                value += 0.3 * slope / np.sqrt(past)

    def _expected(self, scores: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probabilities of labels, and expected counts of pairs of labels, by the forward-backward algorithm."""
        fold = lambda x, axis: np.log(np.exp(x - x.max(axis=axis, keepdims=True)).sum(axis=axis)) + x.max(axis=axis)
        size = scores.shape[1]
        forward, backward = scores.copy(), np.zeros_like(scores)
        for t in range(1, size):
            forward[:, t] += fold(forward[:, t - 1, :, None] + self.pairs, 1)
            forward[:, t] = np.where(there[:, t, None] > 0, forward[:, t], forward[:, t - 1])
        for t in range(size - 2, -1, -1):
            step = fold(self.pairs + (scores[:, t + 1] + backward[:, t + 1])[:, None, :], 2)
            backward[:, t] = np.where(there[:, t + 1, None] > 0, step, 0)
        total = fold(forward[:, -1], 1)[:, None]
        one = np.exp(forward + backward - total[:, :, None]) * there[:, :, None]
        both = forward[:, :-1, :, None] + self.pairs + (scores + backward)[:, 1:, None, :] - total[:, :, None, None]
        return one, (np.exp(np.minimum(both, 0)) * there[:, 1:, None, None]).sum(axis=(0, 1))

    def decode(self, runs: list[list[tuple[str, ...]]]) -> list[np.ndarray]:
        """The best labels of each run, by the Viterbi algorithm; runs of similar length go together."""
        found: list = [None] * len(runs)
        order = sorted(range(len(runs)), key=lambda i: len(runs[i]))
        rows: dict[tuple[str, ...], np.ndarray] = {}
        for i in range(0, len(order), TOGETHER):
            part = order[i:i + TOGETHER]
            sizes = np.array([len(runs[k]) for k in part])
            scores = np.zeros((len(part), sizes[-1], len(LABELS)))
            for n, k in enumerate(part):
                for t, word in enumerate(runs[k]):
                    if word not in rows:
                        rows[word] = self.weights[[self.place[f] for f in word if f in self.place]].sum(axis=0)
                    scores[n, t] = rows[word]
            best, back = scores[:, 0], []
            for t in range(1, sizes[-1]):
                ways = best[:, :, None] + self.pairs
                back.append(np.where((t < sizes)[:, None], ways.argmax(axis=1), np.arange(len(LABELS))))
                best = np.where((t < sizes)[:, None], ways.max(axis=1) + scores[:, t], best)
            path = [best.argmax(axis=1)]
            for step in reversed(back):
                path.append(step[np.arange(len(part)), path[-1]])
            labels = np.stack(path[::-1], axis=1)
            for n, k in enumerate(part):
                found[k] = labels[n, :sizes[n]]
        return found


def labelled_runs(examples: str) -> tuple[list, list]:
    """The runs of marked-up example lines, and their labels."""
    runs, labels = [], []
    for line in filter(None, examples.split("\n")):
        text, marks = "", []
        for part in re.split(r"(\{\w+ [^}]*\})", line):
            kind, _, value = part[1:-1].partition(" ") if part.startswith("{") else ("", "", part)
            if kind:
                marks.append((len(text), len(text) + len(value), KINDS.index(kind)))
            text += value
        for run in word_runs(text):
            inside = [next(((a, k) for a, b, k in marks if start < b and end > a), None) for start, end, _ in run]
            runs.append([f for _, _, f in run])
            labels.append([0 if x is None else 1 + 2 * x[1] + (i > 0 and inside[i - 1] == x) for i, x in enumerate(inside)])
    return runs, labels


def train(examples: str = EXAMPLES) -> Field:
    return Field(*labelled_runs(examples))


def tagged_spans(field: Field, texts: list[str]) -> list[list[tuple[int, int, int]]]:
    """(start, kind, end) of what the field finds in each text."""
    runs = [(i, run) for i, text in enumerate(texts) for run in word_runs(text)]
    spans: list[list] = [[] for _ in texts]
    for (i, run), labels in zip(runs, field.decode([[f for _, _, f in run] for _, run in runs])):
        before = 0
        for (start, end, _), label in zip(run, labels.tolist()):
            kind = (label - 1) // 2
            if label and label % 2 == 0 and before and (before - 1) // 2 == kind:
                spans[i][-1] = (spans[i][-1][0], kind, end)
            elif label and end > start:
                spans[i].append((start, kind, end))
            before = label
    return spans


def personal_data(text: Column, field: Field) -> Column:
    """An array of (kind, start, end, by_pattern) for each text, in order."""
    @F.pandas_udf("array<struct<kind:string,start:long,end:long,by_pattern:boolean>>")
    def of(texts: pd.Series) -> pd.Series:
        texts = [t or "" for t in texts]
        rows = []
        for text, added in zip(texts, tagged_spans(field, texts)):
            fixed = pattern_spans(text)
            ends, k, new = sorted((a, b) for a, _, b in fixed), 0, []
            for start, kind, end in added:
                while k < len(ends) and ends[k][1] <= start:
                    k += 1
                if k == len(ends) or ends[k][0] >= end:
                    new.append((start, kind, end))
            spans = sorted([(*s, True) for s in fixed] + [(*s, False) for s in new])
            rows.append([{"kind": KINDS[k], "start": a, "end": b, "by_pattern": p} for a, k, b, p in spans])
        return pd.Series(rows)

    return of(text)
