"""Language identification by cross-parsing.

For each language, a suffix automaton of labelled text knows all of that text's
substrings. A new text is cut into phrases, each the longest one that the language's
text contains; a language close to the text needs few phrases. Phrases are counted
per character, and the language with the fewest wins.

An automaton follows a text in single steps through a table, so numpy parses many
pieces of texts in all languages side by side. Texts are cut into pieces of
``PIECE`` characters for this, which costs each language the same extra phrase.

The automata are built from a sample of about ``SAMPLE`` passages of each language. Labelled
texts are cut into passages of ``PASSAGE`` characters from start to end, and a hash picks
among all of these, so every part of every text counts alike, however long the text is.
Only letters count, without case.

Odd input: a null text or one without a letter is ``und`` with score 0; letters that
no language has seen are phrases of their own; without any labelled text all are
``und``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE, PASSAGE = 600, 60
PIECE = 256
#: Pieces that are parsed side by side.
TOGETHER = 4096
LETTERS = re.compile(r"[^\W\d_]+")


def plain(text: str | None) -> str:
    """The words of a text in lower case, each with a space after it."""
    # The pattern also takes signs such as ½, which are no letters.
    words = [w for w in LETTERS.findall((text or "").lower()) if w.isalpha() or any(map(str.isalpha, w))]
    return " ".join(words) + " " if words else ""


def suffix_automaton(text: str) -> list[dict[str, int]]:
    """The transitions of each state; every path from state 0 spells a substring of ``text``."""
    edges, link, longest, last = [{}], [-1], [0], 0
    for c in text:
        new = len(edges)
        edges.append({})
        link.append(0)
        longest.append(longest[last] + 1)
        at = last
        while at != -1 and c not in edges[at]:
            edges[at][c] = new
            at = link[at]
        if at != -1:
            to = edges[at][c]
            if longest[to] > longest[at] + 1:
                copy = len(edges)
                edges.append(dict(edges[to]))
                link.append(link[to])
                longest.append(longest[at] + 1)
                link[to] = copy
                while at != -1 and edges[at].get(c) == to:
                    edges[at][c] = copy
                    at = link[at]
                to = copy
            link[new] = to
        last = new
    return edges


class Parser:
    """Counts the phrases of texts in each language of ``samples``."""

    def __init__(self, samples: dict[str, str]):
        self.languages = sorted(samples)
        letters = sorted(set("".join(samples.values())))
        self.width = len(letters) + 2  # code 0: a letter that no sample has; the last code: padding
        self.codes = np.zeros(0x110000, dtype=np.int16)
        self.codes[[ord(c) for c in letters]] = np.arange(1, len(letters) + 1)
        tables, offset, roots = [], 0, []
        for language in self.languages:
            edges = suffix_automaton(samples[language])
            table = np.full((len(edges), self.width), -1, dtype=np.int32)
            for state, row in enumerate(edges):
                for c, to in row.items():
                    table[state, self.codes[ord(c)]] = to + offset
            table[:, -1] = np.arange(len(edges)) + offset
            tables.append(table)
            roots.append(offset)
            offset += len(edges)
        self.end = offset  # a state that no letter leaves: before the first phrase, and after a letter that starts none
        table = np.concatenate([*tables, np.full((1, self.width), -1, dtype=np.int32)])
        table[-1, -1] = self.end
        self.starts = np.where(table[roots] < 0, self.end, table[roots]).astype(np.int32)
        self.table = table.ravel()

    def phrases(self, texts: list[str]) -> np.ndarray:
        """For each of ``texts`` (as :func:`plain` has them), a count for each language."""
        pieces = np.array([-(-len(t) // PIECE) for t in texts])
        codes = np.full(int(pieces.sum()) * PIECE, self.width - 1, dtype=np.int16)
        starts = (np.cumsum(pieces) - pieces) * PIECE
        for t, start in zip(texts, starts.tolist()):
            codes[start:start + len(t)] = self.codes[np.frombuffer(t.encode("utf-32-le"), dtype=np.uint32)]
        codes = codes.reshape(-1, PIECE)
        counts = np.zeros((len(codes), len(self.languages)), dtype=np.int64)
        for i in range(0, len(codes), TOGETHER):
            part = np.ascontiguousarray(codes[i:i + TOGETHER].T)
            state = np.full((len(self.languages), part.shape[1]), self.end, dtype=np.int32)
            count = np.zeros(state.shape, dtype=np.int32)
            for code in part:
                after = self.table[state * self.width + code]
                ended = after < 0
                count += ended
                state = np.where(ended, self.starts[:, code], after)
            counts[i:i + TOGETHER] = count.T
        total = np.zeros((len(texts), len(self.languages)), dtype=np.int64)
        np.add.at(total, np.repeat(np.arange(len(texts)), pieces), counts)
        return total


def labelled_samples(labelled: DataFrame, text: str = "text", lang: str = "lang", doc_id: str = "doc_id") -> dict[str, str]:
    """Passages of each language, picked by a hash of their document's id and their place in it."""
    given = labelled.select(F.col(doc_id).alias("id"), F.col(lang).alias("lang"), F.col(text).alias("text")).where("lang is not null and text is not null")
    passages = F.ceil(F.length("text") / PASSAGE).cast("int")
    sizes = {r["lang"]: r["n"] for r in given.groupBy("lang").agg(F.sum(passages).alias("n")).collect() if r["n"]}
    if not sizes:
        return {}
    limit = reduce(lambda c, x: c.when(F.col("lang") == x[0], int(min(1.0, SAMPLE / x[1]) * (1 << 40))), sizes.items(), F.when(F.lit(False), 0))
    places = F.filter(F.sequence(F.lit(0), passages - 1), lambda i: F.pmod(F.xxhash64("id", i, F.lit("language")), F.lit(1 << 40)) < limit)
    picked = given.where(passages > 0).select("lang", F.transform(places, lambda i: F.substring("text", i * PASSAGE + 1, F.lit(PASSAGE))).alias("passages"))
    samples = dict.fromkeys(sizes, "")
    for r in picked.where(F.size("passages") > 0).collect():
        samples[r["lang"]] += "".join(map(plain, r["passages"]))
    return {k: v for k, v in samples.items() if v}


def predict(text: Column, samples: dict[str, str]) -> Column:
    """A struct of ``lang_pred`` and ``score``: one minus the phrases needed over those that the runner-up needs."""
    @F.pandas_udf("lang_pred string, score double")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        parser = Parser(samples) if samples else None
        for batch in batches:
            names, scores = np.full(len(batch), "und", dtype=object), np.zeros(len(batch))
            for i in range(0, len(batch), 256):
                texts = [plain(t) for t in batch.iloc[i:i + 256]]
                told = np.flatnonzero([bool(t) for t in texts])
                if parser and len(told):
                    counts = parser.phrases([texts[k] for k in told])
                    order = np.sort(counts, axis=1)
                    names[i + told] = np.array(parser.languages, dtype=object)[counts.argmin(axis=1)]
                    scores[i + told] = 1 - order[:, 0] / order[:, 1] if len(parser.languages) > 1 else 1.0
            yield pd.DataFrame({"lang_pred": names, "score": scores})

    return of(text)
