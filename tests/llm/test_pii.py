"""All personal data here is made up for the tests."""

import random
import re
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from cashcast.llm import pii


@pytest.fixture(scope="module")
def field():
    return pii.train()


def _plain(text):
    """The patterns as they are, without any shortcut."""
    digits = lambda s: re.sub(r"[^0-9]", "", s)
    found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
    found += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 12 <= len(digits(m[0])) <= 19 and pii.luhn(digits(m[0]))]
    found += [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(digits(m[0])) <= 15]
    return sorted(found)


def test_luhn():
    assert pii.luhn("4111111111111111") and not pii.luhn("4111111111111112") and pii.luhn("340000000000009")


def test_patterns_match_plain_search():
    rng = random.Random(1)
    parts = ["a", "b.c", "@", "@", ".", "_", "1", "255.", "007", "12", " ", "-", "+", "+1", "(", ")", "4111111111111111", "é", "%"]
    for _ in range(4000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(25)))
        assert pii.pattern_spans(text) == _plain(text), text


def test_decoding_finds_the_best_path(field):
    rng = np.random.default_rng(0)
    words = [w for run in pii.labelled_runs(pii.EXAMPLES)[0] for w in run]
    runs = [[words[i] for i in rng.integers(0, len(words), n)] for n in (1, 3, 2, 4, 1)]
    score = lambda run, path: sum(field.weights[[field.place[f] for f in w]].sum(axis=0)[k] for w, k in zip(run, path)) + sum(field.pairs[a, b] for a, b in zip(path, path[1:]))
    for run, labels in zip(runs, field.decode(runs)):
        assert np.isclose(score(run, labels.tolist()), max(score(run, p) for p in product(range(len(pii.LABELS)), repeat=len(run))))


def test_field_generalises_beyond_its_examples(field):
    texts = ["call (415) 010-7788 today", 'token = "77de68daecd823babbb58edb1c8e14d7106e83bb" ok', "in 2017 there were 35 of 1,200 left", "version 3.0 of 2018"]
    kinds = [[(pii.KINDS[k], text[a:b]) for a, k, b in spans] for text, spans in zip(texts, pii.tagged_spans(field, texts))]
    assert kinds == [[("phone", "(415) 010-7788")], [("secret", "77de68daecd823babbb58edb1c8e14d7106e83bb")], [], []]


def test_field_finds_named_passwords_national_numbers_and_accounts(field):
    texts = {"My password is Tr0ub4dor&3": ("secret", "Tr0ub4dor&3"), "password: correcthorsebattery": ("secret", "correcthorsebattery"),
             "call 030 1234567 now": ("phone", "030 1234567"), "IBAN DE89 3704 0044 0532 0130 00 please": ("iban", "DE89 3704 0044 0532 0130 00"),
             "Password: optional": None, "the password is 8 letters long": None, "in 1998 1200 people came": None}
    found = [[(pii.KINDS[k], text[a:b]) for a, k, b in spans] for text, spans in zip(texts, pii.tagged_spans(field, list(texts)))]
    assert found == [[x] if x else [] for x in texts.values()]


def test_odd_rows(spark, field):
    texts = [None, "", "1" * 100000, "a" * 100000 + "@", "5 " * 50000, "x@y.zz " * 2000, "é\n+1 (555) 010-9999"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").withColumn("kind", F.lit(1))
    got = {r["doc_id"]: r["found"] for r in df.select("doc_id", pii.personal_data(F.col("text"), field).alias("found")).collect()}
    assert [sum(x["by_pattern"] for x in got[i]) for i in range(7)] == [0, 0, 0, 0, 0, 2000, 1]
    assert (got[6][0]["kind"], got[6][0]["start"], got[6][0]["end"]) == ("phone", 2, 19)
