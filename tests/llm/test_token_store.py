import random

import numpy as np
from tokenizers import Tokenizer

from cashcast.llm import token_store
from cashcast.llm.tokens import vocabulary


def _store(spark, tmp_path, rows):
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    token_store.write_store(df, str(tmp_path / "store"))
    return token_store.read_store(spark, str(tmp_path / "store"))


def test_store_gives_back_every_document_in_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_store, "BLOCK_DOCUMENTS", 7)
    rng = random.Random(3)
    ids = rng.sample(range(-50, 10**12), 300)
    rows = [(i, " ".join(rng.choice(["the", "cash", "agent", "é", "12"]) for _ in range(rng.randrange(60)))) for i in ids]
    got = sorted(_store(spark, tmp_path, rows).collect(), key=lambda r: r["doc_id"])
    whole, start = Tokenizer.from_str(vocabulary()), 0
    for r, (i, text) in zip(got, sorted(rows), strict=True):
        expected = [*whole.encode(text, add_special_tokens=False).ids, 0]
        assert (r["doc_id"], r["start"], r["n_tokens"], np.frombuffer(r["ids"], "<u4").tolist()) == (i, start, len(expected), expected)
        start += len(expected)
    i, text = rows[17]
    assert token_store.read_document(spark, str(tmp_path / "store"), i) == [*whole.encode(text, add_special_tokens=False).ids, 0]
    assert token_store.read_document(spark, str(tmp_path / "store"), 10**13) is None


def test_odd_rows(spark, tmp_path):
    rows = [(None, None), (None, "a"), (2**60 + 1, ""), (2**60 + 1, "b"), (5, "long text " * 40000)]
    got = _store(spark, tmp_path, rows).collect()
    assert sorted((r["doc_id"] or 0) for r in got) == [0, 0, 5, 2**60 + 1, 2**60 + 1]
    assert max(r["n_tokens"] for r in got) > 40000 and len({r["start"] for r in got}) == 5
    assert _store(spark, tmp_path / "none", []).count() == 0
