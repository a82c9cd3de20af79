import random

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cashcast.llm import packing
from cashcast.llm.tokens import Encoder, vocabulary


def test_cached_encoding_equals_whole_text_encoding():
    rng = random.Random(2)
    texts = [None, "", " ", "\n\n a  b\t\tc \n", "it's  we'll\r\n", "x <|endoftext|>y  <|endoftext|> z", "\x1c a\x1d\x85b　c", "你好   ² ½ _a1"]
    texts += ["".join(rng.choice(["a", "'s", "'", " ", "  ", "\n", "é", "1", "#!", "\xa0", "ab", ".", "_", "…", "²", "ß", "ł"]) for _ in range(rng.randrange(80))) for _ in range(2000)]
    whole = Tokenizer.from_str(vocabulary())
    assert [x.tolist() for x in Encoder(vocabulary()).encode(texts)] == [whole.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_short_texts_with_line_breaks_and_special_tokens_leave_others_alone():
    texts = ["first words", "a\n<|endoftext|>b", "other words follow", "<|endoftext|>", "\n<|endoftext|>\n", "and the last ones"]
    whole, encoder = Tokenizer.from_str(vocabulary()), Encoder(vocabulary())
    expected = [whole.encode(t, add_special_tokens=False).ids for t in texts]
    assert [x.tolist() for x in encoder.encode(texts)] == expected
    assert [x.tolist() for x in encoder.encode(texts[::-1])] == expected[::-1]


def test_fullest_matches_all_subsets():
    rng = random.Random(4)
    for _ in range(200):
        lengths = [rng.randrange(1, 30) for _ in range(rng.randrange(1, 9))]
        counts, room = {x: lengths.count(x) for x in lengths}, rng.randrange(0, 60)
        used = packing.fullest(counts, room)
        best = max(s for s in (sum(x for i, x in enumerate(lengths) if m >> i & 1) for m in range(1 << len(lengths))) if s <= room)
        assert sum(k * n for k, n in used.items()) == best and all(n <= counts[k] for k, n in used.items())


def _check(rows, capacity):
    sequences = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= capacity
    return len(sequences)


def _best_fit_decreasing(lengths, capacity):
    room = []
    for n in sorted(lengths, reverse=True):
        fits = [r for r in room if r >= n]
        if fits:
            room.remove(min(fits))
        room.append((min(fits) if fits else capacity) - n)
    return len(room)


def test_pieces_fill_sequences(spark, monkeypatch):
    monkeypatch.setattr(packing, "BLOCK_ROWS", 40)
    rng = random.Random(9)
    lengths = [rng.randrange(1, 101) for _ in range(900)] + [37] * 400
    df = spark.createDataFrame([(i, 0, n) for i, n in enumerate(lengths)], "doc_id long, piece int, length long")
    rows = packing.pack(df, 100).collect()
    assert len(rows) == len(lengths) and _check(rows, 100) <= _best_fit_decreasing(lengths, 100)


def test_documents_round_trip(spark):
    texts = ["a short text", None, "", "many words " * 500, "a short text"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("length", F.lit("x"))
    rows = packing.pack_documents(df, 128).collect()
    _check(rows, 128)
    whole = Tokenizer.from_str(vocabulary())
    for i, t in enumerate(texts):
        own = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["piece"])
        assert np.concatenate([np.frombuffer(r["ids"], "<u4") for r in own]).tolist() == [*whole.encode(t or "", add_special_tokens=False).ids, 2]
        assert [r["length"] for r in own[1:]] == [128] * (len(own) - 1) and own[-1]["start"] == sum(r["length"] for r in own[:-1])


def test_odd_rows(spark):
    df = spark.createDataFrame([(None, None), (None, "a"), (1, "b"), (1, "b")], "doc_id long, text string")
    rows = packing.pack_documents(df).collect()
    assert sorted(r["doc_id"] or 0 for r in rows) == [0, 0, 1, 1] and _check(rows, 1024) == 1
    assert packing.pack_documents(df.limit(0)).count() == 0
