"""The jobs over a landed table against plain Python. All texts and personal data are made up for the tests."""

import os
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from cashcast.llm import jobs, pii

SPACE = " \t\n\x0b\x0c\r"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    prose = lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randrange(1, 7))) for _ in range(n))
    shared = [f"Shared line {i} that many pages carry" for i in range(3)]
    out = [f"{prose(rng.randrange(5, 60))}\n{rng.choice(shared)}\n{prose(rng.randrange(1, 30))}" for _ in range(60)]
    out += out[:8] + [out[9] + " more", out[10].upper(), "\t" + shared[0].upper() + "\r\nrest", prose(3000), "x " * 2500]
    out += ["mail a.b@mail.example.com or +1 (555) 010-9999, 10.1.2.3", "card 4111 1111 1111 1111 é é", None, "", " \n\n ", "one", "é\nÉ\n# $ |\né"]
    return {i * 3 + 1: t for i, t in enumerate(out)}


@pytest.fixture(scope="module")
def landed(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("landed"))
    rows = [(i, t, "en", f"s{i % 2}", len(t or "")) for i, t in texts.items()]
    random.Random(9).shuffle(rows)
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{path}/documents.parquet")
    return path


@pytest.fixture(scope="module")
def ids(texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in texts.items()}


def _checksum(part):
    return crc32(np.array(part, dtype="<u4").tobytes())


def test_packed_pieces_hold_all_tokens_without_gaps(spark, landed, ids):
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in jobs.pack_sequences(spark, landed).collect():
        pieces[r["doc_id"]].append((r["piece"], r["start"], r["length"], r["ids_crc32"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert set(pieces) == set(ids)
    for doc, found in pieces.items():
        whole, at = ids[doc] + [2], 0
        for n, (piece, start, length, checksum) in enumerate(sorted(found)):
            assert (piece, start, checksum) == (n, at, _checksum(whole[at:at + length]))
            assert length == 1024 or n == 0 or len(whole) <= 1024
            at += length
        assert at == len(whole) and len(found) == -(-len(whole) // 1024)
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 1024
    assert len(sequences) <= -(-sum(len(x) + 1 for x in ids.values()) // 1024) + 1


def test_shards_are_even_and_slots_gapless(spark, landed, texts):
    slots = defaultdict(list)
    for r in jobs.assign_shards(spark, landed).collect():
        raw = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"], r["law"], r["grown_shard"]) == (len(raw) + 1, crc32(raw), "rows", None)
        slots[r["shard"]].append(r["slot"])
    assert set(slots) == set(range(16)) and sum(map(len, slots.values())) == len(texts)
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_stored_tokens_read_back(spark, landed, ids):
    want, start = [], 0
    for doc in sorted(ids):
        whole = ids[doc] + [0]
        want.append((doc, start, len(whole), _checksum(whole)))
        start += len(whole)
    assert sorted(map(tuple, jobs.store_token_ids(spark, landed).collect())) == want


def test_near_duplicates_link_as_in_all_pairs(spark, landed, texts):
    def fingerprint(text):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        parts = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(p.encode(), seed=42) for p in parts]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints, group = {i: fingerprint(t) for i, t in texts.items()}, {i: i for i in texts}
    for _ in texts:
        new = {i: min(group[j] for j in texts if (prints[i] ^ prints[j]).bit_count() <= 2) for i in texts}
        if new == group:
            break
        group = new
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in jobs.group_near_duplicates(spark, landed).collect()}
    assert got == {i: (f"{prints[i]:016x}", group[i]) for i in texts}


def test_repeated_lines_stay_in_the_last_document(spark, landed, texts):
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(SPACE))
    holders = defaultdict(set)
    for i, t in texts.items():
        for line in (t or "").split("\n"):
            holders[key(line)].add(i)
    want = {}
    for i, t in texts.items():
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == i]
        want[i] = (len(lines), len(lines) - len(kept), sha256("\n".join(kept).encode()).hexdigest())
    assert sum(n for _, n, _ in want.values()) > 50
    assert {r[0]: tuple(r)[1:4] for r in jobs.drop_repeated_lines(spark, landed).collect()} == want


def test_text_statistics_and_base_rules(spark, landed, texts):
    for r in jobs.judge_quality(spark, landed).collect():
        text = texts[r["doc_id"]] or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        repeated = len({i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)})
        failed = len(words) < 10 or 100 * repeated > 20 * len(words)
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"], r["base_failed"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeated, failed)
        assert not (failed and r["kept"])


def test_digest_of_personal_data(spark, landed, texts):
    for r in jobs.find_personal_data(spark, landed).collect():
        found = pii.pattern_spans(texts[r["doc_id"]] or "")
        listed = [f"{pii.KINDS[k]}:{a}:{b}" for a, k, b in found]
        assert [r[f"n_{k}"] for k in pii.KINDS[:4]] == [sum(x[1] == k for x in found) for k in range(4)]
        assert r["base_sha256"] == sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(r["spans"].split(",")) | {""}
