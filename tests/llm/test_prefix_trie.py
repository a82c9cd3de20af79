import hashlib
import re
from collections import defaultdict

import pytest

from cashcast.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string"


def brute_force(rows, others=()):
    """All nodes from whole conversations held in memory."""
    turns = defaultdict(list, {c: [] for c in others})
    for conv, turn, role, text in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    members, ends = defaultdict(list), defaultdict(list)
    for conv, said in turns.items():
        path = tuple(x[2:] for x in sorted(said))
        ends[path].append(conv)
        for d in range(len(path) + 1):
            members[path[:d]].append(conv)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)

    def below(path):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
        found = [below(c) for c in children[path]]
        return sum(x for x, _ in found) or 1, (len(members[path]) - 1) * words + sum(x for _, x in found)

    digest = lambda ids: hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()
    return sorted((min(ids), len(path), min(members[path[:-1]]) if path else -1, len(ids), len(children[path]), *below(path), digest(ends[path]))
                  for path, ids in members.items())


def nodes(found):
    return sorted((r["conv_id"], r["depth"], -1 if r["parent_conv_id"] is None else r["parent_conv_id"], r["n_convs"], r["n_children"], r["n_leaves"], r["saved_tokens"], r["ends_sha256"])
                  for r in found.collect())


# Made-up chat turns: many conversations share beginnings, and a third of them are equal.
def chats(n=600):
    rows = []
    for c in range(n):
        path = [0, 1, 2] if c % 3 == 0 else [c % 2, c % 5, c % 7, c][:1 + c % 4]
        rows += [(c, t, "user" if t % 2 == 0 else "assistant", f"turn {x} of\n this") for t, x in enumerate(path)]
    return rows


@pytest.mark.parametrize("shard_turns", [100_000, 300, 40])
def test_every_node_for_any_number_of_shards(spark, shard_turns):
    rows = chats()
    found = prefix_trie(spark.createDataFrame(rows, SCHEMA), shard_turns=shard_turns)
    assert nodes(found) == brute_force(rows)


def test_odd_turns(spark):
    rows = [(5, None, "user", "a"), (5, 1, None, None), (7, None, "user", "a"), (7, 1, "", ""), (7, 1, "", ""), (8, 2, "us", "era"), (None, 1, "user", "a"),
            (2 ** 40, 0, "user", "long " * 50_000)]
    given = spark.createDataFrame(rows, SCHEMA)
    others = spark.createDataFrame([(9,), (10,), (5,)], "conv_id long")
    assert nodes(prefix_trie(given, others)) == brute_force(rows, [9, 10, 5])
    assert nodes(prefix_trie(given, others, shard_turns=1)) == brute_force(rows, [9, 10, 5])
    assert nodes(prefix_trie(given.where("false"), others)) == brute_force([], [9, 10, 5])
    assert prefix_trie(given.where("false")).count() == 0
