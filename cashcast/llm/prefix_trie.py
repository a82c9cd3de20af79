"""The trie of conversations that begin alike, to compute shared beginnings once.

A node stands for the first turns of one or more conversations. Conversations are
ordered by their turns and dealt to shards by splitters, which are conversations from
a sample. Only a beginning that a splitter has can reach over several shards. These
beginnings form the skeleton, a trie of at most (shards x turns of a conversation) nodes
that every task gets. Each shard reads its sorted conversations once and finishes all
other nodes; of skeleton nodes it gives partial sums, which are added up afterwards.

Equal conversations are told apart by id when they are dealt, so even one that makes up
a third of all rows spreads over shards. A conversation's turns are gathered as digests
of 16 bytes, never as texts.

Odd input: turns are taken in order, a null turn number first and equal numbers by a
digest of role and text; a null role or text is an empty one; rows without a conversation
id are left out; repeated rows are turns of their own; without conversations there is no
node, not even the root.
"""

from __future__ import annotations

import hashlib
import math
from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashcast.llm.tables import hash_sample, saved

DIGEST = 16
#: Turns in a shard, at most and at least, about; sampled conversations per shard; rows and ids that are handed over together.
SHARD_TURNS, LEAST_TURNS, SAMPLED, ROWS_TOGETHER, IDS_TOGETHER = 400_000, 1_000, 50, 10_000, 5_000
ROOT = 0

SHARD_SCHEMA = ("node int, parent_node int, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
                "n_leaves long, saved_tokens long, words long, ends_sha256 string, ends string")
NODE_SCHEMA = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
               "saved_tokens long, ends_sha256 string")
NODE_COLUMNS = [c.split()[0] for c in NODE_SCHEMA.split(", ")]


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: conv_id, path (the digests of its turns in order) and how many words each turn has.

    ``conversations`` may name further conversations, which have no turns.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    turn = F.struct(F.col("turn").isNotNull().alias("numbered"), F.col("turn").alias("turn"), digest.alias("digest"),
                    F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words"))
    told = turns.select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("turn"))
    if conversations is not None:
        told = told.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(None).cast(told.schema["turn"].dataType).alias("turn")))
    ordered = told.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return ordered.select("conv_id", F.unhex(F.array_join("turns.digest", "")).alias("path"), F.col("turns.words").alias("words"))


def digests(path: bytes) -> list[bytes]:
    return [path[i:i + DIGEST] for i in range(0, len(path), DIGEST)]


def skeleton_of(splitters: list[tuple[bytes, int]]) -> dict[tuple[int, bytes], int]:
    """The number of each node that a splitter passes, by its parent's number and its last turn's digest."""
    nodes: dict[tuple[int, bytes], int] = {}
    for path, _ in splitters:
        node = ROOT
        for digest in digests(path):
            node = nodes.setdefault((node, digest), len(nodes) + 1)
    return nodes


class Node:
    """A node of a shard while its conversations pass by; ``number`` is its place in the skeleton, if it has one."""

    __slots__ = ("number", "words", "least", "convs", "children", "leaves", "saved", "ends", "digest", "waiting")

    def __init__(self, number: int | None, words: int):
        self.number, self.words, self.least = number, words, None
        self.convs = self.children = self.leaves = self.saved = 0
        self.ends: list[str] = []         # ids of conversations that end here and are not digested yet
        self.digest = hashlib.sha256()
        self.waiting: list[list] = []     # finished children, which still need this node's smallest conversation

    def add(self, conv_id: int) -> None:
        self.convs += 1
        self.least = conv_id if self.least is None else min(self.least, conv_id)


def _closed(node: Node, parent: Node | None, depth: int) -> list[list]:
    """Rows that are finished now that no more conversations come for ``node``."""
    if node.number is not None:
        above = None if parent is None else parent.number
        return [[node.number, above, node.least, depth, None, node.convs, node.children, node.leaves, node.saved, node.words, None, None]]
    leaves, total = node.leaves or 1, node.saved + (node.convs - 1) * node.words
    node.digest.update(",".join(node.ends).encode())
    row = [None, parent.number, node.least, depth, None, node.convs, node.children, leaves, total, None, node.digest.hexdigest(), None]
    for child in node.waiting:
        child[4] = node.least
    rows = node.waiting
    if parent.number is None:
        parent.waiting.append(row)
    else:
        rows.append(row)
    parent.convs += node.convs
    parent.least = node.least if parent.least is None else min(parent.least, node.least)
    parent.children += 1
    parent.leaves += leaves
    parent.saved += total
    return rows


def shard_nodes(conversations: Iterator[tuple[int, bytes, list[int]]], skeleton: dict[tuple[int, bytes], int]) -> Iterator[list]:
    """The nodes of conversations in the order of path and id; of skeleton nodes, partial sums and the ids that end there."""
    stack, past = [Node(ROOT, 0)], None
    for conv_id, path, words in conversations:
        turns = digests(path)
        past = past or []
        common = next((i for i, (a, b) in enumerate(zip(turns, past)) if a != b), min(len(turns), len(past)))
        while len(stack) > common + 1:
            yield from _ends(stack[-1])
            node = stack.pop()
            yield from _closed(node, stack[-1], len(stack))
        for digest, n in zip(turns[common:], words[common:]):
            above = stack[-1].number
            stack.append(Node(None if above is None else skeleton.get((above, digest)), n))
        node = stack[-1]
        node.add(conv_id)
        node.ends.append(str(conv_id))
        if len(node.ends) >= IDS_TOGETHER:
            yield from _ends(node, more=True)
        past = turns
    while stack and past is not None:
        yield from _ends(stack[-1])
        node = stack.pop()
        yield from _closed(node, stack[-1] if stack else None, len(stack))


def _ends(node: Node, more: bool = False) -> list[list]:
    """Hand over the ids that end at a skeleton node; digest those of other nodes if ``more`` follow."""
    if node.number is None:
        if more:
            node.digest.update((",".join(node.ends) + ",").encode())
            node.ends = []
        return []
    ids, node.ends = node.ends, []
    return [[node.number, None, int(ids[0]), None, None, None, None, None, None, None, None, ",".join(ids)]] if ids else []


def _digested(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A digest for each node over its ids, which come sorted by node and id."""
    node, digest = None, None
    for frame in frames:
        for number, ends in zip(frame["node"].tolist(), frame["ends"]):
            if number != node:
                if node is not None:
                    yield pd.DataFrame({"node": [node], "ends_sha256": [digest.hexdigest()]})
                node, digest = number, hashlib.sha256(ends.encode())
            else:
                digest.update(b"," + ends.encode())
    if node is not None:
        yield pd.DataFrame({"node": [node], "ends_sha256": [digest.hexdigest()]})


def _skeleton_rows(sums: list, ends: dict[int, str]) -> list[tuple]:
    """Finished skeleton nodes: each adds its skeleton children to what the shards gave for it."""
    found = {r["node"]: {**r.asDict(), "leaves": r["n_leaves"], "saved": r["saved_tokens"]} for r in sums}
    for node in sorted(found, reverse=True):  # children have larger numbers than their parents
        own = found[node]
        own["leaves"] = own["leaves"] or 1
        own["saved"] += (own["n_convs"] - 1) * own["words"]
        if node != ROOT:
            above = found[own["parent_node"]]
            above["conv_id"] = own["conv_id"] if above["conv_id"] is None else min(above["conv_id"], own["conv_id"])
            above["n_convs"] += own["n_convs"]
            above["n_children"] += 1
            above["leaves"] += own["leaves"]
            above["saved"] += own["saved"]
    nothing = hashlib.sha256().hexdigest()
    return [(node, r["conv_id"], r["depth"], None if node == ROOT else found[r["parent_node"]]["conv_id"], r["n_convs"], r["n_children"], r["leaves"],
             r["saved"], ends.get(node, nothing)) for node, r in found.items()]


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per node of the trie over ``turns`` (conv_id, turn, role, text).

    ``conv_id`` is the node's smallest conversation, ``depth`` how many turns it stands for, ``n_convs`` the
    conversations that begin with them, ``n_leaves`` the childless nodes at or below it, ``saved_tokens`` the words
    at or below it that need not be read again, and ``ends_sha256`` a digest of the conversations that end there.
    """
    spark = turns.sparkSession
    paths = saved(conversation_paths(turns, conversations), "conversation-paths")
    size = paths.agg(F.count("*").alias("n"), F.sum(F.size("words") + 1).alias("turns")).first()
    all_turns, tasks = size["turns"] or 0, int(spark.conf.get("spark.sql.shuffle.partitions"))
    shards = max(1, math.ceil(all_turns / shard_turns), min(tasks, all_turns // LEAST_TURNS))
    picked = sorted((bytes(r["path"]), r["conv_id"]) for r in
                    hash_sample(paths, SAMPLED * shards, "conv_id", size["n"]).select("path", "conv_id").collect()) if shards > 1 else []
    splitters = [picked[len(picked) * i // shards] for i in range(1, shards)] if picked else []
    skeleton = skeleton_of(splitters)

    @F.pandas_udf("int")
    def shard(path: pd.Series, conv_id: pd.Series) -> pd.Series:
        return pd.Series([bisect_right(splitters, (bytes(p), c)) for p, c in zip(path, conv_id)], dtype="int32")

    def walk(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns, rows = [c.split()[0] for c in SHARD_SCHEMA.split(", ")], []
        given = ((c, bytes(p), w.tolist()) for frame in frames for c, p, w in zip(frame["conv_id"].tolist(), frame["path"], frame["words"]))
        for row in shard_nodes(given, skeleton):
            rows.append(row)
            if len(rows) >= ROWS_TOGETHER:
                yield pd.DataFrame(rows, columns=columns, dtype=object)
                rows = []
        yield pd.DataFrame(rows, columns=columns, dtype=object)

    dealt = paths.repartitionById(shards, shard("path", "conv_id")).sortWithinPartitions("path", "conv_id")
    found = saved(dealt.mapInPandas(walk, SHARD_SCHEMA), "trie-shards")
    sums = found.where("node is not null and ends is null").groupBy("node").agg(
        F.min("parent_node").alias("parent_node"), F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.max("words").alias("words"),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")))
    # A digest reads its ids one after the other, so those of one node pass through one task, in order and never held together.
    ended = (found.where("ends is not null").select("node", "conv_id", "ends").repartition("node").sortWithinPartitions("node", "conv_id")
             .select("node", "ends").mapInPandas(_digested, "node int, ends_sha256 string"))
    upper = spark.createDataFrame(_skeleton_rows(sums.collect(), {r["node"]: r["ends_sha256"] for r in ended.collect()}), f"number int, {NODE_SCHEMA}")
    lower = found.where("node is null").join(F.broadcast(upper.select("number", F.col("conv_id").alias("above"))), F.col("parent_node") == F.col("number"), "left")
    return lower.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above")).select(NODE_COLUMNS).unionByName(upper.select(NODE_COLUMNS))
