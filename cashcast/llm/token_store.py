"""A store of token ids: documents compressed one by one with a shared dictionary.

A store is a folder with three tables. ``dictionary`` holds the zstandard dictionary
and its hash. ``blocks`` holds, in ascending order of ids, blocks of documents:
their ids, token counts and ends in ``payload``, which joins their compressed
frames, and the hash of the dictionary they need. ``parts`` says how many tokens
lie in each written part. One document is read by a filter on the first and last
id of blocks, which Parquet's statistics answer, and one frame is decompressed.

The dictionary is trained on the serialized ids of a sample of at most about
``SAMPLE`` documents of at most ``SAMPLE_CHARS`` characters, since it is short
documents that gain by it. It never changes what is read back.

Odd input: a null or empty text holds the end token alone; null ids come first;
documents with equal ids are all stored; an empty table gives an empty store.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cashcast.llm.tables import hash_sample
from cashcast.llm.tokens import encoder, vocabulary

SAMPLE, SAMPLE_CHARS, DICTIONARY_BYTES = 1000, 4096, 1 << 16
#: Documents and compressed bytes of a block, at most about.
BLOCK_DOCUMENTS, BLOCK_BYTES = 512, 1 << 20
LEVEL = 3

BLOCKS = ("part int, first_id long, last_id long, start long, dictionary_hash string, width int, "
          "doc_ids array<long>, n_tokens array<long>, ends array<long>, payload binary")


def train_dictionary(samples: list[bytes]) -> bytes:
    """A dictionary for ``samples``; where they are too few to train on, their last bytes."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:]


def write_store(docs: DataFrame, path: str, end_id: int = 0, tokenizer: str | None = None,
                doc_id: str = "doc_id", text: str = "text") -> None:
    """Tokenise ``docs``, append ``end_id`` to each, and write a store to the new folder ``path``."""
    spark, contents = docs.sparkSession, vocabulary(tokenizer)
    given = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    short = [r["text"] for r in hash_sample(given, SAMPLE).where(F.length("text") <= SAMPLE_CHARS).select("text").collect()]
    dictionary = train_dictionary([ids.tobytes() for ids in encoder(contents).encode(short)])
    digest = xxhash.xxh64_hexdigest(dictionary)
    spark.createDataFrame([(digest, bytearray(dictionary))], "dictionary_hash string, dictionary binary").coalesce(1).write.parquet(f"{path}/dictionary")

    def compress(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tool = zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(dictionary), write_dict_id=False)
        part, start = TaskContext.get().partitionId(), 0
        keys, counts, frames = [], [], []

        def block() -> pd.DataFrame:
            nonlocal start, keys, counts, frames
            ids = [None if pd.isna(k) else int(k) for k in keys]
            row = (part, ids[0], ids[-1], start, digest, width, ids, counts, np.cumsum([len(f) for f in frames]).tolist(), b"".join(frames))
            start += sum(counts)
            keys, counts, frames = [], [], []
            return pd.DataFrame([row], columns=[c.split()[0] for c in BLOCKS.split(", ")]).astype({"first_id": "Int64", "last_id": "Int64"})

        for batch in batches:
            for key, ids in zip(batch["doc_id"], encoder(contents).encode(batch["text"])):
                width = ids.dtype.itemsize
                keys.append(key)
                counts.append(len(ids) + 1)
                frames.append(tool.compress(np.append(ids, ids.dtype.type(end_id)).tobytes()))
                if len(keys) >= BLOCK_DOCUMENTS or sum(map(len, frames[-8:])) >= BLOCK_BYTES:
                    yield block()
        if keys:
            yield block()

    # Ids travel as text since a null would turn whole numbers into floats.
    ordered = given.repartitionByRange("doc_id").sortWithinPartitions("doc_id").withColumn("doc_id", F.col("doc_id").cast("string"))
    ordered.mapInPandas(compress, BLOCKS).write.parquet(f"{path}/blocks")
    ends = F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, b: a + b)
    (spark.read.parquet(f"{path}/blocks").groupBy("part").agg(F.sum(ends).alias("tokens"))
     .coalesce(1).write.parquet(f"{path}/parts"))


def _decoded(blocks: DataFrame, dictionaries: dict[str, bytes]) -> DataFrame:
    """A row for each document of ``blocks``: part, doc_id, start in its part, n_tokens and ids (unsigned 32-bit)."""
    def expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tools = {k: zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(d)) for k, d in dictionaries.items()}
        for batch in batches:
            for r in batch.itertuples():
                ends, counts = np.asarray(r.ends), np.asarray(r.n_tokens)
                frames = (r.payload[a:b] for a, b in zip([0, *ends[:-1]], ends))
                ids = [np.frombuffer(tools[r.dictionary_hash].decompress(f), f"<u{r.width}").astype("<u4").tobytes() for f in frames]
                yield pd.DataFrame({"part": r.part, "doc_id": list(r.doc_ids), "start": r.start + np.cumsum(counts) - counts, "n_tokens": counts, "ids": ids})

    named = blocks.withColumn("doc_ids", F.col("doc_ids").cast("array<string>"))
    return (named.mapInPandas(expand, "part int, doc_id string, start long, n_tokens long, ids binary")
            .withColumn("doc_id", F.col("doc_id").cast("long")))


def _dictionaries(spark: SparkSession, path: str) -> dict[str, bytes]:
    return {r["dictionary_hash"]: bytes(r["dictionary"]) for r in spark.read.parquet(f"{path}/dictionary").collect()}


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """All documents of a store: doc_id, start (tokens of all documents before it), n_tokens and ids."""
    parts = spark.read.parquet(f"{path}/parts")  # one row for each written file
    before = parts.select(F.col("part").alias("_part"), (F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")).alias("before"))
    rows = _decoded(spark.read.parquet(f"{path}/blocks"), _dictionaries(spark, path))
    return rows.join(F.broadcast(before), F.col("part") == F.col("_part")).select(
        "doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids")


def read_document(spark: SparkSession, path: str, doc_id: int) -> list[int] | None:
    """The token ids of one document, from the one block and frame that hold it."""
    blocks = spark.read.parquet(f"{path}/blocks").where((F.col("first_id") <= doc_id) & (F.col("last_id") >= doc_id))
    at = F.array_position("doc_ids", F.lit(doc_id)).cast("int")
    begin = F.when(at > 1, F.element_at("ends", at - 1)).otherwise(0).cast("int")
    row = (blocks.where(at > 0)
           .select("dictionary_hash", "width", F.substring("payload", begin + 1, F.element_at("ends", at).cast("int") - begin).alias("frame")).first())
    if row is None:
        return None
    dictionary = zstandard.ZstdCompressionDict(_dictionaries(spark, path)[row["dictionary_hash"]])
    return np.frombuffer(zstandard.ZstdDecompressor(dict_data=dictionary).decompress(bytes(row["frame"])), f"<u{row['width']}").tolist()
