"""Jobs over the landed ``documents``, ``benchmark`` and ``labels`` tables: each takes (spark, data_dir)."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cashcast.llm import decontaminate, filter_audit, language, line_quality, lines, packing, pii, quality, sharding, simhash, token_store, toxicity
from cashcast.llm.tables import documents, saved
from cashcast.session import ensure_checkpoint_dir


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each tokenised document lies in sequences of 1024 tokens."""
    pieces = packing.token_pieces(documents(spark, data_dir), 1024, end_id=2)
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(saved(digests, "pieces"), 1024)


def assign_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document in a reproducible shuffle into 16 shards of equal row counts."""
    text = F.coalesce("text", F.lit(""))
    sized = documents(spark, data_dir).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = sharding.shard(sized, 16, keys=("doc_id", "text_crc32"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold an item of the benchmark, with the item and how much of it they hold."""
    return decontaminate.find_leaks(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def _fold(parts: int) -> Column:
    """The part, of so many, that a document belongs to by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of what patterns find, and all spans."""
    found = documents(spark, data_dir).select("doc_id", pii.personal_data(F.col("text"), pii.train()).alias("found"))
    fixed = F.filter("found", lambda x: x["by_pattern"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    count = lambda kind: F.size(F.filter(fixed, lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, ("email", "ip", "card", "phone")), F.sha2(listed(fixed).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("found")).alias("spans"))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = documents(spark, data_dir)
    found = language.predict(F.col("text"), language.labelled_samples(docs.where(_fold(4) != 2)))
    return docs.select("doc_id", (_fold(4) == 2).alias("held_out"), found.alias("found")).select("doc_id", "held_out", "found.*")


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic every document is, learned from two thirds of the labels."""
    docs = documents(spark, data_dir)
    weights = toxicity.train(docs, spark.read.parquet(f"{data_dir}/labels.parquet").where(_fold(3) != 1))
    scored = docs.select("doc_id", (_fold(3) == 1).alias("held_out"), toxicity.score(F.col("text"), weights).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near-duplicates it belongs to."""
    groups = simhash.near_duplicates(documents(spark, data_dir), shingle=3, radius=2)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def drop_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines every document loses to line deduplication, and a digest of what is left."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    kept = lines.drop_repeated_lines(lines.build_index(docs, min_chars=20, min_documents=3), docs)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))


def store_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store and describe what it gives back."""
    path = f"{ensure_checkpoint_dir(spark)}/token-store-{uuid.uuid4().hex}"
    token_store.write_store(documents(spark, data_dir), path, end_id=0)
    return token_store.read_store(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and the quality verdict of every document."""
    return quality.judge(documents(spark, data_dir))


def score_line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How good every document's lines are, learned from four fifths of the labels."""
    docs = documents(spark, data_dir)
    field = line_quality.train(docs, spark.read.parquet(f"{data_dir}/labels.parquet").where(_fold(5) != 0))
    scored = docs.select("doc_id", (_fold(5) == 0).alias("held_out"), line_quality.score(F.col("text"), field).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def audit_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five filters remove from each source, alone and in every order, with the good and toxic documents lost."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    marks = labels.groupBy(F.col("doc_id").alias("_id")).agg(*(F.coalesce(F.max(c) == 1, F.lit(False)).alias(name) for c, name in (("quality", "good"), ("toxic", "toxic"))))
    flags = filter_audit.failures(documents(spark, data_dir)).join(marks, F.col("doc_id") == F.col("_id"), "left")
    report = filter_audit.audit(flags, [*filter_audit.TEXT_FILTERS, filter_audit.COPY_FILTER], ["good", "toxic"])
    return report.select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
