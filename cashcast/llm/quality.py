"""Quality rules: text statistics, and lines that too many documents of one host share.

A host's menus, notices and footers recur over its pages. A line is boilerplate
for a host once more than ``max_documents`` different texts there hold it. One
document keeps it, the one with the smallest id among those that are neither too
short nor repetitive; all others lose it. A document that mostly consists of such
lines is depleted and rejected. Equal texts count once, so a page that
was crawled many times is not mistaken for boilerplate.

Everything is built-in column expressions. Text statistics are computed inside
each row; only hashes of lines are shuffled.

Odd input: a null text counts as an empty one, a null host is a host of its own,
rows equal in id, host and text get the same verdict, and an empty table gives an
empty result. Other columns of the input are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cashcast.llm.tables import SPACES, lower_ascii, saved, strip_spaces

WINDOW = 5
#: Parts over which the documents holding one very common line are spread.
SALTS = 16


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.translate(text, SPACES, " " * len(SPACES)), " "), "")


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words instead of the text.

    ``n_repeat_words`` counts the words that lie in a window of five words found
    at least twice in the text, its first occurrence included. Windows are compared
    by 64-bit hash; positions are sorted only in texts that repeat a window.
    """
    others = [c for c in docs.columns if c != text]
    lines = F.filter(F.split("_text", "\n"), lambda x: strip_spaces(x) != "")
    measured = (docs.withColumn("_text", F.coalesce(F.col(text), F.lit("")))
                .select(*others,
                        F.transform(_words(F.col("_text")), lambda w: F.xxhash64(w)).alias("_words"),
                        F.length(F.translate("_text", SPACES, "")).cast("long").alias("word_chars"),
                        (F.length("_text") - F.length(F.translate("_text", "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
                        lines.alias("_lines")))
    at = lambda i, k: F.get("_words", i + F.lit(k))
    windows = F.when(F.size("_words") >= WINDOW, F.transform(
        F.sequence(F.lit(0), F.size("_words") - WINDOW), lambda i: F.xxhash64(*(at(i, k) for k in range(WINDOW)))))
    placed = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    twice = lambda p, k: (F.get("_placed", k - 1)["h"] == p["h"]) | (F.get("_placed", k + 1)["h"] == p["h"])
    starts = F.sort_array(F.transform(F.filter("_placed", twice), lambda p: p["i"]))
    covered = F.aggregate("_starts", F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")), lambda s, p: F.struct(
        (s["n"] + F.least(F.lit(WINDOW), p - s["last"])).alias("n"), p.alias("last")), lambda s: s["n"])
    return (measured
            .select(*others, "word_chars", "n_symbols", "_words", F.size("_words").cast("long").alias("n_words"),
                    (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"))
            .withColumn("_windows", windows)
            .withColumn("_placed", F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), placed))
            .withColumn("_starts", starts)
            .select(*others, "n_words", "word_chars", "n_symbols", "n_dup_lines",
                    F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words")))


def line_hashes(text: Column) -> Column:
    """A hash for each line, null for lines without a word."""
    return F.transform(F.split(text, "\n"), lambda x: F.when(strip_spaces(x) != "", F.xxhash64(lower_ascii(strip_spaces(x)))))


def boilerplate_lines(docs: DataFrame, max_documents: int = 50, doc_id: str = "doc_id", text: str = "text",
                      host: str = "source") -> DataFrame:
    """For each document with boilerplate: its key (id, host, hash of its text), and the hashes and lengths of these lines."""
    rows = docs.select(F.col(doc_id).alias("id"), F.col(host).alias("host"), F.coalesce(F.col(text), F.lit("")).alias("t"))
    lines = (rows.select("id", "host", F.xxhash64("t").alias("text_hash"), F.explode(F.array_distinct(F.transform(
                 F.split("t", "\n"), lambda x: lower_ascii(strip_spaces(x))))).alias("line"))
             .where("line != ''")
             .select("id", "host", "text_hash", F.xxhash64("line").alias("line"), F.length("line").alias("chars")))
    common = (lines.groupBy("host", "line").agg(F.count_distinct("text_hash").alias("n"))
              .where(F.col("n") > max_documents)
              .select(F.col("host").alias("_host"), F.col("line").alias("_line"),
                      F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("_salt")))
    salted = lines.withColumn("salt", F.pmod(F.xxhash64("id", "text_hash"), F.lit(SALTS)).cast("int"))
    found = salted.join(common, F.col("host").eqNullSafe(F.col("_host")) & (F.col("line") == F.col("_line")) & (F.col("salt") == F.col("_salt")))
    return found.groupBy("id", "host", "text_hash").agg(F.collect_set(F.struct("line", "chars")).alias("shared"))


def _kept_lines(judged: DataFrame) -> DataFrame:
    """For each document that keeps boilerplate: its key and the hashes of these lines."""
    key = F.struct(F.col("_id").isNull().alias("unnamed"), F.col("_id").alias("id"), F.col("_hash").alias("text_hash"))
    return (judged.where("not base_failed").select(key.alias("key"), F.col("_host").alias("host"), F.explode("shared.line").alias("line"))
            .groupBy("host", "line").agg(F.min("key").alias("first"))
            .groupBy(F.col("first.id").alias("id"), "host", F.col("first.text_hash").alias("text_hash")).agg(F.collect_set("line").alias("keeps")))


def _with(rows: DataFrame, found: DataFrame, how: str = "left") -> DataFrame:
    """``rows`` (_id, _host, _hash and more) with what was ``found`` for each key."""
    return rows.join(found, F.col("_id").eqNullSafe(F.col("id")) & F.col("_host").eqNullSafe(F.col("host"))
                     & (F.col("_hash") == F.col("text_hash")), how)


def _line_chars(text: Column) -> Column:
    """Characters in the different lines of a text."""
    return F.aggregate(F.array_distinct(F.transform(F.split(text, "\n"), lambda x: lower_ascii(strip_spaces(x)))),
                       F.lit(0).cast("long"), lambda n, x: n + F.length(x))


def _base_failed(min_words: int = 10, max_repeat_percent: int = 20) -> Column:
    return (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))


def _verdicts(docs: DataFrame, max_documents: int, max_lost: float, doc_id: str, text: str, host: str) -> DataFrame:
    """The verdict on each document by its key, with the lines it loses.

    Statistics are stored, since a filter on a column of :func:`text_statistics` would be
    moved below it and compute its arrays once for each of their elements.
    """
    clean = F.coalesce(F.col(text), F.lit(""))
    rows = text_statistics(docs.select(F.col(doc_id).alias("_id"), F.col(host).alias("_host"), F.xxhash64(clean).alias("_hash"),
                                       _line_chars(clean).alias("_chars"), F.col(text).alias("_t")), "_t")
    statistics = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    judged = saved(_with(rows, boilerplate_lines(docs, max_documents, doc_id, text, host)).select(
        "_id", "_host", "_hash", "_chars", *statistics, _base_failed().alias("base_failed"), "shared"), "statistics")
    lost = F.when(F.col("keeps").isNull(), F.col("shared")).otherwise(F.filter("shared", lambda x: ~F.array_contains("keeps", x["line"])))
    share = F.coalesce(F.aggregate("_lost.chars", F.lit(0).cast("long"), lambda a, b: a + b) / F.col("_chars"), F.lit(0.0))
    return saved(_with(judged, _kept_lines(judged)).withColumn("_lost", lost).select(
        "_id", "_host", "_hash", *statistics, "base_failed", share.alias("lost_share"), (~F.col("base_failed") & (share <= max_lost)).alias("kept"),
        F.when(F.size("_lost") > 0, F.col("_lost.line")).alias("lost")), "verdicts")


def judge(docs: DataFrame, max_documents: int = 50, max_lost: float = 0.7, doc_id: str = "doc_id",
          text: str = "text", host: str = "source") -> DataFrame:
    """One row per document: its statistics, ``base_failed``, ``lost_share`` and ``kept``.

    A document is kept if it has at least ten words, at most a fifth of them in
    repeated windows, and loses at most ``max_lost`` of its line characters to
    boilerplate.
    """
    verdicts = _verdicts(docs, max_documents, max_lost, doc_id, text, host)
    return verdicts.withColumnRenamed("_id", doc_id).drop("_host", "_hash", "lost")


def apply_rules(docs: DataFrame, max_documents: int = 50, max_lost: float = 0.7, doc_id: str = "doc_id",
                text: str = "text", host: str = "source") -> DataFrame:
    """The documents that :func:`judge` keeps, without their boilerplate lines; all columns stay."""
    verdicts = _verdicts(docs, max_documents, max_lost, doc_id, text, host)
    kept = verdicts.where("kept").select(F.col("_id").alias("id"), F.col("_host").alias("host"), F.col("_hash").alias("text_hash"), "lost")
    whole = F.col("_row")[text]
    rows = docs.select(F.struct(*docs.columns).alias("_row"), F.col(doc_id).alias("_id"), F.col(host).alias("_host"),
                       F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("_hash"))
    lines = F.arrays_zip(F.split(whole, "\n").alias("line"), line_hashes(whole).alias("hash"))
    left = F.array_join(F.transform(F.filter(lines, lambda x: x["hash"].isNull() | ~F.array_contains("lost", x["hash"])), lambda x: x["line"]), "\n")
    new_text = F.when(F.col("lost").isNull(), whole).otherwise(left)
    return (_with(rows, kept.dropDuplicates(["id", "host", "text_hash"]), "inner")
            .select(*(new_text.alias(c) if c == text else F.col("_row")[c].alias(c) for c in docs.columns)))
