"""Statement-line operators: parsing, de-duplication, classification and audits.

Lines are read as text. A line repeated with the same (agent_id, row_seq) is a
re-delivered copy and counts once. Money is read strictly (see
:mod:`cashcast.functions.money`); the day is the first ten characters as an
ISO date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashcast.functions.classify import category_of_upper_cased, legacy_transaction_type, upper_cased
from cashcast.functions.dates import statement_day
from cashcast.functions.money import (MONEY_TYPE, is_blank, is_plain_decimal, lenient_money,
                                      strict_money, strict_money_or_zero)
from cashcast.operators.joins import maybe_broadcast

KEYS = ["agent_id"]
AGENT_CONTEXT = ["provider", "settlement_account", "wallet_account"]


def distinct_lines(lines: DataFrame, keys: list[str] = KEYS) -> DataFrame:
    """One row per (keys, row_seq); copies hash-spread on the full key, never per agent."""
    return lines.dropDuplicates([*keys, "row_seq"])


def with_amounts(lines: DataFrame) -> DataFrame:
    """Add decimal ``debit``/``credit`` (strict, missing as 0), ``balance`` (strict, else
    null), the ``day`` and the ``is_reversal`` flag."""
    return lines.withColumns({
        "debit": strict_money_or_zero("Debit"),
        "credit": strict_money_or_zero("Credit"),
        "balance": strict_money("Balance"),
        "day": statement_day("TransactionDate"),
        "is_reversal": F.coalesce(F.upper(F.col("Reference")).contains("RVSL"), F.lit(False)),
    })


def valid_lines(parsed: DataFrame) -> DataFrame:
    """Lines with a valid day and money on at least one side."""
    return parsed.where(F.col("day").isNotNull() & ~((F.col("debit") == 0) & (F.col("credit") == 0)))


def dedupe_keep_reversals(valid: DataFrame, keys: list[str] = KEYS) -> DataFrame:
    """Keep the first line (lowest row_seq) of each (keys, Reference, debit, credit)
    over the whole statement, and every reversal line.

    One partial + final aggregate, so lines are shuffled once and a heavily repeated
    key never gathers in one task. Reversals are told apart by their row_seq. Null
    references match each other. Lines must be distinct in (keys, row_seq).
    """
    same = [*keys, "Reference", "debit", "credit", "is_reversal"]
    carried = [c for c in valid.columns if c not in (*same, "row_seq")]
    return (valid.groupBy(*same, F.when(F.col("is_reversal"), F.col("row_seq")).alias("_reversal"))
            .agg(F.min("row_seq").alias("row_seq"), *[F.min_by(c, "row_seq").alias(c) for c in carried])
            .select(*valid.columns))


def with_agent_context(lines: DataFrame, agents: DataFrame | None) -> DataFrame:
    """Attach the agent's provider and accounts (null when the agent is unknown)."""
    if agents is None:
        return lines.withColumns({c: F.lit(None).cast("string") for c in AGENT_CONTEXT})
    ctx = agents.select("agent_id", *AGENT_CONTEXT).dropDuplicates(["agent_id"])
    return lines.join(maybe_broadcast(ctx), "agent_id", "left")


def with_category(lines: DataFrame, agents: DataFrame | None) -> DataFrame:
    """Add ``category`` (one of eleven) from narration, reference, amounts and the agent."""
    ctx = with_agent_context(lines, agents).withColumns(
        {"_narration": upper_cased("Narration"), "_reference": upper_cased("Reference")})
    return ctx.withColumn("category", category_of_upper_cased(
        "_narration", "_reference", "debit", "credit", "provider", "settlement_account", "wallet_account")
    ).drop("_narration", "_reference")


def classify_transactions(lines: DataFrame, agents: DataFrame | None, keys: list[str] = KEYS) -> DataFrame:
    """Category of every distinct line, before any filtering."""
    parsed = with_amounts(distinct_lines(lines, keys))
    return with_category(parsed, agents).select(*keys, "row_seq", "category")


def dedupe_report(lines: DataFrame, keys: list[str] = KEYS) -> DataFrame:
    """The lines kept by :func:`dedupe_keep_reversals`, with their key values."""
    kept = dedupe_keep_reversals(valid_lines(with_amounts(distinct_lines(lines, keys))), keys)
    return kept.select(*keys, "row_seq", "Reference",
                       F.col("debit").cast("double").alias("Debit"),
                       F.col("credit").cast("double").alias("Credit"),
                       "is_reversal")


def legacy_types(lines: DataFrame, keys: list[str] = KEYS) -> DataFrame:
    return (distinct_lines(lines, keys)
            .select(*keys, "row_seq", legacy_transaction_type("Narration").alias("transaction_type")))


def statement_quality_report(lines: DataFrame, keys: list[str] = KEYS) -> DataFrame:
    """Per agent: how many lines are copies, undated, empty, de-duplicated or unparsed.

    bad_date + zero_amount + duplicate_dropped + kept = lines.
    """
    totals = lines.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))
    parsed = with_amounts(distinct_lines(lines, keys))
    dated = F.col("day").isNotNull()
    zero = (F.col("debit") == 0) & (F.col("credit") == 0)

    def unparsed(c):
        return ~is_blank(c) & ~is_plain_decimal(c)

    per_line = parsed.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(dated & ~zero).alias("_valid"),
        F.count_if(~dated).alias("bad_date"),
        F.count_if(dated & zero).alias("zero_amount"),
        F.count_if(unparsed("Debit") | unparsed("Credit")).alias("unparsed_amount"),
        F.count_if(~is_plain_decimal("Balance")).alias("missing_balance"),
    )
    kept = (dedupe_keep_reversals(valid_lines(parsed), keys).groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("_kept")))
    out = (totals.join(per_line, keys, "left").join(kept, keys, "left")
           .withColumn("duplicate_dropped", F.coalesce(F.col("_valid"), F.lit(0)) - F.coalesce(F.col("_kept"), F.lit(0))))
    return out.select(
        *keys, "row_count", "lines", (F.col("row_count") - F.col("lines")).alias("repeated_rows"),
        "bad_date", "zero_amount", F.col("duplicate_dropped").cast("bigint").alias("duplicate_dropped"),
        "unparsed_amount", "missing_balance")


def amount_parse_audit(lines: DataFrame, keys: list[str] = KEYS) -> DataFrame:
    """Per agent: money fields the strict reading zeroes, and what lenient reading recovers.

    Over distinct lines and the two fields Debit and Credit: a field is zeroed
    when it is neither blank nor a plain decimal, and recovered when removing
    ',' and '₦' makes it one. recovered_fields <= strict_zeroed_fields.
    """
    parsed = distinct_lines(lines, keys)

    def zeroed(c):
        return (~is_plain_decimal(c) & ~is_blank(c)).cast("bigint")

    def recovered(c):
        return F.when(~is_plain_decimal(c), lenient_money(c))

    zero = F.lit(0).cast(MONEY_TYPE)
    return parsed.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(zeroed("Debit") + zeroed("Credit")).alias("strict_zeroed_fields"),
        F.sum(recovered("Debit").isNotNull().cast("bigint")
              + recovered("Credit").isNotNull().cast("bigint")).alias("recovered_fields"),
        F.sum(F.coalesce(recovered("Debit"), zero) + F.coalesce(recovered("Credit"), zero))
        .cast("double").alias("recovered_amount"),
    )
