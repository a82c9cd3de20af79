"""Landing-folder triage: what each landed file is, and conforming uploaded daily tables.

Every landed file is described by a ``statement_files`` row (its header in file
order); uploaded feature tables arrive as ``upload_rows`` (cells aligned with
the header). All checks are per-file aggregates and all parsing is
expressions over the header and cell arrays; nothing is collected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cashcast.operators.joins import maybe_broadcast
from cashcast.schema import CANONICAL_COLUMNS, DATE, INTEGER_COLUMNS, OLD_NAME_REPAIRS, RAW_REQUIRED

FEATURE_ENGINEERED = "FEATURE_ENGINEERED"
RAW_STATEMENT = "RAW_STATEMENT"
PARTIALLY_ENGINEERED = "PARTIALLY_ENGINEERED"
UNKNOWN = "UNKNOWN"

# Date formats tried in order; the first that parses every non-null cell of a file wins.
DATE_FORMATS = ["yyyy-MM-dd", "dd/MM/yyyy", "dd-MM-yyyy", "dd-MMM-yyyy"]
NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _names(cols) -> Column:
    return F.array(*[F.lit(c) for c in cols])


def file_kind(header: Column) -> Column:
    """Kind of a file from its header (names compared exactly; order and repeats ignored)."""
    canon = F.size(F.array_intersect(F.array_distinct(header), _names(CANONICAL_COLUMNS)))
    raw = reduce(lambda a, b: a & b, [F.array_contains(header, c) for c in RAW_REQUIRED])
    return (F.when(canon == len(CANONICAL_COLUMNS), FEATURE_ENGINEERED)
            .when(raw, RAW_STATEMENT)
            .when((canon >= 10) & (canon <= len(CANONICAL_COLUMNS) - 1), PARTIALLY_ENGINEERED)
            .otherwise(UNKNOWN))


def _sql_list(names) -> str:
    return "[" + ", ".join("'" + n + "'" for n in names) + "]"


# Reference SQL (DuckDB) for the kind of every landed file, over a view named statement_files.
FILE_KINDS_SQL = f"""
SELECT file_id, agent_id,
       CASE WHEN len(list_intersect(list_distinct(header), {_sql_list(CANONICAL_COLUMNS)})) = {len(CANONICAL_COLUMNS)}
                 THEN 'FEATURE_ENGINEERED'
            WHEN list_contains(header, 'Narration') AND list_contains(header, 'Reference')
                 AND list_contains(header, 'Debit') AND list_contains(header, 'Credit')
                 THEN 'RAW_STATEMENT'
            WHEN len(list_intersect(list_distinct(header), {_sql_list(CANONICAL_COLUMNS)})) BETWEEN 10 AND {len(CANONICAL_COLUMNS) - 1}
                 THEN 'PARTIALLY_ENGINEERED'
            ELSE 'UNKNOWN' END AS kind
FROM statement_files
"""


def detect_file_kinds(files: DataFrame) -> DataFrame:
    return files.select("file_id", "agent_id", file_kind(F.col("header")).alias("kind"))


def repaired_header(header: Column) -> Column:
    """Rename each old name whose new name is absent from the file's header."""
    def fix(x):
        out = x
        for old, new in reversed(OLD_NAME_REPAIRS):
            out = F.when((x == old) & ~F.array_contains(header, new), F.lit(new)).otherwise(out)
        return out
    return F.transform(header, fix)


def _cell(pos: Column) -> Column:
    raw = F.when(pos > 0, F.try_element_at(F.col("cells"), pos.cast("int")))
    return F.when(F.trim(raw) != "", raw)


def _parse_date(text: Column, fmt: Column) -> Column:
    out = None
    for f in DATE_FORMATS:
        branch = F.try_to_date(text, f)
        out = F.when(fmt == f, branch) if out is None else out.when(fmt == f, branch)
    return out


def _described_uploads(files: DataFrame) -> DataFrame:
    """Uploaded daily tables with their repaired header, absent columns and the position of each canonical column."""
    uploads = (files.select("file_id", "agent_id", "header", file_kind(F.col("header")).alias("kind"))
               .where(F.col("kind").isin(FEATURE_ENGINEERED, PARTIALLY_ENGINEERED)).withColumn("eff", repaired_header(F.col("header"))))
    pos = {c: F.array_position(F.col("eff"), c) for c in CANONICAL_COLUMNS}
    has = {c: pos[c] > 0 for c in CANONICAL_COLUMNS}
    rebuild_net = ~has["Net_Flow"] & has["Total_Debit"] & has["Total_Credit"]
    missing = F.filter(_names(CANONICAL_COLUMNS), lambda x: ~F.array_contains(F.col("eff"), x))
    missing = F.when(rebuild_net, F.array_remove(missing, "Net_Flow")).otherwise(missing)
    return uploads.select("file_id", "agent_id", "kind", "header", "eff", rebuild_net.alias("rebuild_net"),
                          missing.alias("missing"), *[pos[c].alias(f"p_{i}") for i, c in enumerate(CANONICAL_COLUMNS)])


def upload_errors(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Every column and cell that keeps an uploaded daily table from being accepted.

    Dates are held against the format that fits most of a file's dates, so that one
    slip is one fault.
    """
    uploads = _described_uploads(files)
    absent = uploads.select("file_id", "agent_id", F.lit(0).cast("bigint").alias("row_no"), F.explode("missing").alias("column_name"),
                            F.lit("missing_column").alias("fault"), F.lit(None).cast("string").alias("cell"))
    joined = rows.dropDuplicates(["file_id", "row_no"]).join(maybe_broadcast(uploads), "file_id")
    cells = {c: _cell(F.col(f"p_{i}")) for i, c in enumerate(CANONICAL_COLUMNS)}
    fits = [F.count_if(F.try_to_date(cells[DATE], f).isNotNull()) for f in DATE_FORMATS]
    formats = joined.groupBy("file_id").agg(F.array(*fits).alias("_fits")).select(
        "file_id", F.get(_names(DATE_FORMATS), F.array_position("_fits", F.array_max("_fits")).cast("int") - 1).alias("_format"))

    def fault(c: str) -> Column:
        wrong = _parse_date(cells[c], F.col("_format")).isNull() if c == DATE else ~F.trim(cells[c]).rlike(NUMBER)
        return F.when(cells[c].isNotNull() & wrong, F.struct(
            F.lit(c).alias("column_name"), F.lit("not_a_date" if c == DATE else "not_a_number").alias("fault"), cells[c].alias("cell")))

    faults = F.filter(F.array(*map(fault, CANONICAL_COLUMNS)), lambda x: x.isNotNull())
    wrong = joined.join(maybe_broadcast(formats), "file_id").select("file_id", "agent_id", "row_no", F.inline(faults))
    return absent.unionByName(wrong)


def conform_uploads(files: DataFrame, rows: DataFrame):
    """Repair and conform uploaded daily tables.

    Returns ``(conformed, quarantine, repair_log)``: one canonical row per upload
    row of each passing file; failed files with their kind and reason; and one
    log row per rename, date format and Net_Flow rebuild.
    """
    kinds = files.select("file_id", "agent_id", "header", file_kind(F.col("header")).alias("kind"))
    uploads = _described_uploads(files)

    distinct_rows = rows.dropDuplicates(["file_id", "row_no"])
    joined = distinct_rows.join(maybe_broadcast(uploads), "file_id")
    cells = {c: _cell(F.col(f"p_{i}")) for i, c in enumerate(CANONICAL_COLUMNS)}
    numeric = [c for c in CANONICAL_COLUMNS if c != DATE]
    date_ok = {f: F.bool_and(cells[DATE].isNull() | F.try_to_date(cells[DATE], f).isNotNull()) for f in DATE_FORMATS}
    numbers_ok = F.bool_and(reduce(lambda a, b: a & b,
                                   [cells[c].isNull() | F.trim(cells[c]).rlike(NUMBER) for c in numeric]))
    checks = joined.groupBy("file_id").agg(*[v.alias(f"d{i}") for i, v in enumerate(date_ok.values())],
                                           numbers_ok.alias("numbers_ok"))
    fmt = None
    for i, f in enumerate(DATE_FORMATS):
        fmt = F.when(F.col(f"d{i}"), F.lit(f)) if fmt is None else fmt.when(F.col(f"d{i}"), F.lit(f))
    checks = checks.select("file_id", fmt.alias("date_format"), "numbers_ok")

    status = uploads.join(checks, "file_id", "left")
    reason = (F.when(F.size("missing") > 0, F.concat(F.lit("missing columns: "), F.array_join("missing", ", ")))
              .when(F.col("date_format").isNull() & F.col("numbers_ok").isNotNull(), F.lit("unparseable dates"))
              .when(~F.col("numbers_ok"), F.lit("non-numeric values")))
    status = status.withColumn("reason", reason)
    passing = status.where(F.col("reason").isNull()).select("file_id", "date_format")

    rows_ok = joined.join(maybe_broadcast(passing), "file_id")
    out = {DATE: _parse_date(cells[DATE], F.col("date_format"))}
    for c in numeric:
        v = F.trim(cells[c]).try_cast("double")
        out[c] = F.coalesce(v, F.lit(0.0)).cast("bigint") if c in INTEGER_COLUMNS else v
    rebuilt = F.trim(cells["Total_Credit"]).try_cast("double") - F.trim(cells["Total_Debit"]).try_cast("double")
    out["Net_Flow"] = F.when(F.col("rebuild_net"), rebuilt).otherwise(out["Net_Flow"])
    conformed = rows_ok.select("agent_id", "file_id", "row_no", *[out[c].alias(c) for c in CANONICAL_COLUMNS])

    quarantine = (kinds.where(F.col("kind") == UNKNOWN).select("file_id", "kind", F.lit("unknown header").alias("reason"))
                  .unionByName(status.where(F.col("reason").isNotNull()).select("file_id", "kind", "reason")))

    renames = F.filter(F.arrays_zip(F.col("header").alias("old"), F.col("eff").alias("new")),
                       lambda z: z["old"] != z["new"])
    log_renames = status.select("file_id", F.explode(renames).alias("z")).select(
        "file_id", F.lit("repair_column_names").alias("step"), F.lit("rename").alias("action"),
        F.concat(F.col("z.old"), F.lit(" -> "), F.col("z.new")).alias("detail"))
    log_dates = status.where(F.col("date_format").isNotNull()).select(
        "file_id", F.lit("repair_dates").alias("step"), F.lit("date_format").alias("action"),
        F.col("date_format").alias("detail"))
    log_net = status.where(F.col("rebuild_net")).select(
        "file_id", F.lit("repair_net_flow").alias("step"), F.lit("rebuild").alias("action"),
        F.lit("Net_Flow = Total_Credit - Total_Debit").alias("detail"))
    repair_log = log_renames.unionByName(log_dates).unionByName(log_net)
    return conformed, quarantine, repair_log
