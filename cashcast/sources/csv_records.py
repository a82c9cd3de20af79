"""Records of headered CSV files, numbered in file order, however large the files are.

Files are read as plain lines, so that Spark can divide them. Where a divided file's
quotes stand open, and how many records lie before a block, follows from counts that each
block gives: only these counts are added up along a file. Each line then knows whether it
starts a record, and which. Records that hold line breaks are put together again.

Fields with commas, quotes or line breaks must be quoted, inner quotes doubled. Blank lines
are no records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Stands between fields while quotes are taken off; Unicode keeps it out of texts.
BETWEEN = "\uffff"
FILE, BLOCK, LINE = "_file", "_block_start", "_line"


def fields(record: Column) -> Column:
    """The fields of a record, empty ones as null.

    Parts between quotes alternate between outside and inside a field. An empty
    outside part between two inside ones is a doubled quote.
    """
    parts = F.split(record, '"', -1)
    outside = lambda part, i: F.when((part == "") & (i > 0) & (i < F.size(parts) - 1), F.lit('"')).otherwise(F.translate(part, ",", BETWEEN))
    unquoted = F.array_join(F.transform(parts, lambda part, i: F.when(i % 2 == 0, outside(part, i)).otherwise(part)), "")
    split = F.when(F.contains(record, F.lit('"')), F.split(unquoted, BETWEEN, -1)).otherwise(F.split(record, ",", -1))
    return F.transform(split, lambda x: F.when(x != "", x))


def folder_value(key: str) -> Column:
    """What the folder ``key=value`` above a file says; fails for a file without one."""
    found = F.substring_index(F.substring_index(FILE, f"/{key}=", -1), "/", 1)
    return (F.when(F.contains(FILE, F.lit(f"/{key}=")), F.nullif(found, F.lit("__HIVE_DEFAULT_PARTITION__")))
            .otherwise(F.raise_error(F.concat(F.lit(f"no folder {key}= above "), F.col(FILE)))))


def read_records(spark: SparkSession, path: str, *keys: str) -> DataFrame:
    """One row per record: ``file``, what its folders ``key=value`` say of ``keys``, ``row_seq`` from 1, ``header`` and ``cells``.

    Spark is kept from guessing columns from folder names: with very many folders that takes
    longer than listing the files. Names and headers are taken apart once per block, not per record.
    """
    given = spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text(path)
    lines = given.select(F.col("_metadata.file_path").alias(FILE), F.col("_metadata.file_block_start").alias(BLOCK), F.monotonically_increasing_id().alias(LINE),
                         "value", (F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))).alias("_quotes"))
    in_block = Window.partitionBy(FILE, BLOCK).orderBy(LINE)
    filled = ~F.col("value").isin("", "\r")
    told = (lines.withColumn("_open", F.coalesce(F.sum("_quotes").over(in_block.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) % 2)
            .withColumn("_if_closed", (filled & (F.col("_open") == 0)).cast("long")).withColumn("_if_open", (filled & (F.col("_open") == 1)).cast("long")))

    plain = lambda c: F.regexp_replace(c, "\r$", "")
    earlier = Window.partitionBy(FILE).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    blocks = (told.groupBy(FILE, BLOCK).agg(F.sum("_quotes").alias("_all"), F.sum("_if_closed").alias("_closed_starts"), F.sum("_if_open").alias("_open_starts"),
                                            F.min_by("value", F.when(F.col("_if_closed") == 1, F.col(LINE))).alias("_first"))
              .withColumn("_came_open", F.coalesce(F.sum("_all").over(earlier), F.lit(0)) % 2)
              .withColumn("_before", F.coalesce(F.sum(F.when(F.col("_came_open") == 1, F.col("_open_starts")).otherwise(F.col("_closed_starts"))).over(earlier), F.lit(0)))
              .withColumn("_header", F.first("_first", ignorenulls=True).over(Window.partitionBy(FILE).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, 0)))
              .select(FILE, BLOCK, "_came_open", "_before", *(folder_value(k).alias(k) for k in keys),
                      fields(F.regexp_replace(plain("_header"), "^\ufeff", "")).alias("header")))

    starts = F.when(F.col("_came_open") == 1, F.col("_if_open")).otherwise(F.col("_if_closed"))
    placed = (told.join(blocks, [FILE, BLOCK]).withColumn("_starts", starts)
              .withColumn("row_seq", F.col("_before") + F.sum("_starts").over(in_block.rowsBetween(Window.unboundedPreceding, 0)) - 1))
    closed = (F.col("_open") + F.col("_came_open") + F.col("_quotes")) % 2 == 0
    whole = placed.where((F.col("_starts") == 1) & closed)
    # What is left are lines of records with line breaks; blank lines between records drop out.
    inside = (F.col("_open") + F.col("_came_open")) % 2 == 1
    broken = (placed.where(((F.col("_starts") == 1) & ~closed) | inside).groupBy(FILE, *keys, "header", "row_seq")
              .agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct(BLOCK, LINE, "value"))), lambda x: x["value"]), "\n").alias("value")))
    columns = [FILE, *keys, "header", "row_seq", "value"]
    return (whole.select(columns).unionByName(broken.select(columns)).where("row_seq > 0")
            .select(F.col(FILE).alias("file"), *keys, "row_seq", "header", fields(plain("value")).alias("cells")))


def cell(name: str, *others: str) -> Column:
    """The cell under the first of these column names that the file has; fails for a file that has none."""
    at = F.coalesce(*(F.nullif(F.array_position("header", n), F.lit(0)) for n in (name, *others)))
    return F.when(at.isNull(), F.raise_error(F.concat(F.lit(f"no column {name} in "), F.col("file")))).otherwise(F.get("cells", at.cast("int") - 1))
