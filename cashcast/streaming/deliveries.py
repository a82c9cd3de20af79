"""Passes each statement line on once while remembering only the lines of recent deliveries.

What a stream remembers would otherwise grow with every line it ever saw. Here the keys of lines
that landed within the last ``days`` are kept, and lines are told apart by them. A line that comes
later than that is late. It is no less welcome: late lines are looked up among the lines
passed on before, of which only files with their time of landing are read. So the result is whole,
and the copies that came late are counted.

State of a stream: ``recent/v=<batch>`` holds the remembered keys, ``lines/batch=<batch>`` the lines
each batch passed on and ``arrivals/batch=<batch>`` how many came. A batch that is repeated after a
stop writes the same folders again. A copy has the ``loaded_at`` of the line that it repeats;
one that was given a newer time is recognised for ``days`` only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashcast.schema import STATEMENT_LINES_SCHEMA
from cashcast.sources import storage
from cashcast.streaming.statements import read_line_stream, run_available

DAYS = 30
KEY = ["agent_id", "row_seq"]
RECENT_SCHEMA = "agent_id bigint, row_seq bigint, loaded_at timestamp"
ARRIVALS_SCHEMA = "agent_id bigint, late boolean, n_delivered bigint, n_new bigint"


def _before(spark: SparkSession, folder: str, prefix: str, batch_id: int) -> list[str]:
    """The folders that batches before this one wrote, oldest first."""
    numbers = [int(n[len(prefix):]) for n in storage.names(spark, folder) if n.startswith(prefix)]
    return [storage.join(folder, f"{prefix}{n}") for n in sorted(numbers) if n < batch_id]


def _unknown(lines: DataFrame, known: DataFrame) -> DataFrame:
    """``lines`` whose key is not in ``known``; null keys match each other."""
    known = known.select(*[F.col(c).alias(f"_{c}") for c in KEY])
    return lines.join(known, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in KEY], "left_anti")


def add_batch(batch: DataFrame, batch_id: int, base_dir: str, days: int = DAYS) -> None:
    """Take in one micro-batch of statement lines."""
    spark = batch.sparkSession
    remembered = _before(spark, storage.join(base_dir, "recent"), "v=", batch_id)
    recent = spark.read.schema(RECENT_SCHEMA).parquet(remembered[-1]) if remembered else spark.createDataFrame([], RECENT_SCHEMA)
    limit = F.lit(recent.agg(F.max("loaded_at") - F.expr(f"interval {days} days")).first()[0]).cast("timestamp")
    told = batch.withColumn("late", F.coalesce(F.col("loaded_at") < limit, F.col("loaded_at").isNull() & limit.isNotNull()))
    lines = told.dropDuplicates(KEY)
    new = _unknown(lines.where(~F.col("late")), recent)
    span = told.where("late").agg(F.count(F.lit(1)).alias("n"), F.min("loaded_at").alias("first"), F.max("loaded_at").alias("last")).first()
    if span["n"]:
        passed_on = spark.read.schema(STATEMENT_LINES_SCHEMA).parquet(*_before(spark, storage.join(base_dir, "lines"), "batch=", batch_id))
        same_time = F.col("loaded_at").between(F.lit(span["first"]), F.lit(span["last"])) | F.col("loaded_at").isNull()
        new = new.unionByName(_unknown(lines.where("late"), passed_on.where(same_time)))
    target = storage.join(base_dir, "lines", f"batch={batch_id}")
    new.write.mode("overwrite").parquet(target)
    new = spark.read.schema(new.schema).parquet(target)
    counted = told.select("agent_id", "late", F.lit(0).alias("new")).unionByName(new.select("agent_id", "late", F.lit(1).alias("new")))
    counted.groupBy("agent_id", "late").agg(F.count_if(F.col("new") == 0).alias("n_delivered"), F.sum("new").alias("n_new")) \
        .write.mode("overwrite").parquet(storage.join(base_dir, "arrivals", f"batch={batch_id}"))
    keys = recent.unionByName(new.select(recent.columns))
    newest = F.lit(keys.agg(F.max("loaded_at")).first()[0]).cast("timestamp")
    kept = keys.where(newest.isNull() | (F.col("loaded_at") >= newest - F.expr(f"interval {days} days")))
    kept.write.mode("overwrite").parquet(storage.join(base_dir, "recent", f"v={batch_id}"))


def read_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """All lines passed on so far, each once."""
    folder = storage.join(base_dir, "lines")
    if not storage.names(spark, folder):
        return spark.createDataFrame([], STATEMENT_LINES_SCHEMA)
    return spark.read.schema(STATEMENT_LINES_SCHEMA).parquet(folder).select(STATEMENT_LINES_SCHEMA.fieldNames())


def read_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per agent: lines delivered, copies dropped among them, and how many of those copies came late."""
    folder = storage.join(base_dir, "arrivals")
    arrivals = spark.read.schema(ARRIVALS_SCHEMA).parquet(folder) if storage.names(spark, folder) else spark.createDataFrame([], ARRIVALS_SCHEMA)
    copies = F.col("n_delivered") - F.col("n_new")
    return arrivals.groupBy("agent_id").agg(
        F.sum("n_delivered").alias("n_delivered"), F.sum(copies).alias("n_copies"),
        F.sum(F.when(F.col("late"), copies).otherwise(0)).alias("n_late_copies"))


def run_deliveries(spark: SparkSession, source: str, base_dir: str, max_files_per_trigger: int | None = None, days: int = DAYS) -> None:
    """Process all lines that have landed since the last run."""
    stream = read_line_stream(spark, source, max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(lambda batch, batch_id: add_batch(batch, batch_id, base_dir, days)), storage.join(base_dir, "checkpoint"))
