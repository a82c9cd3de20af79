"""What was known at a given moment: as-of joins that never sort one agent's history as a whole.

Events are cut into days of arrival. Each day keeps only its greatest state, the greatest
of all earlier days is carried into the next one, and moments are placed among the events
of their own day alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cashcast.functions.money import is_plain_decimal

KEYS = ["agent_id"]


def greatest_until(events: DataFrame, event_time: str, state: Column, moments: DataFrame, moment: str, name: str, keys: list[str] = KEYS) -> DataFrame:
    """``moments`` with ``name``: the greatest ``state`` among the events of the same keys up to and including ``moment``.

    Events of one time are merged by a partial aggregate first, so a batch of any size counts as one event.
    """
    merged = events.groupBy(*keys, F.col(event_time).alias("_at")).agg(F.max(state).alias("_state")).withColumn("_day", F.to_date("_at"))
    earlier = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    asked = moments.select(*keys, F.col(moment).alias("_at"), F.to_date(moment).alias("_day"), F.struct(*moments.columns).alias("_row"))
    days = (merged.groupBy(*keys, "_day").agg(F.max("_state").alias("_state"))
            .unionByName(asked.select(*keys, "_day").distinct(), allowMissingColumns=True)
            .groupBy(*keys, "_day").agg(F.max("_state").alias("_state"))
            .select(*keys, "_day", F.max("_state").over(earlier).alias("_carried")))
    both = merged.withColumn("_asks", F.lit(0)).unionByName(asked.withColumn("_asks", F.lit(1)), allowMissingColumns=True)
    so_far = F.max("_state").over(Window.partitionBy(*keys, "_day").orderBy("_at", "_asks").rowsBetween(Window.unboundedPreceding, 0))
    answered = both.withColumn("_own", so_far).where("_asks = 1").join(days, [*keys, "_day"])
    return answered.select("_row.*", F.greatest("_own", "_carried").alias(name))


def balance_at_forecast(log: DataFrame, lines: DataFrame) -> DataFrame:
    """For each logged forecast, the balance of the latest statement line that had been loaded by then."""
    known = lines.where(is_plain_decimal("Balance") & F.col("loaded_at").isNotNull())
    state = F.struct("row_seq", F.trim("Balance").cast("double").alias("balance"), "loaded_at")
    forecasts = log.dropDuplicates(["log_id"]).select("log_id", "agent_id", "logged_at")
    found = greatest_until(known, "loaded_at", state, forecasts, "logged_at", "_known")
    return found.select("log_id", "agent_id", "logged_at", F.col("_known.balance").alias("balance"), F.col("_known.row_seq").alias("as_of_row_seq"),
                        F.col("_known.loaded_at").alias("as_of_loaded_at"))
