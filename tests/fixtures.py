"""Small hand-built inputs shared by the tests."""

from __future__ import annotations

from pyspark.sql import SparkSession

from cashcast.schema import STATEMENT_LINES_SCHEMA

AGENT = 1

# A worked statement: one agent, twelve lines covering a notice with only a
# balance, a repeated withdrawal on another day, reversals (one repeated), a
# bad date, an amount with a comma and the last day that only yields a target.
GOLDEN_LINES = [
    (1, "2024-01-05", "card", "WTH1", "0", "1000", "1000"),
    (2, "2024-01-05", "notice", "X1", "0", "0", "1111"),
    (3, "2024-01-05", "card", "pur2", None, "500", None),
    (4, "2024-01-06", "card", "WTH1", "0", "1000", "2000"),
    (5, "2024-01-06", "cash in", "DEP1", "400", "0", "1100"),
    (6, "2024-01-06", "airtime", "WTH3", "100", "0", "1000"),
    (7, "2024-01-09", "card", "WTH4", "0", "300", "1300"),
    (8, "2024-01-09", "card", "WTH4_RVSL", "300", "0", "1000"),
    (9, "2024-01-09", "card", "WTH4_RVSL", "300", "0", "700"),
    (10, "junk", "card", "WTH5", "0", "50", "750"),
    (11, "2024-01-10", "card", "WTH6", "0", "1,000", "1750"),
    (12, "2024-01-10", "card", "WTH7", "0", "200", "1950"),
]


def golden_lines(spark: SparkSession, agent_id: int = AGENT, copies: bool = False):
    import datetime as dt
    loaded = dt.datetime(2024, 1, 11)
    rows = [(agent_id, seq, 10, d, "10:00:00", n, r, de, cr, b, loaded) for seq, d, n, r, de, cr, b in GOLDEN_LINES]
    if copies:
        rows = rows + rows[:3]
    return spark.createDataFrame(rows, STATEMENT_LINES_SCHEMA)
