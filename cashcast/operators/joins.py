"""Joins whose broadcast side is size-checked.

Landed lookup tables (such as agents) are counted before being broadcast; the
count reads parquet footers only. Small tables derived inside a job (per-agent
quantiles, distinct dates) are not counted, since that would run the job twice:
they are left to adaptive execution, which broadcasts a side only after the
shuffle that produced it has measured its size
(``spark.sql.adaptive.autoBroadcastJoinThreshold``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a side may hold to be broadcast; about 100 bytes a row keeps it near
# 200 MB per executor, well under typical executor memory.
BROADCAST_MAX_ROWS = 2_000_000


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (counts at most ``max_rows + 1``)."""
    return df.limit(max_rows + 1).count() <= max_rows


def maybe_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when its row count is proven small; otherwise
    leave it to a shuffle join, where AQE splits a skewed key's partition."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df
