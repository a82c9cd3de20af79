"""Correlations over the daily rows of all agents together.

Each task sums up its rows as co-moments: for every pair of columns, over the rows that hold
both, their number, means, squared deviations and the product of deviations. Two such sums
merge into one without loss of digits, so one pass over the daily table is enough, no row is
shuffled, and what reaches the driver has the size of the matrix.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashcast.schema import NUMERIC_COLUMNS

CORRELATION_COLUMNS = "column_a string, column_b string, n_days bigint, correlation double"


def co_moments(values: np.ndarray) -> np.ndarray:
    """Count, mean and squared deviation of each column (first axis) over the rows that also hold
    the other column (second axis), and the sum of products of both deviations."""
    there = ~np.isnan(values)
    middle = np.array([np.median(v[t]) if t.any() else 0.0 for v, t in zip(values.T, there.T)])
    near = np.where(there, values - middle, 0.0)
    there = there.astype(float)
    n, total, squares = there.T @ there, near.T @ there, (near ** 2).T @ there
    mean = total / np.maximum(n, 1)
    deviation = squares - total * mean
    deviation[deviation <= 1e-12 * squares] = 0.0          # equal values leave only rounding errors
    return np.stack([n, np.where(n > 0, middle[:, None] + mean, 0.0), deviation, near.T @ near - n * mean * mean.T])


def merge(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """The co-moments of two sets of rows together."""
    n = x[0] + y[0]
    apart, share = y[1] - x[1], y[0] / np.maximum(n, 1)
    weight = x[0] * share
    return np.stack([n, x[1] + apart * share, x[2] + y[2] + apart ** 2 * weight, x[3] + y[3] + apart * apart.T * weight])


def network_correlation(daily: DataFrame, columns: list[str] = NUMERIC_COLUMNS) -> DataFrame:
    """Pearson correlation of every ordered pair of columns over all days that hold both.

    It is null where a column is constant or fewer than two days hold both. NaN counts as missing.
    """
    def summed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [co_moments(frame.to_numpy(dtype=float)) for frame in frames if len(frame)]
        if parts:
            yield pd.DataFrame({"moments": [reduce(merge, parts).tobytes()]})

    size = len(columns)
    values = daily.select(*[F.col(c).cast("double").alias(c) for c in columns])
    none = np.zeros((4, size, size))
    n, _, deviation, product = (values.mapInPandas(summed, "moments binary").rdd
                                .map(lambda r: np.frombuffer(r["moments"]).reshape(4, size, size))
                                .treeAggregate(none, merge, merge))
    spread = np.sqrt(deviation * deviation.T)
    rows = [(a, b, int(n[i, j]), float(np.clip(product[i, j] / spread[i, j], -1, 1)) if n[i, j] > 1 and spread[i, j] > 0 else None)
            for i, a in enumerate(columns) for j, b in enumerate(columns)]
    return daily.sparkSession.createDataFrame(rows, CORRELATION_COLUMNS)
