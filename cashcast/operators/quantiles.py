"""Exact quantiles over the daily rows of all agents together, without sorting them.

Doubles sort like the whole numbers that their bits spell. A value is therefore found digit by
digit: one pass counts the leading digits of all values, which shows the digit that the value of
the wanted rank begins with; the next pass counts the digits that follow it, and so on. Six passes
find any value, however many rows there are and however they are spread. No row is shuffled, and
what a task returns and the driver collects is at most ``2 ** DIGIT`` counts for each wanted value.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashcast.schema import NUMERIC_COLUMNS

DIGIT = 11                                  # bits of a digit; 64 bits make six digits
SHIFTS = [55, 44, 33, 22, 11, 0]
SIGN = np.uint64(1 << 63)
BOUNDS_SCHEMA = "column_name string, n bigint, q1 double, q3 double, lower_bound double, upper_bound double"


def to_keys(values: np.ndarray) -> np.ndarray:
    """Unsigned numbers in the order of the doubles ``values``; both zeros are the same."""
    bits = (np.ascontiguousarray(values, dtype=float) + 0.0).view(np.uint64)
    return np.where(bits & SIGN, ~bits, bits | SIGN)


def from_key(key: int) -> float:
    bits = key ^ (1 << 63) if key >> 63 else key ^ ((1 << 64) - 1)
    return float(np.array([bits], dtype=np.uint64).view(float)[0])


def _digit_counts(values: DataFrame, begun: list[tuple[int, int]], shift: int) -> np.ndarray:
    """For each (column, leading digits) of ``begun``: how many values have which next digit."""
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros((len(begun), 1 << DIGIT), dtype=np.int64)
        for frame in frames:
            table = frame.to_numpy(dtype=float)
            keys = [to_keys(column[~np.isnan(column)]) >> np.uint64(shift) for column in table.T]
            for i, (column, digits) in enumerate(begun):
                own = keys[column][keys[column] >> np.uint64(DIGIT) == np.uint64(digits)]
                counts[i] += np.bincount((own & np.uint64((1 << DIGIT) - 1)).astype(np.int64), minlength=1 << DIGIT)
        cells = np.flatnonzero(counts)
        yield pd.DataFrame({"cell": cells, "n": counts.ravel()[cells]})

    total = np.zeros(len(begun) << DIGIT, dtype=np.int64)
    for r in values.mapInPandas(count, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n")).collect():
        total[r["cell"]] = r["n"]
    return total.reshape(len(begun), 1 << DIGIT)


def exact_quantiles(rows: DataFrame, columns: list[str], shares: list[float]) -> dict[str, tuple[int, list[float | None]]]:
    """For each column, how many values it holds and the quantile of each share (from 0 to 1).

    A quantile between two values is interpolated, as Spark's ``percentile`` does. NaN counts as
    missing; the quantiles of a column without values are None. ``rows`` is read six times, so
    it should be a stored table.
    """
    values = rows.select(*[F.col(c).cast("double").alias(c) for c in columns])
    sizes: list[int] = []
    wanted: dict[tuple[int, int], tuple[int, int]] = {}     # (column, rank): leading digits, rank among the values that begin so
    for shift in SHIFTS:
        begun = sorted({(c, digits) for (c, _), (digits, _) in wanted.items()}) or [(c, 0) for c in range(len(columns))]
        counts = dict(zip(begun, _digit_counts(values, begun, shift)))
        if not sizes:
            sizes = [int(counts[c, 0].sum()) for c in range(len(columns))]
            for c, n in enumerate(sizes):
                places = [share * (n - 1) for share in shares] if n else []
                wanted |= {(c, rank): (0, rank) for p in places for rank in (int(np.floor(p)), int(np.ceil(p)))}
            if not wanted:
                break
        for (c, rank), (digits, left) in wanted.items():
            up_to = np.cumsum(counts[c, digits])
            digit = int(np.searchsorted(up_to, left, side="right"))
            wanted[c, rank] = (digits << DIGIT | digit, left - int(up_to[digit - 1] if digit else 0))

    def quantile(c: int, share: float) -> float | None:
        if not sizes[c]:
            return None
        place = share * (sizes[c] - 1)
        low, high = int(np.floor(place)), int(np.ceil(place))
        below, above = from_key(wanted[c, low][0]), from_key(wanted[c, high][0])
        return below if below == above else (high - place) * below + (place - low) * above

    return {name: (sizes[c], [quantile(c, s) for s in shares]) for c, name in enumerate(columns)}


def network_outlier_bounds(daily: DataFrame, columns: list[str] = NUMERIC_COLUMNS) -> DataFrame:
    """Exact quartiles of each column over all agents' days, Tukey fences, and the days strictly outside them."""
    found = exact_quantiles(daily, columns, [0.25, 0.75])
    bounds = []
    for name, (n, (q1, q3)) in found.items():
        reach = None if q1 is None else 1.5 * (q3 - q1)
        bounds.append((name, n, q1, q3, None if q1 is None else q1 - reach, None if q1 is None else q3 + reach))
    fences = {name: (low, high) for name, _, _, _, low, high in bounds if low is not None}
    outside = [F.count_if((F.col(c) < low) | (F.col(c) > high) & ~F.isnan(F.col(c).cast("double"))).alias(c) for c, (low, high) in fences.items()]
    counts = daily.agg(*outside).first().asDict() if outside else {}
    return daily.sparkSession.createDataFrame([(*row, counts.get(row[0], 0)) for row in bounds], BOUNDS_SCHEMA + ", outlier_count bigint")
