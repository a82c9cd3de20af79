import numpy as np
import pandas as pd

from cashcast.operators import quantiles
from cashcast.operators.analytics import iqr_outlier_report


def test_keys_sort_like_their_values():
    values = np.array([-np.inf, -1e300, -2.5, -5e-324, 0.0, 5e-324, 1.0, np.nextafter(1.0, 2), 1e300, np.inf])
    keys = quantiles.to_keys(values)
    assert (np.diff(keys.astype(object)) > 0).all()
    assert [quantiles.from_key(int(k)) for k in keys] == values.tolist()
    assert quantiles.to_keys(np.array([-0.0]))[0] == quantiles.to_keys(np.array([0.0]))[0]


def test_network_bounds_equal_pandas_whatever_the_partitions(spark):
    """Made-up values: ties, both signs, far outliers, missing ones and a column without any."""
    rng = np.random.default_rng(4)
    table = pd.DataFrame({"money": np.round(rng.lognormal(8, 3, 901), 2), "flow": rng.normal(0, 1e5, 901),
                          "count": rng.integers(0, 4, 901).astype(float), "tiny": rng.normal(0, 1e-9, 901), "none": np.full(901, np.nan)})
    table.loc[rng.random(901) < 0.3, "money"] = np.nan
    table.loc[3, "flow"] = 1e18
    table["one"] = np.where(np.arange(901) == 7, -3.5, np.nan)
    schema = ", ".join(f"{c} double" for c in table)
    given = spark.createDataFrame([tuple(None if np.isnan(v) else float(v) for v in r) for r in table.to_numpy()], schema)
    for parts in (1, 9):
        for r in quantiles.network_outlier_bounds(given.repartition(parts), list(table)).collect():
            column = table[r["column_name"]].dropna()
            assert r["n"] == len(column)
            if not len(column):
                assert (r["q1"], r["q3"], r["lower_bound"], r["outlier_count"]) == (None, None, None, 0)
                continue
            q1, q3 = column.quantile([0.25, 0.75])
            assert np.allclose([r["q1"], r["q3"]], [q1, q3], rtol=1e-14, atol=0)
            assert r["outlier_count"] == ((column < r["lower_bound"]) | (column > r["upper_bound"])).sum()
    empty = quantiles.network_outlier_bounds(given.where("false"), list(table)).collect()
    assert len(empty) == 6 and all(r["n"] == 0 and r["q1"] is None for r in empty)


def test_quantiles_equal_spark_percentiles_at_the_ends_too(spark):
    rows = spark.range(1000).selectExpr("cast((id * 7919) % 997 as double) / 3 as v")
    shares = [0.0, 0.1, 0.5, 0.999, 1.0]
    n, found = quantiles.exact_quantiles(rows, ["v"], shares)["v"]
    want = rows.selectExpr(f"percentile(v, array({', '.join(map(str, shares))})) q").first()["q"]
    assert n == 1000 and np.allclose(found, want, rtol=1e-14, atol=0)


def test_outlier_report_moves_each_day_once(spark):
    days = spark.createDataFrame([(1, float(v), None) for v in (1, 2, 3, 4, 100)] + [(2, 5.0, 7.0)], "agent_id bigint, a double, b double")
    report = iqr_outlier_report(days, columns=["a", "b"])
    assert "Expand" not in report._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(tuple(r) for r in report.collect()) == [
        (1, "a", -1.0, 7.0, 1), (1, "b", None, None, 0), (2, "a", 5.0, 5.0, 0), (2, "b", 7.0, 7.0, 0)]
