import numpy as np
import pandas as pd

from cashcast.operators import network


def test_network_correlation_equals_pandas_whatever_the_partitions(spark):
    """Made-up values far from zero, with missing ones, a constant column and an empty one."""
    rng = np.random.default_rng(2)
    a = rng.normal(1e8, 5, 700)
    table = pd.DataFrame({"a": a, "b": 3 * a + rng.normal(0, 9, 700), "c": rng.exponential(1e4, 700),
                          "same": np.full(700, 0.1), "none": np.full(700, np.nan), "rare": np.full(700, np.nan)})
    table.loc[rng.random(700) < 0.3, "b"] = np.nan
    table.loc[rng.random(700) < 0.2, "c"] = np.nan
    table.loc[5, "rare"] = 1.0
    columns = list(table)
    want = table.corr(min_periods=2)
    both = table.notna().astype(int).T @ table.notna().astype(int)
    given = spark.createDataFrame([tuple(None if np.isnan(v) else float(v) for v in r) for r in table.to_numpy()],
                                  ", ".join(f"{c} double" for c in columns))
    for parts in (1, 7, 40):
        for r in network.network_correlation(given.repartition(parts), columns).collect():
            expected = want.loc[r["column_a"], r["column_b"]]
            assert r["n_days"] == both.loc[r["column_a"], r["column_b"]]
            if "same" in (r["column_a"], r["column_b"]) or np.isnan(expected):
                assert r["correlation"] is None
            else:
                assert np.isclose(r["correlation"], expected, atol=1e-9)
    empty = network.network_correlation(given.where("false"), columns).collect()
    assert len(empty) == 36 and all(r["correlation"] is None and r["n_days"] == 0 for r in empty)
