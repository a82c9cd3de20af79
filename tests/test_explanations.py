import numpy as np
import pytest
from pyspark.sql import functions as F

from cashcast.models import trees
from cashcast.models.registry import load_model
from cashcast.plans import models
from cashcast.plans.statements import daily_table
from cashcast.schema import FEATURE_COLUMNS


def worth(leaves, row, known):
    total = 0.0
    for leaf in leaves:
        parts = [(float(low < row[f] <= high) if f in known else share) for f, low, high, share in leaf.path]
        total += leaf.value * float(np.prod(parts))
    return total


@pytest.mark.parametrize("name", ["xgb_withdrawal", "rf_withdrawal"])
def test_contributions_add_up_to_each_forecast(spark, sf_small, name, monkeypatch):
    small = trees._gbt_reg(3) if name == "xgb_withdrawal" else trees._rf_reg(5, 4)
    estimator = small().setMaxIter(6) if name == "xgb_withdrawal" else small()
    monkeypatch.setitem(trees.SPECS, name, trees.TreeSpec(name, "withdrawal", trees.TARGET_WITHDRAWAL, lambda: estimator))
    spark.conf.set("spark.cashcast.workspace", spark.conf.get("spark.checkpoint.dir") + f"/explain-{name}")
    try:
        got = models.explain_withdrawal_forecasts(spark, sf_small, name)
        rows = got.collect()
        used = load_model(spark, sf_small, name).stages[-1].featureImportances.toArray() > 0
    finally:
        spark.conf.unset("spark.cashcast.workspace")
    assert len(rows) == daily_table(spark, sf_small).count() and len({r["base_value"] for r in rows}) == 1
    for r in rows:
        assert len(r["contributions"]) == len(FEATURE_COLUMNS)
        assert r["base_value"] + sum(r["contributions"]) == pytest.approx(r["predicted_withdrawal"], rel=1e-9)
    moved = np.abs(np.array([r["contributions"] for r in rows])).max(axis=0) > 0
    assert not (moved & ~used).any() and moved.any()
    assert got.where(F.size("contributions") != len(FEATURE_COLUMNS)).count() == 0
