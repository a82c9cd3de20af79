"""Jobs find their earlier results in a store that only Hadoop's file systems can open."""

from datetime import datetime

import pytest
from cashcast.streaming.sinks import read_latest, upsert_batch


@pytest.fixture
def store(spark, tmp_path):
    spark.sparkContext._jsc.hadoopConfiguration().set("fs.viewfs.mounttable.shared.link./data", f"file://{tmp_path}")
    return "viewfs://shared/data"


def test_versions_of_a_table(spark, store):
    schema = "k int, v string"
    assert read_latest(spark, f"{store}/t", schema).count() == 0
    for batch, rows in enumerate([[(1, "a"), (2, "b")], [(2, "c"), (3, "d")], [(2, "c"), (3, "d")]]):
        upsert_batch(spark.createDataFrame(rows, schema), min(batch, 1), f"{store}/t", ["k"])
    assert sorted(map(tuple, read_latest(spark, f"{store}/t", schema).collect())) == [(1, "a"), (2, "c"), (3, "d")]
