import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from cashcast.operators.daily import daily_features
from cashcast.operators.evaluation import forecast_variation
from cashcast.schema import FORECAST_LOG_SCHEMA, STATEMENT_LINES_SCHEMA
from cashcast.streaming import statements as streams
from cashcast.streaming.forecasts import run_forecast_variation
from fixtures import GOLDEN_LINES


def _lines(spark):
    rows = []
    for seq, d, n, r, de, cr, b in GOLDEN_LINES:
        loaded = dt.datetime(2024, 1, 20) if seq in (3, 11) else dt.datetime(2024, 1, 5 + seq // 4)
        rows.append((1, seq, 10, d, "10:00:00", n, r, de, cr, b, loaded))
    rows.append(rows[0])
    rows.append(rows[7])
    return spark.createDataFrame(rows, STATEMENT_LINES_SCHEMA)


def _land(lines, folder):
    """Land the lines as one parquet file per loaded_at batch."""
    for i, ts in enumerate(sorted(r[0] for r in lines.select("loaded_at").distinct().collect())):
        part = lines.where(F.col("loaded_at") == F.lit(ts)).coalesce(1)
        part.write.mode("overwrite").parquet(os.path.join(folder, f"statement_lines-{i:03d}.parquet"))


def test_stream_totals_balance_and_dedupe_match_batch(spark):
    base = tempfile.mkdtemp(prefix="cashcast-stream-")
    lines = _lines(spark)
    _land(lines, base)
    src = os.path.join(base, "statement_lines*.parquet")
    totals = streams.run_daily_totals(spark, src, os.path.join(base, "t"), os.path.join(base, "tc"), 1)
    got = {r["TransactionDate"]: (r["debit_total"], r["credit_total"], r["line_count"]) for r in totals.collect()}
    assert got[dt.date(2024, 1, 5)] == (0.0, 1500.0, 3)
    assert got[dt.date(2024, 1, 9)] == (600.0, 300.0, 3)
    assert dt.date(2024, 1, 10) in got and len(got) == 4
    again = streams.run_daily_totals(spark, src, os.path.join(base, "t"), os.path.join(base, "tc"), 1)
    assert sorted(again.collect()) == sorted(totals.collect())
    bal = streams.run_latest_balance(spark, src, os.path.join(base, "b"), os.path.join(base, "bc"), 1).first()
    assert (bal["balance"], bal["as_of_row_seq"]) == (1950.0, 12)
    dedup = streams.run_dedupe_lines(spark, src, os.path.join(base, "d"), os.path.join(base, "dc"), 2)
    assert dedup.count() == len(GOLDEN_LINES)
    assert dedup.exceptAll(lines.distinct()).count() == 0


def test_forecast_variation_stream_matches_batch_in_any_order(spark):
    at = dt.datetime(2025, 6, 1)
    rows = [(i, 1 + i % 2, [" RF_withdrawal", "rf_withdrawal"][i % 3 == 0], at.date(), v, at, "s")
            for i, v in enumerate([100.0, 5.0, 100.4, 5.0, None, 5.0, float("nan"), 5.0, 90.0, float("inf")])]
    expected = sorted(forecast_variation(spark.createDataFrame(rows, FORECAST_LOG_SCHEMA)).collect())
    assert [(r["agent_id"], r["total_tests"], r["status"]) for r in expected] == [(1, 3, "OK"), (2, 4, "FIXED")]
    for order in (rows, rows[::-1]):
        base = tempfile.mkdtemp(prefix="cashcast-variation-")
        source = os.path.join(base, "forecast_log*.parquet")
        for n, part in enumerate([order[:4], order[2:7], order[7:]]):   # two rows arrive twice
            spark.createDataFrame(part, FORECAST_LOG_SCHEMA).coalesce(1).write.parquet(
                os.path.join(base, f"forecast_log-{n}.parquet"))
            got = run_forecast_variation(spark, source, os.path.join(base, "state"), 1)
        assert sorted(got.collect()) == expected
