import datetime as dt
import random
from decimal import Decimal

import duckdb
import pytest

from cashcast.operators.balances import BALANCE_AUDIT_SQL, statement_balance_audit
from cashcast.operators.decisions import reserve_backtest
from cashcast.schema import STATEMENT_LINES_SCHEMA
from cashcast.sources.tables import statement_lines, table_path


def _money(text):
    t = (text or "").replace(",", "").replace("₦", "").strip(" ")
    try:
        return Decimal(t)
    except ArithmeticError:
        return None


def _audit_by_hand(rows):
    out, seen, state = {}, set(), {}
    for agent, seq, file, ref, debit, credit, balance in sorted(set(rows), key=lambda r: r[:2]):
        if ref is not None and "RVSL" not in ref.upper():
            if (agent, ref, debit, credit) in seen:
                continue
            seen.add((agent, ref, debit, credit))
        previous, moved = state.get(agent, (None, Decimal(0)))
        moved += (_money(credit) or 0) - (_money(debit) or 0)
        stated = _money(balance)
        if stated is None:
            state[agent] = (previous, moved)
            continue
        state[agent] = (stated, Decimal(0))
        if previous is None:
            continue
        gap = abs(stated - previous - moved)
        c, b, u, first = out.get((agent, file), (0, 0, Decimal(0), None))
        if gap >= 1:
            b, u, first = b + 1, u + gap, first or seq
        out[agent, file] = (c + 1, b, u, first)
    return {k: (c, b, float(u), f) for k, (c, b, u, f) in out.items()}


@pytest.mark.parametrize("block_width", [3, 1 << 20])
def test_balance_audit_matches_a_plain_replay(spark, block_width):
    rng = random.Random(3)
    rows = []
    for agent in (1, 2, 3):
        balance = Decimal(1000)
        for seq in range(1, 60):
            debit, credit = rng.choice([(None, "100.50"), ("20", "0"), ("1,000.00", None), (" ₦5 ", "-"), ("junk", "7")])
            balance += (_money(credit) or 0) - (_money(debit) or 0)
            if rng.random() < 0.1:
                balance += rng.choice([Decimal("0.5"), Decimal(1), Decimal(-300)])
            ref = rng.choice([None, "WTH1", "wth1_rvsl", f"DEP{seq}", f"DEP{seq}"])
            stated = None if rng.random() < 0.4 or agent == 3 else f"{balance:,}"
            rows.append((agent, seq, seq // 20, ref, debit, credit, stated))
    rows += rows[5:9]
    df = spark.createDataFrame(
        [(a, s, f, "2024-01-01", None, None, r, d, c, b, dt.datetime(2024, 1, 2)) for a, s, f, r, d, c, b in rows],
        STATEMENT_LINES_SCHEMA)
    got = {(r["agent_id"], r["file_id"]): (r["checked_lines"], r["breaks"], r["unexplained_amount"],
                                           r["first_break_row_seq"])
           for r in statement_balance_audit(df, block_width=block_width).collect()}
    assert got == _audit_by_hand(rows) and any(v[1] for v in got.values())


def test_balance_audit_matches_its_sql(spark, sf_mid):
    with duckdb.connect() as db:
        db.sql(f"CREATE VIEW statement_lines AS FROM read_parquet('{table_path(sf_mid, 'statement_lines')}')")
        expected = db.sql(BALANCE_AUDIT_SQL).fetchall()
    got = statement_balance_audit(statement_lines(spark, sf_mid)).collect()
    assert sorted(map(tuple, got), key=lambda r: r[:2]) == sorted(expected, key=lambda r: r[:2])


def test_reserve_backtest_counts_short_and_idle_money(spark):
    days = [(1, dt.date(2024, 1, d), w, t) for d, w, t in [(1, 100.0, 110.0), (2, 110.0, 90.0), (5, 90.0, 100.005)]]
    df = spark.createDataFrame(
        days, "agent_id bigint, TransactionDate date, Withdrawal_Amount double, Target_Next_Day_Withdrawal_Amount double")
    got = {r["buffer_pct"]: tuple(r)[2:] for r in reserve_backtest(df).collect()}
    assert sorted(got) == list(range(0, 101, 5))
    assert got[0] == (3, 1, pytest.approx(10.0), pytest.approx(15.0))
    assert got[10] == (3, 0, 0.0, pytest.approx(25.5 + 9.995))
