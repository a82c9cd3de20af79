from collections import defaultdict
from decimal import Decimal

import pytest

from cashcast.operators.intraday import intraday_liquidity_need
from cashcast.operators.statements import classify_transactions, dedupe_report
from cashcast.sources import tables


@pytest.mark.parametrize("block_width", [1 << 20, 7])
def test_needs_equal_following_every_customer(spark, sf_small, block_width):
    lines, agents = tables.statement_lines(spark, sf_small), tables.agents(spark, sf_small)
    days = {(r["agent_id"], r["row_seq"]): str(r["TransactionDate"])[:10] for r in lines.collect()}
    category = {(r["agent_id"], r["row_seq"]): r["category"] for r in classify_transactions(lines, agents).collect()}
    told = defaultdict(list)
    for r in sorted(dedupe_report(lines).collect(), key=lambda r: r["row_seq"]):
        key = r["agent_id"], r["row_seq"]
        told[r["agent_id"], days[key]].append((category[key], Decimal(repr(r["Debit"])), Decimal(repr(r["Credit"]))))
    expected = {}
    for day, customers in told.items():
        cash = money = low_cash = low_money = paid = Decimal(0)
        for kind, debit, credit in customers:
            money += credit - debit
            cash += debit if kind == "Deposit" else -credit if kind == "Withdrawal" else 0
            paid += credit if kind == "Withdrawal" else 0
            low_cash, low_money = min(low_cash, cash), min(low_money, money)
        expected[day] = tuple(float(x) for x in (-low_cash, -low_money, paid))
    got = {(r["agent_id"], str(r["TransactionDate"])): (r["cash_needed"], r["float_needed"], r["withdrawal_amount"])
           for r in intraday_liquidity_need(lines, agents, block_width=block_width).collect()}
    assert got.keys() == expected.keys()
    assert all(got[k] == pytest.approx(expected[k], abs=0.006) for k in got)
