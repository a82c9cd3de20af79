"""Rule-based labelling of statement lines.

The canonical rules give one of eleven categories. The first matching rule
wins; within a rule any one condition is enough. Narration (N) and Reference
(R) are compared upper-cased, null as empty, without trimming. Three values
belong to the agent: the wallet provider's brand name, which appears in
commission narrations as "{provider} REWARDS", and two masked accounts, the
settlement account {a} and the wallet account {b}, which appear in transfers
between them. When they are null, conditions using them are false.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    if c is None:
        return F.lit(None).cast("string")
    return F.col(c) if isinstance(c, str) else c


def _any(conds) -> Column:
    return reduce(lambda a, b: a | b, conds)


def _starts(col: Column, prefixes) -> Column:
    return _any([col.startswith(p) for p in prefixes])


def _contains(col: Column, parts) -> Column:
    return _any([col.contains(p) for p in parts])


def transaction_category(narration, reference, debit, credit,
                         provider=None, settlement_account=None, wallet_account=None) -> Column:
    """Category of a statement line; ``debit`` and ``credit`` are numbers (missing as 0)."""
    return category_of_upper_cased(upper_cased(narration), upper_cased(reference), debit, credit,
                                   provider, settlement_account, wallet_account)


def upper_cased(text) -> Column:
    """``text`` as the rules compare it."""
    return F.upper(F.coalesce(_col(text), F.lit("")))


def category_of_upper_cased(narration, reference, debit, credit,
                            provider=None, settlement_account=None, wallet_account=None) -> Column:
    """Category of a line whose texts went through :func:`upper_cased`.

    The rules look at each text some twenty times. Given as columns, texts are upper-cased once.
    """
    n, r = _col(narration), _col(reference)
    debit, credit = _col(debit), _col(credit)
    prov = F.upper(_col(provider))
    a, b = _col(settlement_account), _col(wallet_account)

    reversal = r.contains("RVSL")
    levy = r.startswith("SAV") | _contains(n, ["ELECTRONIC MONEY TRANSFER LEVY", "VALUE ADDED TAX"])
    airtime = n.contains("AIRTIME") | r.startswith("ATP")
    bill = _contains(n, ["BILL_PAYMENT", "BILL PAYMENT"]) | r.startswith("BPT")
    insurance = n.contains("INSURANCE") | r.startswith("ISP")
    commission = (n.contains(F.concat(prov, F.lit(" REWARDS"))) | _contains(n, ["CASHOUT", "COMMISSION"])
                  | _starts(r, ["ARF", "RCT"]))
    withdrawal = (_starts(r, ["WTH", "PUR"]) | _contains(n, ["MP-WTH", "WITHDRAWAL FOR", "POSTING FROM"])
                  | (n == F.concat(F.lit("WITHDRAWAL FROM "), a, F.lit(" TO "), b)))
    deposit = (n.contains(F.concat(F.lit("DEPOSIT FROM "), b, F.lit(" TO "), a))
               | (r.startswith("DEP") & (debit > 0))
               | (r.startswith("TRF") & n.contains("DEPOSIT FROM") & (debit > 0)))
    wallet = _contains(n, ["WALLET TRANSFER", "CARD_TRANSFER"]) | _starts(r, ["WFT", "MIT", "LTT", "LPT", "WCL"])
    transfer = (_contains(n, ["USSD", "FBNMOBILE"]) | _starts(n, ["TRF", "- FROM"])
                | n.contains("WALLET FUND TRANSFER FROM") | r.startswith("FND")
                | (r.startswith("TRF") & (credit > 0) & ~n.contains("DEPOSIT"))
                | n.contains("TRANSFER FROM") | (n.contains("MOBILE") & n.contains("TRANSFER")))

    rules = [
        (reversal, "Reversal"), (levy, "Levy"), (airtime, "Airtime"), (bill, "BillPayment"),
        (insurance, "Insurance"), (commission, "Commission"), (withdrawal, "Withdrawal"),
        (deposit, "Deposit"), (wallet, "WalletTransfer"), (transfer, "Transfer"),
    ]
    out = F
    for cond, label in rules:
        out = out.when(F.coalesce(cond, F.lit(False)), F.lit(label))
    return out.otherwise(F.lit("Other"))


def legacy_transaction_type(narration, whole_word_pos: bool = False) -> Column:
    """The older three-way label from narration words.

    Lower-cased narration containing withdraw, cashout, "cash out" or pos is a
    withdrawal (so "deposit" counts as one, as the older rule had it); else
    deposit, transfer or credit make a deposit; else other. ``whole_word_pos``
    matches "pos" only as a word, which fixes that quirk.
    """
    t = F.lower(F.coalesce(_col(narration), F.lit("")))
    pos = t.rlike(r"\bpos\b") if whole_word_pos else t.contains("pos")
    withdraw = _contains(t, ["withdraw", "cashout", "cash out"]) | pos
    deposit = _contains(t, ["deposit", "transfer", "credit"])
    return F.when(withdraw, "withdrawal").when(deposit, "deposit").otherwise("other")
