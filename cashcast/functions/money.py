"""Parsing money text into numbers.

Two readings exist. The strict one accepts only a plain decimal (optional
minus, digits, optional fraction) after trimming; anything else, including
``1,000`` or ``₦5``, is missing. The lenient one first removes every ``,`` and
``₦``. Values are parsed as decimals so sums do not depend on row order or
partitioning, and published as doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?$"
MONEY_TYPE = "decimal(24,4)"
MONEY_SCALE = 10_000   # money parsed with four decimals; 1 unit = 1/10,000 naira


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_plain_decimal(text) -> Column:
    """True when the trimmed text is a plain decimal; null text gives false."""
    return F.coalesce(F.trim(_col(text)).rlike(PLAIN_DECIMAL), F.lit(False))


def strict_money(text) -> Column:
    """Decimal value of a plain-decimal text, else null."""
    t = F.trim(_col(text))
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast(MONEY_TYPE))


def strict_money_or_zero(text) -> Column:
    return F.coalesce(strict_money(text), F.lit(0).cast(MONEY_TYPE))


def lenient_text(text) -> Column:
    """The text with every ',' and '₦' removed, then trimmed."""
    return F.trim(F.translate(_col(text), ",₦", ""))


def lenient_money(text) -> Column:
    """Decimal value after removing ',' and '₦'; null when still not a plain decimal."""
    t = lenient_text(text)
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast(MONEY_TYPE))


def is_blank(text) -> Column:
    """Null, or only white space after trimming."""
    c = _col(text)
    return c.isNull() | (F.trim(c) == "")
