"""Day parsing and calendar features."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def statement_day(text) -> Column:
    """The first ten characters as a valid yyyy-MM-dd date, else null.

    A time after a space or ``T`` is ignored; ``junk``, ``00/00/0000`` and
    impossible dates such as ``2024-13-45`` are null.
    """
    head = F.substring(_col(text), 1, 10)
    return F.when(head.rlike(ISO_DAY), F.try_to_date(head, "yyyy-MM-dd"))


def day_of_week(d) -> Column:
    """Monday = 0 ... Sunday = 6."""
    return F.weekday(_col(d)).cast("bigint")


def week_of_month(d) -> Column:
    return (F.floor((F.dayofmonth(_col(d)) - 1) / 7) + 1).cast("bigint")


def is_weekend(d) -> Column:
    return (F.weekday(_col(d)) >= 5).cast("bigint")


def calendar_columns(d) -> dict[str, Column]:
    """The canonical calendar features of a date column."""
    d = _col(d)
    return {
        "DayOfWeek": day_of_week(d),
        "Month": F.month(d).cast("bigint"),
        "WeekOfMonth": week_of_month(d),
        "Quarter": F.quarter(d).cast("bigint"),
        "IsWeekend": is_weekend(d),
    }


def weekday_name(d) -> Column:
    """English weekday name (Monday ... Sunday)."""
    return F.date_format(_col(d), "EEEE")
