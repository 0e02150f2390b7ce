"""Calendar tiers: recent days stay days, older ones fold into months, oldest into years."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _date(d: Column | str) -> Column:
    return (F.col(d) if isinstance(d, str) else d).cast("date")


def _months_back(d: Column, as_of: dt.date) -> Column:
    return F.lit(as_of.year * 12 + as_of.month) - (F.year(d) * 12 + F.month(d))


def calendar_tier(d: Column | str, as_of: dt.date, months: int = 3, years: int = 2) -> Column:
    """Tier date of ``d`` for reference date ``as_of``.

    The first day of d's year if ``year(as_of) - year(d) >= years``; else the first
    day of d's month if the calendar-month distance is ``>= months``; else d itself,
    future dates included. NULL stays NULL.
    """
    d = _date(d)
    return (F.when(F.lit(as_of.year) - F.year(d) >= years, F.trunc(d, "year"))
            .when(_months_back(d, as_of) >= months, F.trunc(d, "month"))
            .otherwise(d))


def calendar_tier_level(d: Column | str, as_of: dt.date, months: int = 3, years: int = 2) -> Column:
    """Which branch ``calendar_tier`` takes: 'year', 'month' or 'day'."""
    d = _date(d)
    return (F.when(d.isNull(), F.lit(None).cast("string"))
            .when(F.lit(as_of.year) - F.year(d) >= years, F.lit("year"))
            .when(_months_back(d, as_of) >= months, F.lit("month"))
            .otherwise(F.lit("day")))
