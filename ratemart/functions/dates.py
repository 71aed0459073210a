"""Date arithmetic as column expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A Monday, used as the origin when counting weekdays.
_MONDAY = dt.date(1970, 1, 5)


def weekdays_through(date: Column) -> Column:
    """Number of Monday-to-Friday days from a fixed Monday up to ``date`` inclusive."""
    n = F.datediff(date, F.lit(_MONDAY))
    weeks = F.floor(n / 7)
    rest = F.pmod(n, F.lit(7))
    return (weeks * 5 + F.least(rest + 1, F.lit(5))).cast("int")


def weekdays_between(after: Column, through: Column) -> Column:
    """Monday-to-Friday days ``d`` with ``after < d <= through`` (0 when ``through <= after``)."""
    return F.greatest(weekdays_through(through) - weekdays_through(after), F.lit(0))


def is_weekday(date: Column) -> Column:
    """True from Monday to Friday."""
    return F.weekday(date) < 5


def fetch_date(ts: Column) -> Column:
    """The UTC calendar day of a fetch time (the session time zone is UTC)."""
    return F.to_date(ts)
