"""Date helpers for integer ``yyyyMMdd`` columns and cutoff arithmetic."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DateLike = "str | datetime.date"


def to_date_value(value) -> _dt.date:
    """Return a ``datetime.date`` for an ISO string or a date."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def date_literal(value) -> Column:
    """A DATE literal column (constant-folded by Catalyst)."""
    return F.lit(to_date_value(value))


def yyyymmdd_int(value) -> int:
    """The integer ``yyyyMMdd`` form of a date, e.g. 2017-01-31 -> 20170131.

    Valid ``yyyyMMdd`` integers sort like the dates they encode, so a bound in
    this form can be compared with the raw integer column and pushed into the
    Parquet scan as a plain integer predicate.
    """
    d = to_date_value(value)
    return d.year * 10000 + d.month * 100 + d.day


def shift_days(value, days: int) -> _dt.date:
    return to_date_value(value) + _dt.timedelta(days=days)


def parse_yyyymmdd(col: Column | str) -> Column:
    """Parse an integer ``yyyyMMdd`` column to DATE; invalid values give NULL.

    The day is built with integer arithmetic and ``make_date`` instead of
    formatting the number as text and parsing it, which halves the cost of
    typing the date columns of large tables.  ``make_date`` is only reached
    for eight-digit values with a month of 1-12 and a day within that month,
    so no value can make it fail; every other value gives NULL, as the
    ``yyyyMMdd`` pattern would.
    """
    c = (F.col(col) if isinstance(col, str) else col).try_cast("int")
    year = ((c - c % 10000) / 10000).cast("int")
    month = ((c % 10000 - c % 100) / 100).cast("int")
    day = (c % 100).cast("int")
    shape_ok = c.between(10000101, 99991231) & month.between(1, 12) & day.between(1, 31)
    month_days = F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1))))
    return F.when(shape_ok, F.when(day <= month_days, F.make_date(year, month, day)))


def day_gap(end: Column | str, start: Column | str) -> Column:
    """Whole days from ``start`` to ``end`` (INT); NULL when either side is NULL."""
    e = F.col(end) if isinstance(end, str) else end
    s = F.col(start) if isinstance(start, str) else start
    return F.datediff(e, s)
