"""Date expressions used for periods and durations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_number(c: Column) -> Column:
    """Month 1 to 12, years merged."""
    return F.month(c)


def month_start_text(c: Column) -> Column:
    """The first of the month as text 'yyyy-MM-01'."""
    return F.date_format(c, "yyyy-MM-01")


def month_start(c: Column) -> Column:
    """The first day of the month as a date."""
    return F.trunc(c, "month")


def year_month_text(c: Column) -> Column:
    return F.date_format(c, "yyyy-MM")


def days_between(end: Column, start: Column) -> Column:
    """Signed whole days from start to end; NULL if either is NULL."""
    return F.datediff(end, start)


def months_before(c: Column, n: int) -> Column:
    """Calendar months back, with the day clamped to the month's end (31 Aug -> 28/29 Feb)."""
    return F.add_months(c, -n)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_year_month_text(ts: Column) -> Column:
    return F.date_format(utc_date(ts), "yyyy-MM")


def later_of(a: Column, b: Column) -> Column:
    """The later of two dates, ignoring NULLs."""
    return F.greatest(a, b)
