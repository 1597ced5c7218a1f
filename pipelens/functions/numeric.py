"""Exact decimal arithmetic for rates, means and shares.

Counts are cast to decimal before dividing so a win rate such as 23 of 160
rounds to 14.38, not the 14.37 a double would give.  ``F.round`` on decimals
rounds half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from pipelens.schemas import RATE, WHOLE

_COUNT = DecimalType(20, 0)


def as_decimal_count(c: Column) -> Column:
    return c.cast(_COUNT)


def exact_ratio(num: Column, den: Column) -> Column:
    """num / den in decimal, NULL when den is 0 or NULL."""
    return F.try_divide(num, den)


def percent(num: Column, den: Column, places: int = 2, dtype: DecimalType = RATE) -> Column:
    """num × 100 / den rounded half away from zero; NULL when den is 0 or NULL.

    Integer inputs (counts) are widened to decimal first so the quotient is exact.
    """
    return F.round(F.try_divide(num * F.lit(100), den), places).cast(dtype)


def count_percent(num: Column, den: Column, places: int = 2) -> Column:
    """Percent of two counts, exact."""
    return percent(as_decimal_count(num), as_decimal_count(den), places)


def exact_mean(total: Column, n: Column) -> Column:
    """A mean from a decimal sum and a count, exact to 20 places."""
    return F.try_divide(total, as_decimal_count(n))


def cents_then_whole(mean: Column) -> Column:
    """Round to 2 places and then to a whole number, as the money reports show means."""
    return F.round(F.round(mean, 2), 0).cast(WHOLE)


def count_where(cond: Column) -> Column:
    """Rows meeting ``cond``; 0 when there are none."""
    return F.count_if(F.coalesce(cond, F.lit(False)))
