"""Display formats of the printed reports: money, counts and percents as text.

Values are rounded half away from zero before ``format_number``, which on its
own rounds halves to even.  A NULL number gives a NULL string.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def usd(c: Column, places: int = 0) -> Column:
    """'$10,235' or '$1,234.50'; a negative amount keeps its '-' after the '$'."""
    return F.concat(F.lit("$"), F.format_number(F.round(c, places), places))


def thousands(c: Column) -> Column:
    """A whole number with ',' between thousands."""
    return F.format_number(F.round(c, 0), 0)


def fixed(c: Column, places: int = 2, unit: str = "") -> Column:
    """A number with exactly ``places`` decimals and its unit, such as '84.34%' or '12.50 days'."""
    return F.concat(F.round(c, places).cast(DecimalType(38, places)).cast("string"), F.lit(unit))


def pct(c: Column, places: int = 2) -> Column:
    """'84.34%' with exactly ``places`` decimals."""
    return fixed(c, places, "%")
