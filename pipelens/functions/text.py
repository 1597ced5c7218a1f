"""Cleaning and parsing of raw export text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pipelens.schemas import MONEY, PRICE

# Characters trimmed from the raw date and amount fields.
PADDING = " \t"

# A calendar date written yyyy-MM-dd.
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# A plain decimal: optional minus, 1 to 8 digits, optionally a point and 1 or 2 digits.
AMOUNT_TEXT = r"^-?[0-9]{1,8}(\.[0-9]{1,2})?\z"
# The same with up to 16 digits before the point, and a whole number.
PRICE_TEXT = r"^-?[0-9]{1,16}(\.[0-9]{1,2})?\z"
WHOLE_TEXT = r"^-?[0-9]+\z"


def trim_padding(c: Column) -> Column:
    """Strip spaces and tabs from both ends."""
    return F.trim(c, F.lit(PADDING))


def blank_to_null(c: Column) -> Column:
    """Trim spaces and tabs, then turn '' into NULL."""
    return F.nullif(trim_padding(c), F.lit(""))


def parse_date(text: Column) -> Column:
    """A strict yyyy-MM-dd date, NULL when the text is not a valid calendar date.

    The pattern fixes the layout; the cast then rejects days a month does not
    have (2023-02-30) and is much cheaper than a pattern-based parse.
    """
    return F.when(text.rlike(DATE_TEXT), text.try_cast("date"))


def parse_amount(text: Column) -> Column:
    """A decimal(10,2) amount, NULL when the text is not a plain decimal that fits."""
    return F.when(text.rlike(AMOUNT_TEXT), text.try_cast(MONEY))


def parse_price(text: Column) -> Column:
    """A decimal(18,2) price or revenue, NULL when the text is not a plain decimal that fits."""
    return F.when(text.rlike(PRICE_TEXT), text.try_cast(PRICE))


def parse_whole(text: Column) -> Column:
    """An int, NULL when the text is not a whole number that fits."""
    return F.when(text.rlike(WHOLE_TEXT), text.try_cast("int"))


def too_long(c: Column, limit: int) -> Column:
    """True when the text is longer than ``limit`` characters (NULL passes)."""
    return F.coalesce(F.length(c) > limit, F.lit(False))


def recode(c: Column, mapping: dict[str, str]) -> Column:
    """Replace values equal to a mapping key, exactly; all else, NULL included, stays."""
    out = c
    for raw, repaired in mapping.items():
        out = F.when(c == F.lit(raw), F.lit(repaired)).otherwise(out)
    return out
