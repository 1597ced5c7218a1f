"""Declared shapes of the four sales tables and the rules that go with them."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(10, 2)
PRICE = DecimalType(18, 2)
TOTAL = DecimalType(20, 2)
LIST_TOTAL = DecimalType(28, 2)
RATE = DecimalType(10, 2)
WHOLE = DecimalType(20, 0)


def _fields(*pairs) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in pairs])


ACCOUNTS = _fields(
    ("account", StringType()),
    ("sector", StringType()),
    ("year_established", IntegerType()),
    ("revenue", PRICE),
    ("employees", IntegerType()),
    ("office_location", StringType()),
    ("subsidiary_of", StringType()),
)

PRODUCTS = _fields(
    ("product", StringType()),
    ("series", StringType()),
    ("sales_price", PRICE),
)

SALES_TEAMS = _fields(
    ("sales_agent", StringType()),
    ("manager", StringType()),
    ("regional_office", StringType()),
)

# The deal feed as exported: dates and amount are raw text, plus the export time.
DEAL_FEED = _fields(
    ("opportunity_id", StringType()),
    ("sales_agent", StringType()),
    ("product", StringType()),
    ("account", StringType()),
    ("deal_stage", StringType()),
    ("engage_date", StringType()),
    ("close_date", StringType()),
    ("close_value", StringType()),
    ("extract_ts", TimestampType()),
)

# The typed deals table: one current row per opportunity.
DEALS = _fields(
    ("opportunity_id", StringType()),
    ("sales_agent", StringType()),
    ("product", StringType()),
    ("account", StringType()),
    ("deal_stage", StringType()),
    ("engage_date", DateType()),
    ("close_date", DateType()),
    ("close_value", MONEY),
)

DEAL_COLUMNS = [f.name for f in DEALS.fields]

# Natural key of each table.
KEYS = {
    "accounts": "account",
    "products": "product",
    "sales_teams": "sales_agent",
    "deals": "opportunity_id",
}

# Declared text lengths, in characters, of each table's string columns.
TEXT_LIMITS = {
    "accounts": {"account": 255, "sector": 100, "office_location": 100, "subsidiary_of": 255},
    "products": {"product": 255, "series": 100},
    "sales_teams": {"sales_agent": 255, "manager": 255, "regional_office": 100},
    "deals": {
        "opportunity_id": 50,
        "sales_agent": 255,
        "product": 255,
        "account": 255,
        "deal_stage": 100,
    },
}

# Columns of the raw feed that are typed on load.
FEED_DATE_COLUMNS = ("engage_date", "close_date")
FEED_AMOUNT_COLUMN = "close_value"

# Deal stages the reports know.  Any other stage text is kept but has no meaning.
WON = "Won"
LOST = "Lost"
ENGAGING = "Engaging"
PROSPECTING = "Prospecting"
CLOSED_STAGES = (WON, LOST)
OPEN_STAGES = (ENGAGING, PROSPECTING)

# Product-name repair applied to the feed: raw name -> catalogue name.
PRODUCT_REPAIRS = {"GTXPro": "GTX Pro"}

# The problem of a CSV record with too few or too many fields.
FIELD_COUNT = "field_count"

DIMENSION_SCHEMAS = {"accounts": ACCOUNTS, "products": PRODUCTS, "sales_teams": SALES_TEAMS}
