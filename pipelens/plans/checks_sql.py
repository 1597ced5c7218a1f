"""The checks and loads restated as DuckDB SQL over the raw exports, for testing."""

from __future__ import annotations

from pipelens import schemas
from pipelens.plans.sql_text import ACCOUNT_COLUMNS, FEED_CHECKS, ROW_OK, with_clean_tables

DIMENSION_COLUMNS = {
    "accounts": ACCOUNT_COLUMNS,
    "products": ["product", "series", "sales_price"],
    "sales_teams": ["sales_agent", "manager", "regional_office"],
}

DEAL_FEED_KEY_VIOLATIONS_SQL = """
WITH d AS (SELECT *, count(*) AS copies FROM deal_feed GROUP BY ALL)
SELECT opportunity_id, CAST(sum(copies) AS BIGINT) AS row_count, CAST(count(*) AS BIGINT) AS distinct_rows,
  CAST(count(DISTINCT extract_ts) AS BIGINT) AS exports
FROM d GROUP BY opportunity_id
HAVING sum(copies) >= 2 OR opportunity_id IS NULL
"""


def _dimension_keys(table: str) -> str:
    key = schemas.KEYS[table]
    cols = ", ".join(DIMENSION_COLUMNS[table])
    return f"""
SELECT '{table}' AS table_name, {key} AS key_value, CAST(sum(copies) AS BIGINT) AS row_count, CAST(count(*) AS BIGINT) AS distinct_rows
FROM (SELECT {cols}, count(*) AS copies FROM {table} GROUP BY ALL) d
GROUP BY {key} HAVING sum(copies) >= 2 OR {key} IS NULL"""


DIMENSION_KEY_VIOLATIONS_SQL = "\nUNION ALL\n".join(_dimension_keys(t) for t in DIMENSION_COLUMNS)


def _feed_check(label: str, cond: str) -> str:
    col, reason = label.split(":")
    return (
        f"SELECT opportunity_id, extract_ts, '{col}' AS column_name, {col} AS raw_value, '{reason}' AS reason "
        f"FROM feed_trimmed WHERE {cond}"
    )


DEAL_FEED_TYPE_VIOLATIONS_SQL = with_clean_tables(
    "WITH checks AS (\n" + "\nUNION ALL\n".join(_feed_check(k, v) for k, v in FEED_CHECKS.items()) + "\n)\nSELECT DISTINCT * FROM checks"
)


def _dimension_lengths(table: str) -> str:
    key = schemas.KEYS[table]
    cols = ", ".join(DIMENSION_COLUMNS[table])
    parts = [
        f"SELECT '{table}' AS table_name, {key} AS key_value, '{c}' AS column_name, CAST(length({c}) AS INTEGER) AS length "
        f"FROM (SELECT DISTINCT {cols} FROM {table}) d WHERE length({c}) > {n}"
        for c, n in schemas.TEXT_LIMITS[table].items()
    ]
    return "\nUNION ALL\n".join(parts)


DIMENSION_TYPE_VIOLATIONS_SQL = "\nUNION ALL\n".join(_dimension_lengths(t) for t in DIMENSION_COLUMNS)

RECODE_PRODUCT_NAMES_SQL = """
SELECT product AS raw_product, CASE WHEN product = 'GTXPro' THEN 'GTX Pro' ELSE product END AS repaired_product,
  CAST(count(*) AS BIGINT) AS Rows
FROM deal_feed GROUP BY product
"""

LOAD_ACCOUNTS_SQL = with_clean_tables("SELECT * FROM accts")
LOAD_PRODUCTS_SQL = with_clean_tables("SELECT * FROM prods")
LOAD_SALES_TEAMS_SQL = with_clean_tables("SELECT * FROM teams")
LOAD_DEALS_SQL = with_clean_tables("SELECT * FROM deals")


def _dimension_rejected(table: str) -> str:
    key = schemas.KEYS[table]
    cols = ", ".join(DIMENSION_COLUMNS[table])
    fits = " AND ".join(f"coalesce(length({c}) <= {n}, true)" for c, n in schemas.TEXT_LIMITS[table].items())
    return f"""
SELECT '{table}' AS table_name,
  CAST(count(*) FILTER (WHERE kept) AS BIGINT) AS loaded_rows,
  CAST(coalesce(sum(copies) FILTER (WHERE NOT kept), 0) AS BIGINT) AS rejected_rows
FROM (
  SELECT *, (key_rows = 1 AND {key} IS NOT NULL AND {fits}) AS kept FROM (
    SELECT *, count(*) OVER (PARTITION BY {key}) AS key_rows
    FROM (SELECT {cols}, count(*) AS copies FROM {table} GROUP BY ALL) d
  ) k
) c"""


FULL_REFRESH_ALL_TABLES_SQL = with_clean_tables(
    "\nUNION ALL\n".join(_dimension_rejected(t) for t in DIMENSION_COLUMNS)
    + f"""
UNION ALL
SELECT 'deals' AS table_name, CAST((SELECT count(*) FROM deals) AS BIGINT) AS loaded_rows,
  CAST((SELECT count(*) FROM feed_current WHERE NOT ({ROW_OK})) AS BIGINT) AS rejected_rows"""
)

ENRICH_DEALS_SQL = with_clean_tables("""
SELECT d.*, a.sector, a.office_location, a.subsidiary_of, p.series, p.sales_price, t.manager, t.regional_office,
  CAST(date_diff('day', d.engage_date, d.close_date) AS INTEGER) AS Days_to_Close
FROM deals d
LEFT JOIN accts a ON d.account = a.account AND d.account <> ''
LEFT JOIN prods p ON d.product = p.product AND d.product <> ''
LEFT JOIN teams t ON d.sales_agent = t.sales_agent AND d.sales_agent <> ''
""")

INCREMENTAL_DEAL_UPSERT_SQL = LOAD_DEALS_SQL

STAGE_COUNTS_STREAM_SQL = with_clean_tables("""
SELECT deal_stage, CAST(count(*) AS BIGINT) AS Deals FROM deals GROUP BY deal_stage
""")

DAILY_BOOKINGS_STREAM_SQL = with_clean_tables("""
SELECT close_date, CAST(count(*) AS BIGINT) AS Won_Deals, CAST(sum(close_value) AS DECIMAL(20,2)) AS Won_Value
FROM deals WHERE deal_stage = 'Won' GROUP BY close_date
""")
