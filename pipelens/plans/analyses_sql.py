"""The account, team, product, pipeline and feed analyses restated as DuckDB
SQL over the raw exports, for testing."""

from __future__ import annotations

from pipelens.plans.sql_text import ROW_OK, count_pct, div_round, money_mean, money_pct, with_clean_tables

WON = "deal_stage = 'Won'"
LOST = "deal_stage = 'Lost'"
OPEN = "deal_stage IN ('Engaging', 'Prospecting')"
TEAM_JOIN = "LEFT JOIN teams t ON d.sales_agent = t.sales_agent AND d.sales_agent <> ''"
ACTIVITY = (
    "CASE WHEN engage_date IS NULL THEN close_date WHEN close_date IS NULL THEN engage_date "
    "ELSE greatest(engage_date, close_date) END"
)
OUTCOMES = f"""count(*) AS n, count(*) FILTER (WHERE {WON}) AS w, count(*) FILTER (WHERE {LOST}) AS l,
  count(*) FILTER (WHERE {OPEN}) AS o, sum(close_value) FILTER (WHERE {WON}) AS wv"""

ACCOUNT_HEALTH_SUMMARY_SQL = with_clean_tables(f"""
WITH per AS (
  SELECT account, {OUTCOMES}, min(engage_date) AS fe, max(close_date) AS lc FROM deals GROUP BY account
)
SELECT a.account, a.sector,
  CAST(coalesce(n, 0) AS BIGINT) AS Deals, CAST(coalesce(w, 0) AS BIGINT) AS Won,
  CAST(coalesce(l, 0) AS BIGINT) AS Lost, CAST(coalesce(o, 0) AS BIGINT) AS Open,
  CAST(coalesce(wv, 0) AS DECIMAL(20,2)) AS Won_Value,
  CAST({count_pct('coalesce(w, 0)', 'coalesce(w, 0) + coalesce(l, 0)')} AS DECIMAL(10,2)) AS Win_Rate,
  fe AS First_Engage, lc AS Last_Close
FROM accts a LEFT JOIN per p ON a.account = p.account
""")

PARENT_ACCOUNT_ROLLUP_SQL = with_clean_tables("""
WITH RECURSIVE edges AS (
  SELECT a.account AS node,
    CASE WHEN p.account IS NOT NULL AND p.account <> '' AND p.account <> a.account THEN p.account END AS parent
  FROM accts a LEFT JOIN accts p ON a.subsidiary_of = p.account
), walk(start, cur, path) AS (
  SELECT node, node, [node] FROM edges
  UNION ALL
  SELECT w.start, e.parent, list_append(w.path, e.parent)
  FROM walk w JOIN edges e ON e.node = w.cur
  WHERE e.parent IS NOT NULL AND NOT list_contains(w.path, e.parent)
), ends AS (
  SELECT * FROM walk QUALIFY row_number() OVER (PARTITION BY start ORDER BY len(path) DESC) = 1
), tops AS (
  SELECT e.start AS account,
    CASE WHEN ed.parent IS NULL THEN e.cur ELSE list_min(e.path[list_position(e.path, ed.parent):]) END AS top
  FROM ends e JOIN edges ed ON ed.node = e.cur
), per AS (
  SELECT account, count(*) AS n, sum(close_value) FILTER (WHERE deal_stage = 'Won') AS wv FROM deals GROUP BY account
)
SELECT top AS Top_Account, CAST(count(*) AS BIGINT) AS Members,
  CAST(coalesce(sum(n), 0) AS BIGINT) AS Deals, CAST(coalesce(sum(wv), 0) AS DECIMAL(20,2)) AS Won_Value
FROM tops t LEFT JOIN per p ON p.account = t.account
GROUP BY top
""")

ACCOUNT_SIZE_SEGMENTS_SQL = with_clean_tables(f"""
WITH per AS (SELECT account, {OUTCOMES} FROM deals GROUP BY account),
j AS (SELECT p.*, a.employees, a.revenue FROM per p JOIN accts a ON a.account = p.account),
b AS (
  SELECT CASE WHEN employees IS NULL THEN 'unknown' WHEN employees < 50 THEN '1-49' WHEN employees < 250 THEN '50-249'
              WHEN employees < 1000 THEN '250-999' WHEN employees < 5000 THEN '1000-4999' ELSE '5000+' END AS Size_Band,
         CASE WHEN revenue IS NULL THEN 'unknown' WHEN revenue < 1000000 THEN '<1M' WHEN revenue < 10000000 THEN '1M-10M'
              WHEN revenue < 100000000 THEN '10M-100M' ELSE '100M+' END AS Revenue_Band,
         n, w, l, wv
  FROM j
)
SELECT Size_Band, Revenue_Band, CAST(sum(n) AS BIGINT) AS Deals, CAST(sum(w) AS BIGINT) AS Won, CAST(sum(l) AS BIGINT) AS Lost,
  CAST(coalesce(sum(wv), 0) AS DECIMAL(20,2)) AS Won_Value,
  CAST({count_pct('sum(w)', 'sum(w) + sum(l)')} AS DECIMAL(10,2)) AS Win_Rate
FROM b GROUP BY 1, 2
""")

ACCOUNT_FIRST_WIN_SQL = with_clean_tables(f"""
WITH named AS (SELECT * FROM deals WHERE account IS NOT NULL AND account <> ''),
per AS (
  SELECT account, min(close_date) FILTER (WHERE {WON} AND close_date IS NOT NULL) AS fw, min(engage_date) AS fe
  FROM named GROUP BY account
)
SELECT p.account, fw AS First_Win, fe AS First_Engage, CAST(date_diff('day', fe, fw) AS INTEGER) AS Days_to_First_Win,
  CAST((SELECT count(*) FROM named x WHERE x.account = p.account AND x.close_date < p.fw) AS BIGINT) AS Deals_Before
FROM per p WHERE fw IS NOT NULL
""")

ACCOUNT_REPEAT_WIN_COHORTS_SQL = with_clean_tables(f"""
WITH wq AS (
  SELECT DISTINCT account, year(close_date) * 4 + quarter(close_date) - 1 AS q
  FROM deals WHERE {WON} AND close_date IS NOT NULL AND account IS NOT NULL AND account <> ''
),
f AS (SELECT q, min(q) OVER (PARTITION BY account) AS fq FROM wq),
g AS (SELECT fq, q - fq AS since, count(*) AS n FROM f GROUP BY 1, 2),
s AS (SELECT fq, n AS size FROM g WHERE since = 0)
SELECT CAST(g.fq // 4 AS VARCHAR) || '-Q' || CAST(g.fq % 4 + 1 AS VARCHAR) AS Cohort_Quarter,
  CAST(since AS INTEGER) AS Quarters_Since_First, CAST(size AS BIGINT) AS Cohort_Size, CAST(n AS BIGINT) AS Accounts,
  {count_pct("n", "size")} AS Share_of_Cohort
FROM g JOIN s USING (fq)
""")

ACCOUNT_CUMULATIVE_REVENUE_SQL = with_clean_tables(f"""
WITH g AS (
  SELECT account, CAST(date_trunc('month', close_date) AS DATE) AS Month, count(*) AS Wins, sum(close_value) AS mr
  FROM deals WHERE {WON} AND close_date IS NOT NULL AND account IS NOT NULL AND account <> ''
  GROUP BY 1, 2
)
SELECT account, Month, CAST(Wins AS BIGINT) AS Wins, CAST(mr AS DECIMAL(20,2)) AS Month_Revenue,
  CAST(coalesce(sum(mr) OVER (PARTITION BY account ORDER BY Month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS DECIMAL(20,2)) AS Cumulative_Revenue
FROM g
""")

DORMANT_ACCOUNTS_SQL = with_clean_tables(f"""
WITH act AS (SELECT *, {ACTIVITY} AS ad FROM deals),
m AS (SELECT max(ad) AS as_of FROM act),
per AS (
  SELECT account, max(ad) AS la, count(*) AS n, coalesce(sum(close_value) FILTER (WHERE {WON}), 0) AS wv
  FROM act GROUP BY account
)
SELECT p.account, la AS Last_Activity, CAST(n AS BIGINT) AS Deals, CAST(wv AS DECIMAL(20,2)) AS Won_Value
FROM per p JOIN (SELECT DISTINCT account FROM accts) a ON a.account = p.account CROSS JOIN m
WHERE la IS NOT NULL AND la <= CAST(as_of - INTERVAL 12 MONTH AS DATE)
""")

APPROX_TOP_ACCOUNTS_SQL = with_clean_tables(f"""
WITH per AS (
  SELECT account, coalesce(sum(close_value), 0) AS r FROM deals
  WHERE {WON} AND account IS NOT NULL AND account <> '' GROUP BY account
)
SELECT account, CAST(r AS DECIMAL(20,2)) AS Approx_Won_Value, CAST(row_number() OVER (ORDER BY r DESC, account) AS BIGINT) AS Rank
FROM per ORDER BY r DESC, account LIMIT 20
""")

REGIONAL_OFFICE_PERFORMANCE_SQL = with_clean_tables(f"""
SELECT t.regional_office, CAST(count(*) AS BIGINT) AS Deals,
  CAST(count(*) FILTER (WHERE d.{WON}) AS BIGINT) AS Won, CAST(count(*) FILTER (WHERE d.{LOST}) AS BIGINT) AS Lost,
  CAST(coalesce(sum(d.close_value) FILTER (WHERE d.{WON}), 0) AS DECIMAL(20,2)) AS Won_Value,
  CAST({count_pct(f"count(*) FILTER (WHERE d.{WON})", f"count(*) FILTER (WHERE d.{WON} OR d.{LOST})")} AS DECIMAL(10,2)) AS Win_Rate
FROM deals d {TEAM_JOIN} GROUP BY t.regional_office
""")

_DAYS = "date_diff('day', d.engage_date, d.close_date)"

AGENT_SCORECARD_SQL = with_clean_tables(f"""
SELECT d.sales_agent, t.manager, CAST(count(*) AS BIGINT) AS Total_Opportunities,
  CAST(count(*) FILTER (WHERE d.{WON}) AS BIGINT) AS Won_Opportunities,
  CAST({div_round(f"sum({_DAYS}) FILTER (WHERE d.{WON})", f"count({_DAYS}) FILTER (WHERE d.{WON})", 2)} AS DECIMAL(10,2)) AS Avg_Days_to_Close,
  CAST(coalesce(sum(d.close_value) FILTER (WHERE d.{WON}), 0) AS DECIMAL(20,2)) AS Total_Close_Value,
  CAST({count_pct(f"count(*) FILTER (WHERE d.{WON})", "count(*)")} AS DECIMAL(10,2)) AS Win_Rate
FROM deals d {TEAM_JOIN} WHERE d.close_date IS NOT NULL GROUP BY d.sales_agent, t.manager
""")

AGENT_MONTHLY_LEADERBOARD_SQL = with_clean_tables(f"""
WITH g AS (
  SELECT strftime(close_date, '%Y-%m') AS Month, sales_agent, count(*) AS n, sum(close_value) AS v
  FROM deals WHERE {WON} AND close_date IS NOT NULL GROUP BY 1, 2
)
SELECT Month, g.sales_agent, t.manager, CAST(n AS BIGINT) AS Won_Deals, CAST(v AS DECIMAL(20,2)) AS Won_Value,
  CAST(rank() OVER (PARTITION BY Month ORDER BY v DESC NULLS LAST) AS BIGINT) AS Rank
FROM g LEFT JOIN teams t ON g.sales_agent = t.sales_agent AND g.sales_agent <> ''
""")

TRAILING_12M_REVENUE_BY_MANAGER_SQL = with_clean_tables(f"""
WITH w AS (
  SELECT t.manager, CAST(date_trunc('month', d.close_date) AS DATE) AS m, d.close_value
  FROM deals d {TEAM_JOIN} WHERE d.{WON} AND d.close_date IS NOT NULL
), lm AS (SELECT max(m) AS l FROM w),
fm AS (SELECT manager, min(m) AS f FROM w GROUP BY manager),
cal AS (SELECT manager, CAST(unnest(generate_series(CAST(f AS TIMESTAMP), CAST(l AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE) AS Month FROM fm CROSS JOIN lm),
mon AS (SELECT manager, m, count(*) AS wins, coalesce(sum(close_value), 0) AS rev FROM w GROUP BY 1, 2)
SELECT c.manager, c.Month, CAST(coalesce(wins, 0) AS BIGINT) AS Wins, CAST(coalesce(rev, 0) AS DECIMAL(20,2)) AS Month_Revenue,
  CAST(sum(coalesce(rev, 0)) OVER (PARTITION BY c.manager ORDER BY c.Month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS DECIMAL(20,2)) AS Trailing_12m_Revenue
FROM cal c LEFT JOIN mon ON mon.manager IS NOT DISTINCT FROM c.manager AND mon.m = c.Month
""")

APPROX_MEDIAN_DAYS_BY_MANAGER_SQL = with_clean_tables(f"""
WITH x AS (
  SELECT t.manager AS Manager, {_DAYS} AS days FROM deals d {TEAM_JOIN}
  WHERE d.{WON} AND d.engage_date IS NOT NULL AND d.close_date IS NOT NULL
), r AS (
  SELECT Manager, days, row_number() OVER (PARTITION BY Manager ORDER BY days) AS rn, count(*) OVER (PARTITION BY Manager) AS n FROM x
)
SELECT Manager, CAST(max(n) AS BIGINT) AS Won_Deals,
  CAST(min(days) FILTER (WHERE rn >= (n + 1) // 2) AS INTEGER) AS Median_Days,
  CAST(min(days) FILTER (WHERE rn >= (9 * n + 9) // 10) AS INTEGER) AS P90_Days
FROM r GROUP BY Manager
""")

MANAGER_SIZE_SPEED_CORRELATION_SQL = with_clean_tables(f"""
WITH x AS (
  SELECT t.manager AS Manager, CAST(d.close_value AS DOUBLE) AS v, CAST({_DAYS} AS DOUBLE) AS days
  FROM deals d {TEAM_JOIN}
  WHERE d.{WON} AND d.close_value IS NOT NULL AND d.engage_date IS NOT NULL AND d.close_date IS NOT NULL
)
SELECT Manager, CAST(count(*) AS BIGINT) AS Deals,
  CASE WHEN count(*) >= 2 AND var_pop(v) > 0 AND var_pop(days) > 0 THEN corr(v, days) END AS Correlation
FROM x GROUP BY Manager
""")

MANAGER_MONTHLY_WIN_RATE_SQL = with_clean_tables(f"""
SELECT t.manager AS Manager, CAST(year(d.close_date) AS INTEGER) AS Year, CAST(month(d.close_date) AS INTEGER) AS Month,
  CAST(count(*) FILTER (WHERE d.{WON}) AS BIGINT) AS Wins, CAST(count(*) FILTER (WHERE d.{LOST}) AS BIGINT) AS Losses,
  CAST({count_pct(f"count(*) FILTER (WHERE d.{WON})", "count(*)")} AS DECIMAL(10,2)) AS Win_Rate
FROM deals d {TEAM_JOIN} WHERE d.deal_stage IN ('Won', 'Lost') GROUP BY 1, 2, 3
""")

PRODUCT_JOIN = "LEFT JOIN prods p ON d.product = p.product AND d.product <> ''"

SERIES_PERFORMANCE_SQL = with_clean_tables(f"""
SELECT p.series, CAST(count(*) AS BIGINT) AS Deals,
  CAST(count(*) FILTER (WHERE d.{WON}) AS BIGINT) AS Won, CAST(count(*) FILTER (WHERE d.{LOST}) AS BIGINT) AS Lost,
  CAST(coalesce(sum(d.close_value) FILTER (WHERE d.{WON}), 0) AS DECIMAL(20,2)) AS Won_Value,
  CAST(sum(p.sales_price) FILTER (WHERE d.{OPEN}) AS DECIMAL(28,2)) AS Open_List_Value,
  CAST({count_pct(f"count(*) FILTER (WHERE d.{WON})", f"count(*) FILTER (WHERE d.{WON} OR d.{LOST})")} AS DECIMAL(10,2)) AS Win_Rate
FROM deals d {PRODUCT_JOIN} GROUP BY p.series
""")

PRODUCT_SECTOR_MATRIX_SQL = with_clean_tables(f"""
WITH g AS (
  SELECT d.product, a.sector, count(*) AS n, sum(d.close_value) AS v
  FROM deals d LEFT JOIN accts a ON d.account = a.account AND d.account <> ''
  WHERE d.{WON} GROUP BY 1, 2
)
SELECT product, sector, CAST(n AS BIGINT) AS Won_Deals, CAST(v AS DECIMAL(20,2)) AS Won_Value,
  CAST({money_pct('v', 'sum(v) OVER (PARTITION BY product)')} AS DECIMAL(10,2)) AS Share_of_Product
FROM g
""")

WON_VALUE_SPREAD_BY_PRODUCT_SQL = with_clean_tables(f"""
SELECT product, CAST(count(*) AS BIGINT) AS Won_Deals,
  CAST({money_mean('sum(close_value)', 'count(*)')} AS DECIMAL(10,2)) AS Mean_Value,
  stddev_pop(close_value) AS Stddev_Pop, stddev_samp(close_value) AS Stddev_Samp,
  min(close_value) AS Min_Value, max(close_value) AS Max_Value
FROM deals WHERE {WON} AND close_value IS NOT NULL GROUP BY product
""")

DEAL_VALUE_OUTLIERS_SQL = with_clean_tables(f"""
WITH w AS (SELECT opportunity_id, product, close_value FROM deals WHERE {WON} AND close_value IS NOT NULL),
s AS (SELECT product, avg(CAST(close_value AS DOUBLE)) AS m, stddev_pop(CAST(close_value AS DOUBLE)) AS sd FROM w GROUP BY product)
SELECT w.opportunity_id, w.product, w.close_value, (CAST(w.close_value AS DOUBLE) - s.m) / s.sd AS Z_Score
FROM w JOIN s ON w.product IS NOT DISTINCT FROM s.product
WHERE s.sd > 0 AND abs((CAST(w.close_value AS DOUBLE) - s.m) / s.sd) > 3
""")

PRICE_REALIZATION_SQL = with_clean_tables(f"""
SELECT d.product, CAST(count(*) AS BIGINT) AS Won_Deals, CAST(sum(d.close_value) AS DECIMAL(20,2)) AS Won_Value,
  CAST(sum(p.sales_price) AS DECIMAL(28,2)) AS List_Value,
  CAST({money_pct('sum(d.close_value)', 'sum(p.sales_price)')} AS DECIMAL(10,2)) AS Realization,
  CAST(count(*) FILTER (WHERE d.close_value < p.sales_price) AS BIGINT) AS Below_List
FROM deals d JOIN prods p ON d.product = p.product
WHERE d.{WON} AND d.close_value IS NOT NULL AND p.sales_price > 0
GROUP BY d.product
""")

PRODUCT_PAIR_ACCOUNTS_SQL = with_clean_tables(f"""
WITH w AS (
  SELECT DISTINCT account, product FROM deals
  WHERE {WON} AND product IS NOT NULL AND account IS NOT NULL AND account <> ''
), n AS (SELECT count(DISTINCT account) AS n FROM w)
SELECT a.product AS product_1, b.product AS product_2, CAST(count(*) AS BIGINT) AS Accounts,
  CAST({div_round('count(*)', 'max(n)', 4)} AS DECIMAL(10,4)) AS Share
FROM w a JOIN w b ON a.account = b.account AND a.product < b.product CROSS JOIN n
GROUP BY 1, 2
""")

ENGAGE_COHORT_WIN_RATE_SQL = with_clean_tables(f"""
SELECT strftime(engage_date, '%Y-%m') AS Cohort, CAST(count(*) AS BIGINT) AS Deals,
  CAST(count(*) FILTER (WHERE {WON}) AS BIGINT) AS Won, CAST(count(*) FILTER (WHERE {LOST}) AS BIGINT) AS Lost,
  CAST(count(*) - count(*) FILTER (WHERE {WON}) - count(*) FILTER (WHERE {LOST}) AS BIGINT) AS Still_Open,
  CAST(round(median(date_diff('day', engage_date, close_date)) FILTER (WHERE {WON} AND close_date IS NOT NULL), 1) AS DECIMAL(10,1)) AS Median_Days_Won,
  CAST({count_pct(f"count(*) FILTER (WHERE {WON})", f"count(*) FILTER (WHERE {WON} OR {LOST})")} AS DECIMAL(10,2)) AS Win_Rate
FROM deals WHERE engage_date IS NOT NULL GROUP BY 1
""")

OPEN_DEAL_AGING_SQL = with_clean_tables(f"""
WITH m AS (SELECT max({ACTIVITY}) AS as_of FROM deals),
o AS (
  SELECT d.deal_stage,
    CASE WHEN date_diff('day', d.engage_date, m.as_of) IS NULL THEN 'no date'
         WHEN date_diff('day', d.engage_date, m.as_of) <= 30 THEN '0-30'
         WHEN date_diff('day', d.engage_date, m.as_of) <= 60 THEN '31-60'
         WHEN date_diff('day', d.engage_date, m.as_of) <= 90 THEN '61-90'
         WHEN date_diff('day', d.engage_date, m.as_of) <= 180 THEN '91-180'
         ELSE '181+' END AS Age_Band,
    p.sales_price
  FROM deals d CROSS JOIN m {PRODUCT_JOIN}
  WHERE d.{OPEN}
)
SELECT deal_stage, Age_Band, CAST(count(*) AS BIGINT) AS Deals, CAST(sum(sales_price) AS DECIMAL(28,2)) AS List_Value
FROM o GROUP BY 1, 2
""")


def _orphans(reference: str, cte: str, key: str) -> str:
    return f"""
SELECT '{reference}' AS reference, d.{reference} AS value, CAST(count(*) AS BIGINT) AS Deals,
  CAST(coalesce(sum(d.close_value) FILTER (WHERE d.{WON}), 0) AS DECIMAL(20,2)) AS Won_Value
FROM deals d WHERE NOT EXISTS (SELECT 1 FROM {cte} k WHERE k.{key} = d.{reference})
GROUP BY d.{reference}"""


DEAL_ORPHAN_REFERENCES_SQL = with_clean_tables(
    "\nUNION ALL\n".join(
        [_orphans("account", "accts", "account"), _orphans("product", "prods", "product"), _orphans("sales_agent", "teams", "sales_agent")]
    )
)

APPROX_DISTINCT_ACCOUNTS_BY_AGENT_SQL = with_clean_tables("""
SELECT sales_agent, CAST(count(*) AS BIGINT) AS Deals,
  CAST(count(DISTINCT account) FILTER (WHERE account <> '') AS BIGINT) AS Accounts
FROM deals GROUP BY sales_agent
""")

STAGE_AS_OF_SQL = with_clean_tables("""
WITH c AS (
  SELECT * FROM feed_trimmed WHERE extract_ts <= TIMESTAMPTZ '2023-07-01 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY opportunity_id ORDER BY extract_ts DESC) = 1
)
SELECT deal_stage, CAST(count(*) AS BIGINT) AS Deals,
  CAST(sum(CASE WHEN regexp_full_match(v_txt, '-?[0-9]{1,8}([.][0-9]{1,2})?') THEN TRY_CAST(v_txt AS DECIMAL(10,2)) END) AS DECIMAL(20,2)) AS Exported_Value
FROM c GROUP BY deal_stage
""")

STAGE_TRANSITIONS_SQL = """
WITH d AS (SELECT DISTINCT opportunity_id, extract_ts, deal_stage FROM deal_feed),
l AS (
  SELECT *, lag(extract_ts) OVER (PARTITION BY opportunity_id ORDER BY extract_ts) AS pts,
            lag(deal_stage) OVER (PARTITION BY opportunity_id ORDER BY extract_ts) AS pst
  FROM d
)
SELECT pst AS From_Stage, deal_stage AS To_Stage, CAST(count(*) AS BIGINT) AS Transitions,
  CAST(round(median((epoch_us(extract_ts) - epoch_us(pts)) // 86400000000), 1) AS DECIMAL(10,1)) AS Median_Days
FROM l WHERE pts IS NOT NULL AND pst IS DISTINCT FROM deal_stage
GROUP BY 1, 2
"""

STAGE_DWELL_TIME_SQL = f"""
WITH d AS (SELECT DISTINCT opportunity_id, extract_ts, deal_stage FROM deal_feed),
l AS (
  SELECT *, row_number() OVER w AS rn, lag(deal_stage) OVER w AS pst
  FROM d WINDOW w AS (PARTITION BY opportunity_id ORDER BY extract_ts)
),
s AS (SELECT opportunity_id, extract_ts, deal_stage FROM l WHERE rn = 1 OR pst IS DISTINCT FROM deal_stage),
n AS (
  SELECT deal_stage, lead(extract_ts) OVER (PARTITION BY opportunity_id ORDER BY extract_ts) AS nts, extract_ts FROM s
),
t AS (SELECT deal_stage, nts, (epoch_us(nts) - epoch_us(extract_ts)) // 86400000000 AS days FROM n)
SELECT deal_stage AS Stage, CAST(count(nts) AS BIGINT) AS Completed_Stays,
  CAST(count(*) - count(nts) AS BIGINT) AS Open_Stays,
  CAST({div_round("sum(days)", "count(days)", 1)} AS DECIMAL(10,1)) AS Mean_Days,
  CAST(round(median(days), 1) AS DECIMAL(10,1)) AS Median_Days
FROM t GROUP BY 1
"""

LATE_ARRIVALS_SQL = with_clean_tables(f"""
WITH c AS (SELECT * FROM feed_current WHERE {ROW_OK}),
e AS (
  SELECT strftime(CAST(timezone('UTC', extract_ts) AS DATE), '%Y-%m') AS Export_Month,
    date_diff('day', coalesce(TRY_CAST(c_txt AS DATE), TRY_CAST(e_txt AS DATE)), CAST(timezone('UTC', extract_ts) AS DATE)) AS delay
  FROM c WHERE coalesce(TRY_CAST(c_txt AS DATE), TRY_CAST(e_txt AS DATE)) IS NOT NULL
)
SELECT Export_Month, CAST(count(*) AS BIGINT) AS Deals, CAST(count(*) FILTER (WHERE delay > 7) AS BIGINT) AS Late_7,
  CAST(count(*) FILTER (WHERE delay > 30) AS BIGINT) AS Late_30, CAST(max(delay) AS INTEGER) AS Max_Delay
FROM e GROUP BY 1
""")

FEED_EXPORT_SUMMARY_SQL = with_clean_tables(f"""
WITH f AS (SELECT *, CAST(timezone('UTC', extract_ts) AS DATE) AS dday FROM feed_trimmed),
copies AS (SELECT *, count(*) AS c FROM f GROUP BY ALL),
per_day AS (
  SELECT dday, sum(c) AS rows_, sum(c - 1) AS replayed, coalesce(sum(c) FILTER (WHERE NOT ({ROW_OK})), 0) AS rejected
  FROM copies GROUP BY dday
),
id_days AS (SELECT DISTINCT opportunity_id, dday FROM f),
firsts AS (SELECT opportunity_id, min(dday) AS fd FROM id_days GROUP BY 1),
nd AS (
  SELECT i.dday, count(*) FILTER (WHERE i.dday = fd) AS new_deals, count(*) FILTER (WHERE i.dday > fd) AS updated
  FROM id_days i JOIN firsts USING (opportunity_id) GROUP BY 1
)
SELECT p.dday AS Export_Date, CAST(rows_ AS BIGINT) AS Rows, CAST(replayed AS BIGINT) AS Replayed,
  CAST(new_deals AS BIGINT) AS New_Deals, CAST(updated AS BIGINT) AS Updated_Deals, CAST(rejected AS BIGINT) AS Rejected
FROM per_day p JOIN nd ON nd.dday = p.dday
""")
