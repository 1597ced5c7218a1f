"""SQL statements for what customers, agents and open deals do over time.

They run over the raw exports registered as views under their names.
"""

from __future__ import annotations

from pipelens.plans.sql_text import FEED_TRIMMED, ROW_OK, count_pct, div_round, with_clean_tables

DEAL_HISTORY_SQL = """
WITH exported AS (SELECT DISTINCT * FROM deal_feed),
marked AS (
  SELECT *, ROW(sales_agent, product, account, deal_stage, engage_date, close_date, close_value) AS state,
    lag(ROW(sales_agent, product, account, deal_stage, engage_date, close_date, close_value)) OVER w AS before,
    row_number() OVER w AS n
  FROM exported WINDOW w AS (PARTITION BY opportunity_id ORDER BY extract_ts)
)
SELECT opportunity_id, sales_agent, product, account, deal_stage, engage_date, close_date, close_value,
  extract_ts AS Valid_From, lead(extract_ts) OVER (PARTITION BY opportunity_id ORDER BY extract_ts) AS Valid_To
FROM marked WHERE n = 1 OR state IS DISTINCT FROM before
"""

STALLED_DEALS_SQL = """
WITH exported AS (SELECT DISTINCT opportunity_id, extract_ts, deal_stage FROM deal_feed),
steps AS (
  SELECT *, lead(extract_ts) OVER (PARTITION BY opportunity_id ORDER BY extract_ts) AS next_ts FROM exported
)
SELECT opportunity_id, deal_stage AS Stalled_Stage, extract_ts AS Last_Update, next_ts AS Resumed_At
FROM steps
WHERE deal_stage IN ('Engaging', 'Prospecting')
  AND epoch_us(coalesce(next_ts, (SELECT max(extract_ts) FROM deal_feed))) - epoch_us(extract_ts) > 2592000000000
"""

RECOMMEND_NEXT_PRODUCTS_SQL = with_clean_tables(
    f"""
WITH bought AS (
  SELECT DISTINCT account, product FROM deals
  WHERE deal_stage = 'Won' AND account <> '' AND product IN (SELECT product FROM prods)
),
buyers AS (SELECT product, count(*) AS n FROM bought GROUP BY product),
rates AS (
  SELECT q.product AS had, p.product, {div_round("count(*)", "any_value(buyers.n)", 4)} AS rate
  FROM bought q JOIN bought p ON q.account = p.account AND q.product <> p.product
  JOIN buyers ON buyers.product = q.product
  GROUP BY ALL
),
scored AS (
  SELECT b.account, r.product, max(r.rate) AS score
  FROM bought b JOIN rates r ON r.had = b.product
  WHERE NOT EXISTS (SELECT 1 FROM bought x WHERE x.account = b.account AND x.product = r.product)
  GROUP BY ALL HAVING max(r.rate) > 0
)
SELECT account, product, row_number() OVER (PARTITION BY account ORDER BY score DESC, product) AS Rank, score AS Score
FROM scored QUALIFY Rank <= 3
"""
)

FORECAST_ACCURACY_SQL = with_clean_tables(
    f"""
WITH closed AS (
  SELECT * FROM deals WHERE deal_stage IN ('Won', 'Lost') AND close_date IS NOT NULL
),
last AS (
  SELECT c.opportunity_id, arg_max(f.expected_close_date, f.extract_ts) AS expected
  FROM closed c JOIN close_forecasts f ON f.opportunity_id = c.opportunity_id
    AND f.expected_close_date IS NOT NULL AND CAST(f.extract_ts AT TIME ZONE 'UTC' AS DATE) < c.close_date
  GROUP BY ALL
)
SELECT sales_agent, count(*) AS Closed_Deals, count(expected) AS Forecast_Deals,
  {div_round("sum(abs(close_date - expected))", "count(expected)", 2)} AS Avg_Days_Missed,
  {div_round("sum(close_date - expected)", "count(expected)", 2)} AS Avg_Days_Late
FROM closed LEFT JOIN last USING (opportunity_id) GROUP BY sales_agent
"""
)

EXPECTED_REVENUE_BY_CLOSE_MONTH_SQL = with_clean_tables(
    """
WITH latest AS (
  SELECT opportunity_id, expected_close_date AS expected FROM close_forecasts
  QUALIFY row_number() OVER (PARTITION BY opportunity_id ORDER BY extract_ts DESC) = 1
),
rates AS (
  SELECT product, count(*) FILTER (deal_stage = 'Won') / count(*) AS rate FROM deals
  WHERE deal_stage IN ('Won', 'Lost') GROUP BY product
)
SELECT strftime(expected, '%Y-%m') AS Expected_Month, count(*) AS Deals,
  coalesce(sum(sales_price), 0) AS List_Value,
  coalesce(sum(CAST(sales_price AS DOUBLE) * rate), 0.0) AS Expected_Value
FROM deals LEFT JOIN latest USING (opportunity_id) LEFT JOIN prods USING (product) LEFT JOIN rates USING (product)
WHERE deal_stage IN ('Engaging', 'Prospecting') GROUP BY 1
"""
)

ACCOUNT_RFM_SEGMENTS_SQL = with_clean_tables(
    """
WITH wins AS (SELECT * FROM deals WHERE deal_stage = 'Won' AND close_date IS NOT NULL AND account <> ''),
per AS (
  SELECT account, (SELECT max(close_date) FROM wins) - max(close_date) AS days, count(*) AS n,
    coalesce(sum(close_value), 0) AS value
  FROM wins GROUP BY account
)
SELECT account, days AS Recency_Days, n AS Won_Deals, value AS Won_Value,
  1 + 5 * (rank() OVER (ORDER BY days DESC) - 1) // count(*) OVER () AS Recency_Score,
  1 + 5 * (rank() OVER (ORDER BY n) - 1) // count(*) OVER () AS Frequency_Score,
  1 + 5 * (rank() OVER (ORDER BY value) - 1) // count(*) OVER () AS Value_Score
FROM per
"""
)

TIME_TO_WIN_CURVE_SQL = with_clean_tables(
    """
WITH timed AS (
  SELECT deal_stage = 'Won' AS won,
    CASE WHEN deal_stage = 'Won' THEN close_date
      ELSE (SELECT greatest(max(engage_date), max(close_date)) FROM deals) END - engage_date AS days
  FROM deals
),
per AS (SELECT days, count(*) AS n, count(*) FILTER (won) AS won FROM timed WHERE days >= 0 GROUP BY days),
risk AS (SELECT days, won, sum(n) OVER (ORDER BY days DESC) AS at_risk FROM per)
SELECT days AS Days, at_risk AS At_Risk, won AS Won_Deals,
  (SELECT product(1 - r.won / r.at_risk) FROM risk r WHERE r.days <= risk.days) AS Not_Won
FROM risk WHERE won > 0
"""
)

PURCHASE_SEQUENCE_PAIRS_SQL = with_clean_tables(
    f"""
WITH taken AS (
  SELECT account, product, min(close_date) AS day FROM deals
  WHERE deal_stage = 'Won' AND close_date IS NOT NULL AND account <> '' AND product IN (SELECT product FROM prods)
  GROUP BY ALL
),
buyers AS (SELECT count(DISTINCT account) AS n FROM taken)
SELECT a.product || ' > ' || b.product AS Sequence, 2 AS Products, count(*) AS Accounts,
  {count_pct("count(*)", "any_value(buyers.n)")} AS Share
FROM taken a JOIN taken b ON a.account = b.account AND a.day < b.day, buyers
GROUP BY a.product, b.product HAVING count(*) * 10 >= any_value(buyers.n)
"""
)

WON_REVENUE_RESTATEMENT_SQL = f"""
WITH {FEED_TRIMMED.strip()},
ends AS (SELECT DISTINCT date_trunc('month', extract_ts AT TIME ZONE 'UTC') AS m FROM deal_feed),
states AS (
  SELECT m, opportunity_id, deal_stage, TRY_CAST(c_txt AS DATE) AS closed, TRY_CAST(v_txt AS DECIMAL(10,2)) AS v, {ROW_OK} AS ok
  FROM ends JOIN feed_trimmed ON (extract_ts AT TIME ZONE 'UTC') < m + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY m, opportunity_id ORDER BY extract_ts DESC) = 1
),
won AS (SELECT m, strftime(closed, '%Y-%m') AS c, v FROM states WHERE ok AND deal_stage = 'Won' AND closed IS NOT NULL),
known AS (
  SELECT cs.c, ends.m, count(won.m) AS n, coalesce(sum(v), 0) AS total
  FROM (SELECT DISTINCT c FROM won) cs CROSS JOIN ends LEFT JOIN won ON won.c = cs.c AND won.m = ends.m GROUP BY ALL
),
steps AS (
  SELECT *, coalesce(lag(n) OVER w, 0) AS n0, coalesce(lag(total) OVER w, 0) AS total0
  FROM known WINDOW w AS (PARTITION BY c ORDER BY m)
)
SELECT c AS Close_Month, strftime(m, '%Y-%m') AS Known_Month, n AS Won_Deals, total AS Won_Value, total - total0 AS Change
FROM steps WHERE n <> n0 OR total <> total0
"""

MONTHLY_DEAL_FLOW_SQL = with_clean_tables(
    """
WITH flowing AS (
  SELECT manager, date_trunc('month', engage_date) AS e, sales_price, deal_stage,
    CASE WHEN deal_stage IN ('Won', 'Lost') THEN date_trunc('month', close_date) END AS c
  FROM deals LEFT JOIN teams USING (sales_agent) LEFT JOIN prods USING (product)
  WHERE engage_date IS NOT NULL
    AND (deal_stage IN ('Engaging', 'Prospecting') OR (deal_stage IN ('Won', 'Lost') AND close_date >= engage_date))
),
months AS (
  SELECT manager, unnest(generate_series(min(e), (SELECT greatest(max(e), max(c)) FROM flowing), INTERVAL 1 MONTH)) AS m
  FROM flowing GROUP BY manager
)
SELECT m.manager, CAST(m.m AS DATE) AS Month, count(*) FILTER (e < m.m AND (c IS NULL OR c >= m.m)) AS Open_Start,
  count(*) FILTER (e = m.m) AS Engaged, count(*) FILTER (c = m.m AND deal_stage = 'Won') AS Won,
  count(*) FILTER (c = m.m AND deal_stage = 'Lost') AS Lost, count(*) FILTER (c IS NULL OR c > m.m) AS Open_End,
  coalesce(sum(sales_price) FILTER (c IS NULL OR c > m.m), 0) AS Open_End_List_Value
FROM months m JOIN flowing f ON f.manager IS NOT DISTINCT FROM m.manager AND f.e <= m.m GROUP BY m.manager, m.m
"""
)

AGENT_WORKLOAD_WIN_RATE_SQL = with_clean_tables(
    f"""
WITH timed AS (
  SELECT opportunity_id AS id, sales_agent, engage_date AS e, close_date AS c, deal_stage AS stage FROM deals
  WHERE engage_date IS NOT NULL AND (close_date IS NOT NULL OR coalesce(deal_stage NOT IN ('Won', 'Lost'), true))
),
days AS (
  SELECT d.sales_agent, d.e AS day, count(*) AS open
  FROM (SELECT DISTINCT sales_agent, e FROM timed) d JOIN timed o
    ON o.sales_agent IS NOT DISTINCT FROM d.sales_agent AND o.e <= d.e AND (o.c IS NULL OR o.c >= d.e)
  GROUP BY ALL
),
loads AS (
  SELECT t.sales_agent, stage = 'Won' AS won, coalesce(open, 0) - CASE WHEN c >= e THEN 1 ELSE 0 END AS load
  FROM timed t LEFT JOIN days d ON d.sales_agent IS NOT DISTINCT FROM t.sales_agent AND d.day = t.e
  WHERE stage IN ('Won', 'Lost')
),
marked AS (SELECT *, median(load) OVER (PARTITION BY sales_agent) AS mid FROM loads)
SELECT sales_agent, count(*) AS Closed_Deals, max(load) AS Peak_Load, CAST(max(mid) AS DECIMAL(20,1)) AS Median_Load,
  {count_pct("count(*) FILTER (won AND load > mid)", "count(*) FILTER (load > mid)")} AS Busy_Win_Rate,
  {count_pct("count(*) FILTER (won AND load <= mid)", "count(*) FILTER (load <= mid)")} AS Quiet_Win_Rate
FROM marked GROUP BY sales_agent
"""
)
