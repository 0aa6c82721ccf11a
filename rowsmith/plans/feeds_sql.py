"""SQL (DuckDB dialect) stating what the feed comparison and repair jobs return."""

from rowsmith.plans.sales_sql import SALES_CTE

STORE_FEED_GAPS_SQL = """
WITH a AS (
    SELECT DISTINCT split_part(feed, '/', 1) AS store, CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day FROM purchase_log
), checked AS (
    SELECT store, CAST(unnest(generate_series((SELECT min(day) FROM a), (SELECT max(day) FROM a), INTERVAL 1 DAY)) AS DATE) AS day
    FROM (SELECT DISTINCT store FROM a)
), missing AS (
    SELECT store, day, day - CAST(row_number() OVER (PARTITION BY store ORDER BY day) AS INTEGER) AS run
    FROM (SELECT * FROM checked EXCEPT SELECT * FROM a)
)
SELECT store, min(day) AS first_day, max(day) AS last_day, count(*) AS days, max(day) = (SELECT max(day) FROM a) AS stopped
FROM missing GROUP BY store, run
"""

UNTIMED_SALES_RECOVERY_SQL = SALES_CTE + r"""
, u AS (
    SELECT *, CASE WHEN regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?')
        THEN TRY_CAST(f[2] AS TIMESTAMP) END AS readable
    FROM _checked
    WHERE reason = 'bad_time' AND regexp_full_match(f[4], '[0-9]+') AND regexp_full_match(f[5], '[0-9]+')
)
SELECT line_id, feed, f[1] AS product_id, coalesce(readable, received_at AT TIME ZONE 'UTC') AS sold_at,
    CASE WHEN readable IS NULL THEN 'fallback' ELSE 'line' END AS time_source, f[3] AS product,
    CAST(f[4] AS DECIMAL(18,2)) AS unit_price, CAST(f[5] AS BIGINT) AS quantity
FROM u
"""

SALES_FEEDS_RECONCILIATION_SQL = SALES_CTE + r"""
, t AS (
    SELECT sale_date, product, sum(quantity) AS q, sum(revenue) AS r FROM sales GROUP BY ALL
), s AS (
    SELECT string_split(line, ',') AS f FROM revenue_log
), c AS (
    SELECT CAST(TRY_CAST(f[1] AS TIMESTAMP) AS DATE) AS sale_date, f[2] AS product,
        sum(CAST(f[3] AS DECIMAL(18,6))) AS q, sum(CAST(f[3] AS DECIMAL(18,6)) * CAST(f[4] AS DECIMAL(18,6))) AS r
    FROM s
    WHERE len(f) = 4 AND regexp_full_match(f[1], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
        AND TRY_CAST(f[1] AS TIMESTAMP) IS NOT NULL
        AND regexp_full_match(f[3], '[0-9]+([.][0-9]+)?') AND regexp_full_match(f[4], '[0-9]+([.][0-9]+)?')
    GROUP BY ALL
), b AS (
    SELECT coalesce(t.sale_date, c.sale_date) AS sale_date, coalesce(t.product, c.product) AS product,
        CAST(round(coalesce(t.q, 0), 4) AS DECIMAL(38,4)) AS tab_quantity, CAST(round(coalesce(t.r, 0), 4) AS DECIMAL(38,4)) AS tab_revenue,
        CAST(round(coalesce(c.q, 0), 4) AS DECIMAL(38,4)) AS comma_quantity, CAST(round(coalesce(c.r, 0), 4) AS DECIMAL(38,4)) AS comma_revenue,
        c.product IS NULL AS no_comma, t.product IS NULL AS no_tab
    FROM t FULL JOIN c ON t.sale_date = c.sale_date AND t.product = c.product
)
SELECT * EXCLUDE (no_comma, no_tab), CASE WHEN no_comma THEN 'tab_only' WHEN no_tab THEN 'comma_only'
    WHEN tab_quantity = comma_quantity AND tab_revenue = comma_revenue THEN 'match' ELSE 'differs' END AS status
FROM b
"""
