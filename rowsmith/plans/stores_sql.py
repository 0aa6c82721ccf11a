"""SQL (DuckDB dialect) stating what the jobs in :mod:`rowsmith.plans.stores` return, used to test them."""

from rowsmith.plans.sales_sql import SALES_CTE

REGIONAL_SALES_REPORT_SQL = SALES_CTE + """
, s AS (SELECT split_part(feed, '/', 1) AS store, count(*) AS lines, sum(quantity) AS quantity, sum(revenue) AS revenue FROM sales GROUP BY 1
), j AS (SELECT s.*, region, size, floor_m2 FROM s LEFT JOIN stores USING (store)
), l AS (
    SELECT 'size' AS level, * FROM j
    UNION ALL SELECT 'region', * REPLACE (NULL AS size) FROM j
    UNION ALL SELECT 'total', * REPLACE (NULL AS region, NULL AS size) FROM j
)
SELECT level, region, size, count(*) AS stores, CAST(sum(lines) AS BIGINT) AS lines, CAST(sum(quantity) AS BIGINT) AS quantity,
    CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue,
    CAST(sum(revenue) FILTER (WHERE floor_m2 > 0) AS DOUBLE) / sum(floor_m2) FILTER (WHERE floor_m2 > 0) AS revenue_per_m2
FROM l GROUP BY level, region, size
"""

STORE_SALES_SHIFTS_SQL = SALES_CTE + """
, c AS (SELECT split_part(feed, '/', 1) AS store, sale_date AS day, count(*) AS n FROM sales GROUP BY 1, 2
), d AS (
    SELECT store, day, coalesce(n, 0) AS n FROM (SELECT DISTINCT store FROM c)
    CROSS JOIN (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM c) LEFT JOIN c USING (store, day)
), t AS (
    SELECT a.store, a.day, avg(b.n) FILTER (WHERE b.day < a.day) AS mean_before, avg(b.n) FILTER (WHERE b.day >= a.day) AS mean_after,
        1 - (var_pop(b.n) FILTER (WHERE b.day < a.day) * count(*) FILTER (WHERE b.day < a.day)
           + var_pop(b.n) FILTER (WHERE b.day >= a.day) * count(*) FILTER (WHERE b.day >= a.day)) / (var_pop(b.n) * count(*)) AS fit
    FROM d a JOIN d b USING (store) GROUP BY a.store, a.day HAVING var_pop(b.n) > 0 AND count(*) FILTER (WHERE b.day < a.day) > 0
), m AS (SELECT *, max(fit) OVER (PARTITION BY store) AS best FROM t)
SELECT store, day AS shift_date, mean_before, mean_after, fit FROM m WHERE fit >= best - 1e-9
QUALIFY row_number() OVER (PARTITION BY store ORDER BY day) = 1
"""

PRICE_LIST_CHECK_SQL = SALES_CTE + """
, p AS (SELECT * FROM price_list WHERE valid_from IS NOT NULL QUALIFY row_number() OVER (PARTITION BY product_id, valid_from ORDER BY price_id DESC) = 1
), j AS (SELECT s.*, p.list_price FROM sales s ASOF LEFT JOIN p ON s.product_id = p.product_id AND s.sold_at >= p.valid_from)
SELECT line_id, product_id, sold_at, unit_price, list_price, CAST((unit_price - list_price) * quantity AS DECIMAL(38,2)) AS difference
FROM j WHERE list_price IS NULL OR unit_price <> list_price
"""
