"""SQL (DuckDB dialect) stating what the revenue-feed jobs that need no Unicode folding return."""

REVENUE_CTE = r"""
WITH _split AS (
    SELECT line_id, string_split(coalesce(line, ''), ',') AS f FROM revenue_log
), revenue AS (
    SELECT line_id, f[1] AS sold_at, f[2] AS product,
        CAST(f[3] AS DECIMAL(18,2)) AS quantity, CAST(f[4] AS DECIMAL(18,2)) AS rate,
        CAST(CAST(f[3] AS DECIMAL(18,2)) * CAST(f[4] AS DECIMAL(18,2)) AS DECIMAL(38,4)) AS revenue
    FROM _split
    WHERE len(f) = 4 AND regexp_full_match(f[3], '[0-9]+([.][0-9]+)?') AND regexp_full_match(f[4], '[0-9]+([.][0-9]+)?')
)
"""

REVENUE_LOG_INGEST_SQL = REVENUE_CTE + """
SELECT line_id, sold_at, product, quantity, rate, revenue FROM revenue
"""

REVENUE_BY_DAY_SQL = REVENUE_CTE + """
, _dated AS (
    SELECT CAST(try_strptime(sold_at, '%Y-%m-%d %H:%M:%S') AS DATE) AS sale_date, revenue FROM revenue
    WHERE regexp_full_match(sold_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
)
SELECT sale_date, count(*) AS lines, CAST(sum(revenue) AS DECIMAL(38,4)) AS revenue
FROM _dated WHERE sale_date IS NOT NULL GROUP BY sale_date
"""

# Revenue per exact product text, before any folding.
RAW_NAME_REVENUE_SQL = REVENUE_CTE + """
SELECT product AS product_raw, CAST(sum(revenue) AS DOUBLE) AS revenue FROM revenue GROUP BY product
"""
