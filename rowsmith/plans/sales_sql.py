"""SQL (DuckDB dialect) stating what the point-of-sale jobs return, used to test them.

Each constant states in plain SQL what the job of the same name in :mod:`rowsmith.plans.sales`
returns, over tables registered as views under their own names.
"""

# Shared: distinct delivered lines, the first failed rule, and typed valid sales.
SALES_CTE = r"""
WITH _distinct AS (
    SELECT DISTINCT line_id, feed, received_at, line FROM purchase_log
), _split AS (
    SELECT *, string_split(coalesce(line, ''), chr(9)) AS f FROM _distinct
), _checked AS (
    SELECT line_id, feed, received_at, line, f,
        CASE WHEN len(f) <> 5 THEN 'field_count'
             WHEN NOT regexp_full_match(f[1], '[0-9]+') THEN 'bad_id'
             WHEN NOT regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{6}')
                  OR try_strptime(f[2], '%Y-%m-%d %H:%M:%S.%f') IS NULL THEN 'bad_time'
             WHEN NOT regexp_full_match(f[4], '[0-9]+') THEN 'bad_price'
             WHEN NOT regexp_full_match(f[5], '[0-9]+') THEN 'bad_quantity'
        END AS reason
    FROM _split
), sales AS (
    SELECT line_id, feed, received_at, line, f[1] AS product_id,
        TRY_CAST(f[2] AS TIMESTAMP) AS sold_at, f[3] AS product,
        TRY_CAST(f[4] AS DECIMAL(18,2)) AS unit_price, TRY_CAST(f[5] AS BIGINT) AS quantity,
        CAST(TRY_CAST(f[4] AS DECIMAL(18,2)) * TRY_CAST(f[5] AS BIGINT) AS DECIMAL(38,2)) AS revenue,
        CAST(TRY_CAST(f[2] AS TIMESTAMP) AS DATE) AS sale_date
    FROM _checked WHERE reason IS NULL
)
"""

PURCHASE_LOG_INGEST_SQL = SALES_CTE + """
SELECT line_id, feed, received_at, product_id, sold_at, product, unit_price, quantity FROM sales
"""

PURCHASE_QUARANTINE_SQL = SALES_CTE + """
SELECT line_id, feed, line, reason FROM _checked WHERE reason IS NOT NULL
"""

SALES_CLEANUP_SQL = SALES_CTE + """
SELECT line_id, sale_date, product, unit_price, quantity, revenue FROM sales
"""

SELLER_TIERS_SQL = SALES_CTE + """
SELECT line_id, 'top' AS tag, product FROM sales WHERE quantity >= 1000
UNION ALL
SELECT line_id, 'poor' AS tag, product FROM sales WHERE quantity <= 5
"""

TOP_SELLERS_ON_OFFER_SQL = SALES_CTE + """
SELECT line_id, product_id, product FROM sales
WHERE quantity >= 90 AND product_id IN (SELECT product_id FROM offers)
"""

HOURLY_SALES_SQL = SALES_CTE + r"""
, _stamped AS (
    SELECT try_strptime(substr(regexp_extract(line,
        '(?s)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}.[0-9]{6}', 0), 1, 19), '%Y-%m-%d %H:%M:%S') AS t
    FROM _distinct
), _windows AS (
    SELECT make_timestamp((epoch_us(t) // 1800000000 - k) * 1800000000) AS window_start
    FROM _stamped, (VALUES (0), (1)) AS v(k)
    WHERE t IS NOT NULL
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS count
FROM _windows GROUP BY window_start
"""

DAILY_PRODUCT_SALES_SQL = SALES_CTE + """
SELECT sale_date, product_id, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS quantity,
    CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue
FROM sales GROUP BY sale_date, product_id
"""

PRODUCT_SALES_SUMMARY_SQL = SALES_CTE + """
SELECT product_id, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS quantity,
    CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue, min(sold_at) AS first_sold, max(sold_at) AS last_sold,
    count(DISTINCT product) AS names
FROM sales GROUP BY product_id
"""

STORE_DAILY_SALES_SQL = SALES_CTE + """
SELECT split_part(feed, '/', 1) AS store, sale_date, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS quantity,
    CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue
FROM sales GROUP BY 1, 2
"""

HOURLY_REVENUE_SQL = SALES_CTE + """
SELECT date_trunc('hour', sold_at) AS window_start, date_trunc('hour', sold_at) + INTERVAL 1 HOUR AS window_end,
    count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS quantity, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue
FROM sales GROUP BY 1, 2
"""

HOUR_OF_DAY_PROFILE_SQL = SALES_CTE + """
SELECT CAST(hour(sold_at) AS INTEGER) AS hour, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS quantity,
    CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue, count(DISTINCT sale_date) AS days
FROM sales GROUP BY 1
"""

PRODUCT_HOURLY_SLIDING_COUNTS_SQL = SALES_CTE + """
, _windows AS (
    SELECT product_id, quantity, make_timestamp((epoch_us(sold_at) // 1800000000 - k) * 1800000000) AS window_start
    FROM sales, (VALUES (0), (1)) AS v(k)
)
SELECT product_id, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS lines,
    CAST(sum(quantity) AS BIGINT) AS quantity
FROM _windows GROUP BY product_id, window_start
"""

DAILY_TOP_PRODUCTS_SQL = SALES_CTE + """
, _daily AS (
    SELECT sale_date, product_id, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue FROM sales GROUP BY 1, 2
), _ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY sale_date ORDER BY revenue DESC, product_id) AS INTEGER) AS rank
    FROM _daily
)
SELECT sale_date, rank, product_id, revenue FROM _ranked WHERE rank <= 10
"""

TOP_BOTTOM_PRODUCTS_SQL = SALES_CTE + """
, _units AS (
    SELECT product_id, CAST(sum(quantity) AS BIGINT) AS units FROM sales GROUP BY 1
), _ranked AS (
    SELECT 'top' AS tag, CAST(row_number() OVER (ORDER BY units DESC, product_id) AS INTEGER) AS rank, product_id, units FROM _units
    UNION ALL
    SELECT 'bottom' AS tag, CAST(row_number() OVER (ORDER BY units ASC, product_id) AS INTEGER) AS rank, product_id, units FROM _units
)
SELECT tag, rank, product_id, units FROM _ranked WHERE rank <= 20
"""

PRODUCT_RUNNING_REVENUE_SQL = SALES_CTE + """
, _daily AS (
    SELECT product_id, sale_date, CAST(sum(revenue) AS DECIMAL(38,2)) AS day_revenue FROM sales GROUP BY 1, 2
)
SELECT product_id, sale_date, day_revenue,
    CAST(sum(day_revenue) OVER (PARTITION BY product_id ORDER BY sale_date) AS DECIMAL(38,2)) AS cumulative_revenue
FROM _daily
"""

PRODUCT_SALE_LISTS_SQL = SALES_CTE + """
SELECT product_id, list(quantity ORDER BY quantity) AS quantities FROM sales GROUP BY product_id
"""

PRODUCT_NAME_VARIANTS_SQL = SALES_CTE + """
SELECT product_id, list_sort(list(DISTINCT product)) AS names, count(DISTINCT product) AS name_count
FROM sales GROUP BY product_id HAVING count(DISTINCT product) >= 2
"""

DUPLICATE_SALE_LINES_SQL = SALES_CTE + """
SELECT line, count(*) AS copies, list(line_id ORDER BY line_id) AS line_ids
FROM sales GROUP BY line HAVING count(*) >= 2
"""

PRODUCT_PRICE_CHANGES_SQL = SALES_CTE + """
, _prev AS (
    SELECT line_id, product_id, sold_at, unit_price,
        lag(unit_price) OVER (PARTITION BY product_id ORDER BY sold_at, line_id) AS previous_price
    FROM sales
)
SELECT line_id, product_id, sold_at, previous_price, unit_price FROM _prev
WHERE previous_price IS NOT NULL AND previous_price <> unit_price
"""

PRODUCT_SALE_SESSIONS_SQL = SALES_CTE + """
, _prev AS (
    SELECT product_id, sold_at, quantity,
        lag(sold_at) OVER (PARTITION BY product_id ORDER BY sold_at, line_id) AS prev_at
    FROM sales
), _numbered AS (
    SELECT *, sum(CASE WHEN prev_at IS NULL OR sold_at - prev_at > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
        OVER (PARTITION BY product_id ORDER BY sold_at ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
    FROM _prev
)
SELECT product_id, min(sold_at) AS session_start, max(sold_at) AS session_end, count(*) AS lines,
    CAST(sum(quantity) AS BIGINT) AS quantity
FROM _numbered GROUP BY product_id, session
"""

LATE_ARRIVALS_SQL = SALES_CTE + """
SELECT line_id, product_id, timezone('UTC', sold_at) AS sold_at, received_at,
    (epoch_us(received_at) - epoch_us(sold_at)) // 1000000 AS delay_seconds
FROM sales WHERE epoch_us(received_at) - epoch_us(sold_at) > 3600000000
"""

OFFER_TYPE_PERFORMANCE_SQL = SALES_CTE + """
SELECT o.offer_type, count(*) AS lines, CAST(sum(s.quantity) AS BIGINT) AS quantity,
    CAST(sum(s.revenue) AS DECIMAL(38,2)) AS revenue, count(DISTINCT s.product_id) AS products
FROM sales s JOIN (SELECT DISTINCT product_id, offer_type FROM offers) o ON s.product_id = o.product_id
GROUP BY o.offer_type
"""

SALES_WITHOUT_OFFER_SQL = SALES_CTE + """
SELECT product_id, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS quantity FROM sales s
WHERE NOT EXISTS (SELECT 1 FROM offers o WHERE o.product_id = s.product_id)
GROUP BY product_id
"""

OFFERS_WITHOUT_SALES_SQL = SALES_CTE + """
SELECT product_id, offer_type, offer_value FROM offers o
WHERE NOT EXISTS (SELECT 1 FROM sales s WHERE s.product_id = o.product_id)
"""

OFFER_LIST_CHECK_SQL = """
WITH _ids AS (
    SELECT product_id, count(*) AS rows, bool_or(offer_value IS NULL) AS nulls FROM offers GROUP BY product_id
)
SELECT product_id, 'repeated' AS problem, rows FROM _ids WHERE rows > 1
UNION ALL
SELECT product_id, 'bad_id' AS problem, rows FROM _ids WHERE NOT regexp_full_match(coalesce(product_id, ''), '[0-9]+')
UNION ALL
SELECT product_id, 'no_value' AS problem, rows FROM _ids WHERE nulls
"""

FEED_FILE_SUMMARY_SQL = SALES_CTE + """
, _raw AS (
    SELECT feed, count(*) AS delivered, count(DISTINCT line_id) AS distinct_lines,
        min(received_at) AS first_received, max(received_at) AS last_received
    FROM purchase_log GROUP BY feed
), _valid AS (
    SELECT feed, count(DISTINCT line_id) AS valid FROM _checked WHERE reason IS NULL GROUP BY feed
)
SELECT r.feed, r.delivered, r.distinct_lines, coalesce(v.valid, 0) AS valid,
    r.distinct_lines - coalesce(v.valid, 0) AS rejected, r.first_received, r.last_received
FROM _raw r LEFT JOIN _valid v ON r.feed = v.feed
"""

HEAVY_HITTER_PRODUCTS_SQL = SALES_CTE + """
, _counts AS (SELECT product_id, count(*) AS c FROM sales GROUP BY product_id)
SELECT product_id, c AS lines_estimate FROM _counts WHERE c >= 0.01 * (SELECT count(*) FROM sales)
"""

RUNNING_PRODUCT_TOTALS_SQL = SALES_CTE + """
SELECT product_id, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS quantity,
    CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue, max(sold_at) AS last_sold
FROM sales GROUP BY product_id
"""

REORDER_ALERTS_SQL = SALES_CTE + """
, _summed AS (
    SELECT line_id, product_id, received_at, quantity,
        CAST(sum(quantity) OVER (PARTITION BY product_id ORDER BY received_at, line_id ROWS UNBOUNDED PRECEDING) AS BIGINT) AS total_units
    FROM sales
)
SELECT line_id, product_id, received_at, total_units,
    CAST(total_units // 500 - (total_units - quantity) // 500 AS BIGINT) AS reorders
FROM _summed WHERE total_units // 500 > (total_units - quantity) // 500
"""

# Sale times read as UTC; a sale counts in a window when it arrived by the window end plus one hour.
HOURLY_SALES_STREAM_SQL = SALES_CTE + """
, _placed AS (
    SELECT (epoch_us(sold_at) // 1800000000 - k) * 1800000000 AS start_us, epoch_us(received_at) AS arrived_us
    FROM sales, (VALUES (0), (1)) AS v(k)
)
SELECT timezone('UTC', make_timestamp(start_us)) AS window_start,
    timezone('UTC', make_timestamp(start_us + 3600000000)) AS window_end, count(*) AS count
FROM _placed WHERE arrived_us <= start_us + 7200000000
GROUP BY start_us
"""

OFFER_VALUE_BANDS_SQL = SALES_CTE + """
, _bands AS (
    SELECT DISTINCT product_id,
        CASE WHEN offer_value BETWEEN 1 AND 10 THEN '1-10' WHEN offer_value BETWEEN 11 AND 25 THEN '11-25'
             WHEN offer_value BETWEEN 26 AND 50 THEN '26-50' WHEN offer_value BETWEEN 51 AND 90 THEN '51-90'
             ELSE 'other' END AS band
    FROM offers
)
SELECT b.band, count(*) AS lines, CAST(sum(s.quantity) AS BIGINT) AS quantity,
    CAST(sum(s.revenue) AS DECIMAL(38,2)) AS revenue, count(DISTINCT s.product_id) AS products
FROM sales s JOIN _bands b ON s.product_id = b.product_id GROUP BY b.band
"""

LATE_ARRIVALS_BY_STORE_SQL = SALES_CTE + """
SELECT split_part(feed, '/', 1) AS store, count(*) AS lines,
    CAST(count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(sold_at) > 3600000000) AS BIGINT) AS late_lines,
    count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(sold_at) > 3600000000) / count(*) AS late_share
FROM sales GROUP BY 1
"""

PRODUCT_ABC_CLASSES_SQL = SALES_CTE + """
, p AS (SELECT product_id, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue FROM sales GROUP BY product_id
), r AS (
    SELECT *, CAST(sum(revenue) OVER (ORDER BY revenue DESC, product_id ROWS UNBOUNDED PRECEDING) AS DECIMAL(38,2)) AS running_revenue,
        sum(revenue) OVER () AS total
    FROM p
)
SELECT product_id, revenue, running_revenue, CASE WHEN (running_revenue - revenue) * 100 < total * 80 THEN 'A'
    WHEN (running_revenue - revenue) * 100 < total * 95 THEN 'B' ELSE 'C' END AS class
FROM r
"""
