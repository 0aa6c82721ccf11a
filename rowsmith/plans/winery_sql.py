"""SQL (DuckDB dialect) stating what the winery-listing jobs return."""

LINE_SEARCH_SQL = """
SELECT line_id, line FROM winery_list WHERE contains(line, 'California')
"""

_FIELD = r'("(?:[^"]|"")*"|[^,"][^,]*|)'
_RECORD = "^" + ",".join([_FIELD] * 7) + "$"


def _value(i: int) -> str:
    raw = f"regexp_extract(line, '{_RECORD}', {i})"
    return (
        f"CASE WHEN starts_with({raw}, '\"') THEN replace(substr({raw}, 2, length({raw}) - 2), '\"\"', '\"') ELSE {raw} END"
    )


WINERY_PROVINCE_COUNTS_SQL = f"""
WITH _records AS (
    SELECT {_value(1)} AS name, {_value(2)} AS country, {_value(3)} AS province,
        {_value(6)} AS points, {_value(7)} AS price
    FROM winery_list WHERE regexp_matches(line, '{_RECORD}')
)
SELECT country, province, count(*) AS wineries,
    avg(CASE WHEN regexp_full_match(points, '[0-9]+') THEN CAST(points AS DOUBLE) END) AS points_mean,
    CAST(count(*) FILTER (WHERE price <> '') AS BIGINT) AS priced
FROM _records WHERE name <> 'name' GROUP BY country, province
"""

WINERY_VARIETY_POINTS_SQL = f"""
WITH _records AS (
    SELECT {_value(1)} AS name, {_value(5)} AS variety, {_value(6)} AS points, {_value(7)} AS price
    FROM winery_list WHERE regexp_matches(line, '{_RECORD}')
)
SELECT variety, count(*) AS wineries,
    avg(CASE WHEN regexp_full_match(points, '[0-9]+') THEN CAST(points AS DOUBLE) END) AS points_mean,
    CAST(count(*) FILTER (WHERE price <> '') AS BIGINT) AS priced
FROM _records WHERE name <> 'name' GROUP BY variety
"""

WINERY_LIST_INGEST_SQL = f"""
WITH _records AS (
    SELECT line_id, {_value(1)} AS name, {_value(2)} AS country, {_value(3)} AS province, {_value(4)} AS region,
        {_value(5)} AS variety, {_value(6)} AS points, {_value(7)} AS price
    FROM winery_list WHERE regexp_matches(line, '{_RECORD}')
)
SELECT * REPLACE (
    CASE WHEN regexp_full_match(points, '[0-9]{{1,18}}') THEN CAST(points AS BIGINT) END AS points,
    CASE WHEN regexp_full_match(price, '[0-9]{{1,16}}([.][0-9]{{1,2}})?') THEN CAST(price AS DECIMAL(18,2)) END AS price)
FROM _records WHERE name <> 'name'
"""
