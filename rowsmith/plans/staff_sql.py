"""SQL (DuckDB dialect) stating what the employee-file jobs return."""

from rowsmith.plans.staff import SHORT_COLUMNS, STAFF_COLUMNS

_ALL = ", ".join(STAFF_COLUMNS)
_SHORT = ", ".join(c if c in SHORT_COLUMNS else f"CAST(NULL AS VARCHAR) AS {c}" for c in STAFF_COLUMNS)

EMPLOYEE_EXTRACTS_SQL = f"""
WITH u AS (SELECT {_ALL} FROM staff_file_a UNION ALL SELECT {_ALL} FROM staff_file_b)
SELECT 'all' AS tag, {_ALL} FROM u
UNION ALL SELECT 'male' AS tag, {_ALL} FROM u WHERE gender = 'M'
UNION ALL SELECT 'male_jan' AS tag, {_ALL} FROM u WHERE gender = 'M' AND short_month = 'Jan'
UNION ALL SELECT 'short' AS tag, {_SHORT} FROM u
"""

_DISTINCT = f"WITH r AS (SELECT {_ALL} FROM staff_file_a UNION SELECT {_ALL} FROM staff_file_b)"

JOINERS_BY_MONTH_GENDER_SQL = _DISTINCT + """
SELECT short_month, gender, count(*) AS joiners FROM r GROUP BY short_month, gender
"""

SALARY_BY_REGION_SQL = _DISTINCT + """
, p AS (SELECT region, CASE WHEN regexp_full_match(salary, '[0-9]+') THEN CAST(salary AS BIGINT) END AS pay FROM r)
SELECT region, count(*) AS employees, count(pay) AS paid, avg(pay) AS mean_salary,
    min(pay) AS min_salary, max(pay) AS max_salary
FROM p GROUP BY region
"""

STAFF_TENURE_BY_REGION_SQL = _DISTINCT + """
, y AS (SELECT region, CASE WHEN regexp_full_match(years_in_company, '[0-9]+([.][0-9]+)?') THEN CAST(years_in_company AS DOUBLE) END AS years FROM r)
SELECT region, count(*) AS employees, count(years) AS with_years, avg(years) AS mean_years FROM y GROUP BY region
"""

# The extract without its pseudonyms, which depend on the secret.
STAFF_ANONYMOUS_ROWS_SQL = _DISTINCT + """
, g AS (
    SELECT *, CASE WHEN regexp_full_match(age_years, '[0-9]{1,3}([.][0-9]+)?')
        THEN CAST(split_part(age_years, '.', 1) AS INTEGER) // 10 * 10 END AS age_band
    FROM r
), n AS (SELECT gender, age_band, region FROM g GROUP BY ALL HAVING count(DISTINCT emp_id) >= 5)
SELECT g.gender, g.age_band, g.region, g.salary FROM g JOIN n
ON g.gender IS NOT DISTINCT FROM n.gender AND g.age_band IS NOT DISTINCT FROM n.age_band AND g.region IS NOT DISTINCT FROM n.region
"""

STAFF_FILE_DIFF_SQL = f"""
SELECT 'only_a' AS side, * FROM (SELECT {_ALL} FROM staff_file_a EXCEPT ALL SELECT {_ALL} FROM staff_file_b)
UNION ALL
SELECT 'only_b' AS side, * FROM (SELECT {_ALL} FROM staff_file_b EXCEPT ALL SELECT {_ALL} FROM staff_file_a)
"""

STAFF_LOAD_CHECK_SQL = f"""
WITH u AS (SELECT 'a' AS source, {_ALL} FROM staff_file_a UNION ALL SELECT 'b' AS source, {_ALL} FROM staff_file_b)
SELECT source, emp_id,
    CASE WHEN NOT coalesce(regexp_full_match(emp_id, '[0-9]+'), false) THEN 'bad_emp_id'
         WHEN NOT coalesce(gender IN ('M', 'F'), false) THEN 'bad_gender'
         WHEN NOT coalesce(regexp_full_match(date_of_joining, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{2}}')
              AND try_strptime(printf('%04d-%02d-%02d',
                    2000 + TRY_CAST(split_part(date_of_joining, '/', 3) AS INTEGER),
                    TRY_CAST(split_part(date_of_joining, '/', 1) AS INTEGER),
                    TRY_CAST(split_part(date_of_joining, '/', 2) AS INTEGER)), '%Y-%m-%d') IS NOT NULL, false)
              THEN 'bad_joining_date'
         WHEN NOT coalesce(regexp_full_match(salary, '[0-9]+'), false) THEN 'bad_salary'
    END AS reason
FROM u
"""

STAFF_UPSERT_KEYS_SQL = f"""
WITH t AS (
    SELECT {_ALL}, max(in_b) AS in_b FROM (
        SELECT {_ALL}, 0 AS in_b FROM staff_file_a UNION ALL SELECT {_ALL}, 1 AS in_b FROM staff_file_b
    ) GROUP BY ALL
)
SELECT emp_id, CASE WHEN max(in_b) = 1 THEN 'b' ELSE 'a' END AS source, count(*) AS versions
FROM t GROUP BY emp_id
"""

STAFF_IDENTITY_GROUPS_SQL = """
WITH RECURSIVE u AS (
    SELECT emp_id, nullif(ssn, '') AS ssn FROM staff_file_a UNION SELECT emp_id, nullif(ssn, '') FROM staff_file_b
), links AS (
    SELECT DISTINCT x.emp_id AS one, y.emp_id AS other FROM u x JOIN u y USING (ssn)
), reached(emp_id, other) AS (
    SELECT emp_id, emp_id FROM u UNION SELECT r.emp_id, l.other FROM reached r JOIN links l ON r.other = l.one
)
SELECT r.emp_id, min(r.other) AS person, count(DISTINCT r.other) AS ids, count(DISTINCT u.ssn) AS ssns
FROM reached r JOIN u ON u.emp_id = r.other GROUP BY r.emp_id
"""
