"""SQL (DuckDB dialect) stating what the flower-measurement jobs return."""

CLASS_MEAN_SQL = """
SELECT class, avg(sepal_width) AS sepal_width_mean FROM specimens
WHERE class IS NOT NULL GROUP BY class HAVING count(sepal_width) > 0
"""

# Means rounded half away from zero, computed exactly in decimal arithmetic.
CLASS_PROFILE_SQL = """
SELECT class,
    CAST(round(avg(CAST(sepal_length AS DECIMAL(28,10))), 2) AS DOUBLE) AS sepal_length,
    CAST(round(avg(CAST(sepal_width AS DECIMAL(28,10))), 2) AS DOUBLE) AS sepal_width,
    CAST(round(avg(CAST(petal_length AS DECIMAL(28,10))), 2) AS DOUBLE) AS petal_length,
    CAST(round(avg(CAST(petal_width AS DECIMAL(28,10))), 2) AS DOUBLE) AS petal_width,
    count(*) AS counts
FROM specimens WHERE class IS NOT NULL GROUP BY class
"""

CLASS_STATS_SQL = """
SELECT class, count(*) AS rows,
    min(sepal_length) AS sepal_length_min, max(sepal_length) AS sepal_length_max,
    avg(sepal_length) AS sepal_length_mean, stddev_samp(sepal_length) AS sepal_length_stddev,
    min(sepal_width) AS sepal_width_min, max(sepal_width) AS sepal_width_max,
    avg(sepal_width) AS sepal_width_mean, stddev_samp(sepal_width) AS sepal_width_stddev,
    min(petal_length) AS petal_length_min, max(petal_length) AS petal_length_max,
    avg(petal_length) AS petal_length_mean, stddev_samp(petal_length) AS petal_length_stddev,
    min(petal_width) AS petal_width_min, max(petal_width) AS petal_width_max,
    avg(petal_width) AS petal_width_mean, stddev_samp(petal_width) AS petal_width_stddev
FROM specimens WHERE class IS NOT NULL GROUP BY class
"""

CLASS_OUTLIERS_SQL = """
WITH s AS (
    SELECT class,
        avg(sepal_length) AS m1, stddev_samp(sepal_length) AS s1, avg(sepal_width) AS m2, stddev_samp(sepal_width) AS s2,
        avg(petal_length) AS m3, stddev_samp(petal_length) AS s3, avg(petal_width) AS m4, stddev_samp(petal_width) AS s4
    FROM specimens WHERE class IS NOT NULL GROUP BY class
), f AS (
    SELECT x.class, sepal_length, sepal_width, petal_length, petal_width, CAST(
        coalesce(CAST(s1 > 0 AND abs(sepal_length - m1) > 3 * s1 AS INTEGER), 0)
      + coalesce(CAST(s2 > 0 AND abs(sepal_width - m2) > 3 * s2 AS INTEGER), 0)
      + coalesce(CAST(s3 > 0 AND abs(petal_length - m3) > 3 * s3 AS INTEGER), 0)
      + coalesce(CAST(s4 > 0 AND abs(petal_width - m4) > 3 * s4 AS INTEGER), 0) AS INTEGER) AS outlying
    FROM specimens x JOIN s ON x.class = s.class
)
SELECT * FROM f WHERE outlying > 0
"""

SPECIMEN_LOAD_CHECK_SQL = r"""
SELECT sepal_length, sepal_width, petal_length, petal_width, class,
    CASE WHEN class IS NULL THEN 'no_class'
         WHEN class <> regexp_replace(class, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') THEN 'padded_class'
         WHEN sepal_length IS NULL OR sepal_width IS NULL OR petal_length IS NULL OR petal_width IS NULL THEN 'missing_measure'
         WHEN sepal_length <= 0 OR sepal_width <= 0 OR petal_length <= 0 OR petal_width <= 0 THEN 'non_positive'
    END AS reason
FROM specimens WHERE reason IS NOT NULL
"""

CLASS_NEAREST_CENTROID_SQL = """
WITH t AS (
    SELECT *, row_number() OVER () AS rid FROM specimens WHERE class IS NOT NULL AND sepal_length IS NOT NULL AND sepal_width IS NOT NULL
        AND petal_length IS NOT NULL AND petal_width IS NOT NULL
), c AS (
    SELECT class AS c, avg(sepal_length) AS a, avg(sepal_width) AS b, avg(petal_length) AS p, avg(petal_width) AS q
    FROM t GROUP BY class
), d AS (
    SELECT t.class, c.c, (t.sepal_length - a) ** 2 + (t.sepal_width - b) ** 2 + (t.petal_length - p) ** 2
        + (t.petal_width - q) ** 2 AS dist, t.rid
    FROM t, c
), best AS (
    SELECT class, arg_min(c, (dist, c)) AS predicted FROM d GROUP BY rid, class
)
SELECT class, predicted, count(*) AS rows FROM best GROUP BY class, predicted
"""
