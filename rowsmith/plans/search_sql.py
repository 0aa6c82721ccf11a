"""SQL (DuckDB dialect) stating what ranked search returns, used to test it."""

CORPUS_RANKED_SEARCH_SQL = r"""
WITH w AS (SELECT doc, unnest(regexp_extract_all(value, '[\p{L}\p{N}_'']+')) AS word FROM corpus_lines
), f AS (SELECT doc, word, count(*) AS f FROM w GROUP BY ALL
), l AS (SELECT doc, count(*) AS l FROM w GROUP BY doc
), n AS (SELECT word, count(*) AS n FROM f GROUP BY word
), q AS (
    SELECT DISTINCT phrase, unnest(regexp_extract_all(phrase, '[\p{L}\p{N}_'']+')) AS word
    FROM (VALUES ('Company nation''s'), ('café Zürich 2047'), ('Delhi')) AS t(phrase)
), s AS (
    SELECT phrase, doc, sum(ln(1 + ((SELECT count(*) FROM l) - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * l / (SELECT avg(l) FROM l))) AS score
    FROM q JOIN f USING (word) JOIN n USING (word) JOIN l USING (doc) GROUP BY phrase, doc
)
SELECT phrase, CAST(row_number() OVER (PARTITION BY phrase ORDER BY round(score, 9) DESC, doc) AS INT) AS rank, doc, score
FROM s QUALIFY rank <= 10
"""
