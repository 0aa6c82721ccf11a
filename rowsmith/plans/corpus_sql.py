"""SQL (DuckDB dialect) stating what the prose-corpus jobs return, used to test them."""

# Words: maximal runs of Unicode letters, Unicode digits, underscore or apostrophe.
_WORDS = r"""
WITH _words AS (
    SELECT doc, unnest(regexp_extract_all(value, '[\p{L}\p{N}_'']+')) AS word FROM corpus_lines
)
"""

_ASCII_WORDS = r"""
WITH _words AS (
    SELECT unnest(regexp_extract_all(value, '[A-Za-z'']+')) AS word FROM corpus_lines
)
"""

# Blank: only Unicode White_Space characters.
_BLANK = r"regexp_full_match(value, '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')"

WORD_COUNT_SQL = _WORDS + "SELECT word, count(*) AS count FROM _words GROUP BY word"

ASCII_WORD_COUNT_SQL = _ASCII_WORDS + "SELECT word, count(*) AS count FROM _words GROUP BY word"

WORD_COUNT_FILTERED_SQL = _ASCII_WORDS + """
SELECT word, count(*) AS count FROM _words WHERE regexp_matches(word, '^(?:Company|Delhi)') GROUP BY word
"""

PREFIX_MATCH_COUNTERS_SQL = _ASCII_WORDS + """
, _distinct AS (SELECT DISTINCT word FROM _words)
SELECT count(*) AS distinct_words,
    CAST(count(*) FILTER (WHERE regexp_matches(word, '^(?:Company|Delhi)')) AS BIGINT) AS matched,
    CAST(count(*) FILTER (WHERE NOT regexp_matches(word, '^(?:Company|Delhi)')) AS BIGINT) AS unmatched
FROM _distinct
"""

TEXT_COUNTERS_SQL = r"""
SELECT
    CAST(coalesce(sum(len(regexp_extract_all(value, '[\p{L}\p{N}_'']+'))), 0) AS BIGINT) AS words,
    CAST(coalesce(sum(length(array_to_string(regexp_extract_all(value, '[\p{L}\p{N}_'']+'), ''))), 0) AS BIGINT) AS word_lengths,
    CAST(count(*) FILTER (WHERE """ + _BLANK + """) AS BIGINT) AS empty_lines
FROM corpus_lines
"""

WORD_LENGTH_DISTRIBUTION_SQL = _WORDS + """
SELECT count(*) AS count, CAST(coalesce(sum(length(word)), 0) AS BIGINT) AS sum,
    CAST(min(length(word)) AS BIGINT) AS min, CAST(max(length(word)) AS BIGINT) AS max,
    sum(length(word)) / count(*) AS mean
FROM _words
"""

DOC_WORD_COUNTS_SQL = _WORDS + "SELECT doc, word, count(*) AS count FROM _words GROUP BY doc, word"

TOP_WORDS_SQL = _WORDS + """
, _counts AS (SELECT word, count(*) AS count FROM _words GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM _counts ORDER BY count DESC, word LIMIT 100
"""

TOP_WORDS_PER_DOC_SQL = _WORDS + """
, _counts AS (SELECT doc, word, count(*) AS count FROM _words GROUP BY doc, word)
, _ranked AS (
    SELECT doc, CAST(row_number() OVER (PARTITION BY doc ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
    FROM _counts
)
SELECT doc, rank, word, count FROM _ranked WHERE rank <= 5
"""

DOC_TEXT_STATS_SQL = r"""
SELECT doc, count(*) AS lines,
    CAST(count(*) FILTER (WHERE """ + _BLANK + r""") AS BIGINT) AS empty_lines,
    CAST(coalesce(sum(len(regexp_extract_all(value, '[\p{L}\p{N}_'']+'))), 0) AS BIGINT) AS words,
    CAST(coalesce(sum(length(value)), 0) AS BIGINT) AS characters,
    max(line_no) AS max_line_no
FROM corpus_lines GROUP BY doc
"""

CORPUS_SUBSTRING_SEARCH_SQL = """
SELECT line_id, doc, line_no FROM corpus_lines WHERE contains(value, 'Company')
"""

CORPUS_REPEATED_LINES_SQL = """
SELECT value, count(DISTINCT doc) AS docs, count(*) AS occurrences FROM corpus_lines
WHERE NOT """ + _BLANK + """
GROUP BY value HAVING count(DISTINCT doc) >= 2
"""

DOC_WORD_TFIDF_SQL = _WORDS + """
, c AS (SELECT doc, word, count(*) AS count FROM _words GROUP BY doc, word)
SELECT doc, word, count, count(*) OVER (PARTITION BY word) AS docs,
    count / sum(count) OVER (PARTITION BY doc) * ln((SELECT count(*) FROM (SELECT DISTINCT doc FROM c)) / count(*) OVER (PARTITION BY word)) AS weight
FROM c
"""

CORPUS_PHRASES_SQL = r"""
WITH w AS (SELECT line_id, regexp_extract_all(value, '[\p{L}\p{N}_'']+') AS w FROM corpus_lines
), p AS (SELECT w[i] AS first, w[i + 1] AS second FROM (SELECT w, unnest(range(1, len(w))) AS i FROM w)
), c AS (
    SELECT first, second, count(*) AS count, sum(count(*)) OVER (PARTITION BY first) AS a, sum(count(*)) OVER (PARTITION BY second) AS b, sum(count(*)) OVER () AS n
    FROM p GROUP BY first, second
)
SELECT first, second, count, a * b / n AS expected, (count - a * b / n) / sqrt(count) AS score FROM c WHERE count * n > a * b
"""
