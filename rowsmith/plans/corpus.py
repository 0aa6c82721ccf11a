"""Prose-corpus jobs: word counts, corpus counters, top words, prefix matching and line search.

Input is ``corpus_lines(line_id, doc, line_no, value)``, one row per line of a prose file.
Words are found by a regular expression over each whole line inside the JVM, so tokenising,
exploding and the map-side partial count run in one code-generated stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.functions.format import word_count_line
from rowsmith.functions.text import ASCII_WORD, UNICODE_WORD, char_length, is_blank, words
from rowsmith.operators.aggregates import top_k, top_k_per_group
from rowsmith.operators.metrics import length_distribution, match_counter_exprs, text_counters
from rowsmith.operators.relational import check_equal, regex_prefix_filter, substring_filter
from rowsmith.operators.text import tokenize, word_counts
from rowsmith.sources.sinks import text_sink
from rowsmith.sources.tables import read_table

PREFIX_PATTERN = "Company|Delhi"


def word_count(lines: DataFrame) -> DataFrame:
    """Occurrences of every distinct word (Unicode letters, digits, ``_`` and ``'``), case kept."""
    return word_counts(lines, "value", UNICODE_WORD)


def write_word_count(counts: DataFrame, path: str) -> None:
    """One ``word: count`` text line per word."""
    text_sink(counts.select(word_count_line("word", "count").alias("value")), path)


def word_count_report(lines: DataFrame) -> DataFrame:
    """The counters that go with a word count, in one row and one pass: words, word_lengths,
    empty_lines and the word-length distribution (length_count, length_sum, length_min,
    length_max, length_mean)."""
    tokens = words("value", UNICODE_WORD)
    lens = F.transform(tokens, lambda w: F.length(w))
    per_line = lines.select(
        F.size(tokens).alias("n"),
        F.aggregate(lens, F.lit(0).cast("bigint"), lambda acc, x: acc + x).alias("s"),
        F.array_min(lens).alias("lo"),
        F.array_max(lens).alias("hi"),
        is_blank("value").alias("blank"),
    )
    out = per_line.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("words"),
        F.coalesce(F.sum("s"), F.lit(0)).cast("bigint").alias("word_lengths"),
        F.count_if("blank").cast("bigint").alias("empty_lines"),
        F.min("lo").cast("bigint").alias("length_min"),
        F.max("hi").cast("bigint").alias("length_max"),
    )
    return out.select(
        "words", "word_lengths", "empty_lines", F.col("words").alias("length_count"), F.col("word_lengths").alias("length_sum"),
        "length_min", "length_max", F.when(F.col("words") > 0, F.col("word_lengths") / F.col("words")).alias("length_mean"),
    )


def ascii_word_count(lines: DataFrame) -> DataFrame:
    """Occurrences of every distinct ASCII word (letters and apostrophes only), case kept."""
    return word_counts(lines, "value", ASCII_WORD)


def ascii_word_counts_step(lines: DataFrame) -> DataFrame:
    """The composite counting step of the filtered word count: tokenise ASCII words, then count."""
    return ascii_word_count(lines)


def word_count_filtered(lines: DataFrame, pattern: str = PREFIX_PATTERN) -> DataFrame:
    """Counts of ASCII words whose text starts with ``pattern`` (anchored at the start only)."""
    return regex_prefix_filter(lines.transform(ascii_word_counts_step), "word", pattern)


def prefix_match_counters(lines: DataFrame, pattern: str = PREFIX_PATTERN) -> DataFrame:
    """Distinct ASCII words, and how many of them the start-anchored ``pattern`` matches or not."""
    distinct_words = tokenize(lines, "value", ASCII_WORD).select("word").distinct()
    counters = distinct_words.agg(F.count(F.lit(1)).alias("distinct_words"), *match_counter_exprs("word", pattern))
    return counters.select("distinct_words", "matched", "unmatched")


def filtered_count_check(result: DataFrame, expected: DataFrame) -> DataFrame:
    """Compare a filtered word count with expected ``(word, count)`` rows as bags.

    Rows are labelled ``missing`` (expected but not produced) or ``unexpected``; an empty result
    means the check passed.
    """
    return check_equal(result.select("word", "count"), expected.select("word", F.col("count").cast("bigint")))


def text_counters_job(lines: DataFrame) -> DataFrame:
    """Corpus totals: words, total word length in code points and empty lines."""
    return text_counters(lines, "value", UNICODE_WORD)


def word_length_distribution(lines: DataFrame) -> DataFrame:
    """Count, sum, min, max and mean of word lengths (code points)."""
    return length_distribution(lines, "value", UNICODE_WORD)


def approx_distinct_words(lines: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Exact number of words and an estimate of distinct words (HyperLogLog++, ~0.5% error)."""
    tokens = tokenize(lines, "value", UNICODE_WORD)
    return tokens.agg(F.count(F.lit(1)).alias("words"), F.approx_count_distinct("word", rsd).cast("double").alias("distinct_words"))


def doc_word_counts(lines: DataFrame) -> DataFrame:
    """Occurrences of each word per prose file."""
    return word_counts(lines, "value", UNICODE_WORD, by=["doc"])


def doc_word_tfidf(lines: DataFrame) -> DataFrame:
    """How typical each word is of its file: its share of the file's words times ln(files / files with it).

    Only the counts per (file, word) are shuffled on. Words of all files are joined by word and files by
    name, both to small per-key tables."""
    counts = doc_word_counts(lines)
    words = counts.groupBy("word").agg(F.count(F.lit(1)).alias("docs"))
    sizes = counts.groupBy("doc").agg(F.sum("count").alias("size"))
    weight = F.col("count") / F.col("size") * F.log(sizes.agg(F.count(F.lit(1))).scalar() / F.col("docs"))
    joined = counts.join(words, "word").join(sizes.withColumnRenamed("doc", "of_doc"), F.col("doc").eqNullSafe(F.col("of_doc")))
    return joined.select("doc", "word", "count", "docs", weight.alias("weight"))


def top_words(lines: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words, ties by word in code-point order."""
    ranked = top_k(word_count(lines), [F.col("count").desc(), F.col("word").asc()], k)
    return ranked.select(F.col("rank").cast("int").alias("rank"), "word", "count")


def top_words_per_doc(lines: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent words of each prose file."""
    ranked = top_k_per_group(doc_word_counts(lines), "doc", [F.col("count").desc(), F.col("word").asc()], k)
    return ranked.select("doc", F.col("rank").cast("int").alias("rank"), "word", "count")


def doc_text_stats(lines: DataFrame) -> DataFrame:
    """Per prose file: lines, empty lines, words, characters (code points) and the highest line number."""
    return lines.groupBy("doc").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(is_blank("value")).cast("bigint").alias("empty_lines"),
        F.coalesce(F.sum(F.size(words("value", UNICODE_WORD))), F.lit(0)).cast("bigint").alias("words"),
        F.coalesce(F.sum(char_length("value")), F.lit(0)).cast("bigint").alias("characters"),
        F.max("line_no").alias("max_line_no"),
    )


def corpus_phrases(lines: DataFrame) -> DataFrame:
    """Pairs of neighbouring words of a line that occur together more often than chance.

    expected is how often they would if words were mixed at random. Pairs are counted first; their first
    and second words are added up from those counts."""
    own = words("value", UNICODE_WORD)
    pairs = lines.select(own.alias("w")).select(F.explode(F.arrays_zip(F.expr("slice(w, 1, greatest(size(w) - 1, 0))").alias("first"), F.expr("slice(w, 2, size(w))").alias("second"))).alias("p"))
    counts = pairs.groupBy("p.first", "p.second").agg(F.count(F.lit(1)).alias("count"))
    of = {side: counts.groupBy(side).agg(F.sum("count").cast("decimal(19,0)").alias(f"of_{side}")) for side in ("first", "second")}
    total = counts.agg(F.sum("count")).scalar().cast("decimal(19,0)")
    both = F.col("of_first") * F.col("of_second")
    expected = both.cast("double") / total.cast("double")
    joined = counts.join(of["first"], "first").join(of["second"], "second").where(F.col("count").cast("decimal(19,0)") * total > both)
    return joined.select("first", "second", "count", expected.alias("expected"), ((F.col("count") - expected) / F.sqrt("count")).alias("score"))


def corpus_substring_search(lines: DataFrame, text: str = "Company") -> DataFrame:
    """Lines holding ``text`` literally (case-sensitive), with their file and line number."""
    return substring_filter(lines, "value", text).select("line_id", "doc", "line_no")


def corpus_repeated_lines(lines: DataFrame) -> DataFrame:
    """Non-blank line texts found in two or more prose files, with how many files and rows carry
    them (a de-duplication report; counts only, so a line repeated everywhere stays one row)."""
    kept = lines.filter(~is_blank("value"))
    per_doc = kept.groupBy("value", "doc").agg(F.count(F.lit(1)).alias("_n"))
    out = per_doc.groupBy("value").agg(F.count(F.lit(1)).alias("docs"), F.sum("_n").cast("bigint").alias("occurrences"))
    return out.filter(F.col("docs") >= 2)


# ---------------------------------------------------------------- (spark, data_dir) entry points


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "corpus_lines")


def word_count_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_count(_lines(spark, data_dir))


def word_count_filtered_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_count_filtered(_lines(spark, data_dir))


def ascii_word_count_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return ascii_word_count(_lines(spark, data_dir))


def prefix_match_counters_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return prefix_match_counters(_lines(spark, data_dir))


def text_counters_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return text_counters_job(_lines(spark, data_dir))


def word_length_distribution_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_length_distribution(_lines(spark, data_dir))


def approx_distinct_words_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_words(_lines(spark, data_dir))


def doc_word_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return doc_word_counts(_lines(spark, data_dir))


def doc_word_tfidf_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return doc_word_tfidf(_lines(spark, data_dir))


def top_words_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_words(_lines(spark, data_dir))


def top_words_per_doc_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_words_per_doc(_lines(spark, data_dir))


def doc_text_stats_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return doc_text_stats(_lines(spark, data_dir))


def corpus_substring_search_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus_substring_search(_lines(spark, data_dir))


def corpus_repeated_lines_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus_repeated_lines(_lines(spark, data_dir))


def corpus_phrases_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus_phrases(_lines(spark, data_dir))
