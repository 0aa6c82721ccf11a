"""Corpus, revenue, winery, staff, specimen and contact jobs against SQL statements of what they return."""

import os

import pytest
from pyspark.sql import functions as F

from rowsmith.plans import contacts, contacts_sql, corpus, corpus_sql, revenue, revenue_sql, specimens, specimens_sql
from rowsmith.plans import staff, staff_sql, winery, winery_sql
from rowsmith.sources import read_table
from tests.conftest import assert_same, data_root, duck, rows_of_spark

CASES = {
    "word_count": (corpus.word_count_query, corpus_sql.WORD_COUNT_SQL),
    "ascii_word_count": (corpus.ascii_word_count_query, corpus_sql.ASCII_WORD_COUNT_SQL),
    "word_count_filtered": (corpus.word_count_filtered_query, corpus_sql.WORD_COUNT_FILTERED_SQL),
    "prefix_match_counters": (corpus.prefix_match_counters_query, corpus_sql.PREFIX_MATCH_COUNTERS_SQL),
    "text_counters": (corpus.text_counters_query, corpus_sql.TEXT_COUNTERS_SQL),
    "word_length_distribution": (corpus.word_length_distribution_query, corpus_sql.WORD_LENGTH_DISTRIBUTION_SQL),
    "doc_word_counts": (corpus.doc_word_counts_query, corpus_sql.DOC_WORD_COUNTS_SQL),
    "doc_word_tfidf": (corpus.doc_word_tfidf_query, corpus_sql.DOC_WORD_TFIDF_SQL),
    "top_words": (corpus.top_words_query, corpus_sql.TOP_WORDS_SQL),
    "top_words_per_doc": (corpus.top_words_per_doc_query, corpus_sql.TOP_WORDS_PER_DOC_SQL),
    "doc_text_stats": (corpus.doc_text_stats_query, corpus_sql.DOC_TEXT_STATS_SQL),
    "corpus_substring_search": (corpus.corpus_substring_search_query, corpus_sql.CORPUS_SUBSTRING_SEARCH_SQL),
    "corpus_repeated_lines": (corpus.corpus_repeated_lines_query, corpus_sql.CORPUS_REPEATED_LINES_SQL),
    "winery_variety_points": (winery.winery_variety_points_query, winery_sql.WINERY_VARIETY_POINTS_SQL),
    "revenue_log_ingest": (revenue.revenue_log_ingest_query, revenue_sql.REVENUE_LOG_INGEST_SQL),
    "revenue_by_day": (revenue.revenue_by_day_query, revenue_sql.REVENUE_BY_DAY_SQL),
    "line_search": (winery.line_search_query, winery_sql.LINE_SEARCH_SQL),
    "winery_list_ingest": (winery.winery_list_ingest_query, winery_sql.WINERY_LIST_INGEST_SQL),
    "winery_province_counts": (winery.winery_province_counts_query, winery_sql.WINERY_PROVINCE_COUNTS_SQL),
    "employee_extracts": (staff.employee_extracts_query, staff_sql.EMPLOYEE_EXTRACTS_SQL),
    "joiners_by_month_gender": (staff.joiners_by_month_gender_query, staff_sql.JOINERS_BY_MONTH_GENDER_SQL),
    "salary_by_region": (staff.salary_by_region_query, staff_sql.SALARY_BY_REGION_SQL),
    "staff_tenure_by_region": (staff.staff_tenure_by_region_query, staff_sql.STAFF_TENURE_BY_REGION_SQL),
    "staff_file_diff": (staff.staff_file_diff_query, staff_sql.STAFF_FILE_DIFF_SQL),
    "staff_load_check": (staff.staff_load_check_query, staff_sql.STAFF_LOAD_CHECK_SQL),
    "staff_identity_groups": (staff.staff_identity_groups_query, staff_sql.STAFF_IDENTITY_GROUPS_SQL),
    "class_mean": (specimens.class_mean_query, specimens_sql.CLASS_MEAN_SQL),
    "class_profile": (specimens.class_profile_query, specimens_sql.CLASS_PROFILE_SQL),
    "class_stats": (specimens.class_stats_query, specimens_sql.CLASS_STATS_SQL),
    "class_outliers": (specimens.class_outliers_query, specimens_sql.CLASS_OUTLIERS_SQL),
    "specimen_load_check": (specimens.specimen_load_check_query, specimens_sql.SPECIMEN_LOAD_CHECK_SQL),
    "class_nearest_centroid": (specimens.class_nearest_centroid_query, specimens_sql.CLASS_NEAREST_CENTROID_SQL),
    "contact_directory": (contacts.contact_directory_query, contacts_sql.CONTACT_DIRECTORY_SQL),
    "contact_directory_with_staff": (contacts.contact_directory_with_staff_query, contacts_sql.CONTACT_DIRECTORY_WITH_STAFF_SQL),
    "contacts_missing_phone": (contacts.contacts_missing_phone_query, contacts_sql.CONTACTS_MISSING_PHONE_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_statement(spark, name, folder):
    data_dir = os.path.join(data_root(), folder)
    fn, sql = CASES[name]
    assert_same(fn(spark, data_dir), duck(data_dir), sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_staff_upsert_keys(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    df = staff.staff_upsert_query(spark, data_dir).select("emp_id", "source", "versions")
    assert_same(df, duck(data_dir), staff_sql.STAFF_UPSERT_KEYS_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_anonymous_extract(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    files = [read_table(spark, data_dir, f"staff_file_{side}") for side in "ab"]
    extract = staff.staff_anonymous_extract(*files, b"made up for the test")
    assert_same(extract.drop("person"), duck(data_dir), staff_sql.STAFF_ANONYMOUS_ROWS_SQL)
    assert rows_of_spark(extract) == rows_of_spark(staff.staff_anonymous_extract(*files, b"made up for the test"))
    assert extract.groupBy("gender", "age_band", "region").agg(F.count_distinct("person").alias("n")).where("n < 5").isEmpty()
    assert staff.withheld_records(*files, extract) >= 0
