"""The counters and checks that jobs report beside their results, against brute-force counts."""

import os

import pytest
from pyspark.sql import functions as F

from rowsmith.plans import corpus, sales, sales_sql, staff
from rowsmith.sources.tables import read_table
from rowsmith.streaming.purchases import late_sale_windows
from tests.conftest import data_root, duck


@pytest.fixture(scope="module")
def sf_dir():
    return os.path.join(data_root(), "sf0.01")


def test_skipped_and_quarantine_counts(spark, sf_dir):
    log = read_table(spark, sf_dir, "purchase_log")
    con = duck(sf_dir)
    rejected = dict(con.execute(sales_sql.SALES_CTE + "SELECT reason, count(*) FROM _checked WHERE reason IS NOT NULL GROUP BY 1").fetchall())
    assert sales.skipped_lines(log).first()["skipped"] == sum(rejected.values())
    got = {r["reason"]: r["lines"] for r in sales.quarantine_counts(sales.purchase_quarantine(log)).collect()}
    assert got == rejected
    distinct = con.execute("SELECT count(DISTINCT line_id) FROM purchase_log").fetchone()[0]
    assert sales.purchase_log_ingest(log).count() + sum(rejected.values()) == distinct


def test_lines_without_time_and_window_law(spark, sf_dir):
    log = read_table(spark, sf_dir, "purchase_log")
    distinct = duck(sf_dir).execute("SELECT count(DISTINCT line_id) FROM purchase_log").fetchone()[0]
    missing = sales.lines_without_time(log).first()["lines_without_time"]
    total = sales.hourly_sales(log).agg(F.sum("count")).first()[0]
    assert total == 2 * (distinct - missing)


def test_late_placements_match_the_stream_rule(spark, sf_dir):
    log = read_table(spark, sf_dir, "purchase_log")
    late = late_sale_windows(log).first()["late_placements"]
    on_time = duck(sf_dir).execute("SELECT sum(count) FROM (" + sales_sql.HOURLY_SALES_STREAM_SQL + ")").fetchone()[0]
    assert late + on_time == 2 * sales.sales(log).count()


def test_filtered_count_check_reports_missing_and_unexpected(spark, sf_dir):
    lines = read_table(spark, sf_dir, "corpus_lines")
    result = corpus.word_count_filtered(lines)
    exact = [(r["word"], r["count"]) for r in result.collect()]
    assert corpus.filtered_count_check(result, spark.createDataFrame(exact, "word string, count long")).count() == 0
    wrong = [("Company", 10**9), ("Nowhere", 1)]
    problems = {(r["problem"], r["word"]) for r in corpus.filtered_count_check(result, spark.createDataFrame(wrong, "word string, count long")).collect()}
    assert ("missing", "Nowhere") in problems and ("missing", "Company") in problems
    assert ("unexpected", "Company") in problems


def test_staff_diff_check_raises_on_difference(spark, sf_dir):
    a = read_table(spark, sf_dir, "staff_file_a")
    staff.check_staff_files_equal(a, a)
    with pytest.raises(AssertionError):
        staff.check_staff_files_equal(a, read_table(spark, sf_dir, "staff_file_b"))
