"""Streaming jobs and the daily merge: late files, wrong clocks, repeated deliveries, stops and restarts."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from rowsmith.operators.windows import running_sum
from rowsmith.plans import sales, sales_sql
from rowsmith.sources import read_table
from rowsmith.streaming import purchases, reorders, upserts
from tests.conftest import assert_same, data_root, duck, rows_of_spark

QUERIES = {
    "ingest": (purchases.purchase_stream_ingest_query, sales_sql.PURCHASE_LOG_INGEST_SQL),
    "totals": (purchases.running_product_totals_stream_query, sales_sql.RUNNING_PRODUCT_TOTALS_SQL),
    "windows": (purchases.hourly_sales_stream_query, sales_sql.HOURLY_SALES_STREAM_SQL),
    "reorders": (reorders.reorder_alerts_stream_query, sales_sql.REORDER_ALERTS_SQL),
    "daily merge": (upserts.daily_product_upsert_query, sales_sql.DAILY_PRODUCT_SALES_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_replayed_log_matches_sql_statement(spark, name, folder):
    data_dir = os.path.join(data_root(), folder)
    query, sql = QUERIES[name]
    assert_same(query(spark, data_dir), duck(data_dir), sql)


def made_up_sale(line_id, arrived, sold, quantity=1, product="7"):
    """A delivered line that is made up for the tests."""
    return line_id, "s1/f", arrived, f"{product}\t{sold:%Y-%m-%d %H:%M:%S}.000000\tTea\t10\t{quantity}"


DAY = dt.datetime(2018, 10, 10, 12)
HOUR = dt.timedelta(hours=1)
FILES = [
    [made_up_sale(1, DAY, DAY), made_up_sale(2, DAY, DAY + 240 * HOUR), (3, "s1/f", DAY, "broken")],
    [made_up_sale(1, DAY, DAY), made_up_sale(4, DAY + 120 * HOUR, DAY + 119 * HOUR), made_up_sale(5, DAY + 120 * HOUR, DAY)],
    [made_up_sale(6, DAY + HOUR, DAY + HOUR), made_up_sale(1, DAY, DAY), (3, "s1/f", DAY, "broken")],
]


def run_files(spark, folder, start):
    """Feed the files one by one, with a stop after each; the last comes five days late."""
    for number, rows in enumerate(FILES):
        spark.createDataFrame(rows, purchases.PURCHASE_LOG_SCHEMA).write.parquet(f"{folder}/source/{number}")
        start(purchases.purchase_stream(spark, f"{folder}/source/*"), folder, f"{folder}/progress_of_stream").awaitTermination()
    return spark.createDataFrame([r for rows in FILES for r in rows], purchases.PURCHASE_LOG_SCHEMA)


def test_running_sum_is_the_same_for_all_bucket_widths(spark):
    df = spark.range(200).selectExpr("id", "cast(id % 3 as string) as k", "id % 7 as n")
    expected = sorted((i, sum(j % 7 for j in range(i % 3, i + 1, 3))) for i in range(200))
    for width in (1, 10, 1000):
        summed = running_sum(df, "k", ["id"], "n", "total", F.floor(F.col("id") / width))
        assert sorted((r["id"], r["total"]) for r in summed.collect()) == expected


def test_interrupted_merge_can_be_run_again(spark, tmp_path):
    log = spark.createDataFrame(FILES[0] + FILES[1], purchases.PURCHASE_LOG_SCHEMA)
    figures = upserts.daily_figures(sales.sales(log))
    table = f"{tmp_path}/table"
    upserts.merge_batch(spark, figures, "2018-10-09", table, f"{tmp_path}/list")
    upserts.merge_batch(spark, figures, "2018-10-10", table, f"{tmp_path}/list")
    before = rows_of_spark(spark.read.parquet(table))
    # A list of its own stands for a stop after the table was written and before the batch was listed.
    assert upserts.merge_batch(spark, figures, "2018-10-10", table, f"{tmp_path}/other_list")
    assert rows_of_spark(spark.read.parquet(table)) == before
    assert spark.read.parquet(table).agg(F.sum("lines")).first()[0] == 8


@pytest.mark.parametrize("end", ["\r", "\n", "0" * 30, "9" * 30])
@pytest.mark.parametrize("at", range(5))
def test_each_line_is_either_loaded_or_set_aside(spark, end, at):
    fields = ["7", "2018-10-10 12:00:00.000000", "Tea", "10", "1"]
    fields[at] += end
    log = spark.createDataFrame([(1, "s1/f", DAY, "\t".join(fields))], purchases.PURCHASE_LOG_SCHEMA)
    loaded, aside = sales.purchase_log_ingest(log).collect(), sales.purchase_quarantine(log).collect()
    assert len(loaded) + len(aside) == 1
    assert all(None not in row for row in loaded)


def test_late_sales_and_their_windows_are_counted(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    log = read_table(spark, data_dir, "purchase_log")
    row = purchases.late_sale_windows(log).first()
    assert 0 < row["late_sales"] <= row["late_placements"] <= 2 * row["late_sales"]
