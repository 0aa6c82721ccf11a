"""Rules hold to the last character, and numbers keep every digit the rules allow."""

import datetime as dt

import pytest

from rowsmith.operators.udfs import flat_map_udtf
from rowsmith.operators.udfs import map_udf
from rowsmith.plans import revenue, sales, winery

LINE = "100007\t2018-10-02 10:00:00.000000\tTea\t100\t7"


@pytest.mark.parametrize("end", ["\r", "\n"])
def test_each_line_is_loaded_or_set_aside(spark, end):
    """Made-up feed lines with a line break after each field in turn."""
    fields = LINE.split("\t")
    lines = [LINE] + ["\t".join(f + end * (i == k) for i, f in enumerate(fields)) for k in range(5)]
    rows = [(k, "store001/sales_20181002.tsv", dt.datetime(2018, 10, 2, 11), line) for k, line in enumerate(lines)]
    log = spark.createDataFrame(rows, "line_id long, feed string, received_at timestamp, line string")
    loaded = [r.line_id for r in sales.purchase_log_ingest(log).collect()]
    aside = [r.line_id for r in sales.purchase_quarantine(log).collect()]
    assert sorted(loaded) == [0, 3] and sorted(loaded + aside) == list(range(6))


def test_revenue_is_not_rounded_before_it_is_multiplied(spark):
    log = spark.createDataFrame([(1, "2018-10-02 10:00:00,Tea,2,3.017")], "line_id long, line string")
    assert float(revenue.check_revenue_lines(log).first().revenue) == 6.034


def test_long_quoted_name_parses(spark):
    name = 'a "" b, ' * 12_500
    log = spark.createDataFrame([(1, f'"{name}",Italy,Lazio,Rome,Red,90,12')], "line_id long, line string")
    assert winery.winery_province_counts(log).count() == 1


def test_mapped_integers_arrive_unchanged(spark):
    df = spark.createDataFrame([(None,), (2**62 + 1,)], "n long")
    same = map_udf(lambda n: repr(n), "string")
    assert sorted(r[0] for r in df.select(same("n")).collect()) == sorted(["None", str(2**62 + 1)])


def test_flat_mapped_values_arrive_unchanged(spark):
    rows = spark.createDataFrame([(2**60 + 1, "a"), (None, "b"), (3, None)], "n long, t string")
    found = flat_map_udtf(rows, lambda n, t: [(n, t)] * (t is not None), "n long, t string")
    assert sorted(found.collect(), key=str) == sorted(rows.where("t is not null").collect(), key=str)
