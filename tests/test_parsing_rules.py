"""Line parsing rules checked against plain-Python versions of the same rules."""

from __future__ import annotations

import csv
import datetime as dt
import os
import re

import duckdb
import pytest

from rowsmith.plans import sales, winery
from tests.conftest import data_root


def _python_reason(line: str | None) -> str | None:
    """The sale-line rules written out in plain Python, for comparison."""
    f = (line or "").split("\t")
    if len(f) != 5:
        return "field_count"
    digits = re.compile(r"[0-9]+")
    if not digits.fullmatch(f[0]):
        return "bad_id"
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}", f[1]):
        return "bad_time"
    try:
        dt.datetime.strptime(f[1], "%Y-%m-%d %H:%M:%S.%f")
    except ValueError:
        return "bad_time"
    if not digits.fullmatch(f[3]):
        return "bad_price"
    if not digits.fullmatch(f[4]):
        return "bad_quantity"
    return None


# Made-up feed lines covering each way a line can be malformed.
DIRTY_LINES = [
    "100007\t2018-10-06 12:30:00.000000\tOrrin Cream\t2742\t5",
    "100007\t2018-10-06 12:29:59.999999\tName with \"quote\" | & é\t69\t1000",
    "product_id\tsold_at\tproduct\tunit_price\tquantity",
    "",
    "100007\t2018-10-06 12:30:00.000000\tx\t2742",
    "100007\t2018-10-06 12:30:00.000000\tx\t2742\t5\tEXTRA",
    "100007 2018-10-06 12:30:00.000000\tx\t2742\t5",
    " 100007\t2018-10-06 12:30:00.000000\tx\t2742\t5",
    "100007 \t2018-10-06 12:30:00.000000\tx\t2742\t5",
    "\t2018-10-06 12:30:00.000000\tx\t2742\t5",
    "100007\t2018-10-06T12:30:00.000000\tx\t2742\t5",
    "100007\t2018-10-06 12:30:00\tx\t2742\t5",
    "100007\tN/A\tx\t2742\t5",
    "100007\t\tx\t2742\t5",
    "100007\t2018-02-30 12:30:00.000000\tx\t2742\t5",
    "100007\t2018-10-06 24:00:00.000000\tx\t2742\t5",
    "100007\t2018-10-06 12:30:00.000000\tx\t\t5",
    "100007\t2018-10-06 12:30:00.000000\tx\t1,200\t5",
    "100007\t2018-10-06 12:30:00.000000\tx\t2742\t-4",
    "100007\t2018-10-06 12:30:00.000000\tx\t2742\t3.0",
    "100007\t2018-10-06 12:30:00.000000\tx\t2742\t 7",
    "100007\t2018-10-06 12:30:00.000000\tx\t2742\tten",
    "100007\t2018-10-06 12:30:00.000000\t\t2742\t5",
    "100007\t2018-10-06 12:30:00.000000\tx\t2742\t",
    "\t\t\t\t",
    None,
]


def test_sale_line_rules_match_plain_python(spark):
    rows = [(i, "store001/sales_20181006.tsv", dt.datetime(2018, 10, 6, 13, 0), line) for i, line in enumerate(DIRTY_LINES)]
    log = spark.createDataFrame(rows, "line_id long, feed string, received_at timestamp, line string")
    got = {r["line_id"]: r["reason"] for r in sales.check_purchase_lines(log).collect()}
    assert got == {i: _python_reason(line) for i, line in enumerate(DIRTY_LINES)}
    valid = {r["line_id"] for r in sales.sales(log).collect()}
    assert valid == {i for i, line in enumerate(DIRTY_LINES) if _python_reason(line) is None}
    flags = {r["line_id"]: r["ok"] for r in log.select("line_id", sales.is_valid_sale_line().alias("ok")).collect()}
    assert flags == {i: _python_reason(line) is None for i, line in enumerate(DIRTY_LINES)}


def test_sales_keep_one_row_per_delivered_line(spark):
    line = "100007\t2018-10-06 12:30:00.000000\tx\t2742\t5"
    at = dt.datetime(2018, 10, 6, 13, 0)
    rows = [(1, "f", at, line), (1, "f", at, line), (1, "f", at, line), (2, "f", at, line)]
    log = spark.createDataFrame(rows, "line_id long, feed string, received_at timestamp, line string")
    assert sorted(r["line_id"] for r in sales.sales(log).collect()) == [1, 2]
    assert sorted(r["copies"] for r in sales.duplicate_sale_lines(log).collect()) == [2]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_winery_csv_parse_matches_python_csv(spark, folder):
    path = os.path.join(data_root(), folder, "winery_list.parquet")
    rows = duckdb.connect().execute(f"SELECT line_id, line FROM read_parquet('{path}')").fetchall()
    expected = {}
    for line_id, line in rows:
        try:
            rec = next(csv.reader([line], strict=True))
        except (csv.Error, StopIteration):
            continue
        if len(rec) == 7 and rec[0] != "name":
            expected[line_id] = tuple(rec)
    got = {r["line_id"]: tuple(r[c] for c in winery.WINERY_FIELDS) for r in winery.winery_records(spark.read.parquet(path)).collect()}
    assert got == expected


def test_winery_csv_edge_cases(spark):
    # Made-up listing lines: quoted commas, doubled quotes, empty fields, wrong counts, header.
    lines = [
        '"A, Ltd.",US,California,Napa,Zin,90,10',
        '"Say ""hi""",US,California,,Zin,x,',
        'name,country,province,region,variety,points,price',
        'a,b,c,d,e,f',
        'a,b,c,d,e,f,g,h',
        '"open,US,California,Napa,Zin,90,10',
        ',,,,,,',
    ]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "line_id long, line string")
    got = {r["line_id"]: tuple(r[c] for c in winery.WINERY_FIELDS) for r in winery.winery_records(df).collect()}
    assert got == {
        0: ("A, Ltd.", "US", "California", "Napa", "Zin", "90", "10"),
        1: ('Say "hi"', "US", "California", "", "Zin", "x", ""),
        # A quote counts only if it encloses the whole field.
        5: ('"open', "US", "California", "Napa", "Zin", "90", "10"),
        6: ("", "", "", "", "", "", ""),
    }


def _python_revenue_reason(line: str | None) -> str | None:
    """The revenue-feed rules written out in plain Python, for comparison."""
    f = (line or "").split(",")
    if len(f) != 4:
        return "field_count"
    number = re.compile(r"[0-9]+(\.[0-9]+)?")
    if not number.fullmatch(f[2]):
        return "bad_quantity"
    if not number.fullmatch(f[3]):
        return "bad_rate"
    return None


# Made-up revenue-feed lines: commas in names, odd numbers, blanks.
REVENUE_LINES = [
    "2018-10-08 02:29:55,Crème Brûlée Jar,6,188.00",
    "2018-10-08 02:29:55,Tea, Green,6,188.00",
    "2018-10-08 02:29:55,Cup,1.5,2",
    "2018-10-08 02:29:55,Cup,6,",
    "2018-10-08 02:29:55,Cup,6,n/a",
    "2018-10-08 02:29:55,Cup,6,1e3",
    "2018-10-08 02:29:55,Cup,6,12,5",
    "2018-10-08 02:29:55,Cup,-6,1.00",
    "2018-10-08 02:29:55,Cup,.5,1.00",
    "",
    None,
]


def test_revenue_line_rules_match_plain_python(spark):
    from decimal import Decimal

    from rowsmith.plans import revenue

    df = spark.createDataFrame([(i, v) for i, v in enumerate(REVENUE_LINES)], "line_id long, line string")
    got = {r["line_id"]: r["reason"] for r in revenue.check_revenue_lines(df).collect()}
    assert got == {i: _python_revenue_reason(v) for i, v in enumerate(REVENUE_LINES)}
    typed = {r["line_id"]: r["revenue"] for r in revenue.revenue_log_ingest(df).collect()}
    expected = {}
    for i, v in enumerate(REVENUE_LINES):
        if _python_revenue_reason(v) is None:
            f = v.split(",")
            expected[i] = Decimal(f[2]) * Decimal(f[3])
    assert typed == expected


def test_same_text_under_two_ids_in_one_feed_counts_twice(spark):
    from rowsmith.plans.sales import late_arrivals_by_store

    line = "100007\t2018-10-06 12:30:00.000000\tx\t2742\t5"
    late = dt.datetime(2018, 10, 6, 15, 0)
    rows = [(1, "store9/a.tsv", late, line), (2, "store9/a.tsv", late, line), (2, "store9/a.tsv", late, line)]
    log = spark.createDataFrame(rows, "line_id long, feed string, received_at timestamp, line string")
    got = [tuple(r) for r in late_arrivals_by_store(log).collect()]
    assert got == [("store9", 2, 2, 1.0)]
    with pytest.raises(ValueError):
        sales.sales(log, ("feed", "line"))
