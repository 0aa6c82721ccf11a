"""File scans and sinks on small files the tests write themselves."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from rowsmith.sources import (
    delimited_scan,
    header_skip_scan,
    json_sink,
    literal_table,
    multi_sink,
    single_file_sink,
    text_scan,
    text_sink,
)


def _folder() -> str:
    return tempfile.mkdtemp(prefix="rowsmith-src-")


def test_text_scan_keeps_blank_lines_and_strips_crlf(spark):
    folder = _folder()
    with open(os.path.join(folder, "a.txt"), "w", newline="") as fh:
        fh.write("first line\r\n\r\nthird, with \"quotes\"\r\nno final newline")
    got = [r["value"] for r in text_scan(spark, folder).collect()]
    assert got == ["first line", "", 'third, with "quotes"', "no final newline"]


def test_header_skip_scan_drops_each_files_header(spark):
    folder = _folder()
    schema = StructType([StructField(n, DoubleType()) for n in ("a", "b")] + [StructField("cls", StringType())])
    for name, rows in (("one.csv", ["1.5,2,x", "3,4,y "]), ("two.csv", ["5,6,z"])):
        with open(os.path.join(folder, name), "w", newline="") as fh:
            fh.write("a,b,cls  \r\n" + "\r\n".join(rows))
    got = sorted(tuple(r) for r in header_skip_scan(spark, folder, schema).collect())
    assert got == [(1.5, 2.0, "x"), (3.0, 4.0, "y "), (5.0, 6.0, "z")]


def test_delimited_scan_reads_quotes_verbatim_and_fails_fast(spark):
    folder = _folder()
    # Made-up sales lines; one product name holds a bare quote.
    with open(os.path.join(folder, "s.tsv"), "w") as fh:
        fh.write('1001\t2018-10-06 12:30:00.000000\t12" Pan\t69\t3\n1002\t2018-10-06 12:31:00.000000\tCup\t70\t4\n')
    schema = "product_id string, sold_at string, product string, unit_price double, quantity long"
    got = [tuple(r) for r in delimited_scan(spark, folder, schema).orderBy("product_id").collect()]
    assert got[0] == ("1001", "2018-10-06 12:30:00.000000", '12" Pan', 69.0, 3)
    with open(os.path.join(folder, "bad.tsv"), "w") as fh:
        fh.write("1003\t2018-10-06 12:32:00.000000\tMug\tn/a\t1\n")
    with pytest.raises(Exception):
        delimited_scan(spark, folder, schema).collect()


def test_sinks_round_trip(spark):
    df = literal_table(spark, [("a", 1.5), ("b", None)], "product string, revenue double")
    out = _folder()
    json_sink(df, f"{out}/json")
    lines = [json.loads(r["value"]) for r in spark.read.text(f"{out}/json").collect()]
    assert sorted(lines, key=lambda d: d["product"]) == [{"product": "a", "revenue": 1.5}, {"product": "b"}]
    single_file_sink(df, f"{out}/one", "csv", ["product", "revenue"])
    assert len([f for f in os.listdir(f"{out}/one") if f.endswith(".csv")]) == 1
    text_sink(df.selectExpr("concat_ws(':', product, cast(revenue as string)) AS value"), f"{out}/text")
    assert sorted(r["value"] for r in spark.read.text(f"{out}/text").collect()) == ["a:1.5", "b"]
    with pytest.raises(ValueError):
        text_sink(df, f"{out}/bad")


def test_multi_sink_writes_every_branch(spark):
    df = literal_table(spark, [(i, i % 2) for i in range(10)], "id int, odd int")
    out = _folder()
    multi_sink(
        df,
        {
            "odd": lambda d: d.filter("odd = 1").write.parquet(f"{out}/odd"),
            "even": lambda d: d.filter("odd = 0").write.parquet(f"{out}/even"),
        },
    )
    assert spark.read.parquet(f"{out}/odd").count() == 5
    assert spark.read.parquet(f"{out}/even").count() == 5
    assert not df.is_cached
