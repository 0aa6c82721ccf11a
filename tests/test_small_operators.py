"""The small building blocks: projections, filters, keyed aggregates and column functions."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from rowsmith.functions import (
    cast_value,
    date_part,
    first_match,
    format_line,
    iso_format,
    last_field,
    parse_timestamp,
    record_json,
    round_ratio,
    split_fields,
    word_count_line,
)
from rowsmith.operators.relational import (
    anti_join,
    assert_equal,
    equality_filter,
    key_value,
    multi_field_filter,
    select_fields,
    threshold_filter,
    union_all,
)
from rowsmith.operators.windows import window_bounds


@pytest.fixture
def people(spark):
    # Made-up employee-like rows with odd values: padded and lower-case genders, a NULL month.
    rows = [("1", "M", "Jan", 90), ("2", "M", "jan", 95), ("3", " M", "Jan", 100), ("4", "F", "Jan", 5), ("5", "M", None, 89), ("1", "M", "Jan", 90)]
    return spark.createDataFrame(rows, "emp_id string, gender string, short_month string, q int")


def test_filters_and_projections(people):
    assert select_fields(people, "emp_id", "q").columns == ["emp_id", "q"]
    assert sorted(r["emp_id"] for r in equality_filter(people, "gender", "M").collect()) == ["1", "1", "2", "5"]
    assert sorted(r["emp_id"] for r in multi_field_filter(people, {"gender": "M", "short_month": "Jan"}).collect()) == ["1", "1"]
    assert sorted(tuple(r) for r in threshold_filter(people, "q", 90, ["emp_id"]).collect()) == [("1",), ("1",), ("2",), ("3",)]
    kv = key_value(people, "gender", F.col("q") * 2)
    assert kv.columns == ["key", "value"] and kv.filter("key = 'F'").first()["value"] == 10


def test_anti_join_union_and_bag_assert(spark, people):
    offers = spark.createDataFrame([("1",), ("3 ",)], "emp_id string")
    assert sorted(r["emp_id"] for r in anti_join(people, offers, "emp_id").collect()) == ["2", "3", "4", "5"]
    both = union_all(people, people)
    assert both.count() == 12
    assert_equal(people, people.orderBy("q"))
    with pytest.raises(AssertionError):
        assert_equal(people, people.limit(5))


def test_column_functions(spark):
    df = spark.createDataFrame([("2018-10-06 12:30:05.123456\tCafé, \"x\"\t3.456\t",)], "line string")
    parts = split_fields("line", "\t")
    row = df.select(
        parts.alias("p"),
        last_field(parts).alias("last"),
        date_part(F.get(parts, 0)).alias("day"),
        parse_timestamp(F.get(parts, 0)).alias("ts"),
        cast_value(F.get(parts, 2), "double").alias("num"),
        cast_value(F.lit("n/a"), "int", lenient=True).alias("bad"),
        round_ratio(F.lit(2.01), F.lit(2)).alias("ratio"),
        first_match("line", r"[0-9]{2}:[0-9]{2}").alias("hm"),
        format_line(F.get(parts, 1), F.lit(None), F.lit(7)).alias("fmt"),
        word_count_line(F.lit("Delhi"), F.lit(2)).alias("wc"),
        record_json(product=F.get(parts, 1), revenue=F.lit(1.5)).alias("js"),
    ).first()
    assert row["p"] == ["2018-10-06 12:30:05.123456", 'Café, "x"', "3.456", ""]
    assert row["last"] == "" and row["day"] == "2018-10-06"
    assert row["ts"] == dt.datetime(2018, 10, 6, 12, 30, 5, 123456)
    assert row["num"] == 3.456 and row["bad"] is None
    assert row["ratio"] == 1.01
    assert row["hm"] == "12:30"
    assert row["fmt"] == 'Café, "x",,7'
    assert row["wc"] == "Delhi: 2"
    assert json.loads(row["js"]) == {"product": 'Café, "x"', "revenue": 1.5}


def test_window_bounds_iso_text(spark):
    df = spark.createDataFrame([(dt.datetime(2018, 10, 6, 23, 30), dt.datetime(2018, 10, 7, 0, 30))], "window_start timestamp_ntz, window_end timestamp_ntz")
    row = window_bounds(df).first()
    assert (row["start_iso"], row["end_iso"]) == ("2018-10-06T23:30:00", "2018-10-07T00:30:00")
    assert df.select(iso_format("window_start")).first()[0] == "2018-10-06T23:30:00"
