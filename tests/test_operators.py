"""Operators on small hand-built inputs with odd rows, checked against brute-force Python."""

from __future__ import annotations

import datetime as dt
import random
import re
import unicodedata
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rowsmith.functions import ascii_fold, epoch_seconds, from_epoch_seconds, is_blank, strip_blank, words
from rowsmith.functions.text import ASCII_WORD, UNICODE_WORD
from rowsmith.operators.relational import bag_diff, cogroup, regex_prefix_filter, semi_join, tagged_split
from rowsmith.operators.sketches import heavy_hitters
from rowsmith.operators.udfs import composite_transform, flat_map_udtf, map_udf
from rowsmith.operators.windows import event_time, gap_sessions, previous_value, session_totals, window_count


def test_unicode_and_ascii_words(spark):
    df = spark.createDataFrame([("Bhārat x² ½ can't data_set Sōvaran été",), ("",), ("\t",)], "value string")
    got = [r[0] for r in df.select(words("value", UNICODE_WORD)).collect()]
    assert got[0] == ["Bhārat", "x²", "½", "can't", "data_set", "Sōvaran", "e", "té"]
    assert got[1] == [] and got[2] == []
    ascii_got = df.select(words("value", ASCII_WORD)).first()[0]
    assert ascii_got == ["Bh", "rat", "x", "can't", "data", "set", "S", "varan", "e", "t"]


def test_blank_lines_and_strip(spark):
    rows = [("",), ("  ",), ("\t",), ("　",), (" x ",), ("a",)]
    df = spark.createDataFrame(rows, "value string")
    assert [r[0] for r in df.select(is_blank("value")).collect()] == [True, True, True, True, False, False]
    assert [r[0] for r in df.select(strip_blank("value")).collect()] == ["", "", "", "", "x", "a"]


def test_prefix_filter_is_anchored_at_start_only(spark):
    df = spark.createDataFrame([(w,) for w in ["Company", "Companywide", "company", "Delhi", "Delhiite", "NewDelhi"]], "word string")
    kept = sorted(r[0] for r in regex_prefix_filter(df, "word", "Company|Delhi").collect())
    assert kept == ["Company", "Companywide", "Delhi", "Delhiite"]


def test_tagged_split_independent_tests(spark):
    df = spark.createDataFrame([(1, 5), (2, 6), (3, 1000), (4, 999), (5, 1)], "id int, q int")
    out = tagged_split(df, {"top": F.col("q") >= 1000, "poor": F.col("q") <= 5, "any": F.col("q") > 0})
    got = sorted((r["id"], r["tag"]) for r in out.collect())
    assert got == sorted([(1, "poor"), (1, "any"), (2, "any"), (3, "top"), (3, "any"), (4, "any"), (5, "poor"), (5, "any")])


def test_semi_join_keeps_left_repeats_only(spark):
    left = spark.createDataFrame([("1", "a"), ("1", "a"), ("2", "b"), ("3", "c")], "id string, v string")
    right = spark.createDataFrame([("1",), ("1",), ("3 ",), (None,)], "id string")
    got = sorted(tuple(r) for r in semi_join(left, right, "id").collect())
    assert got == [("1", "a"), ("1", "a")]


def test_cogroup_lists_nulls_and_empty_sides(spark):
    # Made-up contact rows for the test.
    emails = spark.createDataFrame([("ann", "b@x"), ("ann", "a@x"), ("ann", "a@x"), ("bob", None), (None, "n@x")], "name string, email string")
    phones = spark.createDataFrame([("ann", "2"), ("cat", "1"), ("cat", "1")], "name string, phone string")
    out = cogroup({"emails": emails, "phones": phones}, "name", {"emails": "email", "phones": "phone"})
    got = {r["name"]: (r["emails"], r["phones"]) for r in out.collect()}
    assert got == {"ann": (["a@x", "a@x", "b@x"], ["2"]), "bob": ([], []), "cat": ([], ["1", "1"]), None: (["n@x"], [])}


def test_bag_diff_counts_repeats(spark):
    a = spark.createDataFrame([("x", None), ("x", None), ("x", None), ("y", "1")], "k string, v string")
    b = spark.createDataFrame([("x", None), ("z", "2"), ("z", "2")], "k string, v string")
    got = Counter(tuple(r) for r in bag_diff(a, b).collect())
    assert got == Counter({("only_a", "x", None): 2, ("only_a", "y", "1"): 1, ("only_b", "z", "2"): 2})


def test_event_time_and_window_counts(spark):
    rows = [
        ("a\t2018-10-06 12:30:00.000000\tx",), ("2018-10-06 12:29:59.999999",), ("2018-10-06 12:29:59x999999",),
        ("2018-02-30 12:00:00.000000 then 2018-10-06 12:00:00.000000",), ("2018-10-06 12:00:00",), ("",),
    ]
    stamped = event_time(spark.createDataFrame(rows, "line string"), "line")
    got = [r["event_time"] for r in stamped.collect()]
    assert got == [dt.datetime(2018, 10, 6, 12, 30), dt.datetime(2018, 10, 6, 12, 29, 59), dt.datetime(2018, 10, 6, 12, 29, 59), None, None, None]
    counts = {(r["window_start"], r["count"]) for r in window_count(stamped, "event_time").collect()}
    h = dt.datetime(2018, 10, 6, 12, 0)
    assert counts == {(h - dt.timedelta(minutes=30), 2), (h, 3), (h + dt.timedelta(minutes=30), 1)}


def test_epoch_seconds_round_trip(spark):
    df = spark.createDataFrame([("1970-01-01 00:00:00.5",), ("2018-10-06 12:30:00",)], "s string").select(F.col("s").cast("timestamp_ntz").alias("t"))
    secs = [r[0] for r in df.select(epoch_seconds("t")).collect()]
    assert secs == [0, 1538829000]
    back = [r[0] for r in df.select(from_epoch_seconds(epoch_seconds("t"))).collect()]
    assert back == [dt.datetime(1970, 1, 1), dt.datetime(2018, 10, 6, 12, 30)]


def _brute_previous(rows):
    out = {}
    by_key: dict = {}
    for rid, key, ts, val in rows:
        by_key.setdefault(key, []).append((ts, rid, val))
    for key, items in by_key.items():
        items.sort()
        prev = None
        for ts, rid, val in items:
            out[rid] = prev
            prev = val
    return out


def _random_sales(n=4000, seed=3):
    rng = random.Random(seed)
    start = dt.datetime(2018, 10, 1)
    rows = []
    for i in range(n):
        key = "hot" if rng.random() < 0.35 else "k%d" % rng.randint(1, 40)
        # Times on exact half hours and one microsecond before them, to test gap edges.
        minute = rng.choice([0, 30, 29, 59, rng.randint(0, 59)])
        ts = start + dt.timedelta(hours=rng.randint(0, 72), minutes=minute, microseconds=rng.choice([0, 999999]))
        rows.append((i, key, ts, rng.randint(1, 5)))
    return rows


def test_previous_value_matches_brute_force(spark):
    rows = _random_sales()
    df = spark.createDataFrame(rows, "rid long, k string, ts timestamp_ntz, v int").repartition(5)
    got = {r["rid"]: r["prev"] for r in previous_value(df, "k", ["ts", "rid"], "v", "prev").collect()}
    assert got == _brute_previous(rows)


def test_gap_sessions_match_brute_force(spark):
    rows = _random_sales(seed=11)
    df = spark.createDataFrame(rows, "rid long, k string, ts timestamp_ntz, v int").repartition(5)
    got = {r["rid"]: r["session_start"] for r in gap_sessions(df, "k", "ts", 1800, ["rid"]).collect()}
    expected = {}
    by_key: dict = {}
    for rid, key, ts, _ in rows:
        by_key.setdefault(key, []).append((ts, rid))
    for items in by_key.values():
        items.sort()
        start = prev = None
        for ts, rid in items:
            if prev is None or ts - prev > dt.timedelta(minutes=30):
                start = ts
            expected[rid] = start
            prev = ts
    assert got == expected


def test_heavy_hitters_exact(spark):
    rows = [("hot",)] * 300 + [("warm",)] * 20 + [("cool",)] * 11 + [("k%d" % i,) for i in range(900)]
    got = {r["k"]: r["count"] for r in heavy_hitters(spark.createDataFrame(rows, "k string"), "k", 0.01).collect()}
    assert got == {"hot": 300, "warm": 20}


def test_ascii_fold_matches_unicodedata(spark):
    # Names made up for the test: accents, a ligature, full-width, Greek, Cyrillic, Japanese, NULL.
    names = ["Crème Brûlée", "ﬁne", "ＡＢＣ", "Δέλτα", "Чай", "茶器", "plain", None]
    got = [r[0] for r in spark.createDataFrame([(n,) for n in names], "n string").select(ascii_fold("n")).collect()]
    expected = [None if n is None else unicodedata.normalize("NFKD", n).encode("ascii", "ignore").decode() for n in names]
    assert got == expected


def test_udf_wrappers_and_composite(spark):
    df = spark.createDataFrame([("a b",), ("",), ("c",)], "value string")
    upper = map_udf(lambda s: s.upper(), "string")
    assert [r[0] for r in df.select(upper("value")).collect()] == ["A B", "", "C"]

    def split_words(value, sep=" "):
        for w in value.split(sep):
            if w:
                yield (w, len(w))

    out = flat_map_udtf(df, split_words, "w string, n long", ["value"], sep=" ")
    assert sorted(tuple(r) for r in out.collect()) == [("a", 1), ("b", 1), ("c", 1)]
    step = composite_transform(lambda d: d.filter(F.col("value") != ""), lambda d: d.withColumn("n", F.length("value")))
    assert [tuple(r) for r in df.transform(step).orderBy("value").collect()] == [("a b", 3), ("c", 1)]


def test_time_arithmetic_ignores_the_session_zone(spark):
    from rowsmith.plans.sales import late_arrivals

    # Made-up log lines: a sale received two hours after it happened, and one on time.
    rows = [
        (1, "s/a", dt.datetime(2018, 10, 6, 14, 0, 0, tzinfo=dt.timezone.utc), "100\t2018-10-06 12:00:00.000000\tx\t5\t1"),
        (2, "s/a", dt.datetime(2018, 10, 6, 12, 10, 0, tzinfo=dt.timezone.utc), "100\t2018-10-06 12:00:00.000000\tx\t5\t1"),
    ]
    log = spark.createDataFrame(rows, "line_id long, feed string, received_at timestamp, line string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = [(r["line_id"], r["delay_seconds"]) for r in late_arrivals(log).collect()]
        secs = spark.createDataFrame([("2018-10-06 12:30:00",)], "s string").select(epoch_seconds(F.col("s").cast("timestamp_ntz"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [(1, 7200)]
    assert secs == 1538829000


def test_event_time_separator_may_be_any_character(spark):
    rows = [("2018-10-06 12:30:00\n123456",), ("x 2018-10-06 12:30:00\r123456 y",)]
    got = [r["event_time"] for r in event_time(spark.createDataFrame(rows, "line string"), "line").collect()]
    assert got == [dt.datetime(2018, 10, 6, 12, 30)] * 2


def test_lookback_and_sessions_do_not_depend_on_bucket_width(spark):
    rows = _random_sales(n=1500, seed=5)
    df = spark.createDataFrame(rows, "rid long, k string, ts timestamp_ntz, v int").repartition(3)
    expected_prev = _brute_previous(rows)
    hourly = {r["rid"]: r["session_start"] for r in gap_sessions(df, "k", "ts", 1800, ["rid"]).collect()}
    for width in (60, 900, 86400):
        got = {r["rid"]: r["prev"] for r in previous_value(df, "k", ["ts", "rid"], "v", "prev", bucket_seconds=width).collect()}
        assert got == expected_prev
        sessions = {r["rid"]: r["session_start"] for r in gap_sessions(df, "k", "ts", 1800, ["rid"], bucket_seconds=width).collect()}
        assert sessions == hourly


@pytest.mark.parametrize("width", [60, 3600, 86400])
def test_session_totals_match_the_row_by_row_sessions(spark, width):
    rows = _random_sales(n=1500, seed=6)
    df = spark.createDataFrame(rows, "rid long, k string, ts timestamp_ntz, v int").repartition(3)
    each = gap_sessions(df, "k", "ts", 1800, ["rid"]).groupBy("k", "session_start").agg(F.max("ts"), F.count("*")).collect()
    totals = session_totals(df.withColumn("n", F.lit(1)), "k", "ts", 1800, [F.sum("n").alias("n")], width).collect()
    assert sorted(map(tuple, totals)) == sorted(map(tuple, each))
