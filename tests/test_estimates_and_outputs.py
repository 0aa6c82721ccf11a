"""Jobs without a fixed result (estimates, samples, folding, clustering) checked against exact or
brute-force values, and the file outputs checked by writing and reading back."""

from __future__ import annotations

import json
import os
import tempfile
import unicodedata

import numpy as np
import pytest
from pyspark.sql import functions as F

from rowsmith.plans import corpus, revenue, revenue_sql, sales, sales_sql, specimens, staff
from rowsmith.sources.sinks import header_sink
from rowsmith.sources.tables import read_table
from rowsmith.streaming import upserts
from tests.conftest import data_root, duck


@pytest.fixture(scope="module")
def sf_dir():
    return os.path.join(data_root(), "sf0.01")


def _fold(s):
    return unicodedata.normalize("NFKD", s).encode("ascii", "ignore").decode("ascii")


def test_approx_distinct_products_daily_within_five_percent(spark, sf_dir):
    exact = dict(duck(sf_dir).execute(sales_sql.SALES_CTE + "SELECT sale_date, count(DISTINCT product_id) FROM sales GROUP BY 1").fetchall())
    lines = dict(duck(sf_dir).execute(sales_sql.SALES_CTE + "SELECT sale_date, count(*) FROM sales GROUP BY 1").fetchall())
    got = sales.approx_distinct_products_daily_query(spark, sf_dir).collect()
    assert {r["sale_date"] for r in got} == set(exact)
    for r in got:
        assert r["lines"] == lines[r["sale_date"]]
        assert abs(r["distinct_products"] - exact[r["sale_date"]]) <= 0.05 * exact[r["sale_date"]]


def test_approx_quantity_quantiles_rank_error(spark, sf_dir):
    rows = duck(sf_dir).execute(sales_sql.SALES_CTE + "SELECT sale_date, list(quantity) FROM sales GROUP BY 1").fetchall()
    per_day = {d: np.array(q) for d, q in rows}
    got = sales.approx_quantity_quantiles_query(spark, sf_dir).collect()
    assert len(got) == len(per_day)
    for r in got:
        q = per_day[r["sale_date"]]
        n = len(q)
        assert r["lines"] == n
        for p, name in ((0.5, "q50"), (0.9, "q90"), (0.99, "q99")):
            v = r[name]
            assert v in set(q.tolist())
            assert (q < v).sum() <= p * n + 0.01 * n
            assert (q <= v).sum() >= p * n - 0.01 * n


def test_approx_distinct_words_within_two_percent(spark, sf_dir):
    exact_words, exact_distinct = duck(sf_dir).execute(
        r"SELECT count(*), count(DISTINCT w) FROM (SELECT unnest(regexp_extract_all(value, '[\p{L}\p{N}_'']+')) AS w FROM corpus_lines)"
    ).fetchone()
    row = corpus.approx_distinct_words_query(spark, sf_dir).first()
    assert row["words"] == exact_words
    assert abs(row["distinct_words"] - exact_distinct) <= 0.02 * exact_distinct


def test_heavy_hitters_report_hot_product(spark, sf_dir):
    got = {r["product_id"]: r["lines_estimate"] for r in sales.heavy_hitter_products_query(spark, sf_dir).collect()}
    assert "100007" in got


def test_sales_sample_is_reproducible_and_covers_every_date(spark, sf_dir):
    first = sales.sales_sample_query(spark, sf_dir)
    again = sorted(r["line_id"] for r in sales.sales_sample_query(spark, sf_dir).collect())
    ids = sorted(r["line_id"] for r in first.collect())
    assert ids == again
    all_sales = sales.sales(read_table(spark, sf_dir, "purchase_log"))
    n = all_sales.count()
    assert 0.005 * n <= len(ids) <= 0.02 * n
    assert first.select("sale_date").distinct().count() == all_sales.select(F.to_date("sold_at")).distinct().count()
    assert first.join(all_sales, "line_id", "left_anti").count() == 0


def test_folding_jobs_against_unicodedata(spark, sf_dir):
    raw = dict(duck(sf_dir).execute(revenue_sql.RAW_NAME_REVENUE_SQL).fetchall())
    names = {r["product_raw"]: (r["product_ascii"], r["changed"]) for r in revenue.ascii_fold_names_query(spark, sf_dir).collect()}
    assert names == {k: (_fold(k), _fold(k) != k) for k in raw}
    per_raw = {r["product_raw"]: (r["product"], r["revenue"]) for r in revenue.product_revenue_query(spark, sf_dir).collect()}
    assert set(per_raw) == set(raw)
    for k, (folded, rev) in per_raw.items():
        assert folded == _fold(k) and rev == pytest.approx(raw[k], rel=1e-12)
    expected: dict = {}
    for k, rev in raw.items():
        total, n = expected.get(_fold(k), (0.0, 0))
        expected[_fold(k)] = (total + rev, n + 1)
    got = {r["product"]: (r["revenue"], r["raw_names"]) for r in revenue.folded_product_revenue_query(spark, sf_dir).collect()}
    assert set(got) == set(expected)
    for k, (rev, n) in got.items():
        assert n == expected[k][1] and rev == pytest.approx(expected[k][0], rel=1e-9)


def test_kmeans_matches_brute_force_lloyd(spark, sf_dir):
    rows = duck(sf_dir).execute(
        "SELECT sepal_length, sepal_width, petal_length, petal_width, class FROM specimens "
        "WHERE sepal_length IS NOT NULL AND sepal_width IS NOT NULL AND petal_length IS NOT NULL AND petal_width IS NOT NULL"
    ).fetchall()
    x = np.array([r[:4] for r in rows])
    cls = [r[4] for r in rows]
    cents = np.array([x[[c == s for c in cls]].mean(axis=0) for s in specimens.KMEANS_SEED_CLASSES])
    assign = None
    while True:
        d = ((x[:, None, :] - cents[None, :, :]) ** 2).sum(axis=2)
        new = d.argmin(axis=1)
        if assign is not None and (new == assign).all():
            break
        assign = new
        cents = np.array([x[assign == k].mean(axis=0) if (assign == k).any() else cents[k] for k in range(3)])
    got = {r["cluster"]: r for r in specimens.specimen_kmeans_query(spark, sf_dir).collect()}
    for k in range(3):
        assert got[k + 1]["size"] == int((assign == k).sum())
        for j, m in enumerate(specimens.MEASURES):
            assert got[k + 1][m] == pytest.approx(cents[k][j], abs=1e-9)


def test_staff_upsert_takes_rows_from_the_winning_file(spark, sf_dir):
    a = read_table(spark, sf_dir, "staff_file_a")
    b = read_table(spark, sf_dir, "staff_file_b")
    merged = staff.staff_upsert(a, b)
    cols = staff.STAFF_COLUMNS
    from_b = merged.filter(F.col("source") == "b").select(*cols)
    from_a = merged.filter(F.col("source") == "a").select(*cols)
    assert from_b.exceptAll(b.select(*cols)).count() == 0
    assert from_a.exceptAll(a.select(*cols)).count() == 0
    out = tempfile.mkdtemp(prefix="rowsmith-upsert-")
    staff.write_staff_upsert(a, b, f"{out}/t")
    first = spark.read.parquet(f"{out}/t").collect()
    staff.write_staff_upsert(a, b, f"{out}/t")
    assert sorted(map(tuple, spark.read.parquet(f"{out}/t").collect()), key=repr) == sorted(map(tuple, first), key=repr)


def test_daily_upsert_skips_a_repeated_batch(spark, sf_dir):
    base = tempfile.mkdtemp(prefix="rowsmith-daily-")
    log = read_table(spark, sf_dir, "purchase_log")
    table = upserts.merge_arrival_days(spark, log, f"{base}/t", f"{base}/log")
    before = sorted(map(tuple, table.collect()), key=repr)
    figures = upserts.daily_figures(sales.sales(log).limit(50))
    assert upserts.merge_batch(spark, figures, "2018-10-01", f"{base}/t", f"{base}/log") is False
    after = spark.read.parquet(f"{base}/t").select(*table.columns).collect()
    assert sorted(map(tuple, after), key=repr) == before


def test_csv_round_trip_keeps_quotes_spaces_and_empty_fields(spark):
    # Made-up values with quotes, commas, padding, a backslash and empty text.
    rows = [("1", ' "quoted" , name '), ("2", ""), ("3", "back\\slash"), ("4", None)]
    df = spark.createDataFrame(rows, "product_id string, product string")
    out = tempfile.mkdtemp(prefix="rowsmith-csv-") + "/o"
    header_sink(df, out, ["product_id", "product"])
    # The text keeps an empty value ("") apart from a missing one; a CSV parser restores the values.
    # Every part file starts with the header, so each part is a CSV file of its own.
    lines = sorted(r["value"] for r in spark.read.text(out).collect() if r["value"] != "product_id,product")
    assert lines == sorted(['1," ""quoted"" , name "', '2,""', '3,back\\slash', '4,'])
    import csv
    parsed = sorted(tuple(r) for r in csv.reader(lines))
    assert parsed == [("1", ' "quoted" , name '), ("2", ""), ("3", "back\\slash"), ("4", "")]


def test_writers_produce_their_formats(spark, sf_dir):
    out = tempfile.mkdtemp(prefix="rowsmith-out-")
    log = read_table(spark, sf_dir, "purchase_log")
    offered = sales.top_sellers_on_offer(log, read_table(spark, sf_dir, "offers"))
    sales.write_top_sellers_on_offer(offered, f"{out}/offer")
    back = spark.read.option("header", True).option("escape", '"').csv(f"{out}/offer")
    assert back.columns == ["product_id", "product"] and back.count() == offered.count()
    cleaned = sales.sales_cleanup(log)
    sales.write_sales_cleanup(cleaned, f"{out}/clean")
    assert spark.read.text(f"{out}/clean").count() == cleaned.count()
    rev = revenue.product_revenue(read_table(spark, sf_dir, "revenue_log"))
    revenue.write_product_revenue(rev, f"{out}/json")
    first = json.loads(spark.read.text(f"{out}/json").first()["value"])
    assert set(first) == {"product", "revenue"}
    a, b = read_table(spark, sf_dir, "staff_file_a"), read_table(spark, sf_dir, "staff_file_b")
    staff.write_employee_extracts(a, b, f"{out}/staff", {"short": ["id", "prefix", "first", "middle", "last", "mail"]})
    short = spark.read.option("header", True).csv(f"{out}/staff/short")
    assert short.columns == ["id", "prefix", "first", "middle", "last", "mail"]
    assert short.count() == a.count() + b.count()
    assert len([f for f in os.listdir(f"{out}/staff/male") if f.endswith(".csv")]) == 1
    tiers = sales.seller_tiers(log)
    sales.write_seller_tiers(tiers, f"{out}/tiers")
    assert sorted(f for f in os.listdir(f"{out}/tiers") if not f.startswith((".", "_"))) == ["tag=poor", "tag=top"]


def test_batch_ingest_rerun_leaves_tables_unchanged(spark, sf_dir):
    out = tempfile.mkdtemp(prefix="rowsmith-ingest-")
    log = read_table(spark, sf_dir, "purchase_log")

    def snapshot():
        typed = sorted(map(tuple, spark.read.parquet(f"{out}/sales").collect()), key=repr)
        bad = sorted(map(tuple, spark.read.parquet(f"{out}/quarantine").collect()), key=repr)
        return typed, bad

    sales.write_purchase_ingest(log, f"{out}/sales", f"{out}/quarantine")
    first = snapshot()
    sales.write_purchase_ingest(log, f"{out}/sales", f"{out}/quarantine")
    assert snapshot() == first
    distinct = duck(sf_dir).execute("SELECT count(DISTINCT line_id) FROM purchase_log").fetchone()[0]
    assert len(first[0]) + len(first[1]) == distinct
    assert sorted(os.listdir(f"{out}/sales"))[0].startswith(("_", ".", "sale_date="))
