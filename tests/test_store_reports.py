"""Store, price, search and phrase jobs against SQL statements of what they return; forecasts and sketches
against exact figures."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rowsmith.plans import  demand, reach, sales, stores
from rowsmith.sources import read_table
from tests.conftest import data_root


def _log(spark, rows):
    """Made-up sale lines (product, date, quantity)."""
    lines = [(i, "store1/a.tsv", dt.datetime(2018, 10, 1), f"{p}\t{day} 10:00:00.000000\tname\t10\t{n}") for i, (p, day, n) in enumerate(rows)]
    return spark.createDataFrame(lines, "line_id long, feed string, received_at timestamp, line string")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecast_is_no_worse_than_the_mean(spark, folder):
    log = read_table(spark, os.path.join(data_root(), folder), "purchase_log")
    units = defaultdict(int)
    for r in demand.daily_units(log).collect():
        units[r.product_id, r.sale_date] = r.units
    last = max(day for _, day in units)
    before = {day for _, day in units if day <= last - dt.timedelta(7)}
    known = {p for p, day in units if day in before}
    got = demand.product_demand_forecast(log).collect()
    assert {(r.product_id, r.sale_date) for r in got} == {(p, last - dt.timedelta(i)) for p in known for i in range(7)} and len(got) == 7 * len(known)
    assert all(r.units == units.get((r.product_id, r.sale_date), 0) and r.forecast >= 0 for r in got)
    mean = {p: sum(units.get((p, day), 0) for day in before) / len(before) for p in known}
    error, plain = (math.sqrt(sum((r.units - f(r)) ** 2 for r in got) / len(got)) for f in (lambda r: r.forecast, lambda r: mean[r.product_id]))
    assert error <= 1.1 * plain


def test_forecast_learns_weekdays_and_is_saved(spark, tmp_path):
    days = [dt.date(2018, 10, 1) + dt.timedelta(i) for i in range(28)]
    log = _log(spark, [(p, day, size * (30 if day.weekday() == 5 else 2)) for day in days for p, size in (("1", 1), ("2", 10))])
    assert all(abs(r.units - r.forecast) < 0.01 * r.units for r in demand.product_demand_forecast(log).collect())
    demand.write_forecasts(log, str(tmp_path / "model"), str(tmp_path / "week"))
    week = {(r.product_id, r.sale_date): r.forecast for r in spark.read.parquet(str(tmp_path / "week")).collect()}
    assert len(week) == 14 and round(week["2", dt.date(2018, 11, 3)]) == 300
    assert spark.read.parquet(str(tmp_path / "model")).count() == 14
    assert demand.product_demand_forecast(log.limit(0)).collect() == []


def test_reach_of_any_period(spark, sf001, tmp_path):
    log = read_table(spark, sf001, "purchase_log")
    sold = defaultdict(set)
    for r in sales.sales(log, numbers=()).select("product_id", F.to_date("sold_at").alias("day")).distinct().collect():
        sold[r.day].add(r.product_id)
    exact = lambda last, n: len(set().union(*(sold.get(last - dt.timedelta(i), set()) for i in range(n))))
    got = reach.rolling_product_reach_query(spark, sf001).collect()
    assert {r.sale_date for r in got} == set(sold)
    assert all(abs(r[f"products_{n}"] - exact(r.sale_date, n)) <= 0.05 * exact(r.sale_date, n) for r in got for n in (7, 28))
    days = sorted(sold)
    summaries = reach.daily_reach(log)
    for part in (F.col("sale_date") < days[-1], F.col("sale_date") == days[-1]):
        reach.write_daily_reach(summaries.where(part), str(tmp_path / "reach"))
    stored = spark.read.parquet(str(tmp_path / "reach"))
    assert stored.count() == len(days)
    (three,) = reach.reach_between(stored, days[-3], days[-1]).collect()
    wanted = len(sold[days[-3]] | sold[days[-2]] | sold[days[-1]])
    assert abs(three.products - wanted) <= 0.05 * wanted
    assert reach.reach_between(stored, dt.date(1990, 1, 1), dt.date(1990, 1, 2)).first()[0] == 0


def test_price_totals_and_unlisted_stores(spark):
    log = _log(spark, [("1", "2018-10-02", 3), ("1", "2018-10-05", 2), ("2", "2018-10-05", 1)])
    prices = spark.createDataFrame([(1, "1", dt.datetime(2018, 10, 2), 8), (2, "1", dt.datetime(2018, 10, 3), 11)], "price_id long, product_id string, valid_from timestamp_ntz, list_price long")
    totals = stores.price_difference_totals(stores.price_list_check(log, prices))
    assert {tuple(r) for r in totals.collect()} == {("over", 1, Decimal("6.00")), ("under", 1, Decimal("-2.00")), ("unknown", 1, None)}
    master = spark.createDataFrame([("store2",), (None,)], "store string")
    assert [r.store for r in stores.unlisted_stores(log, master).collect()] == ["store1"]


def test_numbers_too_large_for_their_column_still_count(spark):
    big = "9" * 30
    log = _log(spark, [("1", "2018-10-02", big), ("1", "2018-10-02", 7), ("2", "2018-10-02", "0" * 40 + "4")])
    assert {(r.line_id, r.tag) for r in sales.seller_tiers(log).collect()} == {(0, "top"), (2, "poor")}
    offers = spark.createDataFrame([("1",)], "product_id string")
    assert [r.line_id for r in sales.top_sellers_on_offer(log, offers).collect()] == [0]
    assert {r.line_id for r in sales.sales_cleanup(log).collect()} == {1, 2}
