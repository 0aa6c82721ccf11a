"""Forecast each product's daily demand from its past sales.

The forecast is the product's mean daily units, moved towards how busy the weekday is in the whole shop.
How far it moves is learned from the last week of the training dates, as seen from the dates before it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.plans.sales import LINE_ONLY, sales
from rowsmith.sources.tables import read_table

HORIZON_DAYS = 7


def daily_units(log: DataFrame) -> DataFrame:
    """``(product_id, sale_date, units)`` for every product and day with a sale."""
    sold = sales(log, LINE_ONLY, numbers=("quantity",)).withColumn("sale_date", F.to_date("sold_at"))
    return sold.groupBy("product_id", "sale_date").agg(F.sum("quantity").cast("bigint").alias("units"))


def _parts(daily: DataFrame) -> DataFrame:
    """``(product_id, weekday, level, change)``: mean daily units, and how far the shop's mean on that weekday
    would move them. Days on which the whole shop sold nothing don't count."""
    days = daily.groupBy("sale_date").agg(F.sum("units").alias("units"))
    usual = days.agg(F.avg("units")).scalar()
    busy = days.groupBy(F.weekday("sale_date").alias("weekday")).agg((F.avg("units") / usual - 1).alias("busy"))
    levels = daily.groupBy("product_id").agg((F.sum("units") / days.agg(F.count(F.lit(1))).scalar()).alias("level"))
    weekly = levels.withColumn("weekday", F.explode(F.sequence(F.lit(0), F.lit(6)))).join(busy, "weekday", "left")
    return weekly.select("product_id", "weekday", "level", F.coalesce(F.col("level") * F.col("busy"), F.lit(0.0)).alias("change"))


def _week(products: DataFrame, first: dt.date) -> DataFrame:
    """Rows of ``products`` (by weekday) for each of the seven days from ``first`` on."""
    days = F.explode(F.sequence(F.lit(first), F.lit(first + dt.timedelta(HORIZON_DAYS - 1)))).alias("sale_date")
    return products.join(products.sparkSession.range(1).select(days), F.col("weekday") == F.weekday("sale_date"))


def demand_model(daily: DataFrame) -> DataFrame:
    """``(product_id, weekday, forecast)`` learned from all of ``daily``; weekday 0 is Monday.

    With a week of dates or less the forecast is the product's mean on every weekday. Only three numbers
    and a date reach the driver."""
    last = daily.agg(F.max("sale_date")).first()[0]
    weight = 0.0
    if last:
        first = last - dt.timedelta(HORIZON_DAYS - 1)
        seen = _week(_parts(daily.where(F.col("sale_date") < F.lit(first))), first).join(daily, ["product_id", "sale_date"], "left")
        missed = F.coalesce("units", F.lit(0)) - F.col("level")
        fit = seen.agg(F.sum(missed * F.col("change")).alias("along"), F.sum(F.col("change") ** 2).alias("size")).first()
        weight = min(1.0, max(0.0, fit["along"] / fit["size"])) if fit["size"] else 0.0
    return _parts(daily).select("product_id", "weekday", F.greatest(F.lit(0.0), F.col("level") + F.lit(weight) * F.col("change")).alias("forecast"))


def write_forecasts(log: DataFrame, model_path: str, forecast_path: str) -> None:
    """Learn from all dates, save the model and write ``(product_id, sale_date, forecast)`` for the seven days
    after the latest sale. Both replace their targets; an empty log writes nothing."""
    daily = daily_units(log)
    last = daily.agg(F.max("sale_date")).first()[0]
    if last:
        demand_model(daily).write.mode("overwrite").parquet(model_path)
        week = _week(daily.sparkSession.read.parquet(model_path), last + dt.timedelta(1))
        week.select("product_id", "sale_date", "forecast").write.mode("overwrite").parquet(forecast_path)


def product_demand_forecast(log: DataFrame) -> DataFrame:
    """Forecasts for the last seven days, learned from the dates before them, beside the units sold."""
    daily = daily_units(log)
    last = daily.agg(F.max("sale_date")).first()[0] or dt.date(1970, 1, 8)
    first = last - dt.timedelta(HORIZON_DAYS - 1)
    week = _week(demand_model(daily.where(F.col("sale_date") < F.lit(first))), first)
    told = week.join(daily, ["product_id", "sale_date"], "left")
    return told.select("product_id", "sale_date", F.coalesce("units", F.lit(0)).cast("bigint").alias("units"), "forecast")


def product_demand_forecast_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_demand_forecast(read_table(spark, data_dir, "purchase_log"))
