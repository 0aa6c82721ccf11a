"""How many different products sold in any period, from one small sketch per day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.plans.sales import LINE_ONLY, sales
from rowsmith.sources.tables import read_table

#: 2^14 buckets: 16 KB a day at most, and a standard error of 0.8%.
SKETCH_BITS = 14


def daily_reach(log: DataFrame) -> DataFrame:
    """``(sale_date, sketch)``: a HyperLogLog sketch of the product ids sold on each date."""
    sold = sales(log, LINE_ONLY, numbers=()).withColumn("sale_date", F.to_date("sold_at"))
    return sold.groupBy("sale_date").agg(F.hll_sketch_agg("product_id", SKETCH_BITS).alias("sketch"))


def write_daily_reach(summaries: DataFrame, path: str) -> None:
    """Store the sketches by date. Dates that are already stored are replaced, and no others are touched."""
    summaries.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("sale_date").parquet(path)


def reach_between(summaries: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Estimated number of different products sold from ``first`` to ``last``, both included (one row)."""
    period = summaries.where(F.col("sale_date").between(F.lit(first), F.lit(last)))
    return period.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("sketch")), F.lit(0)).cast("double").alias("products"))


def rolling_reach(summaries: DataFrame, periods: tuple[int, ...] = (7, 28)) -> DataFrame:
    """For each stored date, the estimated number of products sold in the days that end with it."""
    ahead = F.posexplode(F.sequence("sale_date", F.date_add("sale_date", max(periods) - 1))).alias("age", "until")
    spread = summaries.select("sketch", ahead)
    counts = [F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < days, F.col("sketch")))).cast("double").alias(f"products_{days}") for days in periods]
    return spread.groupBy(F.col("until").alias("sale_date")).agg(*counts).join(summaries.select("sale_date"), "sale_date", "left_semi")


def rolling_product_reach_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return rolling_reach(daily_reach(read_table(spark, data_dir, "purchase_log")))
