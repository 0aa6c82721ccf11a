"""Jobs that compare and repair the sales feeds: silent stores, sales without a usable time, and
sales that only one of the two feeds has."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowsmith.functions.parsing import all_digits, decimal_text, field, split_fields, strict_timestamp_ntz, utc_date
from rowsmith.plans.revenue import FEED_TIME_SHAPE
from rowsmith.plans.sales import LINE_ONLY, distinct_lines, sales, with_revenue
from rowsmith.sources.tables import read_table

# A readable time: a space or T before the time of day, and up to six decimals of a second.
READABLE_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"


def store_feed_gaps(log: DataFrame) -> DataFrame:
    """Per store, the unbroken runs of days on which no line arrived from it.

    All stores are checked from the first to the last arrival day (UTC) of the whole log; ``stopped``
    marks a run that lasts to the end. The log is reduced to its (store, day) pairs first.
    """
    arrived = log.select(F.substring_index("feed", "/", 1).alias("store"), utc_date("received_at").alias("day")).where("day is not null").distinct()
    first, last = (arrived.agg(f("day")).scalar() for f in (F.min, F.max))
    days = Window.partitionBy("store").orderBy("day")
    ends = arrived.select("store", "day", F.lag("day").over(days).alias("before"), F.lead("day").over(days).alias("after"))
    # Each day opens the run up to the store's next day; a store's first day also closes the run before it.
    runs = ends.select(
        "store",
        F.explode(
            F.array(
                F.struct(F.date_add("day", 1).alias("first_day"), F.coalesce(F.date_sub("after", 1), last).alias("last_day")),
                F.struct(F.when(F.col("before").isNull(), first).alias("first_day"), F.date_sub("day", 1).alias("last_day")),
            )
        ).alias("run"),
    ).select("store", "run.*")
    length = (F.date_diff("last_day", "first_day") + 1).cast("bigint")
    return runs.where("first_day <= last_day").select("store", "first_day", "last_day", length.alias("days"), (F.col("last_day") == last).alias("stopped"))


def untimed_sales_recovery(log: DataFrame, fallback: dt.datetime | None = None) -> DataFrame:
    """Sale lines rejected only for their time, with a time read from another form or else a fallback.

    The fallback is the caller's zone-less time or, by default, the line's arrival time in UTC.
    """
    f = split_fields("line", "\t")
    parts = distinct_lines(log.select("line_id", "feed", "received_at", "line")).select("*", f.alias("f")).where(F.size("f") == 5)
    pid, text, product, price, quantity = (field(F.col("f"), i) for i in range(5))
    lines = parts.where(all_digits(pid) & all_digits(price) & all_digits(quantity) & strict_timestamp_ntz(text).isNull())
    seconds = (F.unix_micros("received_at").cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
    arrived = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)
    other = arrived if fallback is None else F.lit(fallback.isoformat(" ")).cast("timestamp_ntz")
    read = strict_timestamp_ntz(text, READABLE_TIME_SHAPE)
    typed = lines.select(
        "line_id",
        "feed",
        pid.alias("product_id"),
        F.coalesce(read, other).alias("sold_at"),
        F.when(read.isNotNull(), "line").otherwise("fallback").alias("time_source"),
        product.alias("product"),
        price.try_cast("decimal(18,2)").alias("unit_price"),
        quantity.try_cast("bigint").alias("quantity"),
    )
    return typed.where("unit_price is not null and quantity is not null")


def write_untimed_sales(recovered: DataFrame, path: str) -> dict[str, int]:
    """Replace the table of recovered sales and return its number of lines per ``time_source``."""
    recovered.write.mode("overwrite").parquet(path)
    written = recovered.sparkSession.read.parquet(path)
    return {r["time_source"]: r["count"] for r in written.groupBy("time_source").count().collect()}


def sales_feeds_reconciliation(purchases: DataFrame, revenue: DataFrame) -> DataFrame:
    """Units and revenue per sale date and product name in the tab-separated and the comma-separated
    feed, and whether both agree. One aggregation over the union of both feeds, so no join is needed."""
    exact = "decimal(38,12)"
    tab = with_revenue(sales(purchases, LINE_ONLY)).select("sale_date", "product", F.lit("tab").alias("side"), F.col("quantity").cast(exact), F.col("revenue").cast(exact))
    parts = revenue.select(split_fields("line", ",").alias("f")).where(F.size("f") == 4)
    sold_at, product, quantity, rate = (field(F.col("f"), i) for i in range(4))
    parts = parts.where(decimal_text(quantity) & decimal_text(rate))
    amount = (quantity.try_cast("decimal(19,6)") * rate.try_cast("decimal(18,6)")).cast(exact)
    comma = parts.select(
        F.to_date(strict_timestamp_ntz(sold_at, FEED_TIME_SHAPE)).alias("sale_date"), product.alias("product"), F.lit("comma").alias("side"),
        quantity.try_cast(exact).alias("quantity"), amount.alias("revenue"),
    ).where("sale_date is not null and revenue is not null")
    sums = [
        F.round(F.coalesce(F.sum(F.when(F.col("side") == side, F.col(c))), F.lit(0)), 4).cast("decimal(38,4)").alias(f"{side}_{c}")
        for side in ("tab", "comma")
        for c in ("quantity", "revenue")
    ]
    both = tab.union(comma).groupBy("sale_date", "product").agg(*sums, F.min("side").alias("low"), F.max("side").alias("high"))
    agree = (F.col("tab_quantity") == F.col("comma_quantity")) & (F.col("tab_revenue") == F.col("comma_revenue"))
    status = F.when(F.col("low") == F.col("high"), F.concat("low", F.lit("_only"))).when(agree, "match").otherwise("differs")
    return both.withColumn("status", status).drop("low", "high")


def reconciliation_report(compared: DataFrame) -> DataFrame:
    """Rows and revenue of both feeds per status."""
    return compared.groupBy("status").agg(F.count("*").alias("rows"), F.sum("tab_revenue").alias("tab_revenue"), F.sum("comma_revenue").alias("comma_revenue"))


def store_feed_gaps_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_feed_gaps(read_table(spark, data_dir, "purchase_log"))


def untimed_sales_recovery_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return untimed_sales_recovery(read_table(spark, data_dir, "purchase_log"))


def sales_feeds_reconciliation_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_feeds_reconciliation(read_table(spark, data_dir, "purchase_log"), read_table(spark, data_dir, "revenue_log"))
