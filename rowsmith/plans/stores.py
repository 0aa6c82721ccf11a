"""Reports on stores and on prices: sales by region and size, days on which a store's sales shifted, and
sales that were charged at another price than the list's."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowsmith.operators.relational import anti_join
from rowsmith.plans.sales import LINE_ONLY, sales, with_revenue
from rowsmith.sources.tables import read_table


def _store() -> Column:
    return F.substring_index("feed", "/", 1).alias("store")


def regional_sales_report(log: DataFrame, stores: DataFrame) -> DataFrame:
    """Stores, lines, units, revenue and revenue per square metre by region and size, per region and in total.

    Sales are added up per store before the store master is joined. Stores without a floor area above 0
    count in everything but revenue_per_m2."""
    sold = with_revenue(sales(log, ("line_id", "feed", "line"))).groupBy(_store())
    sold = sold.agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("quantity"), F.sum("revenue").cast("decimal(38,2)").alias("revenue"))
    none = F.lit(None).cast("string")
    levels = [("size", F.col("region"), F.col("size")), ("region", F.col("region"), none), ("total", none, none)]
    levels = F.inline(F.array(*[F.struct(F.lit(name).alias("level"), region.alias("region"), size.alias("size")) for name, region, size in levels]))
    placed = sold.join(stores, "store", "left").select("lines", "quantity", "revenue", "floor_m2", levels)
    measured = F.col("floor_m2") > 0
    return placed.groupBy("level", "region", "size").agg(
        F.count(F.lit(1)).alias("stores"),
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
        (F.sum(F.when(measured, F.col("revenue"))).cast("double") / F.sum(F.when(measured, F.col("floor_m2")))).alias("revenue_per_m2"),
    )


def unlisted_stores(log: DataFrame, stores: DataFrame) -> DataFrame:
    """Stores that sold but aren't in the store master."""
    return anti_join(sales(log, ("line_id", "feed", "line"), numbers=()).select(_store()).distinct(), stores, "store")


def store_sales_shifts(log: DataFrame) -> DataFrame:
    """The day on which each store's daily number of sales moved to another level.

    All stores are followed over the same calendar days. Every day but the first is tried as the start of a
    new level; fit is the share of the spread that the two levels explain. Stores whose number never changes
    are left out."""
    sold = sales(log, ("line_id", "feed", "line"), numbers=()).groupBy(_store(), F.to_date("sold_at").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    first, last = (sold.agg(f("day")).scalar() for f in (F.min, F.max))
    days = sold.select("store").distinct().select("store", F.explode(F.sequence(first, last)).alias("day"))
    daily = days.join(sold, ["store", "day"], "left").select("store", "day", F.coalesce("n", F.lit(0)).cast("double").alias("n"))
    of_store = Window.partitionBy("store")
    before = of_store.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    sums = daily.select("store", "day", *(f(x).over(w).alias(f"{name}_{at}") for at, w in (("before", before), ("all", of_store)) for name, f, x in (("days", F.count, F.lit(1)), ("sum", F.sum, F.col("n")), ("squares", F.sum, F.col("n") ** 2))))
    for name in ("days", "sum", "squares"):
        sums = sums.withColumn(f"{name}_after", F.col(f"{name}_all") - F.col(f"{name}_before"))
    spread = {at: F.col(f"squares_{at}") - F.col(f"sum_{at}") ** 2 / F.col(f"days_{at}") for at in ("before", "after", "all")}
    fits = sums.where("days_before > 0 and squares_all * days_all > sum_all * sum_all").withColumn("fit", 1 - (spread["before"] + spread["after"]) / spread["all"])
    best = fits.withColumn("best", F.max("fit").over(of_store)).where("fit >= best - 1e-9")
    means = [(F.col(f"sum_{at}") / F.col(f"days_{at}")).alias(f"mean_{at}") for at in ("before", "after")]
    shift = best.groupBy("store").agg(F.min(F.struct(F.col("day").alias("shift_date"), *means, "fit")).alias("s"))
    return shift.select("store", "s.*")


def price_list_check(log: DataFrame, prices: DataFrame) -> DataFrame:
    """Sales whose unit price isn't the list price in force at their time, or for which there is none.

    An entry holds until the product's next one; of entries for the same time the latest counts. Past
    entries are spread over the days they hold and meet sales by product and day, so a product with many
    entries or sales isn't compared all with all. Each product's last entry has no end and is joined by
    product."""
    entries = prices.where("product_id is not null and valid_from is not null").groupBy("product_id", "valid_from").agg(F.max_by("list_price", "price_id").alias("list_price"))
    entries = entries.withColumn("until", F.lead("valid_from").over(Window.partitionBy("product_id").orderBy("valid_from")))
    past = entries.where("until is not null").withColumn("day", F.explode(F.sequence(F.to_date("valid_from"), F.to_date("until"))))
    now = entries.where("until is null").select(F.col("product_id").alias("pid"), F.col("valid_from").alias("since"), F.col("list_price").alias("now"))
    past = past.select(F.col("product_id").alias("id"), "day", "valid_from", "until", F.col("list_price").alias("past"))
    sold = sales(log, LINE_ONLY).select("line_id", "product_id", "sold_at", "unit_price", "quantity")
    held = sold.join(past, (sold.product_id == past.id) & (F.to_date("sold_at") == past.day) & (sold.sold_at >= past.valid_from) & (sold.sold_at < past.until), "left")
    held = held.join(now, (F.col("product_id") == F.col("pid")) & (F.col("sold_at") >= F.col("since")), "left").withColumn("list_price", F.coalesce("past", "now"))
    difference = ((F.col("unit_price") - F.col("list_price")) * F.col("quantity")).cast("decimal(38,2)")
    return held.where("list_price is null or unit_price != list_price").select("line_id", "product_id", "sold_at", "unit_price", "list_price", difference.alias("difference"))


def price_difference_totals(found: DataFrame) -> DataFrame:
    """Sales and summed difference of what :func:`price_list_check` found: ``over``, ``under`` and ``unknown``."""
    charged = F.when(F.col("difference") > 0, "over").when(F.col("difference") < 0, "under").when(F.col("difference").isNull(), "unknown").otherwise("even")
    return found.groupBy(charged.alias("charged")).agg(F.count(F.lit(1)).alias("sales"), F.sum("difference").cast("decimal(38,2)").alias("difference"))


def regional_sales_report_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return regional_sales_report(read_table(spark, data_dir, "purchase_log"), read_table(spark, data_dir, "stores"))


def store_sales_shifts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_sales_shifts(read_table(spark, data_dir, "purchase_log"))


def price_list_check_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_list_check(read_table(spark, data_dir, "purchase_log"), read_table(spark, data_dir, "price_list"))
