"""Jobs over the comma-separated revenue feed ``revenue_log(line_id, line)``.

A valid line splits on commas into exactly four fields ``sold_at, product, quantity, rate``
with both numbers written as digits with an optional decimal part. Revenue is computed exactly
in decimal arithmetic. Product names are folded to ASCII only after summing, and the fold (the
one Python step) runs on distinct names, never on every line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.functions.parsing import decimal_text, field, split_fields
from rowsmith.functions.text import ascii_fold
from rowsmith.sources.sinks import json_sink
from rowsmith.sources.tables import read_table

# Shape of the feed's sale time: yyyy-MM-dd HH:mm:ss.
FEED_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def check_revenue_lines(log: DataFrame) -> DataFrame:
    """Split each line and name the first broken rule (``reason`` NULL when valid)."""
    parts = split_fields(F.coalesce(F.col("line"), F.lit("")), ",")
    sold_at, product, qty, rate = (field(parts, i) for i in range(4))
    reason = (
        F.when(F.size(parts) != 4, "field_count").when(~decimal_text(qty), "bad_quantity").when(~decimal_text(rate), "bad_rate")
    )
    ok = reason.isNull()
    quantity = F.when(ok, qty.try_cast("decimal(18,2)"))
    price = F.when(ok, rate.try_cast("decimal(18,2)"))
    # Only the two columns are rounded to cents; revenue comes from the numbers as written.
    revenue = F.when(ok, qty.try_cast("decimal(24,6)") * rate.try_cast("decimal(24,6)"))
    return log.select(
        "line_id",
        "line",
        F.when(ok, sold_at).alias("sold_at"),
        F.when(ok, product).alias("product"),
        quantity.alias("quantity"),
        price.alias("rate"),
        revenue.cast("decimal(38,4)").alias("revenue"),
        reason.alias("reason"),
    )


def revenue_lines(log: DataFrame) -> DataFrame:
    """Valid revenue lines, typed; repeated lines under other ids stay separate rows."""
    return check_revenue_lines(log).filter(F.col("reason").isNull()).drop("reason", "line")


def revenue_log_ingest(log: DataFrame) -> DataFrame:
    """The typed revenue table: line_id, sold_at text, product, quantity, rate, revenue."""
    return revenue_lines(log).select("line_id", "sold_at", "product", "quantity", "rate", "revenue")


def revenue_quarantine(log: DataFrame) -> DataFrame:
    """Invalid revenue lines with the first rule each breaks."""
    return check_revenue_lines(log).filter(F.col("reason").isNotNull()).select("line_id", "line", "reason")


def write_revenue_ingest(log: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Write the typed table and the quarantine table (both replaced as a whole)."""
    revenue_log_ingest(log).write.mode("overwrite").parquet(table_path)
    revenue_quarantine(log).write.mode("overwrite").parquet(quarantine_path)


def _raw_name_revenue(log: DataFrame) -> DataFrame:
    return revenue_lines(log).groupBy(F.col("product").alias("product_raw")).agg(F.sum("revenue").alias("_revenue"))


def product_revenue(log: DataFrame) -> DataFrame:
    """Revenue per exact product text, then the text folded to ASCII (folding after summing)."""
    per_name = _raw_name_revenue(log)
    return per_name.select("product_raw", ascii_fold("product_raw").alias("product"), F.col("_revenue").cast("double").alias("revenue"))


def write_product_revenue(result: DataFrame, path: str) -> None:
    """One JSON object ``{product, revenue}`` per line."""
    json_sink(result.select("product", "revenue"), path)


def ascii_fold_names(log: DataFrame) -> DataFrame:
    """Every distinct product text of a valid line with its ASCII-folded form."""
    names = revenue_lines(log).select(F.col("product").alias("product_raw")).distinct()
    folded = names.withColumn("product_ascii", ascii_fold("product_raw"))
    return folded.withColumn("changed", F.col("product_ascii") != F.col("product_raw"))


def folded_product_revenue(log: DataFrame) -> DataFrame:
    """Revenue per ASCII-folded name, so spellings differing only by accents or ligatures add up."""
    per_name = _raw_name_revenue(log).withColumn("product", ascii_fold("product_raw"))
    return per_name.groupBy("product").agg(
        F.sum("_revenue").cast("double").alias("revenue"), F.count(F.lit(1)).alias("raw_names")
    )


def revenue_by_day(log: DataFrame) -> DataFrame:
    """Lines and exact revenue per sale date; lines whose time does not parse are skipped."""
    lines = revenue_lines(log)
    ts = F.when(F.col("sold_at").rlike(FEED_TIME_SHAPE), F.col("sold_at").try_cast("timestamp_ntz"))
    dated = lines.withColumn("sale_date", F.to_date(ts)).filter(F.col("sale_date").isNotNull())
    return dated.groupBy("sale_date").agg(F.count(F.lit(1)).alias("lines"), F.sum("revenue").cast("decimal(38,4)").alias("revenue"))


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "revenue_log")


def revenue_log_ingest_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_log_ingest(_log(spark, data_dir))


def product_revenue_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_revenue(_log(spark, data_dir))


def ascii_fold_names_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return ascii_fold_names(_log(spark, data_dir))


def folded_product_revenue_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return folded_product_revenue(_log(spark, data_dir))


def revenue_by_day_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_by_day(_log(spark, data_dir))
