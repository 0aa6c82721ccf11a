"""The daily per-product sales table, maintained by merging one arrival day of the log at a time.

The table is Parquet partitioned by ``sale_date``. Merging a batch rewrites only the sale-date
partitions the batch touches (late lines update earlier days), which replace the old ones when all of
them are written. Every row names the batches it holds, so a merge that was stopped halfway can be
run again: rows that have the batch keep their figures. Merged batches are also listed, and a listed
batch is skipped.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.functions.parsing import utc_date
from rowsmith.plans.sales import sales, with_revenue
from rowsmith.session import checkpoint_root
from rowsmith.sources.tables import read_table

KEY = ["sale_date", "product_id"]
FIGURES = {"lines": "bigint", "quantity": "bigint", "revenue": "decimal(38,2)"}


def daily_figures(sales_rows: DataFrame) -> DataFrame:
    """Lines, units and revenue per (sale_date, product_id) of typed sales."""
    return with_revenue(sales_rows).groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
    )


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def merged_batches(spark: SparkSession, log_path: str) -> set[str]:
    """Batch keys already merged into the table."""
    if not _exists(spark, log_path):
        return set()
    return {r["batch"] for r in spark.read.parquet(log_path).select("batch").distinct().collect()}


def merge_batch(
    spark: SparkSession, figures: DataFrame, batch: str, table_path: str, log_path: str,
    dates: list | None = None, done: set[str] | None = None,
) -> bool:
    """Upsert one batch of daily figures into the table; returns False when it was already merged.

    ``dates`` (the sale dates the batch touches) and ``done`` (batches merged so far) may be
    passed in by a caller merging many batches, to save a job each.
    """
    done = merged_batches(spark, log_path) if done is None else done
    if batch in done:
        return False
    if dates is None:
        dates = [r["sale_date"] for r in figures.select("sale_date").distinct().collect()]
    merged = figures.select(*KEY, *FIGURES, F.array(F.lit(batch)).alias("batches"))
    if dates and _exists(spark, table_path):
        current = spark.read.parquet(table_path).where(F.col("sale_date").isin(dates)).select(*KEY, F.struct(*FIGURES, "batches").alias("old"))
        merged = current.join(merged.select(*KEY, F.struct(*FIGURES, "batches").alias("new")), KEY, "full_outer")
        adds = F.col("new").isNotNull() & ~F.coalesce(F.array_contains("old.batches", batch), F.lit(False))
        old, new = (lambda c: F.coalesce(F.col(f"old.{c}"), F.lit(0))), (lambda c: F.when(adds, F.col(f"new.{c}")).otherwise(0))
        batches = F.concat(F.coalesce("old.batches", F.array()), F.when(adds, F.col("new.batches")).otherwise(F.array()))
        sums = [(old(c) + new(c)).cast(t).alias(c) for c, t in FIGURES.items()]
        merged = merged.select(*KEY, *sums, batches.alias("batches"))
    merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("sale_date").parquet(table_path)
    spark.createDataFrame([(batch,)], "batch string").write.mode("append").parquet(log_path)
    done.add(batch)
    return True


def merge_arrival_days(spark: SparkSession, log: DataFrame, table_path: str, log_path: str) -> DataFrame:
    """Merge the log's sales into the table one arrival day (UTC date of received_at) at a time,
    in date order, and return the table.

    The per-(arrival day, sale date, product) figures are computed in one pass and kept; each
    merge then reads only its own small slice of them.
    """
    typed = sales(log).withColumn("arrival_date", utc_date("received_at"))
    figures = (
        with_revenue(typed)
        .groupBy("arrival_date", *KEY)
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("quantity").cast("bigint").alias("quantity"),
            F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
        )
        .persist()
    )
    try:
        touched: dict = {}
        for r in figures.select("arrival_date", "sale_date").distinct().collect():
            touched.setdefault(r["arrival_date"], []).append(r["sale_date"])
        done = merged_batches(spark, log_path)
        for day in sorted(touched):
            batch = figures.filter(F.col("arrival_date") == F.lit(day)).drop("arrival_date")
            merge_batch(spark, batch, day.isoformat(), table_path, log_path, touched[day], done)
    finally:
        figures.unpersist()
    return spark.read.parquet(table_path).select(*KEY, "lines", "quantity", "revenue")


def daily_product_upsert_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily per-product table from the purchase log in a fresh folder below the
    session's checkpoint folder, merging arrival day by arrival day."""
    base = f"{checkpoint_root(spark)}/daily_product_upsert/{uuid.uuid4().hex}"
    log = read_table(spark, data_dir, "purchase_log")
    return merge_arrival_days(spark, log, f"{base}/table", f"{base}/merged_batches")
