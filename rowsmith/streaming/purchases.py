"""Streaming jobs over the point-of-sale log: exactly-once ingest, per-product running totals and
sliding-window sale counts that are emitted once their window closes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from rowsmith.functions.parsing import line_revenue, utc_date, utc_instant
from rowsmith.plans.sales import SALE_COLUMNS, check_purchase_lines, distinct_lines, sales
from rowsmith.sources.tables import read_table
from rowsmith.streaming.replay import replay
from rowsmith.streaming.tables import Totals, read_appended, read_totals, write_batch

PURCHASE_LOG_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("feed", StringType()),
        StructField("received_at", TimestampType()),
        StructField("line", StringType()),
    ]
)


def purchase_stream(spark: SparkSession, path: str, files_per_batch: int = 1000) -> DataFrame:
    """The purchase log as a stream of Parquet files, oldest file first."""
    return spark.readStream.schema(PURCHASE_LOG_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(path)


def start_new_lines(stream: DataFrame, seen_path: str, checkpoint: str, trigger: dict | None, work: Callable[[DataFrame, int], None]) -> StreamingQuery:
    """Run ``work(lines, batch_id)`` on each micro-batch's checked lines that no earlier one delivered.

    The ids of all lines are kept at ``seen_path`` by day of arrival. Copies of a line share their
    arrival time, so a batch looks up only the days that it holds itself, however late it comes.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        day = F.coalesce(utc_date("received_at"), F.lit("1970-01-01").cast("date"))
        lines = distinct_lines(batch).withColumn("arrival_date", day)
        if batch_id:
            days = [r[0] for r in batch.select(day).distinct().collect()]
            seen = spark.read.schema("line_id long, batch long, arrival_date date").parquet(seen_path)
            seen = seen.where((F.col("batch") < batch_id) & F.col("arrival_date").isin(days))
            lines = lines.join(seen.select("line_id"), "line_id", "left_anti")
        checked = check_purchase_lines(lines).persist()
        try:
            work(checked, batch_id)
            write_batch(checked.select("line_id", "arrival_date"), seen_path, batch_id, ["arrival_date"])
        finally:
            checked.unpersist()

    writer = stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def start_purchase_ingest(stream: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append validated typed sales to ``<path>/sales`` and rejected lines to ``<path>/quarantine``.

    A restarted query resumes from ``checkpoint``; a replayed micro-batch overwrites its own
    output folders, so every line is written exactly once.
    """

    def load(lines: DataFrame, batch_id: int) -> None:
        write_batch(lines.where("reason is null").select(*SALE_COLUMNS), f"{path}/sales", batch_id)
        write_batch(lines.where("reason is not null").select("line_id", "feed", "line", "reason"), f"{path}/quarantine", batch_id)

    return start_new_lines(stream, f"{path}/seen", checkpoint, trigger, load)


def start_running_product_totals(stream: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep lines, units, revenue and last sale time per product in the table ``<path>/totals``, which
    every micro-batch brings up to date (read with ``read_totals``)."""
    merge = [
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
        F.max("last_sold").alias("last_sold"),
    ]
    totals = Totals(f"{path}/totals", "product_id", merge)

    def add(lines: DataFrame, batch_id: int) -> None:
        sold = lines.where("reason is null")
        revenue = line_revenue("unit_price", "quantity").alias("revenue")
        totals.add(sold.select("product_id", F.lit(1).cast("bigint").alias("lines"), "quantity", revenue, F.col("sold_at").alias("last_sold")), batch_id)

    return start_new_lines(stream, f"{path}/seen", checkpoint, trigger, add)


def sale_instant(sold_at: str = "sold_at") -> Column:
    """A zone-less sale time read as UTC, as an instant."""
    return utc_instant(sold_at)


def _placed(sold: DataFrame, size: str, slide: str, lateness: str) -> DataFrame:
    """A row for each window of each sale, ``late`` if it arrived more than ``lateness`` after its end."""
    placed = sold.select("line_id", "received_at", F.window(sale_instant(), size, slide).alias("w"))
    late = F.col("received_at") > F.col("w.end") + F.expr(f"INTERVAL {lateness}")
    return placed.select("line_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), late.alias("late"))


def start_hourly_sales_stream(
    stream: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
    size: str = "1 hour", slide: str = "30 minutes", lateness: str = "1 hour",
) -> StreamingQuery:
    """Count sales per sliding window of sale time, and emit each window once it has closed.

    A sale counts in a window if it arrived no later than the window's end plus ``lateness``. A window
    closes when a line arrives after that, so a till's wrong clock can't close it. ``<path>/counts``
    holds each batch's share of every window, ``<path>/closed`` the emitted windows, and
    ``<path>/progress`` each batch's latest arrival and number of sales ignored as late. A file that is
    read after its windows were emitted adds a further row to them; readers sum these.
    """

    def count(lines: DataFrame, batch_id: int) -> None:
        spark = lines.sparkSession
        placed = _placed(lines.where("reason is null"), size, slide, lateness)
        counts = placed.where("not late").groupBy("window_start", "window_end").agg(F.count("*").alias("count"))
        write_batch(counts, f"{path}/counts", batch_id)
        late = placed.agg(F.count_distinct(F.when(F.col("late"), F.col("line_id"))).alias("late_sales"))
        write_batch(lines.agg(F.max("received_at").alias("arrived")).join(late), f"{path}/progress", batch_id)
        progress = spark.read.parquet(f"{path}/progress")
        before, now = (
            F.coalesce(F.col("window_end") + F.expr(f"INTERVAL {lateness}") < F.lit(arrived), F.lit(False))
            for arrived in progress.agg(F.max(F.when(F.col("batch") < batch_id, F.col("arrived"))), F.max("arrived")).first()
        )
        shares = spark.read.parquet(f"{path}/counts").where((F.col("batch") <= batch_id) & now & (~before | (F.col("batch") == batch_id)))
        write_batch(_sum_windows(shares), f"{path}/closed", batch_id)

    return start_new_lines(stream, f"{path}/seen", checkpoint, trigger, count)


def _sum_windows(shares: DataFrame) -> DataFrame:
    return shares.groupBy("window_start", "window_end").agg(F.sum("count").cast("bigint").alias("count"))


def window_counts(spark: SparkSession, path: str) -> DataFrame:
    """Counts of all windows so far, closed or still open; final once the log has ended."""
    return _sum_windows(spark.read.parquet(f"{path}/counts"))


def late_sale_windows(log: DataFrame, size: str = "1 hour", slide: str = "30 minutes", lateness: str = "1 hour") -> DataFrame:
    """How many sales of a stored log came too late for at least one of their windows, and for how many
    windows in all (one row)."""
    late = _placed(sales(log), size, slide, lateness).where("late")
    return late.agg(F.count_distinct("line_id").alias("late_sales"), F.count("*").alias("late_placements"))


def replay_purchases(spark: SparkSession, data_dir: str, start: Callable[[DataFrame, str, str], StreamingQuery]) -> str:
    """Replay the stored log through the job ``start(stream, folder, checkpoint)``; returns its folder."""
    log = read_table(spark, data_dir, "purchase_log")
    return replay(log, "received_at", lambda source, folder: start(purchase_stream(spark, source), folder, f"{folder}/progress_of_stream"))


def purchase_stream_ingest_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales table that the stored log gives when replayed as a stream with a stop in between."""
    folder = replay_purchases(spark, data_dir, start_purchase_ingest)
    return read_appended(spark, f"{folder}/sales").select(*SALE_COLUMNS)


def running_product_totals_stream_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-product totals of the stored log, replayed as a stream with a stop in between."""
    folder = replay_purchases(spark, data_dir, start_running_product_totals)
    return read_totals(spark, f"{folder}/totals").select("product_id", "lines", "quantity", "revenue", "last_sold")


def hourly_sales_stream_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window counts of the stored log, replayed as a stream with a stop in between."""
    return window_counts(spark, replay_purchases(spark, data_dir, start_hourly_sales_stream))
