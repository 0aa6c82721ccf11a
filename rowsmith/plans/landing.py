"""Build the tables that jobs work on from plain text files.

Sales lines lie in one folder for each feed, ``<path>/feed=<feed>/``, as Spark writes partitions; a
slash in the feed's name is ``%2F`` there. Other logs are all files of a folder. Line ids are unique
within a table, and a table that is read again gets the same ids only if its files are unchanged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.plans.specimens import MEASURES
from rowsmith.plans.staff import STAFF_COLUMNS
from rowsmith.sources.files import data_lines, delimited_lines, text_scan

STAFF_SCHEMA = ", ".join(f"{c} string" for c in STAFF_COLUMNS)
SPECIMEN_SCHEMA = ", ".join(f"{c} double" for c in MEASURES) + ", class string"


def purchase_log_from_files(spark: SparkSession, path: str) -> DataFrame:
    """The point-of-sale log: one row per line of text, with its feed taken from the file's folder and
    received_at from the time the file was last changed."""
    lines = spark.read.schema("line string, feed string").text(path)
    return lines.select(F.monotonically_increasing_id().alias("line_id"), F.coalesce("feed", F.lit("")).alias("feed"), F.col("_metadata.file_modification_time").alias("received_at"), "line")


def line_log_from_files(spark: SparkSession, path: str) -> DataFrame:
    """A log of bare lines, such as the comma-separated sales feed or the winery listing."""
    return text_scan(spark, path).select(F.monotonically_increasing_id().alias("line_id"), F.col("value").alias("line"))


def staff_from_files(spark: SparkSession, path: str) -> DataFrame:
    """Every line of employee files with headers: line, fields, reason and the 37 columns as text."""
    return delimited_lines(data_lines(spark, path), STAFF_SCHEMA, ",")


def specimens_from_files(spark: SparkSession, path: str) -> DataFrame:
    """Every line of measurement files with headers: line, fields, reason, four numbers and the class."""
    return delimited_lines(data_lines(spark, path), SPECIMEN_SCHEMA, ",")


def write_loaded(records: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Write the lines that fit as a table and the others, with the reason, to a quarantine table. Both
    replace their targets."""
    records.where("reason is null").drop("line", "fields", "reason").write.mode("overwrite").parquet(table_path)
    records.where("reason is not null").select("line", "fields", "reason").write.mode("overwrite").parquet(quarantine_path)
