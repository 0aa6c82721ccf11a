"""Jobs over the winery listing ``winery_list(line_id, line)``: literal line search and a
quoted-CSV parse counted per country and province."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.functions.parsing import all_digits
from rowsmith.operators.relational import substring_filter
from rowsmith.sources.sinks import text_sink
from rowsmith.sources.tables import read_table

WINERY_FIELDS = ["name", "country", "province", "region", "variety", "points", "price"]

# One CSV field behind its comma: a wholly double-quoted value (a doubled quote stands for one quote
# and commas are allowed inside), or else everything up to the next comma.
CSV_FIELD = r',((?>"(?:[^"]|"")*+"(?=,|\z)|[^,]*))'


def csv_value(raw: Column) -> Column:
    """The value of one matched CSV field: outer quotes removed and doubled quotes undone."""
    inner = F.replace(F.substring(raw, F.lit(2), F.length(raw) - F.lit(2)), F.lit('""'), F.lit('"'))
    return F.when(raw.rlike(r'^"(?:[^"]|"")*+"\z'), inner).otherwise(raw)


def parse_csv_line(df: DataFrame, line_col: str, names: list[str]) -> DataFrame:
    """Parse a quoted-CSV text column into ``names``; ``_valid`` tells whether the field count fits."""
    parts = F.regexp_extract_all(F.concat(F.lit(","), F.coalesce(line_col, F.lit(""))), F.lit(CSV_FIELD), F.lit(1))
    parsed = df.select("*", parts.alias("_parts"))
    valid = F.size("_parts") == len(names)
    fields = [F.when(valid, csv_value(F.get("_parts", i))).alias(n) for i, n in enumerate(names)]
    return parsed.select(*df.columns, valid.alias("_valid"), *fields)


def line_search(listing: DataFrame, text: str = "California") -> DataFrame:
    """Listing lines holding ``text`` literally and case-sensitively, anywhere in the line."""
    return substring_filter(listing, "line", text).select("line_id", "line")


def write_line_search(found: DataFrame, path: str) -> None:
    """Matching lines as text, one per line."""
    text_sink(found.select(F.col("line").alias("value")), path)


def winery_records(listing: DataFrame) -> DataFrame:
    """Valid listing records: exactly seven CSV fields and not the header line."""
    parsed = parse_csv_line(listing, "line", WINERY_FIELDS)
    return parsed.filter(F.col("_valid") & (F.col("name") != "name")).select("line_id", *WINERY_FIELDS)


def winery_list_ingest(listing: DataFrame) -> DataFrame:
    """The typed listing; points and prices that aren't plain numbers are NULL."""
    points = F.when(all_digits("points", 18), F.col("points").try_cast("bigint"))
    price = F.when(F.col("price").rlike(r"^[0-9]{1,16}(\.[0-9]{1,2})?\z"), F.col("price").try_cast("decimal(18,2)"))
    return winery_records(listing).withColumns({"points": points, "price": price})


def winery_quarantine(listing: DataFrame) -> DataFrame:
    """Lines that are no record, with the reason: ``field_count`` or ``header``."""
    parsed = parse_csv_line(listing, "line", WINERY_FIELDS)
    reason = F.when(~F.col("_valid"), "field_count").when(F.col("name") == "name", "header")
    return parsed.select("line_id", "line", reason.alias("reason")).where("reason is not null")


def write_winery_ingest(listing: DataFrame, records_path: str, quarantine_path: str) -> None:
    """Replace the typed listing table and the table of lines set aside."""
    winery_list_ingest(listing).write.mode("overwrite").parquet(records_path)
    winery_quarantine(listing).write.mode("overwrite").parquet(quarantine_path)


def winery_province_counts(listing: DataFrame) -> DataFrame:
    """Per (country, province): wineries, mean of all-digit points, and entries with a price."""
    recs = winery_records(listing)
    points = F.when(F.col("points").rlike(r"^[0-9]+\z"), F.col("points").try_cast("double"))
    return recs.groupBy("country", "province").agg(
        F.count(F.lit(1)).alias("wineries"),
        F.avg(points).alias("points_mean"),
        F.count_if(F.col("price") != "").cast("bigint").alias("priced"),
    )


def winery_variety_points(listing: DataFrame) -> DataFrame:
    """Per grape variety: wineries, mean of all-digit points and entries with a price."""
    recs = winery_records(listing)
    points = F.when(F.col("points").rlike(r"^[0-9]+\z"), F.col("points").try_cast("double"))
    return recs.groupBy("variety").agg(
        F.count(F.lit(1)).alias("wineries"),
        F.avg(points).alias("points_mean"),
        F.count_if(F.col("price") != "").cast("bigint").alias("priced"),
    )


def _listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "winery_list")


def line_search_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return line_search(_listing(spark, data_dir))


def winery_list_ingest_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return winery_list_ingest(_listing(spark, data_dir))


def winery_province_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return winery_province_counts(_listing(spark, data_dir))


def winery_variety_points_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return winery_variety_points(_listing(spark, data_dir))
