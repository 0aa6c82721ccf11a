"""Point-of-sale jobs over the raw purchase log.

The log holds one raw tab-separated line per delivery: ``product_id, sold_at, product,
unit_price, quantity``. A line may be delivered several times under the same ``line_id`` (the
copies are identical), and lines may be malformed. :func:`check_purchase_lines` applies the
validation rules once, as column expressions, and :func:`sales` yields one typed row per valid
distinct ``line_id``; every sales job below starts from it.

Every job is a function of DataFrames returning a DataFrame; ``*_query(spark, data_dir)``
variants read the Parquet tables, and ``write_*`` functions deliver files.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowsmith.functions.format import format_line, iso_format
from rowsmith.functions.parsing import all_digits, epoch_micros, field, line_revenue, split_fields, strict_timestamp_ntz
from rowsmith.operators.aggregates import sorted_collect, top_k, top_k_per_group
from rowsmith.operators.relational import anti_join, semi_join, tagged_split, union_all
from rowsmith.operators.sketches import approx_quantiles, heavy_hitters
from rowsmith.operators.windows import event_time, previous_value, session_totals, sliding_window, window_count
from rowsmith.sources.sinks import header_sink, text_sink
from rowsmith.sources.tables import read_table

# Rejection reasons, in the order the rules are checked.
REASONS = ["field_count", "bad_id", "bad_time", "bad_price", "bad_quantity"]

SALE_COLUMNS = ["line_id", "feed", "received_at", "product_id", "sold_at", "product", "unit_price", "quantity"]


# ---------------------------------------------------------------- validation and the sales table


# A line passing every rule but the real-time check, in one pattern: the common case costs one match.
VALID_SALE_LINE = (
    r"^[0-9]+\t[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}\t[^\t]*\t[0-9]+\t[0-9]+\z"
)


def check_purchase_lines(log: DataFrame) -> DataFrame:
    """Split every delivered line and name the first rule it breaks (``reason`` NULL when valid).

    Rules, on verbatim text: exactly five tab-separated fields; product_id all ASCII digits;
    sold_at exactly ``yyyy-MM-dd HH:mm:ss.SSSSSS`` naming a real zone-less time; unit_price and
    quantity all ASCII digits and not too large for their columns. A line matching the whole-line pattern only needs its time
    checked; the rule-by-rule chain runs for the other lines alone. Typed fields are filled only
    for valid lines.
    """
    line = F.coalesce(F.col("line"), F.lit(""))
    split = log.select("*", split_fields(line, "\t").alias("_f"), line.rlike(VALID_SALE_LINE).alias("_shaped"))
    f = F.col("_f")
    pid, sold_text, product, price_text, qty_text = (field(f, i) for i in range(5))
    price, quantity = price_text.try_cast("decimal(18,2)"), qty_text.try_cast("bigint")
    typed = split.select("*", F.when(F.col("_shaped"), sold_text.try_cast("timestamp_ntz")).alias("_sold"))
    detailed = (
        F.when(F.size(f) != 5, "field_count")
        .when(~all_digits(pid), "bad_id")
        .when(strict_timestamp_ntz(sold_text).isNull(), "bad_time")
        .when(~all_digits(price_text), "bad_price")
        .when(~all_digits(qty_text), "bad_quantity")
    )
    unfit = F.when(F.col("_sold").isNull(), "bad_time").when(price.isNull(), "bad_price").when(quantity.isNull(), "bad_quantity")
    reason = F.when(F.col("_shaped"), unfit).otherwise(detailed)
    checked = typed.withColumn("reason", reason)
    ok = F.col("reason").isNull()
    return checked.select(
        *log.columns,
        F.when(ok, pid).alias("product_id"),
        F.when(ok, F.col("_sold")).alias("sold_at"),
        F.when(ok, product).alias("product"),
        F.when(ok, price).alias("unit_price"),
        F.when(ok, quantity).alias("quantity"),
        "reason",
    )


def distinct_lines(log: DataFrame) -> DataFrame:
    """One row per ``line_id``: repeated deliveries are identical copies.

    Grouping on the id, the feed and the text (with the arrival time as a ``max``) is a pure
    hash aggregation that drops local copies before the shuffle; unused columns are pruned.
    """
    keys = [c for c in ("line_id", "feed", "line") if c in log.columns]
    rest = [F.max(c).alias(c) for c in log.columns if c not in keys]
    out = log.groupBy(*keys).agg(*rest) if rest else log.select(*keys).distinct()
    return out.select(*log.columns)


# Raw columns most sales jobs need: the id and the text. Jobs that report the feed or the arrival
# time ask for them, so the de-duplicating shuffle carries nothing else.
LINE_ONLY = ("line_id", "line")
ALL_RAW = ("line_id", "feed", "received_at", "line")


def _typed_fields(line: Column) -> list[Column]:
    """The five fields of a sale line, each NULL where it doesn't fit its type."""
    f = split_fields(line, "\t")
    types = ["string", "timestamp_ntz", "string", "decimal(18,2)", "bigint"]
    names = ["product_id", "sold_at", "product", "unit_price", "quantity"]
    return [field(f, i).try_cast(t).alias(n) for i, (t, n) in enumerate(zip(types, names))]


def is_valid_sale_line(line: str = "line") -> Column:
    """True when a raw line is a valid sale: the whole-line pattern matches, the time is real and the
    numbers fit their columns."""
    text = F.coalesce(F.col(line), F.lit(""))
    _, sold_at, _, unit_price, quantity = _typed_fields(text)
    return text.rlike(VALID_SALE_LINE) & sold_at.isNotNull() & unit_price.isNotNull() & quantity.isNotNull()


def sales(log: DataFrame, raw: tuple[str, ...] = ALL_RAW, numbers: tuple[str, ...] = ("unit_price", "quantity")) -> DataFrame:
    """Typed sales: one row per valid distinct ``line_id``, with the ``raw`` log columns kept.

    Copies are dropped first. A line is valid if :func:`check_purchase_lines` finds no reason against it;
    the whole-line pattern keeps this test cheap, and what passes is split and typed once.

    A price or quantity can have too many digits for its column. A job names in ``numbers`` those that it
    returns or adds up, and lines where they don't fit are left out. In other jobs such a line counts like
    any sale: its quantity is the largest that the column holds, and its price is NULL.
    """
    if "line_id" not in raw or "line" not in raw:
        raise ValueError(f"raw columns must include line_id and line, got {raw}")
    return typed_sales(distinct_lines(log.select(*raw)), numbers)


def typed_sales(lines: DataFrame, numbers: tuple[str, ...] = ("unit_price", "quantity")) -> DataFrame:
    """The valid ones of ``lines``, typed as :func:`sales` does, with repeated deliveries left in."""
    shaped = lines.where(F.coalesce("line", F.lit("")).rlike(VALID_SALE_LINE))
    # inline() computes the fields once; a plain select would do so again in the filter below.
    typed = shaped.select("*", F.inline(F.array(F.struct(*_typed_fields(F.col("line"))))))
    for column in ("sold_at", *numbers):
        typed = typed.where(F.col(column).isNotNull())
    return typed if "quantity" in numbers else typed.withColumn("quantity", F.coalesce("quantity", F.lit(2**63 - 1)))


def with_revenue(df: DataFrame) -> DataFrame:
    """Add ``revenue = unit_price * quantity`` (exact decimal) and ``sale_date``."""
    return df.withColumn("revenue", line_revenue("unit_price", "quantity")).withColumn("sale_date", F.to_date("sold_at"))


def _totals(prefix: str = "") -> list:
    return [
        F.count(F.lit(1)).alias(f"{prefix}lines"),
        F.sum("quantity").cast("bigint").alias(f"{prefix}quantity"),
        F.sum("revenue").cast("decimal(38,2)").alias(f"{prefix}revenue"),
    ]


# ---------------------------------------------------------------- ingest and quarantine


def purchase_quarantine(log: DataFrame) -> DataFrame:
    """Distinct lines that fail validation, with the first rule each breaks."""
    checked = check_purchase_lines(distinct_lines(log.select("line_id", "feed", "line")))
    return checked.filter(F.col("reason").isNotNull()).select("line_id", "feed", "line", "reason")


def quarantine_counts(quarantine: DataFrame) -> DataFrame:
    """Rejected lines per reason."""
    return quarantine.groupBy("reason").agg(F.count(F.lit(1)).alias("lines"))


def purchase_log_ingest(log: DataFrame) -> DataFrame:
    """The typed sales table: one row per valid distinct line, without the raw text."""
    return sales(log).select(*SALE_COLUMNS)


def write_purchase_ingest(log: DataFrame, sales_path: str, quarantine_path: str) -> None:
    """Load the typed sales table partitioned by sale date, and the quarantine table.

    Both writes replace their targets as a whole function of the input, so running the load
    again over the same log leaves both tables unchanged.
    """
    typed = purchase_log_ingest(log).withColumn("sale_date", F.to_date("sold_at"))
    typed.write.mode("overwrite").partitionBy("sale_date").parquet(sales_path)
    purchase_quarantine(log).write.mode("overwrite").parquet(quarantine_path)


def feed_file_summary(log: DataFrame) -> DataFrame:
    """Per feed file: delivered rows, distinct line ids, valid and rejected ones, arrival span.

    Two partial aggregations, per (feed, line_id) and then per feed, so no separate
    de-duplication pass is needed.
    """
    per_line = log.groupBy("feed", "line_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.max(is_valid_sale_line().cast("int")).alias("ok"),
        F.min("received_at").alias("lo"),
        F.max("received_at").alias("hi"),
    )
    out = per_line.groupBy("feed").agg(
        F.sum("n").cast("bigint").alias("delivered"),
        F.count(F.lit(1)).alias("distinct_lines"),
        F.sum("ok").cast("bigint").alias("valid"),
        F.min("lo").alias("first_received"),
        F.max("hi").alias("last_received"),
    )
    return out.select(
        "feed", "delivered", "distinct_lines", "valid", (F.col("distinct_lines") - F.col("valid")).alias("rejected"),
        "first_received", "last_received",
    )


# ---------------------------------------------------------------- record jobs


def sales_cleanup(log: DataFrame) -> DataFrame:
    """Dated sale records with revenue: the product id and the time of day are dropped."""
    return with_revenue(sales(log, LINE_ONLY)).select("line_id", "sale_date", "product", "unit_price", "quantity", "revenue")


def skipped_lines(log: DataFrame) -> DataFrame:
    """How many distinct delivered lines a sales job skipped as invalid (one row)."""
    checked = check_purchase_lines(distinct_lines(log.select("line_id", "line")))
    return checked.agg(F.count_if(F.col("reason").isNotNull()).cast("bigint").alias("skipped"))


def write_sales_cleanup(cleaned: DataFrame, path: str) -> None:
    """``date,product,unit_price,quantity,revenue`` text lines."""
    text_sink(cleaned.select(format_line("sale_date", "product", "unit_price", "quantity", "revenue").alias("value")), path)


def seller_tiers(log: DataFrame, top: int = 1000, poor: int = 5) -> DataFrame:
    """Route sale lines to ``top`` (quantity >= top) and ``poor`` (quantity <= poor), independently."""
    s = sales(log, LINE_ONLY, numbers=())
    tagged = tagged_split(s, {"top": F.col("quantity") >= top, "poor": F.col("quantity") <= poor})
    return tagged.select("line_id", "tag", "product")


def write_seller_tiers(tiers: DataFrame, path: str) -> None:
    """One text output per tag, as ``<path>/tag=<tag>/``."""
    tiers.select("tag", F.col("product").alias("value")).write.mode("overwrite").partitionBy("tag").text(path)


def top_sellers_on_offer(log: DataFrame, offers: DataFrame, threshold: int = 90) -> DataFrame:
    """Sale lines with quantity >= threshold whose product id is on the offer list (exact text)."""
    big = sales(log, LINE_ONLY, numbers=()).filter(F.col("quantity") >= threshold).select("line_id", "product_id", "product")
    return semi_join(big, offers, "product_id")


def write_top_sellers_on_offer(result: DataFrame, path: str) -> None:
    """CSV with header ``product_id,product``."""
    header_sink(result.select("product_id", "product"), path, ["product_id", "product"])


def hourly_sales(log: DataFrame, size: str = "1 hour", slide: str = "30 minutes") -> DataFrame:
    """Lines per sliding window of the first timestamp found in each line (any line, not only valid sales)."""
    stamped = event_time(distinct_lines(log.select("line_id", "line")), "line", "event_time")
    return window_count(stamped, "event_time", size, slide)


def lines_without_time(log: DataFrame) -> DataFrame:
    """Distinct lines with no usable timestamp, which the window count leaves out (one row)."""
    stamped = event_time(distinct_lines(log.select("line_id", "line")), "line", "event_time")
    return stamped.agg(F.count_if(F.col("event_time").isNull()).cast("bigint").alias("lines_without_time"))


def write_hourly_sales(windows: DataFrame, path: str) -> None:
    """One line per window: ISO start, ISO end, count."""
    text_sink(windows.select(format_line(iso_format("window_start"), iso_format("window_end"), "count").alias("value")), path)


# ---------------------------------------------------------------- aggregates


def daily_product_sales(log: DataFrame) -> DataFrame:
    """Lines, units and revenue per (sale_date, product_id)."""
    return with_revenue(sales(log, LINE_ONLY)).groupBy("sale_date", "product_id").agg(*_totals())


def product_sales_summary(log: DataFrame) -> DataFrame:
    """Per product id: lines, units, revenue, first and last sale, and distinct name texts."""
    s = with_revenue(sales(log, LINE_ONLY))
    return s.groupBy("product_id").agg(
        *_totals(),
        F.min("sold_at").alias("first_sold"),
        F.max("sold_at").alias("last_sold"),
        F.count_distinct("product").alias("names"),
    )


def store_daily_sales(log: DataFrame) -> DataFrame:
    """Lines, units and revenue per store (feed text before its first '/') and sale date."""
    s = with_revenue(sales(log, ("line_id", "feed", "line"))).withColumn("store", F.substring_index("feed", "/", 1))
    return s.groupBy("store", "sale_date").agg(*_totals())


def hourly_revenue(log: DataFrame) -> DataFrame:
    """Lines, units and revenue per clock hour of sale time (tumbling windows)."""
    s = with_revenue(sales(log, LINE_ONLY))
    out = s.groupBy(F.window("sold_at", "1 hour").alias("w")).agg(*_totals())
    return out.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "lines", "quantity", "revenue")


def hour_of_day_profile(log: DataFrame) -> DataFrame:
    """Lines, units, revenue and active days per hour of day (0..23) across all dates."""
    s = with_revenue(sales(log, LINE_ONLY)).withColumn("hour", F.hour("sold_at"))
    return s.groupBy("hour").agg(*_totals(), F.count_distinct("sale_date").alias("days"))


def product_hourly_sliding_counts(log: DataFrame, size: str = "1 hour", slide: str = "30 minutes") -> DataFrame:
    """Lines and units per product in sliding windows of sale time."""
    s = sales(log, LINE_ONLY)
    out = s.groupBy("product_id", sliding_window("sold_at", size, slide).alias("w")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").cast("bigint").alias("quantity")
    )
    return out.select("product_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "lines", "quantity")


def daily_top_products(log: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` product ids with the highest revenue on each sale date (ties by id)."""
    daily = with_revenue(sales(log, LINE_ONLY)).groupBy("sale_date", "product_id").agg(F.sum("revenue").cast("decimal(38,2)").alias("revenue"))
    ranked = top_k_per_group(daily, "sale_date", [F.col("revenue").desc(), F.col("product_id").asc()], k)
    return ranked.select("sale_date", F.col("rank").cast("int").alias("rank"), "product_id", "revenue")


def top_bottom_products(log: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` best and ``k`` worst selling product ids by total units (ties by id)."""
    units = sales(log, LINE_ONLY).groupBy("product_id").agg(F.sum("quantity").cast("bigint").alias("units"))
    top = top_k(units, [F.col("units").desc(), F.col("product_id").asc()], k).withColumn("tag", F.lit("top"))
    bottom = top_k(units, [F.col("units").asc(), F.col("product_id").asc()], k).withColumn("tag", F.lit("bottom"))
    return union_all(top, bottom).select("tag", F.col("rank").cast("int").alias("rank"), "product_id", "units")


def product_running_revenue(log: DataFrame) -> DataFrame:
    """Per product and sale date: that day's revenue and the running total to that date.

    The running sum runs over the per-(product, date) aggregate, so a product's window holds
    at most one row per day however many lines it sold.
    """
    daily = with_revenue(sales(log, LINE_ONLY)).groupBy("product_id", "sale_date").agg(F.sum("revenue").cast("decimal(38,2)").alias("day_revenue"))
    w = Window.partitionBy("product_id").orderBy("sale_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("cumulative_revenue", F.sum("day_revenue").over(w).cast("decimal(38,2)"))


def product_abc_classes(log: DataFrame, limits: tuple[str, str] = ("0.80", "0.95")) -> DataFrame:
    """Products in classes A, B and C by their share of total revenue, the best-selling first.

    The running sum is taken per band of similar revenue. The bands, a few thousand however many
    products there are, carry the sum of those above them, so no task orders all products.
    """
    products = with_revenue(sales(log, LINE_ONLY)).groupBy("product_id").agg(F.sum("revenue").cast("decimal(38,2)").alias("revenue"))
    products = products.withColumn("band", F.floor(F.log1p(F.col("revenue").cast("double")) * 64))
    bands = products.groupBy("band").agg(F.sum("revenue").cast("decimal(38,2)").alias("of_band"))
    above = F.sum("of_band").over(Window.orderBy(F.desc("band"))) - F.col("of_band")
    bands = bands.select("band", above.alias("above"), F.sum("of_band").over(Window.partitionBy()).alias("total"))
    order = Window.partitionBy("band").orderBy(F.desc("revenue"), "product_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = products.join(bands, "band").withColumn("running_revenue", (F.col("above") + F.sum("revenue").over(order)).cast("decimal(38,2)"))
    before = (F.col("running_revenue") - F.col("revenue")).cast("decimal(38,2)")
    a, b = (before * 100 < F.col("total") * F.lit(int(100 * Decimal(limit))) for limit in limits)
    return summed.select("product_id", "revenue", "running_revenue", F.when(a, "A").when(b, "B").otherwise("C").alias("class"))


def product_sale_lists(log: DataFrame) -> DataFrame:
    """Every quantity each product id was sold in, as one ascending list (repeats kept)."""
    return sorted_collect(sales(log, LINE_ONLY), "product_id", "quantity", "quantities")


def product_name_variants(log: DataFrame) -> DataFrame:
    """Product ids sold under two or more exact name texts, with the sorted names."""
    pairs = sales(log, LINE_ONLY, numbers=()).select("product_id", "product").distinct()
    out = pairs.groupBy("product_id").agg(F.sort_array(F.collect_list("product")).alias("names"), F.count(F.lit(1)).alias("name_count"))
    return out.filter(F.col("name_count") >= 2)


def duplicate_sale_lines(log: DataFrame) -> DataFrame:
    """Sale line texts delivered under two or more line ids, with the sorted ids.

    Lines are counted by a hash of their text first, so that ids are gathered for repeated ones only."""
    s = sales(log, LINE_ONLY, numbers=()).select("line_id", "line", F.xxhash64("line").alias("_h"))
    repeated = s.groupBy("_h").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    out = semi_join(s, repeated, "_h").groupBy("line").agg(F.count(F.lit(1)).alias("copies"), F.sort_array(F.collect_list("line_id")).alias("line_ids"))
    return out.filter(F.col("copies") >= 2)


def product_price_changes(log: DataFrame) -> DataFrame:
    """Sales whose unit price differs from the previous sale of the same product (by time, then id)."""
    s = sales(log, LINE_ONLY, numbers=("unit_price",)).select("line_id", "product_id", "sold_at", "unit_price")
    prev = previous_value(s, "product_id", ["sold_at", "line_id"], "unit_price", "previous_price")
    changed = prev.filter(F.col("previous_price").isNotNull() & (F.col("unit_price") != F.col("previous_price")))
    return changed.select("line_id", "product_id", "sold_at", "previous_price", "unit_price")


def product_sale_sessions(log: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Selling bursts per product: sessions of sales separated by gaps longer than ``gap_minutes``."""
    s = sales(log, LINE_ONLY).select("product_id", "sold_at", F.lit(1).alias("lines"), "quantity")
    merge = [F.sum(c).cast("bigint").alias(c) for c in ("lines", "quantity")]
    return session_totals(s, "product_id", "sold_at", gap_minutes * 60, merge)


def late_arrivals(log: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """Sales received more than ``threshold_seconds`` after they happened (sale time read as UTC)."""
    s = sales(log, ("line_id", "received_at", "line"), numbers=())
    sold_micros = epoch_micros("sold_at")
    delay = F.unix_micros("received_at") - sold_micros
    out = s.select(
        "line_id", "product_id", F.timestamp_micros(sold_micros).alias("sold_at"), "received_at", delay.alias("_delay")
    ).filter(F.col("_delay") > F.lit(threshold_seconds * 1_000_000))
    return out.select("line_id", "product_id", "sold_at", "received_at", F.floor(F.col("_delay") / F.lit(1_000_000)).cast("bigint").alias("delay_seconds"))


def late_arrivals_by_store(log: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """Per store (feed text before its first '/'): sales, sales received more than
    ``threshold_seconds`` after they happened, and their share, to find slow uploaders."""
    s = sales(log, ALL_RAW, numbers=())
    delay = F.unix_micros("received_at") - epoch_micros("sold_at")
    late = (delay > F.lit(threshold_seconds * 1_000_000)).cast("int")
    per_store = s.groupBy(F.substring_index("feed", "/", 1).alias("store")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(late).cast("bigint").alias("late_lines")
    )
    return per_store.withColumn("late_share", F.col("late_lines") / F.col("lines"))


# ---------------------------------------------------------------- offers


def _per_product(log: DataFrame) -> DataFrame:
    """Lines, units and revenue per product id: the small table the offer jobs join, so no sale
    line (and no hot product) is ever joined row by row."""
    return with_revenue(sales(log, LINE_ONLY)).groupBy("product_id").agg(*_totals())


def _offer_totals(per_product: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """Sum per-product figures per offer label; (product, label) pairs are distinct."""
    joined = per_product.join(labels, "product_id")
    return joined.groupBy(label).agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
        F.count(F.lit(1)).alias("products"),
    )


def offer_type_performance(log: DataFrame, offers: DataFrame) -> DataFrame:
    """Lines, units, revenue and distinct products of offered products, per offer type."""
    types = offers.select("product_id", "offer_type").distinct()
    return _offer_totals(_per_product(log), types, "offer_type")


# Offer-value bands: lower and upper bound (inclusive) and label, in increasing order.
OFFER_VALUE_BANDS = [(1, 10, "1-10"), (11, 25, "11-25"), (26, 50, "26-50"), (51, 90, "51-90")]


def offer_value_band(value: str = "offer_value"):
    """Band label of an offer value; values outside every band (or missing) are ``other``."""
    expr = F.when(F.col(value).isNull(), F.lit("other"))
    for lo, hi, label in OFFER_VALUE_BANDS:
        expr = expr.when(F.col(value).between(lo, hi), F.lit(label))
    return expr.otherwise(F.lit("other"))


def offer_value_bands(log: DataFrame, offers: DataFrame) -> DataFrame:
    """Lines, units, revenue and distinct products of offered products per offer-value band; a
    product offered in several bands counts in each, once per band."""
    bands = offers.select("product_id", offer_value_band().alias("band")).distinct()
    return _offer_totals(_per_product(log), bands, "band")


def sales_without_offer(log: DataFrame, offers: DataFrame) -> DataFrame:
    """Sold product ids with no offers row (exact text), with their lines and units; the sales
    are reduced to one row per product before the anti join."""
    per_product = sales(log, LINE_ONLY).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").cast("bigint").alias("quantity")
    )
    return anti_join(per_product, offers, "product_id")


def offers_without_sales(log: DataFrame, offers: DataFrame) -> DataFrame:
    """Offers rows whose product never sold; the sold ids are reduced to distinct keys first."""
    sold = sales(log, LINE_ONLY, numbers=()).select("product_id").distinct()
    return anti_join(offers, sold, "product_id").select("product_id", "offer_type", "offer_value")


def offer_list_check(offers: DataFrame) -> DataFrame:
    """Problems per offer product id: ``repeated``, ``bad_id`` (not all digits), ``no_value``."""
    per_id = offers.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("rows"), F.max(F.col("offer_value").isNull().cast("int")).alias("_nulls")
    )
    problems = F.array_compact(
        F.array(
            F.when(F.col("rows") > 1, F.lit("repeated")),
            F.when(~all_digits(F.coalesce(F.col("product_id"), F.lit(""))), F.lit("bad_id")),
            F.when(F.col("_nulls") == 1, F.lit("no_value")),
        )
    )
    return per_id.select("product_id", F.explode(problems).alias("problem"), "rows")


# ---------------------------------------------------------------- sketches and samples


def approx_distinct_products_daily(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact lines and estimated distinct product ids per sale date."""
    s = sales(log, LINE_ONLY, numbers=()).withColumn("sale_date", F.to_date("sold_at"))
    return s.groupBy("sale_date").agg(
        F.count(F.lit(1)).alias("lines"), F.approx_count_distinct("product_id", rsd).cast("double").alias("distinct_products")
    )


def approx_quantity_quantiles(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of units per line for each sale date."""
    s = sales(log, LINE_ONLY).withColumn("sale_date", F.to_date("sold_at"))
    q = approx_quantiles(s, "quantity", [0.5, 0.9, 0.99], by=["sale_date"], accuracy=accuracy, names=["q50", "q90", "q99"])
    return q.select("sale_date", F.col("_n").alias("lines"), "q50", "q90", "q99")


def heavy_hitter_products(log: DataFrame, share: float = 0.01) -> DataFrame:
    """Product ids carrying at least ``share`` of all sale lines, with their line counts."""
    return heavy_hitters(sales(log, LINE_ONLY, numbers=()), "product_id", share, "lines_estimate")


def sales_sample(log: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible sample of about ``fraction`` of each sale date's lines.

    A line is kept when a seeded hash of its ``line_id`` falls below ``fraction``, which samples
    every date at the same rate and gives the same rows on every run. Only these lines are shuffled to
    drop repeated deliveries. A date without any is given its line of the lowest hash.
    """

    def hashed(lines: DataFrame) -> DataFrame:
        return with_revenue(lines).withColumn("_h", F.abs(F.xxhash64(F.lit(seed), "line_id")) / F.lit(float(2**63)))

    every = hashed(typed_sales(log.select(*ALL_RAW)))
    # One row per date at most, so this is small for any log.
    left_out = F.broadcast(every.groupBy("sale_date").agg(F.min("_h").alias("_h")).where(F.col("_h") >= fraction))
    columns = ["sale_date", *SALE_COLUMNS, "revenue"]
    lowest = every.join(left_out, ["sale_date", "_h"]).select(*columns).distinct()
    return hashed(sales(log)).where(F.col("_h") < fraction).select(*columns).union(lowest)


# ---------------------------------------------------------------- (spark, data_dir) entry points


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "purchase_log")


def _offers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "offers")


def top_sellers_on_offer_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_sellers_on_offer(_log(spark, data_dir), _offers(spark, data_dir))


def sales_cleanup_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_cleanup(_log(spark, data_dir))


def seller_tiers_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return seller_tiers(_log(spark, data_dir))


def hourly_sales_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_sales(_log(spark, data_dir))


def purchase_quarantine_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchase_quarantine(_log(spark, data_dir))


def purchase_log_ingest_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchase_log_ingest(_log(spark, data_dir))


def feed_file_summary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_file_summary(_log(spark, data_dir))


def daily_product_sales_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_product_sales(_log(spark, data_dir))


def product_sales_summary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_sales_summary(_log(spark, data_dir))


def store_daily_sales_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_daily_sales(_log(spark, data_dir))


def hourly_revenue_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_revenue(_log(spark, data_dir))


def hour_of_day_profile_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return hour_of_day_profile(_log(spark, data_dir))


def product_hourly_sliding_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_hourly_sliding_counts(_log(spark, data_dir))


def daily_top_products_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_top_products(_log(spark, data_dir))


def top_bottom_products_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_bottom_products(_log(spark, data_dir))


def product_running_revenue_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_running_revenue(_log(spark, data_dir))


def product_abc_classes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_abc_classes(read_table(spark, data_dir, "purchase_log"))


def product_sale_lists_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_sale_lists(_log(spark, data_dir))


def product_name_variants_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_name_variants(_log(spark, data_dir))


def duplicate_sale_lines_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_sale_lines(_log(spark, data_dir))


def product_price_changes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_price_changes(_log(spark, data_dir))


def product_sale_sessions_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_sale_sessions(_log(spark, data_dir))


def late_arrivals_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_arrivals(_log(spark, data_dir))


def offer_type_performance_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return offer_type_performance(_log(spark, data_dir), _offers(spark, data_dir))


def sales_without_offer_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_without_offer(_log(spark, data_dir), _offers(spark, data_dir))


def offers_without_sales_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return offers_without_sales(_log(spark, data_dir), _offers(spark, data_dir))


def offer_list_check_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return offer_list_check(_offers(spark, data_dir))


def approx_distinct_products_daily_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_products_daily(_log(spark, data_dir))


def approx_quantity_quantiles_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_quantity_quantiles(_log(spark, data_dir))


def heavy_hitter_products_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return heavy_hitter_products(_log(spark, data_dir))


def sales_sample_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_sample(_log(spark, data_dir))


def offer_value_bands_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return offer_value_bands(_log(spark, data_dir), _offers(spark, data_dir))


def late_arrivals_by_store_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_arrivals_by_store(_log(spark, data_dir))
