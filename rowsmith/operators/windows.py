"""Event time, sliding and tumbling windows, ordered look-back and gap sessions.

The ordered operators (previous value, sessions) split every key by a time bucket so that a key
holding a large share of the rows is spread over many tasks; a small per-(key, bucket) summary
carries the order across bucket edges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowsmith.functions.format import iso_format
from rowsmith.functions.parsing import epoch_micros
from rowsmith.session import checkpoint_root

# First timestamp-shaped text in a line: date, space, hh:mm:ss, any one character (line breaks
# included, hence the (?s) flag), six digits.
EVENT_TIME_PATTERN = r"(?s)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}.[0-9]{6}"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_time(df: DataFrame, line_col: str = "line", out: str = "event_time", pattern: str = EVENT_TIME_PATTERN) -> DataFrame:
    """Stamp each row with the first timestamp found anywhere in its line, truncated to seconds.

    Only the first match is considered; when it does not name a real time, or there is no
    match, the event time is NULL (count such rows with :func:`missing_event_time`).
    """
    found = F.regexp_extract(F.col(line_col), pattern, 0)
    stamp = F.when(found != "", F.substring(found, 1, 19).try_cast("timestamp_ntz"))
    return df.withColumn(out, stamp)


def sliding_window(ts: Column | str, size: str = "1 hour", slide: str = "30 minutes") -> Column:
    """Epoch-aligned, half-open windows covering the time; with size = 2 x slide each row gets two."""
    return F.window(_col(ts), size, slide)


def window_count(df: DataFrame, ts: str, size: str = "1 hour", slide: str = "30 minutes", by: Sequence[str] = ()) -> DataFrame:
    """Rows per window (and ``by`` keys); rows without a time and empty windows give nothing."""
    counted = df.filter(F.col(ts).isNotNull()).groupBy(*by, sliding_window(ts, size, slide).alias("w")).agg(
        F.count(F.lit(1)).alias("count")
    )
    return counted.select(*by, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "count")


def window_bounds(df: DataFrame, start: str = "window_start", end: str = "window_end") -> DataFrame:
    """Window start and end as ISO-8601 text columns ``start_iso`` and ``end_iso``."""
    return df.withColumn("start_iso", iso_format(start)).withColumn("end_iso", iso_format(end))


def _materialize(df: DataFrame) -> DataFrame:
    """Write a frame that several branches reuse to the shared checkpoint folder, once.

    The checkpointed frame keeps its partitioning, so the per-bucket summaries and joins that
    follow read it back without another shuffle, and a lost executor costs a re-read rather
    than a recomputation from the source.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def time_bucket(ts: Column | str, seconds: int = 3600) -> Column:
    """Bucket number of a zone-less timestamp in buckets of ``seconds`` (used to split hot keys)."""
    return F.floor(epoch_micros(_col(ts)) / F.lit(seconds * 1_000_000)).cast("bigint")


def hour_bucket(ts: Column | str) -> Column:
    """Whole-hour bucket number of a zone-less timestamp."""
    return time_bucket(ts, 3600)


def previous_value(
    df: DataFrame, key: str, order: Sequence[str], value: str, out: str, ts: str | None = None, bucket_seconds: int = 3600
) -> DataFrame:
    """Add ``out``: ``value`` of the row just before this one within ``key``, ordered by ``order``.

    The look-back runs per (key, time bucket of ``ts``; ``bucket_seconds`` wide, an hour by
    default, narrower for keys that are very hot within an hour). The first row of a bucket takes the last
    value of the key's previous non-empty bucket from a per-(key, bucket) summary. The summary is
    taken from the window's output, which is already partitioned by (key, bucket), so only the
    small summary moves; the join back needs no shuffle of the rows.
    """
    ts = ts or order[0]
    b = df.withColumn("_bucket", time_bucket(ts, bucket_seconds))
    w = Window.partitionBy(key, "_bucket").orderBy(*order)
    local = _materialize(b.withColumn("_rn", F.row_number().over(w)).withColumn(out, F.lag(value).over(w)))
    last = local.groupBy(key, "_bucket").agg(F.max_by(F.col(value), F.col("_rn")).alias("_last"))
    carried = last.withColumn("_carry", F.lag("_last").over(Window.partitionBy(key).orderBy("_bucket"))).drop("_last")
    joined = local.join(carried, [key, "_bucket"], "left")
    return joined.withColumn(out, F.when(F.col("_rn") == 1, F.col("_carry")).otherwise(F.col(out))).drop("_rn", "_carry", "_bucket")


def gap_sessions(
    df: DataFrame, key: str, ts: str, gap_seconds: int, tiebreak: Sequence[str] = (), bucket_seconds: int = 3600
) -> DataFrame:
    """Add ``session_start``: the first time of the gap session each row belongs to.

    Within a key, rows ordered by ``ts`` stay in one session while each is at most
    ``gap_seconds`` after the previous one; a longer gap starts a new session. Equal times are
    always in one session. Rows are processed per (key, time bucket of ``bucket_seconds``); a
    session open at a bucket's start is carried in from the small per-bucket summary of earlier
    buckets.
    """
    order = [ts, *tiebreak]
    b = df.withColumn("_bucket", time_bucket(ts, bucket_seconds))
    w = Window.partitionBy(key, "_bucket").orderBy(*order)
    local = _materialize(b.withColumn("_rn", F.row_number().over(w)).withColumn("_prev_ts", F.lag(ts).over(w)))
    summary = local.groupBy(key, "_bucket").agg(F.min(ts).alias("_first"), F.max(ts).alias("_last"))
    # Per bucket: the previous non-empty bucket's last time, and the start of the session open
    # at the end of each earlier bucket (the latest time that began a session).
    kw = Window.partitionBy(key).orderBy("_bucket")
    summary = summary.withColumn("_prev_last", F.lag("_last").over(kw))
    gap = F.expr(f"INTERVAL {gap_seconds} SECONDS")
    first_starts = F.col("_prev_last").isNull() | (F.col("_first") > F.col("_prev_last") + gap)
    summary = summary.withColumn("_first_starts", first_starts)
    joined = local.join(summary.select(key, "_bucket", "_prev_last", "_first_starts"), [key, "_bucket"], "left")
    prev = F.when(F.col("_rn") == 1, F.col("_prev_last")).otherwise(F.col("_prev_ts"))
    starts = joined.withColumn("_start", F.when(prev.isNull() | (F.col(ts) > prev + gap), F.col(ts)))
    running = Window.partitionBy(key, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    opened = starts.withColumn("_open", F.max("_start").over(running))
    last_start = opened.groupBy(key, "_bucket").agg(F.max("_start").alias("_bucket_start"))
    before = kw.rowsBetween(Window.unboundedPreceding, -1)
    carried = last_start.withColumn("_carry", F.max("_bucket_start").over(before)).select(key, "_bucket", "_carry")
    done = opened.join(carried, [key, "_bucket"], "left")
    return done.withColumn("session_start", F.coalesce("_open", "_carry")).drop(
        "_rn", "_prev_ts", "_prev_last", "_first_starts", "_start", "_bucket", "_open", "_carry"
    )


def running_sum(df: DataFrame, key: str, order: Sequence[str], value: str, out: str, bucket: Column) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows of ``key`` up to and including this one, in the
    order of ``order``, which must tell rows apart.

    ``bucket`` cuts that order into parts, so it never falls along it. Rows are summed within a part,
    however many share the key; what came before a part is taken from the small table of part sums.
    ``df`` is read twice.
    """
    parts = df.withColumn("_bucket", bucket)
    sums = parts.groupBy(key, "_bucket").agg(F.sum(value).alias("_sum"))
    before = sums.select(key, "_bucket", (F.sum("_sum").over(Window.partitionBy(key).orderBy("_bucket")) - F.col("_sum")).alias("_before"))
    within = F.sum(value).over(Window.partitionBy(key, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return parts.join(before, [key, "_bucket"]).withColumn(out, within + F.col("_before")).select(*df.columns, out)


def session_totals(df: DataFrame, key: str, ts: str, gap_seconds: int, merge: Sequence[Column], bucket_seconds: int = 3600) -> DataFrame:
    """One row per gap session of ``key``: ``session_start``, ``session_end`` and the ``merge`` aggregates,
    which must also combine their own results. Rows without a time are left out.

    A session ends where more than ``gap_seconds`` pass without a row. Rows are first summed up within
    each time bucket of ``bucket_seconds``; only these pieces of sessions are then joined up per key.
    """

    def summed(rows: DataFrame, by: list[str], start: str, end: str) -> DataFrame:
        order = Window.partitionBy(*by).orderBy(start)
        joined = F.col(start) <= F.col("_before") + F.expr(f"INTERVAL {gap_seconds} SECONDS")
        opened = rows.withColumn("_before", F.lag(end).over(order)).withColumn("_opens", F.when(F.coalesce(joined, F.lit(False)), None).otherwise(F.col(start)))
        placed = opened.withColumn("_start", F.max("_opens").over(order))
        return placed.groupBy(*by, "_start").agg(F.max(end).alias("session_end"), *merge).withColumnRenamed("_start", "session_start")

    pieces = summed(df.where(F.col(ts).isNotNull()).withColumn("_bucket", time_bucket(ts, bucket_seconds)), [key, "_bucket"], ts, ts)
    return summed(pieces, [key], "session_start", "session_end")
