"""Parsing expressions: splitting lines, strict number and time checks, casts and revenue."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of a sale time: yyyy-MM-dd HH:mm:ss.SSSSSS, exactly.
SALE_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}\z"
SALE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(line: Column | str, sep: str) -> Column:
    """Split on a literal separator, keeping empty and trailing fields (``a\\t\\t`` has three)."""
    return F.split(_col(line), re.escape(sep), -1)


def field(parts: Column, index: int) -> Column:
    """Zero-based field of a split line, NULL when the line is shorter."""
    return F.get(parts, index)


def last_field(parts: Column) -> Column:
    """Last field of a split line."""
    return F.element_at(parts, -1)


def all_digits(text: Column | str, max_digits: int | None = None) -> Column:
    """True when the text is one or more ASCII digits (and at most ``max_digits`` of them)."""
    upper = "" if max_digits is None else str(max_digits)
    return _col(text).rlike(rf"^[0-9]{{1,{upper}}}\z")


def decimal_text(text: Column | str) -> Column:
    """True for digits with an optional dot and more digits (``12``, ``12.5``); no sign or exponent."""
    return _col(text).rlike(r"^[0-9]+(\.[0-9]+)?\z")


def strict_timestamp_ntz(text: Column | str, shape: str = SALE_TIME_SHAPE) -> Column:
    """Zone-less timestamp when the text has exactly ``shape`` and names a real time, else NULL."""
    c = _col(text)
    return F.when(c.rlike(shape), c.try_cast("timestamp_ntz"))


def parse_timestamp(text: Column | str, fmt: str = SALE_TIME_FORMAT) -> Column:
    """Lenient parse with a datetime pattern: NULL instead of an error for bad text."""
    return F.try_to_timestamp(_col(text), F.lit(fmt))


def utc_instant(ts: Column | str) -> Column:
    """A zone-less timestamp read as UTC wall-clock time, as an instant.

    Built from the wall-clock fields with an explicit UTC zone, so the result does not depend on
    the session time zone (a cast would read the value in the session's zone).
    """
    c = _col(ts)
    return F.make_timestamp(
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c), F.date_part(F.lit("SECOND"), c), F.lit("UTC")
    )


def utc_date(instant: Column | str) -> Column:
    """Calendar date in UTC of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(instant)) / F.lit(86_400_000_000)).cast("int"))


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zone-less timestamp (read as UTC)."""
    return F.unix_micros(utc_instant(ts))


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds since 1970-01-01 00:00 of a zone-less timestamp, rounded down."""
    return F.floor(epoch_micros(ts) / F.lit(1_000_000)).cast("bigint")


def from_epoch_seconds(seconds: Column | str) -> Column:
    """Zone-less timestamp for whole epoch seconds."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=_col(seconds))


def date_part(text: Column | str) -> Column:
    """Text before the first space (the date of ``yyyy-MM-dd HH:mm:ss``)."""
    return F.substring_index(_col(text), " ", 1)


def line_revenue(price: Column | str, quantity: Column | str, precision: int = 38, scale: int = 2) -> Column:
    """Exact price times quantity as a decimal."""
    return (_col(price) * _col(quantity)).cast(f"decimal({precision},{scale})")


def round_half_up(value: Column | str, places: int = 2) -> Column:
    """Round a decimal with halves away from zero (``1.005`` -> ``1.01``), as a double."""
    return F.round(_col(value), places).cast("double")


def cast_value(value: Column | str, to: str, lenient: bool = False) -> Column:
    """Cast text to a type (or a value to text); ``lenient`` gives NULL instead of an error."""
    c = _col(value)
    return c.try_cast(to) if lenient else c.cast(to)


def round_ratio(numerator: Column | str, denominator: Column | str, places: int = 2) -> Column:
    """``numerator / denominator`` in decimal arithmetic, rounded half away from zero, as a double."""
    return F.round(_col(numerator).cast("decimal(38,10)") / _col(denominator).cast("decimal(38,10)"), places).cast("double")


def first_match(text: Column | str, pattern: str) -> Column:
    """The first substring matching ``pattern`` anywhere in the text ('' when none)."""
    return F.regexp_extract(_col(text), pattern, 0)
