"""Formatting expressions: rendering fields as text lines and records as JSON."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def format_line(*cols: Column | str, sep: str = ",") -> Column:
    """Join fields into one line; a NULL field renders as empty text rather than vanishing."""
    return F.concat_ws(sep, *[F.coalesce(_col(c).cast("string"), F.lit("")) for c in cols])


def word_count_line(word: Column | str = "word", count: Column | str = "count") -> Column:
    """``word: count``."""
    return F.format_string("%s: %d", _col(word), _col(count))


def iso_format(ts: Column | str) -> Column:
    """ISO-8601 text at whole seconds, e.g. ``2018-10-06T12:30:00``."""
    return F.date_format(_col(ts), "yyyy-MM-dd'T'HH:mm:ss")


def record_json(**fields: Column | str) -> Column:
    """One JSON object text from named fields, e.g. ``record_json(product=..., revenue=...)``."""
    return F.to_json(F.struct(*[_col(v).alias(k) for k, v in fields.items()]))


def joined_list(values: Column | str, sep: str = ", ") -> Column:
    """Render an array as one text field."""
    return F.array_join(_col(values), sep)
