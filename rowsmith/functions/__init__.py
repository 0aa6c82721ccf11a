"""Column expressions: parsing, text, formatting and folding. All but ``ascii_fold`` run in the JVM."""

from rowsmith.functions.format import format_line, iso_format, record_json, word_count_line
from rowsmith.functions.parsing import (
    all_digits,
    cast_value,
    date_part,
    decimal_text,
    epoch_micros,
    epoch_seconds,
    field,
    first_match,
    from_epoch_seconds,
    last_field,
    line_revenue,
    parse_timestamp,
    round_half_up,
    round_ratio,
    split_fields,
    strict_timestamp_ntz,
    utc_instant,
)
from rowsmith.functions.text import (
    ASCII_WORD,
    UNICODE_WORD,
    ascii_fold,
    char_length,
    is_blank,
    strip_blank,
    words,
)

__all__ = [
    "ASCII_WORD",
    "UNICODE_WORD",
    "all_digits",
    "cast_value",
    "ascii_fold",
    "char_length",
    "date_part",
    "decimal_text",
    "epoch_micros",
    "epoch_seconds",
    "field",
    "first_match",
    "format_line",
    "from_epoch_seconds",
    "is_blank",
    "iso_format",
    "last_field",
    "line_revenue",
    "parse_timestamp",
    "record_json",
    "round_half_up",
    "round_ratio",
    "split_fields",
    "strict_timestamp_ntz",
    "strip_blank",
    "utc_instant",
    "word_count_line",
    "words",
]
