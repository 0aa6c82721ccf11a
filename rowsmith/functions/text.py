"""Text expressions: word patterns, blank-line tests, lengths and ASCII folding."""

from __future__ import annotations


import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# A word is a maximal run of Unicode letters, Unicode digits, underscore or apostrophe.
# Combining marks are not letters, so they split words, and no normalisation is applied.
UNICODE_WORD = r"[\p{L}\p{N}_']+"

# A word made only of ASCII letters and apostrophes; digits, underscores and other letters split words.
ASCII_WORD = r"[A-Za-z']+"

# The Unicode White_Space characters: tab, line feed, vertical tab, form feed, carriage return,
# space, next line, no-break space, ogham space mark, en quad .. hair space, line separator,
# paragraph separator, narrow no-break space, medium mathematical space, ideographic space.
WHITE_SPACE = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_WHITE = WHITE_SPACE


def words(text: Column | str, pattern: str = UNICODE_WORD) -> Column:
    """Array of every match of ``pattern`` in ``text``, in order (empty for blank text)."""
    return F.regexp_extract_all(F.col(text) if isinstance(text, str) else text, F.lit(pattern), 0)


def strip_blank(text: Column | str) -> Column:
    """Remove Unicode white space from both ends (``F.trim`` removes only spaces)."""
    c = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(c, rf"^{_WHITE}+|{_WHITE}+$", "")


def is_blank(text: Column | str) -> Column:
    """True when the text is empty after stripping Unicode white space from both ends."""
    c = F.col(text) if isinstance(text, str) else text
    return c.rlike(rf"^{_WHITE}*$")


def char_length(text: Column | str) -> Column:
    """Length in Unicode code points."""
    return F.length(F.col(text) if isinstance(text, str) else text)


@pandas_udf(StringType())
def ascii_fold(names: pd.Series) -> pd.Series:
    """NFKD-decompose and drop every non-ASCII character (``Crème`` -> ``Creme``, ``ﬁ`` -> ``fi``).

    Spark has no Unicode normalisation function, so this is the one vectorised Python step;
    callers apply it to distinct values only, after any aggregation.
    """
    import unicodedata  # workers get this function alone, without its module

    def fold(value):
        return None if value is None else unicodedata.normalize("NFKD", value).encode("ascii", "ignore").decode("ascii")

    return names.map(fold)
