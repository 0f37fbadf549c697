"""Missing-value handling for text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that the loan and panel files use for a missing value once leading
# blanks are removed (the usual CSV missing-value markers).
MISSING_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
]


def null_missing_tokens(c: str) -> Column:
    """Null a text value whose left-trimmed form is a missing-value token.

    Trailing blanks are kept, so a padded ``'NA  '`` stays text.
    """
    col = F.col(c)
    return F.when(F.ltrim(col).isin(MISSING_TOKENS), F.lit(None).cast("string")).otherwise(col).alias(c)


def is_missing_marker(c) -> Column:
    """True for blank text and for short markers such as ``NA``, ``nA`` or ``NaN``.

    A marker is non-null text that is empty or only white space, or whose
    trimmed form has at most three characters and whose upper-cased form
    contains ``NA``. Null is not a marker.
    """
    col = F.col(c) if isinstance(c, str) else c
    blank = col.rlike(r"^\s*$")
    short_na = (F.length(F.trim(col)) <= 3) & F.upper(col).contains("NA")
    return col.isNotNull() & (blank | short_na)


def normal_state(c) -> Column:
    """A state code without outer blanks and in upper case; null if nothing is left."""
    text = F.upper(F.trim(F.col(c) if isinstance(c, str) else c))
    return F.when(text != "", text)


def clean_code(c: str) -> Column:
    """A code without outer spaces, tabs and line breaks, a-z in upper case; null if nothing is left."""
    lower = "abcdefghijklmnopqrstuvwxyz"
    text = F.translate(F.btrim(F.col(c), F.lit(" \t\r\n")), lower, lower.upper())
    return F.when(text != "", text)
