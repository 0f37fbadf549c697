"""Lenient reading of hand-typed numbers, rounding and percentages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number with optional sign, fraction and exponent, ASCII digits only.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(c) -> Column:
    """The number written in a text column, or null when it is not a plain number.

    The text is trimmed of blanks and must match ``NUMBER_PATTERN``; anything
    else (``NA``, ``1,234``, ``1d``, ``NaN``, full-width digits, blanks) is null.
    A null input stays null.
    """
    text = F.trim(_col(c))
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def fill_then_parse(c) -> Column:
    """Missing becomes 0.0, readable text becomes its number, unreadable text null.

    The fill comes first, so only a true null turns into zero; junk text is
    not rescued by the fill.
    """
    col = _col(c)
    return F.when(col.isNull(), F.lit(0.0)).otherwise(parse_number(col))


def round_half_even(x, places: int = 2) -> Column:
    """Round to ``places`` decimals with ties to even, as NumPy and pandas do.

    ``F.round`` rounds halves up and ``F.bround`` works on the decimal value, so
    the scaling is done on the double and ``rint`` does the tie-break.
    """
    scale = 10 ** places
    return F.rint(_col(x) * scale) / scale


def percent(part, total) -> Column:
    """``part / total * 100`` rounded to two places, halves to even; null when total is 0."""
    ratio = F.try_divide(_col(part).cast("double"), _col(total).cast("double"))
    return round_half_even(ratio * 100, 2)
