"""Calendar helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def year_start(year) -> Column:
    """1 January of a year, as a date."""
    return F.make_date(_col(year), F.lit(1), F.lit(1))


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / MICROS_PER_DAY).cast("int"))


def filing_deadline_micros(year) -> Column:
    """Microseconds since the epoch of 1 March 00:00 UTC of ``year + 1``.

    Loan registers for a year are due by that instant.
    """
    day = F.unix_date(F.make_date(_col(year) + 1, F.lit(3), F.lit(1))).cast("long")
    return day * MICROS_PER_DAY


def is_late(received_at, year) -> Column:
    """True when a file or row arrived at or after its year's filing deadline."""
    return F.unix_micros(_col(received_at)) >= filing_deadline_micros(year)


def days_late(received_at, year) -> Column:
    """Whole days from the filing deadline to the arrival, rounded down."""
    delta = F.unix_micros(_col(received_at)) - filing_deadline_micros(year)
    return F.floor(delta / MICROS_PER_DAY).cast("int")
