"""Shares of a total, running totals and filters shared by the market reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendscope.functions.numeric import percent


def conforming(df: DataFrame, flag: str = "conventional_conforming_flag") -> DataFrame:
    """Rows of the reported market: the flag equals ``'Y'`` exactly (case and blanks count)."""
    return df.where(F.col(flag) == F.lit("Y"))


def non_null(df: DataFrame, *cols: str) -> DataFrame:
    """Drop rows with a null in any of ``cols``, as grouping by them would in pandas."""
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df if cond is None else df.where(cond)


def amount_total(amount: str = "loan_amount_000") -> Column:
    """Sum of the non-null amounts, 0 when every amount is null."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast("long")


def with_share(df: DataFrame, measure: str, over: list[str], name: str) -> DataFrame:
    """Add ``name`` = ``measure`` as a percent of its total over the ``over`` partition.

    The window partitions by ``over`` (the year, typically), so the aggregate
    it runs on is shuffled once by that key; callers filter the result after
    this step so that the denominator still covers the whole partition.
    """
    total = F.sum(measure).over(Window.partitionBy(*over))
    return df.withColumn(name, percent(F.col(measure), total))


def with_running_total(df: DataFrame, measure: str, by: list[str], order: str,
                       name: str) -> DataFrame:
    """Add ``name`` = the sum of ``measure`` over earlier rows of the same ``by`` group (0 first)."""
    w = (Window.partitionBy(*by).orderBy(order)
         .rowsBetween(Window.unboundedPreceding, -1))
    return df.withColumn(name, F.coalesce(F.sum(measure).over(w), F.lit(0)).cast("long"))


def in_values(df: DataFrame, col: str, values: list | None) -> DataFrame:
    """Keep rows whose ``col`` is one of ``values`` (exact match); all rows when None."""
    return df if values is None else df.where(F.col(col).isin(list(values)))
