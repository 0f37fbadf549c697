"""Amount, volume and shares of the ten largest values of any loan column.

One aggregation per (year, value) carries every measure; the ten values
with the most conforming loans that carry an amount (all years pooled) are
rolled up from it, and a semi-join on that ten-row list keeps their rows.
Shares divide by the year's total over those ten values only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendscope.functions.numeric import percent
from lendscope.operators.shares import amount_total, conforming, non_null
from lendscope.operators.topk import top_values
from lendscope.session import checkpoint_root
from lendscope.sources import tables

TOP = 10


def _by_year_and_value(loans: DataFrame, column: str) -> DataFrame:
    base = non_null(conforming(loans), "as_of_year", column)
    return (base.groupBy("as_of_year", column)
            .agg(amount_total().alias("total_loan_amount"),
                 F.count(F.lit(1)).alias("total_loan_volume"),
                 F.count("loan_amount_000").alias("_with_amount")))


def top_groups_df(loans: DataFrame, column: str, top: int = TOP) -> DataFrame:
    """The ``top`` values of ``column`` with the most conforming loans carrying an amount.

    Ties break by the value, ascending; output ``group_rank``, value, ``n_loans``.
    """
    base = non_null(conforming(loans), column)
    counts = base.groupBy(column).agg(F.count("loan_amount_000").alias("n_loans"))
    ranked = top_values(counts, column, "n_loans", top)
    return ranked.select("group_rank", column, F.col("_w").cast("long").alias("n_loans"))


def _year_value_totals(loans: DataFrame, column: str, top: int) -> tuple[DataFrame, DataFrame]:
    """The checkpointed (year, value) aggregate and its ``top`` values, ranked.

    The aggregate is the only pass over the loans; it has one row per year
    and value, so it is checkpointed and both choosing the top values and
    keeping their rows read it instead of scanning the loans twice.
    """
    checkpoint_root(loans.sparkSession)
    agg = _by_year_and_value(loans, column).checkpoint(eager=True)
    return agg, top_values(agg, column, "_with_amount", top)


def _with_shares(kept: DataFrame, column: str) -> DataFrame:
    year = Window.partitionBy("as_of_year")
    return kept.select(
        "as_of_year", column, "total_loan_amount", "total_loan_volume",
        (F.col("total_loan_amount") / 1000).alias("amount_000"),
        (F.col("total_loan_volume") / 1000).alias("volume_000"),
        percent(F.col("total_loan_amount"), F.sum("total_loan_amount").over(year)).alias("amount_share"),
        percent(F.col("total_loan_volume"), F.sum("total_loan_volume").over(year)).alias("volume_share"))


def _top_rows(agg: DataFrame, ranked: DataFrame, column: str) -> DataFrame:
    # ``ranked`` is a limit of ``top`` rows, so its broadcast size is bounded.
    return agg.join(F.broadcast(ranked.select(column)), on=column, how="left_semi")


def market_metrics_df(loans: DataFrame, column: str, top: int = TOP) -> DataFrame:
    """Per (year, top value): amount, volume, both in thousands, and both within-top shares."""
    agg, ranked = _year_value_totals(loans, column, top)
    return _with_shares(_top_rows(agg, ranked, column), column)


def metrics_wide_df(loans: DataFrame, column: str, top: int = TOP) -> DataFrame:
    """The top-value metrics as a year-by-value cross-tab.

    One row per year; for each top value ``v`` the columns ``v_volume_000``,
    ``v_amount_000``, ``v_volume_share`` and ``v_amount_share``. The pivot values are the (at most
    ``top``) chosen values, collected in rank order to name the columns.
    """
    agg, ranked = _year_value_totals(loans, column, top)
    values = [r[0] for r in ranked.orderBy("group_rank").select(column).collect()]
    long = _with_shares(_top_rows(agg, ranked, column), column)
    return (long.groupBy("as_of_year").pivot(column, values)
            .agg(F.first("volume_000").alias("volume_000"),
                 F.first("amount_000").alias("amount_000"),
                 F.first("volume_share").alias("volume_share"),
                 F.first("amount_share").alias("amount_share")))


# ---- queries over a folder of tables -------------------------------------------------

def metrics_by_county(spark: SparkSession, base_dir: str, column: str = "county_name",
                      top: int = TOP) -> DataFrame:
    """Yearly amount, volume and shares of the counties, or values of another column, with the most loans."""
    return market_metrics_df(tables.loans(spark, base_dir), column, top)


def metrics_by_metro(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly amount, volume and shares of the ten metro areas with the most conforming loans."""
    return market_metrics_df(tables.loans(spark, base_dir), "msa_md_description")


def metrics_by_purpose(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly amount, volume and shares of the loan purposes with the most conforming loans."""
    return market_metrics_df(tables.loans(spark, base_dir), "loan_purpose_description")


def metrics_wide(spark: SparkSession, base_dir: str, column: str = "county_name", top: int = TOP) -> DataFrame:
    """The metrics of counties, or of another column, as a cross-tab by year."""
    return metrics_wide_df(tables.loans(spark, base_dir), column, top)


def top_groups_by_count(spark: SparkSession, base_dir: str, column: str = "county_name",
                        top: int = TOP) -> DataFrame:
    """The counties, or values of another column, with the most conforming loans that carry an amount."""
    return top_groups_df(tables.loans(spark, base_dir), column, top)
