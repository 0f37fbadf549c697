"""Approximate distribution and distinct-count reports for very large inputs.

Exact quantiles keep every distinct value of a group in one aggregation
buffer; these versions use Spark's quantile sketch (``percentile_approx``,
rank error 1 / accuracy) and theta sketches of distinct values,
whose buffers have a fixed size however many rows a group holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.functions.numeric import parse_number
from lendscope.operators.shares import conforming, non_null
from lendscope.sources import tables

# Sketch accuracy: the rank error is at most 1 / ACCURACY of the group's row count.
ACCURACY = 10_000
# Logarithm of the values a distinct-count sketch holds; its relative error is 1 / sqrt of them.
DISTINCT_LOG_ENTRIES = 14


def approx_deciles_df(loans: DataFrame, value: str = "loan_amount_000",
                      accuracy: int = ACCURACY) -> DataFrame:
    """Eleven approximate decile edges; edge 0 and edge 10 are the exact minimum and maximum."""
    inner = [i / 10 for i in range(1, 10)]
    row = (loans.where(F.col(value).isNotNull())
           .agg(F.min(value).cast("double").alias("lo"),
                F.percentile_approx(F.col(value).cast("double"), inner, accuracy).alias("mid"),
                F.max(value).cast("double").alias("hi")))
    edges = F.concat(F.array("lo"), F.col("mid"), F.array("hi"))
    return row.select(F.posexplode(edges).alias("edge_no", "edge")).select(
        F.col("edge_no").cast("int"), F.col("edge").cast("double"))


def approx_quartiles_by_state_year_df(loans: DataFrame, value: str = "loan_amount_000",
                                      accuracy: int = ACCURACY) -> DataFrame:
    """Exact count and approximate quartiles of amounts per (year, state)."""
    base = non_null(loans, "as_of_year", "state", value)
    q = F.percentile_approx(F.col(value).cast("double"), [0.25, 0.5, 0.75], accuracy)
    return (base.groupBy("as_of_year", "state")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("as_of_year", "state", "n", F.col("_q")[0].alias("p25"),
                    F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75")))


def approx_median_income_by_state_df(loans: DataFrame, column: str = "applicant_income_000",
                                     accuracy: int = ACCURACY) -> DataFrame:
    """Exact count and approximate median of readable incomes per (year, state), no zero fill."""
    values = loans.select("as_of_year", "state", parse_number(column).alias("v"))
    base = non_null(values, "as_of_year", "state", "v")
    return (base.groupBy("as_of_year", "state")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx("v", 0.5, accuracy).alias("median_income")))


def approx_distinct_lenders_by_state_df(loans: DataFrame, log_entries: int = DISTINCT_LOG_ENTRIES) -> DataFrame:
    """Estimated distinct (respondent, agency) pairs making conforming loans per (year, state).

    A theta sketch holds the pairs themselves until it fills up, so counts below
    2 ** ``log_entries`` are exact and larger ones carry a small error.
    """
    lender = F.concat_ws("|", F.coalesce("respondent_id", F.lit("\0")),
                         F.coalesce(F.col("agency_code").cast("string"), F.lit("\0")))
    return (non_null(conforming(loans), "as_of_year", "state")
            .groupBy("as_of_year", "state")
            .agg(F.theta_sketch_estimate(F.theta_sketch_agg(lender, log_entries)).alias("n_respondents"))
            .withColumn("n_respondents", F.col("n_respondents").cast("long")))


# ---- queries over a folder of tables -------------------------------------------------

def approx_loan_size_deciles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate loan-amount decile edges within a small rank error."""
    return approx_deciles_df(tables.loans(spark, base_dir))


def approx_amount_quartiles_by_state_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quartiles of loan amounts per year and state."""
    return approx_quartiles_by_state_year_df(tables.loans(spark, base_dir))


def approx_distinct_lenders_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct lenders making conforming loans per state and year."""
    return approx_distinct_lenders_by_state_df(tables.loans(spark, base_dir))


def approx_median_income_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median readable applicant income per state and year."""
    return approx_median_income_by_state_df(tables.loans(spark, base_dir))
