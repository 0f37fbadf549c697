"""Turning hand-typed text measures into numbers, and profiling them first.

Lenders type income, area income, unit counts and tract income percent by
hand, so they arrive as text with padding, thousands separators, markers such
as ``NA`` and stray letters. A true null means "not reported" and becomes 0;
text that is not a plain number becomes null and is listed for review.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.functions.numeric import fill_then_parse, parse_number
from lendscope.functions.text import is_missing_marker
from lendscope.operators.joins import enrich_with_lenders
from lendscope.operators.stats import null_counts, numeric_summary
from lendscope.session import run_folder
from lendscope.sources import tables
from lendscope.sources.sinks import write_table
from lendscope.sources.schema import LOAN_ROW_ID, TYPED_MEASURES

# Columns whose stored nulls are counted before any fill.
NULL_COUNT_COLUMNS = [
    "loan_amount_000", "respondent_name_ts", "applicant_income_000",
    "ffiec_median_family_income", "tract_to_msa_md_income_pct",
    "respondent_zip_code", "conforming_limit_000",
]


def clean_measures_df(loans: DataFrame, measures: list[str] = TYPED_MEASURES) -> DataFrame:
    """Row id plus each measure as a double: null -> 0.0, plain number -> value, else null."""
    return loans.select(*LOAN_ROW_ID, *[fill_then_parse(m).alias(m) for m in measures])


def coerce_numeric_df(loans: DataFrame, column: str = "applicant_income_000") -> DataFrame:
    """Row id, the text as stored and its numeric value (null -> 0.0, junk -> null)."""
    return loans.select(*LOAN_ROW_ID, F.col(column).alias("raw_value"),
                        fill_then_parse(column).alias("value"))


def coercion_failures_df(loans: DataFrame, column: str = "applicant_income_000") -> DataFrame:
    """Rows whose non-null text is not a plain number, with the text as stored."""
    return (loans.where(F.col(column).isNotNull() & parse_number(column).isNull())
            .select(*LOAN_ROW_ID, F.col(column).alias("raw_value")))


def missing_markers_df(loans: DataFrame, column: str = "applicant_income_000") -> DataFrame:
    """Rows holding blank text or a short ``NA`` marker, with the value it is cleaned to (null)."""
    return (loans.where(is_missing_marker(column))
            .select(*LOAN_ROW_ID, F.col(column).alias("raw_value"),
                    F.lit(None).cast("string").alias("cleaned_value")))


def numeric_summary_df(loans: DataFrame, column: str = "tract_to_msa_md_income_pct") -> DataFrame:
    """Summary of the readable values of a text measure, nulls left out rather than filled."""
    return numeric_summary(loans.select(parse_number(column).alias("v")), "v")


def null_counts_df(enriched: DataFrame, columns: list[str] = NULL_COUNT_COLUMNS) -> DataFrame:
    """Stored nulls per column of the enriched loans; text such as ``'NA  '`` is not null."""
    return null_counts(enriched, columns)


# ---- queries over a folder of tables -------------------------------------------------

def clean_loan_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the cleaned loans table (the four hand-typed measures as numbers) and return it."""
    cleaned = clean_measures_df(tables.loans(spark, base_dir))
    return write_table(cleaned, f"{run_folder(spark, 'clean')}/clean_loans", ["as_of_year"])


def coerce_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    """Applicant income as stored and as a number."""
    return coerce_numeric_df(tables.loans(spark, base_dir))


def coercion_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows whose applicant income text is not a number."""
    return coercion_failures_df(tables.loans(spark, base_dir))


def missing_markers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Applicant income entries that are blank or short ``NA`` markers."""
    return missing_markers_df(tables.loans(spark, base_dir))


def numeric_summary_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summary statistics of the tract-to-area income percent before any fill."""
    return numeric_summary_df(tables.loans(spark, base_dir))


def null_counts_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored nulls in seven columns of the enriched loans."""
    enriched = enrich_with_lenders(tables.loans(spark, base_dir), tables.institutions(spark, base_dir))
    return null_counts_df(enriched)
