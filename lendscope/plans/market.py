"""Market size and share by state, year and loan purpose.

All reports count conforming loans (flag exactly ``'Y'``), drop rows whose
group key is null, and express shares of a year's total over every state,
whatever states the caller asks for.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendscope.functions.numeric import parse_number, percent, round_half_even
from lendscope.functions.time import year_start
from lendscope.operators.selection import quantile_by
from lendscope.operators.shares import (
    amount_total, conforming, in_values, non_null, with_running_total, with_share,
)
from lendscope.session import run_folder
from lendscope.sources import tables
from lendscope.sources.sinks import write_table

PURPOSES = ["Purchase", "Refinance"]
CUBE_DIMENSIONS = ["as_of_year", "state", "county_name", "loan_purpose_description"]


def _state_year(df: DataFrame) -> DataFrame:
    return non_null(conforming(df), "as_of_year", "state")


def state_volume_share_df(loans: DataFrame, states: list[str] | None = None) -> DataFrame:
    """Count of conforming loans per (year, state) and its percent of the year's count."""
    counts = (_state_year(loans)
              .groupBy("as_of_year", "state")
              .agg(F.count(F.lit(1)).alias("total_confirmed_loans")))
    shared = with_share(counts, "total_confirmed_loans", ["as_of_year"], "percent")
    return in_values(shared, "state", states).select(
        "as_of_year", year_start("as_of_year").alias("year_start"), "state",
        "total_confirmed_loans", "percent")


def state_amount_share_df(loans: DataFrame, states: list[str] | None = None) -> DataFrame:
    """Sum of conforming loan amounts per (year, state) and its percent of the year's amount."""
    sums = (_state_year(loans)
            .groupBy("as_of_year", "state")
            .agg(amount_total().alias("total_loan_amount")))
    shared = with_share(sums, "total_loan_amount", ["as_of_year"], "percent")
    return in_values(shared, "state", states).select(
        "as_of_year", "state", "total_loan_amount", "percent")


def state_market_summary_df(loans: DataFrame) -> DataFrame:
    """Loan count, amount and both shares per (year, state), from one aggregation."""
    agg = (_state_year(loans)
           .groupBy("as_of_year", "state")
           .agg(F.count(F.lit(1)).alias("total_confirmed_loans"),
                amount_total().alias("total_loan_amount")))
    year = Window.partitionBy("as_of_year")
    return agg.select(
        "as_of_year", "state", "total_confirmed_loans", "total_loan_amount",
        percent(F.col("total_confirmed_loans"), F.sum("total_confirmed_loans").over(year)).alias("volume_percent"),
        percent(F.col("total_loan_amount"), F.sum("total_loan_amount").over(year)).alias("amount_percent"))


def state_volume_change_df(loans: DataFrame) -> DataFrame:
    """Year-over-year change of each state's conforming loan count.

    The previous count is the same state's count in ``as_of_year - 1`` only;
    a gap year gives a null previous count rather than an older one.
    """
    counts = (_state_year(loans)
              .groupBy("as_of_year", "state")
              .agg(F.count(F.lit(1)).alias("total_confirmed_loans")))
    w = Window.partitionBy("state").orderBy("as_of_year")
    prev_year = F.lag("as_of_year").over(w)
    prev_count = F.lag("total_confirmed_loans").over(w)
    with_prev = counts.withColumn(
        "previous_loans", F.when(prev_year == F.col("as_of_year") - 1, prev_count))
    change = F.col("total_confirmed_loans") - F.col("previous_loans")
    return with_prev.select(
        "as_of_year", "state", "total_confirmed_loans", "previous_loans",
        change.alias("change"),
        percent(change, F.col("previous_loans")).alias("change_pct"))


def purpose_by_state_df(loans: DataFrame, purposes: list[str] = PURPOSES) -> DataFrame:
    """Per (year, state), conforming loan counts with one column per purpose (null when none)."""
    base = non_null(conforming(loans), "as_of_year", "state", "loan_purpose_description")
    wide = (base.groupBy("as_of_year", "state")
            .pivot("loan_purpose_description", purposes)
            .agg(F.count(F.lit(1))))
    renamed = [F.when(F.col(p) > 0, F.col(p)).cast("long").alias(p.lower()) for p in purposes]
    return wide.select("as_of_year", "state", *renamed)


def purpose_by_state_preview_df(loans: DataFrame, first: int = 5,
                                purposes: list[str] = PURPOSES) -> DataFrame:
    """The ``first`` states of each year's purpose-by-state table in byte order of the code."""
    wide = purpose_by_state_df(loans, purposes)
    w = Window.partitionBy("as_of_year").orderBy("state")
    return (wide.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") <= first).drop("_rn"))


def purpose_running_total_df(loans: DataFrame, purposes: list[str] = PURPOSES) -> DataFrame:
    """Purpose counts per (year, state) with each purpose's stacking offset.

    One row per (year, state) present and per listed purpose; the offset of a
    purpose is the sum of the counts of the purposes listed before it.
    """
    base = non_null(conforming(loans), "as_of_year", "state", "loan_purpose_description")
    counts = (base.groupBy("as_of_year", "state")
              .agg(*[F.count_if(F.col("loan_purpose_description") == p).alias(f"_n{i}")
                     for i, p in enumerate(purposes)]))
    long = counts.select(
        "as_of_year", "state",
        F.inline(F.array(*[F.struct(F.lit(p).alias("loan_purpose_description"),
                                    F.col(f"_n{i}").cast("long").alias("loans_count"),
                                    F.lit(i).alias("_pos"))
                           for i, p in enumerate(purposes)])))
    return with_running_total(long, "loans_count", ["as_of_year", "state"], "_pos",
                              "stack_offset").drop("_pos")


def purpose_by_year_df(loans: DataFrame) -> DataFrame:
    """Conforming loan count per (year, purpose); a null state still counts."""
    base = non_null(conforming(loans), "as_of_year", "loan_purpose_description")
    return (base.groupBy("as_of_year", "loan_purpose_description")
            .agg(F.count(F.lit(1)).alias("total_loan_volume")))


# Applicants below this percent of the area median family income count as low or moderate income.
LOW_INCOME_PCT = 80


def income_ratio_by_state_df(loans: DataFrame) -> DataFrame:
    """Applicant income against the area's median family income, per (year, state).

    Over conforming rows with a state whose applicant income and area income
    both read as numbers (no zero fill; the area income must be positive):
    ``ratio_pct`` = income (thousands) * 1000 / area income * 100. Output:
    ``n_loans``, the exact median ratio and the percent of loans to applicants
    below ``LOW_INCOME_PCT`` of the area median, both rounded half to even.
    """
    income = parse_number("applicant_income_000")
    area = parse_number("ffiec_median_family_income")
    ratio = (F.try_divide(income * 1000, area) * 100).alias("ratio_pct")
    base = (non_null(conforming(loans), "as_of_year", "state")
            .select("as_of_year", "state", ratio, area.alias("_area")).where(F.col("_area") > 0))
    medians = quantile_by(base, ["as_of_year", "state"], "ratio_pct", 0.5,
                          also=[F.count_if(F.col("ratio_pct") < LOW_INCOME_PCT).alias("_low")])
    return medians.select("as_of_year", "state", F.col("n").alias("n_loans"),
                          round_half_even(F.col("quantile"), 2).alias("median_ratio_pct"),
                          percent(F.col("_low"), F.col("n")).alias("low_income_percent"))


def loan_type_mix_by_state_df(loans: DataFrame) -> DataFrame:
    """Loans per (year, state, loan type, lien status), with their and their type's share of the state."""
    mix = ["as_of_year", "state", "loan_type_description", "lien_status_description"]
    counts = non_null(loans, *mix).groupBy(*mix).agg(
        F.count("*").alias("n_loans"),
        F.count_if(F.col("conventional_conforming_flag") == "Y").alias("conforming_loans"))
    total = F.sum("n_loans").over(Window.partitionBy(*mix[:2]))
    of_type = F.sum("n_loans").over(Window.partitionBy(*mix[:3]))
    return counts.select(*mix, "n_loans", "conforming_loans", percent(F.col("n_loans"), total).alias("percent"),
                         percent(of_type, total).alias("type_percent"))


def tract_income_band_mix_df(loans: DataFrame) -> DataFrame:
    """Loans per (year, state) in four bands of tract income as a percent of the area's."""
    income = F.col("_income")
    band = (F.when(income < 50, "below 50").when(income < 80, "50-80")
            .when(income <= 120, "80-120").otherwise("above 120"))
    read = loans.withColumn("_income", parse_number("tract_to_msa_md_income_pct"))
    counts = (non_null(read, "as_of_year", "state", "_income")
              .groupBy("as_of_year", "state", band.alias("income_band")).agg(
                  F.count("*").alias("n_loans"),
                  F.count_if(F.col("conventional_conforming_flag") == "Y").alias("conforming_loans")))
    return with_share(counts, "n_loans", ["as_of_year", "state"], "percent")


def distinct_states_df(loans: DataFrame) -> DataFrame:
    """Each distinct non-null state text with its row count, conforming or not."""
    return (loans.where(F.col("state").isNotNull())
            .groupBy("state").agg(F.count(F.lit(1)).alias("n_rows")))


def distinct_years_df(loans: DataFrame) -> DataFrame:
    """Each distinct non-null filing year with its row count."""
    return (loans.where(F.col("as_of_year").isNotNull())
            .groupBy("as_of_year").agg(F.count(F.lit(1)).alias("n_rows")))


def market_cube_df(loans: DataFrame) -> DataFrame:
    """Conforming loans, amount and lenders for every mix of the dimensions, with all subtotals.

    Null in a dimension means all its values; loans without a value are left out of
    the mixes that use that dimension only. Loans are counted per lender and mix
    first, so subtotals are made of those counts and each lender counts once in every mix.
    """
    lender = ["respondent_id", "agency_code"]
    finest = conforming(loans).groupBy(*CUBE_DIMENSIONS, *lender).agg(
        F.count(F.lit(1)).alias("n"), F.sum("loan_amount_000").alias("amount"))
    mixes = [[*mix, *lender] for size in range(len(CUBE_DIMENSIONS) + 1)
             for mix in combinations(CUBE_DIMENSIONS, size)]
    per_lender = finest.groupingSets(mixes, *CUBE_DIMENSIONS, *lender).agg(
        F.sum("n").alias("n"), F.sum("amount").alias("amount"),
        *[F.grouping(name).alias(f"all_{name}") for name in CUBE_DIMENSIONS])
    for name in CUBE_DIMENSIONS:
        per_lender = per_lender.where((F.col(f"all_{name}") == 1) | F.col(name).isNotNull())
    return per_lender.groupBy(*CUBE_DIMENSIONS).agg(
        F.sum("n").alias("n_loans"), amount_total("amount").alias("total_loan_amount"),
        F.count(F.lit(1)).alias("n_lenders"))


# ---- queries over a folder of tables -------------------------------------------------

def state_volume_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each state's conforming loan count per year and its percent of the year."""
    return state_volume_share_df(tables.loans(spark, base_dir))


def state_volume_share_selected(spark: SparkSession, base_dir: str,
                                states: list[str] = ("VA", "MD")) -> DataFrame:
    """The volume-share report for the requested states, shares still of the whole year."""
    return state_volume_share_df(tables.loans(spark, base_dir), list(states))


def state_amount_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each state's conforming loan amount per year and its percent of the year."""
    return state_amount_share_df(tables.loans(spark, base_dir))


def state_amount_share_selected(spark: SparkSession, base_dir: str,
                                states: list[str] = ("VA", "MD")) -> DataFrame:
    """The amount-share report for the requested states, shares still of the whole year."""
    return state_amount_share_df(tables.loans(spark, base_dir), list(states))


def state_market_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, amount and both shares per year and state."""
    return state_market_summary_df(tables.loans(spark, base_dir))


def state_volume_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Year-over-year change of each state's conforming loan count."""
    return state_volume_change_df(tables.loans(spark, base_dir))


def purpose_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per year, each state's conforming loans split into purchase and refinance."""
    return purpose_by_state_df(tables.loans(spark, base_dir))


def purpose_by_state_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first five states of each year's purpose-by-state table."""
    return purpose_by_state_preview_df(tables.loans(spark, base_dir))


def purpose_running_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchase and refinance counts per year and state with the refinance bar's offset."""
    return purpose_running_total_df(tables.loans(spark, base_dir))


def purpose_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Conforming loan count per year and purpose."""
    return purpose_by_year_df(tables.loans(spark, base_dir))


def income_ratio_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Applicant income as a percent of the area median, and the low-income share, per state and year."""
    return income_ratio_by_state_df(tables.loans(spark, base_dir))


def loan_type_mix_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loans by loan type and lien status per state and year, with their shares."""
    return loan_type_mix_by_state_df(tables.loans(spark, base_dir))


def tract_income_band_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loans per state and year by the income level of the neighbourhood."""
    return tract_income_band_mix_df(tables.loans(spark, base_dir))


def market_cube(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the table behind the report menu, every mix of dimensions with subtotals, and return it."""
    cube = market_cube_df(tables.loans(spark, base_dir))
    return write_table(cube, f"{out_dir or run_folder(spark, 'market')}/market_cube")


def distinct_states(spark: SparkSession, base_dir: str) -> DataFrame:
    """State codes present in the loan data with their row counts."""
    return distinct_states_df(tables.loans(spark, base_dir))


def distinct_years(spark: SparkSession, base_dir: str) -> DataFrame:
    """Filing years present in the loan data with their row counts."""
    return distinct_years_df(tables.loans(spark, base_dir))
