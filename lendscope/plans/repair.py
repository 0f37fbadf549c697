"""Repairs of the loan table that later reports can read in place of the raw fields.

Values that are told by other rows (the state of a county, the usual income of a place)
come from tables of groups, which are small beside the loans and are joined to them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.functions.numeric import parse_number
from lendscope.functions.text import clean_code
from lendscope.operators.joins import small_side
from lendscope.operators.shares import non_null
from lendscope.session import checkpoint_root, run_folder
from lendscope.sources import tables
from lendscope.sources.schema import LOAN_KEY
from lendscope.sources.sinks import write_table

PLACE = ["county_code", "county_name", "msa_md"]

#: Groups of comparable loans, the closest first, by the name that the result gives them.
INCOME_GROUPS = {
    "county": ["as_of_year", "state", "county_name", "loan_purpose_description"],
    "state": ["as_of_year", "state", "loan_purpose_description"],
    "year": ["as_of_year"],
}


def _with_group_value(rows: DataFrame, groups: DataFrame, keys: list[str], value: str) -> DataFrame:
    """``rows`` with the column ``value`` that ``groups`` has for their keys, else null."""
    checkpoint_root(rows.sparkSession)
    found = groups.select(*[F.col(k).alias(f"_{k}") for k in keys], value).checkpoint()
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    return rows.join(small_side(found), same, "left").drop(*[f"_{k}" for k in keys])


def _told_state(cleaned: DataFrame, keys: list[str], name: str) -> DataFrame:
    """The state of each group whose rows with a state all have the same."""
    return (cleaned.where(F.col("_state").isNotNull()).groupBy(*keys)
            .agg(F.min("_state").alias(name), F.max("_state").alias("_last"))
            .where(F.col(name) == F.col("_last")))


def _source(stored: str, cleaned: str, value: Column) -> Column:
    return (F.when(F.col(cleaned).isNotNull(), F.when(F.col(cleaned) == F.col(stored), "given").otherwise("cleaned"))
            .when(value.isNotNull(), "filled"))


def repair_state_and_flag_df(loans: DataFrame) -> DataFrame:
    """Every loan row with its state and conforming flag cleaned, or filled where they are missing.

    A missing state is taken from the state code, or else from the county and metro area, if
    all rows with a state agree on it; a missing flag follows from the two status columns.
    ``state_source`` and ``flag_source`` say ``given``, ``cleaned`` or ``filled``.
    """
    flag = "conventional_conforming_flag"
    cleaned = loans.withColumns({"_state": clean_code("state"), "_flag": clean_code(flag)})
    by_code = _told_state(non_null(cleaned, "state_code"), ["state_code"], "_of_code")
    by_place = _told_state(non_null(cleaned, "county_code", "county_name"), PLACE, "_of_place")
    told = _with_group_value(_with_group_value(cleaned, by_code, ["state_code"], "_of_code"),
                             by_place, PLACE, "_of_place")
    state = F.coalesce("_state", "_of_code", "_of_place")
    both = F.col("conventional_status").isNotNull() & F.col("conforming_status").isNotNull()
    conforms = (F.col("conventional_status") == "Conventional") & (F.col("conforming_status") == "Conforming")
    filled_flag = F.coalesce("_flag", F.when(both, F.when(conforms, "Y").otherwise("N")))
    repaired = {"state": state, flag: filled_flag}
    return told.select(*[repaired[c].alias(c) if c in repaired else c for c in loans.columns],
                       _source("state", "_state", state).alias("state_source"),
                       _source(flag, "_flag", filled_flag).alias("flag_source"))


def fill_missing_incomes_df(loans: DataFrame, least: int = 30) -> DataFrame:
    """Every loan row's applicant income, a missing one filled with the median of comparable loans.

    The closest of ``INCOME_GROUPS`` with at least ``least`` readable incomes gives the
    median. Loans are counted per finest group and income first, and all medians are made
    of these counts.
    """
    read = loans.select(*LOAN_KEY, "batch_id", F.upper(F.trim("state")).alias("state"), "county_name",
                        "loan_purpose_description", parse_number("applicant_income_000").alias("_known"))
    counts = (non_null(read, "_known").groupBy(*INCOME_GROUPS["county"], "_known")
              .agg(F.count("*").alias("_n")))
    filled = read
    for name, keys in INCOME_GROUPS.items():
        medians = (non_null(counts, *keys).groupBy(*keys)
                   .agg(F.percentile("_known", 0.5, F.col("_n")).alias(f"_{name}_median"), F.sum("_n").alias("_all"))
                   .where(F.col("_all") >= least))
        filled = _with_group_value(filled, medians, keys, f"_{name}_median")
    medians = {name: F.col(f"_{name}_median") for name in INCOME_GROUPS}
    source = F.coalesce(F.when(F.col("_known").isNotNull(), "known"),
                        *[F.when(median.isNotNull(), name) for name, median in medians.items()])
    return filled.select(*LOAN_KEY, "batch_id", F.coalesce("_known", *medians.values()).alias("income"),
                         source.alias("income_source"))


# ---- queries over a folder of tables -------------------------------------------------

def repair_state_and_flag(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the loans with repaired states and conforming flags, and return them."""
    repaired = repair_state_and_flag_df(tables.loans(spark, base_dir))
    return write_table(repaired, f"{out_dir or run_folder(spark, 'repair')}/repaired_loans", ["as_of_year"])


def fill_missing_incomes(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every loan's applicant income, missing ones filled from comparable loans, and return it."""
    filled = fill_missing_incomes_df(tables.loans(spark, base_dir))
    return write_table(filled, f"{out_dir or run_folder(spark, 'repair')}/incomes", ["as_of_year"])
