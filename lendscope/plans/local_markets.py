"""Local markets: mergers that would concentrate them, lending per home, lenders beside their peers.

All three read the unique register, in which each loan of a current submission occurs
once. Loans are counted per lender or tract first; the comparisons run on those counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendscope.functions.numeric import parse_number, percent
from lendscope.functions.text import normal_state
from lendscope.operators.shares import conforming, non_null
from lendscope.plans.filings import unique_loan_register

COUNTY = ["as_of_year", "state", "county_name"]
LENDER = ["respondent_id", "agency_code"]

# Tracts below this percent of their area's income are lower-income neighbourhoods.
LOWER_INCOME_PCT = 80


def merger_screen_df(register: DataFrame) -> DataFrame:
    """Pairs of lenders whose merger would leave a county's market too concentrated.

    That is a rise of the Herfindahl index by more than 200 to more than 1800. Both
    comparisons are made in whole numbers. Only lenders with over 1% of a market can take
    part in such a pair, so that a market has fewer than 100 to combine.
    """
    counts = (non_null(conforming(register).withColumn("state", normal_state("state")), *COUNTY)
              .groupBy(*COUNTY, *LENDER).agg(F.count("*").cast("decimal(12,0)").alias("n")))
    market = Window.partitionBy(*COUNTY)
    large = (counts.withColumns({"total": F.sum("n").over(market).cast("decimal(12,0)"),
                                 "squares": F.sum(F.col("n") * F.col("n")).over(market).cast("decimal(25,0)")})
             .where(F.col("n") * 100 > F.col("total"))
             .groupBy(*COUNTY, "total", "squares").agg(F.collect_list(F.struct(*LENDER, "n")).alias("lenders")))
    pairs = (large.withColumn("a", F.explode("lenders"))
             .withColumn("b", F.explode(F.filter("lenders", lambda other: other > F.col("a")))))
    product, total = F.col("a.n") * F.col("b.n"), F.col("total")
    rises = product * 100 > total * total
    concentrated = (F.col("squares") + product * 2) * 50 > total * total * 9

    def share(lender: str) -> Column:
        return F.col(f"{lender}.n").cast("double") / total.cast("double") * 100

    return pairs.where(rises & concentrated).select(
        *COUNTY, *[F.col(f"{side}.{column}").alias(f"{column}_{side}") for side in "ab" for column in LENDER],
        total.cast("long").alias("market_loans"), share("a").alias("share_a"), share("b").alias("share_b"),
        (F.col("squares").cast("double") / F.pow(total.cast("double"), F.lit(2)) * 10_000).alias("hhi"),
        (share("a") * share("b") * 2).alias("hhi_increase"))


def lending_rate_by_county_df(register: DataFrame) -> DataFrame:
    """Conforming purchases and refinances per 1000 owner-occupied homes of each county and year.

    A tract has the largest number of homes that its loans state; tracts without a
    readable number are left out with their loans.
    """
    def made(purpose: str) -> Column:
        return F.count_if((F.col("conventional_conforming_flag") == "Y")
                          & (F.col("loan_purpose_description") == purpose))

    tracts = (non_null(register.withColumn("state", normal_state("state")), *COUNTY, "census_tract_number")
              .groupBy(*COUNTY, "census_tract_number")
              .agg(F.max(parse_number("number_of_owner_occupied_units")).alias("homes"),
                   made("Purchase").alias("purchases"), made("Refinance").alias("refinances"))
              .where(F.col("homes").isNotNull()))
    counties = tracts.groupBy(*COUNTY).agg(
        F.count("*").alias("n_tracts"), F.sum("homes").alias("homes"),
        F.sum("purchases").alias("purchases"), F.sum("refinances").alias("refinances"))
    return counties.select("*", *[
        F.when(F.col("homes") > 0, F.col(f"{kind}s") * 1000 / F.col("homes")).alias(f"{kind}_rate")
        for kind in ("purchase", "refinance")])


def lender_peer_comparison_df(register: DataFrame) -> DataFrame:
    """Each lender's share of loans in lower-income neighbourhoods beside that of its peers.

    Peers lend in the same state and year, at least half and at most twice as much. Their
    sums are differences of running totals over the lenders' sizes, so that lenders are never paired.
    """
    cell = ["as_of_year", "state"]
    income = parse_number("tract_to_msa_md_income_pct")
    lenders = (non_null(register.select(*LENDER, "as_of_year", normal_state("state").alias("state"),
                                        income.alias("income")), *cell, "income")
               .groupBy(*cell, *LENDER).agg(F.count("*").alias("n_loans"),
                                            F.count_if(F.col("income") < LOWER_INCOME_PCT).alias("low")))
    sizes = lenders.groupBy(*cell, "n_loans").agg(F.count("*").alias("lenders"), F.sum("low").alias("low"))
    size, none = F.col("n_loans"), F.lit(0).cast("long")

    def point(at: Column, sign: int, lenders: Column, loans: Column, low: Column) -> Column:
        return F.struct(at.cast("long").alias("at"), F.lit(sign).alias("sign"), lenders.alias("lenders"),
                        loans.alias("loans"), low.alias("low"))

    # Each size adds its lenders at its place, and asks for the totals up to twice and below half of it.
    points = sizes.select(*cell, "n_loans", F.inline(F.array(
        point(size, 0, F.col("lenders"), F.col("lenders") * size, F.col("low")),
        point(size * 2, 1, none, none, none),
        point(F.floor((size - 1) / 2), -1, none, none, none))))
    upto = Window.partitionBy(*cell).orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    totals = points.select(*cell, "n_loans", *[(F.col("sign") * F.sum(name).over(upto)).alias(f"near_{name}")
                                               for name in ("lenders", "loans", "low")])
    near = totals.groupBy(*cell, "n_loans").agg(*[F.sum(f"near_{name}").alias(f"near_{name}")
                                                  for name in ("lenders", "loans", "low")])
    return lenders.join(near, [*cell, "n_loans"]).select(
        *cell, *LENDER, "n_loans", F.col("low").alias("lower_income_loans"),
        (F.col("near_lenders") - 1).alias("n_peers"), percent(F.col("low"), size).alias("percent"),
        percent(F.col("near_low") - F.col("low"), F.col("near_loans") - size).alias("peer_percent"))


# ---- queries over a folder of tables -------------------------------------------------

def merger_screen(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of lenders whose merger would leave a county's market too concentrated."""
    return merger_screen_df(unique_loan_register(spark, base_dir))


def lending_rate_by_county(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each county's yearly lending per 1000 owner-occupied homes."""
    return lending_rate_by_county_df(unique_loan_register(spark, base_dir))


def lender_peer_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each lender's share of loans in lower-income neighbourhoods beside that of lenders of its size."""
    return lender_peer_comparison_df(unique_loan_register(spark, base_dir))
