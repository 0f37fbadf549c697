"""Lender reports: top lenders per state, their history and purpose mix, shares and counts.

A loan's lender is the name on each lender-panel row with the same year,
respondent and agency; a loan matching k panel rows counts k times and an
unmatched loan has no lender. Loans are first counted per filing and report
dimension, and only those counts are joined to the panel, so the join and
the ranking run on small tables however skewed the lenders are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendscope.functions.numeric import percent, round_half_even
from lendscope.functions.text import normal_state
from lendscope.operators.joins import attach_lender_names, null_safe_on
from lendscope.operators.shares import conforming, in_values, non_null, with_running_total
from lendscope.operators.topk import rows_of_top_members, top_rows_per_group
from lendscope.session import run_folder
from lendscope.sources import tables
from lendscope.sources.schema import FILING_KEY
from lendscope.sources.sinks import write_table

YEARS = [2012, 2013, 2014]
PURPOSES = ["Purchase", "Refinance"]
# A lender, whatever it is called in a year's panel.
LENDER = ["respondent_id", "agency_code"]


def lender_counts(loans: DataFrame, panel: DataFrame, dims: list[str],
                  with_amount: bool = False) -> DataFrame:
    """Conforming loan counts per lender name and ``dims``, nulls in ``dims`` dropped.

    Counts are taken per filing first (map-side combined), then joined to the
    lender names and summed by name.
    """
    base = non_null(conforming(loans), *dims)
    aggs = [F.count(F.lit(1)).alias("n")]
    if with_amount:
        aggs.append(F.sum("loan_amount_000").alias("amount"))
    per_filing = base.groupBy(*FILING_KEY, *[d for d in dims if d not in FILING_KEY]).agg(*aggs)
    named = attach_lender_names(per_filing, panel)
    out = [F.sum("n").alias("loans_count")]
    if with_amount:
        out.append(F.coalesce(F.sum("amount"), F.lit(0)).cast("long").alias("total_loan_amount"))
    return named.groupBy(*dims, "lender").agg(*out)


def top_lenders_by_year_df(loans: DataFrame, panel: DataFrame, top: int = 10,
                           states: list[str] | None = None) -> DataFrame:
    """Yearly counts of each state's top lenders, chosen from the latest year first.

    Per state, (lender, year) counts are ordered by year descending, count
    descending and name; the first ``top`` rows name the selected lenders, and
    every yearly count of those lenders in the state is returned.
    """
    loans = in_values(loans, "state", states)
    counts = lender_counts(loans, panel, ["state", "as_of_year"])
    order = [F.col("as_of_year").desc(), F.col("loans_count").desc(), F.col("lender").asc()]
    return (rows_of_top_members(counts, ["state"], ["lender"], order, top)
            .select("state", "lender", "as_of_year", "loans_count"))


def top_lenders_year_pivot_df(loans: DataFrame, panel: DataFrame, top: int = 10,
                              years: list[int] = YEARS) -> DataFrame:
    """The top-lenders-by-year report with one column per year (null when no loans)."""
    long = top_lenders_by_year_df(loans, panel, top)
    wide = long.groupBy("state", "lender").pivot("as_of_year", years).agg(F.sum("loans_count"))
    return wide.select("state", "lender",
                       *[F.col(str(y)).cast("long").alias(f"y{y}") for y in years])


def lender_running_total_df(loans: DataFrame, panel: DataFrame, top: int = 10,
                            years: list[int] = YEARS) -> DataFrame:
    """Per selected (state, lender) and year: the count (0 when none) and the sum of earlier years.

    The selected lenders' yearly counts are folded into one row per lender
    (one column per year) and unfolded again with zeros filled, so every
    year appears without joining the report to itself.
    """
    long = top_lenders_by_year_df(loans, panel, top)
    wide = long.groupBy("state", "lender").pivot("as_of_year", years).agg(F.sum("loans_count"))
    cells = F.array(*[F.struct(F.lit(y).alias("as_of_year"),
                               F.coalesce(F.col(str(y)), F.lit(0)).cast("long").alias("loans_count"))
                      for y in years])
    filled = wide.select("state", "lender", F.inline(cells))
    return with_running_total(filled, "loans_count", ["state", "lender"], "as_of_year",
                              "stack_offset")


def _purpose_order():
    """Ranking of (lender, purpose) counts within a state: count, then name, then purpose."""
    return [F.col("loans_count").desc(), F.col("lender").asc(),
            F.col("loan_purpose_description").asc()]


def _purpose_selection(counts: DataFrame, top: int) -> DataFrame:
    return top_rows_per_group(counts, ["state"], _purpose_order(), top)


def top_lenders_by_purpose_df(loans: DataFrame, panel: DataFrame, top: int = 10,
                              states: list[str] | None = None) -> DataFrame:
    """Purpose counts, all years pooled, of each state's top lenders.

    Per state the first ``top`` (lender, purpose) counts, by count descending,
    name and purpose, name the selected lenders; all their purpose counts in
    that state are returned.
    """
    loans = in_values(loans, "state", states)
    counts = lender_counts(loans, panel, ["state", "loan_purpose_description"])
    return (rows_of_top_members(counts, ["state"], ["lender"], _purpose_order(), top)
            .select("state", "lender", "loan_purpose_description",
                    F.col("loans_count").alias("loan_purpose")))


def top_lenders_purpose_pivot_df(loans: DataFrame, panel: DataFrame, top: int = 10,
                                 purposes: list[str] = PURPOSES) -> DataFrame:
    """The top-lenders-by-purpose report with one column per purpose (null when absent)."""
    long = top_lenders_by_purpose_df(loans, panel, top)
    wide = (long.groupBy("state", "lender")
            .pivot("loan_purpose_description", purposes).agg(F.sum("loan_purpose")))
    return wide.select("state", "lender",
                       *[F.col(p).cast("long").alias(p.lower()) for p in purposes])


def top_lender_counts_df(loans: DataFrame, panel: DataFrame, top: int = 10) -> DataFrame:
    """Number of distinct lenders in each state's top-lenders-by-purpose selection."""
    counts = lender_counts(loans, panel, ["state", "loan_purpose_description"])
    chosen = _purpose_selection(counts, top)
    return (chosen.groupBy("state")
            .agg(F.count_distinct("lender").alias("lender_count")))


def lender_count_by_state_year_df(loans: DataFrame, panel: DataFrame) -> DataFrame:
    """Distinct lender names and joined loan rows per (year, state)."""
    counts = lender_counts(loans, panel, ["as_of_year", "state"])
    return (counts.groupBy("as_of_year", "state")
            .agg(F.count(F.lit(1)).alias("n_lenders"),
                 F.sum("loans_count").cast("long").alias("n_loans")))


def lender_share_by_state_year_df(loans: DataFrame, panel: DataFrame) -> DataFrame:
    """Each lender's loans, amount, share and rank within every (year, state)."""
    counts = lender_counts(loans, panel, ["as_of_year", "state"], with_amount=True)
    cell = Window.partitionBy("as_of_year", "state")
    ranked = Window.partitionBy("as_of_year", "state").orderBy(F.col("loans_count").desc())
    return counts.select(
        "as_of_year", "state", "lender",
        F.col("loans_count").cast("long").alias("loans_count"),
        "total_loan_amount",
        percent(F.col("loans_count"), F.sum("loans_count").over(cell)).alias("share"),
        F.rank().over(ranked).cast("int").alias("rank_in_state"))


def lender_concentration_df(loans: DataFrame, panel: DataFrame) -> DataFrame:
    """Market concentration of conforming lending per (year, state).

    ``hhi`` is the Herfindahl-Hirschman index, the sum of squared lender
    shares in percent (0 to 10000); ``top1_share`` and ``top3_share`` are the
    percent of loans made by the largest and the three largest lenders.
    """
    counts = lender_counts(loans, panel, ["as_of_year", "state"])
    cell = Window.partitionBy("as_of_year", "state")
    ranked = Window.partitionBy("as_of_year", "state").orderBy(F.col("loans_count").desc(),
                                                               F.col("lender").asc())
    shares = counts.select(
        "as_of_year", "state", "loans_count",
        (F.try_divide(F.col("loans_count"), F.sum("loans_count").over(cell)) * 100).alias("_share"),
        F.row_number().over(ranked).alias("_rn"))
    return (shares.groupBy("as_of_year", "state")
            .agg(F.count(F.lit(1)).alias("n_lenders"),
                 F.sum("loans_count").cast("long").alias("n_loans"),
                 round_half_even(F.sum(F.col("_share") * F.col("_share")), 2).alias("hhi"),
                 round_half_even(F.max(F.when(F.col("_rn") == 1, F.col("_share"))), 2).alias("top1_share"),
                 round_half_even(F.sum(F.when(F.col("_rn") <= 3, F.col("_share"))), 2).alias("top3_share")))


def unmatched_loans_df(loans: DataFrame, panel: DataFrame) -> DataFrame:
    """Lender-years whose loans find no panel row, with their row counts."""
    per_filing = loans.groupBy(*FILING_KEY).agg(F.count(F.lit(1)).alias("n_rows"))
    return per_filing.join(panel, null_safe_on(per_filing, panel, FILING_KEY), "left_anti")


def lender_name_variants_df(panel: DataFrame) -> DataFrame:
    """Lenders with several panel names, and names shared by several lenders."""
    named = panel.where(F.col("respondent_name_ts").isNotNull())
    variants = (named.groupBy("respondent_id", "agency_code")
                .agg(F.count_distinct("respondent_name_ts").alias("n"))
                .where(F.col("n") > 1)
                .select(F.lit("names").alias("kind"), "respondent_id", "agency_code",
                        F.lit(None).cast("string").alias("respondent_name_ts"), "n"))
    lenders = named.select("respondent_name_ts", "respondent_id", "agency_code").distinct()
    shared = (lenders.groupBy("respondent_name_ts").agg(F.count(F.lit(1)).alias("n"))
              .where(F.col("n") > 1)
              .select(F.lit("shared").alias("kind"),
                      F.lit(None).cast("string").alias("respondent_id"),
                      F.lit(None).cast("int").alias("agency_code"),
                      "respondent_name_ts", "n"))
    return variants.unionByName(shared)


def lender_dimension_df(panel: DataFrame, loans: DataFrame) -> DataFrame:
    """One row for each lender of the panel or the loans, with its latest name.

    Names lose outer blanks and case first. The latest year with a name gives it, the
    first in the alphabet if that year has several.
    """
    name = F.upper(F.trim("respondent_name_ts"))
    named = (panel.withColumn("_name", F.when(name != "", name))
             .groupBy(*LENDER, "as_of_year", "_name").agg(F.lit(1).alias("_one")))
    latest = F.min(F.when(F.col("_name").isNotNull(), F.struct(-F.col("as_of_year"), "_name")))
    known = named.groupBy(*LENDER).agg(
        latest["_name"].alias("lender_name"), F.count_distinct("_name").alias("n_names"),
        F.min("as_of_year").alias("first_panel_year"), F.max("as_of_year").alias("last_panel_year"))
    only_loans = loans.select(*LENDER).distinct()
    unlisted = only_loans.join(known, null_safe_on(only_loans, known, LENDER), "left_anti")
    return (known.unionByName(unlisted.withColumn("n_names", F.lit(0).cast("long")), allowMissingColumns=True)
            .select(*LENDER, "lender_name", "n_names", "first_panel_year", "last_panel_year"))


def lender_entry_exit_df(loans: DataFrame) -> DataFrame:
    """Per (year, state), the lenders that came and went since the year before, and their loans.

    Each active lender tells whether it was there the year before, and announces for the
    next year whether it is gone, so consecutive years are never joined.
    """
    active = (non_null(conforming(loans), "as_of_year", "state")
              .groupBy("as_of_year", "state", *LENDER).agg(F.count("*").alias("n")))
    history = Window.partitionBy("state", *LENDER).orderBy("as_of_year")
    year = F.col("as_of_year")
    entered = F.coalesce(F.lag("as_of_year").over(history) != year - 1, F.lit(True))
    leaves = F.coalesce(F.lead("as_of_year").over(history) != year + 1, F.lit(True))
    facts = active.select("state", "as_of_year", "n", entered.alias("entered"), leaves.alias("leaves")).select(
        "state", F.inline(F.array(
            F.struct(year.alias("as_of_year"), F.lit(True).alias("here"), F.col("entered").alias("moved"), "n"),
            F.struct((year + 1).alias("as_of_year"), F.lit(False).alias("here"), F.col("leaves").alias("moved"),
                     "n"))))
    moved, here = F.col("moved"), F.col("here")
    counts = facts.groupBy("as_of_year", "state").agg(
        F.count_if(here).alias("n_lenders"),
        F.count_if(here & moved).alias("n_entered"), F.sum(F.when(here & moved, F.col("n"))).alias("entered_loans"),
        F.count_if(~here & moved).alias("n_left"), F.sum(F.when(~here & moved, F.col("n"))).alias("left_loans"))
    # A year follows another if any state has loans in the year before.
    following = Window.orderBy("as_of_year")
    years = (counts.where("n_lenders > 0").select("as_of_year").distinct()
             .withColumn("_follows", F.lag("as_of_year").over(following) == year - 1))
    known = F.col("_follows")
    return (counts.where("n_lenders > 0").join(years, "as_of_year")
            .select("as_of_year", "state", "n_lenders",
                    *[F.when(known, F.coalesce(c, F.lit(0))).alias(c)
                      for c in ("n_entered", "entered_loans", "n_left", "left_loans")]))


def lender_state_footprint_df(loans: DataFrame, panel: DataFrame) -> DataFrame:
    """Per (year, lender), the number of states it lends in and its largest state's share."""
    counts = lender_counts(loans.withColumn("state", normal_state("state")), panel, ["as_of_year", "state"])
    largest = F.min(F.struct(-F.col("loans_count"), "state"))["state"]
    return (counts.groupBy("as_of_year", "lender")
            .agg(F.sum("loans_count").alias("n_loans"), F.count("*").alias("n_states"),
                 largest.alias("top_state"), F.max("loans_count").alias("_top"))
            .select("as_of_year", "lender", "n_loans", "n_states", "top_state",
                    percent(F.col("_top"), F.col("n_loans")).alias("top_state_percent")))


# ---- queries over a folder of tables -------------------------------------------------

def top_lenders_by_year(spark: SparkSession, base_dir: str, top: int = 10) -> DataFrame:
    """Yearly loan counts of each state's top lenders."""
    return top_lenders_by_year_df(tables.loans(spark, base_dir), tables.institutions(spark, base_dir),
                                  top=top)


def top_lenders_by_year_selected(spark: SparkSession, base_dir: str, state: str = "VA",
                                 top: int = 5) -> DataFrame:
    """Yearly history of one state's top lenders (Virginia, top five, by default)."""
    return top_lenders_by_year_df(tables.loans(spark, base_dir), tables.institutions(spark, base_dir),
                                  top=top, states=[state])


def top_lenders_year_pivot(spark: SparkSession, base_dir: str, years: list[int] = tuple(YEARS)) -> DataFrame:
    """Top lenders per state with one column for each of ``years``."""
    return top_lenders_year_pivot_df(tables.loans(spark, base_dir), tables.institutions(spark, base_dir),
                                     years=list(years))


def lender_running_total(spark: SparkSession, base_dir: str, years: list[int] = tuple(YEARS)) -> DataFrame:
    """Top lenders' counts in each of ``years`` with the running total of earlier ones."""
    return lender_running_total_df(tables.loans(spark, base_dir), tables.institutions(spark, base_dir),
                                   years=list(years))


def top_lenders_by_purpose(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchase and refinance counts of each state's top lenders."""
    return top_lenders_by_purpose_df(tables.loans(spark, base_dir), tables.institutions(spark, base_dir))


def top_lenders_by_purpose_selected(spark: SparkSession, base_dir: str,
                                    states: list[str] = ("VA", "MD")) -> DataFrame:
    """The purpose mix of the top lenders for the requested states only."""
    return top_lenders_by_purpose_df(tables.loans(spark, base_dir), tables.institutions(spark, base_dir),
                                     states=list(states))


def top_lenders_purpose_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top lenders per state with one column per purpose."""
    return top_lenders_purpose_pivot_df(tables.loans(spark, base_dir), tables.institutions(spark, base_dir))


def top_lender_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct lenders among each state's top-lenders-by-purpose selection."""
    return top_lender_counts_df(tables.loans(spark, base_dir), tables.institutions(spark, base_dir))


def lender_count_by_state_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct lenders making conforming loans per state and year."""
    return lender_count_by_state_year_df(tables.loans(spark, base_dir), tables.institutions(spark, base_dir))


def lender_share_by_state_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each lender's share and rank of conforming loans per state and year."""
    return lender_share_by_state_year_df(tables.loans(spark, base_dir), tables.institutions(spark, base_dir))


def lender_concentration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Herfindahl index and top-lender shares of conforming lending per state and year."""
    return lender_concentration_df(tables.loans(spark, base_dir), tables.institutions(spark, base_dir))


def unmatched_loans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lender-years whose loans have no lender-panel row."""
    return unmatched_loans_df(tables.loans(spark, base_dir), tables.institutions(spark, base_dir))


def lender_name_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lenders with changing names and names shared by several lenders."""
    return lender_name_variants_df(tables.institutions(spark, base_dir))


def lender_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the table that gives every lender one stable name, and return it."""
    lenders = lender_dimension_df(tables.institutions(spark, base_dir), tables.loans(spark, base_dir))
    return write_table(lenders, f"{run_folder(spark, 'lenders')}/lenders")


def lender_entry_exit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lenders that entered or left each state from one year to the next, with their loans."""
    return lender_entry_exit_df(tables.loans(spark, base_dir))


def lender_state_footprint(spark: SparkSession, base_dir: str) -> DataFrame:
    """In how many states each lender lends, and how much falls in its largest."""
    return lender_state_footprint_df(tables.loans(spark, base_dir), tables.institutions(spark, base_dir))
