"""Data-quality checks: outlier rules, distribution statistics and duplicate keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.functions.numeric import fill_then_parse, percent
from lendscope.functions.time import is_late
from lendscope.operators.shares import conforming
from lendscope.operators import outliers
from lendscope.operators.duplicates import duplicate_keys
from lendscope.operators.stats import population_stats_by, quartiles_by
from lendscope.session import checkpoint_root
from lendscope.sources import tables
from lendscope.sources.schema import FILING_KEY, LOAN_KEY, LOAN_ROW_ID

AMOUNT = "loan_amount_000"


def iqr_outliers_df(loans: DataFrame, value: str = AMOUNT) -> DataFrame:
    """Loans whose amount is on or beyond the Tukey fences."""
    return outliers.iqr_outliers(loans.select(*LOAN_ROW_ID, value), value)


def zscore_outliers_df(loans: DataFrame, value: str = AMOUNT) -> DataFrame:
    """Loans whose amount is more than 1.96 population standard deviations from the mean."""
    return outliers.zscore_outliers(loans.select(*LOAN_ROW_ID, value), value)


def mad_repair_df(loans: DataFrame, value: str = AMOUNT, threshold: float = 3.0) -> DataFrame:
    """Every loan with its amount, and the amount with far outliers replaced by the median."""
    return outliers.mad_repair(loans.select(*LOAN_ROW_ID, value), value, threshold,
                               name="repaired_amount")


def income_iqr_outliers_df(loans: DataFrame, column: str = "applicant_income_000") -> DataFrame:
    """Loans whose cleaned income (null -> 0, junk left out) is on or beyond the Tukey fences."""
    values = loans.select(*LOAN_ROW_ID, fill_then_parse(column).alias("value"))
    return outliers.iqr_outliers(values, "value")


def amount_percentiles_df(loans: DataFrame, value: str = AMOUNT) -> DataFrame:
    """Exact quartiles and median of amounts per year, plus a null-year row for all years."""
    return quartiles_by(loans, value, "as_of_year")


def amount_population_stats_df(loans: DataFrame, value: str = AMOUNT) -> DataFrame:
    """Mean, population variance and std of amounts per year, plus a null-year row overall."""
    return population_stats_by(loans, value, "as_of_year")


def duplicate_loan_keys_df(loans: DataFrame) -> DataFrame:
    """Loan record keys on more than one row."""
    return duplicate_keys(loans, LOAN_KEY)


def duplicate_institution_keys_df(panel: DataFrame) -> DataFrame:
    """Lender-panel keys on more than one row."""
    return duplicate_keys(panel, FILING_KEY)


def conforming_limit_check_df(loans: DataFrame) -> DataFrame:
    """Loans flagged conforming whose amount is above the county conforming limit, per year and state.

    Over conforming rows with a state, an amount and a limit: ``n_loans``,
    ``n_over_limit`` (amount strictly above the limit) and their percent.
    """
    base = conforming(loans).where(F.col("state").isNotNull() & F.col(AMOUNT).isNotNull()
                                   & F.col("conforming_limit_000").isNotNull())
    over = F.col(AMOUNT) > F.col("conforming_limit_000")
    counts = base.groupBy("as_of_year", "state").agg(
        F.count(F.lit(1)).alias("n_loans"), F.count_if(over).alias("n_over_limit"))
    return counts.withColumn("percent", percent(F.col("n_over_limit"), F.col("n_loans")))


RECHECK_SCHEMA = ("check string, rows_before bigint, rows_after bigint, flagged_before bigint, "
                  "flagged_after bigint, new_rows_flagged bigint, old_rows_newly_flagged bigint, "
                  "old_rows_cleared bigint")

def _rule_flags(x, q, mean, std, median, mad):
    """The three outlier rules' flags of ``x`` under one set of statistics (False for null)."""
    iqr = q[1] - q[0]
    flags = {
        "iqr_amount": (x <= q[0] - 1.5 * iqr) | (x >= q[1] + 1.5 * iqr),
        "zscore_amount": F.abs(x - mean) > 1.96 * std,
        "mad_amount": (mad > 0) & (F.try_divide(F.abs(x - median), mad) > 3),
    }
    return {k: F.coalesce(x.isNotNull() & v, F.lit(False)) for k, v in flags.items()}


def _outlier_changes(after: DataFrame, value: str) -> DataFrame:
    """One row per outlier rule: flags over the old rows alone versus over the grown table.

    Every figure comes from one histogram of the values of old and of new rows, so
    the table is read once. The histogram has a row per distinct value and is
    checkpointed, since each set of statistics needs the one before.
    """
    checkpoint_root(after.sparkSession)
    histogram = (after.groupBy("_new", F.col(value).cast("double").alias("x"))
                 .agg(F.count(F.lit(1)).alias("n")).checkpoint(eager=True))
    x, n, is_new = F.col("x"), F.col("n"), F.col("_new")
    old_x = F.when(~is_new, x)

    def mean(values):
        return F.try_divide(F.sum(values * n), F.sum(F.when(values.isNotNull(), n)))

    first = histogram.select(F.struct(
        F.percentile(old_x, [0.25, 0.75, 0.5], n).alias("old_q"),
        F.percentile(x, [0.25, 0.75, 0.5], n).alias("all_q"),
        mean(old_x).alias("old_mean"), mean(x).alias("all_mean"))).scalar()
    with_stats = histogram.withColumn("_s", first)
    s = F.col("_s")
    second = with_stats.select(F.struct(
        F.percentile(F.abs(old_x - s["old_q"][2]), 0.5, n).alias("old_mad"),
        F.percentile(F.abs(x - s["all_q"][2]), 0.5, n).alias("all_mad"),
        F.sqrt(mean((old_x - s["old_mean"]) * (old_x - s["old_mean"]))).alias("old_std"),
        F.sqrt(mean((x - s["all_mean"]) * (x - s["all_mean"]))).alias("all_std"))).scalar()
    rows = with_stats.withColumn("_m", second)
    m = F.col("_m")
    old = _rule_flags(x, s["old_q"], s["old_mean"], m["old_std"], s["old_q"][2], m["old_mad"])
    new = _rule_flags(x, s["all_q"], s["all_mean"], m["all_std"], s["all_q"][2], m["all_mad"])

    def count(condition):
        return F.sum(F.when(condition, n).otherwise(0))

    counts = [F.struct(
        F.lit(name).alias("check"),
        count(~is_new).alias("rows_before"),
        F.sum(n).alias("rows_after"),
        count(~is_new & old[name]).alias("flagged_before"),
        count(new[name]).alias("flagged_after"),
        count(is_new & new[name]).alias("new_rows_flagged"),
        count(~is_new & new[name] & ~old[name]).alias("old_rows_newly_flagged"),
        count(~is_new & old[name] & ~new[name]).alias("old_rows_cleared")) for name in old]
    return rows.agg(F.array(*counts).alias("_c")).select(F.inline("_c"))


def _duplicate_changes(after: DataFrame) -> DataFrame:
    """Duplicate record keys before and after the append, and the rows they cover."""
    per_key = after.groupBy(*LOAN_KEY).agg(
        F.count_if(~F.col("_new")).alias("old_n"), F.count(F.lit(1)).alias("all_n"),
        F.count_if(F.col("_new")).alias("new_n"))
    return per_key.agg(
        F.lit("duplicate_keys").alias("check"),
        F.sum("old_n").alias("rows_before"), F.sum("all_n").alias("rows_after"),
        F.count_if(F.col("old_n") > 1).alias("flagged_before"),
        F.count_if(F.col("all_n") > 1).alias("flagged_after"),
        F.sum(F.when(F.col("all_n") > 1, F.col("new_n")).otherwise(0)).alias("new_rows_flagged"),
        F.sum(F.when((F.col("all_n") > 1) & (F.col("old_n") <= 1), F.col("old_n")).otherwise(0))
        .alias("old_rows_newly_flagged"),
        F.lit(0).alias("old_rows_cleared"))


def recheck_tagged_df(tagged: DataFrame, value: str = AMOUNT) -> DataFrame:
    """The recheck over one table whose boolean ``_new`` column marks the appended rows."""
    after = tagged.select(*LOAN_KEY, value, "_new")
    out = _duplicate_changes(after).unionByName(_outlier_changes(after, value))
    return out.select(*[F.col(c.split()[0]).cast(c.split()[1]) for c in RECHECK_SCHEMA.split(", ")])


def recheck_after_append_df(base: DataFrame, appended: DataFrame, value: str = AMOUNT) -> DataFrame:
    """Rerun the duplicate-key and outlier checks after ``appended`` rows join ``base``.

    For each check: rows before and after, what was flagged before (over the
    old rows alone) and after (over the grown table), how many of the new rows
    are flagged, and how many old rows the new statistics flag or clear. For
    duplicate keys the flagged counts are keys and the row counts are rows in
    repeated keys.
    """
    cols = [*LOAN_KEY, value]
    tagged = (base.select(*cols).withColumn("_new", F.lit(False))
              .unionByName(appended.select(*cols).withColumn("_new", F.lit(True))))
    return recheck_tagged_df(tagged, value)


def tag_late_rows(loans: DataFrame, batches: DataFrame) -> DataFrame:
    """Loans with ``_new`` true for rows of files received after the filing deadline.

    One pass over the loans: the late files' ids are joined to every row.
    """
    late = (batches.where(is_late("received_at", "as_of_year"))
            .select("batch_id", F.lit(True).alias("_late")))
    return (loans.join(late, "batch_id", "left")
            .withColumn("_new", F.coalesce(F.col("_late"), F.lit(False))).drop("_late"))


# ---- queries over a folder of tables -------------------------------------------------

def iqr_outlier_loans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loans whose amount lies on or beyond the Tukey fences."""
    return iqr_outliers_df(tables.loans(spark, base_dir))


def zscore_outlier_loans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loans whose amount is far from the mean in population standard deviations."""
    return zscore_outliers_df(tables.loans(spark, base_dir))


def mad_repaired_amounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loan amounts with far outliers replaced by the median."""
    return mad_repair_df(tables.loans(spark, base_dir))


def income_iqr_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loans whose cleaned applicant income lies on or beyond the Tukey fences."""
    return income_iqr_outliers_df(tables.loans(spark, base_dir))


def amount_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact quartiles of loan amounts per year and overall."""
    return amount_percentiles_df(tables.loans(spark, base_dir))


def amount_population_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Population mean, variance and std of loan amounts per year and overall."""
    return amount_population_stats_df(tables.loans(spark, base_dir))


def duplicate_loan_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loan record keys that occur on more than one row."""
    return duplicate_loan_keys_df(tables.loans(spark, base_dir))


def duplicate_institution_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lender-panel keys that occur on more than one row."""
    return duplicate_institution_keys_df(tables.institutions(spark, base_dir))


def recheck_quality_after_append(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the late filings changed in the duplicate-key and outlier checks of the on-time register."""
    tagged = tag_late_rows(tables.loans(spark, base_dir), tables.filing_batches(spark, base_dir))
    return recheck_tagged_df(tagged)


def conforming_limit_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Conforming-flagged loans above the county conforming limit, per year and state."""
    return conforming_limit_check_df(tables.loans(spark, base_dir))
