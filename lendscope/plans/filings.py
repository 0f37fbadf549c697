"""Filing-level checks and the current loan register.

A filing is one lender's register for one year, (year, respondent, agency).
Lenders send it in one or more files (batches); a resubmission sends the whole
register again under a higher submission number and replaces the earlier one.
Loan rows are counted per batch first, so every check below joins the
filing-batch list (one row per file) to a per-batch count, never to the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendscope.functions.numeric import percent, round_half_even
from lendscope.functions.time import days_late, is_late, utc_date
from lendscope.operators.gaps import number_gaps
from lendscope.operators.joins import small_side
from lendscope.operators.register import RegisterStore, current_batches, load_increment
from lendscope.operators.shares import amount_total, conforming, non_null
from lendscope.operators.unique_register import write_unique_register
from lendscope.session import run_folder
from lendscope.sources import tables
from lendscope.sources.sinks import write_table
from lendscope.sources.schema import FILING_KEY, LOAN_KEY


def rows_per_batch(loans: DataFrame) -> DataFrame:
    """Loan rows per batch id, repeats included (combined map-side)."""
    return loans.groupBy("batch_id").agg(F.count(F.lit(1)).alias("actual_rows"))


def with_actual_rows(batches: DataFrame, loans: DataFrame) -> DataFrame:
    """Each batch with the number of loan rows that came in it (0 if none)."""
    counts = rows_per_batch(loans)
    return (batches.join(counts, "batch_id", "left")
            .withColumn("actual_rows", F.coalesce("actual_rows", F.lit(0)).cast("long")))


def apply_resubmissions_df(loans: DataFrame, batches: DataFrame) -> DataFrame:
    """Loan rows that belong to a current submission, unchanged; older and unknown batches left out."""
    return loans.join(small_side(current_batches(batches).select("batch_id")), "batch_id",
                      "left_semi").select(*loans.columns)


def validate_filing_batches_df(batches: DataFrame, loans: DataFrame) -> DataFrame:
    """Batches whose declared row count is missing or differs from the rows received."""
    checked = with_actual_rows(batches.select("batch_id", "declared_rows"), loans)
    bad = F.col("declared_rows").isNull() | (F.col("declared_rows") != F.col("actual_rows"))
    return checked.where(bad).select(
        "batch_id", "declared_rows", "actual_rows",
        (F.col("actual_rows") - F.col("declared_rows")).alias("difference"))


def late_filing_report_df(batches: DataFrame, loans: DataFrame) -> DataFrame:
    """Batches received at or after 1 March of the year after their filing year."""
    late = batches.where(is_late("received_at", "as_of_year"))
    counted = with_actual_rows(late, loans)
    return counted.select(
        "batch_id", "as_of_year", "respondent_id", "submission_no", "received_at",
        days_late("received_at", "as_of_year").alias("days_late"),
        F.col("actual_rows").alias("n_rows"))


def filing_summary_df(batches: DataFrame, loans: DataFrame) -> DataFrame:
    """Per filing: submissions, files, rows received, declared rows and first and last arrival."""
    counted = with_actual_rows(batches, loans)
    return counted.groupBy(*FILING_KEY).agg(
        F.count_distinct("submission_no").alias("n_submissions"),
        F.count(F.lit(1)).alias("n_files"),
        F.sum("actual_rows").cast("long").alias("n_rows"),
        F.sum("declared_rows").cast("long").alias("declared_rows"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"))


def resubmission_changes_df(loans: DataFrame, batches: DataFrame) -> DataFrame:
    """What each resubmission changed against the submission it replaced, by record key.

    For every filing with more than one submission, the current (highest)
    submission is compared with the one before it: rows in each, record keys
    only in the previous one (dropped), only in the current one (added), and
    in both with different contents (changed), whichever column differs.
    """
    ranked = batches.withColumn("_rank", F.dense_rank().over(
        Window.partitionBy(*FILING_KEY).orderBy(F.col("submission_no").desc())))
    pairs = ranked.where(F.col("_rank") <= 2)
    resubmitted = (pairs.groupBy(*FILING_KEY).agg(F.max("_rank").alias("_n"))
                   .where(F.col("_n") == 2).drop("_n"))
    tagged = (pairs.join(resubmitted, FILING_KEY, "left_semi")
              .select("batch_id", *[F.col(k).alias(f"f_{k}") for k in FILING_KEY],
                      "submission_no", F.col("_rank").alias("rank")))
    rows = loans.join(tagged, "batch_id")
    filing = [f"f_{k}" for k in FILING_KEY]
    key = [*filing, *LOAN_KEY]
    # Compare each key's rows as multisets: count rows per (key, contents) on each side.
    # Every step is a combinable aggregate, so a key typed on a third of all rows
    # still moves one partial count per task and contents.
    columns = [F.col(c) for c in loans.columns if c not in ("batch_id", "received_at")]
    # Hashing passes over nulls, so which columns are null is hashed too.
    contents = F.xxhash64(*columns, *[c.isNull() for c in columns]).alias("_contents")
    per_contents = (rows.groupBy(*key, contents)
                  .agg(F.count_if(F.col("rank") == 2).alias("_prev"),
                       F.count_if(F.col("rank") == 1).alias("_cur")))
    both = (per_contents.groupBy(*key)
            .agg(F.sum("_prev").alias("prev_n"), F.sum("_cur").alias("cur_n"),
                 F.count_if(F.col("_prev") != F.col("_cur")).alias("_differs")))
    numbers = (tagged.groupBy(*filing)
               .agg(F.max(F.when(F.col("rank") == 2, F.col("submission_no"))).alias("previous_submission_no"),
                    F.max(F.when(F.col("rank") == 1, F.col("submission_no"))).alias("current_submission_no")))
    diff = both.groupBy(*filing).agg(
        F.sum("prev_n").cast("long").alias("rows_previous"),
        F.sum("cur_n").cast("long").alias("rows_current"),
        F.count_if((F.col("prev_n") > 0) & (F.col("cur_n") == 0)).alias("keys_dropped"),
        F.count_if((F.col("prev_n") == 0) & (F.col("cur_n") > 0)).alias("keys_added"),
        F.count_if((F.col("prev_n") > 0) & (F.col("cur_n") > 0)
                   & (F.col("_differs") > 0)).alias("keys_changed"))
    out = numbers.join(diff, filing, "left")
    return out.select(*[F.col(f"f_{k}").alias(k) for k in FILING_KEY],
                      "previous_submission_no", "current_submission_no",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                        for c in ("rows_previous", "rows_current", "keys_dropped", "keys_added",
                                  "keys_changed")])


def late_filing_effect_df(loans: DataFrame, batches: DataFrame) -> DataFrame:
    """How much each state's volume share moves when files received after the deadline count.

    Per (year, state) of conforming loans with a state: loans from files in
    time and from late files, the share of the year's loans counting only the
    files in time, counting all files, and the change in points.
    """
    late_ids = (batches.where(is_late("received_at", "as_of_year"))
                .select("batch_id", F.lit(True).alias("_late")))
    base = non_null(conforming(loans), "as_of_year", "state").join(late_ids, "batch_id", "left")
    counts = base.groupBy("as_of_year", "state").agg(
        F.count_if(F.col("_late").isNull()).alias("on_time_loans"),
        F.count_if(F.col("_late")).alias("late_loans"))
    year = Window.partitionBy("as_of_year")
    all_loans = F.col("on_time_loans") + F.col("late_loans")
    shares = counts.select(
        "as_of_year", "state", "on_time_loans", "late_loans",
        percent(F.col("on_time_loans"), F.sum("on_time_loans").over(year)).alias("on_time_percent"),
        percent(all_loans, F.sum(all_loans).over(year)).alias("percent"))
    return shares.withColumn("change_points",
                             round_half_even(F.col("percent") - F.col("on_time_percent"), 2))


def register_report(store: RegisterStore) -> DataFrame:
    """Per loaded filing: current submission, its batch count and its rows in the register."""
    batches = store.ledger().where(F.col("increment").isin(store.live_increments()))
    return (current_batches(batches).groupBy(*FILING_KEY)
            .agg(F.max("submission_no").alias("current_submission_no"),
                 F.count_distinct("batch_id").alias("batch_count"),
                 F.sum("n_rows").alias("row_count")))


def market_revision_history_df(loans: DataFrame, batches: DataFrame) -> DataFrame:
    """Each year's conforming loans and amount as known at the end of each month with an arrival.

    A file counts from the month it arrives until the month a higher submission of
    its filing does. Its totals are therefore added in the first month and taken off in the second,
    and a running sum gives every month's state without counting loans again.
    """
    totals = conforming(loans).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n"), amount_total().alias("amount"))
    higher = (Window.partitionBy(*FILING_KEY).orderBy(F.col("submission_no").desc())
              .rangeBetween(Window.unboundedPreceding, -1))
    files = (batches.select("batch_id", *FILING_KEY, "submission_no",
                            F.trunc(utc_date("received_at"), "month").alias("arrived"))
             .withColumn("replaced", F.min("arrived").over(higher)))
    counted = files.join(totals, "batch_id", "left")
    valid = F.col("replaced").isNull() | (F.col("replaced") > F.col("arrived"))

    def event(month: Column, sign: Column) -> Column:
        return F.struct(month.alias("month"), F.coalesce(sign * F.col("n"), F.lit(0)).alias("n"),
                        F.coalesce(sign * F.col("amount"), F.lit(0)).alias("amount"))

    # A file that is already replaced when its month ends leaves an event of nothing, for its month.
    added = event(F.col("arrived"), F.when(valid, 1))
    removed = event(F.col("replaced"), F.lit(-1))
    events = counted.select("as_of_year", F.inline(
        F.when(valid & F.col("replaced").isNotNull(), F.array(added, removed)).otherwise(F.array(added))))
    monthly = events.groupBy("as_of_year", "month").agg(F.sum("n").alias("n"), F.sum("amount").alias("amount"))
    months = Window.partitionBy("as_of_year").orderBy("month")
    return monthly.select(
        "as_of_year", "month", F.sum("n").over(months).alias("conforming_loans"),
        F.sum("amount").over(months).alias("total_loan_amount"),
        F.when(F.row_number().over(months) > 1, F.col("n")).alias("loans_change"))


def register_gaps_df(loans: DataFrame, batches: DataFrame) -> DataFrame:
    """Sequence numbers missing from current registers, and how many of them older files had."""
    current = current_batches(batches).select("batch_id", F.lit(True).alias("current"))
    numbers = (loans.select("batch_id", *LOAN_KEY).join(current, "batch_id", "left")
               .groupBy(*LOAN_KEY).agg(F.max(F.coalesce("current", F.lit(False))).alias("current")))
    return number_gaps(numbers, FILING_KEY, "sequence_number", "current")


# ---- queries over a folder of tables -------------------------------------------------

def _merged_register(spark: SparkSession, base_dir: str, root: str) -> RegisterStore:
    store = RegisterStore(spark, root)
    load_increment(store, tables.loans(spark, base_dir), tables.filing_batches(spark, base_dir))
    store.compact()
    return store


def apply_resubmissions(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Merge the filings that arrived into the current-loans table and return it.

    ``root`` is the table's folder. Called again with the same one, the job writes only
    rows of filings that have changed since; without one it starts a new table.
    """
    return _merged_register(spark, base_dir, root or run_folder(spark, "resubmissions")).current_rows()


def unique_loan_register(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the register of current submissions with each loan once, and return it.

    Rows of record keys with contradictory lines go to a quarantine beside it.
    """
    current = apply_resubmissions_df(tables.loans(spark, base_dir), tables.filing_batches(spark, base_dir))
    return write_unique_register(current, f"{out_dir or run_folder(spark, 'unique')}/unique_register")


def market_revision_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each year's reported market as it was known at the end of each month."""
    return market_revision_history_df(tables.loans(spark, base_dir), tables.filing_batches(spark, base_dir))


def register_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of sequence numbers missing from lenders' current registers.

    Numbers that older files had were dropped in a resubmission; the others were never sent.
    """
    return register_gaps_df(tables.loans(spark, base_dir), tables.filing_batches(spark, base_dir))


def validate_filing_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the list of files whose declared row count is missing or wrong, and return it."""
    rejected = validate_filing_batches_df(tables.filing_batches(spark, base_dir),
                                          tables.loans(spark, base_dir))
    return write_table(rejected, f"{run_folder(spark, 'validation')}/rejected_files")


def late_filing_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files received after the filing deadline, with how late they came."""
    return late_filing_report_df(tables.filing_batches(spark, base_dir), tables.loans(spark, base_dir))


def filing_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per filing: submissions, files, rows and arrival times."""
    return filing_summary_df(tables.filing_batches(spark, base_dir), tables.loans(spark, base_dir))


def incremental_batch_load(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Load the filing batches not loaded yet into the current register; report each filing.

    ``root`` is the register's folder. Called again with the same one, the job loads
    only what has arrived since; without one it starts a new register.
    """
    return register_report(_merged_register(spark, base_dir, root or run_folder(spark, "register")))


def resubmission_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and record keys each resubmission dropped, added or changed."""
    return resubmission_changes_df(tables.loans(spark, base_dir), tables.filing_batches(spark, base_dir))


def late_filing_effect(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each state's volume share with and without the files received after the deadline."""
    return late_filing_effect_df(tables.loans(spark, base_dir), tables.filing_batches(spark, base_dir))
