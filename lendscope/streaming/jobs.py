"""Streaming versions of the arrival-driven reports.

* state volume: conforming loans per (year, state), shares recomputed on read
* daily arrivals: rows per UTC arrival day and filing year, with late rows
* duplicate keys: record keys seen on more than one row, with an alert the
  first time a key repeats
* current loans: the register where a higher submission replaces a filing

None of them uses a watermark: a row is never dropped for arriving late, and
a late row still updates an old day. State therefore grows with the number
of keys; the session uses the RocksDB state store so it can exceed memory.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.functions.time import is_late, utc_date, year_start
from lendscope.operators.joins import null_safe_on
from lendscope.operators.register import LEDGER_COLUMNS, RegisterStore, new_increment_id
from lendscope.operators.shares import conforming, non_null, with_share
from lendscope.sources.schema import LOAN_COLUMNS, LOAN_KEY
from lendscope.streaming.source import latest_per_key, read_epochs, start_query, write_epoch

STATE_COUNT_SCHEMA = "as_of_year int, state string, total_confirmed_loans bigint"
ARRIVAL_SCHEMA = "arrival_date date, as_of_year int, n_rows bigint, n_late bigint"
DUPLICATE_SCHEMA = ("as_of_year int, respondent_id string, agency_code int, sequence_number bigint, "
                    "row_count bigint, first_received_at timestamp, last_received_at timestamp")


# ---- state volume share ---------------------------------------------------------------

def state_counts_stream(rows: DataFrame) -> DataFrame:
    """Running conforming-loan count per (year, state) of a loan stream."""
    return (non_null(conforming(rows), "as_of_year", "state")
            .groupBy("as_of_year", "state")
            .agg(F.count(F.lit(1)).alias("total_confirmed_loans")))


def _start_totals(totals: DataFrame, root: str, available_now: bool):
    """Run a streaming aggregate, writing the values each micro-batch changed."""
    writer = (totals.writeStream.outputMode("update")
              .foreachBatch(lambda df, epoch: write_epoch(df, f"{root}/out", epoch)))
    return start_query(totals.sparkSession, writer, root, available_now)


def start_state_volume(rows: DataFrame, root: str, available_now: bool = True):
    """Start or resume the per-(year, state) count under ``root``."""
    return _start_totals(state_counts_stream(rows), root, available_now)


def state_volume_result(spark: SparkSession, root: str) -> DataFrame:
    """The state volume-share report from the latest counts the stream has written."""
    counts = latest_per_key(read_epochs(spark, f"{root}/out", STATE_COUNT_SCHEMA), ["as_of_year", "state"])
    shared = with_share(counts, "total_confirmed_loans", ["as_of_year"], "percent")
    return shared.select("as_of_year", year_start("as_of_year").alias("year_start"), "state",
                         "total_confirmed_loans", "percent")


# ---- daily arrivals -------------------------------------------------------------------

def arrivals_stream(rows: DataFrame) -> DataFrame:
    """Rows per (UTC arrival date, filing year), and those at or after the filing deadline."""
    return (rows.groupBy(utc_date("received_at").alias("arrival_date"), "as_of_year")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_if(is_late("received_at", "as_of_year")).alias("n_late")))


def start_daily_arrivals(rows: DataFrame, root: str, available_now: bool = True):
    """Start or resume the arrival counts under ``root``."""
    return _start_totals(arrivals_stream(rows), root, available_now)


def daily_arrivals_result(spark: SparkSession, root: str) -> DataFrame:
    """The arrival counts so far."""
    return latest_per_key(read_epochs(spark, f"{root}/out", ARRIVAL_SCHEMA), ["arrival_date", "as_of_year"])


# ---- duplicate keys -------------------------------------------------------------------

def key_counts_stream(rows: DataFrame) -> DataFrame:
    """Running row count and first and last arrival per loan record key."""
    return (rows.groupBy(*LOAN_KEY)
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.min("received_at").alias("first_received_at"),
                 F.max("received_at").alias("last_received_at")))


def _write_duplicates(updated: DataFrame, epoch: int, root: str) -> None:
    """Keep updated keys that now repeat; alert those that no earlier micro-batch alerted.

    The earlier alerts hold each repeated key once, so the check reads the
    set of keys that have repeated so far, not every earlier update.
    """
    spark = updated.sparkSession
    write_epoch(updated.where(F.col("row_count") > 1), f"{root}/out", epoch)
    # Read back what was written: running the stateful plan twice would redo its work.
    repeated = read_epochs(spark, f"{root}/out", DUPLICATE_SCHEMA).where(F.col("epoch") == epoch).distinct()
    alerted = read_epochs(spark, f"{root}/alerts", DUPLICATE_SCHEMA).where(F.col("epoch") < epoch)
    fresh = repeated.join(alerted, null_safe_on(repeated, alerted, LOAN_KEY), "left_anti")
    write_epoch(fresh.drop("epoch"), f"{root}/alerts", epoch)


def start_duplicate_keys(rows: DataFrame, root: str, available_now: bool = True):
    """Start or resume the search for repeated record keys under ``root``."""
    writer = (key_counts_stream(rows).writeStream.outputMode("update")
              .foreachBatch(lambda df, epoch: _write_duplicates(df, epoch, root)))
    return start_query(rows.sparkSession, writer, root, available_now)


def duplicate_keys_result(spark: SparkSession, root: str) -> DataFrame:
    """The repeated keys so far."""
    return latest_per_key(read_epochs(spark, f"{root}/out", DUPLICATE_SCHEMA), LOAN_KEY)


def duplicate_alerts(spark: SparkSession, root: str) -> DataFrame:
    """One alert per key, from the micro-batch (``alert_epoch``) in which it first repeated."""
    return (read_epochs(spark, f"{root}/alerts", DUPLICATE_SCHEMA).distinct()
            .withColumnRenamed("epoch", "alert_epoch"))


# ---- current loans --------------------------------------------------------------------

def _merge_arrivals(rows: DataFrame, epoch: int, root: str, batches: Callable[[], DataFrame] | None) -> None:
    """Add a micro-batch to the register, once, and drop rows that it supersedes."""
    store = RegisterStore(rows.sparkSession, f"{root}/out")
    name = f"epoch-{epoch:012d}-"
    if not store.ledger().where(F.col("increment").startswith(name)).isEmpty():
        return  # the micro-batch runs again after a stop that came between its end and Spark's note of it
    increment = name + new_increment_id()
    store.write_rows(rows, increment)
    arrived = store.stored_rows([increment]).select("batch_id").distinct()
    facts = arrived.select("batch_id", *[F.lit(None).alias(c) for c in LEDGER_COLUMNS[1:]])
    store.commit(facts, increment)
    if batches is not None:
        store.compact(batches())


def start_current_loans(rows: DataFrame, root: str, available_now: bool = True,
                        batches: Callable[[], DataFrame] | None = None):
    """Start or resume merging arriving rows into the register under ``root``, known batch or not.

    ``batches`` reads the list of batches as it is now. With it, rows that a higher
    submission replaces are left out for good once they pile up.
    """
    writer = (rows.select(*LOAN_COLUMNS).writeStream.outputMode("append")
              .foreachBatch(lambda df, epoch: _merge_arrivals(df, epoch, root, batches)))
    return start_query(rows.sparkSession, writer, root, available_now)


def current_loans_result(spark: SparkSession, root: str, batches: DataFrame) -> DataFrame:
    """The current register: stored rows of each filing's highest submission in ``batches``.

    The batch list is applied here, so rows that arrived before their batch was listed
    count as soon as it is.
    """
    return RegisterStore(spark, f"{root}/out").current_rows(batches)
