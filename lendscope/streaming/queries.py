"""The streaming jobs run over a folder of tables: each consumes all new loan rows, then reports.

``root`` is the folder where a job keeps its checkpoint and results. Called again
with the same one, the job goes on where it stopped; without one it starts anew in
a folder under the session's checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendscope.session import run_folder
from lendscope.sources import tables
from lendscope.streaming import jobs
from lendscope.streaming.source import loan_stream


def _arriving(spark: SparkSession, base_dir: str) -> DataFrame:
    return loan_stream(spark, tables.table_path(base_dir, "loan_records"))


def streaming_state_volume(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """State volume shares kept current as loan rows arrive."""
    root = root or run_folder(spark, "stream_state_volume")
    jobs.start_state_volume(_arriving(spark, base_dir), root)
    return jobs.state_volume_result(spark, root)


def streaming_daily_arrivals(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Loan rows per arrival day and filing year, with those after the filing deadline."""
    root = root or run_folder(spark, "stream_arrivals")
    jobs.start_daily_arrivals(_arriving(spark, base_dir), root)
    return jobs.daily_arrivals_result(spark, root)


def streaming_duplicate_keys(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Loan record keys seen on more than one arriving row, with first and last arrival."""
    root = root or run_folder(spark, "stream_duplicates")
    jobs.start_duplicate_keys(_arriving(spark, base_dir), root)
    return jobs.duplicate_keys_result(spark, root)


def streaming_current_loans(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """The current loan register maintained from arriving loan rows."""
    root = root or run_folder(spark, "stream_current")
    jobs.start_current_loans(_arriving(spark, base_dir), root,
                             batches=lambda: tables.filing_batches(spark, base_dir))
    return jobs.current_loans_result(spark, root, tables.filing_batches(spark, base_dir))
