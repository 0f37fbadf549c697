"""The current loan register, merged increment by increment, exactly once.

Storage layout under a root folder on shared storage:

* ``rows/increment=<id>/``   current-loans rows that one increment added (Parquet)
* ``ledger/increment=<id>/`` the batches that increment processed: batch id, filing
  key, submission number, arrival time and rows stored (one small Parquet file)

An increment first writes its rows, then its ledger entry; the ledger entry
is what commits it. Rows of an increment without a ledger entry (a run that
stopped in between) are never read, and their batches are still pending, so
a restart loads them again under a new increment id and no row counts twice.

A filing's current submission is the highest submission number in the
ledger. An increment writes only rows of submissions that are current once it is
in, and touches no rows of other filings. A higher submission therefore replaces a
filing's rows wholesale, an equal one adds to them, and a lower one arriving later
never replaces a higher one, whatever order the batches arrive in.

Rows that a later increment supersedes are passed over when the table is read.
``compact`` writes the current rows of increments that are half superseded, or that
are many and small, as one new increment, whose ledger entry names those it stands in
for. Files they leave behind are no longer read and can be deleted by their owner.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendscope.operators.joins import small_side
from lendscope.session import checkpoint_root
from lendscope.sources.schema import FILING_KEY, LOAN_COLUMNS, LOAN_RECORDS
from lendscope.sources.sinks import unsorted_writes
from lendscope.sources.tables import read_if_written

LEDGER_COLUMNS = ["batch_id", *FILING_KEY, "submission_no", "received_at"]
LEDGER_SCHEMA = ("batch_id bigint, as_of_year int, respondent_id string, agency_code int, submission_no int, "
                 "received_at timestamp, n_rows bigint, replaces array<string>, increment string")

# Part of an increment's rows from which on compaction drops the superseded ones.
STALE_PART = 0.5
# Increments read side by side; beyond it the small ones are put together.
MOST_INCREMENTS = 64


def new_increment_id() -> str:
    """A unique, roughly time-ordered increment id."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def current_batches(batches: DataFrame) -> DataFrame:
    """Batches of each filing's highest submission."""
    top = F.max("submission_no").over(Window.partitionBy(*FILING_KEY))
    return batches.withColumn("_top", top).where(F.col("submission_no") == F.col("_top")).drop("_top")


class RegisterStore:
    """The current-loans table and the ledger of processed batches under ``root``.

    One process at a time may write to a root.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.rows_path = f"{self.root}/rows"
        self.ledger_path = f"{self.root}/ledger"

    def ledger(self) -> DataFrame:
        """Committed ledger entries: one row per (increment, batch)."""
        return self._entries().where(F.col("batch_id").isNotNull()).drop("replaces")

    def _entries(self) -> DataFrame:
        return read_if_written(self.spark, self.ledger_path, LEDGER_SCHEMA)

    def pending(self, batches: DataFrame) -> DataFrame:
        """Batches of ``batches`` that no committed increment has processed."""
        return batches.join(self.ledger().select("batch_id"), "batch_id", "left_anti")

    def live_increments(self) -> list[str]:
        """Committed increments that no compaction stands in for, one id per load."""
        replaced = self._entries().select(F.explode("replaces").alias("increment"))
        live = self._entries().select("increment").distinct().join(replaced, "increment", "left_anti")
        return sorted(row.increment for row in live.collect())

    def stored_rows(self, increments: list[str]) -> DataFrame:
        """All rows of some increments; the files of others are not opened."""
        schema = T.StructType([*LOAN_RECORDS.fields, T.StructField("increment", T.StringType())])
        rows = read_if_written(self.spark, self.rows_path, schema)
        return rows.where(F.col("increment").isin(increments)).select(*LOAN_COLUMNS)

    def current_rows(self, batches: DataFrame | None = None) -> DataFrame:
        """Rows of the current register: committed increments, current submissions only.

        ``batches`` tells which submissions are current; without it the ledger does.
        """
        current = current_batches(self.ledger() if batches is None else batches).select("batch_id")
        rows = self.stored_rows(self.live_increments())
        return rows.join(small_side(current), "batch_id", "left_semi").select(*LOAN_COLUMNS)

    def write_rows(self, rows: DataFrame, increment: str) -> None:
        """Store the rows of a new increment; they count once it is committed."""
        with unsorted_writes(rows.sparkSession):
            (rows.select(*LOAN_COLUMNS).write.mode("errorifexists").partitionBy("as_of_year")
             .parquet(f"{self.rows_path}/increment={increment}"))

    def commit(self, batches: DataFrame, increment: str, replaces: list[str] | None = None) -> None:
        """Enter the processed ``batches`` into the ledger, which commits the increment.

        It then stands in for the increments that ``replaces`` names.
        """
        stored = (read_if_written(self.spark, f"{self.rows_path}/increment={increment}", LOAN_RECORDS)
                  .groupBy("batch_id").agg(F.count("*").alias("n_rows")))
        entries = (batches.select(*LEDGER_COLUMNS).join(stored, "batch_id", "left")
                   .withColumn("n_rows", F.coalesce("n_rows", F.lit(0)))
                   .withColumn("replaces", F.lit(None).cast("array<string>")))
        if replaces:
            entries = entries.unionByName(
                self.spark.createDataFrame([(replaces,)], "replaces array<string>"), allowMissingColumns=True)
        typed = [F.col(field.name).cast(field.dataType) for field in self._entries().schema.fields
                 if field.name != "increment"]
        entries.select(*typed).coalesce(1).write.mode("errorifexists").parquet(f"{self.ledger_path}/increment={increment}")

    def compact(self, batches: DataFrame | None = None) -> int:
        """Leave out superseded rows for good where they pile up; returns the increments replaced.

        ``batches`` tells which submissions are current; without it the ledger does. Rows
        of batches that it doesn't list stay.
        """
        listed = self.ledger() if batches is None else batches
        superseded = (listed.select("batch_id")
                      .join(current_batches(listed).select("batch_id"), "batch_id", "left_anti").distinct())
        live = self.live_increments()
        entries = (self.ledger().where(F.col("increment").isin(live))
                   .join(superseded.withColumn("stale", F.lit(True)), "batch_id", "left"))
        sizes = entries.groupBy("increment").agg(
            F.sum("n_rows").alias("n_rows"), F.sum(F.when(F.col("stale"), F.col("n_rows"))).alias("stale")).collect()
        small = sum(row.n_rows for row in sizes) / MOST_INCREMENTS if len(sizes) > MOST_INCREMENTS else -1
        chosen = [row.increment for row in sizes
                  if row.n_rows and (row.stale or 0) >= STALE_PART * row.n_rows or row.n_rows <= small]
        if not chosen:
            return 0
        increment = new_increment_id()
        self.write_rows(self.stored_rows(chosen).join(small_side(superseded), "batch_id", "left_anti"), increment)
        self.commit(entries.where(F.col("increment").isin(chosen) & F.col("stale").isNull())
                    .select(*LEDGER_COLUMNS).dropDuplicates(["batch_id"]), increment, chosen)
        return len(chosen)


def load_increment(store: RegisterStore, loans: DataFrame, batches: DataFrame,
                   arrived_before=None) -> int:
    """Load every pending batch (arrived before ``arrived_before``, if given) as one increment.

    Reads the loans once, whatever the number of batches, and of them only files and row
    groups within the range of pending batch ids. Returns the number of
    batches processed; with none pending nothing is read or written.
    """
    pending = store.pending(batches)
    if arrived_before is not None:
        pending = pending.where(F.col("received_at") < F.lit(arrived_before))
    # Fix the chosen batch list before anything is written next to the ledger it was read from.
    checkpoint_root(store.spark)
    chosen = pending.select(*LEDGER_COLUMNS).distinct().checkpoint(eager=True)
    n, first, last = chosen.agg(F.count("*"), F.min("batch_id"), F.max("batch_id")).first()
    if n == 0:
        return 0
    known = store.ledger().select(*FILING_KEY, "submission_no", F.lit(None).cast("bigint").alias("batch_id"))
    current = current_batches(known.unionByName(chosen.select(*known.columns))).select("batch_id")
    increment = new_increment_id()
    arrived = loans.where(F.col("batch_id").between(first, last))
    store.write_rows(arrived.join(small_side(current), "batch_id", "left_semi"), increment)
    store.commit(chosen, increment)
    return n
