"""The register analyses can trust: each loan once, contradictory lines set aside.

Few record keys occur on more than one row. The keys are counted first, which moves
only them; a row whose key occurs once is then written as it is, without a shuffle. Only
rows of repeated keys are compared, column by column: equal ones count as one, and if
several differing rows are left for a key, none of them can be trusted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.session import checkpoint_root
from lendscope.sources.schema import LOAN_COLUMNS, LOAN_KEY, LOAN_RECORDS
from lendscope.sources.sinks import unsorted_writes
from lendscope.sources.tables import read_if_written

# Partition column that separates the register, the quarantine and rows still to be compared.
STATUS = "status"
OK = "ok"
QUARANTINE = "quarantine"
REPEATED = "repeated"


def _tagged(rows: DataFrame, keys: DataFrame, found: str, otherwise: str) -> DataFrame:
    """Rows with the status ``found`` if ``keys`` has their record key, else ``otherwise``."""
    keys = keys.select(*[F.col(k).alias(f"_{k}") for k in LOAN_KEY], F.lit(found).alias("_found"))
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in LOAN_KEY])
    return rows.join(keys, same, "left").select(*LOAN_COLUMNS, F.coalesce("_found", F.lit(otherwise)).alias(STATUS))


def _repeated_keys(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*LOAN_KEY).agg(F.count("*").alias("n")).where("n > 1")


def write_unique_register(current: DataFrame, folder: str) -> DataFrame:
    """Write ``folder`` from the rows of current submissions, and return the register.

    ``status=ok`` holds the register and ``status=quarantine`` the different rows of
    contradicted keys, each once.
    """
    spark = current.sparkSession
    checkpoint_root(spark)
    with unsorted_writes(spark):
        (_tagged(current, _repeated_keys(current), REPEATED, OK)
         .write.mode("errorifexists").partitionBy(STATUS, "as_of_year").parquet(folder))
    different = (read_if_written(spark, f"{folder}/{STATUS}={REPEATED}", LOAN_RECORDS)
                 .select(*LOAN_COLUMNS).distinct().checkpoint())
    with unsorted_writes(spark):
        (_tagged(different, _repeated_keys(different), QUARANTINE, OK)
         .write.mode("append").partitionBy(STATUS, "as_of_year").parquet(folder))
    return read_unique_register(spark, folder)


def read_unique_register(spark: SparkSession, folder: str) -> DataFrame:
    """The register that ``write_unique_register`` wrote."""
    return read_if_written(spark, f"{folder}/{STATUS}={OK}", LOAN_RECORDS).select(*LOAN_COLUMNS)


def read_contradictions(spark: SparkSession, folder: str) -> DataFrame:
    """The rows that ``write_unique_register`` set aside."""
    return read_if_written(spark, f"{folder}/{STATUS}={QUARANTINE}", LOAN_RECORDS).select(*LOAN_COLUMNS)
