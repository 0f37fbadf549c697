"""Landing raw tables as typed tables, with missing-value tokens nulled and bad rows set aside.

Every text column has the usual missing-value tokens nulled (after leading
blanks are removed; trailing blanks are kept). Rows whose key has a null
part, and CSV records with a cell that doesn't fit its column's type or with the
wrong number of cells, go to a quarantine instead of the typed table, so that the
reports can rely on both. Both outputs come from one pass: each row is tagged with
its landing status and one write partitions by that tag, giving
``<out_dir>/<name>/landing_status=ok`` (the typed table, partitioned further
by filing year for loans) and ``.../landing_status=quarantine``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendscope.functions.text import null_missing_tokens
from lendscope.sources.schema import FILING_KEY, INSTITUTIONS, LOAN_KEY, LOAN_RECORDS, SCHEMAS
from lendscope.sources.sinks import unsorted_writes
from lendscope.sources.tables import UNREADABLE, read_csv_table, read_if_written

# Partition column that separates typed rows from quarantined ones in a landing run.
STATUS = "landing_status"
OK = "ok"
QUARANTINE = "quarantine"


def null_tokens_in_text(df: DataFrame) -> DataFrame:
    """Apply the missing-value tokens to every text column; other columns pass unchanged."""
    cols = [null_missing_tokens(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
            for f in df.schema.fields]
    return df.select(*cols)


def _read(spark: SparkSession, path: str, name: str, schema: T.StructType, fmt: str) -> DataFrame:
    if fmt == "csv":
        return read_csv_table(spark, path, name)
    return null_tokens_in_text(spark.read.schema(schema).format(fmt).load(path))


def land(spark: SparkSession, source: str, out_dir: str, name: str, schema: T.StructType,
         key: list[str], partition_by: list[str] | None = None, fmt: str = "parquet") -> DataFrame:
    """Read ``source`` with ``schema`` and write typed rows and the quarantine in one pass.

    Returns the typed table as read back, columns in declared order.
    """
    cleaned = _read(spark, source, name, schema, fmt)
    complete = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key])
    if UNREADABLE in cleaned.columns:
        complete &= F.size(UNREADABLE) == 0
    tagged = cleaned.withColumn(STATUS, F.when(complete, F.lit(OK)).otherwise(F.lit(QUARANTINE)))
    with unsorted_writes(spark):
        (tagged.write.mode("errorifexists").partitionBy(STATUS, *(partition_by or []))
         .parquet(f"{out_dir}/{name}"))
    return read_landed(spark, out_dir, name, schema)


def read_landed(spark: SparkSession, out_dir: str, name: str, schema: T.StructType) -> DataFrame:
    """The typed table of a landing run (empty when every row was quarantined)."""
    return read_if_written(spark, f"{out_dir}/{name}/{STATUS}={OK}", schema).select(*schema.fieldNames())


def ingest_loan_records(spark: SparkSession, source: str, out_dir: str,
                        fmt: str = "parquet") -> DataFrame:
    """Land a loan register as the typed loans table, partitioned by filing year."""
    return land(spark, source, out_dir, "loan_records", LOAN_RECORDS, LOAN_KEY,
                partition_by=["as_of_year"], fmt=fmt)


def ingest_institutions(spark: SparkSession, source: str, out_dir: str,
                        fmt: str = "parquet") -> DataFrame:
    """Land a lender panel as the typed institutions table."""
    return land(spark, source, out_dir, "institutions", INSTITUTIONS, FILING_KEY, fmt=fmt)


def read_quarantine(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """The rows a landing run set aside, with the unreadable cells of CSV rows (else null)."""
    schema = T.StructType([*SCHEMAS[name].fields, T.StructField(UNREADABLE, T.ArrayType(T.StringType()))])
    return read_if_written(spark, f"{out_dir}/{name}/{STATUS}={QUARANTINE}", schema).select(
        *schema.fieldNames())
