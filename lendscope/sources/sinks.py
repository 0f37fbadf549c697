"""Writing job outputs as Parquet tables and reading them back."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

#: Partitions of a table that a task writes side by side.
OPEN_FILES = 8
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Within it, a task keeps a file open for each partition of a table, up to ``OPEN_FILES``.

    Otherwise Spark first sorts each task's whole rows by partition, which spills them to disk.
    """
    before = spark.conf.get(_OPEN_FILES_SETTING, None)
    spark.conf.set(_OPEN_FILES_SETTING, OPEN_FILES)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_OPEN_FILES_SETTING)
        else:
            spark.conf.set(_OPEN_FILES_SETTING, before)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new Parquet table at ``path`` and return the table read back.

    The read-back keeps the original column order (partition columns move to
    the end in the files) and starts from the written files, which cuts the
    lineage of whatever produced ``df``.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with unsorted_writes(df.sparkSession):
        writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
