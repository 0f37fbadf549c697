"""Tables that become visible together.

The tables of one run are written under ``<root>/runs/<run>/<name>``. The list of their
names, ``<root>/published/run=<run>``, is written last and makes them visible: readers see
the tables of the latest listed run, so never some of a new run beside some of an old one.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.sources.sinks import write_table
from lendscope.sources.tables import read_if_written


def publish(spark: SparkSession, root: str, tables: dict[str, DataFrame]) -> str:
    """Write ``tables`` by name and make them visible; returns the run's id."""
    run = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]
    for name, table in tables.items():
        write_table(table, f"{root}/runs/{run}/{name}")
    names = spark.createDataFrame([(name,) for name in tables], "name string")
    names.coalesce(1).write.mode("errorifexists").parquet(f"{root}/published/run={run}")
    return run


def published(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The tables of the latest complete run by name; none if nothing has been published."""
    listed = read_if_written(spark, f"{root}/published", "name string, run string")
    latest = listed.agg(F.max("run")).first()[0]
    names = [row.name for row in listed.where(F.col("run") == latest).collect()]
    return {name: spark.read.parquet(f"{root}/runs/{latest}/{name}") for name in names}
