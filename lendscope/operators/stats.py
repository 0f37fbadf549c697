"""Descriptive statistics of a numeric column, overall and per group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def numeric_summary(df: DataFrame, value: str) -> DataFrame:
    """One row: count, mean, sample std, min, exact interpolated quartiles, max (nulls left out)."""
    q = F.percentile(F.col(value), [0.25, 0.5, 0.75])
    return (df.where(F.col(value).isNotNull())
            .agg(F.count(value).alias("n"), F.avg(value).alias("mean"),
                 F.stddev_samp(value).alias("std"), F.min(value).cast("double").alias("min"),
                 q.alias("_q"), F.max(value).cast("double").alias("max"))
            .select("n", "mean", "std", "min",
                    F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p75"), "max"))


def _by_group_and_overall(df: DataFrame, group: str, aggs) -> DataFrame:
    """``aggs`` per ``group`` value plus one row with a null ``group`` for all rows together."""
    return (df.rollup(group).agg(*aggs, F.grouping(group).alias("_all"))
            .withColumn(group, F.when(F.col("_all") == 0, F.col(group))))


def quartiles_by(df: DataFrame, value: str, group: str) -> DataFrame:
    """Count and exact interpolated p25, median and p75 per group and overall."""
    base = df.where(F.col(value).isNotNull())
    out = _by_group_and_overall(base, group, [
        F.count(value).alias("n"),
        F.percentile(F.col(value), [0.25, 0.5, 0.75]).alias("_q")])
    return out.select(group, "n", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("median"),
                      F.col("_q")[2].alias("p75"))


def population_stats_by(df: DataFrame, value: str, group: str) -> DataFrame:
    """Count, mean, population variance and std per group and overall."""
    base = df.where(F.col(value).isNotNull())
    out = _by_group_and_overall(base, group, [
        F.count(value).alias("n"), F.avg(value).alias("mean"),
        F.var_pop(value).alias("var_pop"), F.stddev_pop(value).alias("std_pop")])
    return out.select(group, "n", "mean", "var_pop", "std_pop")


def null_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per column name with the number of rows where it is null."""
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return wide.unpivot([], columns, "column_name", "null_count")
