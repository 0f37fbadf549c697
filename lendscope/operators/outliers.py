"""Outlier rules over one numeric column of a DataFrame.

The statistics each rule needs are computed by a global aggregate that Spark
runs once as a scalar subquery (partial aggregates per task, one small merge)
and attaches to every row; the rows themselves never leave their tasks.
Nulls are ignored by the statistics and are never flagged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _stats(df: DataFrame, value: str, **aggs: Column) -> Column:
    """A struct of global statistics over the non-null ``value``s, as a scalar subquery."""
    return (df.where(F.col(value).isNotNull())
            .select(F.struct(*[a.alias(k) for k, a in aggs.items()]))
            .scalar())


def tukey_flag(x: Column, q1: Column, q3: Column, k: float = 1.5) -> Column:
    """True when ``x`` lies on or beyond a Tukey fence, ``k`` interquartile ranges out.

    With zero spread both fences equal the quartile, so every value is flagged.
    """
    iqr = q3 - q1
    return (x <= q1 - k * iqr) | (x >= q3 + k * iqr)


def iqr_outliers(df: DataFrame, value: str, k: float = 1.5) -> DataFrame:
    """Rows whose ``value`` is on or beyond the Tukey fences of the exact quartiles."""
    stats = _stats(df, value, q=F.percentile(F.col(value), [0.25, 0.75]))
    x = F.col(value)
    return (df.withColumn("_q", stats["q"])
            .where(x.isNotNull() & tukey_flag(x, F.col("_q")[0], F.col("_q")[1], k))
            .drop("_q"))


def zscore_outliers(df: DataFrame, value: str, z: float = 1.96) -> DataFrame:
    """Rows whose ``value`` is more than ``z`` population standard deviations from the mean."""
    stats = _stats(df, value, mean=F.avg(value), std=F.stddev_pop(value))
    x = F.col(value)
    return (df.withColumn("_s", stats)
            .where(x.isNotNull() & (F.abs(x - F.col("_s.mean")) > z * F.col("_s.std")))
            .drop("_s"))


def mad_repair(df: DataFrame, value: str, threshold: float = 3.0,
               name: str = "repaired") -> DataFrame:
    """Add ``name``: the median where ``value`` is more than ``threshold`` MADs away, else the value.

    The MAD is the median of absolute deviations from the median, with no
    scaling factor; when it is 0 nothing changes, and null stays null.
    """
    median = _stats(df, value, m=F.median(value))["m"]
    with_m = df.withColumn("_m", median)
    mad = _stats(with_m.select(F.abs(F.col(value) - F.col("_m")).alias("_d")), "_d",
                 mad=F.median("_d"))["mad"]
    x = F.col(value).cast("double")
    score = F.try_divide(F.abs(x - F.col("_m")), F.col("_mad"))
    repaired = F.when(x.isNull(), F.lit(None).cast("double")) \
        .when((F.col("_mad") > 0) & (score > threshold), F.col("_m")) \
        .otherwise(x)
    return with_m.withColumn("_mad", mad).withColumn(name, repaired).drop("_m", "_mad")

