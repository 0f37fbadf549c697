"""Top rows per group, and recovering every row of the chosen members."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_rows_per_group(df: DataFrame, group: list[str], order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows of each ``group`` under ``order``.

    ``row_number() <= k`` lets Spark insert a per-partition group limit before
    the shuffle, so only ``k`` rows per group and task move.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k).drop("_rn")


def rows_of_top_members(df: DataFrame, group: list[str], member: list[str],
                        order: list[Column], k: int) -> DataFrame:
    """Every row of the members named by the first ``k`` rows of each ``group`` under ``order``.

    A member (a lender, say) is chosen when any of its rows ranks within the
    first ``k`` of its group. Both windows cluster on ``group``, so the input
    is shuffled once and read once: no self-join of the input is needed.
    """
    ranked = df.withColumn("_rn", F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
    best = F.min("_rn").over(Window.partitionBy(*group, *member))
    return ranked.withColumn("_best", best).where(F.col("_best") <= k).drop("_rn", "_best")


def top_values(df: DataFrame, value: str, weight: str, k: int) -> DataFrame:
    """The ``k`` values with the largest total ``weight``, ties by value ascending, ranked 1..k.

    The limit runs as a distributed top-k (each task keeps its best ``k``);
    the ranking window then sees at most ``k`` rows.
    """
    totals = df.groupBy(value).agg(F.sum(weight).alias("_w"))
    w = Window.orderBy(F.col("_w").desc(), F.col(value).asc())
    ranked = totals.orderBy(F.col("_w").desc(), F.col(value).asc()).limit(k)
    return ranked.withColumn("group_rank", F.row_number().over(w).cast("int"))
