"""Exact quantiles of continuous values, without sorting a group or holding its values.

A first pass brackets the wanted value of each group with a quantile sketch of fixed
size. A second pass counts the rows below the bracket and keeps apart only the values
inside it, a few ten-thousandths of the group. Just those are put in order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The sketch errs by at most one part in so many of the rows of a group.
ACCURACY = 10_000


def quantile_by(df: DataFrame, group: list[str], value: str, fraction: float,
                also: list[Column] | None = None, accuracy: int = ACCURACY) -> DataFrame:
    """``group``, its row count ``n`` and the exact, linearly interpolated ``quantile``.

    Rows with a null ``value`` are left out. ``also`` adds aggregates over the same rows.
    ``df`` is read twice.
    """
    rows = df.where(F.col(value).isNotNull())
    low, high = (min(max(fraction + side * 2 / accuracy, 0.0), 1.0) for side in (-1, 1))
    brackets = rows.groupBy(*group).agg(
        F.count("*").alias("n"), F.percentile_approx(value, [low, high], accuracy).alias("_bracket"), *(also or []))
    known = brackets.select(*[F.col(g).alias(f"_{g}") for g in group], "_bracket")
    same = reduce(lambda a, b: a & b, [F.col(g).eqNullSafe(F.col(f"_{g}")) for g in group])
    side = F.when(F.col(value) < F.col("_bracket")[0], -1).when(F.col(value) > F.col("_bracket")[1], 1).otherwise(0)
    # Rows on either side of the bracket become one entry each, with the value next to it.
    entries = (rows.join(known, same).withColumn("_side", side)
               .groupBy(*group, "_side", F.when(F.col("_side") == 0, F.col(value)).alias("_inside"))
               .agg(F.count("*").alias("_n"), F.min(value).alias("_least"), F.max(value).alias("_most"))
               .withColumn("_value", F.when(F.col("_side") < 0, F.col("_most")).otherwise(F.col("_least"))))
    ordered = Window.partitionBy(*group).orderBy("_side", "_value")
    ranked = (entries.withColumn("_upto", F.sum("_n").over(ordered))
              .withColumn("_all", F.sum("_n").over(Window.partitionBy(*group))))
    place = (F.col("_all") - 1) * F.lit(fraction) + 1

    def at(rank: Column) -> Column:
        """The value of a rank, from the entry that holds it."""
        holds = (F.col("_upto") >= rank) & (F.col("_upto") - F.col("_n") < rank)
        known_value = ((F.col("_side") == 0) | (F.col("_side") < 0) & (F.col("_upto") == rank)
                       | (F.col("_side") > 0) & (F.col("_upto") - F.col("_n") + 1 == rank))
        outside = F.raise_error(F.lit("a quantile lies outside its bracket")).cast("double")
        return F.max(F.when(holds & known_value, F.col("_value").cast("double")).when(holds, outside))

    found = (ranked.groupBy(*group)
             .agg(at(F.floor(place)).alias("_lower"), at(F.ceil(place)).alias("_upper"), F.max(place).alias("_place"))
             .select(*[F.col(g).alias(f"_{g}") for g in group],
                     (F.col("_lower") + (F.col("_upper") - F.col("_lower")) * (F.col("_place") - F.floor("_place")))
                     .alias("quantile")))
    return brackets.join(found, same).select(*brackets.drop("_bracket").columns, "quantile")
