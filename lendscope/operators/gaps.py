"""Runs of numbers missing from numbered registers.

A register may hold a large part of all rows, so it is never sorted as a whole: its
numbers are cut into blocks, gaps inside a block are found there, and those
between blocks from the first and last number of each block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Numbers in a block.
BLOCK = 1 << 20


def number_gaps(numbers: DataFrame, register: list[str], number: str, present: str,
                block: int = BLOCK) -> DataFrame:
    """Unbroken runs of missing numbers between the smallest and largest present one.

    ``numbers`` has each number of a register once; where ``present`` is false the
    number is missing but known from elsewhere. Returns the register, first_missing,
    last_missing, n_missing and sent_before, how many of the run are known.
    """
    blocks = numbers.withColumn("block", F.floor(F.col(number) / F.lit(block)))
    inside = Window.partitionBy(*register, "block").orderBy(number)
    known = F.count_if(~F.col(present))
    # Known numbers so far: their difference between two present numbers is what lies between them.
    counted = blocks.withColumn("known", known.over(inside.rowsBetween(Window.unboundedPreceding, 0)))

    def runs(rows: DataFrame, last: Column, last_known: Column, first: Column, first_known: Column) -> DataFrame:
        return rows.where(first - last > 1).select(
            *register, (last + 1).alias("first_missing"), (first - 1).alias("last_missing"),
            (first - last - 1).alias("n_missing"), (first_known - last_known).alias("sent_before"))

    held = counted.where(present).select(
        *register, number, "known", F.lag(number).over(inside).alias("last"), F.lag("known").over(inside).alias("last_known"))
    within = runs(held, F.col("last"), F.col("last_known"), F.col(number), F.col("known"))

    ends = counted.groupBy(*register, "block").agg(
        F.max("known").alias("block_known"),
        *[pick(F.when(F.col(present), F.struct(number, "known"))).alias(name)
          for name, pick in (("first", F.min), ("last", F.max))])
    across = Window.partitionBy(*register).orderBy("block")
    before = F.coalesce(F.sum("block_known").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = ends.withColumn("before", before).where(F.col("first").isNotNull()).select(
        *register, F.col(f"first.{number}").alias("first"), (F.col("before") + F.col("first.known")).alias("first_known"),
        F.lag(f"last.{number}").over(across).alias("last"),
        F.lag(F.col("before") + F.col("last.known")).over(across).alias("last_known"))
    between = runs(placed, F.col("last"), F.col("last_known"), F.col("first"), F.col("first_known"))
    return within.unionByName(between)
