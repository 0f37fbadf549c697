"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Bits of a key's hash that don't tell its cell: 2**12 cells divide the hashes.
CELL_SHIFT = 52


def sample_keys(labelled: DataFrame, key: str, label: str, per_class: int) -> DataFrame:
    """At most ``per_class`` rows of every class, those whose keys have the smallest hashes.

    ``labelled`` holds the rows to learn from; rows with a null key or label take no
    part, repeated keys count once. Returns ``key``, ``label``, ``part`` (rank within
    the class, from 1) and ``weight`` (rows of the class for each sampled one).

    Keys are counted per class and cell of hashes first. Only rows of the leading cells
    that hold the sample are then ranked, so that no task ranks a whole class.
    """
    rows = (labelled.select(F.col(key).alias("key"), F.col(label).alias("label"))
            .where("key is not null and label is not null")
            .withColumn("cell", F.shiftright(F.xxhash64("key"), CELL_SHIFT)))
    in_order = Window.partitionBy("label").orderBy("cell")
    classes = (rows.groupBy("label", "cell").agg(F.count_distinct("key").alias("keys"))
               .withColumn("before", F.sum("keys").over(in_order) - F.col("keys"))
               .groupBy("label").agg(F.sum("keys").alias("total"), F.max(
                   F.when(F.col("before") < per_class, F.col("cell"))).alias("last_cell")))
    by_hash = Window.partitionBy("label").orderBy(F.xxhash64("key"), "key")
    return (rows.join(classes, "label").where("cell <= last_cell").distinct()
            .withColumn("part", F.row_number().over(by_hash)).where(F.col("part") <= per_class)
            .select(F.col("key").alias(key), F.col("label").alias(label), "part",
                    (F.col("total") / F.least("total", F.lit(per_class))).alias("weight")))


def remainder(key: str, divisor: int) -> Column:
    """CRC-32 of the key as text, modulo ``divisor``: a fixed split of the rows."""
    return F.crc32(F.col(key).cast("string")) % divisor
