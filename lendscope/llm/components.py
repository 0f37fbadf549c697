"""Connected components of a distributed graph, by turns of star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has two long columns, a pair of nodes in each row. Returns ``node`` and
    ``component``. Each turn hangs the larger neighbours of every node, then its
    smaller ones, on the smallest node near it, until every node hangs on the
    smallest of its component. Work lies in joins and minima only, and each turn is
    checkpointed.
    """
    a, b = links.columns
    tree = (links.where(F.col(a) != F.col(b))
            .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("lower")).distinct().checkpoint())
    state = None
    while True:
        both = tree.unionByName(tree.select(F.col("lower").alias("node"), F.col("node").alias("lower")))
        least = both.groupBy("node").agg(F.least(F.min("lower"), F.col("node")).alias("least"))
        larger = (both.where("lower > node").join(least, "node")
                  .select(F.col("lower").alias("node"), F.col("least").alias("lower")).distinct())
        least = larger.groupBy("node").agg(F.min("lower").alias("least"))
        tree = (larger.join(least, "node")
                .select(F.explode(F.array("node", "lower")).alias("node"), F.col("least").alias("lower"))
                .where("node != lower").distinct().checkpoint())
        now = tree.agg(F.count("*"), F.sum(F.xxhash64("node", "lower") % 1_000_000_007)).first()
        if now == state:
            break
        state = now
    roots = tree.select(F.col("lower").alias("node")).distinct().withColumn("component", F.col("node"))
    return tree.select("node", F.col("lower").alias("component")).unionByName(roots)
