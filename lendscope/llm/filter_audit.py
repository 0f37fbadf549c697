"""Shows how document filters depend on the order in which they run.

Which filters a document fails is a mask. A matrix of masks (0 for a failed filter,
infinity for a passed one) is combined with a matrix of each order's filter positions, by
addition and minimum: the result is the step at which documents of a mask are removed in
each order. Documents are counted by mask first, so a source of any size becomes at most one row
for each mask, and the steps turn these counts into all figures at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MEASURES = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
COUNTS = ["documents", "good", "toxic"]


def removal_steps(filters: int) -> tuple[list[tuple[int, ...]], np.ndarray]:
    """All orders of the filters, and the removal step of each mask (rows) in each order (columns).

    Bit ``i`` of a mask is set if filter ``i`` fails. Steps count from 0; the number of
    filters stands for documents that stay.
    """
    orders = list(permutations(range(filters)))
    positions = np.argsort(np.array(orders), axis=1).T  # inverse permutations: filters by orders
    failed = (np.arange(1 << filters)[:, None] >> np.arange(filters)) & 1
    passes = np.where(failed == 1, 0, filters)
    steps = np.full((1 << filters, len(orders)), filters)
    for number in range(filters):
        steps = np.minimum(steps, passes[:, number, None] + positions[number])
    return orders, steps


def audit_counts(counts: np.ndarray, filters: int) -> dict[str, np.ndarray]:
    """Figures of one part for each order (rows) and step (columns).

    ``counts`` has a row for each mask and the columns ``COUNTS``.
    """
    orders, steps = removal_steps(filters)
    removed = np.zeros((len(orders), filters + 1, len(COUNTS)), dtype=np.int64)
    every_order = np.broadcast_to(np.arange(len(orders)), steps.shape)
    np.add.at(removed, (every_order, steps), np.broadcast_to(counts[:, None, :], (*steps.shape, len(COUNTS))))
    removed = removed[:, :filters]
    at = np.array(orders)
    masks = np.arange(len(counts))
    fails = np.array([counts[masks >> number & 1 == 1, 0].sum() for number in range(filters)])
    alone = np.array([counts[1 << number, 0] for number in range(filters)])
    gone = removed[:, :, 0]
    by_filter = np.bincount(at.ravel(), gone.ravel(), filters).astype(np.int64)
    return {"kept": counts[:, 0].sum() - np.cumsum(gone, axis=1), "removed": gone,
            "redundant": fails[at] - gone, "unique_fails": alone[at], "good_lost": removed[:, :, 1],
            "toxic_lost": removed[:, :, 2], "shapley": by_filter[at]}


def audit(documents: DataFrame, filters: dict[str, Column], part: str) -> DataFrame:
    """Figures for every part, order of the filters and step.

    ``filters`` gives a failure condition for each one-letter name; null counts as passed.
    ``documents`` has the 0/1 columns ``good`` and ``toxic`` (null: neither) beside ``part``. Returns
    ``part`` (null as empty text), ``filter_order``, ``step`` (from 1) and, for the filter of that step:
    ``kept`` after it, ``removed`` by it, ``redundant`` (fails it, gone before),
    ``unique_fails`` (fails it alone), ``good_lost``, ``toxic_lost`` and ``shapley`` (removed by it,
    summed over all orders). No documents give no rows; repeated rows count as often as they occur.
    """
    letters = list(filters)
    mask = sum((F.when(failed, 1 << number).otherwise(0) for number, failed in enumerate(filters.values())), F.lit(0))
    counts = (documents.select(F.coalesce(part, F.lit("")).alias("part"), mask.alias("mask"), "good", "toxic")
              .groupBy("part", "mask")
              .agg(F.count("*").alias("documents"), F.count_if(F.col("good") == 1).alias("good"),
                   F.count_if(F.col("toxic") == 1).alias("toxic"))
              .groupBy("part").agg(F.collect_list(F.struct("mask", *COUNTS)).alias("counts")))
    orders = ["".join(letters[number] for number in order) for order in permutations(range(len(letters)))]

    def figures(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, rows in zip(batch["part"], batch["counts"], strict=True):
                table = np.zeros((1 << len(letters), len(COUNTS)), dtype=np.int64)
                for row in rows:
                    table[row["mask"]] = [row[column] for column in COUNTS]
                found = audit_counts(table, len(letters))
                yield pd.DataFrame({
                    "part": name, "filter_order": np.repeat(orders, len(letters)),
                    "step": np.tile(np.arange(1, len(letters) + 1), len(orders)),
                    **{measure: found[measure].ravel() for measure in MEASURES}})

    return counts.mapInPandas(figures, "part string, filter_order string, step int, "
                              + ", ".join(f"{measure} long" for measure in MEASURES))


def text_filters(documents: DataFrame, key: str = "doc_id", text: str = "text") -> tuple[DataFrame, dict[str, Column]]:
    """Five failure conditions of whole texts, and the documents with what they need.

    A: under 200 words; B: fewer than half of the words differ; C: over 2 % capital
    letters A-Z; D: holds one of ``#$%&*|``; E: the same text stands in a row with a smaller
    key. Words are separated by ASCII white space; null texts count as empty. Only the
    texts' digests are compared, and only the first key of each is looked up again, so
    a text that a third of all rows share gathers nowhere. The texts are read once.
    """
    content = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(content, r"[\x20\x09-\x0D]+"), lambda word: word != "")
    capitals = F.length(content) - F.length(F.translate(content, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    read = (documents.withColumn("_words", words).select(
        *[documents[c] for c in documents.columns if c != text], F.sha2(content, 256).alias("_digest"),
        (F.size("_words") < 200).alias("_short"),
        (100 * F.size(F.array_distinct("_words")) < 50 * F.size("_words")).alias("_repetitive"),
        (100 * capitals > 2 * F.length(content)).alias("_capitals"),
        content.rlike(r"[#$%&*|]").alias("_signs")).checkpoint())
    firsts = read.groupBy("_digest").agg(F.min(key).alias("_first"))
    judged = read.join(firsts.withColumnRenamed("_digest", "_same"),
                       (F.col("_digest") == F.col("_same")) & (F.col(key) == F.col("_first")), "left")
    return judged, {"A": F.col("_short"), "B": F.col("_repetitive"), "C": F.col("_capitals"), "D": F.col("_signs"),
                    "E": F.col(key).isNotNull() & F.col("_first").isNull()}
