"""Near duplicates by SimHash fingerprints and multi-index hashing.

Two 64-bit fingerprints within 4 bits of each other differ by at most 2 bits in
one 32-bit half or by at most 1 in the other. Their balls of radius 1 in that half
then share a point. Each fingerprint is listed under every point of its two balls,
and fingerprints that meet under a point are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.llm.components import connected_components

BITS = 64
SEED = 42

#: The largest distance for which the balls of two near fingerprints always meet.
MAX_DISTANCE = 5

_HALF = np.uint64(32)
#: The changes that lead to each point of a ball: none, or one bit of the half.
_CHANGES = np.array([0, *(1 << bit for bit in range(32))], dtype=np.uint64)


def fingerprint(text: str, shingle: int) -> int:
    """SimHash of a text's word shingles, repeats included; 0 without words."""
    words = text.encode().lower().split()
    if not words:
        return 0
    joined, width = b" ".join(words), min(shingle, len(words))
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths)[:len(words) - width + 1].tolist()
    parts = map(joined.__getitem__, map(slice, starts, ends[width - 1:].tolist()))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, parts, repeat(SEED)), dtype=">u8", count=len(starts))
    set_bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS).sum(axis=0)
    return int.from_bytes(np.packbits(2 * set_bits > len(hashes)).tobytes(), "big")


def text_fingerprint(text: Column, shingle: int) -> Column:
    """The fingerprint of each text as a signed 64-bit number; null counts as empty."""
    @F.pandas_udf("long")
    def prints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            found = np.array([fingerprint(text, shingle) for text in texts], dtype=np.uint64)
            yield pd.Series(found.view(np.int64))

    return prints(F.coalesce(text, F.lit("")))


def _list_points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each fingerprint under every point of its balls; the sign tells the halves apart."""
    for batch in batches:
        prints = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
        for start in range(0, len(prints), 10_000):
            part = prints[start:start + 10_000, None]
            high = (part >> _HALF ^ _CHANGES).view(np.int64)
            low = -1 - (part & np.uint64(0xFFFFFFFF) ^ _CHANGES).view(np.int64)
            points = np.concatenate([high, low], axis=1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(points.ravel()), pa.array(np.repeat(part.view(np.int64), points.shape[1]))],
                ["point", "print"])


def _link_near(prints: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that join all prints within ``distance`` of each other, one for each reached print.

    Each print is compared with those not reached yet, which soon leaves few in a
    dense group.
    """
    links, rest = [], np.unique(prints)
    while len(rest):
        start, rest, reached = rest[0], rest[1:], [rest[0]]
        while reached and len(rest):
            near = np.bitwise_count(rest ^ reached.pop()) <= distance
            found = rest[near]
            reached += found.tolist()
            links += zip(repeat(start), found, strict=False)
            rest = rest[~near]
    return links


def near_links(prints: DataFrame, distance: int) -> DataFrame:
    """Pairs of fingerprints that connect all those within ``distance`` bits of each other."""
    if not 0 <= distance <= MAX_DISTANCE:
        raise ValueError(f"distance must be from 0 to {MAX_DISTANCE}")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept_points, kept_prints = np.zeros(0, np.int64), np.zeros(0, np.int64)

        def linked(points: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
            edges = np.flatnonzero(np.diff(points, prepend=points[:1] - 1, append=points[-1:] + 1))
            large = np.flatnonzero(np.diff(edges) > 1)
            links = [link for group in large
                     for link in _link_near(values[edges[group]:edges[group + 1]].view(np.uint64), distance)]
            ends = np.array(links, dtype=np.uint64).reshape(-1, 2).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])

        for batch in batches:
            points, values = (column.to_numpy(zero_copy_only=False) for column in batch.columns)
            if not len(points):
                continue
            points, values = np.append(kept_points, points), np.append(kept_prints, values)
            # The last point may go on in the next batch.
            last = np.searchsorted(points, points[-1])
            kept_points, kept_prints = points[last:], values[last:]
            yield linked(points[:last], values[:last])
        yield linked(kept_points, kept_prints)

    return (prints.mapInArrow(_list_points, "point long, print long")
            .repartition("point").sortWithinPartitions("point")
            .mapInArrow(compare, "a long, b long").distinct())


def near_groups(documents: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4,
                distance: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``distance`` bits.

    Returns ``key``, fingerprint (16 hex digits) and component_id, the smallest key in
    the group. Null, empty and blank texts have fingerprint 0 and are linked like others.
    """
    printed = documents.select(key, text_fingerprint(F.col(text), shingle).alias("print")).checkpoint()
    smallest = printed.groupBy("print").agg(F.min(key).alias("first")).checkpoint()
    groups = connected_components(near_links(smallest.select("print"), distance))
    # Prints without a link are groups of their own.
    grouped = (smallest.join(groups.withColumnRenamed("node", "print"), "print", "left")
               .withColumn("component", F.coalesce("component", "print")).checkpoint())
    first = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    of_print = grouped.join(first, "component").select("print", "component_id")
    return printed.join(of_print, "print").select(
        key, F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_copies(documents: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4,
                     distance: int = 4) -> DataFrame:
    """The document with the smallest key of each group of near copies, with all its columns.

    Rows that share a key stay or go together, so keys should be unique. Rows with a
    null key stay.
    """
    groups = near_groups(documents, key, text, shingle, distance)
    gone = (groups.groupBy(F.col(key).alias("_key"))
            .agg(F.max(F.col(key) == F.col("component_id")).alias("_first"))
            .where(~F.col("_first")).select("_key").checkpoint())
    return documents.join(gone, documents[key] == gone["_key"], "left_anti")
