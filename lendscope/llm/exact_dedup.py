"""Exact duplicates by an extendible-hash index on shared files.

The directory maps the leading bits of a text's digest to buckets: it doubles until
no bucket that can be split holds more bytes than its capacity. One task owns the
key range of a bucket, keeps a chain of the different texts for each key, and tells
them apart byte by byte. Copies are merged before they are shuffled, so a text that
fills a third of the table reaches its owner as a few rows. The index is written to
the shared folder, and documents look themselves up in it.
"""

from __future__ import annotations

import hashlib
import math
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lendscope.session import run_folder

#: Bytes of text that a bucket holds before it splits.
BUCKET_BYTES = 32 << 20

#: Most doublings of the directory, which bounds its size; buckets grow beyond it.
MAX_DEPTH = 16

#: Hex digits of the digest that make up the key of a text.
KEY_DIGITS = 8


def normalised(text: str | None) -> bytes:
    """UTF-8 bytes with A-Z in lower case; null counts as empty."""
    return (text or "").encode().lower()


@F.pandas_udf(StringType())
def text_digest(texts: pd.Series) -> pd.Series:
    """SHA-256 of each normalised text in lower-case hex."""
    return pd.Series([hashlib.sha256(normalised(text)).hexdigest() for text in texts], dtype=object)


def _cell(digest: Column, depth: int) -> Column:
    """The leading ``depth`` bits of a digest."""
    key = F.conv(F.substring(digest, 1, KEY_DIGITS), 16, 10).cast("long")
    return F.shiftright(key, 4 * KEY_DIGITS - depth)


def directory(digests: DataFrame, capacity: int) -> tuple[DataFrame, int]:
    """Map each cell of the directory to its bucket, named by the bucket's first cell.

    ``digests`` has ``digest`` and ``bytes``. Also returns the depth of the directory.
    """
    total = digests.agg(F.coalesce(F.sum("bytes"), F.lit(0))).first()[0]
    depth = min(MAX_DEPTH, max(1, math.ceil(math.log2(max(1, total / capacity))) + 2))
    loads = {row["cell"]: row["bytes"] for row in digests.groupBy(_cell(F.col("digest"), depth).alias("cell"))
             .agg(F.sum("bytes").alias("bytes")).collect()}
    buckets, waiting = [], [(0, 1 << depth)]
    while waiting:
        first, end = waiting.pop()
        if end - first > 1 and sum(loads.get(cell, 0) for cell in range(first, end)) > capacity:
            middle = (first + end) // 2
            waiting += [(first, middle), (middle, end)]
        else:
            buckets += [(cell, first) for cell in range(first, end)]
    # From an Arrow table, Spark makes the rows without Python workers.
    cells, owners = (pa.array(column, pa.int64()) for column in zip(*buckets, strict=True))
    return digests.sparkSession.createDataFrame(pa.table({"cell": cells, "bucket": owners})), depth


def _merge_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each different text of a batch, with its rows and largest key."""
    for batch in batches:
        rows, largest = Counter(), {}
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            data = normalised(text)
            rows[data] += 1
            if largest.get(data) is None or key is not None and key > largest[data]:
                largest[data] = key
        yield pa.RecordBatch.from_arrays([
            pa.array([hashlib.sha256(data).hexdigest() for data in rows], pa.string()),
            pa.array(list(rows), pa.binary()), pa.array(list(rows.values()), pa.int64()),
            pa.array([largest[data] for data in rows], pa.int64())], ["digest", "data", "rows", "keep_id"])


def _own_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chain the different texts of each key; rows come in order of their digest."""
    key, chain = None, []

    def entries(finished: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([
            pa.array([entry[0] for entry in finished], pa.string()),
            pa.array([entry[2] for entry in finished], pa.int64()),
            pa.array([entry[3] for entry in finished], pa.int64())], ["digest", "group_size", "keep_id"])

    for batch in batches:
        finished = []
        for digest, data, rows, keep in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if digest[:KEY_DIGITS] != key:
                finished += chain
                key, chain = digest[:KEY_DIGITS], []
            same = next((entry for entry in chain if entry[1] == data), None)
            if same is None:
                chain.append([digest, data, rows, keep])
            else:
                same[2] += rows
                same[3] = keep if same[3] is None or keep is not None and keep > same[3] else same[3]
        yield entries(finished)
    yield entries(chain)


def build_index(documents: DataFrame, digests: DataFrame, key: str, text: str,
                capacity: int = BUCKET_BYTES) -> DataFrame:
    """Write the index of all different texts and return it: digest, group_size, keep_id."""
    cells, depth = directory(digests, capacity)
    merged = documents.select(F.col(key).cast("long"), text).mapInArrow(
        _merge_copies, "digest string, data binary, rows long, keep_id long")
    # The directory has at most 2**MAX_DEPTH cells.
    owned = (merged.withColumn("cell", _cell(F.col("digest"), depth)).join(F.broadcast(cells), "cell")
             .repartition("bucket").sortWithinPartitions("digest")
             .select("digest", "data", "rows", "keep_id")
             .mapInArrow(_own_buckets, "digest string, group_size long, keep_id long"))
    folder = run_folder(documents.sparkSession, "text-index")
    owned.write.parquet(folder)
    return documents.sparkSession.read.parquet(folder)


def find_copies(documents: DataFrame, key: str = "doc_id", text: str = "text",
                capacity: int = BUCKET_BYTES) -> DataFrame:
    """For each document the row that stays of its equal texts.

    Returns ``key``, keep_id, group_size, kept and text_sha256. Texts are equal when
    identical after lower-casing A-Z; null counts as empty. The largest key stays;
    rows that repeat it are all marked as kept. A null key loses to any other.
    """
    digests = documents.select(key, text_digest(text).alias("digest"), F.coalesce(
        F.octet_length(text), F.lit(0)).alias("bytes")).checkpoint()
    index = build_index(documents, digests, key, text, capacity)
    return digests.join(index, "digest").select(
        key, "keep_id", "group_size", F.col(key).eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"))


def drop_copies(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without their exact copies: of equal texts one row with the largest key stays.

    All columns are kept, except one named ``_digest``.
    """
    rows = find_copies(documents, key, text).groupBy(
        F.col(key).alias("_key"), F.col("text_sha256").alias("_digest"), "kept").agg(F.count("*").alias("_rows"))
    changed = rows.where(~F.col("kept") | (F.col("_rows") > 1)).checkpoint()
    digested = documents.withColumn("_digest", text_digest(text))
    # Plain equality would make Spark compute each digest once more, to filter out nulls before the join.
    same = digested[key].eqNullSafe(F.col("_key")) & digested["_digest"].eqNullSafe(changed["_digest"])
    single = digested.join(changed, same, "left_anti")
    repeated = digested.join(changed.where("kept"), same, "left_semi").dropDuplicates([key, "_digest"])
    return single.unionByName(repeated).drop("_digest")
