"""Harmonic packing of documents into training sequences.

A class holds pieces of one length, and each of its sequences takes the fixed
number of them that fits. Documents are cut, longest piece first, into lengths
whose multiples leave next to no room in a sequence. Each task numbers the pieces of
every class where it cuts them and stores them once, so token ids are never shuffled;
adding up the tasks' few counts turns these numbers into sequence ids. Only
the pieces that don't fill the last sequence of their class, a number bounded by
the capacity alone, are placed together, best fit first.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lendscope.llm.bytelevel import SPLIT_PATTERN, pack

#: Most rows of bucket counts that every task gets a copy of; more are joined by a shuffle.
SHARED_BUCKETS = 1_000_000

#: Part of a sequence that the pieces of a class may leave empty.
WASTE = 1 / 64


class FileTokenizer:
    """Ids of a byte-level tokenizer file, special strings read as ordinary text."""

    def __init__(self, path: str):
        vocabulary = Tokenizer.from_file(path).get_vocab(with_added_tokens=False)
        byte_of = _byte_letters()
        ranks = {bytes(map(byte_of.__getitem__, token)): rank for token, rank in vocabulary.items()
                 if all(letter in byte_of for letter in token)}
        self._encoding = tiktoken.Encoding("file", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                           special_tokens={})

    def encode_packed(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit numbers.

        Texts are encoded whole: looking up their words one by one takes longer
        than encoding them.
        """
        return [pack(self._encoding.encode_ordinary(text)) for text in texts]


def _byte_letters() -> dict[str, int]:
    """The letter that byte-level tokenizer files write for each byte.

    Printable Latin-1 signs stand for themselves, the others follow from code 256.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@cache
def load(path: str) -> FileTokenizer:
    """The tokenizer of a file, made once per Python worker."""
    return FileTokenizer(path)


@cache
def class_lengths(capacity: int) -> list[int]:
    """For each rest of a document below ``capacity``, the longest class that fits in it."""
    longest, lengths = 0, []
    for length in range(capacity):
        if length and capacity % length <= capacity * WASTE:
            longest = length
        lengths.append(longest)
    return lengths


def cut_lengths(total: int, capacity: int) -> list[int]:
    """Lengths of the pieces of a document: full sequences, then ever shorter classes."""
    lengths, longest = [capacity] * (total // capacity), class_lengths(capacity)
    rest = total % capacity
    while rest:
        lengths.append(longest[rest])
        rest -= longest[rest]
    return lengths


class PieceNumbers:
    """Numbers the pieces of each length within one task, which is a bucket of its own."""

    def __init__(self) -> None:
        self.bucket = TaskContext.get().partitionId()
        self._next: dict[int, int] = defaultdict(int)

    def columns(self, lengths: list[int]) -> list[pa.Array]:
        """The bucket and the number of each piece."""
        numbers = []
        for length in lengths:
            numbers.append(self._next[length])
            self._next[length] += 1
        return [pa.array([self.bucket] * len(numbers), pa.int32()), pa.array(numbers, pa.int64())]


NUMBER_SCHEMA = "_pack_bucket int, _pack_number long"


def _cut_documents(documents: DataFrame, tokenizer_file: str, capacity: int, end_id: int = 0) -> DataFrame:
    """Numbered pieces of each document's ids, closed by ``end_id``; the columns are a key and the text."""
    key = documents.schema[0]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, closing, numbers = load(tokenizer_file), pack([end_id]), PieceNumbers()
        for batch in batches:
            rows, starts, lengths, ids, totals = [], [], [], [], []
            for row, packed in enumerate(tokenizer.encode_packed([t or "" for t in batch.column(1).to_pylist()])):
                whole, start = memoryview(packed + closing), 0
                for length in cut_lengths(len(whole) // 4, capacity):
                    rows.append(row)
                    starts.append(start)
                    lengths.append(length)
                    ids.append(bytes(whole[4 * start:4 * (start + length)]))
                    totals.append(len(whole) // 4)
                    start += length
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(rows, pa.int64())), pa.array(starts, pa.int64()),
                pa.array(lengths, pa.int64()), pa.array(ids, pa.binary()), pa.array(totals, pa.int64()),
                *numbers.columns(lengths)],
                [key.name, "start", "length", "ids", "doc_tokens", "_pack_bucket", "_pack_number"])

    return documents.mapInArrow(cut, f"`{key.name}` {key.dataType.simpleString()}, start long, length long, "
                                     f"ids binary, doc_tokens long, {NUMBER_SCHEMA}")


def _place_rest(capacity: int, sizes: list[int]) -> list[tuple[int, int]]:
    """Sequence and offset of each piece, longest first into the fullest sequence that has room."""
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    places, opened = [(0, 0)] * len(sizes), 0
    for piece in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        size = sizes[piece]
        room = next((r for r in range(size, capacity) if with_room[r]), capacity)
        if room == capacity:
            sequence, opened = opened, opened + 1
        else:
            sequence = with_room[room].pop()
        places[piece] = (sequence, capacity - room)
        with_room[room - size].append(sequence)
    return places


def pack_pieces(pieces: DataFrame, capacity: int, key: str = "doc_id") -> DataFrame:
    """Give each piece a ``sequence_id`` and its ``offset`` there.

    ``pieces`` needs ``key``, ``start`` and ``length`` (1 to ``capacity``); other
    columns stay, except ones named ``sequence_id``, ``offset`` or starting with
    ``_pack``. Sequence ids have no gaps, nor has any sequence. No rows give no rows.
    """
    kept = pieces.drop("sequence_id", "offset")

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = PieceNumbers()
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *numbers.columns(batch.column("length").to_pylist())],
                [*batch.schema.names, "_pack_bucket", "_pack_number"])

    schema = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in kept.schema.fields)
    return _place(kept.mapInArrow(number, f"{schema}, {NUMBER_SCHEMA}"), capacity, key)


def _place(pieces: DataFrame, capacity: int, key: str) -> DataFrame:
    """Sequences and offsets of pieces that are numbered within their length and bucket."""
    per_sequence = F.floor(F.lit(capacity) / F.col("length"))
    numbered = pieces.checkpoint()

    # One row for each class and bucket: at most as many as classes times tasks.
    counts = numbered.groupBy("length", "_pack_bucket").agg(F.count("*").alias("_pack_rows"))
    before = Window.partitionBy("length").orderBy("_pack_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    buckets = counts.select(
        "length", "_pack_bucket",
        F.coalesce(F.sum("_pack_rows").over(before), F.lit(0)).alias("_pack_before"))
    classes = counts.groupBy("length").agg(F.sum("_pack_rows").alias("_pack_total")).select(
        "length", F.floor(F.col("_pack_total") / per_sequence).alias("_pack_full"))
    shorter = Window.orderBy("length").rowsBetween(Window.unboundedPreceding, -1)
    classes = classes.withColumn("_pack_first", F.coalesce(
        F.sum("_pack_full").over(shorter), F.lit(0))).checkpoint()
    full_sequences = classes.agg(F.coalesce(F.sum("_pack_full"), F.lit(0))).first()[0]

    index = F.col("_pack_before") + F.col("_pack_number")
    buckets = buckets.join(classes, "length").checkpoint()
    if buckets.count() <= SHARED_BUCKETS:
        buckets = F.broadcast(buckets)
    placed = (numbered.join(buckets, ["length", "_pack_bucket"])
              .withColumn("_pack_sequence", F.floor(index / per_sequence))
              .withColumn("offset", (index % per_sequence) * F.col("length")))
    columns = [*pieces.drop("_pack_bucket", "_pack_number").columns, "sequence_id", "offset"]
    in_full = F.col("_pack_sequence") < F.col("_pack_full")
    full = placed.where(in_full).withColumn(
        "sequence_id", F.col("_pack_first") + F.col("_pack_sequence")).select(columns)

    rest = placed.where(~in_full).drop("offset")
    kept = [column for column in columns if column not in ("sequence_id", "offset")]
    schema = rest.select(*kept, F.lit(0).cast("long").alias("sequence_id"),
                         F.lit(0).cast("long").alias("offset")).schema

    def place(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", key, "start"], ascending=[False, True, True])
        places = _place_rest(capacity, rows["length"].tolist())
        rows["sequence_id"] = [full_sequences + sequence for sequence, _ in places]
        rows["offset"] = [offset for _, offset in places]
        return rows[columns]

    return full.unionByName(rest.select(kept).groupBy(F.lit("rest")).applyInPandas(place, schema))


def pack_documents(documents: DataFrame, tokenizer_file: str, capacity: int = 1024,
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenise whole documents and pack them; one row for each piece.

    Returns ``key``, start, length, ids (little-endian unsigned 32-bit numbers),
    doc_tokens, sequence_id and offset: a sequence is the ids of its pieces by offset.
    Each document ends with id 0, so null and empty texts take one token. Repeated
    rows are packed as often as they occur.
    """
    return _place(_cut_documents(documents.select(key, text), tokenizer_file, capacity), capacity, key)
