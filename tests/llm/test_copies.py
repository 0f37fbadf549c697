"""Exact and near duplicates against brute force."""

import random
import re

import pytest
import xxhash

from lendscope.llm import exact_dedup, simhash
from lendscope.llm.components import connected_components
from lendscope.llm.queries import prepare

# Made-up documents: copies that differ in case, nulls, blanks and repeated rows.
ROWS = [(1, "Same Text", 0), (5, "same text", 0), (3, "SAME TEXT", 0), (4, "É", 0), (6, "é", 0), (7, None, 0),
        (8, "", 0), (9, " ", 0), (9, " ", 0), (10, "x" * 100_000, 0)]
SCHEMA = "doc_id long, text string, kept int"


def lowered(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


@pytest.mark.parametrize("capacity", [1, 1 << 20])
def test_exact_copies(spark, capacity):
    prepare(spark)
    found = exact_dedup.find_copies(spark.createDataFrame(ROWS, SCHEMA), capacity=capacity).collect()
    assert len(found) == len(ROWS)
    for row in found:
        text = next(lowered(text) for key, text, _ in ROWS if key == row.doc_id)
        same = [key for key, other, _ in ROWS if lowered(other) == text]
        assert (row.keep_id, row.group_size, row.kept) == (max(same), len(same), row.doc_id == max(same))


def test_texts_with_one_key_are_chained(spark, monkeypatch):
    prepare(spark)
    monkeypatch.setattr(exact_dedup, "KEY_DIGITS", 1)
    batches = exact_dedup.pa.RecordBatch.from_pylist(
        [{"digest": "a1", "data": b"x", "rows": 1, "keep_id": 1}, {"digest": "a2", "data": b"y", "rows": 2, "keep_id": 2},
         {"digest": "a1", "data": b"x", "rows": 1, "keep_id": 7}, {"digest": "b1", "data": b"z", "rows": 1, "keep_id": 3}])
    found = [row for batch in exact_dedup._own_buckets(iter([batches])) for row in batch.to_pylist()]
    assert [(row["digest"], row["group_size"], row["keep_id"]) for row in found] == [
        ("a1", 2, 7), ("a2", 2, 2), ("b1", 1, 3)]


def test_drop_copies_keeps_columns_and_one_row(spark):
    prepare(spark)
    left = exact_dedup.drop_copies(spark.createDataFrame(ROWS, SCHEMA))
    assert left.columns == ["doc_id", "text", "kept"]
    assert sorted(row.doc_id for row in left.collect()) == [4, 5, 6, 8, 9, 10]


def test_drop_copies_computes_each_digest_once(spark):
    prepare(spark)
    left = exact_dedup.drop_copies(spark.createDataFrame(ROWS, SCHEMA))
    # One pass for the texts that occur once, one for those of repeated rows.
    assert left._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 2


def test_directory_is_made_without_python_workers(spark):
    digests = spark.createDataFrame([("00" * 32, 3), ("ff" * 32, 4)], "digest string, bytes long")
    cells, depth = exact_dedup.directory(digests, capacity=5)
    assert "PythonRDD" not in cells._jdf.queryExecution().toRdd().toDebugString()
    half = 1 << depth - 1
    assert {(row.cell, row.bucket) for row in cells.collect()} == {
        (cell, cell // half * half) for cell in range(1 << depth)}


def brute_fingerprint(text, shingle):
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
    parts = [" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(part.encode(), 42) for part in parts]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def brute_groups(prints, distance):
    group = {key: key for key in prints}
    for _ in prints:
        for a in prints:
            near = [b for b in prints if (prints[a] ^ prints[b]).bit_count() <= distance]
            least = min(group[b] for b in near)
            for b in near:
                group[b] = min(group[b], least)
    return group


def test_near_groups(spark):
    prepare(spark)
    rng = random.Random(3)
    base = [" ".join(rng.choices("one two three four five six seven".split(), k=60)) for _ in range(12)]
    texts = [None, "", "\x85", "One two", *base]
    for text in base * 4:
        words = text.split(" ")
        words[rng.randrange(60)] = "changed"
        texts.append(" ".join(words))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row.doc_id: row for row in simhash.near_groups(rows).collect()}
    prints = {key: brute_fingerprint(text, 4) for key, text in enumerate(texts)}
    assert {key: row.fingerprint for key, row in found.items()} == {k: f"{p:016x}" for k, p in prints.items()}
    assert {key: row.component_id for key, row in found.items()} == brute_groups(prints, 4)
    kept = {row.doc_id for row in simhash.drop_near_copies(rows).collect()}
    assert kept == set(brute_groups(prints, 4).values())


def test_near_links_meet_at_every_pair_of_bits(spark):
    prepare(spark)
    rng = random.Random(5)
    pairs = [(start, start ^ sum(1 << bit for bit in rng.sample(range(63), 4)))
             for start in (rng.getrandbits(63) for _ in range(200))]
    prints = spark.createDataFrame([(value,) for pair in pairs for value in pair], "print long")
    links = {frozenset((row.a, row.b)) for row in simhash.near_links(prints, 4).collect()}
    assert {frozenset(pair) for pair in pairs} <= links


def test_components_of_a_chain_and_an_empty_graph(spark):
    prepare(spark)
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 90), (90, 95)], "a long, b long")
    found = {row.node: row.component for row in connected_components(links).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 90: 90, 95: 90, 100: 90}
    assert connected_components(links.limit(0)).count() == 0
