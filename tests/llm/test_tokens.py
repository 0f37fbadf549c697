"""Encoding, packing and their round trips against the tokenizer libraries."""

import hashlib
import itertools
import os
import random
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lendscope.llm import packing, sentencepiece_bpe
from lendscope.llm.bytelevel import SPLIT_PATTERN
from lendscope.llm.queries import packed_sequences, prepare, tokenizer_file

RANKS = tokenizer_file("byte_bpe_multi_50k.tiktoken")
JSON = tokenizer_file("byte_bpe_50k.json")


def odd_texts(count: int) -> list[str]:
    """Made-up texts of letters, signs and unusual white space."""
    rng, letters = random.Random(7), list("ab'stdlrev 12.,!\n\t  \r   éß你好😀\x00\x1c　_-AZ²")
    return ["", " ", "a" * 5000, "<|endoftext|> x", "it's  two   spaces \n\n x",
            *("".join(rng.choices(letters, k=rng.randrange(30))) for _ in range(count))]


def test_ranks_equal_tiktoken_and_decode_back():
    bpe = sentencepiece_bpe.load(RANKS)
    expected = tiktoken.Encoding("t", pat_str=SPLIT_PATTERN, special_tokens={},
                                 mergeable_ranks=sentencepiece_bpe.read_ranks(RANKS))
    texts = odd_texts(2000)
    for text, packed in zip(texts, bpe.encode_packed(texts), strict=True):
        ids = np.frombuffer(packed, "<u4").tolist()
        assert ids == expected.encode_ordinary(text), repr(text)
        assert bpe.decode(ids) == text.encode()


def test_runs_of_spaces_stay_whole_in_any_vocabulary():
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"  ": 256, b"\n ": 257, b" a": 258, b"   ": 259}
    expected = tiktoken.Encoding("t", pat_str=SPLIT_PATTERN, special_tokens={}, mergeable_ranks=ranks)
    bpe = sentencepiece_bpe.ByteBpe(ranks)
    for text in map("".join, itertools.product("a \n", repeat=6)):
        for tail in ("", text[:3]):
            assert bpe.encode(text + tail) == expected.encode_ordinary(text + tail), repr(text + tail)


def test_new_words_are_encoded_together():
    bpe = sentencepiece_bpe.load(RANKS)
    words = [" ab", " it's", " \xe9t\xe9!?", "ab", " a\nb", " ", " a b", "", " x\u3000", " 12th", " \U0001f600\x00", "\n\n"]
    single = [word for word in words if sentencepiece_bpe.is_single_word(word)]
    assert single == [" ab", " it's", " \xe9t\xe9!?", " 12th"]
    expected = tiktoken.Encoding("t", pat_str=SPLIT_PATTERN, special_tokens={},
                                 mergeable_ranks=sentencepiece_bpe.read_ranks(RANKS))
    found = [np.frombuffer(packed, "<u4").tolist() for packed in bpe._encode_words(words)]
    assert found == [expected.encode_ordinary(word) for word in words]
    assert sentencepiece_bpe.all_as_letters(words[:3]) == [sentencepiece_bpe.as_letters(word.encode()) for word in words[:3]]
    assert bpe.decimals([0, 17, 50_000]) == "0,17,50000"


def test_digests_of_tokens(spark):
    prepare(spark)
    texts = [None, "", "It's  two\nlines ", "no end " * 30_000]
    rows = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "id int, text string")
    digest = sentencepiece_bpe.token_digest(F.col("text"), RANKS)
    found = {row.id: row for row in rows.select("id", digest.alias("t")).select("id", "t.*").collect()}
    expected = tiktoken.Encoding("t", pat_str=SPLIT_PATTERN, special_tokens={},
                                 mergeable_ranks=sentencepiece_bpe.read_ranks(RANKS))
    for i, text in enumerate(texts):
        ids = expected.encode_ordinary(text or "")
        assert found[i].n_tokens == len(ids)
        assert found[i].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert found[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert rows.limit(0).select(digest).count() == 0


def test_file_ids_equal_tokenizers():
    reference = Tokenizer.from_file(JSON)
    reference.encode_special_tokens = True
    texts = odd_texts(1000)
    for text, packed in zip(texts, packing.load(JSON).encode_packed(texts), strict=True):
        expected = reference.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(packed, "<u4").tolist() == expected, repr(text)


def test_packing_encodes_each_text_in_one_go(monkeypatch):
    tokenizer = packing.FileTokenizer(JSON)
    encode, encoded = tokenizer._encoding.encode_ordinary, []
    monkeypatch.setattr(tokenizer._encoding, "encode_ordinary", lambda text: encoded.append(text) or encode(text))
    texts = ["many words that are seldom seen again", "", "two\nlines here"]
    packed = tokenizer.encode_packed(texts)
    assert encoded == texts
    assert [np.frombuffer(ids, "<u4").tolist() for ids in packed] == [encode(text) for text in texts]


def test_arrays_round_trip_in_spark(spark):
    prepare(spark)
    rows = spark.createDataFrame([("ab cd",), (None,), ("",)], "text string")
    ids = rows.select("text", sentencepiece_bpe.token_ids(F.col("text"), RANKS).alias("ids"))
    found = ids.select("text", sentencepiece_bpe.decoded_text(F.col("ids"), RANKS).alias("back")).collect()
    assert [bytes(row.back).decode() for row in found] == [row.text or "" for row in found]


@pytest.mark.parametrize("capacity", [16, 100, 1024])
def test_every_length_is_cut_into_classes(capacity):
    for total in range(3 * capacity):
        lengths = packing.cut_lengths(total, capacity)
        assert sum(lengths) == total
        assert all(0 < length <= capacity for length in lengths)


def test_packing_is_whole_gapless_and_dense(spark):
    prepare(spark)
    texts = [*odd_texts(150), None, "word " * 3000]
    rows = spark.createDataFrame([(i, text, 0) for i, text in enumerate(texts)],
                                 "doc_id long, text string, sequence_id int")
    found = packing.pack_documents(rows, JSON, capacity=64).toPandas()
    tokenizer = packing.load(JSON)
    by_document = found.sort_values("start").groupby("doc_id")
    assert len(by_document) == len(texts)
    for doc_id, pieces in by_document:
        ids = tokenizer.encode_packed([texts[doc_id] or ""])[0] + bytes(4)
        start = 0
        for piece in pieces.itertuples():
            assert piece.start == start and piece.doc_tokens == len(ids) // 4
            start += piece.length
            assert piece.ids == ids[4 * piece.start:4 * start]
        assert start == len(ids) // 4
    for _, pieces in found.sort_values("offset").groupby("sequence_id"):
        assert (pieces.length.cumsum() - pieces.length == pieces.offset).all()
        assert pieces.length.sum() <= 64
    assert 64 * found.sequence_id.nunique() <= 1.05 * found.length.sum() + 64


def test_packed_sequences_have_digests_of_their_ids(spark, tmp_path):
    prepare(spark)
    rows = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    rows.write.parquet(str(tmp_path / "documents.parquet"))
    found = {row.doc_id: row.ids_crc32 for row in packed_sequences(spark, str(tmp_path)).collect() if row.start == 0}
    ids = packing.load(JSON).encode_packed(["some words"])[0]
    first = packing.cut_lengths(len(ids) // 4 + 1, 1024)[0]
    assert found == {1: zlib.crc32((ids + bytes(4))[:4 * first]), 2: zlib.crc32(bytes(4))}


def test_packing_no_documents(spark):
    prepare(spark)
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(empty, JSON).count() == 0


def test_tokenizer_folder_comes_from_the_environment():
    assert os.path.dirname(JSON) == os.environ["TOKENIZER_DIR"].rstrip("/")
