"""Byte-level BPE by way of a sentencepiece model made from a rank file.

No tokenizer is trained: each entry of the vocabulary becomes a piece whose
bytes are mapped to letters and whose score is its negative rank, so that
sentencepiece merges in rank order. Normalisation is the identity.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import cache
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_pb2

from lendscope.llm.bytelevel import PRE_TOKENS, WordCache

#: Byte b is written as the letter with code 256 + b; none of them is white space.
_LETTERS = {byte: 256 + byte for byte in range(256)}

#: Stands between parts whose bytes are mapped together; no UTF-8 text holds this byte.
_BETWEEN = 0xFF

TOKENS_SCHEMA = "n_tokens long, ids_sha256 string, decoded_sha256 string"


def read_ranks(path: str) -> dict[bytes, int]:
    """Vocabulary of a rank file: base64 bytes and rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def as_letters(token: bytes) -> str:
    return token.decode("latin-1").translate(_LETTERS)


def all_as_letters(parts: list[str]) -> list[str]:
    """The UTF-8 bytes of each part as letters."""
    if not parts:
        return []
    joined = np.frombuffer("\udcff".join(parts).encode("utf-8", "surrogateescape"), np.uint8)
    codes = np.where(joined == _BETWEEN, ord("\n"), joined + np.uint16(256)).astype("<u2")
    return codes.tobytes().decode("utf-16-le").split("\n")


def is_single_word(text: str) -> bool:
    """Whether a text is one space and then signs without white space."""
    return len(text) > 1 and text[0] == " " and text.isprintable() and text.count(" ") == 1


def serialise_model(ranks: dict[bytes, int]) -> tuple[bytes, list[int]]:
    """A sentencepiece BPE model of the vocabulary, and the rank of each piece id."""
    model = model_pb2.ModelProto()
    model.pieces.add(piece="<unk>", score=0.0, type=model_pb2.ModelProto.SentencePiece.UNKNOWN)
    order = sorted(ranks.items(), key=lambda entry: entry[1])
    for token, rank in order:
        model.pieces.add(piece=as_letters(token), score=-float(rank),
                         type=model_pb2.ModelProto.SentencePiece.NORMAL)
    trainer, normalizer = model.trainer_spec, model.normalizer_spec
    trainer.model_type = model_pb2.TrainerSpec.BPE
    trainer.vocab_size = len(model.pieces)
    trainer.unk_id, trainer.bos_id, trainer.eos_id, trainer.pad_id = 0, -1, -1, -1
    normalizer.name = "identity"
    normalizer.add_dummy_prefix = False
    normalizer.remove_extra_whitespaces = False
    normalizer.escape_whitespaces = False
    return model.SerializeToString(), [0, *(rank for _, rank in order)]


class ByteBpe:
    """Encodes texts to ranks and decodes them by the inverse mapping."""

    def __init__(self, ranks: dict[bytes, int]):
        model, piece_ranks = serialise_model(ranks)
        self._pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._piece_ranks = np.array(piece_ranks, dtype="<u4")
        self._ranks = ranks
        self._tokens = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            self._tokens[rank] = token
        #: For each rank, whether its bytes begin with a space, and its decimal digits.
        self._space_led = np.array([token[:1] == b" " for token in self._tokens], dtype=bool)
        self._decimals = list(map(str, range(len(self._tokens))))
        self._words = WordCache(self._encode_words)

    def _encode_parts(self, parts: list[str]) -> tuple[np.ndarray, list[list[int]]]:
        """Ranks of all pre-tokens in a row, and the piece ids of each."""
        encoded = self._pieces.encode(all_as_letters(parts), out_type=int, num_threads=1) if parts else []
        return self._piece_ranks[np.fromiter(chain.from_iterable(encoded), dtype=np.int64)], encoded

    def _encode_words(self, words: list[str]) -> Iterator[bytes]:
        """Packed ranks of each text.

        Single words are split and encoded as one text, in which each begins where a token begins with a space.
        """
        single = list(map(is_single_word, words))
        ranks, _ = self._encode_parts(PRE_TOKENS.findall("".join(
            word for word, alone in zip(words, single, strict=True) if alone)))
        packed = ranks.tobytes()
        bounds = pairwise([*(4 * np.flatnonzero(self._space_led[ranks])).tolist(), len(packed)])
        others = self._encode_texts([word for word, alone in zip(words, single, strict=True) if not alone])
        for alone in single:
            if alone:
                start, end = next(bounds)
                yield packed[start:end]
            else:
                yield next(others)

    def _encode_texts(self, texts: list[str]) -> Iterator[bytes]:
        split = [PRE_TOKENS.findall(text) for text in texts]
        ranks, encoded = self._encode_parts([part for parts in split for part in parts])
        packed = ranks.tobytes()
        start = done = 0
        for parts in split:
            end = start + 4 * sum(map(len, encoded[done:done + len(parts)]))
            yield packed[start:end]
            start, done = end, done + len(parts)

    def encode_packed(self, texts: list[str]) -> list[bytes]:
        """Ranks of each text as little-endian unsigned 32-bit numbers."""
        return self._words.encode(texts)

    def encode(self, text: str) -> list[int]:
        return np.frombuffer(self.encode_packed([text])[0], dtype="<u4").tolist()

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self._tokens.__getitem__, ids))

    def decimals(self, ids: list[int]) -> str:
        """The ids as decimal numbers, joined by commas."""
        return ",".join(map(self._decimals.__getitem__, ids))


@cache
def load(path: str) -> ByteBpe:
    """The encoder of a rank file, made once per Python worker."""
    return ByteBpe(read_ranks(path))


def token_digest(text: Column, rank_file: str) -> Column:
    """Encode and decode each text; null counts as empty.

    Returns a struct: the number of tokens, the SHA-256 of the decimal ids joined
    by commas, and the SHA-256 of the decoded bytes, both in lower-case hex.
    """
    @F.pandas_udf(TOKENS_SCHEMA)
    def digest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        bpe = load(rank_file)
        for texts in batches:
            rows = []
            for packed in bpe.encode_packed(texts.tolist()):
                ids = np.frombuffer(packed, dtype="<u4").tolist()
                rows.append((len(ids), hashlib.sha256(bpe.decimals(ids).encode()).hexdigest(),
                             hashlib.sha256(bpe.decode(ids)).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digest(F.coalesce(text, F.lit("")))


def token_ids(text: Column, rank_file: str) -> Column:
    """The ids of each text as an array; null counts as empty."""
    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = load(rank_file)
        for texts in batches:
            yield pd.Series([np.frombuffer(packed, dtype="<i4")
                             for packed in bpe.encode_packed(texts.tolist())], dtype=object)

    return encode(F.coalesce(text, F.lit("")))


def decoded_text(ids: Column, rank_file: str) -> Column:
    """The bytes that an array of ids stands for; null stays null."""
    @F.pandas_udf("binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = load(rank_file)
        for rows in batches:
            yield pd.Series([None if row is None else bpe.decode(row) for row in rows], dtype=object)

    return decode(ids)
