"""Exact, cached byte-level BPE encoding of whole texts.

Texts are cut at single spaces, where the split pattern always starts a new
pre-token, so the ids of a text are those of its space-led words in a row. Texts with
a space inside or at the end of a run of white space are encoded whole. Most
words repeat, and a bounded cache keeps their ids as packed bytes; new words are
encoded together, once for each batch of texts.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

import numpy as np
import regex

#: Splits a text into pre-tokens: contractions, words, numbers, other signs and
#: white space, each with at most one leading space.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
PRE_TOKENS = regex.compile(SPLIT_PATTERN)

#: Between two white spaces, or after one at the end, a space needn't start a pre-token.
_UNSAFE_SPACE = re.compile(r"\s (?:\s|\Z)")

#: Words kept per Python worker, and the longest word kept.
CACHED_WORDS = 150_000
LONGEST_CACHED = 64

#: Texts are encoded in groups of about so many characters.
GROUP_CHARS = 1_000_000


class WordCache:
    """Ids of texts as little-endian unsigned 32-bit numbers.

    ``encode_words`` takes a list of texts that are safe to encode on their own
    and returns the packed ids of each.
    """

    def __init__(self, encode_words: Callable[[list[str]], Iterable[bytes]],
                 capacity: int = CACHED_WORDS):
        self._encode_words = encode_words
        self._capacity = capacity
        self._known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed ids of each text."""
        packed: list[bytes] = []
        start = size = 0
        for end, text in enumerate(texts, 1):
            size += len(text)
            if size >= GROUP_CHARS or end == len(texts):
                packed += self._encode_group(texts[start:end])
                start, size = end, 0
        return packed

    def _encode_group(self, texts: list[str]) -> list[bytes]:
        known = self._known
        split = [[text] if _UNSAFE_SPACE.search(text) else text.split(" ") for text in texts]
        heads = [words.pop(0) for words in split]
        new = list({word for words in split for word in words if word not in known})
        if len(known) + len(new) > self._capacity:
            known.clear()
            new = list({word for words in split for word in words})
        encoded = iter(self._encode_words([*heads, *(" " + word for word in new)]))
        first = [next(encoded) for _ in heads]
        known.update(zip(new, encoded, strict=True))
        packed = [head + b"".join(map(known.__getitem__, words))
                  for head, words in zip(first, split, strict=True)]
        for word in new:
            if len(word) > LONGEST_CACHED:
                del known[word]
        return packed


def pack(ids: Iterable[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit numbers."""
    return np.fromiter(ids, dtype="<u4").tobytes()
