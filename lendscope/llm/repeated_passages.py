"""Removes passages that the corpus already holds.

A window of consecutive words is removed if the same words also start earlier: in a
document with a smaller key, or earlier in the same one. Documents are dealt into groups of
bounded size, and the windows are found without comparing documents with each other:

1. Every word is written as one letter of 256, and eight letters in a row are a phrase. Of the phrases
   in a window the one with the smallest hash is its anchor, so equal windows have equal
   anchors. Phrases that anchor two places of the corpus are confirmed as recurring.
2. The recurring phrases that a group holds are compiled into Aho-Corasick automata, and
   the group's texts stream through them, which locates every occurrence. Only windows whose anchor recurs can
   have a twin; these are told apart by 96 bits of hash over their words, and the
   first place of each is kept by partial aggregation, however many places share it.
3. Each document then loses the windows located in it, but for those that start first there.

A text meets only phrases of its own group, so the work grows as the corpus does.
Word and window hashes are not made to withstand texts designed to collide.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Words in a phrase, each one byte of a 64-bit number.
PHRASE = 8

#: Phrases in one automaton, at about 240 bytes each.
AUTOMATON_PHRASES = 1_000_000

#: Bytes of text in a group of documents, on average.
GROUP_BYTES = 1 << 23

#: Bytes of text hashed at a time.
SLICE = 1 << 22

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

#: A random number for each byte, none for white space.
_BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * ~_IS_SPACE
_STEP = np.uint64(0x9E3779B97F4A7C15)

FOUND_SCHEMA = "first long, second int, length int, doc long, start int"
_FOUND = pa.schema([("first", pa.int64()), ("second", pa.int32()), ("length", pa.int32()), ("doc", pa.int64()),
                    ("start", pa.int32())])


def mix(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def _hash_slice(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start of each word in bytes that end with white space, and its hash."""
    space = _IS_SPACE[data]
    starts = np.flatnonzero(~space & np.append(True, space[:-1]))
    if not len(starts):
        return starts, np.zeros(0, np.uint64)
    lengths = np.diff(np.append(starts, len(data)))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), _STEP))
    return starts, mix(np.add.reduceat(_BYTE_VALUES[data[starts[0]:]] * powers[place], starts - starts[0]))


def hash_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of the texts, and the number of the text it is in."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
    starts, hashes, at = [], [], 0
    while at < len(data):
        end = min(at + SLICE, len(data))
        while not _IS_SPACE[data[end - 1]]:  # go on to the end of the word
            gap = np.flatnonzero(_IS_SPACE[data[end:end + SLICE]])
            end += int(gap[0]) + 1 if len(gap) else min(SLICE, len(data) - end)
        found = _hash_slice(data[at:end])
        starts.append(found[0] + at)
        hashes.append(found[1])
        at = end
    ends = np.cumsum([len(text) + 1 for text in texts])
    return np.concatenate(hashes), np.searchsorted(ends, np.concatenate(starts), side="right")


def _slide(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over each run of ``width`` values."""
    size = 1
    while 2 * size <= width:
        values, size = pick(values[:-size], values[size:]), 2 * size
    return pick(values[:len(values) - (width - size)], values[width - size:]) if size < width else values


class Windows:
    """The windows of a few texts, with their phrases."""

    def __init__(self, texts: list[bytes], width: int):
        self.width = width
        self.words, self.text_of = hash_words(texts)
        self.letters = (self.words >> np.uint64(56)).astype(np.uint8)
        self.phrases = self.letters.astype(np.uint64)
        for size in (1, 2, 4):
            self.phrases = self.phrases[:-size] | self.phrases[size:] << np.uint64(8 * size)
        self.order = mix(self.phrases) | np.uint64(1)
        #: Whether the window at each word lies within one text.
        self.whole = self.text_of[:max(len(self.words) - width + 1, 0)] == self.text_of[width - 1:]

    def anchors(self) -> np.ndarray:
        """Phrases that are the smallest of a window."""
        span = self.width - PHRASE + 1
        if not self.whole.any():
            return self.phrases[:0]
        least = np.where(self.whole, _slide(self.order, span, np.minimum), 0)
        edge = np.zeros(span - 1, np.uint64)
        return self.phrases[_slide(np.concatenate([edge, least, edge]), span, np.maximum) == self.order]

    def anchored_at(self, places: np.ndarray) -> np.ndarray:
        """First words of the windows whose smallest phrase starts at one of ``places``."""
        if not self.whole.any() or not len(places):
            return np.zeros(0, np.int64)
        marked = self.order.copy()
        marked[places] ^= np.uint64(1)
        least = _slide(marked, self.width - PHRASE + 1, np.minimum)
        return np.flatnonzero(self.whole & (least & np.uint64(1) == 0))

    def keys(self, base: int) -> np.ndarray:
        """A hash of the words of every window, in their order."""
        done, total, rest = 0, None, self.words * np.uint64(base)
        size = 1
        while size <= self.width:
            if self.width & size:
                part = rest[done:]
                total = part if total is None else (
                    total[:len(part)] * np.uint64(pow(base, size, 1 << 64)) + part[:len(total)])
                done += size
            rest = rest[:-size] * np.uint64(pow(base, size, 1 << 64)) + rest[size:]
            size *= 2
        return mix(total[:len(self.whole)])


def _texts(column: pa.ChunkedArray) -> list[bytes]:
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def _slices(texts: list[bytes]) -> Iterator[tuple[int, list[bytes]]]:
    """The texts in runs of about ``SLICE`` bytes, each with the number of its first text."""
    start = size = 0
    for end, text in enumerate(texts, 1):
        size += len(text)
        if size >= SLICE or end == len(texts):
            yield start, texts[start:end]
            start, size = end, 0


def _group_of(doc: str, groups: int) -> Column:
    return F.pmod(F.xxhash64(doc), F.lit(groups)).cast("int")


def grouped_documents(documents: DataFrame, key: str, text: str) -> tuple[DataFrame, int]:
    """Documents with the number of their group (``_group``) and their key as ``_doc``, and how many groups there are."""
    size = documents.agg(F.sum(F.octet_length(text).cast("long"))).first()[0] or 0
    groups = size // GROUP_BYTES + 1
    docs = documents.select(F.col(key).cast("long").alias("_doc"), F.col(key).alias("_key"), F.col(text).alias("_text"))
    # Documents without a key are dealt by their text, so that they don't all meet in one group.
    number = F.when(F.col("_doc").isNotNull(), _group_of("_doc", groups)).otherwise(_group_of("_text", groups))
    return docs.select(number.alias("_group"), "_doc", "_key", "_text"), groups


def recurring_phrases(grouped: DataFrame, width: int) -> DataFrame:
    """For each group its phrases that anchor windows in more than one place of the corpus."""
    def count(group: pa.Table) -> pa.Table:
        anchors = [Windows(texts, width).anchors() for _, texts in _slices(_texts(group["_text"]))]
        phrases, places = np.unique(np.concatenate(anchors), return_counts=True)
        number = np.full(len(phrases), group["_group"][0].as_py(), np.int32)
        return pa.table({"_group": number, "phrase": phrases.view(np.int64), "places": places})

    counted = grouped.groupBy("_group").applyInArrow(count, "_group int, phrase long, places long")
    everywhere = F.sum("places").over(Window.partitionBy("phrase"))
    return counted.withColumn("_everywhere", everywhere).where("_everywhere > 1").select("_group", "phrase")


def compile_phrases(phrases: np.ndarray) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    letters = phrases.tobytes().decode("latin-1")
    for start in range(0, len(letters), PHRASE):
        automaton.add_word(letters[start:start + PHRASE])
    automaton.make_automaton()
    return automaton


def locate(windows: Windows, automata: list[ahocorasick.Automaton]) -> np.ndarray:
    """First words of the windows that a phrase of the automata anchors."""
    if len(windows.words) < windows.width:
        return np.zeros(0, np.int64)
    letters = windows.letters.tobytes().decode("latin-1")
    ends = [np.fromiter((end for end, _ in automaton.iter(letters)), np.int64) for automaton in automata]
    return windows.anchored_at(np.concatenate([np.zeros(0, np.int64), *ends]) - PHRASE + 1)


def _found_rows(keys: np.ndarray, windows: Windows, starts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One row for each different window of a text, and one for each run of located windows."""
    text = windows.text_of[starts]
    place = (starts - np.searchsorted(windows.text_of, text)).astype(np.int32)
    first, second = windows.keys(0xD6E8FEB86659FD93)[starts], windows.keys(0xA0761D6478BD642F)[starts]
    _, earliest = np.unique(first + text.astype(np.uint64) * _STEP, return_index=True)
    yield pa.RecordBatch.from_arrays([
        first[earliest].view(np.int64), (second[earliest] >> np.uint64(32)).astype(np.uint32).view(np.int32),
        np.zeros(len(earliest), np.int32), keys[text[earliest]], place[earliest]], schema=_FOUND)
    opens = np.append(True, (np.diff(starts) != 1) | (np.diff(text) != 0))
    runs = np.flatnonzero(opens)
    lengths = np.diff(np.append(runs, len(starts))).astype(np.int32)
    yield pa.RecordBatch.from_arrays([keys[text[runs]], place[runs], lengths, keys[text[runs]], place[runs]],
                                     schema=_FOUND)


def find_windows(grouped: DataFrame, phrases: DataFrame, width: int, automaton_phrases: int) -> DataFrame:
    """Windows anchored by a recurring phrase (``length`` 0), and the runs they form in each document."""
    def find(group: pa.Table, recurring: pa.Table) -> pa.Table:
        group = group.filter(group["_doc"].is_valid())
        own = recurring["phrase"].to_numpy()
        automata = [compile_phrases(own[at:at + automaton_phrases]) for at in range(0, len(own), automaton_phrases)]
        keys, found = group["_doc"].to_numpy(), []
        for first, texts in _slices(_texts(group["_text"])) if automata else ():
            windows = Windows(texts, width)
            starts = locate(windows, automata)
            if len(starts):
                found += _found_rows(keys[first:first + len(texts)], windows, starts)
        return pa.Table.from_batches(found, _FOUND)

    return grouped.groupBy("_group").cogroup(phrases.groupBy("_group")).applyInArrow(find, FOUND_SCHEMA)


def kept_words(text: bytes, firsts: np.ndarray, runs: np.ndarray, lengths: np.ndarray,
               width: int) -> tuple[int, int, bytes]:
    """Words, removed words and the words left of a text.

    The windows of the runs go, except those that start first in this text.
    """
    words = text.split()
    repeated = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(repeated, runs, 1)
    np.add.at(repeated, runs + lengths, -1)
    repeated = np.cumsum(repeated) > 0
    repeated[firsts] = False
    starts = np.flatnonzero(repeated)
    change = np.zeros(len(words) + width + 1, dtype=np.int64)
    change[starts] += 1
    change[starts + width] -= 1
    kept = np.flatnonzero(np.cumsum(change)[:len(words)] == 0)
    return len(words), len(words) - len(kept), b" ".join([words[place] for place in kept])


def drop_repeated_passages(documents: DataFrame, width: int = 20, key: str = "doc_id", text: str = "text",
                           automaton_phrases: int = AUTOMATON_PHRASES) -> DataFrame:
    """Each document without the windows of ``width`` words that start earlier in the corpus.

    Returns ``key``, ``n_words``, ``n_removed`` and ``text``, the words left, joined by
    one space. Words are separated by ASCII white space and compared exactly. Windows are judged
    on the texts as given, not on what is left of them. Null texts count as empty. ``key``
    should be unique: rows with the same key and text are treated alike, and rows with a null key
    stay whole. No documents give no rows. A text of any length is read whole, in slices.
    """
    if width < PHRASE:
        raise ValueError(f"a passage has at least {PHRASE} words")
    grouped, groups = grouped_documents(documents, key, text)
    found = find_windows(grouped, recurring_phrases(grouped, width), width, automaton_phrases)
    places = (found.groupBy("first", "second", "length")
              .agg(F.min("doc").alias("_doc"), F.min_by("start", "doc").alias("start"))
              .select(_group_of("_doc", groups).alias("_group"), "_doc", "start", "length"))

    def keep(group: pa.Table, places: pa.Table) -> pa.Table:
        order = np.argsort(places["_doc"].to_numpy(), kind="stable")
        doc, start, length = (places[name].to_numpy()[order] for name in ("_doc", "start", "length"))
        keys = group["_doc"].fill_null(0).to_numpy()
        begin = np.searchsorted(doc, keys)
        end = np.where(group["_doc"].is_valid().to_numpy(), np.searchsorted(doc, keys, side="right"), begin)
        kept = []
        for value, first, last in zip(_texts(group["_text"]), begin, end, strict=True):
            starts, lengths = start[first:last], length[first:last]
            is_run = lengths > 0
            kept.append(kept_words(value, starts[~is_run], starts[is_run], lengths[is_run], width))
        n_words, n_removed, left = zip(*kept, strict=True) if kept else ((), (), ())
        return pa.table([group["_key"], pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                         pa.array(left, pa.binary()).cast(pa.string())], [key, "n_words", "n_removed", "text"])

    schema = f"`{key}` {documents.schema[key].dataType.simpleString()}, n_words long, n_removed long, text string"
    return grouped.groupBy("_group").cogroup(places.groupBy("_group")).applyInArrow(keep, schema)
