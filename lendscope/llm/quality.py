"""Text quality from how well good and bad text predict a document.

Two zstandard dictionaries are built, one from good and one from bad labelled
text. A document is compressed with both, window by window; the difference of the
compressed sizes, divided by the size of the text, is turned into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.llm.calibration import fit_logistic
from lendscope.llm.sampling import sample_keys

#: Bytes compressed at a time, so that the dictionaries keep counting in long texts.
WINDOW = 2048
DICTIONARY_BYTES = 112 << 10
LEVEL = 3

#: Characters in the samples that whole texts are cut into for the dictionaries.
SAMPLE_CHARS = 1000


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries of bad and good text, and the slope and offset of the calibration."""

    bad: bytes
    good: bytes
    slope: float = 0.0
    offset: float = 0.0

    def size_difference(self, text: str) -> float:
        """Compressed size with the bad dictionary less that with the good one, per byte."""
        data = text.encode()
        if not data or not self.bad or not self.good:
            return 0.0
        bad, good = _compressors(self.bad, self.good)
        windows = [data[start:start + WINDOW] for start in range(0, len(data), WINDOW)]
        return sum(len(bad(window)) - len(good(window)) for window in windows) / len(data)


@lru_cache(maxsize=8)
def _compressors(*dictionaries: bytes) -> list:
    compressors = []
    for content in dictionaries:
        dictionary = zstandard.ZstdCompressionDict(content)
        dictionary.precompute_compress(level=LEVEL)
        compressors.append(zstandard.ZstdCompressor(
            level=LEVEL, dict_data=dictionary, write_content_size=False, write_checksum=False,
            write_dict_id=False).compress)
    return compressors


def build_dictionary(samples: list[bytes]) -> bytes:
    """A zstandard dictionary; with too little text to train one, the text itself."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:]


def size_difference(text: Column, model: QualityModel) -> Column:
    """The raw output of the model for each text; null counts as empty."""
    @F.pandas_udf("double")
    def difference(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([model.size_difference(text) for text in texts], dtype=float)

    return difference(F.coalesce(text, F.lit("")))


def quality_score(text: Column, model: QualityModel) -> Column:
    """Probability of good quality; null and empty texts get the share of good rows at raw 0."""
    raw = size_difference(text, model)
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-(raw * model.slope + model.offset)))


def fit(documents: DataFrame, labelled: DataFrame, label: str = "quality", key: str = "doc_id",
        per_class: int = 4000) -> QualityModel:
    """Learn from at most ``per_class`` documents of each class (0 bad, 1 good).

    ``labelled`` holds the keys and labels to learn from; other labels are ignored.
    Half of the sample makes the dictionaries, the other half the calibration. If a
    class is missing, every text gets the same score; with no labels it is 0.5.
    """
    chosen = sample_keys(labelled.where(F.col(label).isin(0, 1)), key, label, per_class).checkpoint()
    texts = documents.select(F.col(key), F.coalesce("text", F.lit("")).alias("text"))
    learning = texts.join(F.broadcast(chosen), key)

    texts_to_cut = (learning.where((F.col("part") % 2 == 1) & (F.col("text") != ""))
                    .select(label, key, "text").toPandas().sort_values(key))
    bad, good = (build_dictionary([text[start:start + SAMPLE_CHARS].encode()
                                   for text in texts_to_cut.loc[texts_to_cut[label] == value, "text"]
                                   for start in range(0, len(text), SAMPLE_CHARS)]) for value in (0, 1))
    model = QualityModel(bad, good)
    held_back = learning.where(F.col("part") % 2 == 0).select(
        size_difference(F.col("text"), model).alias("raw"), F.col(label).alias("label"),
        "weight").toPandas()
    (slope,), offset = fit_logistic(held_back[["raw"]].to_numpy(float), held_back["label"].to_numpy(float),
                                 held_back["weight"].to_numpy(float))
    return QualityModel(bad, good, float(slope), offset)

