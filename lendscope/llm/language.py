"""Language identification by sparse multinomial logistic regression.

Texts become TF-IDF vectors of hashed character n-grams. The weights are trained
with follow-the-regularised-leader, whose elastic-net penalty leaves most of them
at zero, and a temperature fitted on held-back rows calibrates the probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.llm.sampling import sample_keys

UNDETERMINED = "und"
PREDICTION_SCHEMA = "lang_pred string, score double"

#: Hash buckets of the n-grams, and their longest length.
DIMENSIONS = 1 << 15
LONGEST = 3


@cache
def _letters_only() -> np.ndarray:
    """Each code of the basic plane, with signs, digits and white space as one blank."""
    return np.array([code if chr(code).isalpha() else 32 for code in range(1 << 16)], dtype=np.uint32)


def ngram_frequencies(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of the whole lower-cased text, and the logarithm of 1 + their counts."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), dtype="<u4")
    codes = np.where(codes < 1 << 16, _letters_only()[codes & 0xFFFF], codes)
    hashes, grams = codes, [codes]
    for length in range(2, LONGEST + 1):
        hashes = hashes[:-1] * np.uint32(0x01000193) ^ codes[length - 1:]
        grams.append(hashes)
    mixed = np.concatenate(grams) * np.uint32(0x9E3779B1)
    counts = np.bincount(mixed >> np.uint32(17), minlength=DIMENSIONS)
    found = np.flatnonzero(counts)
    return found, np.log1p(counts[found])


@dataclass
class LanguageModel:
    """Weights of each n-gram (rows) for each language (columns)."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def margins(self, found: np.ndarray, frequencies: np.ndarray) -> np.ndarray:
        vector = frequencies * self.idf[found]
        return vector @ self.weights[found] / np.linalg.norm(vector) + self.bias

    def predict(self, text: str) -> tuple[str, float]:
        """The likeliest language and its probability."""
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        chances = softmax(self.margins(*ngram_frequencies(text)) / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def softmax(margins: np.ndarray) -> np.ndarray:
    raised = np.exp(margins - margins.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


def predicted_language(text: Column, model: LanguageModel) -> Column:
    """Struct of the language and its probability.

    Null texts and texts without a letter are ``und`` with probability 0.
    """
    @F.pandas_udf(PREDICTION_SCHEMA)
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([model.predict(text) for text in texts],
                               columns=["lang_pred", "score"])

    return predict(F.coalesce(text, F.lit("")))


def train(rows: list[tuple[np.ndarray, np.ndarray, int]], classes: int, passes: int = 5,
          rate: float = 0.5, smoothing: float = 1.0, l1: float = 0.02,
          l2: float = 0.01) -> tuple[np.ndarray, np.ndarray]:
    """Follow the regularised leader over (n-grams, unit weights, class) rows.

    Returns the weights and the bias; the bias carries no penalty.
    """
    gradient_sums = np.zeros((DIMENSIONS + 1, classes))
    squares = np.zeros((DIMENSIONS + 1, classes))

    def solve(part: np.ndarray, penalty: np.ndarray) -> np.ndarray:
        sums, spread = gradient_sums[part], np.sqrt(squares[part])
        shrunk = np.sign(sums) * np.maximum(np.abs(sums) - l1 * penalty, 0)
        return -shrunk / ((smoothing + spread) / rate + l2 * penalty)

    for _ in range(passes):
        for found, vector, target in rows:
            part, values = np.append(found, DIMENSIONS), np.append(vector, 1.0)
            penalty = np.append(np.ones(len(found)), 0.0)[:, None]
            weights = solve(part, penalty)
            error = softmax(values @ weights)
            error[target] -= 1
            gradient = values[:, None] * error
            before = np.sqrt(squares[part])
            squares[part] += gradient ** 2
            change = (np.sqrt(squares[part]) - before) / rate
            gradient_sums[part] += gradient - change * weights
    every = np.arange(DIMENSIONS + 1)
    solved = solve(every, np.append(np.ones(DIMENSIONS), 0.0)[:, None])
    return solved[:-1], solved[-1]


def fit_temperature(margins: np.ndarray, targets: np.ndarray) -> float:
    """The temperature of least log loss, between 1/20 and 20."""
    if not len(targets):
        return 1.0
    candidates = np.exp(np.linspace(-3, 3, 121))
    losses = [-np.log(softmax(margins / t)[np.arange(len(targets)), targets] + 1e-12).mean()
              for t in candidates]
    return float(candidates[int(np.argmin(losses))])


def fit(documents: DataFrame, labelled: DataFrame, label: str = "lang", key: str = "doc_id",
        per_class: int = 500) -> LanguageModel:
    """Learn from the whole texts of at most ``per_class`` documents of each language.

    ``labelled`` holds the keys and languages to learn from. Every fifth sampled row
    is held back for the temperature. With no labels every text is ``und``.
    """
    chosen = sample_keys(labelled, key, label, per_class).checkpoint()

    @F.pandas_udf("ngrams binary, frequencies binary")
    def featurise(texts: pd.Series) -> pd.DataFrame:
        found = [ngram_frequencies(text) for text in texts]
        return pd.DataFrame({"ngrams": [n.astype("<u2").tobytes() for n, _ in found],
                             "frequencies": [f.astype("<f4").tobytes() for _, f in found]})

    rows = (documents.select(F.col(key), F.coalesce("text", F.lit("")).alias("text"))
            .where(F.col("text").rlike(r"\p{L}"))
            .join(F.broadcast(chosen), key)
            .select(key, label, "part", featurise("text").alias("found"))
            .select(key, label, "part", "found.*").toPandas().sort_values(["part", key]))
    languages = sorted(rows[label].unique())
    found = [np.frombuffer(value, "<u2").astype(np.int64) for value in rows["ngrams"]]
    frequencies = [np.frombuffer(value, "<f4").astype(float) for value in rows["frequencies"]]
    targets = np.array([languages.index(value) for value in rows[label]], dtype=int)
    with_ngram = np.bincount(np.concatenate([*found, np.zeros(0, int)]), minlength=DIMENSIONS)
    idf = np.log((1 + len(rows)) / (1 + with_ngram)) + 0.1
    vectors = [f * idf[n] for n, f in zip(found, frequencies, strict=True)]
    units = [v / np.linalg.norm(v) for v in vectors]
    held_back = (rows["part"] % 5 == 0).to_numpy()
    weights, bias = train([(n, u, t) for n, u, t, back in zip(found, units, targets, held_back, strict=True)
                           if not back], len(languages)) if languages else (np.zeros((DIMENSIONS, 0)), np.zeros(0))
    model = LanguageModel(languages, idf, weights, bias)
    back = np.flatnonzero(held_back)
    if len(back):
        margins = np.array([model.margins(found[row], frequencies[row]) for row in back])
        model.temperature = fit_temperature(margins, targets[back])
    return model
