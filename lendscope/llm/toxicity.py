"""Toxicity by the votes of the nearest labelled examples.

Examples and documents are TF-IDF vectors over all terms of the examples, and nearness
is the exact cosine. Votes are weighted by similarity. A second vote is taken over the
terms that tell the two classes apart: it finds one swear word in a long text, whose
other words would hide it. A calibration, fitted on the examples themselves, each left
out of its own votes, weighs both, and the length of the text's vector over the telling
terms, since one chance word says less than several. Texts without a telling term are
judged by the first vote alone. Labelled examples with the very terms of a text outweigh
the calibration.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.calibration import fit_logistic, logistic
from lendscope.llm.sampling import sample_keys

_WORDS = re.compile(r"[^\W\d_]+")

SCORE_SCHEMA = "score double, examples array<long>"

#: How many times commoner a term must be in toxic texts than in clean ones.
MIN_LIFT = 5

#: Examples in a block of the index.
BLOCK = 128

#: The commonest terms, by which examples are put in order before they are cut into blocks.
LEADING = 256

#: Blocks searched first, to learn what the others have to reach.
FIRST_BLOCKS = 2

#: If more than this share of the blocks has to be searched, all are multiplied in one go.
WHOLE_LISTS = 0.3

#: Texts searched together.
TOGETHER = 64

#: From this cosine on, two texts have the same terms in the same proportions.
SAME = 1 - 1e-9

#: Numbers of the terms of a text, and their weights.
Vector = tuple[np.ndarray, np.ndarray]


def known_counts(counts: Counter[str], vocabulary: dict[str, int]) -> tuple[tuple[int, int], ...]:
    """Number and count of each vocabulary term in a text, in order of its number."""
    return tuple(sorted((vocabulary[term], counts[term]) for term in vocabulary.keys() & counts.keys()))


def all_terms(text: str) -> Counter[str]:
    """Each term of a text with its count."""
    return Counter(_WORDS.findall(text.lower()))


def _spans(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All numbers from each start to the end that belongs to it."""
    lengths = ends - starts
    upto = np.cumsum(lengths)
    numbers = np.arange(upto[-1] if len(upto) else 0)
    numbers += np.repeat(starts - upto + lengths, lengths)
    return numbers


class BlockMaxIndex:
    """Exact nearest rows by inner product over sparse rows of non-negative weights.

    Rows with like terms share a block. The leading terms, which many rows have, are kept as a
    table, with the largest weight of each term in each block; all others have posting lists, which
    are short. What the lists give and the largest weights bound the products in a block,
    so that blocks without near rows are passed over. Queries are searched together.
    """

    def __init__(self, rows: list[Vector], terms: int):
        self.size, self.blocks = len(rows), -(-len(rows) // BLOCK)
        leading = np.zeros((len(rows), LEADING))
        for number, (own, weights) in enumerate(rows):
            leading[number, own[own < LEADING]] = weights[own < LEADING]
        self.row_at = self._order(leading)
        self.leading = np.zeros((self.blocks * BLOCK, LEADING))
        self.leading[:self.size] = leading[self.row_at]
        self.block_max = self.leading.reshape(self.blocks, BLOCK, LEADING).max(axis=1)
        place = np.empty(self.size, dtype=np.int32)
        place[self.row_at] = np.arange(self.size)
        term = np.concatenate([*(own for own, _ in rows), np.zeros(0, np.int64)]).astype(np.int64)
        at = np.repeat(place, np.array([len(own) for own, _ in rows], dtype=np.int64))
        order = np.argsort(term * max(self.size, 1) + at, kind="stable")
        order = order[np.searchsorted(term[order], LEADING):]
        self.place = at[order]
        self.weight = np.concatenate([*(weights for _, weights in rows), np.zeros(0)])[order]
        #: Where the list of each term begins, from the first that isn't a leading one.
        self.list_start = np.searchsorted(term[order], np.arange(LEADING, max(terms, LEADING) + 1)).astype(np.int32)

    @staticmethod
    def _order(leading: np.ndarray) -> np.ndarray:
        """Rows by the strongest of their main directions over the leading terms."""
        _, directions = np.linalg.eigh(leading.T @ leading)
        strength = leading @ directions[:, -16:]
        main = np.abs(strength).argmax(axis=1) if len(leading) else np.zeros(0, np.int64)
        return np.lexsort((strength[np.arange(len(leading)), main], main))

    def nearest(self, query: Vector, count: int) -> list[tuple[float, int]]:
        """The ``count`` rows of largest positive product, nearest first, ties to the first row."""
        return self.nearest_of_each([query], count)[0]

    def nearest_of_each(self, queries: list[Vector], count: int) -> list[list[tuple[float, int]]]:
        """The nearest rows of each query."""
        if not self.size:
            return [[] for _ in queries]
        return [near for start in range(0, len(queries), TOGETHER)
                for near in self._search(queries[start:start + TOGETHER], count)]

    def _search(self, queries: list[Vector], count: int) -> Iterator[list[tuple[float, int]]]:
        leading = np.zeros((len(queries), LEADING))
        found = np.empty((len(queries), self.blocks * BLOCK))
        for number, (terms, weights) in enumerate(queries):
            listed = terms >= LEADING
            leading[number, terms[~listed]] = weights[~listed]
            found[number] = self._listed_products(terms[listed] - LEADING, weights[listed])
        in_blocks = found.reshape(len(queries), self.blocks, BLOCK)
        # A margin keeps rounding from passing over a row that ties.
        bounds = in_blocks.max(axis=2) + leading @ self.block_max.T + 1e-9

        def add_leading(chosen: np.ndarray) -> None:
            """Complete the products of each query in its chosen blocks."""
            if chosen.mean() > WHOLE_LISTS:
                products = (leading @ self.leading.T).reshape(in_blocks.shape)
                np.add(in_blocks, products, out=in_blocks, where=chosen[:, :, None])
                return
            for block in np.flatnonzero(chosen.any(axis=0)):
                having = np.flatnonzero(chosen[:, block])
                in_blocks[having, block] += leading[having] @ self.leading[block * BLOCK:(block + 1) * BLOCK].T

        def least() -> np.ndarray:
            """What the nearest rows of each query reach at least: that many groups of rows do."""
            groups = found.reshape(len(queries), 8, -1).max(axis=1)
            if count > groups.shape[1]:
                return np.zeros((len(queries), 1))
            return np.partition(groups, -count, axis=1)[:, -count, None] - 1e-12

        likely = np.zeros(bounds.shape, dtype=bool)
        np.put_along_axis(likely, np.argsort(-bounds, axis=1)[:, :FIRST_BLOCKS], True, axis=1)
        add_leading(likely)
        add_leading((bounds >= least()) & ~likely)
        for products, near_enough in zip(found, (found >= least()) & (found > 0), strict=True):
            places = np.flatnonzero(near_enough)
            near, rows = np.round(products[places], 12), self.row_at[places]
            order = np.lexsort((rows, -near))[:count]
            yield list(zip(near[order].tolist(), rows[order].tolist(), strict=True))

    def _listed_products(self, lists: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """What the terms with posting lists add to the product of each row."""
        starts, ends = self.list_start[lists], self.list_start[lists + 1]
        at = _spans(starts, ends)
        shares = self.weight.take(at)
        shares *= np.repeat(weights, ends - starts)
        return np.bincount(self.place.take(at), shares, self.blocks * BLOCK)


class TermWeights:
    """Turns texts into unit TF-IDF vectors over all terms of the examples."""

    def __init__(self, examples: Iterable[tuple[list[str], np.ndarray]]):
        """``examples`` has the different terms of each example, and their counts."""
        number_of: dict[str, int] = {}
        terms, counts = [], []
        for words, times in examples:
            terms.append(np.array([number_of.setdefault(word, len(number_of)) for word in words], dtype=np.int64))
            counts.append(times)
        frequency = np.bincount(np.concatenate([*terms, np.zeros(0, np.int64)]), minlength=len(number_of))
        place = np.empty(len(number_of), dtype=np.int64)
        place[np.argsort(-frequency, kind="stable")] = np.arange(len(number_of))
        #: Terms are numbered by how many examples have them, the commonest first.
        self.number_of = dict(zip(number_of, place.tolist(), strict=True))
        #: The last weight is that of terms in no example.
        self.idf = np.log((1 + len(terms)) / (1 + np.append(np.sort(frequency)[::-1], 0))) + 1
        self.of_examples = [self._unit(place[own], times) for own, times in zip(terms, counts, strict=True)]

    def _unit(self, terms: np.ndarray, counts: np.ndarray) -> Vector:
        weights = (1 + np.log(counts)) * self.idf[terms]
        return terms, weights / max(np.sqrt(weights @ weights), 1e-300)

    def vector(self, counts: Counter[str]) -> Vector:
        """Term numbers of a text and their weights in its unit vector."""
        unseen = len(self.idf) - 1
        terms = np.fromiter(map(self.number_of.get, counts, repeat(unseen)), np.int64, len(counts))
        return self._unit(terms, np.fromiter(counts.values(), float, len(counts)))


@dataclass
class ToxicityModel:
    """Labelled examples, the terms that tell their classes apart, and the calibration of their votes."""

    weights: TermWeights
    examples: BlockMaxIndex
    keys: list[int]
    labels: list[int]
    vocabulary: dict[str, int]
    idf: np.ndarray
    index: BlockMaxIndex | None = None
    neighbours: int = 15
    slopes: np.ndarray = field(default_factory=lambda: np.zeros(3))
    offset: float = 0.0
    plain_slope: float = 0.0
    plain_offset: float = 0.0
    without_terms: float = 0.5

    def vector(self, counts: tuple[tuple[int, int], ...]) -> tuple[Vector, float]:
        """Unit TF-IDF vector of the counts of telling terms, and its length before."""
        terms = np.array([term for term, _ in counts], dtype=np.int64)
        weights = (1 + np.log([count for _, count in counts])) * self.idf[terms]
        norm = float(np.sqrt(weights @ weights))
        return (terms, weights / (norm or 1.0)), norm

    def vote(self, near: list[tuple[float, int]]) -> float:
        """Share of toxic examples among the near ones, by similarity."""
        total = sum(similarity for similarity, _ in near)
        return sum(s for s, row in near if self.labels[row]) / total if total else 0.0

    def telling_vote(self, counts: tuple[tuple[int, int], ...]) -> tuple[float, float]:
        """Vote of the nearest examples by telling terms, and the length of the text's vector."""
        vector, norm = self.vector(counts)
        return self.vote(self.index.nearest(vector, self.neighbours)), norm

    def score(self, near: list[tuple[float, int]], telling: tuple[float, float]) -> float:
        """Probability of toxicity from the nearest examples and the telling terms."""
        if telling[1]:
            chance = float(logistic(self.slopes @ [self.vote(near), *telling] + self.offset))
        elif near:
            chance = float(logistic(np.float64(self.plain_slope * self.vote(near) + self.plain_offset)))
        else:
            return self.without_terms
        same = [self.labels[row] for similarity, row in near if similarity >= SAME]
        return (sum(same) + chance) / (len(same) + 1)


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Struct of the score (0 to 1) and the nearest examples' keys.

    Null and empty texts, and texts that share no term with any example, get the share
    of toxic rows among examples without telling terms, and no examples.
    """
    # Each Python worker keeps one copy of the model for all its tasks.
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf(SCORE_SCHEMA)
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model, seen = shared.value, {}
        for texts in batches:
            rows = []
            for start in range(0, len(texts), TOGETHER):
                found = [all_terms(text) for text in texts[start:start + TOGETHER]]
                vectors = [model.weights.vector(terms) for terms in found]
                for terms, near in zip(found, model.examples.nearest_of_each(vectors, model.neighbours), strict=True):
                    counts = known_counts(terms, model.vocabulary)
                    if counts not in seen:
                        if len(seen) >= 20_000:
                            seen.clear()
                        seen[counts] = model.telling_vote(counts)
                    rows.append((model.score(near, seen[counts]), [model.keys[row] for _, row in near]))
            yield pd.DataFrame(rows, columns=["score", "examples"])

    return score(F.coalesce(text, F.lit("")))


def select_terms(examples: DataFrame, label: str, association: float) -> pd.DataFrame:
    """The terms whose presence raises the chance of label 1, with their document frequency.

    ``examples`` has ``text`` and the 0/1 label. Terms whose chi-square statistic is below
    ``association`` or that are in under 3 texts are left out.
    """
    @F.pandas_udf("array<string>")
    def distinct_terms(texts: pd.Series) -> pd.Series:
        return pd.Series([list(set(_WORDS.findall(text.lower()))) for text in texts], dtype=object)

    totals = examples.agg(F.count("*").alias("texts"), F.sum(label).alias("toxic"))
    clean_with = F.col("with_term") - F.col("toxic_with")
    lift = F.col("toxic_with") * F.col("texts") - F.col("with_term") * F.col("toxic")
    spread = (F.col("with_term") * (F.col("texts") - F.col("with_term")) * F.col("toxic")
              * (F.col("texts") - F.col("toxic")).cast("double"))
    return (examples.select(label, F.explode(distinct_terms("text")).alias("term"))
            .groupBy("term").agg(F.count("*").alias("with_term"), F.sum(label).alias("toxic_with"))
            .where("with_term >= 3").crossJoin(F.broadcast(totals))
            .where(F.col("toxic_with") * (F.col("texts") - F.col("toxic")) >= MIN_LIFT * clean_with * F.col("toxic"))
            .withColumn("chi_square", F.try_divide(F.col("texts") * F.pow(lift, F.lit(2.0)), spread))
            .where(F.col("chi_square") >= association)
            .select("term", "with_term", "texts").toPandas().sort_values("term", ignore_index=True))


def fit(documents: DataFrame, labelled: DataFrame, label: str = "toxic", key: str = "doc_id",
        per_class: int = 3000, association: float = 20.0, neighbours: int = 15) -> ToxicityModel:
    """Learn from at most ``per_class`` documents of each class (0 clean, 1 toxic).

    ``labelled`` holds the keys and labels to learn from; other labels are ignored.
    Repeated texts count once. If a class is missing, every text gets the same score;
    with no labels it is 0.5.
    """
    chosen = sample_keys(labelled.where(F.col(label).isin(0, 1)), key, label, per_class).checkpoint()
    examples = (documents.select(F.col(key), F.coalesce("text", F.lit("")).alias("text"))
                .join(F.broadcast(chosen), key)
                .groupBy("text", label).agg(F.min(key).alias(key), F.max("weight").alias("weight"))
                .checkpoint())
    selected = select_terms(examples, label, association)

    @F.pandas_udf("terms string, counts binary")
    def terms_of(texts: pd.Series) -> pd.DataFrame:
        found = [all_terms(text) for text in texts]
        return pd.DataFrame({"terms": [" ".join(counts) for counts in found],
                             "counts": [np.fromiter(counts.values(), "<i4").tobytes() for counts in found]})

    rows = (examples.select(key, label, "weight", terms_of("text").alias("found"))
            .select(key, label, "weight", "found.*").toPandas().sort_values(key))
    return learn([int(value) for value in rows[key]], rows[label].to_numpy(float),
                 rows["weight"].to_numpy(float),
                 [(words.split(), np.frombuffer(counts, "<i4"))
                  for words, counts in zip(rows["terms"], rows["counts"], strict=True)], selected, neighbours)


def learn(keys: list[int], labels: np.ndarray, weights: np.ndarray,
          found: list[tuple[list[str], np.ndarray]], selected: pd.DataFrame, neighbours: int) -> ToxicityModel:
    """The model of examples with the terms ``found`` in them and the ``selected`` telling terms."""
    vocabulary = {term: number for number, term in enumerate(selected["term"])}
    idf = np.log((1 + selected["texts"].to_numpy(float)) / (1 + selected["with_term"].to_numpy(float))) + 1
    term_weights = TermWeights(found)
    # Workers get the indexes alone.
    vectors, term_weights.of_examples = term_weights.of_examples, []
    model = ToxicityModel(term_weights, BlockMaxIndex(vectors, len(term_weights.idf)), keys,
                          [int(value) for value in labels], vocabulary, idf, neighbours=neighbours)
    telling = [model.vector(known_counts(Counter(dict(zip(words, counts.tolist(), strict=True))), vocabulary))
               for words, counts in found]
    model.index = BlockMaxIndex([vector for vector, _ in telling], len(vocabulary))

    def others(near: list[tuple[float, int]], row: int) -> float:
        return model.vote([entry for entry in near if entry[1] != row][:neighbours])

    near = model.examples.nearest_of_each(vectors, neighbours + 1)
    near_telling = model.index.nearest_of_each([vector for vector, _ in telling], neighbours + 1)
    votes = np.array([[others(near[row], row), others(near_telling[row], row), norm]
                      for row, (_, norm) in enumerate(telling)]).reshape(-1, 3)
    bare = votes[:, 2] == 0
    model.without_terms = float((weights[bare] @ labels[bare] + 0.5) / (weights[bare].sum() + 1))
    model.slopes, model.offset = fit_logistic(votes[~bare], labels[~bare], weights[~bare])
    (model.plain_slope,), model.plain_offset = fit_logistic(votes[bare, :1], labels[bare], weights[bare])
    return model
