"""Repeated passages are found like a plain search over all windows finds them."""

import random

import numpy as np
import pytest

from lendscope.llm import repeated_passages
from lendscope.llm.queries import prepare


def brute_force(documents, width):
    """Removes windows by looking every one up among all earlier ones."""
    seen, out = {}, {}
    for key, text in sorted(documents, key=lambda row: row[0]):
        words = (text or "").encode().split()
        gone = set()
        for start in range(len(words) - width + 1):
            window = tuple(words[start:start + width])
            if seen.setdefault(window, (key, start)) != (key, start):
                gone.update(range(start, start + width))
        left = [word for place, word in enumerate(words) if place not in gone]
        out[key] = (len(words), len(gone), b" ".join(left).decode())
    return out


def made_up_documents():
    """Texts of a small vocabulary that share passages, with copies and odd texts."""
    rng = random.Random(5)
    vocabulary = [f"w{number}" for number in range(300)] + ["\xe9t\xe9", "中文", "A", "a", "x\xa0y"]
    passages = [[rng.choice(vocabulary) for _ in range(length)] for length in (19, 20, 21, 35, 60, 60)]
    documents = []
    for key in range(120):
        words = []
        for _ in range(rng.randrange(5)):
            words += [rng.choice(vocabulary) for _ in range(rng.randrange(40))]
            words += rng.choice(passages)[rng.randrange(3):]
        documents.append((key * 3 % 121, rng.choice([" ", "\n", " \t "]).join(words)))
    odd = [None, "", "  \n ", "same " * 70, "a b " * 40, documents[3][1], documents[3][1], documents[7][1] + " end",
           "word " * 19, "x" * 5000 + " " + documents[9][1]]
    return documents + [(1000 + number, text) for number, text in enumerate(odd)]


@pytest.mark.parametrize("automaton_phrases", [40, 1_000_000])
@pytest.mark.parametrize("width", [8, 20])
def test_equals_a_search_of_all_windows(spark, width, automaton_phrases):
    prepare(spark)
    documents = made_up_documents()
    table = spark.createDataFrame([(key, text, "clash", 1) for key, text in documents],
                                  "doc_id long, text string, n_words string, start int").repartition(5)
    found = repeated_passages.drop_repeated_passages(table, width, automaton_phrases=automaton_phrases)
    assert {row[0]: tuple(row[1:]) for row in found.collect()} == brute_force(documents, width)


def test_each_text_is_searched_once_however_many_phrases_recur(spark, monkeypatch):
    prepare(spark)
    monkeypatch.setattr(repeated_passages, "GROUP_BYTES", 5000)
    documents = made_up_documents()
    table = spark.createDataFrame(documents, "doc_id long, text string")
    few, many = (repeated_passages.drop_repeated_passages(table, automaton_phrases=size) for size in (10, 1_000_000))
    plans = [found._jdf.queryExecution().executedPlan().toString().count("\n") for found in (few, many)]
    assert plans[0] == plans[1]
    assert {row[0]: tuple(row[1:]) for row in few.collect()} == brute_force(documents, 20)


def test_words_cut_into_slices_have_the_same_hashes(monkeypatch):
    texts = [b"one two  three", b"", b" four\x0bfive six-and-twenty ", b"one", "\xa0 \xe9".encode()]
    whole = repeated_passages.hash_words(texts)
    assert whole[1].tolist() == [0, 0, 0, 2, 2, 2, 3, 4, 4] and whole[0][0] == whole[0][6]
    monkeypatch.setattr(repeated_passages, "SLICE", 3)
    for before, after in zip(whole, repeated_passages.hash_words(texts), strict=True):
        assert np.array_equal(before, after)


def test_tables_without_repeats(spark):
    prepare(spark)
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert repeated_passages.drop_repeated_passages(empty).count() == 0
    one = spark.createDataFrame([(1, "only a few words"), (None, "no key")], "doc_id long, text string")
    assert sorted(map(tuple, repeated_passages.drop_repeated_passages(one).collect()), key=str) == [
        (1, 4, 0, "only a few words"), (None, 2, 0, "no key")]
