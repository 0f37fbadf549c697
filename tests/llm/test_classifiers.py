"""Held-out accuracy of the classifiers on made-up texts, and their odd cases."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendscope.llm import language, quality, toxicity
from lendscope.llm.queries import prepare

LABELS = "doc_id long, quality int, toxic int, lang string"


def made_up(count=400):
    rng = random.Random(1)
    syllables = {"xx": "ka lo mi ten sor".split(), "yy": "sch ung ber ich eit".split()}
    texts, labels = [], []
    for key in range(count):
        lang, good, toxic = rng.choice(["xx", "yy"]), rng.random() < 0.7, rng.random() < 0.3
        words = ["".join(rng.choices(syllables[lang], k=3)) for _ in range(80)]
        if not good:
            words = [word + " |" for word in words]
        if toxic:
            words[rng.randrange(80)] = "zounds"  # stands for a swear word
            words[rng.randrange(80)] = "egad"
        texts.append((key, " ".join(words), "clash"))
        labels.append((key, int(good), int(toxic), lang))
    return texts, labels


def frames(spark):
    prepare(spark)
    texts, labels = made_up()
    rows = spark.createDataFrame([*texts, (-1, None, "x"), (-2, "", "x"), (-3, "12 !", "x")],
                                 "doc_id long, text string, score string")
    return rows, spark.createDataFrame(labels, LABELS)


def test_classifiers_hold_out(spark):
    rows, labels = frames(spark)
    learnt = labels.where("doc_id % 4 != 0")
    good = quality.quality_score(F.col("text"), quality.fit(rows, learnt))
    toxic = toxicity.toxicity_score(F.col("text"), toxicity.fit(rows, learnt))["score"]
    lang = language.predicted_language(F.col("text"), language.fit(rows, learnt))
    found = rows.select("doc_id", good.alias("good"), toxic.alias("toxic_score"), lang.alias("found"))
    held_out = found.join(labels, "doc_id").where("doc_id % 4 = 0").toPandas()
    assert ((held_out.good >= 0.5) == (held_out.quality == 1)).mean() > 0.95
    assert ((held_out.toxic_score >= 0.5) == (held_out.toxic == 1)).mean() > 0.95
    assert (held_out.found.map(lambda row: row["lang_pred"]) == held_out.lang).mean() > 0.95
    odd = found.where("doc_id < 0").toPandas()
    assert len(odd) == 3 and odd.good.between(0, 1).all() and (odd.toxic_score < 0.5).all()
    assert all(tuple(row.values() if isinstance(row, dict) else row) == ("und", 0.0) for row in odd.found)


def test_no_labels_give_even_scores(spark):
    rows, labels = frames(spark)
    none = labels.limit(0)
    found = rows.select(
        quality.quality_score(F.col("text"), quality.fit(rows, none)).alias("good"),
        toxicity.toxicity_score(F.col("text"), toxicity.fit(rows, none))["score"].alias("toxic"),
        language.predicted_language(F.col("text"), language.fit(rows, none))["lang_pred"].alias("lang"))
    assert [tuple(row) for row in found.distinct().collect()] == [(0.5, 0.5, "und")]


def test_signs_that_count_are_no_letters():
    model = language.LanguageModel(["xx"], np.ones(language.DIMENSIONS), np.zeros((language.DIMENSIONS, 1)), np.zeros(1))
    assert model.predict("\xbd \xb2 \u2460 \u2167 7_") == ("und", 0.0) and model.predict("\xbd \xe9")[0] == "xx"


def test_every_language_is_learnt(spark):
    prepare(spark)
    rows = spark.range(900).selectExpr("id as doc_id", "concat('l', id % 300) as lang",
                                       "concat('word ', char(97 + id % 26)) as text")
    assert len(language.fit(rows, rows, per_class=2).languages) == 300


def test_rare_topics_and_copies_of_toxic_examples_are_toxic(spark):
    prepare(spark)
    texts, labels = made_up()
    rng = random.Random(3)
    rare = "abra cadabra hocus pocus simsala bim".split()  # stand for a topic that few toxic texts have
    texts += [(1000 + i, " ".join(rng.choices(rare, k=40)), "") for i in range(10)]
    labels += [(1000 + i, 1, 1, "xx") for i in range(6)]
    alone = " ".join(f"{a}{b}" for a in "klmnp" for b in ("ool", "eek", "aap"))
    texts += [(2000, alone, ""), (2001, alone, "")]
    labels.append((2000, 1, 1, "xx"))
    rows = spark.createDataFrame(texts, "doc_id long, text string, score string")
    model = toxicity.fit(rows, spark.createDataFrame(labels, LABELS))
    assert not set(alone.split()) & model.vocabulary.keys()
    found = {row.doc_id: row.found for row in rows.where("doc_id >= 1006").select(
        "doc_id", toxicity.toxicity_score(F.col("text"), model).alias("found")).collect()}
    assert len(found) == 6 and all(row.score >= 0.5 for row in found.values())
    assert found[2001].examples[0] == 2000


def test_rare_topics_in_long_texts_are_toxic(spark):
    prepare(spark)
    texts, labels = made_up()
    rng = random.Random(4)
    usual = [word for _, text, _ in texts[:50] for word in text.split() if word not in ("|", "zounds", "egad")]
    rare = "abra cadabra hocus pocus simsala bim".split()  # stand for a topic that few toxic texts have
    for key in range(1000, 1024):
        words = rng.choices(usual, k=400) + rare
        texts.append((key, " ".join(rng.sample(words, len(words))), ""))
        labels.append((key, 1, 1, "xx"))
    rows = spark.createDataFrame(texts, "doc_id long, text string, score string")
    model = toxicity.fit(rows, spark.createDataFrame(labels, LABELS).where("doc_id < 1012"))
    found = rows.where("doc_id >= 1012").select(toxicity.toxicity_score(F.col("text"), model)["score"]).collect()
    assert len(found) == 12 and all(row[0] >= 0.5 for row in found)


def test_quality_learns_from_the_ends_of_long_texts(spark):
    prepare(spark)
    rng = random.Random(8)
    words = ["".join(rng.choices("bcdfgaeiou", k=5)) for _ in range(400)]
    texts = []
    for key in range(60):  # good and bad texts differ after their first 12,000 signs only
        half = words[:200] if key % 2 else words[200:]
        texts.append((key, "- " * 6000 + " ".join(rng.choices(half, k=2000)), key % 2))
    rows = spark.createDataFrame(texts, "doc_id long, text string, quality int")
    model = quality.fit(rows, rows.where("doc_id < 40").select("doc_id", "quality"))
    found = rows.where("doc_id >= 40").select("quality", quality.quality_score(F.col("text"), model)).collect()
    assert all((score >= 0.5) == (label == 1) for label, score in found)


@pytest.mark.parametrize("whole_lists", [0, 1])
def test_cosine_index_is_exact(monkeypatch, whole_lists):
    monkeypatch.setattr(toxicity, "WHOLE_LISTS", whole_lists)
    rng = np.random.default_rng(6)
    texts = [" ".join(f"w{'abcdefghij'[i // 100]}{'abcdefghij'[i // 10 % 10]}{'abcdefghij'[i % 10]}"
                      for i in np.minimum(rng.zipf(1.2, 60), 999)) for _ in range(500)]
    counts = [toxicity.all_terms(text) for text in texts]
    weights = toxicity.TermWeights([(list(c), np.array(list(c.values()))) for c in counts[:400]])
    index = toxicity.BlockMaxIndex(weights.of_examples, len(weights.idf))
    assert len(weights.number_of) > toxicity.LEADING and index.blocks > 2
    having = {term: sum(term in c for c in counts[:400]) for c in counts for term in c}
    full = np.array([[(1 + np.log(c[t])) * (np.log(401 / (1 + n)) + 1) if t in c else 0.0
                      for t, n in having.items()] for c in counts])
    full /= np.linalg.norm(full, axis=1)[:, None]
    for cosines, c in zip(full[400:] @ full[:400].T, counts[400:], strict=True):
        near = index.nearest(weights.vector(c), 15)
        assert np.allclose([cosine for cosine, _ in near], np.sort(cosines)[::-1][:15])
        assert np.allclose([cosine for cosine, _ in near], cosines[[row for _, row in near]])


@pytest.mark.parametrize("whole_lists", [0, 1])
def test_block_max_index_is_exact(monkeypatch, whole_lists):
    monkeypatch.setattr(toxicity, "WHOLE_LISTS", whole_lists)
    rng = np.random.default_rng(2)
    rows = [{int(t): float(rng.random()) for t in rng.choice(30, rng.integers(1, 6), replace=False)} for _ in range(700)]
    vectors = [(np.array(list(row)), np.array(list(row.values()))) for row in rows]
    index = toxicity.BlockMaxIndex(vectors, 30)
    for query, vector in zip(rows[:60], vectors, strict=False):
        products = [(-round(sum(w * row.get(t, 0) for t, w in query.items()), 12), i) for i, row in enumerate(rows)]
        expected = [(-p, i) for p, i in sorted(products)[:15] if p < 0]
        found = index.nearest(vector, 15)
        assert [i for _, i in found] == [i for _, i in expected] or np.allclose(
            [p for p, _ in found], [p for p, _ in expected])


@pytest.mark.parametrize("whole_lists", [0, 1])
def test_queries_searched_together_each_find_their_nearest_rows(monkeypatch, whole_lists):
    monkeypatch.setattr(toxicity, "WHOLE_LISTS", whole_lists)
    rng = np.random.default_rng(9)
    full = np.where(rng.random((500, 600)) < 0.03, rng.random((500, 600)), 0.0)
    vectors = [(np.flatnonzero(row), row[row > 0]) for row in full]
    nothing = (np.zeros(0, np.int64), np.zeros(0))
    index = toxicity.BlockMaxIndex(vectors[:300], 600)
    found = index.nearest_of_each([*vectors[300:], nothing], 15)
    assert len(found) == 201 > 2 * toxicity.TOGETHER and found[-1] == []
    for near, products in zip(found, full[300:] @ full[:300].T, strict=False):
        assert [row for _, row in near] == np.argsort(-products)[:15].tolist()
        assert np.allclose([product for product, _ in near], np.sort(products)[::-1][:15])
    assert toxicity.BlockMaxIndex([], 600).nearest_of_each(vectors[:2], 15) == [[], []]
