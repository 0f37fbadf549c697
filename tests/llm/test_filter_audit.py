"""The figures equal those of removing documents one filter after the other."""

import random
from itertools import permutations

from pyspark.sql import functions as F

from lendscope.llm import filter_audit
from lendscope.llm.queries import prepare


def one_by_one(documents, letters):
    """Applies the filters in every order to (part, failed letters, good, toxic)."""
    out = {}
    for part in {row[0] for row in documents}:
        mine = [row for row in documents if row[0] == part]
        total = dict.fromkeys(letters, 0)
        for order in permutations(letters):
            left = mine
            for step, letter in enumerate(order, 1):
                lost = [row for row in left if letter in row[1]]
                left = [row for row in left if letter not in row[1]]
                total[letter] += len(lost)
                fails = [row for row in mine if letter in row[1]]
                out[part, "".join(order), step] = [
                    len(left), len(lost), len(fails) - len(lost), sum(row[1] == {letter} for row in fails),
                    sum(row[2] == 1 for row in lost), sum(row[3] == 1 for row in lost), letter]
    return {place: (*row[:-1], sum_of(documents, letters, place[0], row[-1])) for place, row in out.items()}


def sum_of(documents, letters, part, letter):
    """Documents that a filter removes, over all orders."""
    return sum(letter in row[1] and not row[1] & set(order[:order.index(letter)])
               for order in permutations(letters) for row in documents if row[0] == part)


def test_equals_applying_the_filters_one_by_one(spark):
    rng = random.Random(3)
    documents = [(rng.choice(["a", "b"]), {x for x in "ABCD" if rng.random() < 0.4}, rng.choice([0, 1, None]),
                  rng.choice([0, 1])) for _ in range(150)] + [("clean", set(), 1, 0)]
    table = spark.createDataFrame([(part, "".join(sorted(failed)), good, toxic)
                                   for part, failed, good, toxic in documents],
                                  "source string, failed string, good int, toxic int")
    filters = {letter: F.col("failed").contains(letter) for letter in "ABCD"}
    found = {tuple(row[:3]): tuple(row[3:]) for row in filter_audit.audit(table, filters, "source").collect()}
    assert found == one_by_one(documents, "ABCD") and len(found) == 3 * 24 * 4


def test_conditions_of_texts(spark):
    prepare(spark)
    long = " ".join(f"w{number}" for number in range(200))
    texts = [(5, long), (3, long), (None, long), (9, long + "|"), (1, None), (2, ""), (7, "x y " * 100), (8, "A" + "b" * 49),
             (10, "A" + "b" * 48), (11, "one two\x0b\x0c\r\n"), (12, long.upper())]
    table = spark.createDataFrame([(key, text, "clash") for key, text in texts], "doc_id long, text string, part string")
    judged, filters = filter_audit.text_filters(table)
    failed = F.concat(*[F.when(condition, letter).otherwise("") for letter, condition in filters.items()])
    assert sorted(map(tuple, judged.select("doc_id", failed).collect()), key=str) == sorted([
        (5, "E"), (3, ""), (None, ""), (9, "D"), (1, "A"), (2, "AE"), (7, "B"), (8, "A"), (10, "AC"), (11, "A"),
        (12, "C")], key=str)


def test_no_documents(spark):
    prepare(spark)
    judged, filters = filter_audit.text_filters(
        spark.createDataFrame([], "doc_id long, text string, source string, good int, toxic int"))
    assert filter_audit.audit(judged, filters, "source").count() == 0
