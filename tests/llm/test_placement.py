"""Shards, nearest vectors and boilerplate on small made-up rows."""

import random
from collections import Counter

import numpy as np

from lendscope.llm import boilerplate, neighbour_graph, sharding
from lendscope.llm.queries import prepare


def test_shards_are_even_gapless_and_stable(spark):
    prepare(spark)
    rows = spark.range(3001).selectExpr("id as doc_id", "'x' as shard")
    found = {n: sharding.assign_shards(rows, n).toPandas() for n in (5, 6)}
    for number, placed in found.items():
        sizes = placed.groupby("shard").size()
        assert len(sizes) == number and sizes.max() - sizes.min() <= 1
        assert all(sorted(part.slot) == list(range(len(part))) for _, part in placed.groupby("shard"))
    both = found[5].merge(found[6], on="doc_id")
    assert (both.shard_x != both.shard_y).mean() < 0.35


def test_shards_of_repeated_null_and_no_keys(spark):
    prepare(spark)
    rows = spark.createDataFrame([(1,)] * 30 + [(None,)] * 11, "doc_id long")
    sizes = Counter(row.shard for row in sharding.assign_shards(rows, 4).collect())
    assert sorted(sizes.values()) == [10, 10, 10, 11]
    assert sharding.assign_shards(rows.limit(0), 4).count() == 0


def test_nearest_vectors(spark):
    prepare(spark)
    rng = np.random.default_rng(4)
    matrix = rng.normal(size=(3000, 16)) * rng.uniform(0.5, 2, size=(3000, 1))
    matrix[100:400] = matrix[100]
    rows = [(i, row.tolist()) for i, row in enumerate(matrix)]
    odd = [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9004, [None] * 16), (9005, [1.0])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = neighbour_graph.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), 20).toPandas()
    assert found.vec_id.max() < 9001 and found.query_id.nunique() == 150
    hits = 0
    for query, near in found.sort_values("rank").groupby("query_id"):
        products = (matrix * matrix[query]).sum(axis=1)
        assert np.allclose(near.score, products[near.vec_id]) and query not in set(near.vec_id)
        products[query] = -np.inf
        hits += len(set(np.lexsort((np.arange(3000), -products))[:20]) & set(near.vec_id))
    assert hits >= 0.9 * 20 * 150
    assert neighbour_graph.nearest_neighbours(vectors.limit(0), vectors, 20).count() == 0


def test_one_very_long_vector_leaves_the_others_findable():
    vectors = np.random.default_rng(8).normal(size=(3000, 16))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    vectors[1700] *= 1e5
    found = neighbour_graph.search_graph(neighbour_graph.build_graph(vectors), vectors[:200], 20)
    expected = np.argsort(-vectors[:200] @ vectors.T, axis=1)[:, :20]
    assert np.mean([len(set(a) & set(b)) / 20 for a, b in zip(found, expected, strict=True)]) > 0.9


def test_vectors_with_very_large_components_and_repeated_keys(spark):
    prepare(spark)
    matrix = np.random.default_rng(3).normal(size=(30, 8)) * 1e20
    rows = [(i, row.tolist()) for i, row in enumerate(matrix)]
    vectors = spark.createDataFrame([*rows, rows[7]], "vec_id long, embedding array<double>")
    found = neighbour_graph.nearest_neighbours(vectors, vectors.where("vec_id = 0"), 20).collect()
    products = (matrix @ matrix[0]).tolist()
    expected = sorted([(-products[i], i) for i in [*range(1, 30), 7]])[:20]
    assert [row.vec_id for row in sorted(found, key=lambda row: row["rank"])] == [i for _, i in expected]
    assert neighbour_graph.nearest_neighbours(vectors, vectors.limit(0), 20).count() == 0


def plain_boilerplate(pages: list[tuple], ratio: float) -> dict:
    """Lines kept of each page, by counting the pages of every site one by one."""
    kept = {}
    for page, site, lines in pages:
        others = [set(other) for _, host, other in pages if host == site]
        shares = {line: sum(line in other for other in others) for line in lines}
        kept[page] = [line for line in lines if shares[line] < 2 or shares[line] <= ratio * len(others)]
    return kept


def test_boilerplate_equals_a_plain_count(spark):
    prepare(spark)
    rng = random.Random(5)
    # One site holds most pages, and one page is very long.
    pages = [(i, rng.choice(["hot"] * 6 + ["a", "b", "c"]), [f"line {int(rng.expovariate(0.2))}" for _ in range(8)])
             for i in range(150)]
    pages.append((150, "hot", [f"line {i}" for i in range(20_000)]))
    rows = spark.createDataFrame([(i, f"http://{site}/x", "<p>".join(lines)) for i, site, lines in pages],
                                 "page_id long, url string, html string")
    found = {row.page_id: row.text for row in boilerplate.drop_boilerplate(rows).collect()}
    assert found == {page: "\n".join(lines) for page, lines in plain_boilerplate(pages, 0.3).items()}
    assert boilerplate.drop_boilerplate(rows.limit(0)).count() == 0


def test_boilerplate_is_relative_to_its_site(spark):
    prepare(spark)
    page = "<head><title>t</title></head><nav>Menu</nav><p>Text {} &amp; more</p><script>x</script>"
    rows = [(i, "https://Big.example/a", page.format(i)) for i in range(10)]
    rows += [(10, "http://small.example:80/", page.format(10)), (11, None, None), (12, "", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {row.page_id: row for row in boilerplate.drop_boilerplate(pages).collect()}
    assert len(found) == 13
    assert (found[3].host, found[3].text, found[3].dropped_lines) == ("big.example", "Text 3 & more", 1)
    assert (found[10].host, found[10].text) == ("small.example", "Menu\nText 10 & more")
    assert (found[11].text, found[11].lines) == ("", 0)


def test_boilerplate_of_small_sites(spark):
    prepare(spark)
    rows = [(i, f"http://{host}.example/", f"<p>Menu</p><p>Text {i}</p>")
            for i, host in enumerate(["one", "two", "two"])]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {row.page_id: row.dropped_lines for row in boilerplate.drop_boilerplate(pages).collect()}
    assert found == {0: 0, 1: 1, 2: 1}
