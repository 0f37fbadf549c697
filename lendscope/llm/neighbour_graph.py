"""Approximate nearest neighbours by one small-world graph for each shard.

Vectors are dealt to shards by a hash of their key. Each shard's graph has layers:
all vectors in the lowest and about a sixteenth of a layer in the next one up. The
neighbours of a layer are stored as one flat array. A search starts among the few
vectors of the top layer, walks towards the query on each layer, and the best of all
shards are merged. Each graph stays in one task, and all queries stream past it. Nearness is the largest inner product; an extra coordinate turns
it into a distance while graphs are built.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in a shard.
SHARD_ROWS = 16_384

#: Links of a vector, candidates they are chosen from, and vectors kept during a search.
LINKS = 24
CANDIDATES = 64
BEAM = 160

#: A layer this small is searched as a whole.
TOP_LAYER = 512
LAYER_RATIO = 16
_BLOCK = 256


@dataclass
class Graph:
    """Distinct vectors, and for each layer its members and their neighbours (-1: none)."""

    vectors: np.ndarray
    members: list[np.ndarray]
    links: list[np.ndarray]


def _choose_links(points: np.ndarray, near: np.ndarray, distances: np.ndarray) -> np.ndarray:
    """Of each row's near ones, nearest first, those nearer to it than to any chosen before."""
    rows = np.arange(len(near))
    between = np.einsum("rcd,red->rce", points[near], points[near], optimize=True)
    squares = np.einsum("rcc->rc", between)
    between = squares[:, :, None] + squares[:, None, :] - 2 * between
    chosen, counts = np.zeros(near.shape, dtype=bool), np.zeros(len(near), dtype=int)
    for turn in range(near.shape[1]):
        blocked = (chosen & (between[:, turn] <= distances[:, turn, None])).any(axis=1)
        take = ~blocked & (counts < LINKS) & np.isfinite(distances[:, turn])
        chosen[rows, turn] = take
        counts += take
    picked = np.full((len(near), LINKS), -1, dtype=np.int32)
    row, column = np.nonzero(chosen)
    picked[row, (np.cumsum(chosen, axis=1) - 1)[row, column]] = near[row, column]
    return picked


def _layer_links(points: np.ndarray) -> np.ndarray:
    """Flat neighbour array of a layer: chosen near ones, and some that chose the vector."""
    count = len(points)
    width = min(CANDIDATES, count - 1)
    links = np.full((count, 2 * LINKS), -1, dtype=np.int32)
    if width < 1:
        return links
    squares = np.einsum("nd,nd->n", points, points)
    for start in range(0, count, _BLOCK):
        rows = np.arange(start, min(start + _BLOCK, count))
        distances = squares[rows, None] + squares[None, :] - 2 * points[rows] @ points.T
        distances[rows - start, rows] = np.inf
        near = np.argpartition(distances, width - 1, axis=1)[:, :width]
        values = np.take_along_axis(distances, near, axis=1)
        order = np.argsort(values, axis=1, kind="stable")
        links[rows, :LINKS] = _choose_links(points, np.take_along_axis(near, order, axis=1),
                                            np.take_along_axis(values, order, axis=1))
    source, column = np.nonzero(links[:, :LINKS] >= 0)
    target = links[source, column]
    known = set(zip(source.tolist(), target.tolist(), strict=True))
    back = [(t, s) for s, t in zip(source.tolist(), target.tolist(), strict=True) if (t, s) not in known]
    filled = np.full(count, LINKS)
    for node, other in back:
        if filled[node] < 2 * LINKS:
            links[node, filled[node]] = other
            filled[node] += 1
    return links


def _scaled(vectors: np.ndarray, axis: int | None = None) -> np.ndarray:
    """Vectors divided by their largest component, so that no product leaves the number range."""
    return vectors / np.abs(vectors).max(axis=axis, keepdims=True, initial=np.finfo(float).tiny)


def build_graph(vectors: np.ndarray) -> Graph:
    """Graph over distinct vectors (rows) in an order that is already random."""
    original, vectors = vectors, _scaled(vectors)
    squares = np.einsum("nd,nd->n", vectors, vectors)
    extra = np.sqrt(np.maximum(squares.max(initial=0.0) - squares, 0))
    # Moved towards 0: one very long vector would drown the distances of all others.
    points = np.column_stack([vectors, extra - extra.max(initial=0.0)])
    members = [np.arange(len(vectors), dtype=np.int32)]
    while len(members[-1]) > TOP_LAYER:
        members.append(members[-1][:max(1, len(members[-1]) // LAYER_RATIO)])
    return Graph(original, members, [_layer_links(points[layer]) for layer in members[:-1]])


def _directions(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Vectors of length 1 in single precision, and the lengths, the longest being about 1."""
    scaled = _scaled(vectors, axis=1)
    norms = np.sqrt(np.einsum("nd,nd->n", scaled, scaled))
    largest = np.abs(vectors).max(axis=1, initial=0.0)
    return (scaled / norms[:, None]).astype(np.float32), norms * (largest / largest.max(initial=0.0))


def search_graph(graph: Graph, queries: np.ndarray, count: int) -> np.ndarray:
    """For each query (row), ``count`` vectors found with large inner products; -1 fills up.

    The walk takes directions in single precision and lengths in double precision.
    """
    vectors, queries = _directions(graph.vectors), _directions(queries)[0]
    found = [_search_block(graph, *vectors, queries[start:start + _BLOCK], count)
             for start in range(0, len(queries), _BLOCK)]
    return np.concatenate([*found, np.zeros((0, count), dtype=np.int64)])


def _search_block(graph: Graph, vectors: np.ndarray, lengths: np.ndarray, queries: np.ndarray,
                  count: int) -> np.ndarray:
    beam, rows = max(BEAM, 2 * count), np.arange(len(queries))[:, None]

    def best(nodes: np.ndarray, products: np.ndarray, expanded: np.ndarray) -> tuple:
        order = np.argsort(-products, axis=1, kind="stable")[:, :beam]
        return tuple(np.take_along_axis(values, order, axis=1) for values in (nodes, products, expanded))

    top = graph.members[-1].astype(np.int64)
    products = queries @ vectors[top].T * lengths[top]
    state = best(np.broadcast_to(top, products.shape), products, np.zeros(products.shape, dtype=bool))
    # A layer's members are the first vectors, so node numbers hold on every layer.
    for links in reversed(graph.links):
        nodes, products, _ = state
        expanded = ~np.isfinite(products)
        seen = np.zeros((len(queries), len(links) + 1), dtype=bool)
        seen[:, -1] = True
        seen[rows, nodes] = True
        while not expanded.all():
            turn = np.argmax(~expanded, axis=1)[:, None]
            active = ~np.take_along_axis(expanded, turn, axis=1)
            np.put_along_axis(expanded, turn, True, axis=1)
            around = links[np.take_along_axis(nodes, turn, axis=1)[:, 0]].astype(np.int64)
            fresh = active & ~seen[rows, around]
            seen[rows, around] |= active
            new = np.full(around.shape, -np.inf)
            row, column = np.nonzero(fresh)
            nearby = around[row, column]
            new[row, column] = np.einsum("nd,nd->n", queries[row], vectors[nearby]) * lengths[nearby]
            nodes, products, expanded = best(
                np.concatenate([nodes, np.maximum(around, 0)], axis=1), np.concatenate([products, new], axis=1),
                np.concatenate([expanded, ~fresh], axis=1))
        state = (nodes, products, expanded)
    nodes, products, _ = state
    result = np.full((len(queries), count), -1, dtype=np.int64)
    width = min(count, nodes.shape[1])
    result[:, :width] = np.where(np.isfinite(products[:, :width]), nodes[:, :width], -1)
    return result


def usable(embedding: str) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and not all zero."""
    return (F.col(embedding).isNotNull()
            & F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
            & F.exists(embedding, lambda x: x != 0))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, count: int = 20, key: str = "vec_id",
                       embedding: str = "embedding") -> DataFrame:
    """The ``count`` vectors found with the largest inner product with each query.

    Both frames have ``key`` and ``embedding``. Returns query_id, rank (from 1), vec_id
    and score, the product of the original vectors in double precision; ties go to the
    smaller key. A query's own key is no candidate. Vectors that are null, zero or
    partly null or non-finite take no part; vectors of different lengths never meet.
    Repeated keys are candidates of their own. Without vectors or queries there are no rows.
    """
    def packed(rows: DataFrame) -> DataFrame:
        return rows.where(usable(embedding)).select(
            F.col(key).cast("long").alias("key"), F.col(embedding).cast("array<double>").alias("vector"),
            F.size(embedding).alias("width"))

    rows, asked = packed(vectors), packed(queries)
    shards = -(-rows.count() // SHARD_ROWS)
    if not shards:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")

    def build(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("key")
        matrix = np.stack(group["vector"].to_numpy())
        # Equal vectors are one node; only the smallest keys can be among the nearest.
        distinct, node = np.unique(matrix, axis=0, return_inverse=True)
        shuffle = np.random.default_rng(0).permutation(len(distinct))
        distinct, node = distinct[shuffle], np.argsort(shuffle)[node.ravel()]
        keys = pd.DataFrame({"node": node, "key": group["key"].to_numpy()})
        keys = keys[keys.groupby("node").cumcount() <= count].sort_values(["node", "key"])
        graph = build_graph(distinct)
        return pd.DataFrame([{
            "width": group["width"].iloc[0], "shard": group["shard"].iloc[0], "vectors": distinct.tobytes(),
            "nodes": keys["node"].to_numpy(np.int64).tobytes(), "keys": keys["key"].to_numpy(np.int64).tobytes(),
            "members": [len(layer) for layer in graph.members], "links": [layer.tobytes() for layer in graph.links]}])

    graphs = (rows.withColumn("shard", F.pmod(F.xxhash64("key"), F.lit(shards)).cast("int"))
              .groupBy("width", "shard").applyInPandas(build, (
                  "width int, shard int, vectors binary, nodes binary, keys binary, members array<int>, "
                  "links array<binary>")).checkpoint())

    def answers(shard: pd.Series, asked: pd.DataFrame) -> Iterator[tuple]:
        distinct = np.frombuffer(shard["vectors"]).reshape(-1, int(shard["width"]))
        nodes, keys = np.frombuffer(shard["nodes"], np.int64), np.frombuffer(shard["keys"], np.int64)
        graph = Graph(distinct, [np.arange(size) for size in shard["members"]],
                      [np.frombuffer(layer, np.int32).reshape(-1, 2 * LINKS) for layer in shard["links"]])
        matrix = np.stack(asked["vector"].to_numpy())
        starts, ends = (np.searchsorted(nodes, np.arange(len(distinct)), side) for side in ("left", "right"))
        # More than needed, so that exact products choose among those that nearly tie.
        for own, query, near in zip(asked["key"], matrix, search_graph(graph, matrix, 2 * count + 2), strict=True):
            near = near[near >= 0]
            scores = (distinct[near] * query).sum(axis=1)
            least = np.sort(scores)[::-1][:count + 1].min(initial=np.inf)
            near, scores = near[scores >= least], scores[scores >= least]
            found = [(-score, candidate) for score, node in zip(scores, near, strict=True)
                     for candidate in keys[starts[node]:ends[node]] if candidate != own]
            yield from ((own, candidate, -score) for score, candidate in sorted(found)[:count])

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place = shard = None
        for batch in batches:
            for here, part in batch.groupby(["width", "shard"], sort=False):
                if here != place:
                    # A shard's graph comes before its queries; a width may have none in a shard.
                    first = part.iloc[0]
                    place, shard = here, None if first["vectors"] is None else first
                asked = part[part["vectors"].isna()]
                if shard is not None and len(asked):
                    yield pd.DataFrame(answers(shard, asked), columns=["query_id", "vec_id", "score"])

    everywhere = asked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    found = (graphs.unionByName(everywhere, allowMissingColumns=True)
             .repartition(4 * shards, "width", "shard")  # so few shards meet in one task
             .sortWithinPartitions("width", "shard", F.col("vectors").isNull())
             .mapInPandas(search, "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))
