"""Approximate nearest neighbours by cosine, with balanced posting lists.

Centroids are fitted on a bounded sample by splitting groups until all are
small. Every vector is posted to the list of its nearest centroid, and vectors
near a boundary to a second list as well. A query finds its nearest centroids
by a walk over their neighbour graph, takes the lists whose centroids are not
much farther than the nearest, and is compared with all vectors posted there.
How much farther follows from the sample: far enough to reach the lists of
``REACHED`` of the neighbours there. Vectors of each length have an index.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.llm.stages import stored

SAMPLE_VECTORS = 20_000
LIST_VECTORS = 200
MOST_LISTS = 4096
COPIES = 2
POST_RATIO = 1.15
REACHED = 0.96
TRIAL_QUERIES = 1000
LEAST_VISITED = 32
SHARD_VECTORS = 20_000
SHARD_QUERIES = 20_000
ROUTED_ROWS = 1 << 13
BLOCK_VECTORS = 1000
GRAPH_LINKS = 16


class Index(NamedTuple):
    centroids: np.ndarray  # unit vectors
    graph: np.ndarray  # the nearest centroids of each
    sizes: np.ndarray  # vectors posted to each list
    different: np.ndarray  # different ids among them
    ratio: float  # how much farther than the nearest centroid to search
    postings: DataFrame  # list, vec_id, embedding


def usable() -> Column:
    """Whether a vector takes part: it has no null, infinite or NaN component and is not all zero."""
    value = F.col("embedding")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(F.col("vec_id").isNotNull() & finite & F.exists(value, lambda x: x != 0), F.lit(False))


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1; components are scaled first so that no square overflows or vanishes."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled**2).sum(axis=1, keepdims=True))


def split_evenly(points: np.ndarray, most: int) -> np.ndarray:
    """Centroids of groups of at most ``most`` points, made by halving groups along their widest direction."""
    groups, done = [points], []
    while groups:
        group = groups.pop()
        middle = group.mean(axis=0)
        if len(group) <= most or np.allclose(group, group[0]):
            done.append(middle)
            continue
        direction = np.linalg.svd(group[:2000] - middle, full_matrices=False)[2][0]
        order = np.argsort(group @ direction, kind="stable")
        groups += [group[order[: len(group) // 2]], group[order[len(group) // 2 :]]]
    return np.array(done)


def in_blocks(vectors: np.ndarray) -> Iterator[np.ndarray]:
    """The vectors in blocks small enough to be compared with all centroids at once."""
    return (vectors[first : first + BLOCK_VECTORS] for first in range(0, len(vectors), BLOCK_VECTORS))


def fit_centroids(sample: np.ndarray, lists: int, rounds: int = 8) -> np.ndarray:
    """About ``lists`` unit centroids, moved to the means of the points nearest to them."""
    points = unit(sample)
    centroids = split_evenly(points, -(-len(points) // lists))
    for _ in range(rounds):
        nearest = np.concatenate([(block @ centroids.T).argmax(axis=1) for block in in_blocks(points)])
        total = np.zeros_like(centroids)
        np.add.at(total, nearest, points)
        lengths = np.linalg.norm(total, axis=1, keepdims=True)
        centroids = np.where(lengths > 1e-9, total / np.maximum(lengths, 1e-9), centroids)
    return centroids[np.linalg.norm(centroids, axis=1) > 1e-9] if len(centroids) > 1 else points[:1]


def distances(dots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * dots, 0))


def lists_of(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(vector, list) of all postings: the nearest list, and others about as near, ``COPIES`` at most.

    A further list is skipped if its centroid is nearer to one already taken
    than to the vector: the two would hold much the same vectors.
    """
    far = distances(unit(vectors) @ centroids.T)
    order = np.argsort(far, axis=1)[:, : 2 * COPIES]
    near = np.take_along_axis(far, order, axis=1)
    candidates = centroids[order]
    taken = np.zeros(order.shape, bool)
    taken[:, 0] = True
    for k in range(1, order.shape[1]):
        between = distances(np.einsum("vd,vkd->vk", candidates[:, k], candidates[:, :k]))
        apart = np.where(taken[:, :k], between, np.inf).min(axis=1)
        taken[:, k] = (near[:, k] <= POST_RATIO * near[:, 0]) & (apart > near[:, k]) & (taken.sum(axis=1) < COPIES)
    at, k = np.nonzero(taken)
    return at, order[at, k]


def fit_ratio(sample: np.ndarray, centroids: np.ndarray, k: int = 5) -> float:
    """How much farther than its nearest centroid a query must search to reach ``REACHED`` of its neighbours in the sample.

    Neighbours among all vectors are nearer than those in a sample, so a larger share of them is reached.
    """
    points = unit(sample)
    queries = points[:TRIAL_QUERIES]
    dots = queries @ points.T
    dots[np.arange(len(queries)), np.arange(len(queries))] = -2
    neighbours = np.argsort(-dots, axis=1)[:, :k]
    far = distances(queries @ centroids.T)
    lists = []
    for block in in_blocks(points):
        at, to = lists_of(block, centroids)
        lists += np.split(to, np.searchsorted(at, np.arange(1, len(block))))
    ratios = [far[q, lists[v]].min() / max(far[q].min(), 1e-9) for q, found in enumerate(neighbours) for v in found]
    return float(np.quantile(ratios, REACHED))


def build_index(vectors: DataFrame) -> list[Index]:
    """Index all usable vectors, those of each length for themselves, as no cosine joins different lengths."""
    good = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where(usable())
    sizes = good.groupBy(F.size("embedding").alias("width")).count().orderBy("width").collect()
    return [index_length(good.where(F.size("embedding") == row["width"]), row["width"], row["count"]) for row in sizes]


def index_length(good: DataFrame, width: int, number: int) -> Index:
    """Index ``number`` vectors of one length; the centroids come from at most ``SAMPLE_VECTORS``, chosen by a hash of their id."""
    rows = good.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_VECTORS).toArrow()
    sample = np.array(rows.column("embedding").to_pylist())
    centroids = fit_centroids(sample, min(max(number // LIST_VECTORS, 1), MOST_LISTS))
    graph = np.argsort(-(centroids @ centroids.T), axis=1, kind="stable")[:, 1 : GRAPH_LINKS + 1]
    sent = good.sparkSession.sparkContext.broadcast(centroids)

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, len(whole), BLOCK_VECTORS):
                batch = whole.slice(first, BLOCK_VECTORS)
                values = batch.column("embedding").flatten().to_numpy().reshape(len(batch), width)
                at, to = lists_of(values, sent.value)
                moved = batch.take(pa.array(at))
                yield pa.RecordBatch.from_arrays([pa.array(to, pa.int32()), moved.column("vec_id"), moved.column("embedding")], ["list", "vec_id", "embedding"])

    postings = stored(good.mapInArrow(post, "list int, vec_id long, embedding array<double>"), "posting-lists")
    sizes, different = np.zeros((2, len(centroids)), np.int64)
    for to, size, ids in postings.groupBy("list").agg(F.count("*"), F.count_distinct("vec_id")).collect():
        sizes[to], different[to] = size, ids
    return Index(centroids, graph, sizes, different, fit_ratio(sample, centroids), postings)


def walk(query: np.ndarray, centroids: np.ndarray, graph: np.ndarray, ratio: float) -> list[tuple[float, int]]:
    """The centroids within ``ratio`` of the nearest, and a few beyond, found by following the graph from some spread entries, nearest first."""
    entries = np.unique(np.linspace(0, len(centroids) - 1, 16).astype(int))
    waiting = list(zip(distances(centroids[entries] @ query).tolist(), entries.tolist()))
    heapq.heapify(waiting)
    seen, visited, nearest = set(entries.tolist()), [], np.inf
    while waiting:
        d, c = heapq.heappop(waiting)
        nearest = min(nearest, d)
        if len(visited) >= LEAST_VISITED and d > ratio * nearest:
            break
        visited.append((d, c))
        new = [x for x in graph[c].tolist() if x not in seen]
        seen.update(new)
        for found in zip(distances(centroids[new] @ query).tolist(), new):
            heapq.heappush(waiting, found)
    return sorted(visited)


def chosen_lists(query: np.ndarray, index: tuple[np.ndarray, np.ndarray, np.ndarray, float], k: int) -> list[int]:
    """The lists to search: centroids within the ratio of the nearest, and more if these hold too few different ids."""
    centroids, graph, different, ratio = index
    found, lists, held = walk(query, centroids, graph, ratio), [], 0
    for d, c in found:
        if d > ratio * found[0][0] and held >= COPIES * (k + 1):
            break
        lists.append(c)
        held += different[c]
    return lists if held >= COPIES * (k + 1) else list(range(len(centroids)))


def route(batches: Iterator[pa.RecordBatch], sent: Broadcast, k: int) -> Iterator[pa.RecordBatch]:
    """Every query once for each list and shard to search, in batches of bounded size however many lists that are.

    ``sent`` has what ``chosen_lists`` needs and the number of shards of each list.
    """
    known, shards = sent.value
    for batch in batches:
        if not len(batch):
            continue
        vectors = unit(batch.column("embedding").flatten().to_numpy().reshape(len(batch), -1))
        waiting, rows = [], 0
        for i, vector in enumerate(vectors):
            lists = np.array(chosen_lists(vector, known, k))
            to = np.repeat(lists, shards[lists])
            shard = np.arange(len(to)) - np.repeat(np.cumsum(shards[lists]) - shards[lists], shards[lists])
            waiting.append((np.full(len(to), i), to, shard))
            rows += len(to)
            if rows >= ROUTED_ROWS or i == len(vectors) - 1:
                at, to, shard = map(np.concatenate, zip(*waiting))
                moved, waiting, rows = batch.take(pa.array(at)), [], 0
                yield pa.RecordBatch.from_arrays([pa.array(to, pa.int32()), pa.array(shard, pa.int32()), *moved.columns], ["list", "shard", "vec_id", "embedding"])


def nearest(queries: DataFrame, indexes: list[Index], k: int = 5) -> DataFrame:
    """query_id, rank from 1, vec_id and score of each query's ``k`` nearest vectors found.

    ``queries`` has vec_id and embedding; a vector is compared with those of its
    own length but not with its own id. The score is the cosine of the original
    vectors in double precision, ties go to the smaller id, and unusable queries
    have no rows, nor have those without another vector. Lists with many vectors
    are searched in shards and many queries in groups, so that no task holds all
    vectors of a list or all queries that search it.
    """
    nothing = queries.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    return reduce(DataFrame.unionAll, (nearest_of_length(queries, index, k) for index in indexes), nothing)


def nearest_of_length(queries: DataFrame, index: Index, k: int) -> DataFrame:
    schema = "query_id long, vec_id long, score double"
    size = index.centroids.shape[1]
    number = np.maximum(-(-index.sizes // SHARD_VECTORS), 1)
    sent = queries.sparkSession.sparkContext.broadcast(((index.centroids, index.graph, index.different, index.ratio), number))
    asked = queries.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where(usable() & (F.size("embedding") == size))

    groups = max(1, -(-asked.count() // SHARD_QUERIES))
    routes = partial(route, sent=sent, k=k)

    def compare(asking: pd.DataFrame, posted: pd.DataFrame) -> pd.DataFrame:
        if asking.empty or posted.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        posted = posted.sort_values("vec_id")
        vectors, found = np.stack(posted["embedding"]), []
        ids, first = np.unique(posted["vec_id"].to_numpy(), return_index=True)
        lengths = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
        for name, query in zip(asking["vec_id"], asking["embedding"]):
            score = np.einsum("ij,j->i", vectors, query) / (lengths * np.sqrt(np.einsum("j,j->", query, query)))
            score = np.maximum.reduceat(score, first)
            others = np.flatnonzero(ids != name)
            if len(others) > k:
                others = others[score[others] >= np.partition(score[others], -k)[-k]]
            best = others[np.lexsort((ids[others], -score[others]))][:k]
            found.append((np.full(len(best), name), ids[best], score[best]))
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))

    shards = F.element_at(F.lit(number.tolist()), F.col("list") + 1)
    posted = index.postings.withColumn("shard", F.pmod(F.xxhash64("vec_id"), shards).cast("int"))
    posted = posted.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    routed = asked.mapInArrow(routes, "list int, shard int, vec_id long, embedding array<double>")
    routed = routed.withColumn("group", F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int"))
    together = ["list", "shard", "group"]
    found = routed.groupBy(*together).cogroup(posted.groupBy(*together)).applyInPandas(compare, schema)
    nearest_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).withColumn("rank", F.row_number().over(nearest_first))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
