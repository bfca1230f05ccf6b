"""Vector search against a comparison with all vectors."""

from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from pricelens.llm import vector_search

SCHEMA = "vec_id long, embedding array<double>"


def test_neighbours_are_found_among_many_lists_without_clusters(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "LIST_VECTORS", 10)
    monkeypatch.setattr(vector_search, "SAMPLE_VECTORS", 8000)
    points = vector_search.unit(np.random.default_rng(3).normal(size=(20000, 64)))
    vectors = spark.createDataFrame([(i, p) for i, p in enumerate(points.tolist())], SCHEMA)
    indexes = vector_search.build_index(vectors)
    assert len(indexes[0].centroids) > 1500
    found = {(r.query_id, r.vec_id) for r in vector_search.nearest(vectors.where("vec_id < 60"), indexes).collect()}
    dots = points[:60] @ points.T
    dots[np.arange(60), np.arange(60)] = -2
    true = {(q, int(v)) for q, row in enumerate(dots) for v in np.argsort(-row)[:5]}
    assert len(found) == 300 and len(found & true) >= 0.9 * 300


def test_repeated_rows_take_one_place(spark):
    rows = [(0, [1.0, 0.0])] * 40 + [(1, [1.0, 0.01])] * 40 + [(i, [1.0, 0.1 * i]) for i in range(2, 9)]
    vectors = spark.createDataFrame(rows, SCHEMA)
    found = vector_search.nearest(vectors.where("vec_id = 0").limit(1), vector_search.build_index(vectors)).collect()
    assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"])] == [1, 2, 3, 4, 5]


def test_queries_meet_a_part_of_the_vectors():
    """Postings of the lists searched, against the number of vectors, where these have clusters."""
    chance = np.random.default_rng(5)
    points = vector_search.unit(np.repeat(chance.normal(size=(100, 32)), 60, axis=0) + 0.5 * chance.normal(size=(6000, 32)))
    centroids = vector_search.fit_centroids(points, 100)
    graph = np.argsort(-(centroids @ centroids.T), axis=1)[:, 1:17]
    _, lists = vector_search.lists_of(points, centroids)
    sizes = np.bincount(lists, minlength=len(centroids))
    known = centroids, graph, sizes, vector_search.fit_ratio(points, centroids)
    met = [sizes[vector_search.chosen_lists(q, known, 5)].sum() for q in points[::50]]
    assert np.mean(met) < 0.2 * len(points)


def test_vectors_of_every_length_are_searched(spark):
    chance = np.random.default_rng(1)
    rows = [(i, chance.normal(size=3 if i % 10 == 0 else 8).tolist()) for i in range(200)]
    rows += [(200, [1.0]), (201, None), (202, [0.0] * 8), (203, [1.0, None, 2.0]), (204, [float("nan")] * 3), (None, [1.0] * 8), (205, rows[5][1])]
    vectors = spark.createDataFrame(rows, SCHEMA)
    found = vector_search.nearest(vectors.where("vec_id % 5 = 0 or vec_id > 200"), vector_search.build_index(vectors)).collect()

    def cosine(a, b):
        return np.dot(a, b) / np.sqrt(np.dot(a, a) * np.dot(b, b))

    good = dict(rows[:201]) | {205: rows[5][1]}
    expected = set()
    for query in [*range(0, 201, 5), 205]:
        others = [v for v in good if v != query and len(good[v]) == len(good[query])]
        best = sorted(others, key=lambda v: (-round(cosine(good[query], good[v]), 12), v))[:5]
        expected |= {(query, rank, v) for rank, v in enumerate(best, 1)}
    assert {(r.query_id, r["rank"], r.vec_id) for r in found} == expected
    assert vector_search.nearest(vectors, vector_search.build_index(vectors.limit(0))).count() == 0


def test_queries_leave_in_small_batches_and_are_compared_in_groups(spark, monkeypatch):
    points = np.random.default_rng(8).normal(size=(600, 8))
    vectors = spark.createDataFrame([(i, p) for i, p in enumerate(points.tolist())], SCHEMA)
    monkeypatch.setattr(vector_search, "LIST_VECTORS", 20)
    indexes = vector_search.build_index(vectors)
    expected = sorted(vector_search.nearest(vectors, indexes).collect())

    monkeypatch.setattr(vector_search, "SHARD_VECTORS", 7)
    monkeypatch.setattr(vector_search, "ROUTED_ROWS", 50)
    monkeypatch.setattr(vector_search, "SHARD_QUERIES", 100)
    index = indexes[0]
    known = SimpleNamespace(value=((index.centroids, index.graph, index.different, index.ratio), -(-index.sizes // 7)))
    asked = pa.RecordBatch.from_arrays([pa.array(range(600)), pa.array(points.tolist())], ["vec_id", "embedding"])
    sent = list(vector_search.route(iter([asked]), known, 5))
    assert max(map(len, sent)) < 50 + sum(-(-index.sizes // 7)) < sum(map(len, sent))
    assert sorted(vector_search.nearest(vectors, indexes).collect()) == expected
