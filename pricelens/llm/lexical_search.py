"""Ranked lexical search: the documents whose terms match a text best, exactly.

A term is a run of ASCII letters, digits and characters beyond ASCII, A to Z in
lower case. A document scores, for each different term of the query,

    w * ((1000000000 * tf) div (1000 * tf + 8 * m))

where w = floor(1000 * ln((2 * N + 2) / (2 * df + 1))) is the term's weight and
m = 10 + (90 * n * N) div L the document's relative length. N documents have a
term, L terms in all; df documents have this one, tf times in the document,
which has n terms. So scores are inner products of sparse vectors.

Each task puts its documents into ball trees. No document of a ball can score
more than the centre does, plus the radius times the length of the query within
the ball's terms. A query visits balls in the order of this bound and stops
where it falls below the k-th best score so far; the documents of the leaves it
reaches are scored in whole numbers.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.llm.words import byte_texts, owners, text_blocks, word_hashes

ITEMS_AT_ONCE = 256
TREE_DOCUMENTS = 1024
LEAF_DOCUMENTS = 32
# Bytes between terms: all of ASCII but digits and letters.
GAPS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


class Queries(NamedTuple):
    """Queries as sorted distinct terms, and for each query the places of its terms among these."""

    terms: np.ndarray
    of_query: list[np.ndarray]


def read_queries(texts: list[bytes]) -> Queries:
    bounds, hashes = word_hashes(texts, lower=True, gaps=GAPS)
    terms = np.unique(hashes)
    return Queries(terms, [np.searchsorted(terms, np.unique(hashes[a:b])) for a, b in zip(bounds, bounds[1:])])


def term_counts(texts: list[bytes], terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(lengths, text, term, times): how many terms each text has, and how often each of the ``terms`` in it."""
    bounds, hashes = word_hashes(texts, lower=True, gaps=GAPS)
    at = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
    known = terms[at] == hashes
    pairs, times = np.unique(owners(bounds)[known] * len(terms) + at[known], return_counts=True)
    return np.diff(bounds), pairs // len(terms), pairs % len(terms), times


def collection_counts(docs: DataFrame, terms: np.ndarray) -> tuple[int, int, np.ndarray]:
    """(N, L, df of each of the ``terms``) over all documents."""
    sent = docs.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sent.value
        totals = np.zeros(len(known) + 2, np.int64)
        for _, texts in text_blocks(batches):
            lengths, _, term, _ = term_counts(texts, known)
            totals += np.append(np.bincount(term, minlength=len(known)), [(lengths > 0).sum(), lengths.sum()])
        at = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(totals[at])], ["at", "total"])

    totals = np.zeros(len(terms) + 2, np.int64)
    for at, total in docs.select("text").mapInArrow(count, "at long, total long").groupBy("at").agg(F.sum("total")).collect():
        totals[at] = total
    return int(totals[-2]), int(totals[-1]), totals[:-2]


class Ball(NamedTuple):
    """Documents within ``radius`` of ``centre``: two smaller balls, or a leaf's rows and their ids."""

    centre: np.ndarray
    radius: float
    present: np.ndarray  # terms that occur in it
    parts: tuple[int, int] | None
    rows: np.ndarray
    at: np.ndarray


def grow_tree(vectors: np.ndarray) -> list[Ball]:
    """A ball tree over the rows; the first ball holds them all."""
    balls: list[Ball | None] = []

    def grow(at: np.ndarray) -> int:
        rows, place = vectors[at], len(balls)
        balls.append(None)
        centre = rows.mean(axis=0)
        squares = ((rows - centre) ** 2).sum(axis=1)
        present = rows.any(axis=0)
        parts = None
        if len(at) > LEAF_DOCUMENTS:
            far = rows[squares.argmax()]
            other = rows[((rows - far) ** 2).sum(axis=1).argmax()]
            order = np.argsort(rows @ (far - other), kind="stable")
            parts = grow(at[order[: len(at) // 2]]), grow(at[order[len(at) // 2 :]])
        terms = np.flatnonzero(present)
        balls[place] = Ball(centre, math.sqrt(squares.max()), present, parts, np.zeros((0, 0)) if parts else rows[:, terms], at)
        return place

    grow(np.arange(len(vectors)))
    return balls


def bounds_of(balls: list[Ball], weights: np.ndarray) -> np.ndarray:
    """No document of a ball scores more than this for a query; an array (ball, query).

    Rounding errors are far below the margin of a millionth and one.
    """
    centres = np.stack([b.centre for b in balls]) @ weights
    within = np.sqrt(np.stack([b.present for b in balls]).astype(float) @ weights**2)
    return (centres + np.array([b.radius for b in balls])[:, None] * within) * (1 + 1e-6) + 1


class Best:
    """The ``k`` best documents of one query so far, as (-score, nameless, doc_id)."""

    def __init__(self, k: int):
        self.k, self.top = k, []

    def least(self) -> int:
        """The score from which a document still counts."""
        return -self.top[-1][0] if len(self.top) == self.k else 1

    def add(self, scores: np.ndarray, names: list[int | None]) -> None:
        self.top = sorted([*self.top, *((-int(s), name is None, name or 0) for s, name in zip(scores.tolist(), names))])[: self.k]


def search_tree(balls: list[Ball], bounds: list[float], query: np.ndarray, names: np.ndarray, best: Best) -> int:
    """Add a query's best documents, from the best bound down; returns how many documents were scored."""
    waiting, scored = [(-bounds[0], 0)], 0
    while waiting and -waiting[0][0] >= best.least():
        ball = balls[heapq.heappop(waiting)[1]]
        if ball.parts:
            for part in ball.parts:
                heapq.heappush(waiting, (-bounds[part], part))
            continue
        scores = ball.rows @ query[ball.present]  # whole numbers below 2**53, so the sums are exact
        scored += len(scores)
        good = scores >= best.least()
        if good.any():
            best.add(scores[good], names[ball.at[good]].tolist())
    return scored


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """item_id, rank from 1, doc_id and score of the ``k`` documents that match each item's text best.

    Only scores above 0 count; ties go to the smaller doc_id, to those without
    an id last. A null text has no terms. Repeated documents are ranked each;
    items that repeat both id and text are answered once, different texts under
    one id apart. Other columns are ignored. Many items are taken in blocks.
    """
    asked = items.select(F.col("item_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).distinct()
    blocks = max(1, -(-asked.count() // ITEMS_AT_ONCE))
    found = [rank_block(docs, asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b), k) for b in range(blocks)]
    ranked = found[0]
    for more in found[1:]:
        ranked = ranked.unionAll(more)
    return ranked


def rank_block(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    spark = docs.sparkSession
    asked = items.toArrow()
    ids, queries = asked.column("item_id").to_pylist(), read_queries(byte_texts(asked.column("text").combine_chunks()))
    documents, length, often = collection_counts(docs, queries.terms) if len(queries.terms) else (0, 0, [])
    if not documents:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(df) + 1))) for df in often], float)
    sent = spark.sparkContext.broadcast((queries, weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights = sent.value
        table = np.zeros((len(weights), len(queries.of_query)))
        for j, terms in enumerate(queries.of_query):
            table[terms, j] = weights[terms]
        best = [Best(k) for _ in queries.of_query]

        def take(names: list[int | None], vectors: np.ndarray) -> None:
            balls = grow_tree(vectors)
            bounds, named = bounds_of(balls, table), np.array(names, object)
            for j, top in enumerate(best):
                search_tree(balls, bounds[:, j].tolist(), table[:, j], named, top)

        names: list[int | None] = []
        parts: list[np.ndarray] = []
        for batch, texts in text_blocks(batches):
            for first in range(0, len(texts), TREE_DOCUMENTS):
                lengths, text, term, times = term_counts(texts[first : first + TREE_DOCUMENTS], queries.terms)
                relative = 10 + 90 * lengths * documents // length
                vectors = np.zeros((len(lengths), len(weights)))
                vectors[text, term] = 1_000_000_000 * times // (1000 * times + 8 * relative[text])
                some = np.flatnonzero(vectors.any(axis=1))
                chosen = batch.column("doc_id").slice(first, len(lengths)).take(pa.array(some)).to_pylist()
                if len(names) + len(chosen) > TREE_DOCUMENTS:
                    take(names, np.concatenate(parts))
                    names, parts = [], []
                names += chosen
                parts.append(vectors[some])
        if names:
            take(names, np.concatenate(parts))
        rows = [(ids[j], j, None if nameless else name, -score) for j, found in enumerate(best) for score, nameless, name in found.top]
        columns = zip(*rows) if rows else [[]] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["item_id", "item", "doc_id", "score"])

    found = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, "item_id long, item long, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
