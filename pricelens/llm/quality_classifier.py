"""A text quality classifier: naive Bayes features in a support vector machine.

A document's features are the n-grams it has: its words, and runs of one to
three word shapes (capitals, punctuation, whether the word repeats the one
before). Each indicator is scaled by the logarithm of how much more often good
than bad documents have it; a linear hinge-loss model is then fitted to the
scaled indicators by dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.words import mix, owners, text_blocks, window_hashes, word_hashes, word_spans

WORD_FEATURES = 1 << 18
SHAPES = 18
SHAPE_FEATURES = SHAPES + SHAPES**2 + SHAPES**3
FEATURES = WORD_FEATURES + SHAPE_FEATURES
SAMPLE_PER_CLASS = 4000
MIN_DOCUMENTS = 3
_CAPITAL = np.zeros(256, np.int32)
_CAPITAL[65:91] = 1
_MARK = np.zeros(256, np.int32)
_MARK[[c for c in range(33, 127) if not chr(c).isalnum()]] = 1


class Model(NamedTuple):
    weights: np.ndarray  # of the indicators, log-count ratios included
    scale: np.ndarray  # squared log-count ratios, for the length of a document's vector
    bias: float


def word_shapes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(bounds, word hashes in lower case, shape of each word from 0 to 17)."""
    raw, bounds, starts, ends = word_spans(texts)
    _, hashes = word_hashes(texts, lower=True)

    def number(kind: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(kind[raw])])
        return np.minimum(total[ends] - total[starts], 2)

    again = np.zeros(len(hashes), np.int64)
    again[1:] = (hashes[1:] == hashes[:-1]) & (owners(bounds)[1:] == owners(bounds)[:-1])
    return bounds, hashes, number(_CAPITAL) * 6 + number(_MARK) * 2 + again


def indicators(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(text, feature) of every n-gram that a text has, each once, by text."""
    bounds, hashes, shape = word_shapes(texts)
    owner = owners(bounds)
    found = [owner * FEATURES + (hashes % np.uint64(WORD_FEATURES)).astype(np.int64)]
    first, codes = WORD_FEATURES, np.zeros(len(shape), np.int64)
    for n in (1, 2, 3):
        at, _ = window_hashes(bounds, hashes, n)
        codes = sum((shape[at + k] * SHAPES ** (n - 1 - k) for k in range(n)), np.zeros(len(at), np.int64))
        found.append(owner[at] * FEATURES + first + codes)
        first += SHAPES**n
    return np.divmod(np.unique(np.concatenate(found)), FEATURES)


def training_sample(docs: DataFrame, labels: DataFrame, per_class: int) -> list[tuple[np.ndarray, int]]:
    """Features and label of up to ``per_class`` labelled documents of each class, chosen by a hash of their id.

    Labels without a document in ``docs`` are left out before the choice.
    """
    known = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("quality").alias("other"))
    known = known.where("quality = other").select(F.col("doc_id").cast("long"), "quality")
    known = known.join(docs.select(F.col("doc_id").cast("long")), "doc_id", "left_semi")
    parts = [known.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for q in (0, 1)]
    chosen = docs.sparkSession.createDataFrame([tuple(r) for p in parts for r in p.collect()], "doc_id long, quality int")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_blocks(batches):
            text, feature = indicators(texts)
            cut = np.searchsorted(text, np.arange(len(texts) + 1))
            packed = [feature[a:b].astype(np.int32).tobytes() for a, b in zip(cut, cut[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("quality"), pa.array(packed, pa.binary())], ["doc_id", "quality", "features"])

    texts = docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(chosen), "doc_id")
    rows = texts.mapInArrow(extract, "doc_id long, quality int, features binary").collect()
    rows.sort(key=lambda r: (r.doc_id, r.features))
    return [(np.frombuffer(r.features, np.int32), r.quality) for r in rows]


def log_count_ratios(sample: list[tuple[np.ndarray, int]]) -> np.ndarray:
    """How much more often good than bad documents have each feature; 0 for those that hardly any has."""
    seen = np.ones((2, FEATURES))
    size = np.full(2, 2.0)
    for features, good in sample:
        seen[good, features] += 1
        size[good] += 1
    ratios = np.log(seen[1] / size[1]) - np.log(seen[0] / size[0])
    ratios[seen.sum(0) < MIN_DOCUMENTS + 2] = 0
    return ratios


def dual_descent(rows: list[tuple[np.ndarray, np.ndarray]], signs: np.ndarray, cost: float, tolerance: float = 0.05) -> np.ndarray:
    """Weights of the linear hinge-loss model, one document's dual variable at a time.

    Passes over the documents, in a fixed random order, go on until no dual
    variable's projected gradient differs from zero by more than ``tolerance``.
    """
    weights, dual, chance = np.zeros(FEATURES + 1), np.zeros(len(rows)), np.random.default_rng(1)
    norms = [float(v @ v) for _, v in rows]
    worst = np.inf
    while worst > tolerance:
        worst = 0.0
        for i in chance.permutation(len(rows)):
            at, values = rows[i]
            slope = signs[i] * (weights[at] @ values) - 1
            if (dual[i] <= 0 and slope >= 0) or (dual[i] >= cost and slope <= 0):
                continue
            worst = max(worst, abs(slope))
            new = min(max(dual[i] - slope / norms[i], 0.0), cost)
            weights[at] += (new - dual[i]) * signs[i] * values
            dual[i] = new
    return weights


def fit(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS, cost: float = 10.0) -> Model:
    """Learn from labelled documents: ``labels`` has doc_id and quality, 1 for good and 0 for bad.

    At most ``per_class`` documents of each class are used, which bounds what
    Spark's driver holds. Null and contradictory labels are left out. Without
    documents of both classes all texts get the same score, that of the class seen.
    """
    sample = training_sample(docs, labels, per_class)
    classes = {q for _, q in sample}
    if len(classes) < 2:
        return Model(np.zeros(FEATURES, np.float32), np.zeros(FEATURES, np.float32), -1.0 if classes == {0} else 1.0)
    ratios = log_count_ratios(sample)
    rows = []
    for features, _ in sample:
        values = ratios[features]
        values = values / max(np.sqrt(values @ values), 1e-9)
        rows.append((np.append(features, FEATURES), np.append(values, 1.0)))
    weights = dual_descent(rows, np.array([2 * q - 1 for _, q in sample]), cost)
    return Model((weights[:-1] * ratios).astype(np.float32), (ratios**2).astype(np.float32), float(weights[-1]))


def scores(texts: list[bytes], model: Model) -> np.ndarray:
    """From 0 to 1, higher for better texts."""
    text, feature = indicators(texts)
    total, square = (np.bincount(text, w[feature], len(texts)) for w in (model.weights, model.scale))
    return 1 / (1 + np.exp(-2 * (total / np.sqrt(np.maximum(square, 1e-9)) + model.bias)))


def shared(docs: DataFrame, model: Model) -> Broadcast:
    """The model, of a fixed size, on all executors."""
    return docs.sparkSession.sparkContext.broadcast(tuple(model))


def score_documents(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id and score of every row; a null or empty text is scored by the bias alone."""
    sent = shared(docs, model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_blocks(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores(texts, Model(*sent.value)))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def select_good(docs: DataFrame, model: Model, least: float = 0.5) -> DataFrame:
    """The rows whose text scores ``least`` or more, with all their columns."""
    sent = shared(docs, model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_blocks(batches):
            yield batch.filter(pa.array(scores(texts, Model(*sent.value)) >= least))

    return docs.mapInArrow(run, docs.schema)
