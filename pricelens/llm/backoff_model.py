"""A Katz backoff language model over words, learned from and applied to whole corpora.

The probability of a word after the two before it comes from how often the
three were seen together, reduced by the Good-Turing estimate; what the
reductions free goes to the words not seen there, in proportion to their
probability after one word, which backs off to that of the word alone:

    P(w | g h) = d(r) * r / (count(g h) + 1)   if the three words were seen r times
               = weight(g h) * P(w | h)        otherwise
    P(w | h)   = d(r) * r / (count(h) + 1)     if the pair was seen r times
               = weight(h) * P(w)              otherwise
    P(w)       = (count(w) + 1) / (all words + different words + 1)

The weights make the probabilities after each context sum to exactly 1, with
one share of P for all unknown words. A context never seen has weight 1. Words
and runs of words are named by 64-bit fingerprints of their lower-case text.

A text's score is the sum over its tokens of log P(w) + log weight(h) + log
weight(g h), and for each seen run of the difference that its upper line makes.
So the model is one table of additive terms by word and by run, spread over the
cluster; texts look up the most frequent terms in place and join the others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.stages import remove, stored
from pricelens.llm.words import mix, text_blocks, word_hashes

START, END = 0x5354415254, 0x454E44
DISCOUNTED = 5
FREQUENT_TERMS = 1 << 18
CHUNK_TOKENS = 1 << 22
BATCH_ROWS = 1 << 17
MIXER = np.uint64(0x9E3779B97F4A7C15)


class Model(NamedTuple):
    terms: DataFrame  # key, base, score, times: of words with base, of runs of words without
    tokens: int
    different: int
    start_weight: float  # log10


def token_pairs(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, history, token) of all tokens: each text's words and then an end."""
    bounds, hashes = word_hashes(texts, lower=True)
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds) + 1)
    return owner, np.insert(hashes, bounds[:-1], np.uint64(START)), np.insert(hashes, bounds[1:], np.uint64(END))


def pair_keys(history: np.ndarray, token: np.ndarray) -> np.ndarray:
    return mix(history * MIXER + token)


def word_runs(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """(text, key, context, shorter, triple) of all runs of two and three tokens.

    ``context`` names the run without its last token, ``shorter`` that without its first.
    """
    owner, history, token = token_pairs(texts)
    pairs = pair_keys(history, token)
    third = np.flatnonzero(owner[1:] == owner[:-1]) + 1
    triples = owner[third], pair_keys(pairs[third - 1], token[third]), pairs[third - 1], pairs[third]
    joined = map(np.concatenate, zip((owner, pairs, history, token), triples))
    return *joined, np.arange(len(owner) + len(third)) >= len(owner)


def in_chunks(batches: Iterator[pa.RecordBatch], parts: Callable[[list[bytes]], tuple[np.ndarray, ...]]) -> Iterator[tuple[np.ndarray, ...]]:
    """What ``parts`` finds in many texts together, so that repeats are summed before they travel."""
    waiting, size = [], 0
    for _, texts in text_blocks(batches):
        waiting.append(parts(texts))
        size += len(waiting[-1][0])
        if size >= CHUNK_TOKENS:
            yield tuple(map(np.concatenate, zip(*waiting)))
            waiting, size = [], 0
    if waiting:
        yield tuple(map(np.concatenate, zip(*waiting)))


def word_counts(docs: DataFrame) -> DataFrame:
    """key and times of every word, the end of a text included."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, tokens in in_chunks(batches, token_pairs):
            words, times = np.unique(tokens, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(times)], ["key", "times"])

    return docs.select("text").mapInArrow(count, "key long, times long").groupBy("key").agg(F.sum("times").alias("times"))


def run_counts(docs: DataFrame) -> DataFrame:
    """key, context, shorter, triple and times of every run of two or three tokens."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, keys, context, shorter, triple in in_chunks(batches, word_runs):
            keys, at, times = np.unique(keys, return_index=True, return_counts=True)
            columns = [keys.view(np.int64), context[at].view(np.int64), shorter[at].view(np.int64), triple[at], times]
            yield from pa.Table.from_arrays([*map(pa.array, columns)], ["key", "context", "shorter", "triple", "times"]).to_batches(BATCH_ROWS)

    counted = docs.select("text").mapInArrow(count, "key long, context long, shorter long, triple boolean, times long")
    return counted.groupBy("key", "context", "shorter", "triple").agg(F.sum("times").alias("times"))


def discounts(seen: list[int]) -> list[float]:
    """What share of a count of 1, 2 ... 5 to keep, by Good-Turing with Katz's correction; larger counts are kept whole.

    ``seen`` has the number of runs that occur once, twice ... six times. Where
    these are too irregular to give a share between 0 and 1, the nearest share
    that leaves something on either side is taken.
    """
    n = [0, *(max(s, 1) for s in seen)]
    excess = (DISCOUNTED + 1) * n[DISCOUNTED + 1] / n[1]
    shares = []
    for r in range(1, DISCOUNTED + 1):
        share = ((r + 1) * n[r + 1] / (r * n[r]) - excess) / (1 - excess) if excess < 1 else 1.0
        shares.append(min(max(share, 0.05), 0.99))
    return shares


def backed_off(runs: DataFrame, shorter: DataFrame, after: DataFrame, name: str, made: list[str]) -> tuple[DataFrame, DataFrame]:
    """(runs with key, log, score and times; weights with context and weight) of runs of one length.

    ``shorter`` has the log-probability of each run without its first token,
    ``after`` how often each context was seen. ``score`` is what a seen run adds
    to the weight of its context and the log-probability of the shorter run.
    """
    often = {r.times: r["count"] for r in runs.where(F.col("times") <= DISCOUNTED + 1).groupBy("times").count().collect()}
    shares = discounts([often.get(r, 0) for r in range(1, DISCOUNTED + 2)])
    share = F.element_at(F.array(*map(F.lit, [*shares, 1.0])), F.least("times", F.lit(DISCOUNTED + 1)).cast("int"))
    known = stored(runs.select("key", "context", "shorter", "times", (share * F.col("times")).alias("reduced")).join(shorter, "shorter").drop("shorter"), f"{name}-counts", made)
    sums = known.groupBy("context").agg(F.sum("reduced").alias("seen"), F.sum(F.pow(F.lit(10.0), "shorter_log")).alias("shorter_seen"))
    weight = F.log10((1 - F.col("seen") / (F.col("after") + 1)) / (1 - F.col("shorter_seen")))
    weights = stored(sums.join(after, "context").select("context", "after", weight.alias("weight")), f"{name}-weights", made)
    log = F.log10(F.col("reduced") / (F.col("after") + 1))
    scored = known.join(weights, "context").select("key", log.alias("log"), (log - F.col("weight") - F.col("shorter_log")).alias("score"), "times")
    return stored(scored, f"{name}-scores", made), weights.select("context", "weight")


def fit(docs: DataFrame) -> Model:
    """Learn from the texts of ``docs``; a null text is an end alone. An empty table knows no word."""
    made: list[str] = []
    words = stored(word_counts(docs), "word-counts", made)
    runs = stored(run_counts(docs), "run-counts", made)
    size = words.agg(F.sum("times"), F.count("*"), F.sum(F.when(F.col("key") == END, F.col("times")))).first()
    tokens, different, texts = (x or 0 for x in size)

    words = words.withColumn("base", F.log10((F.col("times") + 1) / F.lit(float(tokens + different + 1))))
    after = words.select(F.col("key").alias("context"), F.col("times").alias("after"))
    after = after.unionAll(docs.sparkSession.createDataFrame([(START, int(texts))], "context long, after long"))
    pairs, word_weights = backed_off(runs.where("not triple"), words.select(F.col("key").alias("shorter"), F.col("base").alias("shorter_log")), after, "pair", made)
    after = pairs.select(F.col("key").alias("context"), F.col("times").alias("after"))
    triples, pair_weights = backed_off(runs.where("triple"), pairs.select(F.col("key").alias("shorter"), F.col("log").alias("shorter_log")), after, "triple", made)

    def with_weight(table: DataFrame, weights: DataFrame, base: str, score: str) -> DataFrame:
        joined = table.join(weights.withColumnRenamed("context", "key"), "key", "left")
        return joined.select("key", F.expr(base).alias("base"), (F.col(score) + F.coalesce("weight", F.lit(0.0))).alias("score"), "times")

    terms = with_weight(words, word_weights, "base", "base").unionAll(with_weight(pairs, pair_weights, "cast(null as double)", "score"))
    terms = stored(terms.unionAll(triples.select("key", F.lit(None).cast("double").alias("base"), "score", "times")), "model-terms")
    start = word_weights.where(F.col("context") == START).first()
    remove(docs.sparkSession, made)
    return Model(terms, tokens, different, start.weight if start else 0.0)


def score_documents(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id, n_tokens, n_known, base_score (by P(w) alone) and score of every row, both log10.

    An empty or null text is scored for its end. Repeated rows and ids stay apart.
    """
    unknown = -float(np.log10(model.tokens + model.different + 1))

    def most_frequent(kind: str) -> tuple[np.ndarray, ...]:
        top = model.terms.where(kind).orderBy(F.desc("times"), "key").limit(FREQUENT_TERMS).toArrow().sort_by("key")
        keys = top.column("key").to_numpy().view(np.uint64)
        order = np.argsort(keys)
        return keys[order], *(top.column(c).cast(pa.float64()).to_numpy(zero_copy_only=False)[order] for c in ("base", "score"))

    end = model.terms.where((F.col("key") == END) & F.col("base").isNotNull()).select("base").first()
    always = (end.base if end else unknown, int(end is not None), model.start_weight)
    sent = docs.sparkSession.sparkContext.broadcast((most_frequent("base is not null"), most_frequent("base is null")))
    names = ["row", "doc_id", "key", "is_word", "times", "n_tokens", "known", "base", "score"]

    def find(keys: np.ndarray, among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(among):
            return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
        at = np.minimum(np.searchsorted(among, keys), len(among) - 1)
        return at, among[at] == keys

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (words, word_base, word_score), (runs, _, run_score) = sent.value
        first = TaskContext.get().partitionId() << 33
        for batch, texts in text_blocks(batches):
            n = len(texts)
            owner, _, token = token_pairs(texts)
            run_owner, keys, *_ = word_runs(texts)
            n_tokens = np.bincount(owner, minlength=n)
            inner = np.flatnonzero(np.arange(len(owner)) != np.cumsum(n_tokens)[owner] - 1)
            at, known = find(token[inner], words)
            seen, of = at[known], owner[inner][known]
            base = np.bincount(of, word_base[seen], n) + always[0]
            score = np.bincount(of, word_score[seen], n) + always[0] + always[2]
            n_known = np.bincount(of, minlength=n) + always[1]
            at, found = find(keys, runs)
            score += np.bincount(run_owner[found], run_score[at[found]], n)

            rest = [(owner[inner][~known], token[inner][~known], True), (run_owner[~found], keys[~found], False)]
            rows = [[np.arange(n), np.zeros(n, np.uint64), np.zeros(n, bool), np.zeros(n, np.int64), n_tokens, n_known, base, score]]
            for text, key, is_word in rest:
                nothing = np.zeros(len(key), np.int64)
                rows.append([text, key, np.full(len(key), is_word), nothing + 1, nothing, nothing, nothing.astype(float), nothing.astype(float)])
            text, key, *others = map(np.concatenate, zip(*rows))
            yield pa.RecordBatch.from_arrays([pa.array(first + text), batch.column("doc_id").take(pa.array(text)), pa.array(key.view(np.int64)), *map(pa.array, others)], names)
            first += n

    asked = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "row long, doc_id long, key long, is_word boolean, times long, n_tokens long, known long, base double, score double"
    )
    terms = model.terms.select("key", F.col("base").isNotNull().alias("is_word"), F.col("base").alias("term_base"), F.col("score").alias("term_score"))
    joined = asked.join(terms.hint("shuffle_hash"), ["key", "is_word"], "left")
    missing = F.when(F.col("is_word"), F.lit(unknown)).otherwise(F.lit(0.0))
    base_term = F.when(F.col("is_word"), F.coalesce("term_base", F.lit(unknown))).otherwise(F.lit(0.0))
    return (
        joined.groupBy("row", "doc_id")
        .agg(
            F.sum("n_tokens").alias("n_tokens"),
            F.sum(F.col("known") + (F.col("is_word") & F.col("term_base").isNotNull()).cast("long")).alias("n_known"),
            F.sum(F.col("base") + F.col("times") * base_term).alias("base_score"),
            F.sum(F.col("score") + F.col("times") * F.coalesce("term_score", missing)).alias("score"),
        )
        .drop("row")
    )
