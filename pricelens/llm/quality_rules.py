"""Keeping or rejecting documents by rules whose reliability is learned from the corpus.

Two hard rules reject a document outright: fewer than 50 words, or more than
half of the words in 3-word windows that the text repeats. For the others, soft
rules each vote for or against a document or abstain. Expectation-maximisation
over the vote patterns of all documents estimates how often each rule is right,
without labels, and a document stays if it is more likely good than bad.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.stages import stored
from pricelens.llm.words import mix, owners, text_blocks, window_hashes, word_hashes

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_letters", "n_capitals", "n_shouts", "n_marks"]
SYMBOLS = b"#*$%&|<>"
SPACES = b"\t\n\x0b\x0c\r "
CAPITALS = bytes(range(65, 91))
LETTERS = CAPITALS + bytes(range(97, 123))
MARKS = bytes(set(range(33, 127)) - set(LETTERS) - set(range(48, 58)))
FOLLOW_BYTES = bytes(range(0x80, 0xC0))
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


def n_of(text: bytes, which: bytes) -> int:
    return len(text) - len(text.translate(None, which))


def line_counts(text: bytes) -> tuple[int, int]:
    """(lines with a word, those of them that equal an earlier line)."""
    lines = [line for line in text.split(b"\n") if line.strip(SPACES)]
    return len(lines), len(lines) - len(set(lines))


def repeated_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(words, words in 3-word windows that occur twice or more in their text) of each text."""
    bounds, hashes = word_hashes(texts)
    owner = owners(bounds)
    at, windows = window_hashes(bounds, hashes, 3)
    _, which, times = np.unique(mix(windows + owner[at].astype(np.uint64)), return_inverse=True, return_counts=True)
    twice = at[times[which] > 1]
    covered = np.zeros(len(hashes), bool)
    for k in range(3):
        covered[twice + k] = True
    return np.diff(bounds), np.bincount(owner[covered], minlength=len(texts))


def text_counts(docs: DataFrame) -> DataFrame:
    """The counts that the rules look at, one row per input row; a null text has no words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_blocks(batches):
            n_words, n_repeat = repeated_words(texts)
            lines = [line_counts(t) for t in texts]
            columns = [
                n_words,
                [len(t) - n_of(t, SPACES + FOLLOW_BYTES) for t in texts],
                [n_of(t, SYMBOLS) for t in texts],
                [repeats for _, repeats in lines],
                n_repeat,
                [n for n, _ in lines],
                [n_of(t, LETTERS) for t in texts],
                [n_of(t, CAPITALS) for t in texts],
                [t.count(b"!!") for t in texts],
                [n_of(t, MARKS) for t in texts],
            ]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns)], ["doc_id", *COUNTS])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS))


def votes() -> dict[str, Column]:
    """Each soft rule's vote: 1 for the document, 0 against it, null to abstain."""

    def share(part: str, whole: str) -> Column:
        return F.col(part) / F.greatest(F.col(whole), F.lit(1))

    def between(value: Column, good: float, bad: float) -> Column:
        return F.when(value <= good, 1).when(value > bad, 0)

    word_length = share("word_chars", "n_words")
    return {
        "word_length": F.when(word_length.between(3, 10), 1).when((word_length < 2) | (word_length > 15), 0),
        "symbols": between(share("n_symbols", "n_words"), 0.02, 0.1),
        "repeated_lines": between(share("n_dup_lines", "n_lines"), 0.1, 0.5),
        "repeated_words": between(share("n_repeat_words", "n_words"), 0.1, 0.3),
        "capitals": between(share("n_capitals", "n_letters"), 0.15, 0.4),
        "shouts": between(share("n_shouts", "n_words"), 0.02, 0.1),
        "marks": between(share("n_marks", "word_chars"), 0.06, 0.1),
    }


def learn_accuracies(patterns: np.ndarray, weights: np.ndarray, prior_votes: float = 10.0) -> np.ndarray:
    """Probability that a document is good, for each vote pattern.

    ``patterns`` has a row per pattern and a column per rule: 1, 0 or -1 for an
    abstention. Each rule's vote probabilities given a good and a bad document
    are estimated in turn with the documents' probabilities until these settle.
    ``prior_votes`` imagined votes per class, in which good documents are seldom
    voted against, keep "good" from changing places with "bad" and rare votes
    from being taken as certain.
    """
    cast = np.stack([patterns == 1, patterns == 0, patterns == -1]).astype(float)
    prior = prior_votes * np.array([[0.85, 0.03, 0.12], [0.45, 0.45, 0.1]])
    good = np.where((patterns == 0).any(1), 0.1, 0.9)
    while True:
        by_class = np.stack([good, 1 - good]) * weights
        seen = np.einsum("cp,vpr->cvr", by_class, cast) + prior[:, :, None]
        chance = np.log(seen / seen.sum(1, keepdims=True))
        share = (by_class.sum(1) + 1) / (weights.sum() + 2)
        score = np.log(share)[:, None] + np.einsum("cvr,vpr->cp", chance, cast)
        new = 1 / (1 + np.exp(np.clip(score[1] - score[0], -500, 500)))
        if np.abs(new - good).max(initial=0) < 1e-9:
            return new
        good = new


def judge_documents(docs: DataFrame, spark: SparkSession) -> DataFrame:
    """Counts, hard-rule result, probability of being good and verdict, one row per input row.

    Returns doc_id, the counts, base_failed, quality (null if base_failed) and
    kept. Repeated rows get the same verdict; an empty table gives no rows.
    The counts are stored once in the shared work folder. The vote patterns
    that are learned from are at most 3 ** 7, whatever the corpus.
    """
    counts = stored(text_counts(docs), "text-counts")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    rules = votes()
    pattern = sum((F.coalesce(vote, F.lit(-1)) + 1) * 3**k for k, vote in enumerate(rules.values()))
    judged = counts.withColumns({"base_failed": failed, "pattern": pattern.cast("int")})
    seen = judged.where("not base_failed").groupBy("pattern").count().orderBy("pattern").collect()
    codes = np.array([r["pattern"] for r in seen], int)
    quality = learn_accuracies(codes[:, None] // 3 ** np.arange(len(rules)) % 3 - 1, np.array([r["count"] for r in seen], float)) if seen else []
    learned = spark.createDataFrame([(int(p), float(q)) for p, q in zip(codes, quality)], "pattern int, quality double")
    return (
        judged.join(F.broadcast(learned), "pattern", "left")
        .withColumn("quality", F.when(~F.col("base_failed"), F.col("quality")))
        .select("doc_id", *COUNTS, "base_failed", "quality", (~F.col("base_failed") & (F.col("quality") >= 0.5)).alias("kept"))
        .withColumn("kept", F.coalesce("kept", F.lit(False)))
    )
