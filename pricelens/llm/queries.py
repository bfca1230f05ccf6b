"""Corpus jobs over a folder of tables: documents, labels and embeddings (Parquet).

Each function takes a Spark session and the folder, applies one operator to the
whole table, and returns ids, counts and digests instead of texts and tokens.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm import backoff_model, license_scan, lexical_search, lsh_forest, packing, quality_classifier, quality_rules, secret_scan, similar_documents, token_alignment, tokens, vector_search
from pricelens.session import fresh_work_path


def word_vocabulary(folder: str | None = None) -> str:
    """Path of the word-level vocabulary; the folder of public tokenizers is named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens: one row per piece, with a checksum of its ids."""
    pieces = packing.pack_documents(documents(spark, data_dir), word_vocabulary())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences every document names or quotes."""
    return license_scan.scan_licences(documents(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, rule results and verdict of every document."""
    judged = quality_rules.judge_documents(documents(spark, data_dir), spark)
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets of every document: counts per base kind and all spans as kind:start:end."""
    found = secret_scan.scan_documents(documents(spark, data_dir), fresh_work_path(spark, "secret-ledger"))
    base = F.filter("spans", lambda s: s["kind"].isin(*secret_scan.BASE_KINDS))

    def written(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def number_of(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [number_of(kind) for kind in secret_scan.BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded: token count and digests of the ids and of the decoded text."""
    coded = tokens.encode_documents(documents(spark, data_dir), word_vocabulary())
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a third of the labels, by a checksum of the id, is held out from learning."""
    docs, labels = documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = quality_classifier.fit(docs, labels.where(~held_out))
    scored = quality_classifier.score_documents(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to, named by its smallest document id."""
    return similar_documents.similar_groups(documents(spark, data_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and whether it is the one to keep."""
    return lsh_forest.near_duplicates(documents(spark, data_dir))


def token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary line up in every document."""
    return token_alignment.align_documents(documents(spark, data_dir), os.environ["TOKENIZER_DIR"])


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark text best by their terms."""
    return lexical_search.rank_documents(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document; a seventh of them, by a checksum of the id, is held out from learning."""
    docs = documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    model = backoff_model.fit(docs.where(~held_out))
    scored = backoff_model.score_documents(docs, model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector, found among all."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return vector_search.nearest(vectors.where("vec_id % 50 = 0"), vector_search.build_index(vectors))
