"""Which tokens of one vocabulary stand for which of another, over a corpus.

Two tokenizers cut the same text differently. Where a token of each ends at the
same byte, the text is cut into groups, and all tokens of one vocabulary in a
group are linked with those of the other. How many documents link two ids tells
how well one stands for the other.

Texts are handled many at once, as Arrow arrays: token lists are flattened, the
running sums of their byte lengths give every token's end, and hash joins on the
ends find the common ones. Each task counts its documents' id pairs, Spark adds
the counts up, and every document looks up the totals of its pairs.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.stages import remove, stored
from pricelens.llm.words import text_blocks

FREQUENT_PAIRS = 1 << 20
CHUNK_PAIRS = 1 << 22
# How the byte-level vocabulary cuts text into words.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ALIGNMENT = pa.schema(
    [*((c, pa.int64()) for c in ("n_a", "n_b", "n_groups", "n_links")), ("groups_sha256", pa.string()), ("pairs", pa.list_(pa.int64())), ("times", pa.list_(pa.int64()))]
)


class Vocabularies(NamedTuple):
    """The files' contents: ranks of the byte-level vocabulary, and the piece model."""

    ranks: bytes
    pieces: bytes


def read_vocabularies(folder: str) -> Vocabularies:
    """The two public vocabularies in the folder, read on Spark's driver."""
    contents = []
    for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model"):
        with open(os.path.join(folder, name), "rb") as f:
            contents.append(f.read())
    return Vocabularies(*contents)


class Tokenizers:
    """Both tokenizers, the bytes of their tokens, and each id as written between separators."""

    def __init__(self, files: Vocabularies):
        import sentencepiece
        import tiktoken

        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, files.ranks.splitlines())}
        self.bytes_encoding = tiktoken.Encoding("bytes", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.piece_encoding = sentencepiece.SentencePieceProcessor(model_proto=files.pieces)
        of_byte = {f"<0x{b:02X}>": bytes([b]) for b in range(256)}
        names = self.piece_encoding.id_to_piece(list(range(self.piece_encoding.get_piece_size())))
        pieces = [of_byte.get(p) or p.replace("▁", " ").encode() for p in names]
        self.tokens = [pa.array(sorted(ranks, key=ranks.get), pa.large_binary()), pa.array(pieces, pa.large_binary())]
        self.sizes = [len(t) for t in self.tokens]
        written = [f"{i}{end}".encode() for size, ends in zip(self.sizes, (",|", ",;")) for end in ends for i in range(size)]
        self.written = pa.array(written, pa.large_binary())

    def encode(self, texts: list[str]) -> tuple[pa.Array, pa.Array]:
        """Token ids of each text after a space, by both."""
        ids = [self.bytes_encoding.encode_ordinary(" " + t) for t in texts], self.piece_encoding.encode(texts, num_threads=1)
        return tuple(pa.array(i, pa.list_(pa.int32())) for i in ids)


@lru_cache(maxsize=2)
def loaded(files: Vocabularies) -> Tokenizers:
    """The tokenizers, made once in each Python worker."""
    return Tokenizers(files)


def joined_bytes(ids: pa.Array, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray, memoryview]:
    """(bounds, ends, bytes): of each list's tokens among all, where each token ends, and their joined bytes."""
    bounds, flat = np.append(0, np.cumsum(ids.value_lengths().to_numpy())), ids.flatten()
    if not len(flat):
        return bounds, np.zeros(0, np.int64), memoryview(b"")
    _, ends, joined = tokens.take(flat).buffers()
    return bounds, np.frombuffer(ends, np.int64)[1 : len(flat) + 1], memoryview(joined).cast("B")


def aligned(texts: list[bytes], both: Tokenizers) -> pa.Table:
    """n_a, n_b, n_groups, n_links, groups_sha256, pairs and times of each text; texts that no tokens spell have none."""
    spelled = np.array([bool(t) for t in texts], bool)
    ids = both.encode([t.decode() for t in texts])
    for lists, tokens in zip(ids, both.tokens):
        bounds, ends, found = joined_bytes(lists, tokens)
        cuts = np.append(0, ends)[bounds].tolist()
        spelled &= [found[a:b] == b" " + t for a, b, t in zip(cuts, cuts[1:], texts)]

    nothing = pa.table({"n_a": [0], "n_b": [0], "n_groups": [0], "n_links": [0], "groups_sha256": [""], "pairs": [[]], "times": [[]]}, schema=ALIGNMENT)
    if not spelled.any():
        return nothing.take(pa.array(np.zeros(len(texts), int)))
    kept = pa.array(np.flatnonzero(spelled))
    ids = [lists.take(kept) for lists in ids]
    (bounds_a, ends_a, _), (bounds_b, ends_b, _) = (joined_bytes(lists, tokens) for lists, tokens in zip(ids, both.tokens))
    flat = [lists.flatten() for lists in ids]
    # All texts are spelled alike by both, so the same end is the same place of the same text.
    common = pa.table({"end": ends_a}).join(pa.table({"end": ends_b}), "end", join_type="inner", use_threads=False)
    common = np.sort(common.column("end").to_numpy())
    group_a, group_b = np.searchsorted(common, ends_a), np.searchsorted(common, ends_b)

    sides = pa.table({"group": group_a, "a": flat[0]}), pa.table({"group": group_b, "b": flat[1]})
    sides = [t.group_by(t.column_names, use_threads=False).aggregate([([], "count_all")]).rename_columns([*t.column_names, f"times_{n}"]) for t, n in zip(sides, "ab")]
    links = sides[0].join(sides[1], "group", join_type="inner", use_threads=False)
    group, a, b, times_a, times_b = (links.column(c).to_numpy().astype(np.int64) for c in ("group", "a", "b", "times_a", "times_b"))
    ends_of_text = np.append(0, ends_a)[bounds_a]
    text_of_group = np.searchsorted(ends_of_text, common) - 1
    pair_count = both.sizes[0] * both.sizes[1]
    keys = text_of_group[group] * pair_count + a * both.sizes[1] + b
    order = np.argsort(keys, kind="stable")
    keys, first = np.unique(keys[order], return_index=True)
    times = np.add.reduceat((times_a * times_b)[order], first) if len(first) else np.zeros(0, np.int64)

    n = len(kept)
    text_of_pair = keys // pair_count
    pair_bounds = np.searchsorted(text_of_pair, np.arange(n + 1))
    links_before = np.append(0, np.cumsum(times))
    digests = written_groups(flat, (group_a, group_b), (bounds_a, bounds_b), both)
    columns = {
        "n_a": np.diff(bounds_a),
        "n_b": np.diff(bounds_b),
        "n_groups": np.bincount(text_of_group, minlength=n),
        "n_links": np.diff(links_before[pair_bounds]),
        "groups_sha256": pa.array(digests, pa.string()),
        "pairs": pa.ListArray.from_arrays(pa.array(pair_bounds, pa.int32()), pa.array(keys % pair_count)),
        "times": pa.ListArray.from_arrays(pa.array(pair_bounds, pa.int32()), pa.array(times)),
    }
    place = np.full(len(texts), n)
    place[spelled] = np.arange(n)
    return pa.concat_tables([pa.table(columns, schema=ALIGNMENT), nothing]).take(pa.array(place))


def written_groups(flat: list[pa.Array], groups: tuple[np.ndarray, ...], bounds: tuple[np.ndarray, ...], both: Tokenizers) -> list[str]:
    """Digest of each text's groups, written as ``a1,a2|b1;a3|b2,b3``."""
    (a, b), (group_a, group_b), (size_a, size_b) = (f.to_numpy().astype(np.int64) for f in flat), groups, both.sizes
    last_a, last_b = (np.append(g[1:] != g[:-1], True)[: len(g)] for g in groups)
    codes = np.zeros(len(a) + len(b), np.int64)
    codes[np.arange(len(a)) + np.searchsorted(group_b, group_a)] = a + size_a * last_a
    codes[np.arange(len(b)) + np.searchsorted(group_a, group_b, "right")] = b + size_b * last_b + 2 * size_a
    words = both.written.take(pa.array(codes))
    ends = np.frombuffer(words.buffers()[1], np.int64)[bounds[0] + bounds[1]].tolist()
    spelled = memoryview(words.buffers()[2] or b"")
    return [hashlib.sha256(spelled[x : y - 1]).hexdigest() for x, y in zip(ends, ends[1:])]


def pair_counts(alignments: DataFrame) -> DataFrame:
    """pair and documents: how many rows hold each id pair linked."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0

        def counted() -> Iterator[pa.RecordBatch]:
            pairs = pa.table({"pair": pa.chunked_array(waiting, pa.int64())})
            yield from pairs.group_by("pair", use_threads=False).aggregate([([], "count_all")]).rename_columns(["pair", "documents"]).to_batches(1 << 17)

        for batch in batches:
            waiting.append(batch.column("pairs").flatten())
            size += len(waiting[-1])
            if size >= CHUNK_PAIRS:
                yield from counted()
                waiting, size = [], 0
        if size:
            yield from counted()

    partial = alignments.select("pairs").mapInArrow(count, "pair long, documents long")
    return partial.groupBy("pair").agg(F.sum("documents").alias("documents"))


def align_documents(docs: DataFrame, folder: str, frequent: int = FREQUENT_PAIRS) -> DataFrame:
    """How two vocabularies' tokens of every whole text line up; one row for each row.

    Returns doc_id, n_a, n_b (tokens), n_groups, n_links (pairs of tokens in one
    group), n_best (links whose pair is the one that most documents hold for
    its first id, ties included), count_sum (over the links, how many documents
    hold the pair) and groups_sha256. A text that is null or empty, or that a
    vocabulary cannot spell exactly, has zeros and an empty digest and adds to
    no count. Repeated rows stay and count each. Other columns are ignored.

    The totals of the ``frequent`` most frequent pairs are sent to all tasks,
    those of the others are joined. ``folder`` holds the vocabulary files.
    """
    spark = docs.sparkSession
    files = read_vocabularies(folder)
    sent_files = spark.sparkContext.broadcast(files)
    figures = ["n_a", "n_b", "n_groups", "n_links"]
    row_type = "row long, doc_id long, " + ", ".join(f"{c} long" for c in figures) + ", groups_sha256 string, "

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, first = loaded(sent_files.value), TaskContext.get().partitionId() << 33
        for batch, texts in text_blocks(batches):
            table = aligned(texts, both)
            table = table.add_column(0, "doc_id", batch.column("doc_id")).add_column(0, "row", pa.array(np.arange(first, first + len(texts))))
            first += len(texts)
            yield from table.combine_chunks().to_batches()

    made: list[str] = []
    columns = docs.select(F.col("doc_id").cast("long"), "text")
    alignments = stored(columns.mapInArrow(align, row_type + "pairs array<long>, times array<long>"), "alignments", made)
    counts = stored(pair_counts(alignments), "pair-counts", made)

    size_a, size_b = loaded(files).sizes
    first_id = F.expr(f"pair div {size_b}").alias("a")
    most = stored(counts.groupBy(first_id).agg(F.max("documents").alias("most")), "best-counts", made)
    best = np.zeros(size_a, np.int64)
    for row in most.collect():  # no more rows than the first vocabulary has ids
        best[row.a] = row.most
    top = counts.orderBy(F.desc("documents"), "pair").limit(frequent).toArrow().sort_by("pair")
    sent = spark.sparkContext.broadcast((*(top.column(c).to_numpy() for c in ("pair", "documents")), best))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, documents, best = sent.value
        for batch in batches:
            pairs, times = (batch.column(c).flatten().to_numpy() for c in ("pairs", "times"))
            owner = np.repeat(np.arange(len(batch)), batch.column("pairs").value_lengths().to_numpy())
            at = np.minimum(np.searchsorted(known, pairs), max(len(known) - 1, 0))
            found = known[at] == pairs if len(known) else np.zeros(len(pairs), bool)
            held = np.where(found, documents[at] if len(known) else 0, 0)
            good = found & (held == best[pairs // size_b])
            totals = [np.bincount(owner, times * x, len(batch)).astype(np.int64) for x in (good, held)]
            rest = np.bincount(owner[~found], minlength=len(batch))
            offsets = pa.array(np.append(0, np.cumsum(rest)), pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, pa.array(x[~found])) for x in (pairs, times)]
            names = ["row", "doc_id", *figures, "groups_sha256"]
            yield pa.RecordBatch.from_arrays([*map(batch.column, names), *map(pa.array, totals), *lists], [*names, "n_best", "count_sum", "pairs", "times"])

    looked_up = stored(alignments.mapInArrow(look_up, row_type + "n_best long, count_sum long, pairs array<long>, times array<long>"), "looked-up-alignments")
    remove(spark, made[:1])
    rest = looked_up.where(F.size("pairs") > 0).select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", F.col("link.pairs").alias("pair"), "link.times")
    rest = rest.join(counts, "pair").withColumn("a", first_id).join(most, "a").groupBy("row")
    rest = rest.agg(F.sum(F.when(F.col("documents") == F.col("most"), F.col("times")).otherwise(0)).alias("more_best"), F.sum(F.col("times") * F.col("documents")).alias("more_sum"))
    whole = looked_up.join(rest, "row", "left")
    added = [(F.col(c) + F.coalesce(more, F.lit(0))).alias(c) for c, more in (("n_best", "more_best"), ("count_sum", "more_sum"))]
    return whole.select("doc_id", *figures, *added, "groups_sha256")
