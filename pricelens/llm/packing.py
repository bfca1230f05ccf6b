"""Packing tokenised documents into training sequences of a fixed length.

Minimum bin slack: for each sequence, a subset-sum table over the lengths of
the waiting pieces (one bit per reachable total) gives the multiset that fills
it closest to capacity; walking the table back gives how many pieces of each
length to take. What slack is left is closed by cutting one more piece.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.tokens import WordBpe, vocabulary_text
from pricelens.llm.words import text_blocks

END_OF_DOCUMENT = 2
WAITING_TOKENS = 1 << 19
PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // 4

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[: 4 * at]), self._replace(start=self.start + at, ids=self.ids[4 * at :])


def fullest(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How many pieces of each length to take so that their total is as near to ``capacity`` as can be.

    ``counts`` has the number of pieces of each length. Bit t of ``reach`` says
    that the total t can be made from the lengths seen so far.
    """
    reach, most, steps = 1, (2 << capacity) - 1, []
    for length in sorted(counts, reverse=True):
        left, units = min(counts[length], capacity // length), 1
        while left:
            units = min(units, left)
            steps.append((length, units, reach))
            reach |= reach << length * units & most
            left, units = left - units, 2 * units
        if reach >> capacity:
            break
    total, taken = reach.bit_length() - 1, defaultdict(int)
    for length, units, before in reversed(steps):
        if not before >> total & 1:
            taken[length] += units
            total -= length * units
    return taken


def pack(documents: Iterable[tuple[int | None, bytes]], capacity: int, waiting_tokens: int = WAITING_TOKENS) -> Iterator[list[Piece]]:
    """Sequences of pieces from (doc_id, ids) pairs; at most about ``waiting_tokens`` are held at a time.

    All sequences are full but for the last tokens, which are cut into
    sequences whose lengths are powers of two: those need no padding.
    """
    waiting: dict[int, list[Piece]] = defaultdict(list)
    held = 0

    def add(piece: Piece) -> int:
        waiting[piece.length].append(piece)
        return piece.length

    def take(length: int) -> Piece:
        piece = waiting[length].pop()
        if not waiting[length]:
            del waiting[length]
        return piece

    def fill(room: int) -> list[Piece]:
        chosen = fullest({n: len(p) for n, p in waiting.items()}, room)
        pieces = [take(n) for n, times in chosen.items() for _ in range(times)]
        if slack := room - sum(p.length for p in pieces):
            last, rest = take(max(waiting)).cut(slack)
            add(rest)
            pieces.append(last)
        return pieces

    for doc_id, ids in documents:
        tokens = len(ids) // 4
        pieces = (Piece(doc_id, at, tokens, ids[4 * at : 4 * (at + capacity)]) for at in range(0, tokens, capacity))
        for piece in pieces:
            if piece.length == capacity:
                yield [piece]
            else:
                held += add(piece)
        while held >= max(waiting_tokens, capacity):
            yield fill(capacity)
            held -= capacity
    while held:
        room = min(capacity, 1 << held.bit_length() - 1)
        yield fill(room)
        held -= room


class LibraryBpe(WordBpe):
    """The same encoder with each piece merged by the ``tokenizers`` library."""

    def __init__(self, spec: str):
        from tokenizers import Tokenizer

        super().__init__(spec)
        self.model = Tokenizer.from_str(spec).model

    def merge(self, piece: bytes) -> list[int]:
        return [t.id for t in self.model.tokenize("".join(map(self.symbols.__getitem__, piece)))]


@lru_cache(maxsize=2)
def loaded(spec: str) -> LibraryBpe:
    return LibraryBpe(spec)


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 4096, end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """Pack all texts into sequences of at most ``capacity`` tokens.

    A document's tokens are its text's ids and then ``end_id``; a null or
    blank text has the end alone. Returns one row per piece: doc_id, start (the
    document's tokens before it), length, doc_tokens, sequence_id, offset in
    the sequence, and the ids (little-endian unsigned 32-bit integers). Every
    partition packs its own documents, so nothing is shuffled. Repeated rows
    are packed as often as they occur; other columns are ignored.
    """
    spec = docs.sparkSession.sparkContext.broadcast(vocabulary_text(vocabulary))
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = loaded(spec.value)
        tokenised = ((d, bpe.encode(t) + end) for b, texts in text_blocks(batches) for d, t in zip(b.column("doc_id").to_pylist(), texts))
        number, rows = TaskContext.get().partitionId() << 33, []
        for sequence in pack(tokenised, capacity):
            offset = 0
            for p in sequence:
                rows.append((p.doc_id, p.start, p.length, p.doc_tokens, number, offset, p.ids))
                offset += p.length
            number += 1
            if number % 128 == 0:
                yield as_batch(rows)
                rows = []
        if rows:
            yield as_batch(rows)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECE_SCHEMA)


def as_batch(rows: list[tuple]) -> pa.RecordBatch:
    names = [c.split()[0] for c in PIECE_SCHEMA.split(", ")]
    kinds = [pa.int64()] * 6 + [pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
