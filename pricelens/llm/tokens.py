"""Byte-pair encoding and decoding with a public word-level vocabulary.

The vocabulary file is one that the ``tokenizers`` library reads: BPE with an
end-of-word mark over byte-level symbols, lower-cased text and white space
dropped. Words are merged here by the contiguous rank array method: a word
holds its parts and the rank of each adjacent pair side by side; the smallest
rank is found by a scan, its boundary deleted, and the neighbouring ranks
looked up again. Very long words take a heap instead of the scan.
"""

from __future__ import annotations

import heapq
import json
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.words import text_blocks

NO_RANK = 1 << 30
LONG_WORD = 200
CACHED_WORDS = 400_000
CACHED_PIECES = 800_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(other)) for b in range(256)]


class Remembered(dict):
    """Results of ``make`` by key; starts anew when it holds ``most`` of them."""

    def __init__(self, make: Callable[[bytes], bytes], most: int):
        self.make, self.most = make, most

    def __missing__(self, key: bytes) -> bytes:
        if len(self) >= self.most:
            self.clear()
        self[key] = value = self.make(key)
        return value


class WordBpe:
    """Encodes UTF-8 texts to token ids and decodes ids to text.

    ``encode`` equals ``Tokenizer.encode(text, add_special_tokens=False).ids``
    and ``decode`` equals ``Tokenizer.decode(ids, skip_special_tokens=False)``
    for the same file, for every text.
    """

    ASCII_PIECE = re.compile(rb"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+")
    # ASCII and precomposed Western European letters: already normalised, and lower-cased letter by letter.
    PLAIN = re.compile("[\x21-\x7e\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]*")
    PLAIN_PIECE = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-z\u00df-\u00f6\u00f8-\u00ff]+|[0-9]|[^a-z0-9\u00df-\u00f6\u00f8-\u00ff]+")

    def __init__(self, spec: str):
        from tokenizers import Tokenizer

        library = Tokenizer.from_str(spec)
        # Text in other scripts is normalised and cut by the library's own Unicode tables.
        self.normalise, self.cut = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        parsed = json.loads(spec)
        model = parsed["model"]
        vocab, end = model["vocab"], model["end_of_word_suffix"]
        special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.special = {t: array("I", [i]).tobytes() for t, i in special.items()}
        self.special_text = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.tokens = {i: t.encode() for t, i in [*vocab.items(), *special.items()]}
        self.symbols = symbols = byte_symbols()
        self.byte_of = {s: b for b, s in enumerate(symbols)}
        self.inner, self.last = [vocab[s] for s in symbols], [vocab[s + end] for s in symbols]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.rank = {vocab[a] << 32 | vocab[b]: r for r, (a, b) in enumerate(merges)}
        self.joined = [vocab[a + b] for a, b in merges]
        self.pieces = Remembered(lambda piece: array("I", self.merge(piece)).tobytes(), CACHED_PIECES)
        self.words = Remembered(self.encode_word, CACHED_WORDS)

    def merge(self, piece: bytes) -> list[int]:
        """The ids of one piece of a word."""
        parts = [*map(self.inner.__getitem__, piece[:-1]), self.last[piece[-1]]]
        if len(parts) > LONG_WORD:
            return self.merge_long(parts)
        find, joined = self.rank.get, self.joined
        ranks = [find(a << 32 | b, NO_RANK) for a, b in zip(parts, parts[1:])]
        while ranks and (least := min(ranks)) < NO_RANK:
            i = ranks.index(least)
            parts[i] = joined[least]
            del parts[i + 1], ranks[i]
            if i:
                ranks[i - 1] = find(parts[i - 1] << 32 | parts[i], NO_RANK)
            if i < len(ranks):
                ranks[i] = find(parts[i] << 32 | parts[i + 1], NO_RANK)
        return parts

    def merge_long(self, parts: list[int]) -> list[int]:
        """The same merges, in time n log n."""
        n = len(parts)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))

        def pair(i: int) -> int:
            return self.rank.get(parts[i] << 32 | parts[after[i]], NO_RANK) if after[i] < n else NO_RANK

        heap = [(r, i) for i in range(n) if (r := pair(i)) < NO_RANK]
        heapq.heapify(heap)
        while heap:
            r, i = heapq.heappop(heap)
            if parts[i] < 0 or pair(i) != r:
                continue
            gone = after[i]
            parts[i], parts[gone], after[i] = self.joined[r], -1, after[gone]
            if after[i] < n:
                before[after[i]] = i
            for k in (before[i], i):
                if k >= 0 and (r := pair(k)) < NO_RANK:
                    heapq.heappush(heap, (r, k))
        return [p for p in parts if p >= 0]

    def pieces_of(self, part: str) -> list[bytes]:
        """The pieces the vocabulary's rules cut text without white space into, as UTF-8."""
        if self.PLAIN.fullmatch(part):
            return [p.encode() for p in self.PLAIN_PIECE.findall(part.lower())]
        return [bytes(map(self.byte_of.__getitem__, p)) for p, _ in self.cut(self.normalise(part))]

    def encode_word(self, word: bytes) -> bytes:
        """The ids of text without ASCII white space, as little-endian unsigned 32-bit integers."""
        if b"<|" in word:
            parts = self.special_text.split(word.decode())
            return b"".join(self.special[p] if p in self.special else b"".join(map(self.pieces.__getitem__, self.pieces_of(p))) for p in parts if p)
        pieces = self.ASCII_PIECE.findall(word.lower()) if word.isascii() else self.pieces_of(word.decode())
        return b"".join(map(self.pieces.__getitem__, pieces))

    def encode(self, text: bytes) -> bytes:
        """The ids of a text, as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.words.__getitem__, text.split()))

    def decode(self, ids: bytes) -> bytes:
        """The text of the ids: their tokens, end-of-word marks included, with spaces between."""
        return b" ".join(map(self.tokens.__getitem__, array("I", ids)))


@lru_cache(maxsize=2)
def loaded(spec: str) -> WordBpe:
    """The encoder of a vocabulary, made once in each Python worker."""
    return WordBpe(spec)


def vocabulary_text(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encode every whole text, and decode the ids again.

    Returns per row doc_id, n_tokens, ids (little-endian unsigned 32-bit
    integers, binary) and decoded (text). A null or blank text has no tokens
    and an empty decoded text. Repeated rows stay; other columns are ignored.
    ``vocabulary`` is the path of the file, which Spark's driver reads.
    """
    spec = docs.sparkSession.sparkContext.broadcast(vocabulary_text(vocabulary))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = loaded(spec.value)
        for batch, texts in text_blocks(batches):
            ids = [bpe.encode(t) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([len(i) // 4 for i in ids], pa.int64()),
                    pa.array(ids, pa.binary()),
                    pa.array([bpe.decode(i) for i in ids], pa.binary()).cast(pa.string()),
                ],
                ["doc_id", "n_tokens", "ids", "decoded"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, n_tokens long, ids binary, decoded string")
