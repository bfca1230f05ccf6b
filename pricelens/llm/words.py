"""Words of many texts at once, as arrays of 64-bit fingerprints.

A word is a run of characters other than the ASCII space and the control
characters 9 to 13. Texts are handled as UTF-8 bytes in blocks of bounded
size, so that a task's memory does not depend on how long a partition is.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_GAP = np.zeros(256, bool)
_GAP[[9, 10, 11, 12, 13, 32]] = True
_SAME = np.arange(256, dtype=np.uint64) + np.uint64(1)
_LOWER = _SAME.copy()
_LOWER[65:91] += np.uint64(32)
_BASE = 0x9E3779B97F4A7C15
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def byte_texts(column: pa.Array) -> list[bytes]:
    """The texts as UTF-8 bytes; a null text counts as empty."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def blocks(texts: list[bytes], limit: int = BLOCK_BYTES) -> Iterator[slice]:
    """Slices of consecutive texts of about ``limit`` bytes; a longer text has a slice of its own."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield slice(first, i)
            first, size = i, 0
        size += len(text) + 1
    if first < len(texts):
        yield slice(first, len(texts))


def text_blocks(batches: Iterable[pa.RecordBatch], limit: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """The batches in parts whose ``text`` column has about ``limit`` bytes, each with its texts."""
    for batch in batches:
        texts = byte_texts(batch.column("text"))
        for part in blocks(texts, limit):
            yield batch.slice(part.start, part.stop - part.start), texts[part]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _weights(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    size = max(1 << 21, 1 << (n - 1).bit_length())
    if size not in _powers:
        up, down = np.full(size, _BASE, np.uint64), np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
        up[0] = down[0] = 1
        made = np.cumprod(up), np.cumprod(down)
        if size > 1 << 21:
            return made
        _powers[size] = made
    return _powers[size]


def word_spans(texts: list[bytes], gaps: np.ndarray = _GAP) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(raw, bounds, starts, ends): the joined bytes, and where each word starts and ends in them.

    The words of text i are those from ``bounds[i]`` to ``bounds[i + 1]``.
    ``gaps`` tells for each byte whether it lies between words; the space must.
    """
    raw = np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8)
    gap = gaps[raw]
    edges = np.flatnonzero(gap[1:] != gap[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    first = np.cumsum([1] + [len(t) + 1 for t in texts])
    return raw, np.searchsorted(starts, first), starts, ends


def word_hashes(texts: list[bytes], lower: bool = False, gaps: np.ndarray = _GAP) -> tuple[np.ndarray, np.ndarray]:
    """(bounds, hashes) of the words; with ``lower``, A to Z count as a to z."""
    raw, bounds, starts, ends = word_spans(texts, gaps)
    up, down = _weights(len(raw) + 1)
    total = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((_LOWER if lower else _SAME)[raw] * up[: len(raw)], out=total[1:])
    return bounds, mix((total[ends] - total[starts]) * down[starts])


def owners(bounds: np.ndarray) -> np.ndarray:
    """The text each word belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def window_hashes(bounds: np.ndarray, hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(positions, hashes) of all windows of ``n`` words that lie in one text."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    out = np.zeros(count, np.uint64)
    for k in range(n):
        out = out * np.uint64(_BASE) + hashes[k : k + count]
    owner = owners(bounds)
    inside = np.flatnonzero(owner[:count] == owner[n - 1 :])
    return inside, mix(out[inside])


def shingle_sets(texts: list[bytes], n: int = 5) -> list[np.ndarray]:
    """The sorted distinct shingles of each text: ``n`` words in lower case, fewer only if the text has fewer."""
    bounds, hashes = word_hashes(texts, lower=True)
    at, grams = window_hashes(bounds, hashes, n)
    cut = np.searchsorted(at, bounds)
    sets = []
    for i in range(len(texts)):
        if cut[i + 1] > cut[i]:
            sets.append(np.unique(grams[cut[i] : cut[i + 1]]))
        elif bounds[i + 1] > bounds[i]:
            short = 0
            for h in hashes[bounds[i] : bounds[i + 1]].tolist():
                short = (short * _BASE + h + 1) % (1 << 64)
            sets.append(mix(np.array([short], np.uint64)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
