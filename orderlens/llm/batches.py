"""Words of Arrow text batches as NumPy arrays.

Texts are handled in blocks of a few megabytes, so memory does not follow the batch size; one
text is never cut.  A word is a run of bytes outside the separators.  Word and window hashes
are Rabin-Karp sums modulo 2**64 over prefix sums, so each costs two look-ups at any length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
BLANKS = bytes([9, 10, 11, 12, 13, 32])
_BASE = 0x9E3779B97F4A7C15 | 3


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values (a bijection), so that sums, ranges and minima of them behave randomly."""
    v = values.astype(np.uint64, copy=True)
    v ^= v >> np.uint64(30)
    v *= np.uint64(0xBF58476D1CE4E5B9)
    v ^= v >> np.uint64(27)
    v *= np.uint64(0x94D049BB133111EB)
    v ^= v >> np.uint64(31)
    return v


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    inverse = pow(_BASE, -1, 1 << 64)
    out = []
    for base in (_BASE, inverse):
        p = np.full(size, np.uint64(base), np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


def _sized_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    size = BLOCK_BYTES + 2
    while size < n:
        size *= 2
    return _powers(size)


@lru_cache(maxsize=2)
def _letters(lower: bool) -> np.ndarray:
    table = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
    if lower:
        table[65:91] = table[97:123]
    return table


class Block:
    """Some consecutive texts of a batch: ``data`` holds their bytes, text i is
    ``data[offsets[i]:offsets[i + 1]]`` and row ``first + i`` of the batch."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, first: int):
        self.data, self.offsets, self.first = data, offsets, first
        self.rows = len(offsets) - 1

    def split_words(self, separators: bytes = BLANKS) -> None:
        """Set ``starts`` and ``ends`` (bytes) of all words and ``bounds``: text i has words
        ``bounds[i]`` to ``bounds[i + 1]``."""
        inside = np.ones(256, bool)
        inside[list(separators)] = False
        word = inside[self.data]
        edge = np.zeros(len(word) + 1, bool)
        edge[self.offsets] = True
        before = np.zeros(len(word) + 1, bool)
        before[1:] = word
        after = np.zeros(len(word) + 1, bool)
        after[:-1] = word
        self.starts = np.flatnonzero(after & (~before | edge))
        self.ends = np.flatnonzero(before & (~after | edge))
        self.bounds = np.searchsorted(self.starts, self.offsets)

    def prefix_hashes(self, lower: bool = False) -> np.ndarray:
        """Running byte hash; ``span_hashes`` turns two of its entries into a hash of a span."""
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_letters(lower)[self.data] * _sized_powers(len(self.data))[0][:len(self.data)], out=sums[1:])
        return sums

    def span_hashes(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        inverse = _sized_powers(len(self.data) + 1)[1]
        return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))

    def word_hashes(self, lower: bool = False) -> np.ndarray:
        return self.span_hashes(self.prefix_hashes(lower), self.starts, self.ends)

    def windows(self, hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every window of ``width`` words that lies in one text."""
        n = len(hashes)
        room = np.repeat(self.bounds[1:], np.diff(self.bounds)) - np.arange(n)
        first = np.flatnonzero(room >= width)
        power, inverse = _sized_powers(n + 1)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(hashes * power[:n], out=sums[1:])
        return first, mix((sums[first + width] - sums[first]) * inverse[first])

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.rows), np.diff(self.bounds))

    def per_text(self, word_values: np.ndarray) -> np.ndarray:
        """Sum a value of each word over each text."""
        return _sum_between(word_values, self.bounds)

    def per_text_bytes(self, byte_values: np.ndarray) -> np.ndarray:
        return _sum_between(byte_values, self.offsets)


def _sum_between(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    kind = np.int64 if values.dtype.kind in "bui" else np.float64
    sums = np.zeros(len(values) + 1, kind)
    np.cumsum(values, out=sums[1:], dtype=kind)
    return sums[bounds[1:]] - sums[bounds[:-1]]


def covered(first: np.ndarray, width: int, words: int) -> np.ndarray:
    """Which of ``words`` words lie in a window that begins at one of ``first``."""
    change = np.zeros(words + 1, np.int64)
    np.add.at(change, first, 1)
    np.add.at(change, first + width, -1)
    return np.cumsum(change[:-1]) > 0


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a text column into blocks of about ``limit`` bytes; a null text is an empty one."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, places, payload = texts.buffers()
    offsets = np.frombuffer(places, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(payload, np.uint8) if payload is not None and payload.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        end = min(end, len(texts))
        yield Block(data[offsets[at]:offsets[end]], offsets[at:end + 1] - offsets[at], at)
        at = end
