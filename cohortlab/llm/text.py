"""Text batches as byte arrays: cutting, word bounds and 64-bit hashes.

Arrow keeps the texts of a batch as one run of UTF-8 bytes with offsets, so
words and hashes of thousands of documents come from a few NumPy passes.
A NULL text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 18
_ODD = 0x9E3779B97F4A7C15
_INVERSE = pow(_ODD, -1, 1 << 64)

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def chunks(batches, column: str | int, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut into slices of about ``limit`` text bytes; a longer
    text is a slice of its own."""
    for batch in batches:
        _, at = utf8(batch.column(column))
        begin = 0
        while begin < len(batch):
            end = max(begin + 1, int(np.searchsorted(at, at[begin] + limit, "right")) - 1)
            yield batch.slice(begin, end - begin)
            begin = end


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts, and where each text begins (and the last ends)."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


_SYMBOL = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_ODD))
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 ... base**(n - 1), modulo 2**64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, 1), base, np.uint64)
        known[0] = 1
        _powers[base] = known = np.multiply.accumulate(known)
    return known[:n]


class PrefixHash:
    """Polynomial prefix hashes of a symbol sequence: the hash of any span
    takes constant time and depends on the span's symbols only."""

    def __init__(self, symbols: np.ndarray):
        n = len(symbols)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(symbols * powers(_ODD, n), out=self.sums[1:])
        self.back = powers(_INVERSE, n + 1)

    def spans(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[begin]) * self.back[begin]

    def windows(self, width: int) -> np.ndarray:
        """Hashes of all spans of one width."""
        n = max(len(self.sums) - width, 0)
        return (self.sums[width:] - self.sums[:n]) * self.back[:n]


def byte_symbols(raw: np.ndarray) -> np.ndarray:
    return _SYMBOL[raw]


def word_bounds(raw: np.ndarray, at: np.ndarray,
                gap: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin and end of each run of bytes outside ``gap``, and the index of each
    text's first word (one more entry than texts). No word spans two texts."""
    inside = ~gap[raw]
    before = np.empty(len(raw), bool)
    before[:1] = False
    before[1:] = inside[:-1]
    before[at[:-1][at[:-1] < len(raw)]] = False
    begin = np.flatnonzero(inside & ~before)
    after = np.empty(len(raw), bool)
    after[-1:] = False
    after[:-1] = inside[1:]
    after[at[1:][at[1:] > 0] - 1] = False
    end = np.flatnonzero(inside & ~after) + 1
    return begin, end, np.searchsorted(begin, at)


def word_hashes(raw: np.ndarray, at: np.ndarray, gap: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word, and the index of each text's first word."""
    begin, end, first = word_bounds(raw, at, gap)
    spans = PrefixHash(byte_symbols(raw)).spans(begin, end)
    return mix(spans + (end - begin).astype(np.uint64)), first


def sums_by_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of the values of each text, 0 where it has none."""
    total = np.zeros((len(values) + 1, *values.shape[1:]), np.float64)
    np.cumsum(values, axis=0, dtype=np.float64, out=total[1:])
    return total[first[1:]] - total[first[:-1]]
