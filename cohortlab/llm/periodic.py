"""Words that repeat with a period, such as a line pasted over and over.

A run is a longest stretch of words that are equal ``q`` words apart. Its last
square (two copies of ``q`` words in a row) is followed by a word that breaks
the period, so in the sorted suffixes it branches: the suffixes that begin the
two copies agree in exactly ``q`` words. For every interval of suffixes with
a common prefix, those on its smaller side are looked up ``q`` places before
and behind in the inverse suffix array. The squares found are rotated to the
left as far as the period holds, which gives the runs. All texts of a batch
are sorted together; no suffix is compared with one of another text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.overlap import ragged
from cohortlab.llm.text import chunks, utf8, word_hashes

COPIES = 4
LEAST_WORDS = 6
SUFFIXES_AT_ONCE = 1 << 22


class SuffixOrder:
    """Sorted suffixes of several sequences, each sorted among its own.

    ``order`` lists the suffixes, ``place`` is its inverse and ``common`` the
    symbols that a suffix shares with the one before it in the order.
    """

    def __init__(self, symbols: np.ndarray, first: np.ndarray):
        n = len(symbols)
        text = np.repeat(np.arange(len(first) - 1), np.diff(first))
        self.end = np.repeat(first[1:], np.diff(first))
        order = np.lexsort((symbols, text))
        new = np.ones(n, bool)
        new[1:] = (symbols[order[1:]] != symbols[order[:-1]]) | (text[order[1:]] != text[order[:-1]])
        rank = np.empty(n + 1, np.int32)
        rank[n] = -1
        rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
        ranks, width = [rank.copy()], 1
        # suffixes that agree in `width` symbols are told apart by the rank of what follows
        tied = order[~(new & np.append(new[1:], True))]
        while len(tied):
            follows = self._follow(rank, tied, width)
            tied = tied[np.lexsort((follows, rank[tied]))]
            follows = self._follow(rank, tied, width)
            group = rank[tied]
            begins = np.append(True, group[1:] != group[:-1])
            new = begins | np.append(True, follows[1:] != follows[:-1])
            at = np.arange(len(tied))
            rank[tied] = group + np.maximum.accumulate(np.where(new, at, 0)) - np.maximum.accumulate(np.where(begins, at, 0))
            tied = tied[~(new & np.append(new[1:], True))]
            ranks.append(rank.copy())
            width *= 2
        self.place = rank[:n]
        self.order = np.empty(n, np.int64)
        self.order[self.place] = np.arange(n)
        self.common = self._common(ranks)

    def _follow(self, rank: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
        """Rank of the suffix ``width`` further on, -1 beyond the text's end."""
        return np.where(at + width < self.end[at], rank[np.minimum(at + width, len(rank) - 1)], -1)

    def _common(self, ranks: list[np.ndarray]) -> np.ndarray:
        a, b = self.order[:-1].copy(), self.order[1:].copy()
        common = np.zeros(len(self.order), np.int64)
        for level in range(len(ranks) - 1, -1, -1):
            inside = (a < self.end[self.order[:-1]]) & (b < self.end[self.order[1:]])
            same = inside & (ranks[level][a] == ranks[level][b])
            common[1:][same] += 1 << level
            a[same] += 1 << level
            b[same] += 1 << level
        return common


def reach(depth: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each position in ``at``, the first and last of the stretch around it
    where ``depth`` is not below its own; to the left it ends at its equals."""
    levels = [depth]
    while 2 << len(levels) <= 2 * len(depth):
        below, half = levels[-1], 1 << len(levels) - 1
        longer = below.copy()
        longer[:-half] = np.minimum(below[:-half], below[half:])
        longer[len(depth) - 2 * half + 1 :] = -1  # would pass the end
        levels.append(longer)
        if longer.max() < 1:
            break
    own = depth[at]
    low, high = at.copy(), at.copy()
    for level in range(len(levels) - 1, -1, -1):
        step = 1 << level
        grown = low - step
        fits = (grown >= 0) & (levels[level][np.maximum(grown, 0)] > own)
        low[fits] -= step
        ahead = high + 1
        fits = (ahead < len(depth)) & (levels[level][np.minimum(ahead, len(depth) - 1)] >= own)
        high[fits] += step
    return low, high


def branching_squares(suffixes: SuffixOrder) -> tuple[np.ndarray, np.ndarray]:
    """Begin and period of all squares whose period the next symbol breaks."""
    common, n = suffixes.common, len(suffixes.order)
    at = np.flatnonzero(common > 0)
    if not len(at):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    low, high = reach(common, at)
    low -= 1  # the interval's suffixes: low to at - 1, and at to high
    left = at - low <= high - at + 1
    size = np.where(left, at - low, high - at + 1)
    found = []
    for begin, end in _slices(size):
        part = slice(begin, end)
        each = np.repeat(np.arange(begin, end), size[part])
        i = suffixes.order[ragged(np.where(left, low, at)[part], size[part])]
        q = common[at[each]]
        # the side on which the partner must be
        first, last = np.where(left, at, low)[each], np.where(left, high, at - 1)[each]
        for partner in (i + q, i - q):
            place = suffixes.place[np.clip(partner, 0, n - 1)]
            hit = (partner >= 0) & (partner < n) & (place >= first) & (place <= last)
            found.append((np.minimum(i, partner)[hit], q[hit]))
    return tuple(map(np.concatenate, zip(*found)))


def _slices(size: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut positions so that each slice holds about SUFFIXES_AT_ONCE suffixes."""
    total = np.cumsum(size)
    begin = 0
    while begin < len(size):
        before = total[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(total, before + SUFFIXES_AT_ONCE, "right")))
        yield begin, end
        begin = end


def runs(symbols: np.ndarray, first: np.ndarray, *, copies: int = COPIES, least: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """Begin, length and smallest period of all runs of at least ``copies``
    periods and ``least`` symbols, in order. Text i has the symbols first[i]
    to first[i + 1]; no run spans two texts."""
    if not len(symbols):
        return []
    begin, q = branching_squares(SuffixOrder(symbols, first))
    of_text = first[np.searchsorted(first, begin, "right") - 1]
    start = begin + 2 * q - np.maximum(copies * q, least)
    use = start >= of_text
    begin, q, start, of_text = begin[use], q[use], start[use], of_text[use]
    use = (symbols[start] == symbols[start + q]) & (symbols[(start + begin) // 2] == symbols[(start + begin) // 2 + q])
    found: dict[tuple[int, int], int] = {}
    ended: dict[int, list[tuple[int, int]]] = {}
    use = np.flatnonzero(use)
    use = use[np.argsort(q[use], kind="stable")]
    for b, p, s, edge in zip(*(x[use].tolist() for x in (begin, q, start, of_text))):
        # squares of a multiple of a known run's period lie in that run and end with it
        if any(known <= b and p % period == 0 for known, period in ended.get(b + 2 * p, ())):
            continue
        if not np.array_equal(symbols[s:b], symbols[s + p : b + p]):
            continue
        step = 64
        while s > edge:  # rotate to the left while the period holds
            back = max(edge, s - step)
            broken = np.flatnonzero(symbols[back:s] != symbols[back + p : s + p])
            if len(broken):
                s = back + int(broken[-1]) + 1
                break
            s, step = back, 2 * step
        extent = s, b + 2 * p - s
        found.setdefault(extent, p)
        ended.setdefault(b + 2 * p, []).append((s, p))
    return sorted((s, length, p) for (s, length), p in found.items())


def periodic_runs(docs: DataFrame, *, copies: int = COPIES, least: int = LEAST_WORDS) -> DataFrame:
    """Each document's ``runs`` (arrays of start, length and period in words,
    counted from 0, by start and period) and ``collapsed`` text, where every
    run keeps its first period only and one space stands between words.

    Key and text are the first two columns; words are parted by white space
    and compared by 64-bit hashes. A run has its smallest period, at least
    ``copies`` of it and ``least`` words, and cannot be extended. A NULL text
    or one without words has no runs and an empty collapsed text. Repeated
    rows are each returned, an empty table gives no rows. Memory follows the
    longest text: about 200 bytes for each of its words.
    """
    key, text = docs.columns[:2]
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = (f"key {rows.schema['key'].dataType.simpleString()}, n_words long, "
              "runs array<struct<start:long,length:long,period:long>>, collapsed string")
    return rows.mapInArrow(_periodic(copies, least), schema).withColumnRenamed("key", key)


def _periodic(copies: int, least: int):
    run_type = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            raw, at = utf8(batch["text"])
            words, first = word_hashes(raw, at)
            by_text: list[list[dict]] = [[] for _ in range(len(batch))]
            for start, length, period in runs(words, first, copies=copies, least=least):
                i = int(np.searchsorted(first, start, "right")) - 1
                by_text[i].append({"start": start - int(first[i]), "length": length, "period": period})
            data = raw.tobytes()
            texts = [_collapsed(data[b:e].split(), found) for b, e, found in zip(at[:-1].tolist(), at[1:].tolist(), by_text)]
            yield pa.RecordBatch.from_arrays(
                [batch["key"], pa.array(np.diff(first).astype(np.int64)), pa.array(by_text, run_type), pa.array(texts, pa.string())],
                ["key", "n_words", "runs", "collapsed"])
    return run


def _collapsed(words: list[bytes], found: list[dict]) -> str:
    if found:
        kept = np.ones(len(words), bool)
        for r in found:
            kept[r["start"] + r["period"] : r["start"] + r["length"]] = False
        words = [words[i] for i in np.flatnonzero(kept)]
    return b" ".join(words).decode()
