"""A log-frequency Bloom filter: approximate counts of 64-bit keys in few bits.

A key seen c times is entered once for each level up to 1 + log2(c), so a
lookup probes level after level until one is missing. It never reports less
than the level entered; now and then it reports more. The filter consists of
segments chosen by the key's leading bits, so tasks build it independently,
and a filter too large to hold at once is used in parts. Where its size is
bounded and not all keys fit, a segment can leave out the rarest ones and so
stay right about the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.corpus import stored, tasks
from cohortlab.llm.text import mix

SEGMENT = 20  # log2 of a segment's bits
MAX_SEGMENTS = 512
"""64 MB held at once, unless the caller allows more."""
BITS_PER_KEY = 10
_LEVEL = np.uint64(0xC2B2AE3D27D4EB4F)


class CountFilter:
    """The segments numbered ``held`` of a filter, by default all."""

    def __init__(self, segments: dict[int, bytes], depth: int, held: range | None = None):
        empty = bytes(1 << SEGMENT - 3)
        self.depth = depth
        self.held = held or range(1 << depth)
        self.bits = np.frombuffer(b"".join(segments.get(i, empty) for i in self.held), np.uint8)

    def holds(self, keys: np.ndarray) -> np.ndarray:
        """Whether the segment of each key is held."""
        segment = keys >> np.uint64(64 - self.depth)
        return (segment >= self.held.start) & (segment < self.held.stop)

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Highest level below which every level of the key is present; 0 if absent."""
        level = np.zeros(len(keys), np.int64)
        left = np.arange(len(keys))
        while len(left):
            segment = (keys[left] >> np.uint64(64 - self.depth)).astype(np.int64) - self.held.start << SEGMENT
            present = np.ones(len(left), bool)
            for place in _places(keys[left], level[left].astype(np.uint64)):
                at = segment + place
                present &= (self.bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)
            left = left[present]
            level[left] += 1
            left = left[level[left] < 63]
        return level

    def counts(self, keys: np.ndarray) -> np.ndarray:
        return middle(self.levels(keys))


def middle(level: np.ndarray) -> np.ndarray:
    """The middle of the counts that share a level: 0, 1, 2.5, 5.5, ..."""
    return np.where(level > 0, 0.75 * np.exp2(level, dtype=np.float64) - 0.5, 0.0)


def _places(keys: np.ndarray, level: np.ndarray) -> Iterator[np.ndarray]:
    """Three bits of a segment for each key and level."""
    h = mix(keys + (np.atleast_1d(level) + np.uint64(1)) * _LEVEL)
    for shift in (0, SEGMENT, 2 * SEGMENT):
        yield (h >> np.uint64(shift) & np.uint64((1 << SEGMENT) - 1)).astype(np.int64)


def depth_for(keys: int, max_segments: int | None = MAX_SEGMENTS) -> int:
    """log2 of the segments, two at least, for about so many keys."""
    depth = ceil(keys * BITS_PER_KEY / (1 << SEGMENT)).bit_length()
    return max(1, depth if max_segments is None else min(max_segments.bit_length() - 1, depth))


def segment_of(key: str, depth: int) -> Column:
    return F.expr(f"shiftrightunsigned({key}, {64 - depth})")


def count_filter(counts: DataFrame, depth: int, *, max_fill: float = 1.0) -> CountFilter:
    """The filter of ``key`` (long) and ``count`` (long); rows that repeat a
    key add up. Counts of a key meet in the task that builds its segment.

    A segment takes its keys from the highest level down. It stops before a
    level that would set more than ``max_fill`` of its bits; keys of that
    level and below are then absent. By default every key is entered, and too
    many of them only raise the rate of false reports.
    """
    return _collected(_segments(counts, depth, max_fill), depth, range(1 << depth))


def filter_parts(counts: DataFrame, depth: int, max_segments: int = MAX_SEGMENTS) -> Iterator[CountFilter]:
    """The filter of all keys in parts of at most ``max_segments``, one at a time."""
    built = _segments(counts, depth, 1.0)
    if 1 << depth > max_segments:
        built = stored(built, "filter")
    for begin in range(0, 1 << depth, max_segments):
        held = range(begin, min(begin + max_segments, 1 << depth))
        yield _collected(built.where(F.col("segment").between(held.start, held.stop - 1)), depth, held)


def _collected(built: DataFrame, depth: int, held: range) -> CountFilter:
    found = built.toArrow()
    return CountFilter(dict(zip(found["segment"].to_pylist(), found["bits"].to_pylist())), depth, held)


def _segments(counts: DataFrame, depth: int, max_fill: float) -> DataFrame:
    rows = (counts.select(segment_of("key", depth).alias("segment"), "key", "count")
            .repartition(tasks(counts.sparkSession), "segment")
            .groupBy("segment", "key").agg(F.sum("count").alias("count"))
            .select("segment", F.length(F.bin("count")).alias("level"), "key")
            .sortWithinPartitions("segment", F.desc("level")))
    return rows.mapInArrow(_fill(max_fill), "segment long, bits binary")


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, np.ndarray]]:
    """Segment, level and keys of rows that stand together in a batch."""
    for batch in batches:
        segment, level = batch["segment"].to_numpy(), batch["level"].to_numpy()
        keys = batch["key"].to_numpy().view(np.uint64)
        cuts = np.flatnonzero(np.diff(segment, prepend=-1) | np.diff(level, prepend=-1)).tolist()
        for begin, end in zip(cuts, [*cuts[1:], len(keys)]):
            yield int(segment[begin]), int(level[begin]), keys[begin:end]


def _fill(max_fill: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment, rows in groupby(_runs(batches), itemgetter(0)):
            bits = np.zeros(1 << SEGMENT - 3, np.uint8)
            for level, same in groupby(rows, itemgetter(1)):
                fuller = bits.copy()
                for _, _, keys in same:
                    for below in range(level):
                        for at in _places(keys, np.uint64(below)):
                            np.bitwise_or.at(fuller, at >> 3, np.uint8(1) << (at & 7).astype(np.uint8))
                    if full := np.bitwise_count(fuller).sum() > max_fill * (1 << SEGMENT):
                        break
                if full:
                    break
                bits = fuller
            yield pa.RecordBatch.from_arrays([pa.array([segment], pa.int64()), pa.array([bits.tobytes()], pa.binary())], ["segment", "bits"])
    return run
