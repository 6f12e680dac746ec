"""Where windows of a fixed width occur again, in bytes or in words.

Comparing every window of a corpus would shuffle one row per byte. Instead
each window names an anchor: the span of half its width inside it with the
least hash. Equal windows have equal anchors, and dozens of windows in a row
share one, so one row per anchor stands for all windows of its run: the
nonbranching path between two anchors. A run found twice repeats whole. Only
where an anchor occurs with different surroundings do single windows matter,
and those runs, the ends of repeated passages, are opened in a second step.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.llm.corpus import stored
from cohortlab.llm.text import PrefixHash, chunks, mix, utf8

Symbols = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
_PLACE = np.uint64((1 << 28) - 1)  # low bits of a hash give way to its position


def runs(hashes: PrefixHash, at: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of window starts that share an anchor: first and last start, the
    anchor's position and its hash. Text i has the symbols at[i] to at[i+1]."""
    gram = width // 2
    span = width - gram + 1
    grams = mix(hashes.windows(gram))
    n = len(hashes.sums) - width
    if n <= 0:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    ranked = np.full(-(-len(grams) // span) * span, np.iinfo(np.uint64).max, np.uint64)
    ranked[: len(grams)] = grams & ~_PLACE | np.arange(len(grams), dtype=np.uint64)
    blocks = ranked.reshape(-1, span)
    forward = np.minimum.accumulate(blocks, axis=1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    anchor = (np.minimum(backward[:n], forward[span - 1 : span - 1 + n]) & _PLACE).astype(np.int64)
    change = np.zeros(len(hashes.sums) + 1, np.int64)
    np.add.at(change, at[:-1], 1)
    np.add.at(change, np.maximum(at[1:] - width + 1, at[:-1]), -1)
    inside = np.cumsum(change)[:n] > 0
    edge = np.ones(n + 1, bool)
    edge[1:n] = (anchor[1:] != anchor[:-1]) | (inside[1:] != inside[:-1])
    cuts = np.flatnonzero(edge)
    low, high = cuts[:-1], cuts[1:] - 1
    low, high = low[inside[low]], high[inside[low]]
    return low, high, anchor[low], grams[anchor[low]]


def packed(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """First window start and further starts of a run as one number."""
    return low << 8 | high - low


def paths(hashes: PrefixHash, low: np.ndarray, high: np.ndarray, anchor: np.ndarray, width: int) -> np.ndarray:
    """A hash of all that the windows of each run cover, and where its anchor is."""
    return mix(hashes.spans(low, high + width) + ((anchor - low) << 8 | high - low).astype(np.uint64))


def first_of_each(content: np.ndarray, row: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which contents occur again among these, and keys that spread the copies.

    One of each keeps its ``key`` to be compared with other batches. The rest
    are known to recur and get keys of their own, so that a passage which a
    third of the corpus repeats does not end in one task.
    """
    _, first, of, count = np.unique(content, return_index=True, return_inverse=True, return_counts=True)
    spread = mix(row.view(np.uint64) + np.arange(len(row), dtype=np.uint64))
    spread[first] = key[first]
    return count[of] > 1, spread


def _runs_of(symbols: Symbols, width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            values, at = symbols(*utf8(batch["text"]))
            hashes = PrefixHash(values)
            low, high, anchor, key = runs(hashes, at, width)
            path = paths(hashes, low, high, anchor, width)
            text = np.searchsorted(at, low, "right") - 1
            row = batch["row"].to_numpy()[text]
            known, key = first_of_each(path, row, key)
            yield pa.RecordBatch.from_arrays([
                pa.array(key.view(np.int64)), pa.array(path.view(np.int64)), pa.array(row),
                pa.array(packed(low - at[text], high - at[text])), pa.array((anchor - low).astype(np.int16)), pa.array(known)],
                ["anchor", "path", "row", "place", "before", "known"])
    return run


def identified(docs: DataFrame) -> DataFrame:
    """``row`` tells documents apart by key and text, which are the first two columns."""
    key, text = docs.columns[:2]
    return docs.select(F.xxhash64(key, text).alias("row"), F.col(text).alias("text"))


def anchored_runs(rows: DataFrame, symbols: Symbols, width: int, *columns: str) -> DataFrame:
    """The runs that matter beyond their own text, with ``row`` and ``place``.

    ``again`` marks runs that repeat whole, and ``branches`` those whose anchor
    has several surroundings; of the runs that are the same there, one is
    ``first``. The anchor lies ``before`` symbols behind the run's beginning.
    ``columns`` may add ``path``, the hash of all that the run's windows cover.
    """
    found = rows.mapInArrow(_runs_of(symbols, width),
                            "anchor long, path long, row long, place long, before short, known boolean")
    by_path, whole = Window.partitionBy("anchor").orderBy("path"), Window.partitionBy("anchor")
    same = [F.coalesce(F.col("path") == other.over(by_path), F.lit(False)) for other in (F.lag("path"), F.lead("path"))]
    return stored(found.select(
        "anchor", "row", "place", "before", *columns, (F.col("known") | same[0] | same[1]).alias("again"), (~same[0]).alias("first"),
        (F.min("path").over(whole) != F.max("path").over(whole)).alias("branches")).where("again or branches"), "repeats")


def spans(places: np.ndarray, width: int) -> list[tuple[int, int]]:
    """Maximal runs of symbols that the windows at these places cover."""
    places = np.sort(places)
    begin, end = places >> 8, np.maximum.accumulate((places >> 8) + (places & 255) + width) if len(places) else places
    new = np.flatnonzero(np.append(True, begin[1:] > end[:-1])) if len(places) else places
    return list(zip(begin[new].tolist(), end[np.append(new[1:] - 1, len(end) - 1)].tolist())) if len(places) else []


def with_places(docs: DataFrame, places: DataFrame, key: str, text: str) -> DataFrame:
    """The documents' columns and ``_places``, an array, NULL without any."""
    of_row = places.groupBy("row").agg(F.collect_list("place").alias("_places")).withColumnRenamed("row", "_row")
    return docs.withColumn("_row", F.xxhash64(key, text)).join(of_row, "_row", "left").drop("_row")
