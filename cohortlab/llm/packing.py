"""Pack tokenised documents into as few training sequences as possible.

Documents matter to the packing by their length only, so the search runs on
the count of pieces of each length: at most as many numbers as a sequence has
tokens, whatever the corpus holds. It completes one bin at a time around the
largest piece left, tries the undominated fillings in order of waste, and
applies each to as many bins at once as the counts allow. The first descent is
a best-fit packing; branches whose bound on the bins cannot beat the best
packing so far are cut. Spark then deals the pieces of each length to its bins.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.llm.corpus import stored, tasks
from cohortlab.llm.text import chunks
from cohortlab.llm.tokens import ByteTokenizer

CAPACITY = 1024
END = 2
MAX_STEPS = 20_000
"""Bins that the search completes before it keeps the best packing found."""
PIECES = "piece int, start long, length int, ids_crc32 long"


def fillings(lengths: list[int], left: dict[int, int], room: int, most: int = 3) -> list[tuple[int, ...]]:
    """Up to ``most`` undominated sets of pieces for ``room`` tokens, least
    waste first.

    ``lengths`` falls; ``left`` has the pieces of each length. One piece that
    fills the room dominates every other set. Otherwise a set is dominated if
    a piece could be added, or exchanged for a larger one, within the room.
    """
    found: dict[tuple[int, ...], int] = {}
    least = room + 1
    budget = 4_000

    def search(at: int, room: int, chosen: tuple[int, ...]) -> None:
        nonlocal least, budget
        budget -= 1
        if left.get(room, 0) > chosen.count(room) and (not chosen or room <= chosen[-1]):
            found[*chosen, room] = least = 0
            return
        fits = False
        for i in range(at, len(lengths)):
            piece = lengths[i]
            if piece > room or left[piece] <= chosen.count(piece):
                continue
            fits = True
            search(i, room - piece, (*chosen, piece))
            if budget < 0 or least == 0 and (len(found) >= most or not chosen):
                return
        if not fits and (room <= least or len(found) < most) and not any(
                left[x] > chosen.count(x) for c in chosen for x in range(c + 1, c + room + 1) if x in left):
            found[chosen] = room
            least = min(least, room)

    search(0, room, ())
    return sorted(found, key=lambda f: (found[f], [-x for x in f]))[:most] or [()]


def pack(counts: dict[int, int], capacity: int = CAPACITY, *, max_steps: int = MAX_STEPS) -> list[tuple[int, tuple[int, ...]]]:
    """Bins for pieces of the given lengths, as (number of bins, lengths in one)."""
    best: list[tuple[int, tuple[int, ...]]] = []
    fewest = sum(counts.values()) + 1
    bound = max(-(-sum(n * c for n, c in counts.items()) // capacity), sum(c for n, c in counts.items() if 2 * n > capacity))
    open_ = [({n: c for n, c in counts.items() if c}, 0, None)]
    steps = 0
    while open_ and fewest > bound and (steps < max_steps or not best):
        left, bins, path = open_.pop()
        steps += 1
        if not left:
            if bins < fewest:
                fewest, best = bins, []
                while path:
                    path, *step = path
                    best.append(tuple(step))
            continue
        if bins + -(-sum(n * c for n, c in left.items()) // capacity) >= fewest:
            continue
        lengths = sorted(left, reverse=True)
        largest = lengths[0]
        left[largest] -= 1
        choices = fillings(lengths, left, capacity - largest)
        left[largest] += 1
        for filling in reversed(choices):
            content = (largest, *filling)
            times = min(left[n] // content.count(n) for n in set(content))
            rest = dict(left)
            for n in content:
                rest[n] -= times
                if not rest[n]:
                    del rest[n]
            open_.append((rest, bins + times, (path, times, content)))
    return best[::-1]


def tokenize(docs: DataFrame, tokenizer_dir: str, *, capacity: int = CAPACITY) -> DataFrame:
    """Pieces of each document: its key, ``piece`` from 0, ``start`` (ids
    before it), ``length`` and the CRC-32 of its little-endian ids.

    Key and text are the first two columns. A document is its text's ids and
    an end id; a NULL text is empty. One of more than ``capacity`` ids is cut
    into full pieces behind a first one that may be shorter.
    """
    key, text = docs.columns[:2]
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = f"key {rows.schema['key'].dataType.simpleString()}, {PIECES}"
    return rows.mapInArrow(_tokenize(tokenizer_dir, capacity), schema).withColumnRenamed("key", key)


def _tokenize(folder: str, capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = ByteTokenizer(folder)
        for batch in chunks(batches, "text"):
            rows, pieces = [], []
            for row, ids in enumerate(tokenizer.encode_batch(batch["text"])):
                data = np.append(ids, END).astype("<u4").tobytes()
                n = len(data) // 4
                cuts = [0, *range(n % capacity or min(n, capacity), n + 1, capacity)]
                for i, (begin, end) in enumerate(zip(cuts, cuts[1:])):
                    rows.append(row)
                    pieces.append((i, begin, end - begin, zlib.crc32(data[4 * begin : 4 * end])))
            columns = zip(*pieces) if pieces else [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch["key"].take(pa.array(rows, pa.int64())),
                 *map(pa.array, columns, (pa.int32(), pa.int64(), pa.int32(), pa.int64()))],
                ["key", "piece", "start", "length", "ids_crc32"])
    return run


def pack_documents(docs: DataFrame, tokenizer_dir: str, *, capacity: int = CAPACITY) -> DataFrame:
    """Each piece of :func:`tokenize` with its ``sequence_id`` and ``offset``.

    Sequences are gapless from offset 0 and hold at most ``capacity`` ids.
    Repeated rows are packed each; an empty table gives no pieces.
    """
    key = docs.columns[0]
    pieces = stored(tokenize(docs, tokenizer_dir, capacity=capacity), "packing")
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    # A length that a third of the pieces share is numbered in many parts.
    split = pieces.withColumn("part", F.pmod(F.xxhash64(key, "piece"), F.lit(tasks(docs.sparkSession))).cast("int"))
    parts = split.groupBy("length", "part").count()
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("length", "part").orderBy(key, "piece", "ids_crc32")
    ranked = (split.withColumn("rank", F.row_number().over(within) - 1).join(parts, ["length", "part"])
              .withColumn("rank", F.col("rank") + F.col("before")).select(*pieces.columns, "rank"))
    slots = docs.sparkSession.sparkContext.broadcast(_slots(pack(counts, capacity)))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInArrow(_place(slots), f"{fields}, sequence_id long, offset long")


def _slots(bins: list[tuple[int, tuple[int, ...]]]) -> np.ndarray:
    """Runs of pieces of one length in consecutive sequences: the length and
    first rank as one number, the first sequence, and the offset."""
    used: dict[int, int] = {}
    rows, sequence = [], 0
    for times, content in bins:
        offset = 0
        for length in content:
            rows.append((length << 44 | used.get(length, 0), sequence, offset))
            used[length] = used.get(length, 0) + times
            offset += length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 3)


def _place(slots):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, sequence, offset = slots.value.T
        for batch in batches:
            wanted = batch["length"].to_numpy().astype(np.int64) << 44 | batch["rank"].to_numpy()
            slot = np.searchsorted(first, wanted, "right") - 1
            columns = [*batch.columns[:-1], pa.array(sequence[slot] + wanted - first[slot]), pa.array(offset[slot])]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], "sequence_id", "offset"])
    return run
