"""Cut byte strings that occur more than once in a corpus, by sorted suffixes.

:mod:`cohortlab.llm.repeats` settles passages that repeat with the same
surroundings. What is left are their ends: short texts around an anchor that
other documents continue differently. There the suffixes that begin at the
anchors are sorted by merging; two suffixes are compared by the hashes of
their prefixes, where binary search finds how far they agree. Neighbours in
this order, with the bytes in front of the anchor, tell which windows recur.
Texts meet in a task only if they agree in the bytes that all their windows in
question share. Where very many do, fewer windows are compared at a time, which
share more bytes, so that no task has to hold all surroundings of a common line.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.corpus import stored, tasks
from cohortlab.llm.overlap import whole_groups
from cohortlab.llm.repeats import anchored_runs, identified, packed, spans, with_places
from cohortlab.llm.text import PrefixHash, byte_symbols, chunks, utf8

WIDTH = 200
PART_WINDOWS = 32
"""Windows of a text that are compared together at first, a power of two."""
CROWD = 1 << 14
"""Texts that a task sorts together; parts with more are halved."""


def _bytes(raw: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return byte_symbols(raw), at


class Suffixes:
    """Suffixes of a byte sequence, read up to given ends."""

    def __init__(self, raw: np.ndarray, begin: np.ndarray, end: np.ndarray):
        self.raw, self.begin, self.end = raw, begin, end
        self.hashes = PrefixHash(byte_symbols(raw))

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common prefix of suffixes ``a`` and ``b``, pairwise."""
        x, y = self.begin[a], self.begin[b]
        low, high = np.zeros(len(a), np.int64), np.minimum(self.end[a] - x, self.end[b] - y)
        while (open_ := low < high).any():
            middle = (low + high + 1) // 2
            same = self.hashes.spans(x, x + middle) == self.hashes.spans(y, y + middle)
            low, high = np.where(open_ & same, middle, low), np.where(open_ & ~same, middle - 1, high)
        return low

    def before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether suffix ``a`` sorts before ``b``; an ended one comes first."""
        n = self.common(a, b)
        x, y = self.begin[a] + n, self.begin[b] + n
        last = len(self.raw) - 1
        left = np.where(x < self.end[a], self.raw[np.minimum(x, last)].astype(np.int16), -1)
        right = np.where(y < self.end[b], self.raw[np.minimum(y, last)].astype(np.int16), -1)
        return left < right

    def sorted(self, group: np.ndarray) -> np.ndarray:
        """Suffix order within each group of rising ``group`` numbers: runs of
        doubling length are merged, each suffix finding its place in the other
        run by binary search. Equal suffixes keep their order."""
        order = np.arange(len(group))
        first = np.searchsorted(group, group)
        size = np.searchsorted(group, group, "right") - first
        run = 1
        while run < size.max(initial=0):
            at = np.flatnonzero(size > run)
            inside = at - first[at]
            other = first[at] + (inside // run ^ 1) * run
            low = np.minimum(other, first[at] + size[at])
            begin, high = low.copy(), np.minimum(other + run, first[at] + size[at])
            later = inside // run % 2 == 1
            while len(open_ := np.flatnonzero(low < high)):
                middle = (low[open_] + high[open_]) // 2
                mine, theirs = order[at[open_]], order[middle]
                ahead = np.where(later[open_], ~self.before(mine, theirs), self.before(theirs, mine))
                low[open_] = np.where(ahead, middle + 1, low[open_])
                high[open_] = np.where(ahead, high[open_], middle)
            to = first[at] + inside // (2 * run) * (2 * run) + inside % run + low - begin
            merged = order.copy()
            merged[to] = order[at]
            order = merged
            run *= 2
        return order


def repeated_windows(raw: np.ndarray, begin: np.ndarray, end: np.ndarray, anchor: np.ndarray, group: np.ndarray,
                     width: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each distance of a window's start from its anchor: the texts whose
    window there occurs in another text of the group, and that distance.

    Text i has the bytes ``begin[i]`` to ``end[i]``, its windows all contain
    the anchor, and ``group`` rises. Agreement found by hashes is verified on
    the bytes.
    """
    suffixes = Suffixes(raw, anchor, end)
    order = suffixes.sorted(group)
    agree = np.zeros(len(order), np.int64)
    if len(order) > 1:
        agree[1:] = np.where(group[order[1:]] == group[order[:-1]], suffixes.common(order[1:], order[:-1]), 0)
        _verify(raw, anchor[order[1:]], anchor[order[:-1]], agree[1:])
    found = []
    reach = (anchor - begin)[order]
    for before in range(int(reach.max(initial=-1)) + 1):
        part = np.cumsum((agree < width - before) | (agree == 0))
        own = np.flatnonzero((reach >= before) & (anchor[order] - before + width <= end[order]))
        if not len(own):
            continue
        start = anchor[order[own]]
        left = suffixes.hashes.spans(start - before, start)
        by = np.lexsort((left, part[own]))
        same = (part[own[by[1:]]] == part[own[by[:-1]]]) & (left[by[1:]] == left[by[:-1]])
        _verify(raw, start[by[1:]][same] - before, start[by[:-1]][same] - before, np.full(same.sum(), before))
        again = np.append(same, False) | np.append(False, same)
        found.append((order[own[by[again]]], np.full(again.sum(), before)))
    return found


def _verify(raw: np.ndarray, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> None:
    """Stop on two different strings with one hash, which is not expected once
    in the life of a corpus; a new symbol table then repeats the run safely."""
    for i in range(int(length.max(initial=0))):
        on = length > i
        if (raw[a[on] + i] != raw[b[on] + i]).any():
            raise ArithmeticError("two different strings have the same hash")


def _contexts(width: int):
    """The text around the anchor of each run in ``places``; the run's windows
    begin ``least`` to ``most`` bytes before the anchor."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            raw, at = utf8(batch["text"])
            wanted = batch["places"]
            of_text = np.repeat(np.arange(len(batch)), pc.list_value_length(wanted).to_numpy())
            place, before = (wanted.flatten().field(name).to_numpy().astype(np.int64) for name in ("place", "before"))
            low, data = at[of_text] + (place >> 8), raw.tobytes()
            around = [data[b:e] for b, e in zip(low.tolist(), (low + (place & 255) + width).tolist())]
            yield pa.RecordBatch.from_arrays([
                batch["row"].take(pa.array(of_text)), pa.array((place >> 8) + before), pa.array((before - (place & 255)).astype(np.int32)),
                pa.array(before.astype(np.int32)), pa.array(around, pa.binary())], ["row", "anchor", "least", "most", "around"])
    return run


def _parts(contexts: DataFrame, width: int, size: int) -> DataFrame:
    """The contexts cut into parts of up to ``size`` windows, by their distance
    from the anchor, each with the ``part`` it belongs to: texts whose windows
    at these distances can be equal share all bytes that these windows share."""
    number = F.explode(F.sequence(F.expr(f"least div {size}"), F.expr(f"most div {size}"))).alias("number")
    begin = F.col("number") * size
    least, most = F.greatest("least", begin), F.least("most", begin + size - 1)
    around = F.substring("around", F.col("most") - F.col("to") + 1, F.lit(width) + F.col("to") - F.col("from"))
    core = F.substring("around", F.col("most") - begin + 1, F.lit(width - size + 1))
    return (contexts.select("row", "anchor", "least", "most", "around", number)
            .select("row", "anchor", F.xxhash64(core, "number", F.lit(size)).alias("part"), least.cast("int").alias("from"),
                    most.cast("int").alias("to"), "most", "around")
            .select("row", "anchor", "part", F.col("from").alias("least"), F.col("to").alias("most"), around.alias("around")))


def _dealt(contexts: DataFrame, width: int) -> tuple[list[DataFrame], DataFrame | None]:
    """Parts that a task can sort, and the windows of a single distance that
    too many texts share for that; these are equal and need no sorting.

    Parts with more than ``CROWD`` texts are halved. Their windows then share
    more bytes, so fewer texts stay together.
    """
    size, ready = min(PART_WINDOWS, 1 << max(width // 4, 1).bit_length() - 1), []
    parts = stored(_parts(contexts, width, size), "contexts")
    while True:
        crowded = parts.groupBy("part").count().where(F.col("count") > CROWD).select("part")
        if crowded.isEmpty():
            return [*ready, parts], None
        crowded = stored(crowded, "crowded")
        ready.append(parts.join(crowded, "part", "left_anti"))
        parts = parts.join(crowded, "part", "left_semi")
        if size == 1:
            return ready, parts
        size //= 2
        parts = stored(_parts(parts, width, size), "contexts")


def _sort_contexts(width: int, limit: int = 4 << 20):
    """Repeated windows of texts that arrive in the order of their parts, some
    whole parts at a time."""
    def solve(table: pa.Table) -> pa.RecordBatch:
        part = table["part"].to_numpy()
        group = np.cumsum(np.append(0, part[1:] != part[:-1]))
        table = table.filter(pa.array(np.bincount(group)[group] > 1))
        part = table["part"].to_numpy()
        group = np.cumsum(np.append(0, part[1:] != part[:-1]))[: len(part)]
        around = table["around"].combine_chunks().cast(pa.large_binary())
        at = np.frombuffer(around.buffers()[1], np.int64)[around.offset : around.offset + len(around) + 1] if len(around) else np.zeros(1, np.int64)
        raw = np.frombuffer(around.buffers()[2], np.uint8)[at[0] : at[-1]] if len(around) else np.zeros(0, np.uint8)
        begin, end = at[:-1] - at[0], at[1:] - at[0]
        found = repeated_windows(raw, begin, end, begin + table["most"].to_numpy(), group, width)
        text, back = (np.concatenate(x) for x in zip(*found)) if found else (begin[:0], begin[:0])
        start = table["anchor"].to_numpy()[text] - back
        return pa.RecordBatch.from_arrays([pa.array(table["row"].to_numpy()[text]), pa.array(packed(start, start))], ["row", "place"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "part", limit // width):
            yield solve(table)
    return run


def _repeats(docs: DataFrame, width: int) -> DataFrame:
    """Places of all repeated windows of the second column's texts."""
    rows = identified(docs)
    found = anchored_runs(rows, _bytes, width)
    branching = (found.where("branches and first").groupBy("row")
                 .agg(F.collect_list(F.struct("place", "before")).alias("places")))
    contexts = rows.join(branching, "row").mapInArrow(
        _contexts(width), "row long, anchor long, least int, most int, around binary")
    ready, equal = _dealt(contexts, width)
    repeated = [found.where("again").select("row", "place")]
    repeated.append(reduce(DataFrame.unionByName, ready).repartition(tasks(docs.sparkSession), "part").sortWithinPartitions("part")
                    .mapInArrow(_sort_contexts(width), "row long, place long"))
    if equal is not None:
        repeated.append(equal.select("row", F.expr("(anchor - most) * 256").alias("place")))
    return reduce(DataFrame.union, repeated)


def repeated_substrings(docs: DataFrame, *, width: int = WIDTH) -> DataFrame:
    """Each document's key, its UTF-8 size ``n_bytes``, the ``spans`` of bytes
    (begin, end) that lie in a string of ``width`` bytes which also starts
    anywhere else, and the bytes ``kept``.

    Key and text are the first two columns. Matches do not cross documents;
    strings are judged on the given texts, not on what is left. A NULL text is
    empty. Rows that repeat key and text count as copies of each other.
    """
    key, text = docs.columns[:2]
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = f"key {docs.schema['key'].dataType.simpleString()}, n_bytes long, spans array<array<long>>, kept binary"
    return (with_places(docs, _repeats(docs, width), "key", "text").mapInArrow(_report(width), schema)
            .withColumnRenamed("key", key))


def _cut(texts: pa.Array, places: pa.Array, width: int) -> tuple[np.ndarray, list[list[tuple[int, int]]], list[bytes]]:
    """Sizes, repeated spans and remaining bytes of the texts."""
    raw, at = utf8(texts)
    data, sizes, covered, kept = raw.tobytes(), np.diff(at), [], []
    for begin, size, own in zip(at.tolist(), sizes.tolist(), places):
        found = spans(own.values.to_numpy(), width) if own.is_valid else []
        edges = [0, *(x for span in found for x in span), size]
        covered.append(found)
        kept.append(b"".join(data[begin + b : begin + e] for b, e in zip(edges[::2], edges[1::2])))
    return sizes, covered, kept


def _report(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            sizes, covered, kept = _cut(batch["text"], batch["_places"], width)
            yield pa.RecordBatch.from_arrays([
                batch["key"], pa.array(sizes), pa.array(covered, pa.list_(pa.list_(pa.int64()))), pa.array(kept, pa.binary())],
                ["key", "n_bytes", "spans", "kept"])
    return run


def remove_repeats(docs: DataFrame, *, key: str = "doc_id", text: str = "text", width: int = WIDTH) -> DataFrame:
    """The documents without the spans of :func:`repeated_substrings`.

    A character that a span cuts goes with it. A document of which nothing is
    left goes; all others keep every column, and those without repeats, NULL
    and empty ones included, their text.
    """
    joined = with_places(docs, _repeats(docs.select(key, text), width), key, text)
    return joined.select(*docs.columns, "_places").mapInArrow(_shorten(docs.columns.index(text), width), docs.schema)


def _shorten(place: int, width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, place):
            _, covered, kept = _cut(batch.column(place), batch["_places"], width)
            columns = batch.columns[:-1]
            columns[place] = pa.array([t.as_py() if not c else k.decode(errors="ignore") for t, c, k in zip(columns[place], covered, kept)],
                                      batch.schema.types[place])
            left = pa.array([not c or bool(k.strip()) for c, k in zip(covered, kept)], pa.bool_())
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names[:-1]).filter(left)
    return run
