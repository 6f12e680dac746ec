"""Near copies among documents, by the share of word runs that they have in common.

Every document gets a signature of 64 coordinates, each the least of its word
runs under another hash: two documents agree in about as many coordinates as
their sets overlap. Documents are posted under their coordinate-value pairs.
Pairs of documents that must agree in ``t`` of them meet on the rarest lists
already, so each document joins only those; the long lists are skipped, and
agreements on them are counted from the signatures. Candidates are confirmed
on their whole sets of word runs.

A group of near copies of size n has n * n pairs. Only a tree of links that
holds it together is ever written: within a list, documents are visited
breadth first, and those already reached are not compared again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.components import components
from cohortlab.llm.corpus import stored, tasks
from cohortlab.llm.text import LOWER, PrefixHash, chunks, mix, utf8, word_hashes

SHINGLE = 4
PERCENT = 80
COORDINATES = 64
MISSED = 1e-6
"""Chance that two documents just alike enough agree in too few coordinates."""
LIST_ROWS = 4096
"""Documents of one list that a task compares at once; longer lists are cut in parts, and parts paired."""
SET_SIZE = 2_000_000
"""Word runs of one group that a task compares at once, likewise."""
ROWS_AT_ONCE = 20_000

_FACTORS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)


def least_matches(percent: int = PERCENT, missed: float = MISSED) -> int:
    """Coordinates in which sets that overlap by ``percent`` agree, but for a chance of ``missed``."""
    share, below = percent / 100, 0.0
    for t in range(COORDINATES + 1):
        below += comb(COORDINATES, t) * share**t * (1 - share) ** (COORDINATES - t)
        if below > missed:
            return max(t, 1)
    return COORDINATES


def sets(texts: pa.Array, shingle: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's different runs of ``shingle`` words, in order, and where each text's begin.

    Words are lower-cased (A-Z) and parted by white space. A text with fewer
    words is one run; one without words has none.
    """
    raw, at = utf8(texts)
    words, first = word_hashes(LOWER[raw], at)
    count = np.diff(first)
    n = np.where(count > 0, np.maximum(count - shingle, 0) + 1, 0)
    text = np.repeat(np.arange(len(n)), n)
    begin = ragged(first[:-1], n)
    size = np.minimum(count, shingle)[text]
    hashes = mix(PrefixHash(words).spans(begin, begin + size) + size.astype(np.uint64))
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(text), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], np.searchsorted(text[new], np.arange(len(n) + 1))


def ragged(begin: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The positions begin, begin + 1, ... of each span, one span after the other."""
    before = np.cumsum(length) - length
    return np.repeat(begin - before, length) + np.arange(int(length.sum()))


def signatures(docs: DataFrame, *, shingle: int = SHINGLE) -> DataFrame:
    """Per document (key and text are the first two columns): the key, ``row``
    (a hash of both), ``n_shingles``, ``content`` (a hash of the whole set,
    equal for equal sets) and the ``coordinates`` of its signature."""
    key, text = docs.columns[:2]
    rows = docs.select(F.col(key).alias("key"), F.xxhash64(key, text).alias("row"), F.col(text).alias("text"))
    schema = (f"key {rows.schema['key'].dataType.simpleString()}, row long, n_shingles long, content long, "
              "coordinates array<int>")
    return rows.mapInArrow(_signatures(shingle), schema)


def _signatures(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            hashes, first = sets(batch["text"], shingle)
            n = np.diff(first)
            full = np.flatnonzero(n)
            content = np.zeros(len(n), np.uint64)
            least = np.zeros((len(n), COORDINATES), np.uint32)
            if len(full):
                content[full] = mix(np.add.reduceat(mix(hashes ^ _FACTORS[0]), first[full]) + n[full].astype(np.uint64))
                for i, factor in enumerate(_FACTORS):
                    least[full, i] = mix(np.minimum.reduceat(hashes * factor, first[full])) >> np.uint64(32)
            size = np.where(n > 0, COORDINATES, 0)
            offsets = np.concatenate([[0], np.cumsum(size)]).astype(np.int32)
            values = pa.ListArray.from_arrays(pa.array(offsets), pa.array(least[full].view(np.int32).ravel()))
            yield pa.RecordBatch.from_arrays(
                [batch["key"], batch["row"], pa.array(n.astype(np.int64)), pa.array(content.view(np.int64)), values],
                ["key", "row", "n_shingles", "content", "coordinates"])
    return run


def forest(group: np.ndarray, alike: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Links that hold together what ``alike`` connects within each group.

    ``group`` is in ascending order; ``alike`` compares rows pairwise. All
    groups advance at once: one reached row of each is compared with the
    group's rows not reached yet.
    """
    rows = np.arange(len(group))
    reached = np.zeros(len(group), bool)
    links: list[tuple[np.ndarray, np.ndarray]] = []
    while len(rows):
        head = np.flatnonzero(np.append(True, group[rows[1:]] != group[rows[:-1]]))
        size = np.diff(np.append(head, len(rows)))
        # the first reached row of each group, or else its first row
        rank = np.where(reached[rows], 0, len(rows)) + np.arange(len(rows))
        pivot = rows[np.minimum.reduceat(rank, head) % len(rows)]
        against = np.repeat(pivot, size)
        open_ = ~reached[rows] & (rows != against)
        a, b = rows[open_], against[open_]
        hit = alike(a, b)
        links.append((a[hit], b[hit]))
        reached[a[hit]] = True
        left = np.add.reduceat(~reached[rows] & (rows != against), head) > 0
        rows = rows[np.repeat(left, size) & (rows != against)]
    return tuple(np.concatenate(x) if links else np.zeros(0, np.int64) for x in (zip(*links) if links else ((), ())))


def whole_groups(batches: Iterator[pa.RecordBatch], column: str, rows: int = ROWS_AT_ONCE) -> Iterator[pa.Table]:
    """Tables of about ``rows`` rows, or one longer group, that never part
    neighbouring rows with the same value in ``column``."""
    held: list[pa.RecordBatch] = []
    count = 0
    for batch in batches:
        if not len(batch):
            continue
        held.append(batch)
        count += len(batch)
        if count < rows:
            continue
        table = pa.Table.from_batches(held)
        values = table[column].to_numpy()
        others = np.flatnonzero(values != values[-1])
        cut = int(others[-1]) + 1 if len(others) else 0
        if cut:
            yield table.slice(0, cut)
        held, count = table.slice(cut).to_batches(), len(table) - cut
    if count:
        yield pa.Table.from_batches(held)


def parted(rows: DataFrame, group: str, parts: Column) -> DataFrame:
    """The rows with ``task``: each pair of a group's ``parts`` meets in one task, which gets both whole."""
    part = F.pmod(F.xxhash64("content"), F.col("_parts"))
    others = F.when(F.col("_parts") == 1, F.array(F.lit(0).cast("long"))).otherwise(
        F.filter(F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1), lambda other: other != part))
    return (rows.withColumn("_parts", F.greatest(F.lit(1), parts).cast("long"))
            .select("*", part.alias("_part"), F.explode(others).alias("_other"))
            .withColumn("task", F.xxhash64(group, F.least("_part", "_other"), F.greatest("_part", "_other")))
            .drop("_parts", "_part", "_other"))


def _compared(rows: DataFrame, run: Callable) -> DataFrame:
    dealt = rows.repartition(tasks(rows.sparkSession), "task").sortWithinPartitions("task")
    return dealt.mapInArrow(run, "a long, b long").distinct()


def candidates(prints: DataFrame, *, percent: int = PERCENT) -> DataFrame:
    """Links ``a``, ``b`` between contents that may overlap by ``percent``: a tree of each group."""
    least = least_matches(percent)
    each = prints.where("n_shingles > 0").groupBy("content").agg(F.any_value("coordinates").alias("coordinates"))
    posted = each.select("content", F.posexplode("coordinates").alias("at", "value")).select(
        "content", (F.col("value").cast("long") * COORDINATES + F.col("at")).alias("list"))
    lists = posted.groupBy("list").agg(F.count("*").alias("size")).where("size > 1")
    shared = posted.join(lists, "list").groupBy("content").agg(F.sort_array(F.collect_list(F.struct("size", "list"))).alias("lists"))
    short = shared.where(F.size("lists") >= least).select(
        "content", F.inline(F.slice("lists", F.lit(1), F.size("lists") - (least - 1))))
    rows = parted(short, "list", F.ceil(F.col("size") / LIST_ROWS)).join(each, "content")
    return _compared(rows.select("task", "content", "coordinates"), _by_signature(least))


def _by_signature(least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "task"):
            content = table["content"].to_numpy()
            marks = table["coordinates"].combine_chunks().flatten().to_numpy().reshape(-1, COORDINATES)
            yield _links(content, *forest(_groups(table), lambda a, b: (marks[a] == marks[b]).sum(axis=1) >= least))
    return run


def confirmed(docs: DataFrame, prints: DataFrame, found: DataFrame, *, shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """Of the groups that the links ``found`` form, a tree of the links that hold on whole sets."""
    members = components(found)
    each = prints.groupBy("content").agg(F.min("row").alias("row"), F.any_value("n_shingles").alias("n"))
    members = members.join(each, members.node == each.content).select("root", "content", "row", "n")
    sizes = members.groupBy("root").agg(F.sum("n").alias("total"))
    key, text = docs.columns[:2]
    texts = docs.select(F.xxhash64(key, text).alias("row"), F.col(text).alias("text"))
    rows = parted(members.join(sizes, "root"), "root", F.ceil(F.col("total") / SET_SIZE)).join(texts, "row")
    return _compared(rows.select("task", "content", "text"), _by_set(shingle, percent))


def _by_set(shingle: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "task", 2_000):
            group = _groups(table)
            hashes, first = sets(table["text"].combine_chunks(), shingle)
            n = np.diff(first)
            keys = hashes ^ np.repeat(mix(group.astype(np.uint64)), n)

            def alike(a: np.ndarray, b: np.ndarray) -> np.ndarray:
                if not len(a):
                    return np.zeros(0, bool)
                pivots = np.unique(b)
                known = np.sort(keys[ragged(first[pivots], n[pivots])])
                mine = keys[ragged(first[a], n[a])]
                at = np.searchsorted(known, mine)
                both = np.add.reduceat(known[np.minimum(at, len(known) - 1)] == mine, np.cumsum(n[a]) - n[a])
                return 100 * both >= percent * (n[a] + n[b] - both)

            yield _links(table["content"].to_numpy(), *forest(group, alike))
    return run


def _groups(table: pa.Table) -> np.ndarray:
    """The tasks' rows numbered by group, ascending."""
    task = table["task"].to_numpy()
    return np.cumsum(np.append(0, task[1:] != task[:-1]))


def _links(content: np.ndarray, a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    a, b = content[a], content[b]
    links = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)]), axis=1) if len(a) else np.zeros((2, 0), np.int64)
    return pa.RecordBatch.from_arrays([pa.array(links[0]), pa.array(links[1])], ["a", "b"])


def near_copies(docs: DataFrame, *, shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """Each document with ``n_shingles``, the number of its different runs of
    ``shingle`` words, and ``component_id``: the smallest key that it reaches
    over documents whose sets overlap by at least ``percent`` (shared runs
    over all runs of both), its own included.

    Key and text are the first two columns; the key's name must not be one of
    the columns added. Documents with equal sets are one node of the graph,
    however many they are. Texts without words, NULL ones too, are linked with
    nothing and keep their own key. Repeated rows are each returned; an empty
    table gives no rows.
    """
    key = docs.columns[0]
    prints = stored(signatures(docs, shingle=shingle), "near-copies")
    linked = components(confirmed(docs, prints, candidates(prints, percent=percent), shingle=shingle, percent=percent))
    named = prints.where("n_shingles > 0").groupBy("content").agg(F.min("key").alias("first"))
    rooted = named.join(linked, named.content == linked.node, "left").select(
        "content", "first", F.coalesce("root", "content").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = rooted.join(smallest, "root").select("content", "component_id")
    alone = F.when(F.col("n_shingles") == 0, F.col("key")).otherwise(F.col("component_id"))
    return prints.join(groups, "content", "left").select(
        F.col("key").alias(key), "n_shingles", alone.alias("component_id"))
