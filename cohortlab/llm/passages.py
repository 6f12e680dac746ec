"""Cut long word passages that occur more than once in a corpus.

In a de Bruijn graph of the corpus every window of words is an edge, and a
repeated passage is a path whose edges are used more than once. Paths without
branches are compacted: :mod:`cohortlab.llm.repeats` represents each by one
row, and those that meet at an anchor are compared in one step. Where paths
branch, one copy of each is joined to its text again and opened into edges,
which are counted singly.

Paths and edges are compared by their hashes and keep their source
coordinates. The words found there are compared before a result is returned;
should two different passages share a hash, the search starts anew with others.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.llm.corpus import stored
from cohortlab.llm.repeats import Symbols, anchored_runs, first_of_each, packed, spans
from cohortlab.llm.text import PrefixHash, chunks, mix, utf8, word_hashes

WIDTH = 35


def _words(attempt: int) -> Symbols:
    """Word hashes that differ from one attempt to the next."""
    def symbols(raw: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        words, first = word_hashes(raw, at)
        return mix(words + np.uint64(attempt)), first
    return symbols


def _edges(symbols: Symbols, width: int):
    """Every window of the runs in ``paths``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            words, at = symbols(*utf8(batch["text"]))
            hashes = PrefixHash(words)
            wanted = batch["paths"]
            of_text = np.repeat(np.arange(len(batch)), pc.list_value_length(wanted).to_numpy())
            place, anchor = (wanted.flatten().field(name).to_numpy() for name in ("place", "anchor"))
            size = (place & 255) + 1
            start = np.repeat((place >> 8) - np.cumsum(size) + size, size) + np.arange(size.sum())
            text = np.repeat(of_text, size)
            edge = mix(hashes.spans(at[text] + start, at[text] + start + width))
            row = batch["row"].to_numpy()[text]
            known, key = first_of_each(edge, row, edge)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.repeat(anchor, size)), pa.array(edge.view(np.int64)), pa.array(row), pa.array(packed(start, start)),
                pa.array(known), pa.array(key != edge)], ["anchor", "content", "row", "place", "known", "copy"])
    return run


def _repeats(rows: DataFrame, symbols: Symbols, width: int) -> DataFrame:
    """``row``, ``place`` and the hashed ``content`` of paths and edges used more than once."""
    found = anchored_runs(rows.select("row", "text"), symbols, width, "path")
    branching = found.where("branches and first").groupBy("row").agg(F.collect_list(F.struct("place", "anchor")).alias("paths"))
    edges = rows.join(branching, "row").mapInArrow(
        _edges(symbols, width), "anchor long, content long, row long, place long, known boolean, copy boolean")
    same = Window.partitionBy("anchor", "content", F.when(F.col("copy"), F.xxhash64("row", "place")))
    used = edges.withColumn("used", F.count("*").over(same)).where("known or used > 1")
    return found.where("again").select("row", "place", F.col("path").alias("content")).union(used.select("row", "place", "content"))


def repeated_passages(docs: DataFrame, *, width: int = WIDTH) -> DataFrame:
    """Each document's key, ``n_words``, the ``spans`` of words (begin, end)
    that lie in a window of ``width`` words which also starts anywhere else,
    and the words ``kept``, joined by single spaces.

    Key and text are the first two columns. Words are runs between white
    space, compared as they are. Windows do not cross documents and are
    judged on the given texts, not on what is left. A NULL text has no words.
    Rows that repeat key and text count as copies of each other. No documents
    give no rows.
    """
    key, text = docs.columns[:2]
    docs = docs.select(F.xxhash64(key, text).alias("row"), F.col(key).alias("key"), F.col(text).alias("text"))
    schema = (f"key {docs.schema['key'].dataType.simpleString()}, n_words long, spans array<array<long>>, kept string, "
              "read array<struct<content: long, words: long>>")
    for attempt in count():
        places = _repeats(docs, _words(attempt), width).groupBy("row").agg(F.collect_list(F.struct("place", "content")).alias("places"))
        # Both joins take the same columns of docs by row, so that Spark shuffles the texts once.
        cut = stored(docs.join(places, "row", "left").mapInArrow(_cut(width), schema), "passages")
        passages = cut.select(F.explode("read").alias("one")).groupBy("one.content")
        if passages.agg(F.min("one.words").alias("a"), F.max("one.words").alias("b")).where("a != b").isEmpty():
            return cut.drop("read").withColumnRenamed("key", key)


def _cut(width: int):
    """Spans and remaining words, and a digest of the words ``read`` at each place."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            sizes, covered, kept, contents, digests = [], [], [], [], []
            for text, places in zip(batch["text"], batch["places"]):
                words = (text.as_py() or "").encode().split()
                place, content = (places.values.field(name).to_numpy() if places.is_valid else np.zeros(0, np.int64) for name in ("place", "content"))
                found = spans(place, width)
                edges = [0, *(x for span in found for x in span), len(words)]
                sizes.append(len(words))
                covered.append(found)
                kept.append(b" ".join(w for b, e in zip(edges[::2], edges[1::2]) for w in words[b:e]).decode())
                contents.append(content)
                digests.append(_digests(words, place, width) if len(place) else b"")
            read = pa.StructArray.from_arrays([
                pa.array(np.concatenate(contents)), pa.array(np.frombuffer(b"".join(digests), np.int64))], ["content", "words"])
            at = np.cumsum([0, *map(len, contents)])
            yield pa.RecordBatch.from_arrays([
                batch["key"], pa.array(sizes, pa.int64()), pa.array(covered, pa.list_(pa.list_(pa.int64()))), pa.array(kept, pa.string()),
                pa.ListArray.from_arrays(pa.array(at, pa.int32()), read)], ["key", "n_words", "spans", "kept", "read"])
    return run


def _digests(words: list[bytes], place: np.ndarray, width: int) -> bytes:
    """Eight bytes for the words that the windows at each place cover."""
    line = b" ".join(words)
    at = np.cumsum([0, *(len(w) + 1 for w in words)])
    begin, end = at[place >> 8], at[(place >> 8) + (place & 255) + width] - 1
    return b"".join(blake2b(line[b:e], digest_size=8).digest() for b, e in zip(begin.tolist(), end.tolist()))
