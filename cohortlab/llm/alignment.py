"""How the tokens of two vocabularies lie on the same text.

Texts are shuffled by their full text first, so each different text is cut
into tokens and aligned once, whatever its number of copies. An id of one
vocabulary is linked with an id of the other wherever their tokens share
bytes. Counts of linked ids over the corpus weigh a text by its copies.

A text needs the counts of its own pairs only. Texts are kept in blocks; each
block asks for its different pairs once, and gets their counts back.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.corpus import stored
from cohortlab.llm.pieces import PieceTokenizer
from cohortlab.llm.text import chunks, utf8
from cohortlab.llm.tokens import ByteTokenizer

BLOCK_BYTES = 4 << 20
"""Text bytes that ask for counts together; a longer text is a block of its own."""
_SHIFT = 16  # ids of the second vocabulary have fewer bits


def _text_id(text: str):
    return F.unhex(F.sha2(text, 256))


def aligned_texts(docs: DataFrame, folder: str) -> DataFrame:
    """A row per different text (second column), with its number of ``copies``.

    ``n_a`` and ``n_b`` count its tokens, ``groups`` the stretches between
    byte positions where both vocabularies end a token, and ``links`` the
    pairs of tokens that share bytes. ``digest`` is the SHA-256 of the groups,
    written as ``a1,a2|b1;a3|b2,b3`` in decimal ids. ``pairs`` holds the
    different linked ids and ``times`` how often each occurs. ``block`` is
    the same for texts that were read together.
    """
    texts = docs.select(F.col(docs.columns[1]).alias("text")).where("text != ''").groupBy("text").agg(F.count("*").alias("copies"))
    rows = texts.select(_text_id("text").alias("id"), "copies", "text")
    return rows.mapInArrow(_align(folder), "id binary, copies long, block long, n_a long, n_b long, n_groups long, "
                                           "n_links long, digest string, pairs array<long>, times array<int>")


def _align(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = None
        block, held = 0, BLOCK_BYTES
        for batch in chunks(batches, "text"):
            aligner = aligner or Aligner(folder)
            if held >= BLOCK_BYTES:  # a text's hash names the block, so that a repeated task gives the same
                block, held = int.from_bytes(batch["id"][0].as_py()[:8], "little", signed=True), 0
            held += batch["text"].nbytes
            measures = aligner.measures(batch["text"])
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["copies"], pa.array(np.full(len(batch), block)), *measures],
                ["id", "copies", "block", "n_a", "n_b", "n_groups", "n_links", "digest", "pairs", "times"])
    return run


class Aligner:
    def __init__(self, folder: str):
        self.a, self.b = ByteTokenizer(folder, special={}), PieceTokenizer(folder)
        digits = max(len(self.a.lengths), len(self.b.lengths))
        # a token's number with what parts it from the token before
        self.written = np.array([[mark + str(i) for i in range(digits)] for mark in ("", ",", "|", ";")], object)

    def tokens(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Ids of both vocabularies, the byte where each token ends (over all
        texts, each led by a space), and where the texts' bytes begin."""
        empty, space = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
        spaced = pc.binary_join_element_wise(empty, texts.cast(pa.large_string()), space)
        raw, at = utf8(spaced)
        b, _, whole = self.b.encode_batch(raw, at)
        ids = self.a.encode_batch(spaced)
        a = np.concatenate([x if ok else x[:0] for x, ok in zip(ids, whole)]).astype(np.int64)
        at = np.concatenate([[0], np.cumsum(np.where(whole, np.diff(at), 0))])
        return a, b.astype(np.int64), np.cumsum(self.a.lengths[a]), np.cumsum(self.b.lengths[b]), at

    def measures(self, texts: pa.Array) -> list[pa.Array]:
        a, b, end_a, end_b, at = self.tokens(texts)
        cuts = np.union1d(end_a, end_b)  # one link ends at each
        common = np.intersect1d(end_a, end_b, assume_unique=True)
        pair = a[np.searchsorted(end_a, cuts)] << _SHIFT | b[np.searchsorted(end_b, cuts)]
        first = [np.searchsorted(ends, at, "right") for ends in (end_a, end_b, common, cuts)]
        text = np.repeat(np.arange(len(texts)), np.diff(first[3]))
        order = np.lexsort((pair, text))
        pair, text = pair[order], text[order]
        new = np.flatnonzero(np.append(True, (pair[1:] != pair[:-1]) | (text[1:] != text[:-1]))) if len(pair) else order
        times = np.diff(np.append(new, len(pair))).astype(np.int32)
        offsets = pa.array(np.searchsorted(text[new], np.arange(len(texts) + 1)).astype(np.int32))
        return [*(pa.array(np.diff(f).astype(np.int64)) for f in first),
                pa.array(self.digests(a, b, end_a, end_b, common, first), pa.string()),
                pa.ListArray.from_arrays(offsets, pa.array(pair[new])), pa.ListArray.from_arrays(offsets, pa.array(times))]

    def digests(self, a, b, end_a, end_b, common, first) -> list[str]:
        group_a, group_b = np.searchsorted(common, end_a), np.searchsorted(common, end_b)
        # tokens in the order they are written: each group's of the first vocabulary, then of the second
        place_a = np.arange(len(a)) + np.searchsorted(group_b, group_a)
        place_b = np.arange(len(b)) + np.searchsorted(group_a, group_b, "right")
        out = np.empty(len(a) + len(b), object)
        mark = np.where(np.append(True, group_a[1:] != group_a[:-1])[: len(a)], 3, 1)
        mark[first[0][:-1][np.diff(first[0]) > 0]] = 0
        out[place_a] = self.written[mark, a]
        out[place_b] = self.written[np.where(np.append(True, group_b[1:] != group_b[:-1])[: len(b)], 2, 1), b]
        begin = (first[0] + first[1]).tolist()
        tokens = out.tolist()
        return [hashlib.sha256("".join(tokens[i:j]).encode()).hexdigest() if j > i else "" for i, j in zip(begin, begin[1:])]


def pair_counts(texts: DataFrame) -> DataFrame:
    """``pair``, its ``count`` over the corpus, and whether that is the ``best`` of its second id."""
    counts = (texts.select("copies", F.arrays_zip("pairs", "times").alias("of")).select("copies", F.inline("of"))
              .groupBy(F.col("pairs").alias("pair")).agg(F.sum(F.col("times") * F.col("copies")).alias("count")))
    counts = stored(counts, "pair-counts")
    other = F.col("pair").bitwiseAND((1 << _SHIFT) - 1).alias("other")
    most = counts.groupBy(other).agg(F.max("count").alias("most"))
    return counts.select("pair", "count", other).join(most, "other").select("pair", "count", (F.col("count") == F.col("most")).alias("best"))


def _weigh(left: pa.Table, right: pa.Table) -> pa.Table:
    """Links of each text of a block that are their id's best, and the sum of all links' counts."""
    order = np.argsort(right["pair"].to_numpy())
    pair, count, best = (right[c].to_numpy()[order] for c in ("pair", "count", "best"))
    pairs, times = (left[c].combine_chunks() for c in ("pairs", "times"))
    first = np.concatenate([[0], np.cumsum(pc.list_value_length(pairs).to_numpy())]).astype(np.int64)
    times = times.flatten().to_numpy().astype(np.int64)
    at = np.searchsorted(pair, pairs.flatten().to_numpy())
    sums = [np.concatenate([[0], np.cumsum(times * values[at])]) for values in (best.astype(np.int64), count)]
    return pa.table([left["id"], *(pa.array(s[first[1:]] - s[first[:-1]]) for s in sums)], ["id", "n_best", "count_sum"])


def align(docs: DataFrame, folder: str) -> DataFrame:
    """Each document's key (first column) with how two vocabularies cut its text (second column).

    ``folder`` holds a byte-level vocabulary (a) and a piece vocabulary (b).
    Besides the columns of :func:`aligned_texts` (``n_a`` to ``digest``),
    ``n_best`` counts the links whose ids are linked as often over the corpus
    as any pair with the same second id, and ``count_sum`` adds up those
    numbers over all links. Texts that are NULL, empty, or that the pieces do
    not spell byte for byte have no tokens: zeros and an empty digest.
    Repeated rows count as copies and are each returned. Memory follows the
    longest text.
    """
    key, text = docs.columns[:2]
    texts = stored(aligned_texts(docs, folder), "aligned-texts")
    asked = texts.select(F.col("block").alias("by"), F.explode("pairs").alias("pair")).distinct()
    known = asked.join(pair_counts(texts), "pair").select("by", "pair", "count", "best")
    weighed = texts.select("block", "id", "pairs", "times").groupBy("block").cogroup(known.groupBy("by")).applyInArrow(
        _weigh, "id binary, n_best long, count_sum long")
    measures = texts.select("id", "n_a", "n_b", "n_groups", "n_links", "digest").join(weighed, "id")
    rows = docs.select(F.col(key).alias("key"), _text_id(text).alias("id")).join(measures, "id", "left")
    count = lambda name: F.coalesce(name, F.lit(0).cast("long")).alias(name)
    return rows.select(F.col("key").alias(key), *map(count, ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]),
                       F.coalesce("digest", F.lit("")).alias("digest"))
