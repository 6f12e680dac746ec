"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Comparing all fingerprints is replaced by a ball look-up. Two fingerprints
that differ in at most r bits differ in at most r/2 bits in one of their two
halves. So every fingerprint emits, for each half, all variants within that
distance; a shuffle brings variants and unchanged halves together, and the
pairs that meet are verified on all 64 bits. Only distinct fingerprints take
part, so a group of exact copies of any size is one row. No join broadcasts a
side, since all sides grow with the documents and the driver would hold them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.components import components
from cohortlab.llm.corpus import stored
from cohortlab.llm.text import LOWER, chunks

SHINGLE = 3
DISTANCE = 3
SEED = 42
_LOWER = LOWER.tobytes()


def fingerprints(docs: DataFrame, *, shingle: int = SHINGLE) -> DataFrame:
    """The key (first column) and 64-bit SimHash ``fingerprint`` of each text
    (second column).

    Words are lower-cased (A-Z) runs between white space. Each run of
    ``shingle`` words, repeats included, votes with the bits of its XXH64;
    a text with fewer words is one run. A bit is set if more than half of the
    runs set it. A NULL text or one without words has fingerprint 0.
    """
    key, text = docs.columns[:2]
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = f"key {rows.schema['key'].dataType.simpleString()}, fingerprint long"
    return rows.mapInArrow(_fingerprints(shingle), schema).withColumnRenamed("key", key)


def _fingerprints(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            hashes, counts = [], []
            for text in batch["text"].to_pylist():
                words = (text or "").encode().translate(_LOWER).split()
                ends = list(accumulate(len(w) + 1 for w in words))
                joined = b" ".join(words)
                n = min(shingle, len(words))
                begins = [0, *ends]
                hashes += [xxhash.xxh64_intdigest(joined[b : e - 1], SEED) for b, e in zip(begins, ends[n - 1 :])] if n else []
                counts.append(max(len(words) - shingle, 0) + 1 if n else 0)
            yield pa.RecordBatch.from_arrays(
                [batch["key"], pa.array(majority(np.array(hashes, np.uint64), np.array(counts)).view(np.int64))],
                ["key", "fingerprint"])
    return run


def majority(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each group of ``counts`` hashes in a row, the bits that over half of them set."""
    out = np.zeros(len(counts), np.uint64)
    full = np.flatnonzero(counts)
    if len(full):
        first = np.concatenate([[0], np.cumsum(counts[full])[:-1]])
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes = np.add.reduceat(bits, first, axis=0, dtype=np.uint32)
        chosen = np.packbits(2 * votes > counts[full][:, None], axis=1, bitorder="little")
        out[full] = np.ascontiguousarray(chosen).view("<u8").ravel()
    return out


def links(prints: DataFrame, *, distance: int = DISTANCE) -> DataFrame:
    """Pairs ``a`` < ``b`` of the distinct values of the column
    ``fingerprint`` that differ in 1 to ``distance`` bits."""
    masks = [sum(1 << b for b in bits) for n in range(distance // 2 + 1) for bits in combinations(range(32), n)]
    halves = F.array(F.struct(F.lit(0).alias("half"), F.expr("fingerprint & 4294967295").alias("bits")),
                     F.struct(F.lit(1).alias("half"), F.expr("shiftrightunsigned(fingerprint, 32)").alias("bits")))
    rows = prints.select("fingerprint").distinct().select("fingerprint", F.inline(halves))
    key = F.col("bits").bitwiseXOR(F.col("mask")) * 2 + F.col("half")
    balls = (rows.select("*", F.explode(F.array(*map(F.lit, masks))).alias("mask"))
             .select(key.alias("variant"), F.col("fingerprint").alias("a")))
    centres = rows.select((F.col("bits") * 2 + F.col("half")).alias("variant"), F.col("fingerprint").alias("b"))
    apart = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    return (balls.join(centres.hint("merge"), "variant").where((apart > 0) & (apart <= distance))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def near_duplicates(docs: DataFrame, *, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """Each document with its ``fingerprint`` and ``component_id``: the
    smallest key that it reaches over fingerprints at most ``distance`` bits
    apart, its own included.

    Key and text are the first two columns. Texts without words share
    fingerprint 0 and are linked like any other. Repeated rows are each
    returned.
    """
    key = docs.columns[0]
    prints = stored(fingerprints(docs, shingle=shingle), "simhash")
    groups = prints.groupBy("fingerprint").agg(F.min(key).alias("first"))
    linked = components(links(groups, distance=distance))
    rooted = groups.join(linked.hint("merge"), groups.fingerprint == linked.node, "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(smallest.hint("merge"), "root").select("fingerprint", "component_id")
    return prints.join(named.hint("merge"), "fingerprint").select(key, "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, *, key: str = "doc_id", text: str = "text",
                     shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """The documents without all but one of each group of near duplicates: the
    one with the smallest key, or if none has a key, any. Rows that repeat key
    and text are kept once."""
    row = F.xxhash64(key, text)
    ranked = F.struct(F.col(key).isNull().alias("unnamed"), F.col(key).alias("key"), row.alias("row"))
    found = near_duplicates(docs.select(ranked.alias("ranked"), F.col(text).alias("text")), shingle=shingle, distance=distance)
    kept = found.where("ranked = component_id").select(F.col("ranked.row").alias("_row")).distinct()
    return docs.withColumn("_row", row).join(kept.hint("merge"), "_row", "left_semi").dropDuplicates(["_row"]).select(docs.columns)
