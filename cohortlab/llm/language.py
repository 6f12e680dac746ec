"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts, up to three bytes long, with the
counts of the byte that follows. A byte costs its code length in the longest
context that knows it; every longer context that the language has seen adds
the cost of escaping from it. The statistics are frozen after training, so
the cost of a byte depends on its context only and whole batches are scored
by table look-ups. The language with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.text import chunks, sums_by_text, utf8

ORDER = 3
UNKNOWN = "und"
MAX_DOCUMENTS = 2_000
"""Labelled documents per language, about, that a model learns from."""
MAX_LANGUAGES = 200
SLICE_BYTES = 1 << 16


def grams(raw: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Each byte (lowest) with the three before it; zeros stand before a text."""
    packed = raw.astype(np.uint32)
    for k in range(1, ORDER + 1):
        before = np.zeros(len(raw), np.uint32)
        before[k:] = raw[:-k]
        edge = (at[:-1, None] + np.arange(k)).ravel()
        before[edge[edge < len(raw)]] = 0
        packed |= before << np.uint32(8 * k)
    return packed


def _tail(packed: np.ndarray, n: int) -> np.ndarray:
    return packed & np.uint32((1 << 8 * n) - 1)


class Lookup:
    """Positions of 32-bit keys, found for many keys at once by open addressing."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self.shift = np.uint32(32 - max(4, int(2 * len(keys)).bit_length() + 1))
        self.slots = np.full(1 << (32 - int(self.shift)), -1, np.int32)
        waiting, slot = np.arange(len(keys), dtype=np.int32), self._slot(keys)
        while len(waiting):
            free = self.slots[slot] < 0
            self.slots[slot[free]] = waiting[free]
            left = self.slots[slot] != waiting
            waiting, slot = waiting[left], (slot[left] + 1) % len(self.slots)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint32(0x9E3779B1)) >> self.shift).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Index of each key, -1 where it is not known."""
        slot = self._slot(keys)
        found = self.slots[slot]
        open_ = np.flatnonzero((found >= 0) & (self.keys[found] != keys)) if len(self.keys) else []
        while len(open_):
            slot[open_] = (slot[open_] + 1) % len(self.slots)
            found[open_] = self.slots[slot[open_]]
            open_ = open_[(found[open_] >= 0) & (self.keys[found[open_]] != keys[open_])]
        return found


@dataclass
class ContextTrees:
    """Code lengths in bits per language: ``costs`` of a byte after its
    context, ``escapes`` from a context, for each context length."""

    languages: list[str]
    costs: list[tuple[Lookup, np.ndarray]]
    escapes: list[tuple[Lookup, np.ndarray]]

    @classmethod
    def from_counts(cls, languages: list[str], counts: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]):
        """``counts``: for each gram length, grams with language index and count."""
        costs, escapes = [], []
        shorter = None
        for n in range(1, ORDER + 2):
            gram, language, count = counts[n]
            keys, row = np.unique(gram, return_inverse=True)
            seen = np.zeros((len(keys), len(languages)))
            seen[row, language] = count
            contexts, of = np.unique(keys >> np.uint32(8), return_inverse=True)
            total = np.zeros((len(contexts), len(languages)))
            kinds = np.zeros_like(total)
            np.add.at(total, of, seen)
            np.add.at(kinds, of, seen > 0)
            known = total > 0
            weight = np.where(known, total + kinds, 1)
            escape = np.where(known, -np.log2(np.where(known, kinds, 1) / weight), 0.0)
            below = 8.0 if shorter is None else shorter[1][shorter[0].find(_tail(keys, n - 1))]
            cost = np.where(seen > 0, -np.log2(np.maximum(seen, 1) / weight[of]), escape[of] + below)
            shorter = Lookup(keys), cost
            costs.append((shorter[0], cost.astype(np.float32)))
            escapes.append((Lookup(contexts), escape.astype(np.float32)))
        return cls(languages, costs, escapes)

    def bits(self, raw: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Code length of each text (rows) in each language (columns).

        Bytes are scored a slice at a time, so that memory follows neither the
        length of a text nor, by much, the number of languages."""
        total = np.zeros((len(at) - 1, len(self.languages)))
        for begin in range(0, len(raw), SLICE_BYTES):
            end = min(begin + SLICE_BYTES, len(raw))
            texts = slice(np.searchsorted(at, begin, "right") - 1, np.searchsorted(at, end))
            bounds = at[texts.start : texts.stop + 1]
            before = max(begin - ORDER, 0)  # the context of the slice's first bytes
            packed = grams(raw[before:end], np.clip(bounds, before, end) - before)[begin - before :]
            total[texts] += sums_by_text(self._costs(packed), np.clip(bounds, begin, end) - begin)
        return total

    def _costs(self, packed: np.ndarray) -> np.ndarray:
        total = np.zeros((len(packed), len(self.languages)), np.float32)
        left = np.arange(len(packed))
        for n in range(ORDER + 1, 0, -1):
            keys = _tail(packed[left], n)
            lookup, cost = self.costs[n - 1]
            found = lookup.find(keys)
            hit = found >= 0
            total[left[hit]] += cost[found[hit]]
            left = left[~hit]
            lookup, escape = self.escapes[n - 1]
            context = lookup.find(keys[~hit] >> np.uint32(8))
            total[left[context >= 0]] += escape[context[context >= 0]]
        total[left] += 8.0
        return total


def train(labelled: DataFrame, *, max_documents: int = MAX_DOCUMENTS) -> ContextTrees:
    """Context trees of every language of ``labelled`` (key, text, language).

    Rows without text or language are left out. Of a language with more than
    ``max_documents`` rows, a share of about that size is drawn by a hash of
    the key; this bounds the model whatever the corpus holds. Without any
    labelled text the model knows no language.
    """
    key, text, lang = labelled.columns[:3]
    rows = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull())
    found = rows.groupBy(lang).count().orderBy(F.desc("count"), lang).limit(MAX_LANGUAGES + 1).collect()
    if not found:
        return ContextTrees([], [], [])
    if len(found) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages; clean the language column first")
    languages = sorted(r[0] for r in found)
    share = F.create_map(*[F.lit(x) for r in found for x in (r[0], min(1.0, max_documents / r[1]))])
    index = F.create_map(*[F.lit(x) for pair in zip(languages, range(len(languages))) for x in pair])
    sample = rows.where(F.pmod(F.xxhash64(key), F.lit(1 << 20)) < share[F.col(lang)] * (1 << 20))
    counts = (sample.select(index[F.col(lang)].alias("language"), F.col(text).alias("text"))
              .mapInArrow(_count_grams, "language int, n int, gram long, count long")
              .groupBy("language", "n", "gram").agg(F.sum("count").alias("count")).toArrow())
    n = counts["n"].to_numpy()
    columns = [counts["gram"].to_numpy().astype(np.uint32), counts["language"].to_numpy(), counts["count"].to_numpy()]
    return ContextTrees.from_counts(languages, {k: tuple(c[n == k] for c in columns) for k in range(1, ORDER + 2)})


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches, "text", 1 << 20):
        raw, at = utf8(batch["text"])
        packed = grams(raw, at)
        language = np.repeat(batch["language"].to_numpy(), np.diff(at)).astype(np.int64)
        for n in range(1, ORDER + 2):
            keys, count = np.unique(language << 32 | _tail(packed, n), return_counts=True)
            yield pa.RecordBatch.from_arrays([
                pa.array((keys >> 32).astype(np.int32)), pa.array(np.full(len(keys), n, np.int32)),
                pa.array(keys & 0xFFFFFFFF), pa.array(count.astype(np.int64))], ["language", "n", "gram", "count"])


def identify(docs: DataFrame, model: ContextTrees) -> DataFrame:
    """Language of each document (key and text are the first two columns).

    Returns the key, ``lang_pred``, ``score`` (the probability of that
    language against the others, all equally likely beforehand) and
    ``bits_per_byte`` of its code. Text that is NULL or holds no letter is
    ``und`` with score 0. Repeated rows are each reported.
    """
    key, text = docs.columns[:2]
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = f"key {rows.schema['key'].dataType.simpleString()}, lang_pred string, score double, bits_per_byte double"
    return rows.mapInArrow(_identify(shared), schema).withColumnRenamed("key", key)


def _identify(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in chunks(batches, "text"):
            raw, at = utf8(batch["text"])
            bits = model.bits(raw, at) if model.languages else 8.0 * np.diff(at)[:, None]
            best = bits.argmin(axis=1)
            least = bits[np.arange(len(best)), best]
            score = 1 / np.exp2(np.maximum(least[:, None] - bits, -1000)).sum(axis=1)
            known = np.array([any(map(str.isalpha, t or "")) for t in batch["text"].to_pylist()], bool)
            known &= bool(model.languages)
            names = [model.languages[b] if k else UNKNOWN for b, k in zip(best, known)]
            yield pa.RecordBatch.from_arrays([
                batch["key"], pa.array(names, pa.string()), pa.array(np.where(known, score, 0.0)),
                pa.array(least / np.maximum(np.diff(at), 1))], ["key", "lang_pred", "score", "bits_per_byte"])
    return run


def keep_known_languages(docs: DataFrame, model: ContextTrees, *, text: str = "text", lang: str = "lang",
                         max_bits_per_byte: float = 8.0) -> DataFrame:
    """Documents in a learned language, with ``lang`` set to it.

    Text without letters goes, and text that no model codes in fewer than
    ``max_bits_per_byte``: at 8 bits, the size of the text itself, the models
    predict nothing. Other columns stay as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    places = docs.columns.index(text), docs.columns.index(lang)
    return docs.mapInArrow(_keep_known(shared, places, max_bits_per_byte), docs.schema)


def _keep_known(shared, places: tuple[int, int], limit: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_text, of_lang = places
        score = _identify(shared)
        for batch in chunks(batches, of_text):
            texts = batch.column(of_text)
            found = pa.Table.from_batches(list(score([pa.RecordBatch.from_arrays([texts, texts], ["key", "text"])])))
            names = found["lang_pred"].combine_chunks()
            keep = (found["bits_per_byte"].to_numpy() < limit) & (np.array(names.to_pylist()) != UNKNOWN)
            columns = [*batch.columns]
            columns[of_lang] = names.cast(batch.schema.types[of_lang])
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema).filter(pa.array(keep))
    return run
