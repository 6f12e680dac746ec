"""Score texts with a word-pair language model held in a log-frequency filter.

Counts of words and pairs come from the whole training corpus. The filter
keeps them quantised and grows with their number; a worker holds one part of
it at a time. Pairs are smoothed towards single words. The plain word score beside it needs exact
counts: a bounded table of the most frequent words covers nearly all tokens
at once, and the rest are looked up by a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.corpus import stored
from cohortlab.llm.membership import MAX_SEGMENTS, CountFilter, depth_for, filter_parts, middle
from cohortlab.llm.text import LOWER, chunks, mix, sums_by_text, utf8, word_hashes

MAX_FREQUENT = 500_000
PRIOR = 100.0
"""Tokens after a word that the single-word estimate counts for."""
HELD_TOKENS = 2_000_000
SCORED_TOKENS = 4_000_000
"""Tokens looked up together while a worker goes through the parts of the filter."""
SAMPLED = 64
"""One in so many different pairs is counted beforehand, to size the filter."""
_END, _START = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)


def tokens(raw: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each lower-cased word and of one end per text, the hash of each
    with the token before it, and where each text's tokens begin."""
    words, first = word_hashes(LOWER[raw], at)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    token = np.full(len(words) + len(first) - 1, _END, np.uint64)
    token[np.arange(len(words)) + text] = words
    first = first + np.arange(len(first))
    return token, mix(before(token, first) * np.uint64(3) + token), first


def before(token: np.ndarray, first: np.ndarray) -> np.ndarray:
    out = np.empty_like(token)
    out[1:] = token[:-1]
    out[first[:-1]] = _START
    return out


@dataclass
class WordPairs:
    """Totals, exact counts of frequent words, and the parts of the filter of all counts."""

    n_tokens: int
    n_words: int
    keys: np.ndarray
    counts: np.ndarray
    rest: list[Broadcast[CountFilter]]

    def frequent(self, token: np.ndarray) -> np.ndarray:
        """Exact counts, 0 for words outside the table."""
        if not len(self.keys):
            return np.zeros(len(token), np.int64)
        at = np.minimum(np.searchsorted(self.keys, token), len(self.keys) - 1)
        return np.where(self.keys[at] == token, self.counts[at], 0)

    def log10(self, first: np.ndarray, exact: np.ndarray, rare: np.ndarray, together: np.ndarray) -> np.ndarray:
        """Log-probability of each token after the one before it, from the
        counts of tokens, of those outside the table, and of pairs."""
        count = exact.astype(np.float64)
        count[exact == 0] = rare
        lead = np.empty_like(count)
        lead[1:] = count[:-1]
        lead[first[:-1]] = self.frequent(np.array([_END]))[0]  # each text begins once and ends once
        together = np.minimum(together, lead)
        alone = (count + 1) / (self.n_tokens + self.n_words + 1)
        return np.log10((together + PRIOR * alone) / (lead + PRIOR))


def _count(pairs: bool, sampled: int = 1):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in chunks(batches, "text"):
            keys = tokens(*utf8(batch["text"]))[pairs]
            held.append(keys[keys % np.uint64(sampled) == 0] if sampled > 1 else keys)
            if sum(map(len, held)) > HELD_TOKENS:
                yield _counted(held)
                held = []
        if held:
            yield _counted(held)
    return run


def _counted(held: list[np.ndarray]) -> pa.RecordBatch:
    keys, counts = np.unique(np.concatenate(held), return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts.astype(np.int64))], ["key", "count"])


def train(texts: DataFrame, *, max_frequent: int = MAX_FREQUENT,
          max_segments: int = MAX_SEGMENTS) -> tuple[WordPairs, DataFrame]:
    """A model of the first column's texts, and the exact count of every word.

    All texts count, whatever their number; NULL ones are empty. The frequent
    words are those from the least power of two that leaves ``max_frequent``.
    The filter has room for every word and pair. Driver and workers hold at
    most ``max_segments`` of it at once (128 KB each); where memory permits,
    more of them save scoring some rounds.
    """
    rows = texts.select(F.col(texts.columns[0]).alias("text"))
    words = stored(rows.mapInArrow(_count(False), "key long, count long").groupBy("key").agg(F.sum("count").alias("count")), "words")
    sizes = words.groupBy(F.floor(F.log2("count")).alias("size")).agg(F.count("*").alias("words"), F.sum("count").alias("tokens")).collect()
    least, room = 64, max_frequent
    for size in sorted(sizes, reverse=True):
        room -= size.words
        if room < 0:
            break
        least = size["size"]
    common = words.where(F.col("count") >= F.lit(2.0) ** least).toArrow()
    keys = common["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    n_tokens = sum(s.tokens for s in sizes)
    pairs = rows.mapInArrow(_count(True), "key long, count long")
    some = rows.mapInArrow(_count(True, SAMPLED), "key long, count long").groupBy("key").agg(F.sum("count").alias("count"))
    entries = (some.agg(F.sum(F.length(F.bin("count")))).first()[0] or 0) * SAMPLED + sum(s.words * (s["size"] + 1) for s in sizes)
    parts = filter_parts(pairs.union(words), depth_for(entries, None), max_segments)
    return WordPairs(n_tokens, sum(s.words for s in sizes), keys[order], common["count"].to_numpy()[order],
                     [texts.sparkSession.sparkContext.broadcast(part) for part in parts]), words


def score(docs: DataFrame, model: WordPairs, words: DataFrame) -> DataFrame:
    """For each document (key and text are the first two columns): its key,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` and
    ``score``, the log10 probabilities of the text by single words with
    add-one smoothing and by the model. A NULL text has the end token only.
    """
    key, text = docs.columns[:2]
    shared = docs.sparkSession.sparkContext.broadcast(replace(model, rest=[]))
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    scored = rows.mapInArrow(_score(shared, model.rest), f"key {kind}, n_tokens long, n_known long, found double, score double, others array<long>")
    scored = stored(scored.withColumn("row", F.monotonically_increasing_id()), "scores")
    others = (scored.select("row", F.explode("others").alias("word")).join(words.withColumnRenamed("key", "word"), "word")
              .groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("count") + 1)).alias("added")))
    total = float(np.log10(model.n_tokens + model.n_words + 1))
    return scored.join(others, "row", "left").select(
        F.col("key").alias(key), "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        (F.col("found") + F.coalesce("added", F.lit(0.0)) - F.col("n_tokens") * total).alias("base_score"), "score")


def _levels(parts: list[Broadcast[CountFilter]], wanted: list[np.ndarray]) -> list[np.ndarray]:
    """The level of each key, from whichever part of the filter holds it."""
    levels = [np.zeros(len(keys), np.uint8) for keys in wanted]
    for part in parts:
        held = part.value
        for keys, level in zip(wanted, levels):
            own = held.holds(keys)
            level[own] = held.levels(keys[own])
        if len(parts) > 1:
            del held
            _let_go(part)
    return levels


def _let_go(part: Broadcast) -> None:
    """Free what a broadcast has read from its file; its next use reads it again."""
    if hasattr(part, "_path"):
        vars(part).pop("_value", None)


def _held(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[list[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]]:
    """Keys and tokens of some texts at a time, of more than ``limit`` tokens."""
    held, n = [], 0
    for batch in chunks(batches, "text"):
        token, pair, first = tokens(*utf8(batch["text"]))
        held.append((batch["key"], token, pair, first))
        n += len(token)
        if n > limit:
            yield held
            held, n = [], 0
    if held:
        yield held


def _score(shared, parts: list[Broadcast[CountFilter]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for held in _held(batches, SCORED_TOKENS if len(parts) > 1 else 0):
            known = [model.frequent(token) for _, token, _, _ in held]
            rare = _levels(parts, [x for (_, token, pair, _), exact in zip(held, known) for x in (token[exact == 0], pair)])
            for (key, token, _, first), exact, alone, together in zip(held, known, rare[::2], rare[1::2]):
                other = np.concatenate([[0], np.cumsum(exact == 0)])[first]
                score = model.log10(first, exact, middle(alone), middle(together))
                yield pa.RecordBatch.from_arrays([
                    key, pa.array(np.diff(first)), pa.array(sums_by_text(exact > 0, first).astype(np.int64)),
                    pa.array(sums_by_text(np.log10(exact + 1), first)), pa.array(sums_by_text(score, first)),
                    pa.ListArray.from_arrays(pa.array(other.astype(np.int32)), pa.array(token[exact == 0].view(np.int64)))],
                    ["key", "n_tokens", "n_known", "found", "score", "others"])
    return run
