"""Toxicity scores from a sparse logistic regression trained by FTRL-proximal.

Features are hashed words, pairs of neighbours and pairs with one word
between them, each counted once per document. Every coordinate has its own
learning rate, and the L1 penalty leaves only features that were often right,
so the weights that tasks receive are few.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.text import LOWER, chunks, mix, sums_by_text, utf8, word_hashes

BITS = 20
MAX_DOCUMENTS = 16_000
"""Labelled documents, about, that a model learns from."""
# Whatever is not a letter, a digit or beyond ASCII parts words.
_GAP = np.array([not (chr(b).isalnum() or b > 127) for b in range(256)])


def features(raw: np.ndarray, at: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For words, neighbours and skip pairs: the feature of each occurrence,
    and where each text's begin (one more entry than texts)."""
    word, first = word_hashes(LOWER[raw], at, _GAP)
    out = [(word >> np.uint64(64 - BITS), first)]
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    for gap in (1, 2):
        inside = text[gap:] == text[:-gap]
        pair = mix(word[:-gap] * np.uint64(2 * gap + 1) + word[gap:])[inside]
        out.append((pair >> np.uint64(64 - BITS), np.searchsorted(text[gap:][inside], np.arange(len(first)))))
    return out


def train(labelled: DataFrame, *, max_documents: int = MAX_DOCUMENTS, passes: int = 3, alpha: float = 1.0,
          beta: float = 1.0, l1: float = 6.0, l2: float = 0.0) -> tuple[np.ndarray, np.ndarray]:
    """Features with a weight, and their weights; feature ``2**BITS`` is the intercept.

    ``labelled`` holds key, text and label (0 or 1); rows without a label are
    left out. Of more than ``max_documents`` rows a share of about that size
    is drawn by a hash of the key. Features are made in parallel; the updates
    depend on their order and run in one task over that bounded sample.
    Without labels every document scores 0.5.
    """
    key, text, label = labelled.columns[:3]
    rows = labelled.where(F.col(label).isNotNull())
    share = min(1.0, max_documents / max(rows.count(), 1))
    sample = rows.where(F.pmod(F.xxhash64(key), F.lit(1 << 20)) < share * (1 << 20)).select(
        F.xxhash64(key, F.lit("order")).alias("place"), F.col(label).cast("int").alias("label"), F.col(text).alias("text"))
    made = sample.mapInArrow(_document_features, "place long, label int, features array<int>")
    weights = (made.repartition(1).sortWithinPartitions("place", "label")
               .mapInArrow(_ftrl(passes, alpha, beta, l1, l2), "feature int, weight double").toArrow())
    return weights["feature"].to_numpy(), weights["weight"].to_numpy()


def _document_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches, "text"):
        found = features(*utf8(batch["text"]))
        rows = [np.unique(np.concatenate([f[first[i] : first[i + 1]] for f, first in found])).astype(np.int32)
                for i in range(len(batch))]
        yield pa.RecordBatch.from_arrays([batch["place"], batch["label"], pa.array(rows, pa.list_(pa.int32()))],
                                         ["place", "label", "features"])


def _ftrl(passes: int, alpha: float, beta: float, l1: float, l2: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = [(np.append(f.values.to_numpy(), 1 << BITS), y.as_py())
                     for b in batches for f, y in zip(b["features"], b["label"])]
        z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

        def weights(at):
            away = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
            return -away / ((beta + np.sqrt(n[at])) / alpha + l2)

        for _ in range(passes):
            for at, y in documents:
                w = weights(at)
                error = probability(w.sum()) - y
                grown = n[at] + error * error
                z[at] += error - (np.sqrt(grown) - np.sqrt(n[at])) / alpha * w
                n[at] = grown
        kept = np.flatnonzero(np.abs(z) > l1)
        yield pa.RecordBatch.from_arrays([pa.array(kept.astype(np.int32)), pa.array(weights(kept))], ["feature", "weight"])
    return run


def probability(x):
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def score(docs: DataFrame, model: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """The key (first column) and toxicity ``score`` (0 to 1) of each text
    (second column). A NULL text counts as empty and scores the intercept.
    Repeated rows are each scored."""
    key, text = docs.columns[:2]
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = f"key {rows.schema['key'].dataType.simpleString()}, score double"
    return rows.mapInArrow(_score(shared), schema).withColumnRenamed("key", key)


def _score(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dense = np.zeros((1 << BITS) + 1)
        dense[shared.value[0]] = shared.value[1]
        for batch in chunks(batches, "text"):
            rows, used = [], []
            for found, first in features(*utf8(batch["text"])):
                hit = np.flatnonzero(dense[found])
                used.append(found[hit])
                rows.append(np.searchsorted(first, hit, "right") - 1)
            pairs = np.unique(np.concatenate(rows) << BITS | np.concatenate(used).astype(np.int64))
            total = sums_by_text(dense[pairs & (1 << BITS) - 1],
                                 np.searchsorted(pairs >> BITS, np.arange(len(batch) + 1)))
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(probability(total + dense[-1]))], ["key", "score"])
    return run
