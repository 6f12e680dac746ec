"""Context trees against a direct reading of the code, and held-out accuracy."""

from __future__ import annotations

import math
import os
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlab.llm import language as L
from cohortlab.llm.corpus import fold, read_table
from cohortlab.llm.text import utf8
import pyarrow as pa


def code_length(text: bytes, trained: bytes) -> float:
    """Escape from the longest seen context downwards, byte by byte."""
    def contexts(raw, i):
        padded = b"\0\0\0" + raw[:i]
        return [padded[len(padded) - k :] for k in (3, 2, 1, 0)]
    follow: dict[bytes, Counter] = {}
    for i, b in enumerate(trained):
        for c in contexts(trained, i):
            follow.setdefault(c, Counter())[b] += 1
    bits = 0.0
    for i, b in enumerate(text):
        for c in contexts(text, i):
            seen = follow.get(c)
            if not seen:
                continue
            total = sum(seen.values()) + len(seen)
            if b in seen:
                bits -= math.log2(seen[b] / total)
                break
            bits -= math.log2(len(seen) / total)
        else:
            bits += 8
    return bits


@pytest.mark.parametrize("slice_bytes", [1 << 16, 5])
def test_code_lengths_equal_direct_computation(spark, monkeypatch, slice_bytes):
    monkeypatch.setattr(L, "SLICE_BYTES", slice_bytes)
    train = {"a": "the cat sat on the mat ähm", "b": "le chat est sur la table"}
    rows = [(i, t, lang) for i, (lang, t) in enumerate(train.items())]
    model = L.train(spark.createDataFrame(rows, "id long, text string, lang string"))
    texts = ["the hat", "", "zzz 東", "sur la mat", "a"]
    bits = model.bits(*utf8(pa.array(texts)))
    expected = [[code_length(t.encode(), train[lang].encode()) for lang in model.languages] for t in texts]
    assert np.allclose(bits, expected, atol=1e-3)


def test_long_text_takes_little_memory(spark):
    model = L.train(spark.createDataFrame([(i, chr(97 + i) * 3 + " text", f"lang{i}") for i in range(20)], "id long, text string, lang string"))
    raw = np.tile(np.frombuffer(b"ccc text ", np.uint8), 20_000_000 // 9)
    tracemalloc.start()
    bits = model.bits(raw, np.array([0, len(raw)]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert bits.argmin() == model.languages.index("lang2") and peak < 100_000_000


def test_odd_rows(spark):
    model = L.train(spark.createDataFrame([(1, "the cat sat", "en"), (2, "der Hund", "de"), (3, None, "fr"), (4, "x", None)],
                                          "id long, text string, lang string"))
    docs = spark.createDataFrame([(1, None, "en"), (2, "", None), (3, "12 34!", "en"), (4, "the cat", None), (4, "the cat", None)],
                                 "doc_id long, text string, lang string")
    rows = L.identify(docs, model).collect()
    assert sorted((r.doc_id, r.lang_pred) for r in rows) == [(1, "und"), (2, "und"), (3, "und"), (4, "en"), (4, "en")]
    assert all(0 <= r.score <= 1 for r in rows)
    kept = L.keep_known_languages(docs, model)
    assert kept.columns == docs.columns
    assert [tuple(r) for r in kept.collect()] == [(4, "the cat", "en")] * 2
    assert L.identify(docs.limit(0), model).count() == 0
    nothing = L.train(docs.select("doc_id", "text", "lang").limit(0))
    assert {(r.lang_pred, r.score) for r in L.identify(docs, nothing).collect()} == {("und", 0.0)}
    assert L.keep_known_languages(docs, nothing).count() == 0


def test_held_out_accuracy(spark):
    docs = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), "documents")
    held = fold("doc_id", 3) == 1
    model = L.train(docs.where(~held).select("doc_id", "text", "lang"))
    found = L.identify(docs.where(held).select("doc_id", "text"), model).join(docs.select("doc_id", "lang"), "doc_id")
    right = found.where("lang is not null").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97
