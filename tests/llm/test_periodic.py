"""Runs of repeated words against a direct search."""

from __future__ import annotations

import random

import numpy as np
import pytest

from cohortlab.llm import periodic as P


def expected(words, copies=4, least=6):
    """All periods of all stretches, the smallest of each stretch kept."""
    found: dict = {}
    for q in range(len(words) // copies, 0, -1):
        start = 0
        while start + q < len(words):
            end = start + q
            while end < len(words) and words[end] == words[end - q]:
                end += 1
            if end - start >= max(least, copies * q):
                found[start, end - start] = q
            start = max(end - q + 1, start + 1) if end > start + q else start + 1
    return sorted((s, n, q) for (s, n), q in found.items()
                  if not any(t <= s and t + m >= s + n and (t, m) != (s, n) and p == q for (t, m), p in found.items()))


def made_up(seed: int) -> list[str]:
    """Words from a small alphabet, with stretches repeated."""
    rng = random.Random(seed)
    words = rng.choices("abcd"[: rng.randint(1, 4)], k=rng.randint(0, 60))
    for _ in range(rng.randint(0, 3)):
        at, p = rng.randint(0, len(words)), rng.randint(1, 9)
        part = rng.choices("abc", k=p)
        words[at:at] = (part * 9)[: rng.randint(p, 6 * p)]
    return words


@pytest.mark.parametrize("copies,least", [(4, 6), (2, 2), (3, 5)])
def test_runs(copies, least):
    texts = [made_up(seed) for seed in range(250)]
    symbols = np.array([ord(w) for t in texts for w in t], np.uint64)
    first = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    want = [(int(first[i]) + s, n, q) for i, t in enumerate(texts) for s, n, q in expected(t, copies, least)]
    assert P.runs(symbols, first, copies=copies, least=least) == want


def test_one_long_repetition():
    """Its many squares of 2, 3, 4 ... periods are not followed one by one."""
    for unit in (1, 7):
        symbols = np.tile(np.arange(unit, dtype=np.uint64), 700_000 // unit)
        assert P.runs(symbols, np.array([0, len(symbols)])) == [(0, 700_000, unit)]


def test_collapsed_texts(spark):
    rows = [(1, "x  a b a b a b a b\ta y"), (2, None), (3, ""), (4, " \n"), (5, "no no no no no no"), (6, "one two"),
            (6, "one two"), (None, "a b " * 40_000), (7, "é è " * 4)]
    docs = spark.createDataFrame(rows, "period long, runs string")
    found = sorted(((r[0] or 0, r.n_words, [tuple(x) for x in r[2]], r.collapsed) for r in P.periodic_runs(docs).collect()))
    assert found == [
        (0, 80_000, [(0, 80_000, 2)], "a b"), (1, 11, [(1, 9, 2)], "x a b y"), (2, 0, [], ""), (3, 0, [], ""), (4, 0, [], ""),
        (5, 6, [(0, 6, 1)], "no"), (6, 2, [], "one two"), (6, 2, [], "one two"), (7, 8, [(0, 8, 2)], "é è")]


def test_no_documents(spark):
    assert P.periodic_runs(spark.createDataFrame([], "key long, text string")).count() == 0
