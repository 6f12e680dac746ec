"""Passages, likelihoods and MinHash fingerprints against direct computation."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from cohortlab.llm import likelihood as K
from cohortlab.llm import minhash as M
from cohortlab.llm import passages as P


def test_repeated_passages(spark):
    rng = random.Random(8)
    word = lambda: rng.choice(["a", "b", "c", "é", "Dd", "e,"])
    shared = [[word() for _ in range(n)] for n in (7, 9, 14, 30)]
    texts: list[str | None] = [None, "", " \n", "one two", "x " * 30]
    for _ in range(60):
        parts = [x for _ in range(rng.randint(1, 4)) for x in ([word() for _ in range(rng.randint(0, 6))], rng.choice(shared)[rng.randint(0, 3) :])]
        texts.append(rng.choice([" ", "\n", "  "]).join(w for p in parts for w in p))
    texts += texts[10:13]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    split = [(t or "").split() for t in texts]
    for width in (6, 11):
        seen = Counter(tuple(w[i : i + width]) for w in split for i in range(len(w) - width + 1))
        rows = P.repeated_passages(docs, width=width).collect()
        assert len(rows) == len(texts)
        for r in rows:
            words = split[r.doc_id]
            gone = {p for i in range(len(words) - width + 1) if seen[tuple(words[i : i + width])] > 1 for p in range(i, i + width)}
            assert {p for b, e in r.spans for p in range(b, e)} == gone
            assert r.kept == " ".join(w for i, w in enumerate(words) if i not in gone) and r.n_words == len(words)
    assert P.repeated_passages(docs.limit(0)).count() == 0


def test_scores(spark):
    rng = random.Random(9)
    texts: list[str | None] = [" ".join(rng.choices(["The", "cat", "sat", "on", "a", f"rare{i}"], k=rng.randint(0, 20))) for i in range(80)]
    texts += [None, "", "unseen words only", texts[3]]
    train, docs = texts[:60], [(i, t) for i, t in enumerate(texts)]
    seen = Counter(w for t in train for w in [*(t or "").lower().split(), None])
    total = sum(seen.values()) + len(seen) + 1
    for most in (K.MAX_FREQUENT, 6, 0):
        model, words = K.train(spark.createDataFrame([(t,) for t in train], "text string"), max_frequent=most)
        assert (model.n_tokens, model.n_words) == (sum(seen.values()), len(seen))
        rows = K.score(spark.createDataFrame(docs, "doc_id long, text string"), model, words).collect()
        assert len(rows) == len(docs)
        for r in rows:
            tokens = [*(texts[r.doc_id] or "").lower().split(), None]
            assert r.n_tokens == len(tokens) and r.n_known == sum(seen[t] > 0 for t in tokens)
            assert math.isclose(r.base_score, sum(math.log10((seen[t] + 1) / total) for t in tokens), rel_tol=1e-9)
            assert r.score < 0
    model, words = K.train(spark.createDataFrame([], "text string"))
    assert K.score(spark.createDataFrame(docs, "doc_id long, text string"), model, words).count() == len(docs)


def test_scores_are_near_exact_pair_counts(spark):
    """The filter rounds counts to powers of two: 0.1 a token is allowed, 0.03 on average."""
    rng = random.Random(13)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = []
    for _ in range(300):
        text = [rng.choice(vocabulary)]
        for _ in range(rng.randint(0, 200)):
            at = vocabulary.index(text[-1])
            text.append(vocabulary[(at * 7 + rng.randrange(4)) % 400] if rng.random() < 0.7 else rng.choice(vocabulary[: rng.randint(1, 400)]))
        texts.append(" ".join(text))
    train, end = texts[:200], None
    alone = Counter(w for t in train for w in [*t.split(), end])
    pairs = Counter(p for t in train for p in zip([end, *t.split()], [*t.split(), end]))
    total = sum(alone.values()) + len(alone) + 1
    model, words = K.train(spark.createDataFrame([(t,) for t in train], "text string"))
    errors = []
    for r in K.score(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model, words).collect():
        own = texts[r.doc_id].split()
        exact = sum(math.log10((pairs[a, b] + K.PRIOR * (alone[b] + 1) / total) / (alone[a] + K.PRIOR)) for a, b in zip([end, *own], [*own, end]))
        errors.append((r.score - exact) / r.n_tokens)
        assert r.n_tokens < 20 or r.score > r.base_score
    assert max(map(abs, errors)) < 0.1 and abs(sum(errors) / len(errors)) < 0.03


def test_every_pair_counts_in_a_filter_of_several_parts(spark):
    rng = random.Random(11)
    texts = [" ".join(f"w{rng.randrange(100_000)}" for _ in range(3000)) for _ in range(250)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scores = []
    for held in (K.MAX_SEGMENTS, 2):
        model, words = K.train(docs.select("text"), max_frequent=1000, max_segments=held)
        scores.append({r.doc_id: r.score for r in K.score(docs, model, words).collect()})
    assert scores[0] == scores[1]


def test_fingerprints_estimate_likeness(spark):
    rng = random.Random(10)
    texts: list[str | None] = []
    for n in (3, 8, 40, 300, 1500):
        base = [f"w{rng.randrange(10**6)}" for _ in range(n)]
        for share in (0, 0.1, 0.5, 1):
            texts.append(" ".join(w if i >= share * n else f"v{i}" for i, w in enumerate(base)))
    texts += [None, "", "A b", "a  B"]
    docs = spark.createDataFrame([(3 * i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, print string")
    prints = M.with_fingerprint(docs, "text", "print")
    rows = M.with_next(prints, "doc_id", {"next_text": "text", "next_print": "print"}).withColumn("like", M.likeness("print", "next_print")).collect()
    assert len(rows) == len(texts)

    def runs(text):
        w = (text or "").lower().split()
        return {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} if w else {()}
    errors = []
    for r in rows:
        after = texts[(r.doc_id // 3 + 1) % len(texts)]
        assert r.next_text == after
        a, b = runs(r.text), runs(after)
        errors.append(abs(r.like - len(a & b) / len(a | b)))
        assert errors[-1] < (0.15 if len(a | b) > 30 else 0.35)  # few runs fill few bins
        assert (r.print == "") == (not (r.text or "").split())
    assert sum(errors) / len(errors) < 0.03
    assert M.with_next(prints.limit(0), "doc_id", {"n": "text"}).count() == 0
    assert M.with_next(docs.where("doc_id = 0"), "doc_id", {"n": "text"}).first().n == texts[0]


def test_passages_with_one_hash_are_told_apart_by_their_words(spark, monkeypatch):
    """The first attempt takes "left" and "right" for the same word."""
    attempts, hashed = [], P._words

    def careless(attempt):
        attempts.append(attempt)
        symbols = hashed(attempt)

        def run(raw, at):
            words, first = symbols(raw, at)
            if attempt == 0:
                left, right = symbols(np.frombuffer(b"left right", np.uint8), np.array([0, 10]))[0]
                words = np.where(words == right, left, words)
            return words, first
        return run

    monkeypatch.setattr(P, "_words", careless)
    line = "one two three four {} five six seven eight"
    texts = [line.format("left"), line.format("right"), "so " + line.format("up"), line.format("up")]
    rows = P.repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), width=6).collect()
    assert attempts == [0, 1]
    assert {r.doc_id: r.kept for r in rows} == {0: texts[0], 1: texts[1], 2: "so", 3: ""}


def test_fingerprints_beside_columns_named_like_helpers(spark):
    docs = spark.createDataFrame([("a b c d e f", 1, 2, 3, 4)], "text string, _words int, _sorted int, _bins int, _FILLED int")
    row = M.with_fingerprint(docs, "text", "print").first()
    assert tuple(row)[:5] == ("a b c d e f", 1, 2, 3, 4)
    assert row.print == M.with_fingerprint(docs.select("text"), "text", "print").first().print
