"""Repeated strings against a count of every window."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from cohortlab.llm import substrings as U


def covered(texts: list[bytes], width: int) -> list[set[int]]:
    seen = Counter(t[i : i + width] for t in texts for i in range(len(t) - width + 1))
    return [{p for i in range(len(t) - width + 1) if seen[t[i : i + width]] > 1 for p in range(i, i + width)} for t in texts]


def test_suffix_order():
    rng = random.Random(6)
    for _ in range(60):
        texts = [bytes(rng.choices(b"ab", k=rng.randint(0, 9))) for _ in range(rng.randint(1, 30))]
        end = np.cumsum([len(t) for t in texts])
        raw = np.frombuffer(b"".join(texts) or b"x", np.uint8)
        group = np.sort(np.array([rng.randint(0, 3) for _ in texts]))
        order = U.Suffixes(raw, end - [len(t) for t in texts], end).sorted(group)
        assert order.tolist() == sorted(range(len(texts)), key=lambda i: (group[i], texts[i], i))


def test_repeated_strings(spark):
    rng = random.Random(7)
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randint(1, 6)))
    passages = [" ".join(word() for _ in range(n)) for n in (12, 15, 20, 40)]
    texts: list[str | None] = [None, "", "short", "a" * 90, "a" * 30, "ab" * 40]
    for _ in range(60):
        texts.append(" ".join(x for _ in range(rng.randint(1, 4)) for x in (" ".join(word() for _ in range(rng.randint(0, 9))), rng.choice(passages)[rng.randint(0, 5) :])))
    texts += texts[10:13]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, kept string")
    raw = [(t or "").encode() for t in texts]
    for width in (20, 41):
        rows = U.repeated_substrings(docs, width=width).collect()
        assert len(rows) == len(texts)
        expected = covered(raw, width)
        for r in rows:
            assert {p for b, e in r.spans for p in range(b, e)} == expected[r.doc_id]
            assert bytes(r.kept) == bytes(b for i, b in enumerate(raw[r.doc_id]) if i not in expected[r.doc_id])
            assert r.n_bytes == len(raw[r.doc_id])
            assert all(a[1] < b[0] for a, b in zip(r.spans, r.spans[1:]))
    assert U.repeated_substrings(docs.limit(0)).count() == 0


def test_line_that_very_many_documents_share(spark, monkeypatch):
    rng = random.Random(12)
    word = lambda n: "".join(rng.choices("abcdefgh", k=n))
    line, ends = word(30), [word(9) for _ in range(40)]
    texts = [word(30) + rng.choice(ends) + line + rng.choice(ends) + word(30) for _ in range(3000)]
    sort = U._sort_contexts

    def few_at_once(width):
        solve = sort(width)

        def run(batches):
            batches = list(batches)
            assert max(Counter(a for b in batches for a in b["part"].to_pylist()).values(), default=0) <= 30
            yield from solve(iter(batches))
        return run

    monkeypatch.setattr(U, "_sort_contexts", few_at_once)
    monkeypatch.setattr(U, "CROWD", 30)
    rows = U.repeated_substrings(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), width=41).collect()
    expected = covered([t.encode() for t in texts], 41)
    assert len(rows) == len(texts) and any(expected) and not all(expected)
    assert all({p for b, e in r.spans for p in range(b, e)} == expected[r.doc_id] for r in rows)


def test_documents_keep_their_columns(spark):
    shared = "".join(chr(97 + i * i % 26) for i in range(50)) + "é" * 80
    docs = spark.createDataFrame([("a", 1, "first " + shared, None), ("b", 2, "x" + shared + " last", 3.0), ("c", 3, shared, 1.0),
                                  (None, 4, None, 2.0), (None, 5, "", 2.0), ("d", 6, "its own text", None)],
                                 "_places string, doc_id long, text string, n double").drop("_places")
    kept = U.remove_repeats(docs, width=100)
    assert kept.schema == docs.schema
    assert {r.doc_id: r.text for r in kept.collect()} == {1: "first ", 2: "x last", 4: None, 5: "", 6: "its own text"}
