"""Fingerprints, links and groups against direct computation."""

from __future__ import annotations

import random

import xxhash

from cohortlab.llm import simhash as S
from cohortlab.llm.components import components


def fingerprint(text: str | None) -> int:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    runs = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(nodes, edges):
    root = {n: n for n in nodes}
    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for a, b in edges:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_components(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(-60, 60), rng.randrange(-60, 60)) for _ in range(50)] + [(i, i + 1) for i in range(100, 140)]
    edges += [(5, 5), edges[0]]
    found = {r.node: r.root for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    nodes = {n for e in edges if e[0] != e[1] for n in e}
    assert found == groups(nodes, [e for e in edges if e[0] != e[1]])
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_links_find_every_close_pair(spark):
    rng = random.Random(4)
    values = [rng.getrandbits(64) for _ in range(60)]
    for v in list(values):
        for _ in range(4):
            for bit in rng.sample(range(64), rng.randint(1, 5)):
                v ^= 1 << bit
            values.append(v)
    signed = [v - (v >> 63 << 64) for v in values]
    found = {(r.a, r.b) for r in S.links(spark.createDataFrame([(v,) for v in signed], "fingerprint long")).collect()}
    expected = {(min(a, b), max(a, b)) for a in signed for b in signed if 0 < ((a ^ b) & (1 << 64) - 1).bit_count() <= 3}
    assert found == expected and len(found) > 50


def test_near_duplicates(spark):
    base = " ".join(f"word{i}" for i in range(400))
    texts = [base, base + " end", base.upper(), None, "", " \t", "two words", "Two  words", base[:900], "ein é ß Ä"]
    docs = spark.createDataFrame([(i + 10, t, "x") for i, t in enumerate(texts)] + [(10, base, "x")],
                                 "doc_id long, text string, fingerprint string")
    rows = S.near_duplicates(docs).collect()
    assert len(rows) == len(texts) + 1
    prints = {i + 10: fingerprint(t) for i, t in enumerate(texts)}
    assert {r.doc_id: r.fingerprint & (1 << 64) - 1 for r in rows} == prints
    near = [(a, b) for a in prints for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3]
    expected = groups(prints, near)
    assert {r.doc_id: r.component_id for r in rows} == expected
    kept = S.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected.values()))
    assert S.near_duplicates(docs.limit(0)).count() == 0


def test_grouping_broadcasts_nothing(spark):
    """Fingerprints grow with the documents, so none of them go through the driver."""
    docs = spark.createDataFrame([(1, "one text"), (2, "one text"), (3, "another")], "doc_id long, text string")
    assert "Broadcast" not in S.near_duplicates(docs)._jdf.queryExecution().executedPlan().toString()
    assert "Broadcast" not in S.keep_one_of_each(docs)._jdf.queryExecution().executedPlan().toString()


def test_documents_without_a_key_of_their_own(spark):
    """Different texts stay, whether their keys are NULL or repeated."""
    a, b, c = (" ".join(f"{w}{i}" for i in range(60)) for w in "abc")
    docs = spark.createDataFrame([(None, a), (None, b), (None, b), (1, c), (1, a.upper()), (2, c)], "doc_id long, text string")
    kept = [tuple(r) for r in S.keep_one_of_each(docs).collect()]
    assert sorted(kept, key=str) == sorted([(None, b), (1, c), (1, a.upper())], key=str)
