"""Groups of near copies against all pairs compared directly."""

from __future__ import annotations

import random
import string

import numpy as np
import pytest

from cohortlab.llm import overlap as O
from tests.llm.test_simhash import groups


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = "".join(c.lower() if c in string.ascii_uppercase else c for c in text or "").split()
    return {tuple(words[i : i + 4]) for i in range(max(len(words) - 3, 1))} if words else set()


def expected(rows):
    found = [(key, shingles(text)) for key, text in rows]
    edges = [(i, j) for i, (_, a) in enumerate(found) for j, (_, b) in enumerate(found[:i])
             if a and b and 100 * len(a & b) >= 80 * len(a | b)]
    root = groups(range(len(rows)), edges)
    least: dict = {}
    for i, (key, _) in enumerate(found):
        least[root[i]] = min(least.get(root[i], key), key)
    return sorted((key, len(s), least[root[i]]) for i, (key, s) in enumerate(found))


def made_up(seed: int, families: int, copies: int) -> list[tuple[int, str | None]]:
    """Families of invented texts, each with copies that differ in a few words."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices(string.ascii_letters, k=3))
    rows: list[str | None] = [None, "", " \t", "Two words", "two  WORDS", "a b c d", "a b c d e", "a b c d e f g h", "a b c d e f g h i"]
    shared = [word() for _ in range(60)]
    for _ in range(families):
        base = [word() for _ in range(rng.randint(5, 120))] + rng.choice([[], shared])
        for _ in range(rng.randint(1, copies)):
            text = [*base]
            for _ in range(rng.randint(0, 6)):
                text[rng.randrange(len(text))] = word()
            rows.append(" ".join(text))
    rng.shuffle(rows)
    return [*enumerate(rows), (3, rows[3]), (3, rows[3])]


@pytest.mark.parametrize("sizes", [(4096, 2_000_000), (5, 300)])
def test_groups(spark, monkeypatch, sizes):
    monkeypatch.setattr(O, "LIST_ROWS", sizes[0])
    monkeypatch.setattr(O, "SET_SIZE", sizes[1])
    rows = made_up(5, 25, 25)
    docs = spark.createDataFrame(rows, "id long, text string").repartition(3)
    assert sorted(map(tuple, O.near_copies(docs).collect())) == expected(rows)


def test_no_documents(spark):
    found = O.near_copies(spark.createDataFrame([], "content string, text string"))
    assert found.columns == ["content", "n_shingles", "component_id"] and found.count() == 0


def test_exact_limit(spark):
    """Eight of ten runs in common are enough, seven of nine are not."""
    a = "a b c d e f g h i j k l".split()
    rows = [(1, " ".join(a)), (2, " ".join([*a[:-1], "x"])), (3, " ".join(a[:9])), (4, " ".join([*a[:10], "x"]))]
    found = {r[0]: r[2] for r in O.near_copies(spark.createDataFrame(rows, "id long, text string")).collect()}
    assert found == {key: root for key, _, root in expected(rows)}


def test_forest_connects_as_all_pairs():
    rng = np.random.default_rng(2)
    group, value = np.sort(rng.integers(0, 20, 300)), rng.integers(0, 60, 300)
    alike = lambda a, b: abs(value[a] - value[b]) <= 1
    a, b = O.forest(group, alike)
    assert len(a) < len(group)
    pairs = [(i, j) for i in range(300) for j in range(i) if group[i] == group[j] and abs(value[i] - value[j]) <= 1]
    assert groups(range(300), zip(a.tolist(), b.tolist())) == groups(range(300), pairs)
