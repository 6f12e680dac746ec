"""Benchmark spans against a search for every window in every document."""

from __future__ import annotations

import random

from cohortlab.llm import decontamination as D


def brute(document, items, window):
    hit, names = set(), set()
    for name, item in items:
        wins = [item[i : i + window] for i in range(len(item) - window + 1)] or [item] * bool(item)
        for w in wins:
            for at in range(len(document) - len(w) + 1):
                if document[at : at + len(w)] == w:
                    hit.update(range(at, at + len(w)))
                    names.add(name)
    return hit, names


def test_automaton_equals_brute_force():
    rng = random.Random(5)
    for _ in range(300):
        alphabet = [b"a", b"b", b"c"][: rng.randint(1, 3)]
        items = [(str(i), rng.choices(alphabet, k=rng.randint(0, 9))) for i in range(rng.randint(0, 5))]
        automaton = D.ItemAutomaton(items, window=4)
        for _ in range(5):
            doc = rng.choices([*alphabet, b"x"], k=rng.randint(0, 30))
            spans, names = automaton.matches(doc)
            hit, expected = brute(doc, items, 4)
            assert {p for b, e in spans for p in range(b, e)} == hit
            assert names == expected
            assert D.merged(spans) == spans


def test_contaminated_documents(spark):
    passage = "one two three four five six seven eight nine ten"
    items = spark.createDataFrame([("b", passage + " eleven"), ("a", "Tiny item"), ("c", None), ("d", "")],
                                  "item_id string, text string")
    docs = spark.createDataFrame(
        [(1, f"Intro: {passage.upper()}! and more", "x"), (2, "a tiny, ITEM here", "x"), (3, None, "x"),
         (4, "", "x"), (5, "nothing to see", "x"), (5, "nothing to see", "x")],
        "doc_id long, text string, items string")
    for block_words in (D.MAX_BLOCK_WORDS, 1):
        rows = D.contamination(docs, items, block_words=block_words).collect()
        found = {r.doc_id: ([list(s) for s in r.spans], r["items"], r.n_words) for r in rows}
        assert len(rows) == 6
        assert found == {1: ([[1, 11]], ["b"], 13), 2: ([[1, 3]], ["a"], 4), 3: ([], [], 0), 4: ([], [], 0),
                         5: ([], [], 3)}
    kept = {r.doc_id: r.text for r in D.remove_contamination(docs, items, max_share=0.8).collect()}
    assert kept == {1: "Intro: ! and more", 2: "a  here", 3: None, 4: "", 5: "nothing to see"}
    assert {r.doc_id for r in D.remove_contamination(docs, items, max_share=0.6).collect()} == {2, 3, 4, 5}
    assert D.contamination(docs.limit(0), items).count() == 0
    assert D.contamination(docs, items.limit(0)).where("size(spans) > 0").count() == 0


def test_spans_of_several_automata_are_cut_at_once(spark):
    items = spark.createDataFrame([("a", "a b c d"), ("b", "c d e f"), ("c", "x y z")], "item_id string, text string")
    docs = spark.createDataFrame([(1, "1 2 3 4 5 6 7 a b c d e f"), (2, "x y a b c d z 1 2 3 4"), (3, "a b c d x y z 1 2 3 4 5")],
                                 "doc_id long, text string")
    for block_words in (D.MAX_BLOCK_WORDS, 1):
        kept = D.remove_contamination(docs, items, window=4, block_words=block_words)
        assert {r.doc_id: r.text for r in kept.collect()} == {1: "1 2 3 4 5 6 7 ", 2: "x y  z 1 2 3 4"}


def test_documents_keep_a_column_named_like_a_helper(spark):
    docs = spark.createDataFrame([(1, "9 8 a b c d 7 6 5 4", "mine")], "doc_id long, text string, _spans string")
    kept = D.remove_contamination(docs, spark.createDataFrame([("a", "a b c d")], "item_id string, text string"), window=4)
    assert [tuple(r) for r in kept.collect()] == [(1, "9 8  7 6 5 4", "mine")]
