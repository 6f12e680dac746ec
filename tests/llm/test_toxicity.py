"""Held-out ranking and odd rows of the toxicity scores."""

from __future__ import annotations

import os

from cohortlab.llm import toxicity as X
from cohortlab.llm.corpus import fold, read_table


def test_held_out_ranking(spark):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = read_table(spark, source, "documents"), read_table(spark, source, "labels")
    rows = docs.join(labels, "doc_id").select("doc_id", "text", "toxic")
    model = X.train(rows.where(fold("doc_id", 5) != 0))
    assert 0 < len(model[0]) < 5_000
    found = X.score(rows.where(fold("doc_id", 5) == 0).select("doc_id", "text"), model).join(labels, "doc_id").collect()
    good, bad = [r.score for r in found if r.toxic == 0], [r.score for r in found if r.toxic == 1]
    ranked = sum((b > g) + (b == g) / 2 for b in bad for g in good) / len(good) / len(bad)
    caught, alarms = sum(b >= 0.5 for b in bad) / len(bad), sum(g >= 0.5 for g in good) / len(good)
    print(len(model[0]), ranked, caught, alarms)
    assert ranked > 0.8 and caught > 0.6 and alarms < 0.05


def test_odd_rows(spark):
    # Made-up comments for the test.
    rows = [(i, "you are a fool" if i % 2 else "have a nice day", i % 2) for i in range(200)] + [(900, None, 1), (901, "", None)]
    model = X.train(spark.createDataFrame(rows, "id long, text string, toxic int"))
    docs = spark.createDataFrame([(1, "A FOOL, yes"), (2, "a day"), (3, None), (4, ""), (4, "")], "doc_id long, text string")
    found = X.score(docs, model).collect()
    assert len(found) == 5 and all(0 <= r.score <= 1 for r in found)
    scores = {r.doc_id: r.score for r in found}
    assert scores[1] > scores[2] and scores[3] == scores[4]
    assert X.score(docs.limit(0), model).count() == 0
    none = X.train(spark.createDataFrame([], "id long, text string, toxic int"))
    assert {r.score for r in X.score(docs, none).collect()} == {0.5}
