"""Counts read back from the filter, with room for all keys and without."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from cohortlab.llm import membership as B


def test_counts_and_rare_keys(spark):
    rows = spark.range(1_200_000).select(F.xxhash64("id").alias("key"), F.when(F.col("id") < 40_000, 9).otherwise(1).cast("long").alias("count"))
    keys = rows.select("key", "count").toArrow()
    key, often = keys["key"].to_numpy().view(np.uint64), keys["count"].to_numpy() == 9
    other = np.random.default_rng(3).integers(0, 1 << 64, 50_000, np.uint64)

    roomy = B.count_filter(rows, B.depth_for(1_200_000))
    assert (roomy.levels(key) >= np.where(often, 4, 1)).all() and (roomy.levels(other) > 0).mean() < 0.1

    crowded = B.count_filter(rows, 1)
    assert (crowded.levels(key) > 0).all() and (crowded.levels(other) > 0).mean() > 0.5

    trimmed = B.count_filter(rows, 1, max_fill=0.5)
    assert (trimmed.levels(key[often]) >= 4).all() and (trimmed.levels(key[~often]) > 0).mean() < 0.125
    assert (trimmed.levels(other) > 0).mean() < 0.125


def test_repeated_rows_add_up_and_no_rows(spark):
    found = B.count_filter(spark.createDataFrame([(5, 1), (5, 2), (5, 1), (-7, 1)], "key long, count long"), 2)
    assert found.levels(np.array([5, -7], np.int64).view(np.uint64)).tolist() == [3, 1]
    assert B.count_filter(spark.createDataFrame([], "key long, count long"), 3).counts(np.array([5], np.uint64)).tolist() == [0.0]


def test_middle_of_levels_kept_in_bytes():
    """Counts beyond the range of half precision stay exact."""
    assert B.middle(np.array([0, 1, 2, 17, 40], np.uint8)).tolist() == [0.0, 1.0, 2.5, 98303.5, 0.75 * 2**40 - 0.5]
