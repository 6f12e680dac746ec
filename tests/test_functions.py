"""Shared column expressions against exact Python arithmetic."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal

from cohortlab.functions import expr as X


def exact_rate(n: int, d: int) -> float | None:
    if d == 0:
        return None
    return float((Decimal(n) / Decimal(d)).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP))


def exact_difference(n1: int, d1: int, n0: int, d0: int) -> float:
    q = Decimal(n1 * d0 - n0 * d1) / Decimal(d1 * d0)
    return float(q.quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP))


def test_rate_rounds_half_away_from_zero_once(spark):
    rng = random.Random(11)
    pairs = [(57, 800), (1, 8), (3, 16), (5, 32), (0, 5), (7, 0), (1, 3), (2, 3), (125, 100000)]
    pairs += [(rng.randint(0, d), d) for d in (rng.randint(1, 10**7) for _ in range(300))]
    df = spark.createDataFrame(pairs, "n bigint, d bigint")
    got = df.select("n", "d", X.rate("n", "d").alias("r")).collect()
    for row in got:
        assert row["r"] == exact_rate(row["n"], row["d"]), (row["n"], row["d"])


def test_rate_difference_rounds_the_exact_difference(spark):
    rng = random.Random(5)
    rows = [(2, 3, 1, 3), (1, 3, 2, 3), (57, 800, 0, 1), (1, 8, 1, 4)]
    for _ in range(300):
        d1, d0 = rng.randint(1, 10**6), rng.randint(1, 10**6)
        rows.append((rng.randint(0, d1), d1, rng.randint(0, d0), d0))
    df = spark.createDataFrame(rows, "n1 bigint, d1 bigint, n0 bigint, d0 bigint")
    got = df.select("*", X.rate_difference("n1", "d1", "n0", "d0").alias("r")).collect()
    for r in got:
        assert r["r"] == exact_difference(r["n1"], r["d1"], r["n0"], r["d0"]), tuple(r)
