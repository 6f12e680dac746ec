"""Connected components of a graph held as edges, by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.corpus import stored


def components(edges: DataFrame) -> DataFrame:
    """Each node of the edges (``a``, ``b``: longs) with its component's
    smallest node, as ``node`` and ``root``.

    Every round hangs the larger neighbours of a node, then the node and its
    smaller neighbours, on the smallest of them; the rounds grow with the
    logarithm of the graph's diameter. Each node keeps at most one row per
    edge, minima are combined before the shuffle, and each round's edges are
    stored so that a lost executor repeats one round at most. Loops and
    repeated edges are allowed; no edges give no rows. Edges compress well on
    disk, so their joins are told to merge: chosen by file size, a side to
    broadcast could fill the driver's memory.
    """
    edges = stored(edges.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .distinct(), "components")
    state = _state(edges)
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        edges = both.join(least.hint("merge"), "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        edges = (edges.join(least.hint("merge"), "u").select(F.explode(F.array(
            F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
            .select("e.u", "e.v").where("u != v").distinct())
        edges = stored(edges, "components")
        before, state = state, _state(edges)
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
                edges.select("v", "v").distinct())


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first())
