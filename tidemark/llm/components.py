"""Connected components of a graph given as edges, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tidemark.llm.storage import stored


def _to_least(edges: DataFrame) -> DataFrame:
    """Every edge (``a``, ``b``) with the smallest node that ``a`` touches, itself included."""
    least = edges.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return edges.join(least, "a")


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for each node of ``edges``
    (``a``, ``b``; either direction, repeats allowed). Nodes without edges are absent.

    Each round links every node's larger neighbours, then its smaller ones, to the smallest
    of them; after a few rounds only stars around the smallest nodes are left. Rounds work
    on whole edge tables, so no component is ever gathered in one place."""
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = _to_least(large)
        edges = stored(small.select(F.col("b").alias("a"), F.col("least").alias("b"))
                       .unionAll(small.select("a", F.col("least").alias("b"))).where("a <> b").distinct(), "stars")
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
