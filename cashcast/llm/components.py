"""Connected components of a graph held in a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashcast.llm.tables import saved


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest of them: those above the node, or the others with the node itself."""
    if larger:
        near = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        near = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = near.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("node"), F.least("a", "m").alias("m"))
    joined = near.join(least, near["a"] == least["node"])
    if larger:
        linked = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        linked = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select(F.col("node").alias("a"), F.col("m").alias("b")))
    return linked.where("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected with, for each node of ``edges`` (a, b) but the roots.

    Alternates large-star and small-star steps until every node hangs on its root.
    Each round is a few aggregates and joins on nodes; neighbours are never gathered.
    """
    state = lambda df: df.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
    edges = saved(edges.where("a != b").distinct(), "edges")
    before, now = None, state(edges)
    while now != before:
        edges = saved(_stars(_stars(edges, True), False), "edges")
        before, now = now, state(edges)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
