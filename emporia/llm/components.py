"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.session import materialize


def _with_least(edges: DataFrame) -> DataFrame:
    """``edges`` with the least neighbour of each ``a``; the minimum is combined before the shuffle."""
    return edges.join(edges.groupBy("a").agg(F.min("b").alias("least")), "a")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and its component's smallest node, for the nodes of ``edges`` (columns ``a`` and ``b``, long).

    Every round first hangs the larger neighbours of each node, then the node
    itself and its smaller neighbours, on the smallest one around, until only
    stars are left. The number of rounds grows with the logarithm of the graph.
    Loops, repeated edges and either direction are fine; nulls are left out.
    """
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hung = _with_least(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        near = _with_least(hung)
        edges = near.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b")).where("a != b").distinct()
        edges = materialize(edges)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
        before = now
