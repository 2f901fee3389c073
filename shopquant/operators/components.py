"""Connected components of a graph given as a table of edges.

Alternates two steps in which every node ties its neighbours to the smallest
node it knows: first its larger neighbours, then its smaller ones.  Each step
keeps the components and shortens the paths, so the number of rounds grows with
the logarithm of the longest chain.  The loop ends when a round changes nothing,
and then every node is tied to the smallest node of its component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from shopquant.session import materialized


def _tie_larger(edges: DataFrame) -> DataFrame:
    """Every node ties its larger neighbours to the smallest node it knows."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return (both.where(F.col("b") > F.col("a")).join(least, "a")
            .select(F.col("b").alias("a"), F.col("m").alias("b")))


def _tie_smaller(edges: DataFrame) -> DataFrame:
    """Every node ties itself and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").where(F.col("b") != F.col("m")).select(
        F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def _mark(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` for every node of an edge between two different nodes.

    ``component`` is the smallest node reachable.  Edges may repeat and point
    either way; edges with a null end are ignored.  Nodes without an edge are
    their own component and are not returned.
    """
    tied = materialized(
        edges.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "component-edges")
    mark = _mark(tied)
    while mark[0]:
        tied = materialized(_tie_smaller(_tie_larger(tied)), "component-edges")
        before, mark = mark, _mark(tied)
        if before == mark:
            break
    roots = tied.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return tied.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
