"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _with_least(pairs: DataFrame) -> DataFrame:
    """Each (a, b) with the smallest of ``a`` and all its neighbours."""
    least = pairs.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    return pairs.join(least, "a")


def connected_components(edges: DataFrame) -> DataFrame:
    """``edges`` (a long, b long) to (node, component): every node in an edge, and the smallest node it reaches.

    Large-star and small-star steps alternate: each node hands its smallest
    neighbour to the others until every node points at its component's
    smallest, which takes few rounds even for long chains.  Each round is two
    group-and-join steps over the edges and ends in a checkpoint.  Null ends
    and loops are ignored.
    """
    graph = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        digest = graph.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if digest == before:
            break
        before = digest
        both = graph.union(graph.select("b", "a"))
        large = _with_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = _with_least(large)
        hops = F.explode(F.array(F.struct(F.col("b").alias("a"), F.col("least").alias("b")), F.struct("a", F.col("least").alias("b"))))
        graph = small.select(hops.alias("e")).select("e.*").where("a <> b").distinct().checkpoint()
    return graph.select(F.col("a").alias("node"), F.col("b").alias("component")).union(graph.select("b", "b").distinct())
