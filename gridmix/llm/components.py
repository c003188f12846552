"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmix.llm.stored import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges`` (columns ``a``, ``b``) to the smallest node it reaches.

    Alternates two steps until nothing changes: each node hands its larger
    neighbours to its smallest one, then its smaller neighbours. Every step is a
    partial minimum and a join, so a node with very many edges is never gathered in
    one place; the number of rounds grows with the logarithm of the longest path.
    Returns ``node``, ``component`` for nodes that have an edge to another node.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        mark = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before or not mark[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b")).distinct()
        before = mark
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        upper = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = upper.groupBy("a").agg(F.min("b").alias("low"))
        lower = upper.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(lower.union(lowest).distinct(), "edges")
