"""Connected components of a graph given as edges, by alternating stars.

Each round hangs the larger neighbours of a node, then its smaller ones, under the smallest of them.
The graph shrinks to one star for each component in about as many rounds as its diameter has binary
digits. Nothing but edge counts comes to the driver, and each round starts from stored edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswear.llm.text import store


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the edges ``a``, ``b``.

    Edges may repeat, point either way or join a node to itself; those with a null end are ignored.
    Ends may be of any type that can be ordered.
    """
    edges = edges.where("a IS NOT NULL AND b IS NOT NULL")
    nodes = edges.select("a").union(edges.select("b")).distinct()
    stars = store(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while (now := stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38)"))).first()) != before:
        before = now
        # Large star: a node's larger neighbours move to its smallest neighbour or itself.
        both = stars.union(stars.select("b", "a"))
        lowest = store(both.groupBy("a").agg(F.least("a", F.min("b")).alias("low")), "lowest")
        stars = store(both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct(), "edges")
        # Small star: a node and its smaller neighbours move to the smallest of them.
        lowest = store(stars.groupBy("a").agg(F.min("b").alias("low")), "lowest")
        moved = stars.join(lowest, "a").select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b"))
        stars = store(moved.union(lowest).distinct(), "edges")
    return nodes.join(stars, "a", "left").select(F.col("a").alias("node"), F.coalesce("b", "a").alias("component"))
