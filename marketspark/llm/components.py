"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspark.llm.text import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)`` (bigint, undirected).

    Each pass merges every node into the neighbour of lowest random rank and
    rewrites the edges between what is left, so the graph shrinks by a
    constant factor per pass and long chains take logarithmically many
    passes. ``component`` is some node of the component, the same for all its
    nodes. Nodes that only have edges to themselves are not listed.
    """
    left = stored(edges.where("a <> b").select("a", "b").distinct())
    merges = []
    while not left.isEmpty():
        rank = partial(F.xxhash64, F.lit(len(merges)))
        near = (left.union(left.select("b", "a")).groupBy("a")
                .agg(F.min_by("b", rank(F.col("b"))).alias("b")))
        merge = stored(near.select(
            F.col("a").alias("node"),
            F.when(rank(F.col("b")) < rank(F.col("a")), F.col("b")).otherwise(F.col("a")).alias("into")))
        merges.append(merge)
        left = stored(left.join(merge.select(F.col("node").alias("a"), F.col("into").alias("x")), "a")
                      .join(merge.select(F.col("node").alias("b"), F.col("into").alias("y")), "b")
                      .where("x <> y")
                      .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct())
    if not merges:
        return left.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = merges[0].select("node", F.col("into").alias("component"))
    for merge in merges[1:]:
        found = (found.join(merge.withColumnRenamed("node", "component"), "component", "left")
                 .select("node", F.coalesce("into", "component").alias("component")))
    return found
