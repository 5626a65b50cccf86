"""Connected components of a large edge table, computed without leaving the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.runtime import materialize


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = both.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("root"))
    return (
        both.join(least, "high")
        .where("low > high")
        .select(F.col("low").alias("high"), F.col("root").alias("low"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("root"))
    moved = edges.join(least, "high").where("low > root").select(F.col("low").alias("high"), F.col("root").alias("low"))
    return moved.unionByName(least.select("high", F.col("root").alias("low"))).distinct()


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) of every node that has an edge; component is its smallest reachable node.

    Alternates large-star and small-star steps, which keep the number of edges
    linear and end after a logarithmic number of passes.  Each pass is written
    to the checkpoint folder.  Edges with a null end and self-loops add nothing;
    an empty edge table gives an empty result.
    """
    step = materialize(
        edges.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
        .distinct()
    )
    before = None
    while True:
        state = step.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return step.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
                step.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
            )
        before = state
        step = materialize(_small_star(_large_star(step)))
