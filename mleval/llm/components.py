"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mleval.llm.frames import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that has an edge.

    `edges` has columns `a` and `b`; the result has `node` and `component`.
    Each round replaces every node by the first of itself and its neighbours in
    an order that is random and new each time, which shrinks the graph until no
    edge is left. So the number of rounds grows with the logarithm of the
    longest path, however its nodes are numbered, and no neighbourhood is ever
    collected."""
    edges = stored(edges.filter("a <> b").select("a", "b").distinct(), "edges")
    labels, number = None, 0
    while not edges.isEmpty():
        number += 1
        place = lambda node: F.struct(F.xxhash64(F.lit(number), F.col(node)).alias("place"), F.col(node).alias("node"))
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min(place("a")), F.min(place("b")))["node"].alias("next")), "nearest")
        if labels is None:
            labels = nearest.select("node", F.col("next").alias("component"))
        else:
            step = nearest.select(F.col("node").alias("component"), "next")
            labels = labels.join(step, "component", "left").select("node", F.coalesce("next", "component").alias("component"))
        labels = stored(labels, "labels")
        a, b = nearest.toDF("a", "to_a"), nearest.toDF("b", "to_b")
        moved = edges.join(a, "a").join(b, "b").select(F.col("to_a").alias("a"), F.col("to_b").alias("b"))
        edges = stored(moved.filter("a <> b").distinct(), "edges")
    if labels is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    smallest = labels.groupBy("component").agg(F.min("node").alias("smallest"))
    return labels.join(smallest, "component").select("node", F.col("smallest").alias("component"))
