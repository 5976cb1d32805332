"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkspur.sources.store import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of `edges` (a long, b long) with its component.

    Returns (node, component), one row per node that has an edge; the label is
    one of the component's nodes. In each round every node joins its smallest
    neighbour and the edges are drawn anew between the merged nodes, so a star
    of any size falls into one node at once and the number of edges shrinks
    geometrically for node ids in random order. Both tables of a round are
    written, so a node with very many edges only makes a skewed join, which
    adaptive execution splits. Loops and null ends are ignored.
    """
    left = stored(edges.where("a != b").distinct(), "edges")
    labels = None
    while labels is None or not left.isEmpty():
        ends = left.select(F.col("a").alias("node"), F.col("b").alias("other")).union(left.select("b", "a"))
        merged = stored(
            ends.groupBy("node").agg(F.least("node", F.min("other")).alias("into")), "merged-nodes"
        )
        labels = merged.toDF("node", "component") if labels is None else (
            labels.join(merged.toDF("component", "into"), "component", "left")
            .select("node", F.coalesce("into", "component").alias("component"))
        )
        left = stored(
            left.join(merged.toDF("a", "to_a"), "a").join(merged.toDF("b", "to_b"), "b")
            .where("to_a != to_b").select(F.col("to_a").alias("a"), F.col("to_b").alias("b")).distinct(),
            "edges",
        )
    return labels
