"""Connected components of graphs that are too large, or too uneven, for one task.

Edges are rewritten by alternating star contractions: every node hands its
larger neighbours, then its smaller ones, to the smallest node it knows.  The
graph ends as one star around the smallest node of each component, after a
number of rounds that grows with the logarithm of a chain's length.  A node
with very many edges is only joined to its own minimum, one row, so adaptive
execution may split its edges over tasks.  Each round is checkpointed to the
shared folder, so a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def _handed_on(edges: DataFrame, larger: bool) -> DataFrame:
    """Edges from each node's larger (or smaller) neighbours to the least node around it."""
    around = edges.union(edges.select("b", "a")) if larger else edges
    least = around.groupBy("a").agg(F.min("b").alias("m")).select(
        F.col("a").alias("k"), F.least("a", "m").alias("m"))
    met = around.join(least, F.col("a") == F.col("k"))
    if larger:
        return met.filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    handed = met.select(F.explode(F.array(F.struct(F.col("b").alias("a"), F.col("m").alias("b")),
                                          F.struct("a", F.col("m").alias("b")))).alias("e")).select("e.*")
    return handed.filter(F.col("a") != F.col("b")).distinct()


def components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for each node of an edge with two different ends.

    The component is its smallest node.  Edges with a null end, loops and
    repeats are ignored; no edges give an empty table.
    """
    real = edges.filter(F.col(a) != F.col(b))
    graph = real.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    seen = None
    while True:
        graph = graph.checkpoint()
        mark = tuple(graph.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if mark == seen or mark[0] == 0:
            roots = graph.select(F.col("b").alias("node")).distinct()
            return graph.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                roots.select("node", F.col("node").alias("component")))
        seen = mark
        graph = _handed_on(_handed_on(graph, larger=True), larger=False)


def connected_components(edges: DataFrame, node: str = "node", group: str = "group") -> DataFrame:
    """``(node, component)`` for every node, where nodes link through the groups they share.

    Each node is linked to the smallest node of its group, never to every
    other member, so a group's links grow with its size and not its square.
    """
    links = edges.select(F.col(node).alias("n"), F.col(group).alias("g")).distinct().checkpoint()
    least = links.groupBy("g").agg(F.min("n").alias("m"))
    found = components(links.join(least, "g").select(F.col("n").alias("a"), F.col("m").alias("b")))
    return (links.select("n").distinct().join(found, F.col("n") == F.col("node"), "left")
            .select(F.col("n").alias(node), F.coalesce("component", "n").alias("component")))
