"""Connected components of large graphs by label passing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``, the component being its smallest node.

    Each round moves every node's links to the smallest neighbour it knows:
    larger neighbours are tied to that node, then smaller ones.  Links therefore
    form stars around the smallest node of each component after a number of
    rounds that grows with the logarithm of the longest chain, and their number
    never exceeds that of the first round.  Every round is written to the shared
    folder, so no round repeats an earlier one.  It ends when nothing changes.
    """

    def tied(edges: DataFrame, larger: bool) -> DataFrame:
        """Tie the neighbours of each node on one side of it to its smallest neighbour or itself."""
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else edges
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        near = both.join(smallest, "a")
        if larger:
            moved = near.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
        else:
            moved = near.select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("least").alias("b"))
        return moved.where("a != b").distinct()

    def mark(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = staged(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links"
    )
    before = None
    while (now := mark(edges)) != before:
        before = now
        edges = staged(tied(tied(edges, larger=True), larger=False), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
