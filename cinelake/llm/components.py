"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.session import shared_dir


def _nearest(edges: DataFrame) -> DataFrame:
    """(a, b, low): every directed edge with the smallest of its start and the start's neighbours."""
    low = edges.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return edges.join(low, "a")


def _settled(edges: DataFrame) -> bool:
    """Whether every node that hands itself to a smaller one has just that link."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        edges.select("b", F.lit(0), F.lit(1))
    )
    sums = ends.groupBy("node").agg(F.sum("up").alias("up"), F.sum("down").alias("down"))
    return sums.filter("up > 1 or up = 1 and down > 0").isEmpty()


def merged(roots: DataFrame, links: DataFrame) -> DataFrame:
    """The components `roots(node, root)` with more links between them."""
    if links.isEmpty():
        return roots
    return components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).union(links.select("a", "b")))


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of `links(a, b)`; the root is the component's smallest node.

    Alternating star steps: each node first hands its larger neighbours, then
    its smaller ones, to the smallest node it knows.  The number of steps
    follows the logarithm of the longest chain, no step gathers a node's
    neighbours in one place, and each step's edges are checkpointed.  Links
    from a node to itself and NULLs are ignored.
    """
    shared_dir(links.sparkSession)
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct()
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _nearest(both).filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        kept = _nearest(large)
        small = kept.select(F.col("b").alias("a"), F.col("low").alias("b")).union(kept.select("a", F.col("low").alias("b")))
        edges = small.filter("a > b").distinct().checkpoint()
        if _settled(edges):
            break
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        roots.select("node", F.col("node").alias("root"))
    )
