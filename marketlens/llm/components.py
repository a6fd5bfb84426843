"""Connected components of graphs that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows (node, component) for every node with a link; component is the least node reachable.

    ``edges`` has columns a and b; repeated links, loops and links with a null
    end are allowed and change nothing.  Each pass links every node's
    neighbours to the least of them, first the larger ones, then the smaller,
    until each component is a star around its least node; the number of passes
    grows with the logarithm of the longest path.
    """
    links = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    seen = None
    while (state := _state(links)) != seen:
        seen = state
        both = links.union(links.select("b", "a"))
        links = _to_least(both, larger_only=True).distinct()
        links = _to_least(links, larger_only=False).distinct().checkpoint()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())


def _to_least(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours b of each node a, and a itself, to the least among them."""
    least = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    moved = links.join(least, "a")
    if larger_only:
        return moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", "least"))


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
