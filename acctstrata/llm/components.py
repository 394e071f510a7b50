"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctstrata.llm.storage import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node with a link ``a``-``b``.

    Large and small stars alternate: each round links every node to the smallest node
    it knows of, until each component is one star. Only minima are grouped, so a node
    with very many links never gathers them.
    """
    edges = materialize(_ordered(links.select("a", "b")))
    while True:
        both = edges.unionByName(edges.select(F.col("low").alias("node"), F.col("node").alias("low")))
        least = both.groupBy("node").agg(F.min("low").alias("least")).select("node", F.least("node", "least").alias("least"))
        large = both.where("low > node").join(least, "node").select(F.col("low").alias("a"), F.col("least").alias("b"))
        stars = _ordered(large)
        root = stars.groupBy("node").agg(F.min("low").alias("least"))
        small = stars.join(root, "node").select(F.col("low").alias("a"), F.col("least").alias("b"))
        after = materialize(_ordered(small.unionByName(root.select(F.col("node").alias("a"), F.col("least").alias("b")))))
        if _digest(after) == _digest(edges):
            return after.select("node", F.col("low").alias("component"))
        edges = after


def _ordered(links: DataFrame) -> DataFrame:
    """Distinct links from the larger node to the smaller one."""
    return links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).distinct()


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first())
