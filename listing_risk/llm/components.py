"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listing_risk.llm.storage import kept


def link_to_lowest(edges: DataFrame, only_larger: bool) -> DataFrame:
    """Link each node's neighbours (all, or only the larger ones) to the lowest node it knows.

    ``edges`` are (node, other) rows; the result has the larger node first, without loops.
    """
    lowest = edges.groupBy("node").agg(F.least("node", F.min("other")).alias("low"))
    moved = edges.join(lowest, "node")
    if only_larger:
        moved = moved.where("other > node")
    return moved.select(F.col("other").alias("node"), F.col("low").alias("other")).where("node > other").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` (columns ``a``, ``b``).

    The component is named by its lowest node. Each round replaces links by shorter ones
    until every node hangs on its component's lowest node; the number of rounds grows with
    the logarithm of the graph's width. Only a count and a checksum reach the driver. A node that
    has a third of all others as neighbours is a skewed join key, which Spark splits.
    """
    stars = kept(edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).where("node > other").distinct())
    before = None
    while True:
        digest = tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first())
        if digest == before:
            break
        before = digest
        both = stars.union(stars.select("other", "node"))
        larger = link_to_lowest(both, only_larger=True)
        # the smaller neighbours of a node, and the node itself, hang on the lowest of them
        with_self = larger.union(larger.select("node", F.col("node").alias("other")))
        stars = kept(link_to_lowest(with_self, only_larger=False))
    roots = stars.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()
    return stars.select("node", F.col("other").alias("component")).union(roots)
