"""Connected components of an undirected graph, as joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """For each node in ``edges`` (columns ``a`` and ``b``), its component's smallest node.

    Alternates two steps until nothing changes. The first links every larger
    neighbour of a node to the smallest node around it, the second does so for the
    smaller neighbours. Both keep components together and turn each into a star
    around its smallest node in about log(n) turns. Minima are combined before the
    shuffle, and a node with many links is an ordinary skewed join key, so no task
    gathers a component. Returns ``node`` and ``root``; self-links are ignored, and a
    node without other links is absent.
    """
    links = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
                   .distinct())
    before = None
    while True:
        links = stored(_smaller(_larger(links)))
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == before:
            return links
        before = now


def _larger(links: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to the smallest node around it."""
    both = links.union(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
    least = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
    return (both.join(least, "node").where("root > node")
            .select(F.col("root").alias("node"), F.col("least").alias("root")).distinct())


def _smaller(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("node").agg(F.min("root").alias("least"))
    moved = links.join(least, "node").where("root <> least").select(F.col("root").alias("node"),
                                                                   F.col("least").alias("root"))
    return moved.union(least.select("node", F.col("least").alias("root"))).distinct()
