"""Connected components of a link table, by contracting stars until nothing changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm.tables import stored


def _to_smallest(links: DataFrame) -> DataFrame:
    """``links`` (a, b) with ``m``, the smallest b of a.

    The aggregate combines before its shuffle, and the join back has one row per
    ``a`` on one side, so a node with very many links can be split.
    """
    smallest = links.groupBy("a").agg(F.min("b").alias("m"))
    return links.join(smallest, "a")


def components(links: DataFrame) -> DataFrame:
    """Smallest node that each linked node reaches: columns ``node`` and ``component``.

    ``links`` has two long columns ``a`` and ``b``; direction and repetition do not
    matter. Nodes without links to another node are not in the result. Each round
    is a written table, so lost executors repeat one round at most.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(state) == seen or state[0] == 0:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = tuple(state)
        # Larger neighbours of a node move to its smallest neighbour, or to the node if it is the smallest itself.
        both = edges.union(edges.select("b", "a"))
        large = _to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct()
        # Then the smaller neighbours of a node move there too, and the node with them.
        near = _to_smallest(large)
        small = near.select(F.col("b").alias("a"), F.col("m").alias("b")).union(near.select("a", F.col("m").alias("b")))
        edges = stored(small.where("a <> b").distinct(), "links")
