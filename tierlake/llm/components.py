"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.session import cut_lineage

FEW_LINKS = 50_000  # at most so many may be joined by broadcast


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges`` (columns ``a`` and ``b``, longs).

    ``root`` is the smallest node that can be reached. Each round links every
    node's larger neighbours, then its smaller ones, to its smallest neighbour,
    which takes a number of rounds that grows with the logarithm of a chain's
    length. Smallest neighbours come from partial aggregates, and each round is
    checkpointed. Just below Spark's broadcast limit, a round would build several
    tables of all nodes on the driver, so with many links it joins by sorting.
    """
    edges = cut_lineage(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    state = None
    while (now := edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).head()) != state:
        state = now
        many = now[0] > FEW_LINKS
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = both.join(least.hint("merge") if many else least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.where("a > b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least.hint("merge") if many else least, "a")
        small = small.select(F.col("b").alias("a"), F.col("least").alias("b")).union(small.select("a", F.col("least").alias("b")))
        edges = cut_lineage(small.where("a > b").distinct())
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
