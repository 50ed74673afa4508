"""Link analysis on weighted directed graphs held as edge DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.functions.joins import MOST_BROADCAST_BYTES, fits_broadcast
from tierlake.session import cut_lineage


def pagerank(
    edges: DataFrame,
    src: str = "src",
    dst: str = "dst",
    weight: str = "weight",
    damping: float = 0.85,
    tol: float = 1e-10,
    max_iter: int = 300,
    most_broadcast_bytes: int = MOST_BROADCAST_BYTES,
) -> DataFrame:
    """Weighted PageRank by power iteration; returns (node, rank), ranks summing to 1.

    r(v) = (1 - d)/N + d * (sum_u r(u) w(u,v) / out(u) + D/N), where D is the
    rank held by nodes without out-edges. Each iteration joins the ranks to
    the normalised edges and sums the contributions per target node, in the
    same aggregate that carries every node's previous rank (partial sums per
    task, so a node with very many in-edges costs one row per task). If the
    rank vector (N rows of a node and a number) takes at most
    ``most_broadcast_bytes``, it is broadcast, so an iteration shuffles only the partially aggregated
    contributions, never the edges. Larger graphs use shuffle joins.
    Two scalars per iteration (the dangling mass and the L1 change) reach
    the driver; iteration stops when the change falls below ``tol``. Each
    iteration's ranks (one row per node) are checkpointed to the shared
    folder, which keeps the plan the same size whatever the number of
    iterations and lets a lost executor resume from the last iteration.
    """
    e = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"), F.col(weight).cast("double").alias("w"))
    e = e.groupBy("src", "dst").agg(F.sum("w").alias("w"))
    out_w = e.groupBy("src").agg(F.sum("w").alias("out_w"))
    norm = cut_lineage(
        e.join(out_w, on="src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p"))
    )
    nodes = cut_lineage(
        e.select(F.col("src").alias("node"))
        .union(e.select(F.col("dst").alias("node")))
        .distinct()
        .join(out_w.select(F.col("src").alias("node"), F.lit(False).alias("sink")), on="node", how="left")
        .select("node", F.coalesce("sink", F.lit(True)).alias("sink"))
    )
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(None).cast("double").alias("rank"))
    small = fits_broadcast(nodes.select("node", F.lit(0.0).alias("rank")), most_broadcast_bytes)

    def vector(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if small else df

    ranks = cut_lineage(nodes.select("node", "sink", F.lit(1.0 / n).alias("rank")))
    dangling = ranks.where("sink").agg(F.sum("rank")).first()[0] or 0.0
    for _ in range(max_iter):
        current = vector(ranks.select(F.col("node").alias("src"), F.col("rank").alias("r")))
        base = (1.0 - damping) / n + damping * dangling / n
        # One aggregate per node over its incoming contributions and its own
        # previous row gives the new rank, the sink flag and the old rank.
        incoming = norm.join(current, on="src").select(
            F.col("dst").alias("node"),
            (F.col("r") * F.col("p")).alias("c"),
            F.lit(None).cast("boolean").alias("sink"),
            F.lit(None).cast("double").alias("old"),
        )
        own = ranks.select("node", F.lit(0.0).alias("c"), "sink", F.col("rank").alias("old"))
        summed = incoming.unionByName(own).groupBy("node").agg(
            F.sum("c").alias("c"), F.max("sink").alias("sink"), F.max("old").alias("old")
        )
        new = summed.select("node", "sink", (F.lit(base) + F.lit(damping) * F.col("c")).alias("rank"), "old")
        new = cut_lineage(new)
        stats = new.agg(
            F.sum(F.abs(F.col("rank") - F.col("old"))).alias("delta"),
            F.sum(F.when(F.col("sink"), F.col("rank")).otherwise(F.lit(0.0))).alias("dangling"),
        ).first()
        ranks = new.select("node", "sink", "rank")
        dangling = stats["dangling"] or 0.0
        if stats["delta"] < tol:
            return ranks.select("node", "rank")
    raise RuntimeError(f"ranks did not converge within {max_iter} rounds")
