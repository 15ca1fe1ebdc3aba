"""Iterative graph algorithms on DataFrames: PageRank and connected components.

Both iterate a join and a grouped aggregate over an edge DataFrame. Each
step reads the previous vertex state once, so a block of steps forms one
linear plan that runs as one job; after each block the state is written with
a reliable ``checkpoint`` into the shared checkpoint folder, which cuts the
lineage and lets a lost executor resume from the last block instead of the
first step. Edge and vertex tables are checkpointed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.config import checkpoint_once, storage_root


def _materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and continue from the written copy."""
    return checkpoint_once(df)


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-10, block: int = 20,
             src: str = "src", dst: str = "dst", weight: str = "weight", lone: DataFrame | None = None) -> DataFrame:
    """PageRank over weighted directed edges; returns ``(node, rank)`` with ranks summing to 1.

    Nodes are the edge endpoints and those of ``lone``, a column of nodes that
    may have no edge. Teleport is uniform; a node without
    out-edges spreads its rank uniformly over all nodes.

    With uniform teleport and uniform spreading of dangling rank, the
    PageRank vector is proportional to the solution of
    ``x = damping * P^T x + (1 - damping) / n``, where ``P`` has empty rows
    for dangling nodes. Iterating that system needs no global dangling sum,
    so each step reads the previous state once, through a single join; a
    ``block`` of steps runs as one job before the state is checkpointed and
    the L1 change of the last step is compared with ``tol``. Ranks are
    normalised to sum to 1 at the end.
    """
    storage_root(edges.sparkSession)  # make sure a checkpoint folder is registered
    nodes = edges.select(F.col(src).alias("node")).union(edges.select(F.col(dst).alias("node")))
    nodes = _materialise((nodes.union(lone) if lone is not None else nodes).distinct())
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("rank", F.lit(0.0))
    out_w = edges.groupBy(F.col(src).alias("_src")).agg(F.sum(weight).alias("_out"))
    # A zero-weight self link per node makes every node a target of the grouped sum,
    # so one step is a single join and one aggregate, with no outer join to add
    # the nodes that receive nothing.
    links = _materialise(edges.join(out_w, edges[src] == out_w["_src"])
                         .select("_src", F.col(dst).alias("_dst"), (F.col(weight) / F.col("_out")).alias("_p"))
                         .unionByName(nodes.select(F.col("node").alias("_src"), F.col("node").alias("_dst"),
                                                   F.lit(0.0).alias("_p"))))
    teleport = F.lit((1.0 - damping) / n)

    def step(x: DataFrame) -> DataFrame:
        return (links.join(x, links["_src"] == x["node"])
                .groupBy(F.col("_dst").alias("node"))
                .agg((teleport + F.lit(damping) * F.sum(F.col("x") * F.col("_p"))).alias("x")))

    x = nodes.select("node", F.lit(1.0 / n).alias("x"))
    while True:
        for _ in range(block - 1):
            x = step(x)
        last = step(x).join(x.withColumnRenamed("x", "_old"), "node")
        last = _materialise(last)
        delta = last.agg(F.sum(F.abs(F.col("x") - F.col("_old")))).first()[0] or 0.0
        x = last.select("node", "x")
        if delta < tol:
            break
    total = x.agg(F.sum("x")).first()[0]
    return x.select("node", (F.col("x") / F.lit(total)).alias("rank"))


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Label every vertex with the smallest vertex id of its component: ``(vertex, component)``.

    Edges are contracted into stars. In one round, every vertex first hands
    its larger neighbours to its smallest one, then does the same with its
    smaller neighbours. The number of rounds grows with the logarithm of the
    longest chain, and no vertex's neighbours are ever gathered in one place:
    a round is grouped minima joined back to the edges. Each round's edges are
    checkpointed; when a round changes none, each vertex points at its label.
    """
    ends = edges.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u is not null and v is not null")
    ends = checkpoint_once(ends.distinct())
    vertices = ends.select(F.col("u").alias("vertex")).union(ends.select("v")).distinct()
    # An edge runs from its larger end u to its smaller end v.
    links = ends.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    last = None
    while True:
        both = links.union(links.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        links = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = links.groupBy("u").agg(F.min("v").alias("m"))
        links = checkpoint_once(links.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                                .union(least).distinct())
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == last:
            return vertices.join(links, vertices["vertex"] == links["u"], "left") \
                .select("vertex", F.coalesce("v", "vertex").alias("component"))
        last = state
