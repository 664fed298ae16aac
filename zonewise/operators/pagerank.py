"""Weighted PageRank over an edge table, for one graph or many keyed graphs at once.

Each node passes alpha x its rank to its out-neighbours in proportion to
edge weight; the rank of nodes without out-edges is spread evenly over all
N nodes of its graph; (1 - alpha) / N teleports uniformly. The loop is a
join of ranks to edges and one sum per node; each step's ranks are written
to the run folder under the shared root and read back, which cuts the
lineage (a lost executor costs at most one step) and gives the next step's
joins exact sizes; every few steps one convergence scalar (the largest L1
change of any graph) reaches the driver.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonewise.session import Workspace, ensure_workspace

log = logging.getLogger("zonewise")

# Graphs of up to so many nodes (some 10 MB of ranks) are broadcast in each step.
BROADCAST_MAX_NODES = 200_000


def store_by_origin(edges: DataFrame, path: str, name: str, keys: list[str]) -> DataFrame:
    """Save `edges` as the catalog table `name`, bucketed by `keys`, so that joins on them leave the edges in place."""
    buckets = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    edges.repartition(buckets, *keys).write.bucketBy(buckets, *keys).sortBy(*keys).format("parquet").option(
        "path", path).saveAsTable(name)
    return edges.sparkSession.table(name)


def pagerank(edges: DataFrame, group: str | None = None, alpha: float = 0.85, tol: float = 1e-9,
             max_iter: int = 300, steps_per_check: int = 5, src: str = "src", dst: str = "dst",
             weight: str = "weight", workspace: Workspace | None = None) -> DataFrame:
    """Stationary ranks of every node (origins and destination-only nodes) of each graph.

    Returns (group?, node, pagerank); ranks of a graph sum to 1. Iteration
    stops when the L1 change of one step falls below `tol` for every graph
    (checked every `steps_per_check` steps); not to get there in `max_iter`
    steps is an error.
    Each step's ranks are written to the run folder under the shared root
    and read back, which cuts the lineage at every step.
    """
    spark = edges.sparkSession
    ws = ensure_workspace(spark, workspace)
    tag = uuid.uuid4().hex[:8]

    def save(df: DataFrame, name: str) -> DataFrame:
        return ws.save(df, f"pagerank-{tag}/{name}")

    gcol = group or "_graph"
    if group is None:
        edges = edges.withColumn(gcol, F.lit(0))
    e = (edges.select(gcol, F.col(src).alias("src"), F.col(dst).alias("dst"),
                      F.col(weight).cast("double").alias("w"))
         .groupBy(gcol, "src", "dst").agg(F.sum("w").alias("w")))
    out_w = e.groupBy(gcol, "src").agg(F.sum("w").alias("out_w"))
    trans = save(e.join(out_w, [gcol, "src"])
                 .select(gcol, "src", "dst", (F.col("w") / F.col("out_w")).alias("p")), "transitions")
    nodes = (trans.select(gcol, F.col("src").alias("node")).union(trans.select(gcol, F.col("dst").alias("node")))
             .distinct())
    n_per = nodes.groupBy(gcol).agg(F.count(F.lit(1)).cast("double").alias("n"))
    nodes = save(nodes.join(n_per, gcol)
                 .join(trans.select(gcol, F.col("src").alias("node")).distinct().withColumn("has_out", F.lit(True)),
                       [gcol, "node"], "left")
                 .select(gcol, "node", "n", F.col("has_out").isNull().alias("dangling")), "nodes")

    # Rank vectors hold one row per node; nodes are grid cells, so a graph
    # has at most as many nodes as the cell grid. Broadcast them when the
    # count (checked once) allows, else shuffle them to the edges' buckets.
    small = nodes.count() <= BROADCAST_MAX_NODES
    ship = F.broadcast if small else (lambda df: df)
    by_origin = f"pagerank_{tag}_by_origin"
    if not small:
        trans = store_by_origin(trans, ws.table_path(f"pagerank-{tag}/by_origin"), by_origin, [gcol, "src"])

    def step(r: DataFrame) -> DataFrame:
        """One step as a single grouping of edge shares and per-node teleport plus dangling mass."""
        mass = r.where(F.col("dangling")).groupBy(gcol).agg(F.sum("rank").alias("d"))
        shares = (trans.join(ship(r.select(gcol, F.col("node").alias("src"), "rank")), [gcol, "src"])
                  .select(gcol, F.col("dst").alias("node"), (F.lit(alpha) * F.col("rank") * F.col("p")).alias("c")))
        spread = (nodes.join(ship(mass), gcol, "left")
                  .select(gcol, "node", (F.lit(1 - alpha) / F.col("n")
                                         + F.lit(alpha) * F.coalesce(F.col("d"), F.lit(0.0)) / F.col("n")).alias("c")))
        summed = shares.unionByName(spread).groupBy(gcol, "node").agg(F.sum("c").alias("rank"))
        return summed.join(ship(nodes.select(gcol, "node", "dangling")), [gcol, "node"])

    ranks = save(nodes.select(gcol, "node", (F.lit(1.0) / F.col("n")).alias("rank"), "dangling"), "step=0")
    for t in range(1, max_iter + 1):
        prev = ranks
        ranks = save(step(prev), f"step={t}")
        if t > 1:  # nothing reads the ranks before the previous ones any more
            ws.drop(f"pagerank-{tag}/step={t - 2}")
        if t % steps_per_check == 0 or t == max_iter:
            change = (ranks.join(prev.select(gcol, "node", F.col("rank").alias("prev")), [gcol, "node"])
                      .groupBy(gcol).agg(F.sum(F.abs(F.col("rank") - F.col("prev"))).alias("l1"))
                      .agg(F.max("l1")).first()[0])
            log.info("pagerank: %d steps, largest L1 change %s", t, change)
            if change is None or change < tol:
                break
    else:
        raise RuntimeError(f"ranks still change by {change} after {max_iter} steps")
    if not small:
        spark.sql(f"DROP TABLE {by_origin}")
    out = ranks.select(gcol, "node", F.col("rank").alias("pagerank"))
    return out.drop(gcol) if group is None else out


def top_hubs(ranks: DataFrame, edges: DataFrame, n: int = 25) -> DataFrame:
    """The `n` highest-ranked nodes that are some edge's origin, with the origin cell.

    The cut comes after the join (destination-only nodes cannot be hubs);
    ties go to the lower node key.
    """
    origins = edges.select(F.col("src").alias("node"), "origin_lat", "origin_lon").dropDuplicates(["node"])
    top = (ranks.join(origins, "node", "inner")
           .orderBy(F.col("pagerank").desc(), F.col("node")).limit(n))
    w = Window.orderBy(F.col("pagerank").desc(), F.col("node"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "node", "pagerank",
                      "origin_lat", "origin_lon")
