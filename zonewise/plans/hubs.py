"""Hub ranking jobs: busy origin-destination graph of grid cells and weighted PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewise.functions.geo import node_key
from zonewise.operators import grid
from zonewise.operators import pagerank as pr
from zonewise.plans.trips import CLEANED_TRIPS_SQL, load_cleaned_trips
from zonewise.session import Workspace, ensure_workspace
from zonewise.sources import sinks


def _cell_text_sql(col: str) -> str:
    return (f"regexp_replace(CAST(CAST(round(CAST({col} AS DECIMAL(18, 6)), 2) AS DECIMAL(12, 2)) AS VARCHAR), "
            f"'\\.?0+$', '')")


OD_EDGES_SQL = f"""
SELECT {_cell_text_sql('pickup_lat')} || ',' || {_cell_text_sql('pickup_lon')} AS src,
       {_cell_text_sql('dropoff_lat')} || ',' || {_cell_text_sql('dropoff_lon')} AS dst,
       CAST(round(CAST(pickup_lat AS DECIMAL(18, 6)), 2) AS DOUBLE) AS origin_lat,
       CAST(round(CAST(pickup_lon AS DECIMAL(18, 6)), 2) AS DOUBLE) AS origin_lon,
       count(*) AS weight
FROM ({CLEANED_TRIPS_SQL}) t GROUP BY 1, 2, 3, 4 HAVING count(*) >= 50
"""

GRAPH_SIZE_SQL = f"""
WITH e AS ({OD_EDGES_SQL})
SELECT (SELECT count(*) FROM (SELECT src AS n FROM e UNION SELECT dst FROM e)) AS nodes,
       (SELECT count(*) FROM e) AS edges,
       (SELECT count(*) FROM e WHERE src = dst) AS self_loops
"""


def load_edges(spark: SparkSession, data_dir: str, min_trips: int = 50) -> DataFrame:
    return grid.od_edges(load_cleaned_trips(spark, data_dir), min_trips)


def od_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_edges(spark, data_dir)


def graph_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return grid.graph_size(load_edges(spark, data_dir))


def weighted_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of every node of the busy OD graph (edges of at least 50 trips)."""
    return pr.pagerank(load_edges(spark, data_dir))


def od_matrix_by_period(spark: SparkSession, data_dir: str, min_trips: int = 20,
                        workspace: Workspace | None = None) -> DataFrame:
    """Origin-destination flows per period, written as a table: what hub ranking per period starts from."""
    flows = grid.od_matrix_by_period(load_cleaned_trips(spark, data_dir), min_trips)
    return sinks.materialize_table(flows, ensure_workspace(spark, workspace), "od_matrix_by_period")


def hub_pagerank_by_period(spark: SparkSession, data_dir: str, min_trips: int = 50) -> DataFrame:
    """PageRank per period on each period's own busy OD graph; all periods iterate together."""
    od = grid.od_matrix_by_period(load_cleaned_trips(spark, data_dir), min_trips)
    edges = od.select("period", node_key("origin_lat", "origin_lon").alias("src"),
                      node_key("dest_lat", "dest_lon").alias("dst"), F.col("trip_volume").alias("weight"))
    return pr.pagerank(edges, group="period")


def hub_ranking_job(spark: SparkSession, data_dir: str, n: int = 25, min_trips: int = 50,
                    workspace: Workspace | None = None) -> DataFrame:
    """Top `n` hubs by weighted PageRank over busy OD flows, with their cell coordinates.

    Writes the od_matrix table (floor 20), logs node and edge counts and
    writes the hub records as JSON.
    """
    ws = ensure_workspace(spark, workspace)
    trips = load_cleaned_trips(spark, data_dir)
    sinks.materialize_table(grid.od_matrix(trips, 20), ws, "od_matrix")
    edges = sinks.materialize_table(grid.od_edges(trips, min_trips), ws, "od_edges")
    size = grid.graph_size(edges).first()
    sinks.log.info("OD graph: %d nodes, %d edges", size["nodes"], size["edges"])
    hubs = pr.top_hubs(pr.pagerank(edges), edges, n)
    written = sinks.materialize_table(hubs, ws, "pagerank_hubs")
    sinks.write_json_documents(written.orderBy("rank"), ws, "pagerank_hubs_json")
    return written
