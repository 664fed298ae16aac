"""Grid-cell aggregates of cleaned trips: demand table, OD flows, heat layers, graph edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonewise.functions.geo import grid_cell, node_key

DEMAND_KEYS = ["lat_bucket", "lon_bucket", "pickup_hour", "pickup_dow", "pickup_month"]


def zone_demand(trips: DataFrame) -> DataFrame:
    """Trips per ~1 km pickup cell, hour, weekday and month.

    The count is combined map-side before the shuffle, so the hot downtown
    cell contributes one partial row per task rather than its trips.
    """
    return (trips.select(grid_cell("pickup_lat").alias("lat_bucket"),
                         grid_cell("pickup_lon").alias("lon_bucket"),
                         "pickup_hour", "pickup_dow", "pickup_month")
            .groupBy(*DEMAND_KEYS).agg(F.count(F.lit(1)).alias("trip_count")))


def od_matrix(trips: DataFrame, min_trips: int = 20) -> DataFrame:
    """Trips per pickup cell and dropoff cell, pairs with at least `min_trips`."""
    return (trips.select(grid_cell("pickup_lat").alias("origin_lat"),
                         grid_cell("pickup_lon").alias("origin_lon"),
                         grid_cell("dropoff_lat").alias("dest_lat"),
                         grid_cell("dropoff_lon").alias("dest_lon"))
            .groupBy("origin_lat", "origin_lon", "dest_lat", "dest_lon")
            .agg(F.count(F.lit(1)).alias("trip_volume"))
            .where(F.col("trip_volume") >= min_trips))


def od_matrix_by_period(trips: DataFrame, min_trips: int = 20, period: str = "time_period") -> DataFrame:
    """Trips per period, pickup cell and dropoff cell; the floor `min_trips` holds for each period on its own."""
    return (trips.select(F.col(period).alias("period"),
                         grid_cell("pickup_lat").alias("origin_lat"),
                         grid_cell("pickup_lon").alias("origin_lon"),
                         grid_cell("dropoff_lat").alias("dest_lat"),
                         grid_cell("dropoff_lon").alias("dest_lon"))
            .groupBy("period", "origin_lat", "origin_lon", "dest_lat", "dest_lon")
            .agg(F.count(F.lit(1)).alias("trip_volume"))
            .where(F.col("trip_volume") >= min_trips))


def demand_heatmap(trips: DataFrame, min_trips: int = 10, period: str = "time_period") -> DataFrame:
    """Per period, cells with at least `min_trips` pickups, busiest first, with the period's max.

    The window partitions the per-cell aggregate (bounded by the grid), not trips.
    """
    cells = (trips.select(F.col(period).alias("period"),
                          grid_cell("pickup_lat").alias("lat"), grid_cell("pickup_lon").alias("lon"))
             .groupBy("period", "lat", "lon").agg(F.count(F.lit(1)).alias("trips"))
             .where(F.col("trips") >= min_trips))
    w = Window.partitionBy("period").orderBy(F.col("trips").desc(), "lat", "lon")
    return (cells.select("period", F.row_number().over(w).cast("int").alias("position"),
                         "lat", "lon", "trips",
                         F.max("trips").over(Window.partitionBy("period")).alias("max_trips"))
            .orderBy("period", "position"))


def heat_layers(heatmap: DataFrame) -> DataFrame:
    """One document per period: {period, max, cells: [[lat, lon, trips], ...]} in position order."""
    cell = F.struct(F.col("position"), F.array(F.col("lat"), F.col("lon"),
                                               F.col("trips").cast("double")).alias("cell"))
    return (heatmap.groupBy("period")
            .agg(F.max("max_trips").alias("max"), F.sort_array(F.collect_list(cell)).alias("c"))
            .select("period", "max", F.col("c.cell").alias("cells")))


def od_edges(trips: DataFrame, min_trips: int = 50) -> DataFrame:
    """Directed weighted edges between busy cell pairs, keyed by the cells' text.

    Self-loops are kept. Keys are built after the aggregate, on one row per pair.
    """
    od = od_matrix(trips, min_trips)
    return od.select(node_key("origin_lat", "origin_lon").alias("src"),
                     node_key("dest_lat", "dest_lon").alias("dst"),
                     "origin_lat", "origin_lon",
                     F.col("trip_volume").alias("weight"))


def graph_size(edges: DataFrame) -> DataFrame:
    """Node, edge and self-loop counts of an edge table of distinct (src, dst) pairs.

    Each edge yields its origin (counting the edge) and its destination; a
    grouping by node then gives distinct nodes, and one more aggregate sums up.
    """
    ends = edges.select(F.explode(F.array(
        F.struct(F.col("src").alias("node"), F.lit(1).alias("edge"),
                 (F.col("src") == F.col("dst")).cast("int").alias("loop")),
        F.struct(F.col("dst").alias("node"), F.lit(0).alias("edge"), F.lit(0).alias("loop")),
    )).alias("e")).select("e.*")
    per_node = ends.groupBy("node").agg(F.sum("edge").alias("edge"), F.sum("loop").alias("loop"))
    return per_node.agg(F.count(F.lit(1)).alias("nodes"),
                        F.coalesce(F.sum("edge"), F.lit(0)).cast("bigint").alias("edges"),
                        F.coalesce(F.sum("loop"), F.lit(0)).cast("bigint").alias("self_loops"))
