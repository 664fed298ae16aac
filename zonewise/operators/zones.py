"""Zone dimension: validation, centroids and the point-in-zone spatial join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonewise.functions.polygons import (geometry_contains, geometry_meets_box, geometry_vertices, ring_area_moments,
                                         ring_is_open)
from zonewise.operators.joins import checked_broadcast

NUMERIC_ID = r"^[0-9]+$"

# Grid resolution of the spatial join's cover, in cells per degree (about 400 m).
COVER_CELLS_PER_DEGREE = 250
# Zones with more cells than this from side to side get wider cells.
COVER_SIDE = 64
# Boxes are widened by this many degrees, far more than the rounding of a point's cell.
MARGIN = 1e-9


def numeric_id(col: str = "zone_id"):
    """The zone id as bigint when, trimmed, it is only decimal digits ('074' is 74), else null."""
    t = F.trim(F.col(col))
    return F.when(t.rlike(NUMERIC_ID), t.try_cast("bigint"))


def valid_zones(zones: DataFrame) -> DataFrame:
    """Distinct zone rows with a numeric id and a geometry, keyed by bigint zone_id."""
    return (zones.where(F.col("zone_geom").isNotNull())
            .withColumn("zone_id", numeric_id("zone_id"))
            .where(F.col("zone_id").isNotNull())
            .dropDuplicates()
            .dropDuplicates(["zone_id"]))


def zone_centroids(zones: DataFrame) -> DataFrame:
    """Area centroid of each valid zone: outer rings add area and moment, holes subtract.

    The zone table is a small fixed dimension; rings are exploded and summed
    per zone, shifted to the zone's first vertex for precision.
    """
    z = valid_zones(zones)
    origin = geometry_vertices("zone_geom")[0]
    parts = z.select("zone_id", "zone_name", "borough",
                     origin["lon"].alias("ox"), origin["lat"].alias("oy"),
                     F.posexplode("zone_geom").alias("part_idx", "part"))
    rings = parts.select("zone_id", "zone_name", "borough", "ox", "oy",
                         F.posexplode("part").alias("ring_idx", "ring"))
    m = rings.select("zone_id", "zone_name", "borough", "ox", "oy",
                     F.when(F.col("ring_idx") == 0, 1.0).otherwise(-1.0).alias("sgn"),
                     ring_area_moments("ring", "ox", "oy").alias("m"))
    agg = m.groupBy("zone_id", "zone_name", "borough", "ox", "oy").agg(
        F.sum(F.col("sgn") * F.col("m.area")).alias("a"),
        F.sum(F.col("sgn") * F.col("m.mx")).alias("mx"),
        F.sum(F.col("sgn") * F.col("m.my")).alias("my"))
    return agg.select("zone_id", "zone_name", "borough",
                      (F.col("oy") + F.col("my") / F.col("a")).alias("lat"),
                      (F.col("ox") + F.col("mx") / F.col("a")).alias("lon"))


def zone_dimension_check(zones: DataFrame) -> DataFrame:
    """Per distinct zone_id text: copies, identical copies, numeric id, geometry shape and usability."""
    per_id = zones.groupBy("zone_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max(F.col("zone_geom").isNotNull()).alias("has_geometry"),
        F.min("zone_geom").alias("geom"))
    # Identical copies leave exactly one distinct full row.
    distinct_rows = zones.dropDuplicates().groupBy("zone_id").agg(F.count(F.lit(1)).alias("_rows"))
    j = per_id.join(distinct_rows, "zone_id", "left")
    rings = F.flatten(F.col("geom"))
    open_rings = F.aggregate(rings, F.lit(0), lambda acc, r: acc + F.when(ring_is_open(r), 1).otherwise(0))
    out = j.select(
        "zone_id", "copies",
        (F.col("_rows") == 1).alias("identical"),
        F.coalesce(F.trim(F.col("zone_id")).rlike(NUMERIC_ID), F.lit(False)).alias("numeric_id"),
        F.coalesce(F.col("has_geometry"), F.lit(False)).alias("has_geometry"),
        F.coalesce(F.size("geom"), F.lit(0)).cast("int").alias("parts"),
        F.coalesce(F.size(rings), F.lit(0)).cast("int").alias("rings"),
        F.coalesce(open_rings, F.lit(0)).cast("int").alias("open_rings"))
    return out.withColumn("usable", F.col("numeric_id") & F.col("has_geometry")
                          & (F.col("open_rings") == 0) & F.col("identical"))


def _boxes(zones: DataFrame, cells_per_degree: int) -> DataFrame:
    """Zones with their bounding box in degrees and the `level` of their cells, which double in width with each level."""
    v = geometry_vertices("zone_geom")
    lons, lats = F.transform(v, lambda p: p["lon"]), F.transform(v, lambda p: p["lat"])
    boxes = zones.select("zone_id", "zone_geom", F.array_min(lons).alias("west"), F.array_max(lons).alias("east"),
                         F.array_min(lats).alias("south"), F.array_max(lats).alias("north"))
    across = F.greatest(F.col("east") - F.col("west"), F.col("north") - F.col("south")) * cells_per_degree
    return boxes.withColumn("level", F.when(across > COVER_SIDE, F.ceil(F.log2(across / COVER_SIDE))).otherwise(0).cast("int"))


def cover_levels(zones: DataFrame, cells_per_degree: int = COVER_CELLS_PER_DEGREE) -> list[int]:
    """The levels of cells that the zones' cover has: just 0 unless some zone is very wide."""
    return sorted(r.level for r in _boxes(zones, cells_per_degree).select("level").distinct().collect()) or [0]


def zone_cover(zones: DataFrame, cells_per_degree: int = COVER_CELLS_PER_DEGREE) -> DataFrame:
    """(level, cx, cy, zone_id, whole): the grid cells that a zone has a part of; `whole` ones lie inside it altogether.

    A zone has at most about `COVER_SIDE` cells on each side, whatever its
    size: wider zones are covered by wider cells.
    """
    s = F.lit(cells_per_degree) / F.pow(F.lit(2.0), "level")
    boxed = _boxes(zones, cells_per_degree).withColumn("s", s)
    cell = lambda edge: F.floor(F.col(edge) * F.col("s"))
    cells = (boxed.withColumn("cx", F.explode(F.sequence(cell("west"), cell("east"))))
             .withColumn("cy", F.explode(F.sequence(cell("south"), cell("north")))))
    s = F.col("s")
    border = geometry_meets_box("zone_geom", F.col("cx") / s - MARGIN, F.col("cy") / s - MARGIN,
                                (F.col("cx") + 1) / s + MARGIN, (F.col("cy") + 1) / s + MARGIN)
    inside = geometry_contains("zone_geom", (F.col("cx") + 0.5) / s, (F.col("cy") + 0.5) / s)
    return (cells.withColumn("border", border).where(F.col("border") | inside)
            .select("level", "cx", "cy", "zone_id", (~F.col("border")).alias("whole")))


def point_in_zone(points: DataFrame, zones: DataFrame, lon: str, lat: str,
                  out: str = "zone_id", cells_per_degree: int = COVER_CELLS_PER_DEGREE) -> DataFrame:
    """Inner spatial join: each point gets the zone whose polygon contains it; others drop.

    The zones' grid cover is broadcast (after a size check) and equi-joined on
    the point's cell, so each point meets only the few zones near it. In a
    cell that a zone fills, that is all; only in border cells does the zone's
    polygon, broadcast once per zone, go through the exact ray-casting test.
    Points are not shuffled, so a hot cell costs nothing extra.
    """
    z = valid_zones(zones).select("zone_id", "zone_geom")
    levels = cover_levels(z, cells_per_degree)
    cover = checked_broadcast(zone_cover(z, cells_per_degree).withColumnsRenamed({"zone_id": "_zid", "whole": "_whole"}))
    shapes = checked_broadcast(z.select(F.col("zone_id").alias("_border_of"), F.col("zone_geom").alias("_geom")))
    if len(levels) == 1:
        keyed = points.withColumn("level", F.lit(levels[0]))
    else:  # a point looks for its cell on every level
        keyed = points.withColumn("level", F.explode(F.array(*map(F.lit, levels))))
    s = F.lit(cells_per_degree) / F.pow(F.lit(2.0), "level")
    keyed = keyed.withColumn("cx", F.floor(F.col(lon) * s)).withColumn("cy", F.floor(F.col(lat) * s))
    near = keyed.join(cover, ["level", "cx", "cy"]).withColumn("_of", F.when(~F.col("_whole"), F.col("_zid")))
    hit = near.join(shapes, F.col("_of") == F.col("_border_of"), "left").where(
        F.col("_whole") | geometry_contains("_geom", F.col(lon), F.col(lat)))
    return hit.drop("level", "cx", "cy", "_whole", "_of", "_border_of", "_geom").withColumnRenamed("_zid", out)


def zone_or_null(points: DataFrame, zones: DataFrame, lon: str | Column, lat: str | Column, out: str = "zone_id",
                 cells_per_degree: int = COVER_CELLS_PER_DEGREE) -> DataFrame:
    """All points with the zone whose polygon contains them, null for those outside of all zones or without a position.

    Each grid cell is one row of the broadcast cover, with all zones that have
    a part of it, so every point meets one row per level of cells and stays
    one row. Of zones that overlap, the lowest id counts.
    """
    z = valid_zones(zones).select("zone_id", "zone_geom")
    shape = F.when(~F.col("whole"), F.col("zone_geom")).alias("shape")
    cover = zone_cover(z, cells_per_degree).join(F.broadcast(z), "zone_id").groupBy("level", "cx", "cy").agg(
        F.collect_list(F.struct("zone_id", "whole", shape)).alias("_near"))
    found = points.withColumns({"_lon": lon if isinstance(lon, Column) else F.col(lon), "_lat": lat if isinstance(lat, Column) else F.col(lat)})
    lowest = []
    for level in cover_levels(z, cells_per_degree):
        s, near = F.lit(cells_per_degree / 2 ** level), f"_near{level}"
        found = found.withColumn("cx", F.floor(F.col("_lon") * s)).withColumn("cy", F.floor(F.col("_lat") * s))
        cells = cover.where(F.col("level") == level).select("cx", "cy", F.col("_near").alias(near))
        found = found.join(checked_broadcast(cells), ["cx", "cy"], "left").drop("cx", "cy")
        holding = F.filter(near, lambda n: n["whole"] | geometry_contains(n["shape"], F.col("_lon"), F.col("_lat")))
        lowest.append(F.array_min(F.transform(holding, lambda n: n["zone_id"])))
    found = found.withColumn(out, F.array_min(F.array(*lowest)))
    return found.drop("_lon", "_lat", *(c for c in found.columns if c.startswith("_near")))
