"""Zone dimension jobs: validation, centroids, planar coordinates, point-in-zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewise.functions import geo
from zonewise.operators import zones as zone_ops
from zonewise.plans.trips import CLEANED_TRIPS_SQL, load_cleaned_trips
from zonewise.session import Workspace, ensure_workspace
from zonewise.sources import sinks
from zonewise.sources.tables import read_table


def load_zone_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_ops.zone_centroids(read_table(spark, data_dir, "taxi_zones"))


# --- the same results stated as DuckDB SQL (used by the tests) ---

def ring_contains_sql(ring: str, px: str, py: str) -> str:
    """Even-odd ray cast over a 1-based DuckDB list of {lon, lat} vertices."""
    return (f"(len(list_filter(range(1, len({ring})), lambda i: "
            f"(({ring}[i].lat > {py}) != ({ring}[i + 1].lat > {py})) AND "
            f"({px} < ({ring}[i + 1].lon - {ring}[i].lon) * ({py} - {ring}[i].lat) "
            f"/ ({ring}[i + 1].lat - {ring}[i].lat) + {ring}[i].lon))) % 2 = 1)")


def geometry_contains_sql(geom: str, px: str, py: str) -> str:
    outer = ring_contains_sql("part[1]", px, py)
    hole = ring_contains_sql("h", px, py)
    return (f"coalesce(list_bool_or(list_transform({geom}, lambda part: {outer} AND NOT "
            f"coalesce(list_bool_or(list_transform(part[2:], lambda h: {hole})), false))), false)")


VALID_ZONES_SQL = """
SELECT DISTINCT CAST(trim(zone_id) AS BIGINT) AS zone_id, zone_name, borough, zone_geom
FROM taxi_zones
WHERE zone_geom IS NOT NULL AND regexp_full_match(trim(zone_id), '[0-9]+')
"""

ZONE_CENTROIDS_SQL = f"""
WITH z AS ({VALID_ZONES_SQL}),
p AS (SELECT zone_id, zone_name, borough, zone_geom[1][1][1].lon AS ox, zone_geom[1][1][1].lat AS oy,
             unnest(zone_geom) AS part FROM z),
r AS (SELECT zone_id, zone_name, borough, ox, oy, unnest(part) AS ring,
             generate_subscripts(part, 1) AS ring_idx FROM p),
s AS (SELECT *, list_transform(range(1, len(ring)), lambda i: struct_pack(
                  x0 := ring[i].lon - ox, y0 := ring[i].lat - oy,
                  x1 := ring[i + 1].lon - ox, y1 := ring[i + 1].lat - oy)) AS e FROM r),
m AS (SELECT zone_id, zone_name, borough, ox, oy, CASE WHEN ring_idx = 1 THEN 1.0 ELSE -1.0 END AS sgn,
             list_sum(list_transform(e, lambda q: q.x0 * q.y1 - q.x1 * q.y0)) AS a2,
             list_sum(list_transform(e, lambda q: (q.x0 + q.x1) * (q.x0 * q.y1 - q.x1 * q.y0))) AS mx6,
             list_sum(list_transform(e, lambda q: (q.y0 + q.y1) * (q.x0 * q.y1 - q.x1 * q.y0))) AS my6
      FROM s)
SELECT zone_id, zone_name, borough,
       oy + sum(sgn * sign(a2) * my6 / 6) / sum(sgn * abs(a2) / 2) AS lat,
       ox + sum(sgn * sign(a2) * mx6 / 6) / sum(sgn * abs(a2) / 2) AS lon
FROM m GROUP BY zone_id, zone_name, borough, ox, oy
"""

ZONE_PLANAR_SQL = f"""
SELECT zone_id, lat, lon, x_km, y_km, 40.75 + y_km / 110.57 AS lat_back,
       -73.95 + x_km / (111.32 * cos(radians(40.75))) AS lon_back
FROM (SELECT zone_id, lat, lon, (lon + 73.95) * 111.32 * cos(radians(40.75)) AS x_km,
             (lat - 40.75) * 110.57 AS y_km FROM ({ZONE_CENTROIDS_SQL}) c)
"""

ZONE_DIMENSION_CHECK_SQL = """
WITH g AS (
  SELECT zone_id, count(*) AS copies, bool_or(zone_geom IS NOT NULL) AS has_geometry,
         min(zone_geom) AS geom FROM taxi_zones GROUP BY zone_id),
d AS (SELECT zone_id, count(*) AS n FROM (SELECT DISTINCT * FROM taxi_zones) GROUP BY zone_id),
f AS (SELECT g.*, d.n, flatten(geom) AS rings FROM g JOIN d USING (zone_id))
SELECT zone_id, copies, n = 1 AS identical,
       coalesce(regexp_full_match(trim(zone_id), '[0-9]+'), false) AS numeric_id,
       coalesce(has_geometry, false) AS has_geometry,
       CAST(coalesce(len(geom), 0) AS INTEGER) AS parts,
       CAST(coalesce(len(rings), 0) AS INTEGER) AS rings,
       CAST(coalesce(len(list_filter(rings, lambda r: len(r) < 4 OR r[1].lon != r[-1].lon
                                                     OR r[1].lat != r[-1].lat)), 0) AS INTEGER) AS open_rings,
       coalesce(regexp_full_match(trim(zone_id), '[0-9]+'), false) AND coalesce(has_geometry, false)
         AND coalesce(len(list_filter(rings, lambda r: len(r) < 4 OR r[1].lon != r[-1].lon
                                                      OR r[1].lat != r[-1].lat)), 0) = 0
         AND n = 1 AS usable
FROM f
"""

POINT_IN_ZONE_SQL = f"""
WITH t AS ({CLEANED_TRIPS_SQL}), z AS ({VALID_ZONES_SQL})
SELECT t.trip_id, t.pickup_lat, t.pickup_lon, z.zone_id
FROM t JOIN z ON {geometry_contains_sql('z.zone_geom', 't.pickup_lon', 't.pickup_lat')}
"""


# --- jobs ---

def zone_centroids(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """One row per valid zone with its polygon's area centroid; written as `zone_centroids`."""
    ws = ensure_workspace(spark, workspace)
    return sinks.materialize_table(load_zone_dimension(spark, data_dir), ws, "zone_centroids")


def zone_dimension_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_ops.zone_dimension_check(read_table(spark, data_dir, "taxi_zones"))


def zone_planar_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone centroids on the local planar km grid, and projected back."""
    c = load_zone_dimension(spark, data_dir)
    p = c.select("zone_id", "lat", "lon", geo.project_x_km("lon").alias("x_km"),
                 geo.project_y_km("lat").alias("y_km"))
    return p.select("*", geo.unproject_lat("y_km").alias("lat_back"), geo.unproject_lon("x_km").alias("lon_back"))


def point_in_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned 2015 pickups with the zone whose polygon contains them; the rest drop."""
    trips = load_cleaned_trips(spark, data_dir).select("trip_id", "pickup_lat", "pickup_lon")
    zones = read_table(spark, data_dir, "taxi_zones")
    located = zone_ops.point_in_zone(trips, zones, lon="pickup_lon", lat="pickup_lat")
    return located.select("trip_id", "pickup_lat", "pickup_lon", F.col("zone_id").cast("bigint"))
