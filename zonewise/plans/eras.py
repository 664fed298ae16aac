"""Era comparison jobs: five fleet-year feeds on shared zones and their metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewise.operators import drift as drift_ops
from zonewise.operators import eras as era_ops
from zonewise.operators.joins import checked_broadcast
from zonewise.plans.trips import CLEANED_TRIPS_SQL, load_cleaned_trips
from zonewise.plans.zones import VALID_ZONES_SQL, ZONE_CENTROIDS_SQL, geometry_contains_sql
from zonewise.session import Workspace, ensure_workspace
from zonewise.sources import sinks
from zonewise.sources.tables import read_table


def load_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """(era, pickup_hour, period, zone_id) rows of all five feeds; repeats stay."""
    zones = read_table(spark, data_dir, "taxi_zones")
    cleaned = load_cleaned_trips(spark, data_dir)
    green = read_table(spark, data_dir, "green_trips", ["pickup_datetime", "pickup_location_id"])
    yellow = read_table(spark, data_dir, "yellow_trips", ["tpep_pickup_datetime", "pulocationid"])
    ride = read_table(spark, data_dir, "rideshare_trips", ["pickup_datetime", "pulocationid"])
    return era_ops.union_feeds([
        era_ops.normalize_coordinate_feed(cleaned, zones, "yellow_2015"),
        era_ops.normalize_feed(green, "green_2015", "pickup_datetime", "pickup_location_id", text_id=True),
        era_ops.normalize_feed(yellow, era_ops.YELLOW_ERAS, "tpep_pickup_datetime", "pulocationid"),
        era_ops.normalize_feed(ride, era_ops.RIDESHARE_ERAS, "pickup_datetime", "pulocationid"),
    ])


def load_era_zone_period(spark: SparkSession, data_dir: str) -> DataFrame:
    zone_dim = era_ops.zone_dimension(read_table(spark, data_dir, "taxi_zones"))
    return era_ops.era_zone_period(load_pickups(spark, data_dir), zone_dim)


def load_era_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics on the saved zone sets; the counts of the feeds are saved first, as the metrics read them repeatedly."""
    centres = read_table(spark, data_dir, "centroid_sets")
    ws = Workspace(spark)
    counts = ws.save(load_era_zone_period(spark, data_dir), "era_zone_period")
    return ws.save(era_ops.era_metrics(counts, centres), "era_metrics")


def load_era_summary(spark: SparkSession, data_dir: str, metrics: DataFrame | None = None) -> DataFrame:
    centres = read_table(spark, data_dir, "centroid_sets")
    metrics = metrics if metrics is not None else load_era_metrics(spark, data_dir)
    return era_ops.era_summary(metrics, drift_ops.zone_drift(centres))


# --- the same results stated as DuckDB SQL (used by the tests) ---

def _period_sql(ts: str) -> str:
    return (f"CASE WHEN hour({ts}) BETWEEN 7 AND 9 THEN 'AM_PEAK' WHEN hour({ts}) BETWEEN 10 AND 15 "
            f"THEN 'MIDDAY' WHEN hour({ts}) BETWEEN 16 AND 19 THEN 'PM_PEAK' ELSE 'NIGHT' END")


PICKUPS_SQL = f"""
SELECT 'yellow_2015' AS era, hour(t.pickup_datetime) AS pickup_hour, t.time_period AS period, z.zone_id
FROM ({CLEANED_TRIPS_SQL}) t JOIN ({VALID_ZONES_SQL}) z
  ON {geometry_contains_sql('z.zone_geom', 't.pickup_lon', 't.pickup_lat')}
UNION ALL
SELECT 'green_2015', hour(pickup_datetime), {_period_sql('pickup_datetime')},
       CAST(trim(pickup_location_id) AS BIGINT)
FROM green_trips WHERE regexp_full_match(trim(pickup_location_id), '[0-9]+')
UNION ALL
SELECT 'yellow_2024', hour(tpep_pickup_datetime), {_period_sql('tpep_pickup_datetime')}, pulocationid
FROM yellow_trips WHERE pulocationid IS NOT NULL AND year(tpep_pickup_datetime) = 2024
UNION ALL
SELECT 'fhvhv_' || year(pickup_datetime), hour(pickup_datetime), {_period_sql('pickup_datetime')}, pulocationid
FROM rideshare_trips WHERE pulocationid IS NOT NULL AND year(pickup_datetime) IN (2019, 2024)
"""

NORMALIZE_FEEDS_SQL = f"SELECT era, period, zone_id FROM ({PICKUPS_SQL}) p"

ERA_ZONE_PERIOD_SQL = f"""
SELECT p.era, p.period, p.zone_id, c.zone_name, c.borough, c.lat, c.lon, count(*) AS trips
FROM ({PICKUPS_SQL}) p JOIN ({ZONE_CENTROIDS_SQL}) c USING (zone_id)
GROUP BY p.era, p.period, p.zone_id, c.zone_name, c.borough, c.lat, c.lon
"""

ERA_HOURLY_ZONE_DEMAND_SQL = f"""
SELECT era, CAST(pickup_hour AS INTEGER) AS pickup_hour, zone_id, count(*) AS trips
FROM ({PICKUPS_SQL}) p WHERE zone_id IN (SELECT zone_id FROM ({VALID_ZONES_SQL}) z)
GROUP BY ALL
"""

ZONE_TOTALS_SQL = f"""
SELECT era, zone_id, any_value(lat) AS lat, any_value(lon) AS lon, sum(trips) AS trips
FROM ({ERA_ZONE_PERIOD_SQL}) e GROUP BY era, zone_id
"""

ERA_SHARE_SQL = f"""
SELECT era,
       CAST(round(CAST(100.0 * sum(CASE WHEN borough = 'Manhattan' THEN trips ELSE 0 END) / sum(trips)
                       AS DECIMAL(38, 10)), 1) AS DOUBLE) AS manhattan_pct,
       sum(trips) AS trips, count(DISTINCT zone_id) AS zones
FROM ({ERA_ZONE_PERIOD_SQL}) e GROUP BY era
"""

ERA_MAP_LAYERS_SQL = f"""
SELECT era, period, count(*) AS n_zones,
       list(struct_pack(lat := CAST(round(CAST(lat AS DECIMAL(38, 12)), 5) AS DOUBLE),
                        lon := CAST(round(CAST(lon AS DECIMAL(38, 12)), 5) AS DOUBLE),
                        trips := trips) ORDER BY zone_id) AS points
FROM ({ERA_ZONE_PERIOD_SQL}) e GROUP BY era, period
"""


def _haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    a = (f"(pow(sin(radians({lat2} - {lat1}) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2})) "
         f"* pow(sin(radians({lon2} - {lon1}) / 2), 2))")
    return f"(2 * 6371.0 * asin(sqrt(least(greatest({a}, 0), 1))))"


ERA_METRICS_SQL = f"""
WITH e AS ({ERA_ZONE_PERIOD_SQL}),
s AS (SELECT 'all' AS scope, * FROM e UNION ALL SELECT 'manhattan', * FROM e WHERE borough = 'Manhattan'),
g AS (SELECT scope, era, period, sum(trips) AS w, count(*) AS n,
             sum(CASE WHEN borough = 'Manhattan' THEN trips ELSE 0 END) AS wb,
             sum(trips * lat) / sum(trips) AS clat, sum(trips * lon) / sum(trips) AS clon
      FROM s GROUP BY ALL),
own AS (SELECT s.scope, s.era, s.period, s.zone_id,
               min({_haversine_sql('s.lat', 's.lon', 'c.centroid_lat', 'c.centroid_lon')}) AS km
        FROM s JOIN centroid_sets c ON c.set_name = s.era AND c.period = s.period GROUP BY ALL),
sta AS (SELECT s.scope, s.era, s.period, s.zone_id,
               min({_haversine_sql('s.lat', 's.lon', 'c.centroid_lat', 'c.centroid_lon')}) AS km
        FROM s JOIN centroid_sets c ON c.set_name = s.era AND c.period = 'AM_PEAK' GROUP BY ALL),
r AS (SELECT s.*, g.w, g.n, g.wb, g.clat, g.clon, own.km AS own_km, sta.km AS static_km
      FROM s JOIN g USING (scope, era, period)
      LEFT JOIN own USING (scope, era, period, zone_id) LEFT JOIN sta USING (scope, era, period, zone_id)),
m AS (SELECT scope, era, period, w, n, wb,
             sum((trips / w) * ln(trips / w + 1e-12)) AS plogp,
             sum(trips * {_haversine_sql('lat', 'lon', 'clat', 'clon')}) / w AS mean_radius_km,
             CASE WHEN bool_and(own_km IS NOT NULL AND static_km IS NOT NULL)
                  THEN sum(trips * own_km) / w END AS adaptive_km,
             CASE WHEN bool_and(own_km IS NOT NULL AND static_km IS NOT NULL)
                  THEN sum(trips * static_km) / w END AS static_km
      FROM r GROUP BY scope, era, period, w, n, wb)
SELECT scope, era, period, w AS trips, wb / w AS manhattan_share,
       CASE WHEN n = 1 THEN 0.0 ELSE -plogp / ln(n) END AS entropy, mean_radius_km, adaptive_km, static_km,
       CASE WHEN static_km IS NULL THEN NULL WHEN static_km = 0 THEN 0.0
            ELSE (static_km - adaptive_km) / static_km * 100 END AS gain_pct
FROM m
"""

STREAMING_ERA_COUNTS_SQL = f"""
SELECT era, period, zone_id, trips FROM ({ERA_ZONE_PERIOD_SQL}) e WHERE era IN ('fhvhv_2019', 'fhvhv_2024')
"""

ERA_HOURLY_DISPATCH_GAIN_SQL = f"""
WITH h AS (SELECT era, pickup_hour, period, zone_id, count(*) AS trips FROM ({PICKUPS_SQL}) p GROUP BY ALL),
r AS (SELECT h.*, c.lat, c.lon FROM h JOIN ({ZONE_CENTROIDS_SQL}) c USING (zone_id)),
own AS (SELECT r.era, r.pickup_hour, r.zone_id,
               min({_haversine_sql('r.lat', 'r.lon', 's.centroid_lat', 's.centroid_lon')}) AS km
        FROM r JOIN centroid_sets s ON s.set_name = r.era AND s.period = r.period GROUP BY ALL),
sta AS (SELECT r.era, r.pickup_hour, r.zone_id,
               min({_haversine_sql('r.lat', 'r.lon', 's.centroid_lat', 's.centroid_lon')}) AS km
        FROM r JOIN centroid_sets s ON s.set_name = r.era AND s.period = 'AM_PEAK' GROUP BY ALL),
j AS (SELECT r.era, r.pickup_hour, r.period, r.trips, own.km AS own_km, sta.km AS static_km
      FROM r JOIN own USING (era, pickup_hour, zone_id) JOIN sta USING (era, pickup_hour, zone_id))
SELECT era, CAST(pickup_hour AS INTEGER) AS pickup_hour, period, sum(trips) AS trips,
       sum(trips * own_km) / sum(trips) AS adaptive_km, sum(trips * static_km) / sum(trips) AS static_km,
       CASE WHEN sum(trips * static_km) / sum(trips) = 0 THEN 0.0
            ELSE (sum(trips * static_km) - sum(trips * own_km)) / sum(trips * static_km) * 100 END AS gain_pct
FROM j GROUP BY era, pickup_hour, period
"""

_PERIOD_RANK_SQL = "list_position(['AM_PEAK', 'MIDDAY', 'PM_PEAK', 'NIGHT'], {p})"

SET_DRIFT_SQL = f"""
WITH p AS (SELECT DISTINCT set_name, period FROM centroid_sets),
d AS (SELECT a.set_name, a.period AS pa, b.period AS pb, a.cluster_id,
             min({_haversine_sql('a.centroid_lat', 'a.centroid_lon', 'b.centroid_lat', 'b.centroid_lon')}) AS km
      FROM centroid_sets a JOIN centroid_sets b ON a.set_name = b.set_name GROUP BY ALL),
dm AS (SELECT set_name, pa, pb, avg(km) AS m FROM d GROUP BY ALL)
SELECT x.set_name, x.pa AS period_a, x.pb AS period_b,
       CASE WHEN x.pa = x.pb THEN 0.0 ELSE 0.5 * (x.m + y.m) END AS drift_km
FROM dm x JOIN dm y ON x.set_name = y.set_name AND x.pa = y.pb AND x.pb = y.pa
"""

ERA_SUMMARY_SQL = f"""
WITH m AS ({ERA_METRICS_SQL}),
dr AS (SELECT set_name AS era, avg(drift_km) AS avg_drift_km FROM ({SET_DRIFT_SQL}) d
       WHERE {_PERIOD_RANK_SQL.format(p='period_a')} < {_PERIOD_RANK_SQL.format(p='period_b')}
       GROUP BY 1)
SELECT m.scope, m.era, sum(m.trips) AS trips, sum(m.manhattan_share * m.trips) / sum(m.trips) AS manhattan_share,
       avg(m.mean_radius_km) AS mean_radius_km, avg(m.gain_pct) AS avg_gain_pct, any_value(dr.avg_drift_km) AS avg_drift_km
FROM m LEFT JOIN dr USING (era) GROUP BY m.scope, m.era
"""

ERA_CONTRASTS_SQL = f"""
WITH s AS ({ERA_SUMMARY_SQL}),
p(contrast, from_era, to_era) AS (VALUES ('time_within_yellow', 'yellow_2015', 'yellow_2024'),
                                         ('mode_same_year', 'yellow_2024', 'fhvhv_2024'),
                                         ('rideshare_trend', 'fhvhv_2019', 'fhvhv_2024'))
SELECT a.scope, p.contrast, p.from_era, p.to_era, a.avg_gain_pct AS gain_from, b.avg_gain_pct AS gain_to,
       a.mean_radius_km AS radius_from, b.mean_radius_km AS radius_to
FROM p JOIN s a ON a.era = p.from_era JOIN s b ON b.era = p.to_era AND b.scope = a.scope
"""

GAIN_VS_DISPERSION_SQL = f"""
SELECT scope, era, period, mean_radius_km, gain_pct FROM ({ERA_METRICS_SQL}) m WHERE gain_pct IS NOT NULL
"""

ERA_METRICS_DOCUMENT_SQL = f"""
WITH m AS ({ERA_METRICS_SQL}), s AS ({ERA_SUMMARY_SQL}),
pp AS (SELECT scope, era, map_from_entries(list(struct_pack(k := period, v := struct_pack(
                  trips := trips, manhattan_share := manhattan_share, entropy := entropy,
                  mean_radius_km := mean_radius_km, adaptive_km := adaptive_km,
                  static_km := static_km, gain_pct := gain_pct)))) AS per_period
       FROM m GROUP BY scope, era)
SELECT s.scope, s.era, s.manhattan_share, s.mean_radius_km, s.avg_drift_km, s.avg_gain_pct, pp.per_period
FROM s LEFT JOIN pp USING (scope, era)
"""

GAIN_VS_VOLATILITY_SQL = f"""
WITH z AS ({ERA_ZONE_PERIOD_SQL}), m AS ({ERA_METRICS_SQL}),
s AS (SELECT 'all' AS scope, * FROM z UNION ALL SELECT 'manhattan', * FROM z WHERE borough = 'Manhattan'),
p AS (SELECT scope, era, period, zone_id, trips / sum(trips) OVER (PARTITION BY scope, era, period) AS share FROM s),
d AS (
  SELECT k.scope, k.era, k.period, sum(abs(coalesce(p.share, 0) - coalesce(a.share, 0))) / 2 AS shift, count(a.share) AS known
  FROM (SELECT DISTINCT scope, era, period FROM p) k JOIN (SELECT DISTINCT scope, era, zone_id FROM p) v USING (scope, era)
  LEFT JOIN p ON p.scope = k.scope AND p.era = k.era AND p.period = k.period AND p.zone_id = v.zone_id
  LEFT JOIN p a ON a.scope = k.scope AND a.era = k.era AND a.period = 'AM_PEAK' AND a.zone_id = v.zone_id
  GROUP BY ALL)
SELECT scope, era, period, CASE WHEN known > 0 THEN shift END AS shift, mean_radius_km, gain_pct
FROM m JOIN d USING (scope, era, period) WHERE gain_pct IS NOT NULL AND period <> 'AM_PEAK'
"""

ZONE_BALANCE_SQL = f"""
WITH z AS ({VALID_ZONES_SQL}), t AS ({CLEANED_TRIPS_SQL}), n AS (
  SELECT 'green_2015' AS era, pickup_datetime AS p, dropoff_datetime AS d,
         TRY_CAST(trim(pickup_location_id) AS BIGINT) AS pz, TRY_CAST(trim(dropoff_location_id) AS BIGINT) AS dz,
         regexp_full_match(trim(pickup_location_id), '[0-9]+') AS p_ok, regexp_full_match(trim(dropoff_location_id), '[0-9]+') AS d_ok
  FROM green_trips
  UNION ALL SELECT 'yellow_2024', tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid, true, true
  FROM yellow_trips WHERE year(tpep_pickup_datetime) = 2024
  UNION ALL SELECT 'fhvhv_' || year(pickup_datetime), pickup_datetime, dropoff_datetime, pulocationid, dolocationid, true, true
  FROM rideshare_trips WHERE year(pickup_datetime) IN (2019, 2024)),
e AS (
  SELECT era, pz AS zone_id, hour(p) AS hour_of_day, 1 AS pickup FROM n WHERE p_ok
  UNION ALL SELECT era, dz, hour(d), 0 FROM n WHERE d_ok
  UNION ALL SELECT 'yellow_2015', zone_id, hour(pickup_datetime), 1
  FROM t JOIN z ON {geometry_contains_sql('z.zone_geom', 't.pickup_lon', 't.pickup_lat')}
  UNION ALL SELECT 'yellow_2015', zone_id, hour(dropoff_datetime), 0
  FROM t JOIN z ON {geometry_contains_sql('z.zone_geom', 't.dropoff_lon', 't.dropoff_lat')})
SELECT era, zone_id, hour_of_day, sum(pickup) AS pickups, sum(1 - pickup) AS dropoffs, sum(1 - 2 * pickup) AS net
FROM e WHERE hour_of_day IS NOT NULL AND zone_id IN (SELECT zone_id FROM z) GROUP BY ALL
"""


# --- jobs ---

def normalize_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five feeds as (era, period, zone_id) pickup rows, before any counting."""
    return load_pickups(spark, data_dir).select("era", "period", "zone_id")


def era_zone_period_job(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Pickups per era, period and zone with zone name, borough and centroid.

    Writes the `zone_centroids` and `era_zone_period` tables.
    """
    ws = ensure_workspace(spark, workspace)
    zone_dim = sinks.materialize_table(
        era_ops.zone_ops.zone_centroids(read_table(spark, data_dir, "taxi_zones")), ws, "zone_centroids")
    ezp = era_ops.era_zone_period(load_pickups(spark, data_dir), checked_broadcast(zone_dim))
    return sinks.materialize_table(ezp, ws, "era_zone_period")


def era_hourly_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    zone_dim = era_ops.zone_dimension(read_table(spark, data_dir, "taxi_zones"))
    return era_ops.era_hourly_zone_demand(load_pickups(spark, data_dir), zone_dim)


def zone_demand_by_zone(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Demand table of the zone-level feeds: trips per era, zone, hour, weekday and month, written as a table.

    Each feed is counted before the counts meet the zones; only valid zones stay.
    """
    green = read_table(spark, data_dir, "green_trips", ["pickup_datetime", "pickup_location_id"])
    yellow = read_table(spark, data_dir, "yellow_trips", ["tpep_pickup_datetime", "pulocationid"])
    ride = read_table(spark, data_dir, "rideshare_trips", ["pickup_datetime", "pulocationid"])
    counts = era_ops.union_feeds([
        era_ops.zone_calendar_demand(green, "green_2015", "pickup_datetime", "pickup_location_id", text_id=True),
        era_ops.zone_calendar_demand(yellow, era_ops.YELLOW_ERAS, "tpep_pickup_datetime", "pulocationid"),
        era_ops.zone_calendar_demand(ride, era_ops.RIDESHARE_ERAS, "pickup_datetime", "pulocationid")])
    zone_dim = era_ops.zone_dimension(read_table(spark, data_dir, "taxi_zones"))
    demand = counts.join(zone_dim.select("zone_id"), "zone_id", "left_semi").select(counts.columns)
    return sinks.materialize_table(demand, ensure_workspace(spark, workspace), "zone_demand_by_zone")


def era_hourly_dispatch_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip-weighted dispatch km per era and pickup hour to saved period zones versus AM_PEAK zones.

    Shows which hours of the day gain most from period-specific zones; hours
    of an era without both saved sets are absent.
    """
    zones = read_table(spark, data_dir, "taxi_zones")
    centres = read_table(spark, data_dir, "centroid_sets")
    return era_ops.hourly_dispatch_gain(load_pickups(spark, data_dir), era_ops.zone_dimension(zones), centres)


def zone_balance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where cabs pile up or run short: dropoffs against pickups per era, zone and hour of day over all feeds."""
    zones = read_table(spark, data_dir, "taxi_zones")
    ends, text_id, number = era_ops.trip_ends, era_ops.zone_ops.numeric_id, lambda c: F.col(c).cast("bigint")
    points = ends(load_cleaned_trips(spark, data_dir), "yellow_2015", "pickup_datetime", "dropoff_datetime",
                  {"lat": (F.col("pickup_lat"), F.col("dropoff_lat")), "lon": (F.col("pickup_lon"), F.col("dropoff_lon"))})
    located = era_ops.zone_ops.point_in_zone(points, zones, lon="lon", lat="lat").drop("lat", "lon")
    green = ends(read_table(spark, data_dir, "green_trips"), "green_2015", "pickup_datetime", "dropoff_datetime",
                 {"zone_id": (text_id("pickup_location_id"), text_id("dropoff_location_id"))})
    by_number = {"zone_id": (number("pulocationid"), number("dolocationid"))}
    yellow = ends(read_table(spark, data_dir, "yellow_trips"), era_ops.YELLOW_ERAS, "tpep_pickup_datetime",
                  "tpep_dropoff_datetime", by_number)
    ride = ends(read_table(spark, data_dir, "rideshare_trips"), era_ops.RIDESHARE_ERAS, "pickup_datetime",
                "dropoff_datetime", by_number)
    return era_ops.zone_balance(era_ops.union_feeds([located, green, yellow, ride]), era_ops.zone_dimension(zones))


def gain_vs_volatility_job(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Does a period's own zone set pay off where demand shifts through the day, or where it is spread out?

    Returns gain, shift and radius per scope, era and period; their correlations per scope are written.
    """
    ws = ensure_workspace(spark, workspace)
    counts = ws.save(load_era_zone_period(spark, data_dir), "era_zone_period")
    metrics = era_ops.era_metrics(counts, read_table(spark, data_dir, "centroid_sets"))
    rows = sinks.materialize_table(era_ops.gain_vs_volatility(counts, metrics), ws, "gain_vs_volatility")
    sinks.materialize_table(rows.groupBy("scope").agg(
        F.corr("gain_pct", "shift").alias("gain_with_shift"), F.corr("gain_pct", "mean_radius_km").alias("gain_with_radius")),
        ws, "gain_correlations")
    return rows


def zone_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return era_ops.zone_totals(load_era_zone_period(spark, data_dir))


def era_share_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return era_ops.borough_share(load_era_zone_period(spark, data_dir))


def era_map_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    return era_ops.map_layers(load_era_zone_period(spark, data_dir))


def era_zone_period_export(spark: SparkSession, data_dir: str, max_rows: int = 20_000,
                           workspace: Workspace | None = None) -> DataFrame:
    """The era x period x zone counts exported as ordered CSV (at most `max_rows`) and read back."""
    ws = ensure_workspace(spark, workspace)
    return sinks.csv_export_import(load_era_zone_period(spark, data_dir), ws, "era_zone_period_csv",
                                   ["era", "period", "zone_id"], max_rows)


def era_metrics_given_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_era_metrics(spark, data_dir)


def era_summary_given_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_era_summary(spark, data_dir)


def era_contrasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return era_ops.era_contrasts(load_era_summary(spark, data_dir))


def gain_vs_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    return era_ops.gain_vs_dispersion(load_era_metrics(spark, data_dir))


def era_metrics_document(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Summary figures per scope and era with a period -> metrics map.

    Also written as one JSON document, keyed by scope and then era.
    """
    ws = ensure_workspace(spark, workspace)
    metrics = load_era_metrics(spark, data_dir)
    doc = era_ops.era_metrics_document(load_era_summary(spark, data_dir, metrics), metrics)
    doc = sinks.materialize_table(doc, ws, "era_metrics")
    sinks.write_json_documents(era_ops.nested_document(doc), ws, "era_metrics_json")
    return doc


_VALID_NUMBER = "TRY_CAST(CASE WHEN regexp_full_match(trim({0}), '[0-9]+') THEN trim({0}) END AS BIGINT)"

BOROUGH_FLOW_SQL = f"""
WITH v AS ({VALID_ZONES_SQL}),
trips AS (
    SELECT 'yellow_2015' AS era, a.zone_id AS f, b.zone_id AS t FROM ({CLEANED_TRIPS_SQL}) c
    JOIN v a ON {geometry_contains_sql('a.zone_geom', 'c.pickup_lon', 'c.pickup_lat')}
    JOIN v b ON {geometry_contains_sql('b.zone_geom', 'c.dropoff_lon', 'c.dropoff_lat')}
    UNION ALL SELECT 'green_2015', {_VALID_NUMBER.format('pickup_location_id')}, {_VALID_NUMBER.format('dropoff_location_id')} FROM green_trips
    UNION ALL SELECT 'yellow_2024', pulocationid, dolocationid FROM yellow_trips WHERE year(tpep_pickup_datetime) = 2024
    UNION ALL SELECT 'fhvhv_' || year(pickup_datetime), pulocationid, dolocationid FROM rideshare_trips
    WHERE year(pickup_datetime) IN (2019, 2024)),
named AS (SELECT era, coalesce(a.borough, 'Unknown') AS f, coalesce(b.borough, 'Unknown') AS t
          FROM trips JOIN v a ON a.zone_id = trips.f JOIN v b ON b.zone_id = trips.t),
ends AS (SELECT era, unnest([f, f, 'ALL', 'ALL']) AS from_borough, unnest([t, 'ALL', t, 'ALL']) AS to_borough FROM named)
SELECT era, from_borough, to_borough, count(*) AS trips, count(*) / max(count(*)) OVER (PARTITION BY era) AS share
FROM ends GROUP BY era, from_borough, to_borough
"""


def borough_flow_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where rides go in each era: trips from borough to borough, with their totals."""
    zones = read_table(spark, data_dir, "taxi_zones")
    place = era_ops.zone_ops.zone_or_null
    trips = load_cleaned_trips(spark, data_dir).select("pickup_lon", "pickup_lat", "dropoff_lon", "dropoff_lat")
    placed = place(place(trips, zones, "pickup_lon", "pickup_lat", "from_zone"), zones, "dropoff_lon", "dropoff_lat", "to_zone")
    feeds = [placed.select(F.lit("yellow_2015").alias("era"), "from_zone", "to_zone")]
    text_id, number = era_ops.zone_ops.numeric_id, lambda c: F.col(c).cast("bigint")
    for name, era, ts, start, end, zone in (
            ("green_trips", "green_2015", "pickup_datetime", "pickup_location_id", "dropoff_location_id", text_id),
            ("yellow_trips", era_ops.YELLOW_ERAS, "tpep_pickup_datetime", "pulocationid", "dolocationid", number),
            ("rideshare_trips", era_ops.RIDESHARE_ERAS, "pickup_datetime", "pulocationid", "dolocationid", number)):
        rows, of_era = era_ops.of_years(read_table(spark, data_dir, name, [ts, start, end]), era, ts)
        feeds.append(rows.select(of_era.alias("era"), zone(start).alias("from_zone"), zone(end).alias("to_zone")))
    return era_ops.borough_flows(era_ops.union_feeds(feeds), era_ops.zone_dimension(zones))
