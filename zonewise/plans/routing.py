"""Trip-zone jobs on saved centre sets: assignment, dispatch gain, drift, documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonewise.functions.calendar import period_order
from zonewise.operators import dispatch, drift, kmeans, sampling
from zonewise.operators.joins import checked_broadcast
from zonewise.plans.eras import SET_DRIFT_SQL, _PERIOD_RANK_SQL, _haversine_sql
from zonewise.plans.trips import CLEANED_TRIPS_SQL, load_cleaned_trips
from zonewise.session import Workspace, ensure_workspace
from zonewise.sources import sinks
from zonewise.sources.tables import read_table

TRIP_SET = "trips_2015"


def load_trip_centres(spark: SparkSession, data_dir: str, set_name: str = TRIP_SET) -> DataFrame:
    return read_table(spark, data_dir, "centroid_sets").where(F.col("set_name") == set_name)


def load_labeled_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned trips with their nearest saved centre (own period) and nearest AM_PEAK centre."""
    trips = load_cleaned_trips(spark, data_dir).select(
        "trip_id", "time_period", "pickup_lat", "pickup_lon", "trip_distance", "fare_amount")
    return dispatch.label_nearest(trips, load_trip_centres(spark, data_dir))


# --- the same results stated as DuckDB SQL (used by the tests) ---

def _nearest_sql(period_expr: str) -> str:
    hv = _haversine_sql("t.pickup_lat", "t.pickup_lon", "c.centroid_lat", "c.centroid_lon")
    return f"""
    SELECT t.rid, arg_min(c.cluster_id, struct_pack(d := {hv}, id := c.cluster_id)) AS cluster_id,
           min({hv}) AS km
    FROM t JOIN centroid_sets c ON c.set_name = 'trips_2015' AND c.period = {period_expr}
    GROUP BY t.rid"""


LABELED_TRIPS_SQL = f"""
WITH t AS (SELECT row_number() OVER () AS rid, * FROM ({CLEANED_TRIPS_SQL}) x),
o AS ({_nearest_sql('t.time_period')}),
s AS ({_nearest_sql("'AM_PEAK'")})
SELECT t.trip_id, t.time_period, t.pickup_lat, t.pickup_lon, t.trip_distance, t.fare_amount,
       CAST(o.cluster_id AS INTEGER) AS cluster_id, o.km,
       CAST(s.cluster_id AS INTEGER) AS static_cluster_id, s.km AS static_km
FROM t LEFT JOIN o USING (rid) LEFT JOIN s USING (rid)
"""

NEAREST_ZONE_DISTANCE_SQL = f"""
SELECT trip_id, time_period, cluster_id, km, static_cluster_id, static_km FROM ({LABELED_TRIPS_SQL}) l
"""

CLUSTER_STATS_SQL = f"""
SELECT time_period AS period, cluster_id, count(*) AS trip_count, avg(trip_distance) AS avg_distance,
       avg(fare_amount) AS avg_fare, avg(pickup_lat) AS centroid_lat, avg(pickup_lon) AS centroid_lon
FROM ({LABELED_TRIPS_SQL}) l WHERE cluster_id IS NOT NULL GROUP BY 1, 2
"""

DISPATCH_GAIN_SQL = f"""
SELECT time_period AS period, count(*) AS n, avg(km) AS adaptive_km, avg(static_km) AS static_km,
       CASE WHEN avg(static_km) = 0 THEN 0.0
            ELSE (avg(static_km) - avg(km)) / avg(static_km) * 100 END AS reduction_pct
FROM ({LABELED_TRIPS_SQL}) l WHERE km IS NOT NULL AND static_km IS NOT NULL GROUP BY 1
"""

ROUTING_HEADLINE_SQL = f"""
SELECT 'AM_PEAK' AS static_baseline, CAST(count(*) AS INTEGER) AS periods, avg(reduction_pct) AS headline_gain_pct
FROM ({DISPATCH_GAIN_SQL}) g WHERE period != 'AM_PEAK'
"""

CENTROID_DISTANCES_SQL = f"""
SELECT a.set_name, a.period AS period_a, a.cluster_id AS cluster_a, b.period AS period_b, b.cluster_id AS cluster_b,
       {_haversine_sql('a.centroid_lat', 'a.centroid_lon', 'b.centroid_lat', 'b.centroid_lon')} AS km
FROM centroid_sets a JOIN centroid_sets b ON a.set_name = b.set_name
"""

ERA_ZONE_DRIFT_SQL = SET_DRIFT_SQL

_RANK_A = _PERIOD_RANK_SQL.format(p="period_a")
_RANK_B = _PERIOD_RANK_SQL.format(p="period_b")

MAX_DRIFT_PAIR_SQL = f"""
WITH d AS (SELECT * FROM ({SET_DRIFT_SQL}) x WHERE {_RANK_A} < {_RANK_B})
SELECT set_name, period_a, period_b, drift_km, CAST(pairs AS INTEGER) AS pairs FROM (
  SELECT *, row_number() OVER (PARTITION BY set_name ORDER BY drift_km DESC, {_RANK_A}, {_RANK_B}) AS rn,
         count(*) OVER (PARTITION BY set_name) AS pairs FROM d) WHERE rn = 1
"""

ZONE_DRIFT_REPORT_SQL = f"""
WITH d AS (SELECT * FROM ({SET_DRIFT_SQL}) x WHERE set_name = 'trips_2015'),
b AS (SELECT period_a AS ba, period_b AS bb FROM ({MAX_DRIFT_PAIR_SQL}) m WHERE set_name = 'trips_2015')
SELECT period_a, period_b, drift_km,
       coalesce((period_a = ba AND period_b = bb) OR (period_a = bb AND period_b = ba), false) AS is_max
FROM d LEFT JOIN b ON true
"""

DRIFT_MATRIX_SQL = f"""
WITH d AS ({SET_DRIFT_SQL}),
s AS (SELECT DISTINCT set_name FROM centroid_sets),
g AS (SELECT s.set_name, p.period_a FROM s,
      (VALUES ('AM_PEAK'), ('MIDDAY'), ('PM_PEAK'), ('NIGHT')) p(period_a))
SELECT g.set_name, g.period_a,
       max(CASE WHEN d.period_b = 'AM_PEAK' THEN d.drift_km END) AS "AM_PEAK",
       max(CASE WHEN d.period_b = 'MIDDAY' THEN d.drift_km END) AS "MIDDAY",
       max(CASE WHEN d.period_b = 'PM_PEAK' THEN d.drift_km END) AS "PM_PEAK",
       max(CASE WHEN d.period_b = 'NIGHT' THEN d.drift_km END) AS "NIGHT"
FROM g LEFT JOIN d ON d.set_name = g.set_name AND d.period_a = g.period_a
GROUP BY g.set_name, g.period_a
"""

CENTROID_DOCUMENTS_SQL = """
SELECT set_name, period, any_value(k) AS k,
       list(struct_pack(cluster_id := cluster_id, centroid_lat := centroid_lat, centroid_lon := centroid_lon,
                        trip_count := trip_count) ORDER BY cluster_id) AS centroids
FROM centroid_sets GROUP BY set_name, period
"""

SILHOUETTE_SQL = f"""
WITH l AS ({LABELED_TRIPS_SQL}),
st AS (SELECT time_period, avg(pickup_lat) AS mlat, stddev_samp(pickup_lat) AS slat,
              avg(pickup_lon) AS mlon, stddev_samp(pickup_lon) AS slon FROM l GROUP BY 1),
z AS (SELECT l.time_period, l.cluster_id,
             CASE WHEN slat IS NULL OR slat = 0 THEN 0 ELSE (pickup_lat - mlat) / slat END AS x,
             CASE WHEN slon IS NULL OR slon = 0 THEN 0 ELSE (pickup_lon - mlon) / slon END AS y
      FROM l JOIN st USING (time_period) WHERE l.cluster_id IS NOT NULL),
zi AS (SELECT row_number() OVER () AS i, * FROM z),
pairs AS (SELECT p.i, p.time_period, p.cluster_id AS own, q.cluster_id AS other,
                 sum((p.x - q.x) * (p.x - q.x) + (p.y - q.y) * (p.y - q.y)) AS dsum, count(*) AS cnt
          FROM zi p JOIN zi q ON p.time_period = q.time_period GROUP BY ALL),
ab AS (SELECT i, time_period,
              max(CASE WHEN other = own AND cnt > 1 THEN dsum / (cnt - 1) END) AS a,
              max(CASE WHEN other = own THEN cnt END) AS n_own,
              min(CASE WHEN other != own THEN dsum / cnt END) AS b
       FROM pairs GROUP BY ALL),
s AS (SELECT time_period, CASE WHEN n_own <= 1 OR b IS NULL OR greatest(a, b) = 0 THEN 0.0
                               ELSE (b - a) / greatest(a, b) END AS s FROM ab),
k AS (SELECT time_period, count(DISTINCT cluster_id) AS clusters FROM z GROUP BY 1)
SELECT s.time_period AS period, count(*) AS n, CAST(any_value(k.clusters) AS INTEGER) AS clusters,
       CASE WHEN any_value(k.clusters) >= 2 THEN avg(s.s) END AS silhouette
FROM s JOIN k USING (time_period) GROUP BY s.time_period
"""


# --- jobs ---

def nearest_zone_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_labeled_trips(spark, data_dir).select(
        "trip_id", "time_period", "cluster_id", "km", "static_cluster_id", "static_km")


def cluster_stats_given_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return dispatch.cluster_stats(load_labeled_trips(spark, data_dir))


def dispatch_gain_given_zones(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Per period: mean km to its own saved zones and to the AM_PEAK zones, and the gain.

    Also writes the routing summary document {static_baseline, results[...]}.
    """
    ws = ensure_workspace(spark, workspace)
    gains = sinks.materialize_table(dispatch.dispatch_gain(load_labeled_trips(spark, data_dir)),
                                    ws, "dispatch_gain")
    doc = gains.agg(F.lit("AM_PEAK").alias("static_baseline"),
                    F.sort_array(F.collect_list(F.struct(
                        period_order("period").alias("_o"), "period", "adaptive_km", "static_km",
                        "reduction_pct", "n"))).alias("_r"))
    doc = doc.select("static_baseline", F.transform("_r", lambda r: r.dropFields("_o")).alias("results"))
    sinks.write_json_documents(doc, ws, "routing_summary")
    return gains


def routing_headline_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return dispatch.headline_gain(dispatch.dispatch_gain(load_labeled_trips(spark, data_dir)))


def labeled_trip_sample(spark: SparkSession, data_dir: str, fraction: float = 0.05,
                        workspace: Workspace | None = None) -> DataFrame:
    """A repeatable 5% sample of trips labelled with their nearest saved zone, written by period.

    Only sampled trips are labelled. Trips of a period without saved zones don't count.
    """
    ws = ensure_workspace(spark, workspace)
    centres = load_trip_centres(spark, data_dir)
    trips = load_cleaned_trips(spark, data_dir).select(
        "trip_id", "pickup_lat", "pickup_lon", "trip_distance", "fare_amount", "time_period")
    with_zones = checked_broadcast(centres.select(F.col("period").alias("time_period")).distinct())
    sample = sampling.bernoulli_sample(trips.join(with_zones, "time_period", "left_semi").select(*trips.columns),
                                       fraction=fraction, seed=5)
    labeled = dispatch.label_nearest(sample, centres).select(*trips.columns, "cluster_id")
    written = sinks.materialize_table(labeled, ws, "labeled_trip_sample", partition_by=["time_period"])
    return written.select("trip_id", "pickup_lat", "pickup_lon", "trip_distance", "fare_amount",
                          "time_period", "cluster_id")


def silhouette_given_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact silhouette of the saved trip zones per period, in standardized coordinates."""
    labeled = load_labeled_trips(spark, data_dir)
    z = kmeans.standardize(labeled, ["pickup_lat", "pickup_lon"], ["z_lat", "z_lon"], by="time_period")
    pts = z.where(F.col("cluster_id").isNotNull())
    return (kmeans.silhouette(pts, "time_period", "cluster_id", "z_lat", "z_lon")
            .withColumnRenamed("time_period", "period"))


def centroid_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    return drift.centroid_distances(read_table(spark, data_dir, "centroid_sets"))


def era_zone_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return drift.zone_drift(read_table(spark, data_dir, "centroid_sets"))


def drift_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    centres = read_table(spark, data_dir, "centroid_sets")
    return drift.drift_matrix(drift.zone_drift(centres), centres)


def era_max_drift_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    return drift.max_drift_pair(drift.zone_drift(read_table(spark, data_dir, "centroid_sets")))


def zone_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift between the trip-zone sets of every period pair, the largest pair marked."""
    d = drift.zone_drift(load_trip_centres(spark, data_dir))
    return drift.flag_max_pair(d).select("period_a", "period_b", "drift_km", "is_max")


CENTROID_DOCUMENT_SCHEMA = T.StructType([
    T.StructField("set_name", T.StringType()), T.StructField("period", T.StringType()),
    T.StructField("k", T.IntegerType()),
    T.StructField("centroids", T.ArrayType(T.StructType([
        T.StructField("cluster_id", T.IntegerType()), T.StructField("centroid_lat", T.DoubleType()),
        T.StructField("centroid_lon", T.DoubleType()), T.StructField("trip_count", T.LongType())]))),
])


def centroid_documents(centres: DataFrame) -> DataFrame:
    """One {set_name, period, k, centroids[...]} document per set and period, centres in cluster order."""
    item = F.struct("cluster_id", "centroid_lat", "centroid_lon", "trip_count")
    return (centres.groupBy("set_name", "period")
            .agg(F.first("k").alias("k"), F.sort_array(F.collect_list(item)).alias("centroids")))


def centroid_documents_job(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Write one JSON document per saved set and period (a folder per key) and read them back.

    Doubles round-trip exactly: Spark writes the shortest text that reads
    back to the same double.
    """
    ws = ensure_workspace(spark, workspace)
    docs = centroid_documents(read_table(spark, data_dir, "centroid_sets"))
    path = sinks.write_json_documents(docs, ws, "centroid_documents", partition_by=["set_name", "period"])
    inner = T.StructType([f for f in CENTROID_DOCUMENT_SCHEMA.fields if f.name not in ("set_name", "period")])
    back = spark.read.schema(inner.add("set_name", T.StringType()).add("period", T.StringType())).json(path)
    return back.select("set_name", "period", "k", "centroids")
