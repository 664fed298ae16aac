"""Trip-level jobs over the raw coordinate trip feed.

Each public function takes a session and the folder holding the raw
tables and returns a DataFrame. Jobs that produce tables write them below
a fresh run folder (see `zonewise.session.Workspace`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewise.functions.calendar import day_name, register_period_function
from zonewise.operators import cleaning, grid, profile, sampling
from zonewise.session import Workspace, ensure_workspace
from zonewise.sources import sinks
from zonewise.sources.tables import read_table

RAW_TRIP_COLUMNS = [
    "trip_id", "pickup_datetime", "dropoff_datetime",
    "pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude",
    "trip_distance", "fare_amount", "passenger_count",
]


def load_cleaned_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned, calendar-labelled 2015 coordinate trips (lazy; filters reach the scan)."""
    raw = read_table(spark, data_dir, "coord_trips", RAW_TRIP_COLUMNS)
    return cleaning.cleaned_trips(raw)


# --- the same results stated as DuckDB SQL over the raw tables as views (used by the tests) ---

CLEANED_TRIPS_SQL = """
SELECT trip_id, pickup_datetime, dropoff_datetime,
       pickup_latitude AS pickup_lat, pickup_longitude AS pickup_lon,
       dropoff_latitude AS dropoff_lat, dropoff_longitude AS dropoff_lon,
       trip_distance, fare_amount, passenger_count,
       CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour,
       CAST(dayofweek(pickup_datetime) + 1 AS INTEGER) AS pickup_dow,
       CAST(month(pickup_datetime) AS INTEGER) AS pickup_month,
       CASE WHEN hour(pickup_datetime) BETWEEN 7 AND 9 THEN 'AM_PEAK'
            WHEN hour(pickup_datetime) BETWEEN 10 AND 15 THEN 'MIDDAY'
            WHEN hour(pickup_datetime) BETWEEN 16 AND 19 THEN 'PM_PEAK'
            ELSE 'NIGHT' END AS time_period,
       CASE WHEN dayofweek(pickup_datetime) IN (0, 6) THEN 'WEEKEND' ELSE 'WEEKDAY' END AS day_type
FROM coord_trips
WHERE pickup_latitude BETWEEN 40.5 AND 40.9 AND dropoff_latitude BETWEEN 40.5 AND 40.9
  AND pickup_longitude BETWEEN -74.3 AND -73.7 AND dropoff_longitude BETWEEN -74.3 AND -73.7
  AND fare_amount BETWEEN 2.5 AND 100 AND trip_distance BETWEEN 0.1 AND 50
"""


def _cell_sql(col: str) -> str:
    # Round half away from zero on the decimal value, as Spark's round does.
    return f"CAST(round(CAST({col} AS DECIMAL(18, 6)), 2) AS DOUBLE)"


TRIP_CLEANING_SQL = CLEANED_TRIPS_SQL

ZONE_DEMAND_SQL = f"""
SELECT {_cell_sql('pickup_lat')} AS lat_bucket, {_cell_sql('pickup_lon')} AS lon_bucket,
       pickup_hour, pickup_dow, pickup_month, count(*) AS trip_count
FROM ({CLEANED_TRIPS_SQL}) t GROUP BY ALL
"""

OD_MATRIX_SQL = f"""
SELECT {_cell_sql('pickup_lat')} AS origin_lat, {_cell_sql('pickup_lon')} AS origin_lon,
       {_cell_sql('dropoff_lat')} AS dest_lat, {_cell_sql('dropoff_lon')} AS dest_lon,
       count(*) AS trip_volume
FROM ({CLEANED_TRIPS_SQL}) t GROUP BY ALL HAVING count(*) >= 20
"""

DEMAND_HEATMAP_SQL = f"""
WITH c AS (
  SELECT time_period AS period, {_cell_sql('pickup_lat')} AS lat, {_cell_sql('pickup_lon')} AS lon,
         count(*) AS trips
  FROM ({CLEANED_TRIPS_SQL}) t GROUP BY ALL HAVING count(*) >= 10)
SELECT period,
       CAST(row_number() OVER (PARTITION BY period ORDER BY trips DESC, lat, lon) AS INTEGER) AS position,
       lat, lon, trips, max(trips) OVER (PARTITION BY period) AS max_trips
FROM c
"""

PERIOD_SHARE_SQL = f"""
SELECT time_period AS period, count(*) AS trips,
       count(*) / sum(count(*)) OVER () AS share
FROM ({CLEANED_TRIPS_SQL}) t GROUP BY 1
"""

HOURLY_VOLUME_SQL = f"""
SELECT pickup_hour, count(*) AS trips FROM ({CLEANED_TRIPS_SQL}) t GROUP BY 1
"""

WEEKDAY_VOLUME_SQL = f"""
SELECT pickup_dow, ['Sun','Mon','Tue','Wed','Thu','Fri','Sat'][pickup_dow] AS day, count(*) AS trips
FROM ({CLEANED_TRIPS_SQL}) t GROUP BY 1, 2
"""

MONTHLY_VOLUME_SQL = f"""
SELECT pickup_month, count(*) AS trips FROM ({CLEANED_TRIPS_SQL}) t GROUP BY 1
"""

DISTANCE_HISTOGRAM_SQL = f"""
WITH t AS ({CLEANED_TRIPS_SQL}),
r AS (SELECT min(trip_distance) AS lo, max(trip_distance) AS hi,
             (max(trip_distance) - min(trip_distance)) / 50 AS w FROM t),
b AS (SELECT CASE WHEN r.w = 0 THEN 0
                  ELSE least(CAST(floor((t.trip_distance - r.lo) / r.w) AS INTEGER), 49) END AS bin
      FROM t, r)
SELECT CAST(g.bin AS INTEGER) AS bin, r.lo + g.bin * r.w AS lower, r.lo + (g.bin + 1) * r.w AS upper,
       count(b.bin) AS trips
FROM range(50) g(bin) CROSS JOIN r LEFT JOIN b ON b.bin = g.bin
GROUP BY g.bin, r.lo, r.w
"""

TRIP_VALIDATION_SQL = """
WITH f AS (
  SELECT NOT coalesce(pickup_latitude BETWEEN 40.5 AND 40.9 AND pickup_longitude BETWEEN -74.3 AND -73.7, false) AS pickup_bounds,
         NOT coalesce(dropoff_latitude BETWEEN 40.5 AND 40.9 AND dropoff_longitude BETWEEN -74.3 AND -73.7, false) AS dropoff_bounds,
         NOT coalesce(fare_amount BETWEEN 2.5 AND 100, false) AS fare,
         NOT coalesce(trip_distance BETWEEN 0.1 AND 50, false) AS distance
  FROM coord_trips),
s AS (SELECT count(*) AS total,
             count(*) FILTER (WHERE pickup_bounds) AS pickup_bounds,
             count(*) FILTER (WHERE dropoff_bounds) AS dropoff_bounds,
             count(*) FILTER (WHERE fare) AS fare,
             count(*) FILTER (WHERE distance) AS distance,
             count(*) FILTER (WHERE NOT (pickup_bounds OR dropoff_bounds OR fare OR distance)) AS kept
      FROM f),
d AS (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM coord_trips))
SELECT c.check_name, c.failing, s.total FROM s, d,
LATERAL (VALUES ('pickup_bounds', s.pickup_bounds), ('dropoff_bounds', s.dropoff_bounds),
                ('fare', s.fare), ('distance', s.distance), ('kept', s.kept),
                ('repeated', s.total - d.n)) c(check_name, failing)
"""

EDA_OVERVIEW_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, time_period) AS INTEGER) AS rank,
       time_period, count(*) AS trips,
       CAST(round(CAST(avg(trip_distance) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS avg_dist,
       CAST(round(CAST(avg(fare_amount) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS avg_fare,
       CAST(round(CAST(stddev_samp(fare_amount) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS fare_std
FROM ({CLEANED_TRIPS_SQL}) t GROUP BY time_period
"""

_PROFILE_COLUMNS = ["pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude",
                    "trip_distance", "fare_amount", "passenger_count", "pickup_hour", "pickup_dow"]

TRIP_PROFILE_SQL = f"""
WITH t AS (
  SELECT pickup_lon AS pickup_longitude, pickup_lat AS pickup_latitude,
         dropoff_lon AS dropoff_longitude, dropoff_lat AS dropoff_latitude,
         trip_distance, fare_amount, passenger_count, pickup_hour, pickup_dow
  FROM ({CLEANED_TRIPS_SQL}) c),
u AS (UNPIVOT (SELECT {', '.join(f'CAST({c} AS DOUBLE) AS {c}' for c in _PROFILE_COLUMNS)} FROM t)
      ON {', '.join(_PROFILE_COLUMNS)} INTO NAME column_name VALUE v)
SELECT column_name, count(v) AS count, avg(v) AS mean,
       CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75,
       max(v) AS max
FROM u GROUP BY column_name
"""

STANDARDIZE_PICKUPS_SQL = f"""
WITH t AS ({CLEANED_TRIPS_SQL}),
s AS (SELECT time_period, avg(pickup_lat) AS mlat, stddev_samp(pickup_lat) AS slat,
             avg(pickup_lon) AS mlon, stddev_samp(pickup_lon) AS slon FROM t GROUP BY 1)
SELECT t.trip_id, t.time_period, t.pickup_lat, t.pickup_lon,
       CASE WHEN s.slat IS NULL OR s.slat = 0 THEN 0 ELSE (t.pickup_lat - s.mlat) / s.slat END AS z_lat,
       CASE WHEN s.slon IS NULL OR s.slon = 0 THEN 0 ELSE (t.pickup_lon - s.mlon) / s.slon END AS z_lon
FROM t JOIN s USING (time_period)
"""


# --- jobs ---

def trip_cleaning_job(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Clean the raw trips, label calendar parts, period and day type, and write both tables.

    Writes `cleaned_trips` and `trips_with_period` (partitioned by
    time_period so per-period readers prune partitions) and logs the loaded
    row count. Returns the cleaned table as written.
    """
    ws = ensure_workspace(spark, workspace)
    raw = read_table(spark, data_dir, "coord_trips", RAW_TRIP_COLUMNS)
    sinks.report_count(raw, "coord_trips loaded")
    cleaned = sinks.materialize_table(cleaning.cleaned_trips(raw), ws, "cleaned_trips")
    sinks.materialize_table(cleaned, ws, "trips_with_period", partition_by=["time_period"])
    return cleaned


def zone_demand(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Demand table: cleaned trips per pickup cell, hour, weekday and month; written as a table."""
    ws = ensure_workspace(spark, workspace)
    return sinks.materialize_table(grid.zone_demand(load_cleaned_trips(spark, data_dir)), ws, "zone_demand")


def od_matrix(spark: SparkSession, data_dir: str, min_trips: int = 20,
              workspace: Workspace | None = None) -> DataFrame:
    """Origin-destination cell flows with at least `min_trips`; written as a table."""
    ws = ensure_workspace(spark, workspace)
    return sinks.materialize_table(grid.od_matrix(load_cleaned_trips(spark, data_dir), min_trips),
                                   ws, "od_matrix")


def demand_heatmap(spark: SparkSession, data_dir: str, min_trips: int = 10,
                   workspace: Workspace | None = None) -> DataFrame:
    """Heat-map cells per period with the period's max; one JSON layer per period is written."""
    ws = ensure_workspace(spark, workspace)
    heat = sinks.materialize_table(grid.demand_heatmap(load_cleaned_trips(spark, data_dir), min_trips),
                                   ws, "demand_heatmap")
    sinks.write_json_documents(grid.heat_layers(heat), ws, "heat_layers", partition_by=["period"])
    return heat


def period_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.period_share(load_cleaned_trips(spark, data_dir))


def period_share_in_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shares of `period_share` as an analyst writes them: SQL text that calls the session's period function."""
    period = register_period_function(spark)
    return spark.sql(f"""
        SELECT period, count(*) AS trips, count(*) / sum(count(*)) OVER () AS share
        FROM (SELECT {period}(hour(pickup_datetime)) AS period FROM {{trips}})
        GROUP BY period ORDER BY period""", trips=load_cleaned_trips(spark, data_dir))


def hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.hourly_volume(load_cleaned_trips(spark, data_dir))


def weekday_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.weekday_volume(load_cleaned_trips(spark, data_dir))


def monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.monthly_volume(load_cleaned_trips(spark, data_dir))


def distance_histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    return profile.distance_histogram(load_cleaned_trips(spark, data_dir), "trip_distance", bins)


def trip_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cleaning check, the raw rows failing it; rows kept; exact repeated rows."""
    return cleaning.validation_report(read_table(spark, data_dir, "coord_trips"))


def trip_profile_job(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Summary statistics of each numeric column of cleaned trips.

    Also writes pickups per hour and the 50-bin distance histogram.
    """
    ws = ensure_workspace(spark, workspace)
    trips = load_cleaned_trips(spark, data_dir).select(
        F.col("pickup_lon").alias("pickup_longitude"), F.col("pickup_lat").alias("pickup_latitude"),
        F.col("dropoff_lon").alias("dropoff_longitude"), F.col("dropoff_lat").alias("dropoff_latitude"),
        "trip_distance", "fare_amount", "passenger_count", "pickup_hour", "pickup_dow")
    sinks.materialize_table(profile.hourly_volume(trips), ws, "hourly_volume")
    sinks.materialize_table(profile.distance_histogram(trips), ws, "distance_histogram")
    return profile.describe_trips(trips, _PROFILE_COLUMNS)


def eda_overview_job(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Per-period overview, busiest first; also writes hourly, weekday and monthly
    volumes and a pickup sample of at most 100,000 trips at rate 0.001."""
    ws = ensure_workspace(spark, workspace)
    trips = load_cleaned_trips(spark, data_dir)
    counts = ws.save(profile.calendar_counts(trips), "calendar_counts")
    by = lambda part, *columns: counts.where(F.col("part") == part).select(part, *columns, "trips").orderBy(part)
    sinks.materialize_table(by("pickup_hour"), ws, "hourly_volume")
    sinks.materialize_table(by("pickup_dow", day_name("pickup_dow").alias("day")), ws, "weekday_volume")
    sinks.materialize_table(by("pickup_month"), ws, "monthly_volume")
    sample = sampling.bernoulli_sample(trips.select("trip_id", "time_period", "pickup_lat", "pickup_lon",
                                                    "pickup_datetime", "trip_distance", "fare_amount"),
                                       fraction=0.001, cap=100_000)
    sinks.materialize_table(sample, ws, "pickup_sample")
    return profile.period_summary(trips)


def approx_trip_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    trips = load_cleaned_trips(spark, data_dir)
    return profile.approx_quartiles(trips, ["trip_distance", "fare_amount", "passenger_count"])


def sample_trips_by_period(spark: SparkSession, data_dir: str, fraction: float = 0.0005,
                           cap: int = 8000) -> DataFrame:
    """Repeatable Bernoulli pickup sample per period, at most `cap` trips per period."""
    trips = load_cleaned_trips(spark, data_dir).select("trip_id", "time_period", "pickup_lat", "pickup_lon",
                                                       "pickup_datetime", "dropoff_datetime",
                                                       "trip_distance", "fare_amount")
    sample = sampling.bernoulli_sample(trips, fraction=fraction, cap=cap, by="time_period")
    return sample.select("trip_id", "time_period", "pickup_lat", "pickup_lon")


def standardize_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    from zonewise.operators import kmeans
    trips = load_cleaned_trips(spark, data_dir).select("trip_id", "time_period", "pickup_lat", "pickup_lon")
    return kmeans.standardize(trips, ["pickup_lat", "pickup_lon"], ["z_lat", "z_lon"], by="time_period")
