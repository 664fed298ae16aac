"""How far the nearest free cab is from a pickup, beside the nearest zone centre that stands in for it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewise.functions.calendar import period_of_hour
from zonewise.operators import dispatch
from zonewise.operators.free_cabs import nearest_free_cab
from zonewise.plans.eras import _haversine_sql
from zonewise.plans.routing import LABELED_TRIPS_SQL, load_trip_centres
from zonewise.plans.trips import CLEANED_TRIPS_SQL, load_cleaned_trips
from zonewise.session import Workspace, ensure_workspace

# The same result stated as DuckDB SQL, comparing every pickup with every cab (used by the tests).
FREE_CAB_DISTANCE_SQL = f"""
WITH t AS ({CLEANED_TRIPS_SQL}),
p AS (SELECT pickup_lat, pickup_lon, pickup_datetime, any_value(time_period) AS period, count(*) AS trips FROM t GROUP BY 1, 2, 3),
near AS (
    SELECT p.pickup_lat, p.pickup_lon, p.pickup_datetime,
           min({_haversine_sql('p.pickup_lat', 'p.pickup_lon', 'c.dropoff_lat', 'c.dropoff_lon')}) AS cab_km
    FROM p JOIN t c ON c.dropoff_datetime > c.pickup_datetime AND c.dropoff_datetime <= p.pickup_datetime
        AND c.dropoff_datetime >= p.pickup_datetime - INTERVAL 15 MINUTE
    GROUP BY 1, 2, 3),
zone AS (SELECT pickup_lat, pickup_lon, time_period AS period, any_value(km) AS km FROM ({LABELED_TRIPS_SQL}) l GROUP BY 1, 2, 3)
SELECT p.period, CAST(sum(p.trips) AS BIGINT) AS n,
       CAST(coalesce(sum(p.trips) FILTER (WHERE cab_km IS NOT NULL), 0) AS BIGINT) AS with_cab,
       sum(cab_km * p.trips) / sum(p.trips) FILTER (WHERE cab_km IS NOT NULL) AS cab_km,
       sum(km * p.trips) FILTER (WHERE cab_km IS NOT NULL) / sum(p.trips) FILTER (WHERE cab_km IS NOT NULL) AS zone_km
FROM p LEFT JOIN near USING (pickup_lat, pickup_lon, pickup_datetime)
JOIN zone ON zone.pickup_lat = p.pickup_lat AND zone.pickup_lon = p.pickup_lon AND zone.period = p.period
GROUP BY p.period
"""


def free_cab_distance_job(spark: SparkSession, data_dir: str, minutes: int = 15, workspace: Workspace | None = None) -> DataFrame:
    """Per period: trips, trips with a free cab, and mean km from these to the cab and to the period's nearest zone centre.

    A cab is free for `minutes` after each trip. Where `zone_km` is far from
    `cab_km`, zone centres say little about how long a passenger waits.
    """
    trips = load_cleaned_trips(spark, data_dir).select("pickup_lat", "pickup_lon", "pickup_datetime",
                                                       "dropoff_lat", "dropoff_lon", "dropoff_datetime")
    ws = ensure_workspace(spark, workspace)
    pickups = ws.save(nearest_free_cab(trips, ws, minutes), "nearest_free_cabs")
    pickups = pickups.withColumn("time_period", period_of_hour(F.hour("pickup_datetime")))
    near = dispatch.label_nearest(pickups, load_trip_centres(spark, data_dir))
    served = F.when(F.col("cab_km").isNotNull(), F.col("trips"))
    return near.groupBy(F.col("time_period").alias("period")).agg(
        F.sum("trips").alias("n"), F.coalesce(F.sum(served), F.lit(0)).alias("with_cab"),
        (F.sum(F.col("cab_km") * served) / F.sum(served)).alias("cab_km"),
        (F.sum(F.col("km") * served) / F.sum(served)).alias("zone_km"))
