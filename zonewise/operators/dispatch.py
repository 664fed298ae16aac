"""Dispatch distance of trips to period-specific zones versus the static baseline zones."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonewise.functions.calendar import BASELINE_PERIOD
from zonewise.operators.nearest import collect_centre_sets, nearest_udf

SHIPPED_CENTRES = 100_000


def label_nearest(trips: DataFrame, centres: DataFrame, period: str = "time_period",
                  lat: str = "pickup_lat", lon: str = "pickup_lon",
                  baseline: str = BASELINE_PERIOD) -> DataFrame:
    """Add the nearest centre of the trip's own period and of the baseline period.

    `centres` is one centre set per period (period, cluster_id, centroid_lat,
    centroid_lon). Adds cluster_id, km, static_cluster_id, static_km; a
    period without a set gets nulls. Both lookups are evaluated in the same
    pass over the trips by one vectorised search (see `zonewise.operators.nearest`).
    """

    def search(sets: dict[tuple, list[tuple]]) -> Column:
        by_period = {k[0]: v for k, v in sets.items()}
        return nearest_udf(by_period, by_period.get(baseline))(F.col(period), F.col(lat), F.col(lon))

    sets = collect_centre_sets(centres, ["period"], max_centres=SHIPPED_CENTRES)
    if sets is not None:
        return trips.withColumn("_near", search(sets)).select(*trips.columns, "_near.*")

    # More centres than one function should carry: search them part by part
    # in the same pass and keep the nearest, the lowest id on ties.
    total = centres.count()
    parts = math.ceil(total / SHIPPED_CENTRES)
    part = F.pmod(F.xxhash64("period", "cluster_id"), F.lit(parts))
    found = [search(collect_centre_sets(centres.where(part == i), ["period"], max_centres=total)) for i in range(parts)]

    def nearest(km: str, cluster_id: str) -> Column:
        some = F.filter("_near", lambda n: n[km].isNotNull())
        return F.array_min(F.transform(some, lambda n: F.struct(n[km].alias("km"), n[cluster_id].alias("id"))))

    near = trips.withColumn("_near", F.array(*found)).withColumns(
        {"_own": nearest("km", "cluster_id"), "_static": nearest("static_km", "static_cluster_id")})
    return near.select(*trips.columns, F.col("_own.id").alias("cluster_id"), "_own.km",
                       F.col("_static.id").alias("static_cluster_id"), F.col("_static.km").alias("static_km"))


def gain_pct(static_km, adaptive_km):
    """(static - adaptive) / static x 100, 0 when static is 0 (no division by zero)."""
    s = F.col(static_km) if isinstance(static_km, str) else static_km
    a = F.col(adaptive_km) if isinstance(adaptive_km, str) else adaptive_km
    return F.when(s == 0, F.lit(0.0)).otherwise((s - a) / s * 100)


def dispatch_gain(labeled: DataFrame, period: str = "time_period") -> DataFrame:
    """Per period with a set: trips, mean adaptive km, mean static km and the reduction in %.

    One map-side combined aggregate over the labelled trips; only periods
    whose own set and the baseline set exist are reported.
    """
    # Nulls are left to the aggregates: as a filter, they would be pushed
    # below the nearest-centre search and run it twice.
    both = F.col("km").isNotNull() & F.col("static_km").isNotNull()
    agg = labeled.groupBy(period).agg(
        F.count_if(both).alias("n"), F.avg(F.when(both, F.col("km"))).alias("adaptive_km"),
        F.avg(F.when(both, F.col("static_km"))).alias("static_km")).where("n > 0")
    return agg.select(F.col(period).alias("period"), "n", "adaptive_km", "static_km",
                      gain_pct("static_km", "adaptive_km").alias("reduction_pct"))


def headline_gain(gains: DataFrame, baseline: str = BASELINE_PERIOD) -> DataFrame:
    """Plain mean gain over the non-baseline periods (the baseline's 0 is left out)."""
    rest = gains.where(F.col("period") != baseline)
    return rest.agg(F.lit(baseline).alias("static_baseline"),
                    F.count(F.lit(1)).cast("int").alias("periods"),
                    F.avg("reduction_pct").alias("headline_gain_pct"))


def cluster_stats(labeled: DataFrame, period: str = "time_period") -> DataFrame:
    """Per period and assigned centre: members, mean distance and fare, member mean position."""
    return (labeled.groupBy(F.col(period).alias("period"), "cluster_id")
            .agg(F.count("cluster_id").alias("trip_count"),
                 F.avg("trip_distance").alias("avg_distance"), F.avg("fare_amount").alias("avg_fare"),
                 F.avg("pickup_lat").alias("centroid_lat"), F.avg("pickup_lon").alias("centroid_lon"))
            .where("trip_count > 0"))  # not a filter on cluster_id, which would repeat the search
