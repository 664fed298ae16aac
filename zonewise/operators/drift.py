"""Distances between saved centre sets: all pairs, zone drift, drift matrix, largest drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonewise.functions.calendar import PERIODS, period_order
from zonewise.functions.geo import haversine_km
from zonewise.operators.nearest import centre_arrays, mean_nearest_km


def centroid_distances(centres: DataFrame, by: str = "set_name") -> DataFrame:
    """Every ordered pair of centres of the same set, with their haversine km.

    An equi-join on the set key: a set of k centres per period yields its
    (4k)^2 pairs, which is the output itself; sets never pair with each other.
    """
    a = centres.select(by, F.col("period").alias("period_a"), F.col("cluster_id").alias("cluster_a"),
                       F.col("centroid_lat").alias("lat_a"), F.col("centroid_lon").alias("lon_a"))
    b = centres.select(by, F.col("period").alias("period_b"), F.col("cluster_id").alias("cluster_b"),
                       F.col("centroid_lat").alias("lat_b"), F.col("centroid_lon").alias("lon_b"))
    return a.join(b, by).select(by, "period_a", "cluster_a", "period_b", "cluster_b",
                                haversine_km("lat_a", "lon_a", "lat_b", "lon_b").alias("km"))


def zone_drift(centres: DataFrame, by: str = "set_name") -> DataFrame:
    """Symmetric mean nearest-centre km between the period sets of each zone set.

    Each (set, period) is one array row; the period arrays of a set are
    paired on the set key (at most 16 pairs a set) and both directed means
    of the least distance are taken inside the row. Unweighted; repeated
    centres count each time; a period paired with itself gives 0.
    """
    arr = centre_arrays(centres, [by, "period"])
    a = arr.select(by, F.col("period").alias("period_a"), F.col("centres").alias("ca"))
    b = arr.select(by, F.col("period").alias("period_b"), F.col("centres").alias("cb"))
    pairs = a.join(b, by)
    drift = F.when(F.col("period_a") == F.col("period_b"), F.lit(0.0)).otherwise(
        0.5 * (mean_nearest_km("ca", "cb") + mean_nearest_km("cb", "ca")))
    return pairs.select(by, "period_a", "period_b", drift.alias("drift_km"))


def drift_matrix(drift: DataFrame, set_names: DataFrame, by: str = "set_name") -> DataFrame:
    """Square period x period table per set; null where either period has no centres."""
    wide = drift.groupBy(by, "period_a").pivot("period_b", PERIODS).agg(F.first("drift_km"))
    scaffold = set_names.select(by).distinct().select(
        by, F.explode(F.array(*[F.lit(p) for p in PERIODS])).alias("period_a"))
    return (scaffold.join(wide, [by, "period_a"], "left")
            .select(by, "period_a", *PERIODS)
            .orderBy(by, period_order("period_a")))


def max_drift_pair(drift: DataFrame, by: str = "set_name") -> DataFrame:
    """Per set, the unordered pair of different periods with the largest drift.

    Ties go to the pair first in period order; `pairs` counts the pairs.
    """
    und = (drift.withColumn("oa", period_order("period_a")).withColumn("ob", period_order("period_b"))
           .where(F.col("oa") < F.col("ob")))
    w = Window.partitionBy(by).orderBy(F.col("drift_km").desc(), "oa", "ob")
    return (und.withColumn("rn", F.row_number().over(w))
            .withColumn("pairs", F.count(F.lit(1)).over(Window.partitionBy(by)).cast("int"))
            .where(F.col("rn") == 1)
            .select(by, "period_a", "period_b", "drift_km", "pairs"))


def flag_max_pair(drift: DataFrame, by: str = "set_name") -> DataFrame:
    """Mark both orders of each set's largest-drift pair of different periods with is_max."""
    best = max_drift_pair(drift, by).select(by, F.col("period_a").alias("_a"), F.col("period_b").alias("_b"))
    j = drift.join(best, by, "left")
    is_max = (((F.col("period_a") == F.col("_a")) & (F.col("period_b") == F.col("_b")))
              | ((F.col("period_a") == F.col("_b")) & (F.col("period_b") == F.col("_a"))))
    return j.withColumn("is_max", F.coalesce(is_max, F.lit(False))).drop("_a", "_b")
