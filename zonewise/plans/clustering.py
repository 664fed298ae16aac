"""Zone fitting jobs: per-period trip zones, k sweep, resumable fits and era zones."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonewise.functions import geo
from zonewise.functions.calendar import PERIODS
from zonewise.operators import dispatch, drift, eras as era_ops, kmeans, sampling
from zonewise.plans.eras import load_era_zone_period
from zonewise.plans.routing import TRIP_SET, centroid_documents, load_trip_centres
from zonewise.plans.trips import load_cleaned_trips
from zonewise.session import Workspace, ensure_workspace
from zonewise.sources import sinks

TRIP_K = 20
TRIP_ITER = 30
SWEEP_KS = [10, 15, 20, 25]
SWEEP_ITER = 15
ERA_K = 20
ERA_RESTARTS = 6
ERA_ITER = 80
# Saved zones as a restart finds them.
ZONE_SETS = (T.StructType().add("period", "string").add("k", "integer").add("cluster_id", "integer")
             .add("centroid_lat", "double").add("centroid_lon", "double").add("trip_count", "long"))


def standardized_trips(spark: SparkSession, data_dir: str, ws: Workspace, periods=PERIODS) -> DataFrame:
    """Cleaned trips of `periods` with per-period z-scored pickups, written by period as each fit reads one period."""
    trips = load_cleaned_trips(spark, data_dir).where(F.col("time_period").isin(list(periods))).select(
        "trip_id", "time_period", "pickup_lat", "pickup_lon", "trip_distance", "fare_amount")
    scaled = kmeans.standardize(trips, ["pickup_lat", "pickup_lon"], ["z_lat", "z_lon"], by="time_period")
    return sinks.materialize_table(scaled, ws, "standardized_trips", partition_by=["time_period"])


def fit_trip_zones(z: DataFrame, k: int, max_iter: int, periods=PERIODS):
    """Per-period k-means in z-space; returns (models, labelled trips, member-mean centres)."""
    models = kmeans.fit_group_kmeans(z, "time_period", list(periods), "z_lat", "z_lon", k, max_iter)
    labeled = kmeans.label_with_models(z, models, "time_period", "z_lat", "z_lon")
    centres = (kmeans.member_centres(labeled, "time_period", "pickup_lat", "pickup_lon")
               .withColumnRenamed("time_period", "period"))
    return models, labeled, centres


def temporal_zone_job(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Fit 20 zones per period on standardized pickups and score them against the AM_PEAK zones.

    Writes per-period cluster stats, a 5% labelled trip sample (by period),
    one centre document per period and the routing summary; returns the
    dispatch gain per period.
    """
    ws = ensure_workspace(spark, workspace)
    z = standardized_trips(spark, data_dir, ws)
    _, labeled, _ = fit_trip_zones(z, TRIP_K, TRIP_ITER)
    stats = sinks.materialize_table(dispatch.cluster_stats(labeled), ws, "temporal_cluster_stats",
                                    partition_by=["period"])
    sample = sampling.bernoulli_sample(
        labeled.select("trip_id", "pickup_lat", "pickup_lon", "trip_distance", "fare_amount", "time_period",
                       "cluster_id"), fraction=0.05, seed=5)
    sinks.materialize_table(sample, ws, "temporal_labeled_sample", partition_by=["time_period"])
    centres = stats.select("period", "cluster_id", "centroid_lat", "centroid_lon", "trip_count",
                           F.lit(TRIP_K).alias("k"), F.lit(TRIP_SET).alias("set_name"))
    sinks.write_json_documents(centroid_documents(centres), ws, "temporal_centroid_documents",
                               partition_by=["set_name", "period"])
    trips = z.select("trip_id", "time_period", "pickup_lat", "pickup_lon")
    gains = sinks.materialize_table(dispatch.dispatch_gain(dispatch.label_nearest(trips, centres)),
                                    ws, "temporal_dispatch_gain")
    return gains


def k_sweep(spark: SparkSession, data_dir: str, ks=SWEEP_KS, workspace: Workspace | None = None) -> DataFrame:
    """Per period and k: exact silhouette (z-space) and within-cluster cost; best k marked.

    The best k has the highest silhouette, the lower k on ties.
    """
    ws = ensure_workspace(spark, workspace)
    z = standardized_trips(spark, data_dir, ws)
    rows = None
    for k in ks:
        models, labeled, _ = fit_trip_zones(z, k, SWEEP_ITER)
        # Three passes read the labels, so the models are applied once and the labels saved.
        labeled = ws.save(labeled.select("time_period", "cluster_id", "z_lat", "z_lon"), f"labeled_trips_{k}")
        sil = kmeans.silhouette(labeled, "time_period", "cluster_id", "z_lat", "z_lon")
        cost = kmeans.within_cost(labeled, models, "time_period", "z_lat", "z_lon")
        part = sil.join(cost, "time_period").select(
            F.col("time_period").alias("period"), F.lit(k).alias("k"), "silhouette", "wssse")
        rows = part if rows is None else rows.unionByName(part)
    w = Window.partitionBy("period").orderBy(F.col("silhouette").desc_nulls_last(), "k")
    return rows.withColumn("is_best", F.row_number().over(w) == 1).orderBy("period", "k")


def silhouette_summary_document(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Per period the silhouette and cost of every k of the sweep, and the best k.

    Also written as one JSON document with a map from period to its results.
    """
    ws = ensure_workspace(spark, workspace)
    swept = k_sweep(spark, data_dir, workspace=ws)
    rows = sinks.materialize_table(swept.groupBy("period").agg(
        F.max(F.when(F.col("is_best"), F.col("k"))).alias("best_k"),
        F.sort_array(F.collect_list(F.struct("k", "silhouette", "wssse"))).alias("results")), ws, "silhouette_summary")
    document = rows.agg(F.map_from_entries(F.collect_list(F.struct("period", F.struct("best_k", "results")))).alias("periods"))
    sinks.write_json_documents(document, ws, "silhouette_summary_json")
    return rows


def periods_to_refit(saved: DataFrame, k: int | None = TRIP_K, periods=PERIODS) -> list[str]:
    """Periods without a saved centre set of `k` zones (of any number when `k` is None)."""
    saved_k = {r["period"]: r["k"] for r in saved.groupBy("period").agg(F.first("k").alias("k")).collect()}
    return [p for p in periods if p not in saved_k or (k is not None and saved_k[p] != k)]


def resume_temporal_zones(spark: SparkSession, data_dir: str, k: int | None = TRIP_K,
                          workspace: Workspace | None = None, saved: DataFrame | None = None) -> DataFrame:
    """Restart the per-period trip-zone fit: reuse saved sets with the target k, refit the rest.

    The saved sets become the run's table `trip_zone_sets`, one partition per
    period. Each refit replaces its own partition and writes its cluster stats
    as soon as it is done, so a run that stopped goes on from there when it is
    started again in the same workspace. Trips are read only for periods that
    need a refit. A period with fewer distinct pickups than k gets one zone
    for each.
    """
    ws = ensure_workspace(spark, workspace)
    if ws.has("trip_zone_sets"):
        sets = spark.read.schema(ZONE_SETS).parquet(ws.table_path("trip_zone_sets")).select(*ZONE_SETS.names)
    else:
        saved = saved if saved is not None else load_trip_centres(spark, data_dir)
        saved = saved.where(F.col("period").isin(list(PERIODS))).select(*(F.col(f.name).cast(f.dataType) for f in ZONE_SETS))
        sets = sinks.materialize_table(saved, ws, "trip_zone_sets", partition_by=["period"])
    refit = periods_to_refit(sets, k)
    target = k if k is not None else TRIP_K
    trips = standardized_trips(spark, data_dir, ws, refit) if refit else None
    for period in refit:
        _, labeled, _ = fit_trip_zones(trips, target, TRIP_ITER, [period])
        stats = sinks.replace_partitions(dispatch.cluster_stats(labeled), ws, "refit_cluster_stats", ["period"])
        fitted = stats.where(F.col("period") == period).withColumn("k", F.lit(target))
        sets = sinks.replace_partitions(fitted.select(*ZONE_SETS.names), ws, "trip_zone_sets", ["period"])
    return sets.withColumn("reused", ~F.col("period").isin(refit) if refit else F.lit(True))


def holdout_zones(trips: DataFrame, cut: str, ws: Workspace, k: int = TRIP_K) -> DataFrame:
    """Zones fitted per period on the cleaned trips before `cut`, and the dispatch distance of the others to them.

    Means and deviations for the fit come from the earlier trips too, so later
    ones have no part in the zones. A period needs trips on both sides.
    """
    before = F.col("pickup_datetime") < F.lit(cut).cast("timestamp_ntz")
    trips = trips.select("pickup_datetime", "time_period", "pickup_lat", "pickup_lon")
    earlier = kmeans.standardize(trips.where(before), ["pickup_lat", "pickup_lon"], ["z_lat", "z_lon"], by="time_period")
    earlier = sinks.materialize_table(earlier, ws, "earlier_trips", partition_by=["time_period"])
    periods = [r[0] for r in earlier.select("time_period").distinct().collect()]
    if periods:
        _, _, centres = fit_trip_zones(earlier, k, TRIP_ITER, periods)
    else:
        centres = trips.sparkSession.createDataFrame(
            [], "period string, cluster_id int, centroid_lat double, centroid_lon double, trip_count long")
    centres = sinks.materialize_table(centres, ws, "earlier_zones")
    fitted = centres.groupBy("period").agg(
        F.sum("trip_count").alias("n_fit"),
        F.collect_list(F.struct(F.col("centroid_lat").alias("lat"), F.col("centroid_lon").alias("lon"))).alias("centres"))
    scored = dispatch.label_nearest(trips.where(~before), centres).groupBy(F.col("time_period").alias("period")).agg(
        F.count(F.lit(1)).alias("n_scored"), F.avg("km").alias("adaptive_km"), F.avg("static_km").alias("static_km"))
    return fitted.join(scored, "period").select(
        "period", "n_fit", "n_scored", "centres", "adaptive_km", "static_km",
        dispatch.gain_pct("static_km", "adaptive_km").alias("reduction_pct"))


def holdout_zone_job(spark: SparkSession, data_dir: str, cut: str = "2015-07-01 00:00:00",
                     workspace: Workspace | None = None) -> DataFrame:
    """Do zones that were fitted on past trips still serve later ones: distance and gain per period on trips since `cut`."""
    ws = ensure_workspace(spark, workspace)
    return sinks.materialize_table(holdout_zones(load_cleaned_trips(spark, data_dir), cut, ws), ws, "holdout_zones")


def era_points(ezp: DataFrame) -> DataFrame:
    """Zone centroids per scope, era and period on the planar km grid, weighted by trips."""
    rows = era_ops.scoped(ezp)
    return rows.select("scope", "era", "period", "zone_id", geo.project_x_km("lon").alias("x"),
                       geo.project_y_km("lat").alias("y"), F.col("trips").cast("double").alias("w"))


def fit_era_zones(ezp: DataFrame, k: int = ERA_K, restarts: int = ERA_RESTARTS, max_iter: int = ERA_ITER,
                  scopes: list[str] = era_ops.SCOPES) -> DataFrame:
    """Trip-weighted zones per scope, era and period: (scope, set_name, period, k, cluster_id, lat, lon, trips)."""
    fitted = kmeans.weighted_kmeans(era_points(ezp).where(F.col("scope").isin(scopes)), ["scope", "era", "period"], k, restarts, max_iter)
    sizes = fitted.groupBy("scope", "era", "period").agg(F.count(F.lit(1)).cast("int").alias("k"))
    return fitted.join(sizes, ["scope", "era", "period"]).select(
        "scope", F.col("era").alias("set_name"), "period", "k", F.col("cluster_id").cast("int"),
        geo.unproject_lat("cy").alias("centroid_lat"), geo.unproject_lon("cx").alias("centroid_lon"),
        F.round("w").cast("bigint").alias("trip_count"))


def fitted_era_metrics(spark: SparkSession, data_dir: str, ws: Workspace) -> tuple[DataFrame, DataFrame]:
    """Fitted zones per scope, era and period, and the metrics on them; both are written."""
    ezp = sinks.materialize_table(load_era_zone_period(spark, data_dir), ws, "era_zone_period")
    centres = sinks.materialize_table(fit_era_zones(ezp), ws, "era_zone_sets")
    return centres, sinks.materialize_table(era_ops.era_metrics(ezp, centres), ws, "era_cluster_metrics")


def era_cluster_job(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Fit era zones per scope, era and period, then measure drift, dispatch gain and dispersion.

    Writes the fitted centre documents, the per-period metrics and the
    summary document; returns the per-period metrics with fitted zones.
    """
    ws = ensure_workspace(spark, workspace)
    centres, metrics = fitted_era_metrics(spark, data_dir, ws)
    docs = centroid_documents(centres.withColumn("set_name", F.concat_ws(":", "scope", "set_name")))
    sinks.write_json_documents(docs, ws, "era_centroid_documents")
    keyed = centres.withColumn("set_name", F.concat_ws(":", "scope", "set_name"))
    d = drift.zone_drift(keyed).withColumn("scope", F.split("set_name", ":")[0]) \
        .withColumn("era", F.split("set_name", ":")[1])
    pair = (d.where(F.array_position(F.array(*[F.lit(p) for p in PERIODS]), F.col("period_a"))
                    < F.array_position(F.array(*[F.lit(p) for p in PERIODS]), F.col("period_b")))
            .groupBy("scope", "era").agg(F.avg("drift_km").alias("avg_drift_km")))
    summary = (metrics.groupBy("scope", "era").agg(
        F.sum("trips").alias("trips"),
        (F.sum(F.col("manhattan_share") * F.col("trips")) / F.sum("trips")).alias("manhattan_share"),
        F.avg("mean_radius_km").alias("mean_radius_km"), F.avg("gain_pct").alias("avg_gain_pct"))
        .join(pair, ["scope", "era"], "left"))
    sinks.write_json_documents(era_ops.nested_document(era_ops.era_metrics_document(summary, metrics)), ws, "era_cluster_summary")
    return metrics


def era_map_documents(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """One map document per era: the fitted zone centres of every period beside the zone points that they serve.

    The documents are also written as JSON, a line per era.
    """
    ws = ensure_workspace(spark, workspace)
    ezp = sinks.materialize_table(load_era_zone_period(spark, data_dir), ws, "era_zone_period")
    centre = F.struct(F.col("centroid_lat").alias("lat"), F.col("centroid_lon").alias("lon"), F.col("trip_count").alias("trips"))
    fitted = fit_era_zones(ezp, scopes=["all"]).groupBy(F.col("set_name").alias("era"), "period").agg(
        F.collect_list(centre).alias("centres"))
    by_period = lambda values: F.map_from_entries(F.collect_list(F.struct("period", values)))
    label = F.create_map(*[F.lit(text) for pair in era_ops.ERA_LABELS.items() for text in pair])[F.col("era")]
    documents = era_ops.map_layers(ezp).join(fitted, ["era", "period"]).groupBy("era").agg(
        by_period("centres").alias("centroids"), by_period("points").alias("zones"))
    documents = sinks.materialize_table(documents.select("era", label.alias("label"), "centroids", "zones"), ws, "era_maps")
    sinks.write_json_documents(documents, ws, "era_maps_json")
    return documents


def coverage_control(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """All-city versus Manhattan-only refits side by side per era and period."""
    _, m = fitted_era_metrics(spark, data_dir, ensure_workspace(spark, workspace))
    return (m.groupBy("era", "period").pivot("scope", ["all", "manhattan"])
            .agg(F.first("gain_pct").alias("gain_pct"), F.first("mean_radius_km").alias("radius_km"),
                 F.first("trips").alias("trips"))
            .orderBy("era", "period"))


def saved_sets_frame(rows: DataFrame, set_name: str = TRIP_SET) -> DataFrame:
    """Resume output shaped as saved centre sets, for a later restart."""
    return rows.select(F.lit(set_name).alias("set_name"), "period", "k", "cluster_id", "centroid_lat",
                       "centroid_lon", "trip_count",
                       F.lit(_dt.datetime(2000, 1, 1)).cast("timestamp_ntz").alias("saved_at"))
