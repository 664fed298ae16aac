"""Fleet-year ("era") comparison on shared zones.

Five feeds are projected to (era, hour, period, zone_id) pickup rows,
counted per era, period and zone *before* the zone dimension is joined, and
then measured: demand concentration, dispersion and weighted dispatch gain
on saved era zone sets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonewise.functions.calendar import BASELINE_PERIOD, PERIODS, period_of_hour, period_order, year_range
from zonewise.functions.geo import haversine_km
from zonewise.operators import zones as zone_ops
from zonewise.operators.dispatch import gain_pct
from zonewise.operators.joins import checked_broadcast
from zonewise.operators.nearest import attach_centres, centre_arrays, nearest_in

ERA_LABELS = {"yellow_2015": "Yellow '15", "green_2015": "Green '15", "yellow_2024": "Yellow '24", "fhvhv_2019": "FHV '19",
              "fhvhv_2024": "FHV '24"}
ERAS = list(ERA_LABELS)
# Eras of the feeds that are cut by year of pickup.
YELLOW_ERAS = {2024: "yellow_2024"}
RIDESHARE_ERAS = {2019: "fhvhv_2019", 2024: "fhvhv_2024"}
MANHATTAN = "Manhattan"
SCOPES = ["all", "manhattan"]

# Named before/after era pairs of the study.
CONTRASTS = [
    ("time_within_yellow", "yellow_2015", "yellow_2024"),
    ("mode_same_year", "yellow_2024", "fhvhv_2024"),
    ("rideshare_trend", "fhvhv_2019", "fhvhv_2024"),
]


def of_years(df: DataFrame, eras: str | dict[int, str], ts: str) -> tuple[DataFrame, Column]:
    """The rows that belong to an era, and the era of each.

    `eras` is one name for all rows, or a name for each calendar year that
    counts. The years are timestamp ranges, so the Parquet scan can skip row groups.
    """
    if isinstance(eras, str):
        return df, F.lit(eras)
    counts, era = F.lit(False), F.lit(None).cast("string")
    for year, name in eras.items():
        counts, era = counts | year_range(ts, year), F.when(year_range(ts, year), name).otherwise(era)
    return df.where(counts), era


def _pickups(df: DataFrame, era: Column, ts: str, zone: Column) -> DataFrame:
    return df.select(era.alias("era"), F.hour(ts).alias("pickup_hour"),
                     period_of_hour(F.hour(ts)).alias("period"), zone.alias("zone_id"))


def normalize_feed(df: DataFrame, eras: str | dict[int, str], ts: str, zone_col: str, text_id: bool = False) -> DataFrame:
    """Project one zone-level feed to (era, pickup_hour, period, zone_id) rows.

    `eras` names the era of all rows, or that of each year to keep. Null zones
    drop; a text id is kept when, trimmed, it is only decimal digits.
    """
    zone = zone_ops.numeric_id(zone_col) if text_id else F.col(zone_col).cast("bigint")
    df, era = of_years(df, eras, ts)
    return _pickups(df, era, ts, zone).where(F.col("zone_id").isNotNull())


def normalize_coordinate_feed(cleaned: DataFrame, zones: DataFrame, era: str = "yellow_2015") -> DataFrame:
    """Cleaned coordinate trips placed in zone polygons, as (era, pickup_hour, period, zone_id)."""
    located = zone_ops.point_in_zone(cleaned.select("pickup_datetime", "pickup_lat", "pickup_lon"),
                                     zones, lon="pickup_lon", lat="pickup_lat")
    return _pickups(located, F.lit(era), "pickup_datetime", F.col("zone_id"))


def union_feeds(feeds: list[DataFrame]) -> DataFrame:
    out = feeds[0]
    for f in feeds[1:]:
        out = out.unionByName(f)
    return out


def zone_dimension(zones: DataFrame) -> DataFrame:
    """zone_id, zone_name, borough, lat, lon of valid zones, marked for a checked broadcast."""
    return checked_broadcast(zone_ops.zone_centroids(zones))


def era_zone_period(pickups: DataFrame, zone_dim: DataFrame) -> DataFrame:
    """Trips per era, period and zone of the dimension, with name, borough and centroid.

    Counting first shrinks the pickups to at most eras x periods x zones
    rows (map-side combined), then the small dimension is joined; rows of
    zones outside the dimension drop.
    """
    counts = pickups.groupBy("era", "period", "zone_id").agg(F.count(F.lit(1)).alias("trips"))
    return counts.join(zone_dim, "zone_id", "inner").select(
        "era", "period", "zone_id", "zone_name", "borough", "lat", "lon", "trips")


def era_hourly_zone_demand(pickups: DataFrame, zone_dim: DataFrame) -> DataFrame:
    counts = pickups.groupBy("era", "pickup_hour", "zone_id").agg(F.count(F.lit(1)).alias("trips"))
    return counts.join(zone_dim.select("zone_id"), "zone_id", "left_semi").select(
        "era", "pickup_hour", "zone_id", "trips")


def zone_calendar_demand(df: DataFrame, eras: str | dict[int, str], ts: str, zone_col: str, text_id: bool = False) -> DataFrame:
    """Trips of one zone-level feed per zone, hour of day, weekday (1 = Sunday) and month of pickup."""
    zone = zone_ops.numeric_id(zone_col) if text_id else F.col(zone_col).cast("bigint")
    df, era = of_years(df, eras, ts)
    rows = df.select(era.alias("era"), zone.alias("zone_id"), F.hour(ts).alias("pickup_hour"),
                     F.dayofweek(ts).alias("pickup_dow"), F.month(ts).alias("pickup_month"))
    return rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("trip_count"))


def trip_ends(df: DataFrame, eras: str | dict[int, str], pickup: str, dropoff: str, places: dict[str, tuple]) -> DataFrame:
    """Both ends of every trip as (era, is_pickup, time, ...) rows from one scan; the year is that of the pickup.

    `places` gives, for each further column, its value at the pickup and at the dropoff.
    """
    df, era = of_years(df, eras, pickup)
    ends = [F.struct(F.lit(i == 0).alias("is_pickup"), F.col(time).alias("time"), *[v[i].alias(c) for c, v in places.items()])
            for i, time in enumerate((pickup, dropoff))]
    return df.select(era.alias("era"), F.explode(F.array(*ends)).alias("end")).select("era", "end.*")


def zone_balance(ends: DataFrame, zone_dim: DataFrame) -> DataFrame:
    """Pickups, dropoffs and their difference per era, zone and hour of day; ends without a time or valid zone don't count."""
    counts = ends.where(F.col("time").isNotNull()).groupBy("era", "zone_id", F.hour("time").alias("hour_of_day")).agg(
        F.count_if("is_pickup").alias("pickups"), F.count_if(~F.col("is_pickup")).alias("dropoffs"))
    return counts.join(zone_dim.select("zone_id"), "zone_id", "left_semi").select(
        "era", "zone_id", "hour_of_day", "pickups", "dropoffs", (F.col("dropoffs") - F.col("pickups")).alias("net"))


def borough_flows(trips: DataFrame, zone_dim: DataFrame) -> DataFrame:
    """Trips and their share per era from borough to borough, with totals marked ALL by origin, by destination and overall.

    `trips` has era, from_zone and to_zone. They are counted per pair of zones
    before the boroughs are joined, and all totals come from one grouping of
    those counts. Trips with an end in no valid zone don't count; a null
    borough is Unknown.
    """
    flows = trips.groupBy("era", "from_zone", "to_zone").agg(F.count(F.lit(1)).alias("n"))
    sides = ["from_borough", "to_borough"]
    for zone, borough in zip(("from_zone", "to_zone"), sides):
        flows = flows.join(zone_dim.select(F.col("zone_id").alias(zone), F.coalesce("borough", F.lit("Unknown")).alias(borough)), zone)
    totals = flows.groupingSets([["era", *sides], ["era", sides[0]], ["era", sides[1]], ["era"]], "era", *sides).agg(
        *(F.grouping(side).alias(f"_{side}") for side in sides), F.sum("n").alias("trips"))
    named = [F.when(F.col(f"_{side}") == 1, "ALL").otherwise(F.col(side)).alias(side) for side in sides]
    return totals.select("era", *named, "trips", (F.col("trips") / F.max("trips").over(Window.partitionBy("era"))).alias("share"))


def zone_totals(ezp: DataFrame) -> DataFrame:
    return ezp.groupBy("era", "zone_id").agg(F.first("lat").alias("lat"), F.first("lon").alias("lon"),
                                             F.sum("trips").alias("trips"))


def borough_share(ezp: DataFrame, borough: str = MANHATTAN) -> DataFrame:
    """Per era: % of trips in `borough` (1 place), total trips, distinct zones with trips."""
    return (ezp.groupBy("era")
            .agg(F.sum(F.when(F.col("borough") == borough, F.col("trips")).otherwise(0)).alias("_b"),
                 F.sum("trips").alias("trips"), F.count_distinct("zone_id").alias("zones"))
            .select("era", F.round(F.lit(100.0) * F.col("_b") / F.col("trips"), 1).alias("manhattan_pct"),
                    "trips", "zones")
            .orderBy("era"))


def map_layers(ezp: DataFrame) -> DataFrame:
    """Per era and period, zone points [lat, lon (5 places), trips] ordered by zone_id."""
    pt = F.struct(F.col("zone_id"), F.struct(F.round("lat", 5).alias("lat"), F.round("lon", 5).alias("lon"),
                                             F.col("trips").alias("trips")).alias("p"))
    return (ezp.groupBy("era", "period")
            .agg(F.count(F.lit(1)).alias("n_zones"), F.sort_array(F.collect_list(pt)).alias("_pts"))
            .select("era", "period", "n_zones", F.col("_pts.p").alias("points")))


def scoped(ezp: DataFrame, borough: str = MANHATTAN) -> DataFrame:
    """Each row once under scope 'all' and, for `borough` zones, once more under 'manhattan'."""
    scopes = F.when(F.col("borough") == borough, F.array(F.lit("all"), F.lit("manhattan"))) \
        .otherwise(F.array(F.lit("all")))
    return ezp.withColumn("scope", F.explode(scopes))


def era_metrics(ezp: DataFrame, centres: DataFrame, borough: str = MANHATTAN,
                baseline: str = BASELINE_PERIOD) -> DataFrame:
    """Per scope, era and period: trips, borough share, entropy, radius, weighted dispatch gain.

    `centres` holds saved era zone sets (set_name = era). All inputs are
    small aggregates (rows per era, period and zone), so the two passes
    (group totals, then weighted sums against them) are cheap joins.
    """
    rows = scoped(ezp, borough)
    g = ["scope", "era", "period"]
    tot = rows.groupBy(*g).agg(
        F.sum("trips").alias("w_total"), F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.when(F.col("borough") == borough, F.col("trips")).otherwise(0)).alias("w_b"),
        F.sum(F.col("trips") * F.col("lat")).alias("w_lat"), F.sum(F.col("trips") * F.col("lon")).alias("w_lon"))
    tot = tot.withColumn("com_lat", F.col("w_lat") / F.col("w_total")) \
             .withColumn("com_lon", F.col("w_lon") / F.col("w_total"))

    # Saved sets are keyed by era (set_name); fitted sets may also carry a scope.
    set_keys = ["scope", "set_name"] if "scope" in centres.columns else ["set_name"]
    arrays = centre_arrays(centres, [*set_keys, "period"]).withColumnRenamed("set_name", "era")
    static = (arrays.where(F.col("period") == baseline).drop("period")
              .withColumnRenamed("centres", "static_centres"))
    era_keys = ["scope", "era"] if "scope" in centres.columns else ["era"]
    r = rows.join(tot, g, "inner")
    r = attach_centres(r, arrays, [*era_keys, "period"])
    r = attach_centres(r, static, era_keys, out="static_centres")
    p = F.col("trips") / F.col("w_total")
    own_km = nearest_in("centres", "lat", "lon")["km"]
    static_km = nearest_in("static_centres", "lat", "lon")["km"]
    has_sets = F.col("centres").isNotNull() & F.col("static_centres").isNotNull()
    m = r.groupBy(*g, "w_total", "n_rows", "w_b").agg(
        F.sum(p * F.log(p + F.lit(1e-12))).alias("plogp"),
        F.sum(F.col("trips") * haversine_km("lat", "lon", "com_lat", "com_lon")).alias("w_radius"),
        F.sum(F.col("trips") * own_km).alias("w_own"),
        F.sum(F.col("trips") * static_km).alias("w_static"),
        F.max(has_sets).alias("has_sets"))
    adaptive = F.when(F.col("has_sets"), F.col("w_own") / F.col("w_total"))
    static_mean = F.when(F.col("has_sets"), F.col("w_static") / F.col("w_total"))
    entropy = F.when(F.col("n_rows") == 1, F.lit(0.0)).otherwise(-F.col("plogp") / F.log(F.col("n_rows")))
    out = m.select(*g, F.col("w_total").alias("trips"),
                   (F.col("w_b") / F.col("w_total")).alias("manhattan_share"),
                   entropy.alias("entropy"),
                   (F.col("w_radius") / F.col("w_total")).alias("mean_radius_km"),
                   adaptive.alias("adaptive_km"), static_mean.alias("static_km"))
    return out.withColumn("gain_pct", F.when(F.col("static_km").isNotNull(),
                                             gain_pct("static_km", "adaptive_km")))


def period_pair_drift(drift: DataFrame) -> DataFrame:
    """Mean drift over the unordered pairs of different periods of each set (set_name, avg_drift_km)."""
    return (drift.where(period_order("period_a") < period_order("period_b"))
            .groupBy("set_name").agg(F.avg("drift_km").alias("avg_drift_km")))


def era_summary(metrics: DataFrame, drift: DataFrame) -> DataFrame:
    """Per scope and era: trips, trip-weighted share, mean radius, mean gain (baseline included), drift."""
    s = metrics.groupBy("scope", "era").agg(
        F.sum("trips").alias("trips"),
        (F.sum(F.col("manhattan_share") * F.col("trips")) / F.sum("trips")).alias("manhattan_share"),
        F.avg("mean_radius_km").alias("mean_radius_km"),
        F.avg("gain_pct").alias("avg_gain_pct"))
    d = period_pair_drift(drift).withColumnRenamed("set_name", "era")
    return s.join(d, "era", "left").select("scope", "era", "trips", "manhattan_share", "mean_radius_km",
                                           "avg_gain_pct", "avg_drift_km")


def era_contrasts(summary: DataFrame, contrasts=CONTRASTS) -> DataFrame:
    spark = summary.sparkSession
    pairs = spark.createDataFrame(contrasts, "contrast string, from_era string, to_era string")
    a = summary.select("scope", F.col("era").alias("from_era"), F.col("avg_gain_pct").alias("gain_from"),
                       F.col("mean_radius_km").alias("radius_from"))
    b = summary.select("scope", F.col("era").alias("to_era"), F.col("avg_gain_pct").alias("gain_to"),
                       F.col("mean_radius_km").alias("radius_to"))
    return (a.join(F.broadcast(pairs), "from_era").join(b, ["scope", "to_era"])
            .select("scope", "contrast", "from_era", "to_era", "gain_from", "gain_to",
                    "radius_from", "radius_to"))


def gain_vs_dispersion(metrics: DataFrame) -> DataFrame:
    return metrics.where(F.col("gain_pct").isNotNull()).select(
        "scope", "era", "period", "mean_radius_km", "gain_pct")


def gain_vs_volatility(ezp: DataFrame, metrics: DataFrame, baseline: str = BASELINE_PERIOD) -> DataFrame:
    """Gain of each period but the baseline beside its demand shift and radius.

    The shift is half the sum of the zones' absolute differences in trip share
    to the baseline period, or 1 less what both shares have in common.
    """
    keys = ["scope", "era", "period"]
    rows = scoped(ezp).select(*keys, "zone_id", "trips")
    shares = rows.join(rows.groupBy(*keys).agg(F.sum("trips").alias("total")), keys).select(
        *keys, "zone_id", (F.col("trips") / F.col("total")).alias("share"))
    before = shares.where(F.col("period") == baseline).select("scope", "era", "zone_id", F.col("share").alias("before"))
    common = shares.join(before, ["scope", "era", "zone_id"], "left").groupBy(*keys).agg(
        F.sum(F.when(F.col("before").isNotNull(), F.least("share", "before")).otherwise(0.0)).alias("common"))
    shift = common.join(before.select("scope", "era", F.lit(True).alias("known")).distinct(), ["scope", "era"], "left").select(
        *keys, F.when(F.col("known"), F.greatest(1 - F.col("common"), F.lit(0.0))).alias("shift"))
    gains = metrics.where(F.col("gain_pct").isNotNull() & (F.col("period") != baseline))
    return gains.join(shift, keys, "left").select(*keys, "shift", "mean_radius_km", "gain_pct")


def era_metrics_document(summary: DataFrame, metrics: DataFrame) -> DataFrame:
    """Per scope and era: summary figures and a map from period to that period's metrics."""
    fields = ["trips", "manhattan_share", "entropy", "mean_radius_km", "adaptive_km", "static_km", "gain_pct"]
    per = (metrics.groupBy("scope", "era")
           .agg(F.map_from_entries(F.collect_list(F.struct("period", F.struct(*fields))))
                .alias("per_period")))
    return summary.join(per, ["scope", "era"], "left").select(
        "scope", "era", "manhattan_share", "mean_radius_km", "avg_drift_km", "avg_gain_pct", "per_period")


def nested_document(rows: DataFrame) -> DataFrame:
    """All (scope, era) rows as one row with `scopes`: a map from scope to a map from era to the other columns."""
    figures = F.struct(*[c for c in rows.columns if c not in ("scope", "era")])
    eras = rows.groupBy("scope").agg(F.map_from_entries(F.collect_list(F.struct("era", figures))).alias("eras"))
    return eras.agg(F.map_from_entries(F.collect_list(F.struct("scope", "eras"))).alias("scopes"))


__all__ = ["ERAS", "PERIODS", "SCOPES", "CONTRASTS"]


def hourly_dispatch_gain(pickups: DataFrame, zone_dim: DataFrame, centres: DataFrame,
                         baseline: str = BASELINE_PERIOD) -> DataFrame:
    """Per era and pickup hour: trip-weighted km to the hour's period zone set and to the baseline set.

    Pickups are counted per era, hour and zone first; the zone centroid is
    the point, the era's saved set of the hour's period gives adaptive_km and
    its baseline set static_km. Hours whose era lacks either set are absent.
    """
    counts = pickups.groupBy("era", "pickup_hour", "period", "zone_id").agg(F.count(F.lit(1)).alias("trips"))
    rows = counts.join(zone_dim.select("zone_id", "lat", "lon"), "zone_id", "inner")
    arrays = centre_arrays(centres, ["set_name", "period"]).withColumnRenamed("set_name", "era")
    static = (arrays.where(F.col("period") == baseline).drop("period")
              .withColumnRenamed("centres", "static_centres"))
    r = attach_centres(rows, arrays, ["era", "period"])
    r = attach_centres(r, static, ["era"], out="static_centres")
    r = r.where(F.col("centres").isNotNull() & F.col("static_centres").isNotNull())
    own_km = nearest_in("centres", "lat", "lon")["km"]
    static_km = nearest_in("static_centres", "lat", "lon")["km"]
    m = r.groupBy("era", "pickup_hour", "period").agg(
        F.sum("trips").alias("trips"),
        (F.sum(F.col("trips") * own_km) / F.sum("trips")).alias("adaptive_km"),
        (F.sum(F.col("trips") * static_km) / F.sum("trips")).alias("static_km"))
    return m.withColumn("gain_pct", gain_pct("static_km", "adaptive_km"))
