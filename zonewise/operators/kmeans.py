"""Clustering operators: per-group standardization, silhouette, k-means fits."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from zonewise.session import Workspace, ensure_workspace


def standardize(points: DataFrame, cols: list[str], outs: list[str], by: str) -> DataFrame:
    """Z-score `cols` within each `by` group (sample std; 0 where std is 0 or undefined).

    Group statistics are one map-side combined aggregate (one row per group)
    joined back to the points; no window moves the points themselves.
    """
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"_m_{c}"), F.stddev_samp(c).alias(f"_s_{c}")]
    # One row per group; the groupings used here are small label sets
    # (time periods), so the statistics are broadcast and points never move.
    stats = points.groupBy(by).agg(*aggs)
    joined = points.join(F.broadcast(stats), by, "left")
    for c, o in zip(cols, outs):
        s = F.col(f"_s_{c}")
        joined = joined.withColumn(
            o, F.when(s.isNull() | (s == 0), F.lit(0.0)).otherwise((F.col(c) - F.col(f"_m_{c}")) / s))
    return joined.drop(*[f"_m_{c}" for c in cols], *[f"_s_{c}" for c in cols])


def silhouette(points: DataFrame, by: str, label: str, x: str, y: str) -> DataFrame:
    """Exact squared-Euclidean silhouette per group, over every point.

    For squared Euclidean distance the sum from a point p to all members of a
    cluster C is n_C |p|^2 - 2 p.S_C + Q_C, with S_C the member sum and Q_C
    the sum of squared norms. So only per-cluster (n, S, Q) are needed: one
    aggregate, as small as the centre sets themselves, which then travels with
    one vectorised pass over the points. No pairs of points are formed.

    a(i) = sum of D to the other members / (n_A - 1); b(i) = least over the
    other non-empty clusters of the mean D; s(i) = (b - a) / max(a, b), 0 for
    a singleton cluster or max 0. Result per group: n, clusters, silhouette
    (null with fewer than 2 clusters).
    """
    sums = points.groupBy(by, label).agg(
        F.count(F.lit(1)).alias("n"), F.sum(x).alias("sx"), F.sum(y).alias("sy"),
        F.sum(F.col(x) * F.col(x) + F.col(y) * F.col(y)).alias("q")).toPandas()
    clusters = {group: rows.sort_values(label) for group, rows in sums.groupby(by)}
    score = _silhouette_udf({g: (rows[label].to_numpy(), rows[["n", "sx", "sy", "q"]].to_numpy(float))
                             for g, rows in clusters.items()})
    sizes = F.create_map(*[F.lit(v) for g, rows in clusters.items() for v in (g, len(rows))]) if clusters else \
        F.lit(None).cast("map<string,int>")
    scored = points.groupBy(by).agg(F.count(F.lit(1)).alias("n"), F.avg(score(by, label, x, y)).alias("_s"))
    return scored.withColumn("clusters", sizes[F.col(by)].cast("int")).select(
        by, "n", "clusters", F.when(F.col("clusters") >= 2, F.col("_s")).alias("silhouette"))


def _silhouette_udf(clusters: dict[str, tuple[np.ndarray, np.ndarray]]):
    """A point's silhouette from (group, label, x, y), given each group's sorted labels and sums (n, sx, sy, q)."""

    def scores(labels, x, y, ids, sums):
        own, rows = np.searchsorted(ids, labels), np.arange(len(labels))
        n, sx, sy, q = sums.T
        total = np.maximum(n * (x * x + y * y)[:, None] - 2 * (x[:, None] * sx + y[:, None] * sy) + q, 0)
        a = total[rows, own] / np.maximum(n[own] - 1, 1)
        mean = total / n
        mean[rows, own] = np.inf
        b = mean.min(axis=1)
        most = np.maximum(a, b)
        counts = (n[own] > 1) & np.isfinite(b) & (most > 0)
        return np.where(counts, (b - a) / np.where(counts, most, 1), 0.0)

    @F.pandas_udf("double")
    def score(group: pd.Series, label: pd.Series, x: pd.Series, y: pd.Series) -> pd.Series:
        out = np.zeros(len(group))
        for name, (ids, sums) in clusters.items():
            at = np.flatnonzero(group == name)
            if len(at):
                out[at] = scores(label.to_numpy()[at], x.to_numpy()[at], y.to_numpy()[at], ids, sums)
        return pd.Series(out)

    return score


# --- trip-level k-means: one MLlib fit per period -------------------------

class SinglePlace:
    """The model of a group whose points all lie in one place, which MLlib cannot fit."""

    def __init__(self, place: Row):
        self.place, self.out = np.array(place, float), "prediction"

    def clusterCenters(self) -> list[np.ndarray]:
        return [self.place]

    def setPredictionCol(self, name: str) -> SinglePlace:
        self.out = name
        return self

    def transform(self, points: DataFrame) -> DataFrame:
        return points.withColumn(self.out, F.lit(0))


def fit_group_kmeans(points: DataFrame, by: str, groups: list[str], x: str, y: str, k: int,
                     max_iter: int, seed: int = 42) -> dict[str, object]:
    """One MLlib KMeans fit per group value (k-means|| init, `seed`), on cached points.

    The groups are a small fixed label set (the time periods); each fit is
    itself a distributed job over that group's points. Up to `k` different
    points are a centre each; a group without points has no model.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    assembled = VectorAssembler(inputCols=[x, y], outputCol="features").transform(points)

    def fit_one(g):
        part = assembled.where(F.col(by) == g)
        init = "k-means||"
        if part.agg(F.approx_count_distinct(F.struct(x, y))).first()[0] <= 2 * k:
            places = part.select(x, y, "features").distinct()
            few = places.limit(k + 1).collect()
            if len(few) < 2:
                return g, SinglePlace(few[0][:2]) if few else None
            if len(few) <= k:  # a random choice of up to k from these takes all
                part, init = places, "random"
        return g, KMeans(k=k, maxIter=max_iter, seed=seed, initMode=init, featuresCol="features").fit(part)

    # The fits are independent; submitting them from threads lets Spark run
    # their (small) jobs side by side instead of one period after another.
    with ThreadPoolExecutor(max_workers=max(1, len(groups))) as pool:
        fitted = dict(pool.map(fit_one, groups))
    return {g: fitted[g] for g in groups if fitted.get(g) is not None}


def label_with_models(points: DataFrame, models: dict, by: str, x: str, y: str, out: str = "cluster_id") -> DataFrame:
    """Union of each group's points labelled by its own fitted model."""
    from pyspark.ml.feature import VectorAssembler

    assembled = VectorAssembler(inputCols=[x, y], outputCol="features").transform(points)
    parts = [m.setPredictionCol(out).transform(assembled.where(F.col(by) == g)).drop("features")
             for g, m in models.items()]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result.withColumn(out, F.col(out).cast("int"))


def within_cost(labeled: DataFrame, models: dict, by: str, x: str, y: str, label: str = "cluster_id") -> DataFrame:
    """Per group, `wssse`: the sum of squared distances from each point to the final centre of its cluster.

    It follows from a count and a few sums per cluster. The cost that a fit
    reports is that before its last step.
    """
    centres = labeled.sparkSession.createDataFrame(
        [(g, i, float(cx), float(cy)) for g, m in models.items() for i, (cx, cy) in enumerate(m.clusterCenters())],
        f"`{by}` string, `{label}` int, _cx double, _cy double")
    near = labeled.join(F.broadcast(centres), [by, label])
    dx, dy = F.col(x) - F.col("_cx"), F.col(y) - F.col("_cy")
    return near.groupBy(by).agg(F.sum(dx * dx + dy * dy).alias("wssse"))


def member_centres(labeled: DataFrame, by: str, lat: str, lon: str, label: str = "cluster_id") -> DataFrame:
    """Centres as member means of the raw coordinates, with member counts."""
    return (labeled.groupBy(by, label)
            .agg(F.avg(lat).alias("centroid_lat"), F.avg(lon).alias("centroid_lon"),
                 F.count(F.lit(1)).alias("trip_count")))


# --- weighted k-means for many small groups at once ------------------------

def _hash_u(*cols) -> Column:
    h = F.xxhash64(*cols)
    return (F.pmod(h, F.lit(1 << 53)).cast("double") + 0.5) / F.lit(float(1 << 53))


def kmeanspp_seeds(points: DataFrame, groups: list[str], k: int, restarts: int, seed: int = 29,
                   x: str = "x", y: str = "y", w: str = "w", workspace: Workspace | None = None) -> DataFrame:
    """k-means++ seeds for every (group, restart) at once, by weighted exponential races.

    Round 1 draws a point with probability proportional to w; each later
    round with probability proportional to w x d2 (squared distance to the
    nearest seed so far), uniformly when that sums to 0. A draw is the point
    with the least -ln(u) / weight, u a hash of (seed, restart, round, point),
    which makes every run repeatable. Each group takes min(k, its points)
    seeds. Returns (groups..., restart, cluster_id, cx, cy).
    """
    ws = ensure_workspace(points.sparkSession, workspace)
    tag = uuid.uuid4().hex[:8]
    pts = points.withColumn("_pid", F.xxhash64(*groups, x, y))
    restart_ids = F.explode(F.sequence(F.lit(0), F.lit(restarts - 1))).alias("restart")
    pts = pts.select("*", restart_ids)
    sizes = points.groupBy(*groups).agg(F.count(F.lit(1)).alias("_n"))
    pts = ws.save(pts.join(sizes, groups), f"kmeans-{tag}/seed-points")
    keys = groups + ["restart"]
    seeds = None
    for r in range(k):
        u = _hash_u(F.lit(seed), F.col("restart"), F.lit(r), F.col("_pid"))
        point = F.struct(F.col(x).alias("cx"), F.col(y).alias("cy"))
        if seeds is None:
            pick = (pts.withColumn("_race", -F.log(u) / F.col(w))
                    .groupBy(*keys).agg(F.min_by(point, F.struct("_race", "_pid")).alias("s"))
                    .select(*keys, F.lit(r).alias("cluster_id"), "s.cx", "s.cy"))
        else:
            arr = seeds.groupBy(*keys).agg(F.collect_list(F.struct(F.col("cx"), F.col("cy"))).alias("_s"))
            d2 = F.array_min(F.transform("_s", lambda s: (F.col(x) - s["cx"]) * (F.col(x) - s["cx"])
                                         + (F.col(y) - s["cy"]) * (F.col(y) - s["cy"])))
            cand = pts.where(F.col("_n") > r).join(arr, keys).withColumn("_d2", d2)
            # Weighted race on w x d2; a uniform race as the fallback when every
            # remaining point sits on a seed (all d2 are 0). One grouping does both.
            weighted = F.when(F.col("_d2") > 0, -F.log(u) / (F.col(w) * F.col("_d2"))) \
                .otherwise(F.lit(float("inf")))
            pick = (cand.groupBy(*keys)
                    .agg(F.sum(F.col(w) * F.col("_d2")).alias("_tot"),
                         F.min_by(point, F.struct(weighted.alias("race"), F.col("_pid"))).alias("_sw"),
                         F.min_by(point, F.struct((-F.log(u)).alias("race"), F.col("_pid"))).alias("_su"))
                    .select(*keys, F.lit(r).alias("cluster_id"),
                            F.when((F.col("_tot") > 0), F.col("_sw")).otherwise(F.col("_su")).alias("s"))
                    .select(*keys, "cluster_id", "s.cx", "s.cy"))
        seeds = pick if seeds is None else seeds.unionByName(pick)
        seeds = ws.save(seeds, f"kmeans-{tag}/seeds-{r}")
    return seeds


def weighted_kmeans(points: DataFrame, groups: list[str], k: int = 20, restarts: int = 6,
                    max_iter: int = 80, seed: int = 29, x: str = "x", y: str = "y", w: str = "w",
                    workspace: Workspace | None = None) -> DataFrame:
    """Weighted Lloyd k-means for every group and restart at once; the best restart per group.

    Each iteration assigns every point to its nearest centre of its (group,
    restart) - one array row per (group, restart), joined on the key - and
    recomputes centres as weighted means in one grouping; a centre that
    loses all its points stays where it is. The centres are saved after each
    iteration with how far they moved, since the next plan reads them twice;
    iteration stops when no centre moved or after `max_iter`.
    After a final assignment the restart with the least weighted inertia
    wins (the lowest restart on ties). Returns (groups..., cluster_id, cx,
    cy, w) with w the weight of the centre's points.
    """
    keys = groups + ["restart"]
    ws = ensure_workspace(points.sparkSession, workspace)
    tag = uuid.uuid4().hex[:8]
    centres = kmeanspp_seeds(points, groups, k, restarts, seed, x, y, w, ws)
    pts = ws.save(points.select(*groups, x, y, w).select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(restarts - 1))).alias("restart")), f"lloyd-{tag}/points")

    def assign(c: DataFrame) -> DataFrame:
        arr = c.groupBy(*keys).agg(F.collect_list(F.struct("cluster_id", "cx", "cy")).alias("_c"))
        best = F.array_min(F.transform("_c", lambda s: F.struct(
            ((F.col(x) - s["cx"]) * (F.col(x) - s["cx"]) + (F.col(y) - s["cy"]) * (F.col(y) - s["cy"])).alias("d2"),
            s["cluster_id"].alias("cluster_id"))))
        return pts.join(arr, keys).withColumn("_b", best).select(
            *keys, x, y, w, F.col("_b.cluster_id").alias("cluster_id"), F.col("_b.d2").alias("d2"))

    def update(c: DataFrame) -> DataFrame:
        sums = (assign(c).groupBy(*keys, "cluster_id")
                .agg((F.sum(F.col(w) * F.col(x)) / F.sum(w)).alias("nx"),
                     (F.sum(F.col(w) * F.col(y)) / F.sum(w)).alias("ny")))
        return (c.join(sums, [*keys, "cluster_id"], "left")
                .select(*keys, "cluster_id", F.coalesce("nx", "cx").alias("cx"), F.coalesce("ny", "cy").alias("cy"),
                        F.greatest(F.abs(F.col("nx") - F.col("cx")), F.abs(F.col("ny") - F.col("cy"))).alias("moved")))

    for step in range(max_iter):
        centres = ws.save(update(centres), f"lloyd-{tag}/centres-{step}")
        if step > 0:
            ws.drop(f"lloyd-{tag}/centres-{step - 1}")
        if not centres.agg(F.max("moved")).first()[0]:
            break
    final = assign(centres)
    inertia = final.groupBy(*keys).agg(F.sum(F.col(w) * F.col("d2")).alias("inertia"))
    best = (inertia.withColumn("_rn", F.row_number().over(
        Window.partitionBy(*groups).orderBy("inertia", "restart"))).where(F.col("_rn") == 1).select(*keys))
    weights = final.groupBy(*keys, "cluster_id").agg(F.sum(w).alias("w"))
    return (centres.join(best, keys, "inner").join(weights, [*keys, "cluster_id"], "left")
            .select(*groups, "cluster_id", "cx", "cy", F.coalesce(F.col("w"), F.lit(0)).alias("w")))
