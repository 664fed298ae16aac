import numpy as np
import pytest
from pyspark.sql import functions as F

from zonewise.operators import kmeans
from zonewise.plans import clustering
from zonewise.plans.trips import load_cleaned_trips
from zonewise.session import Workspace


def test_weighted_kmeans_recovers_planted_blobs(spark):
    rng = np.random.default_rng(3)
    centres = [(0.0, 0.0), (10.0, 0.0), (0.0, 10.0)]
    rows = []
    for g in ("a", "b"):
        for cx, cy in centres:
            for _ in range(30):
                rows.append((g, float(cx + rng.normal(0, 0.3)), float(cy + rng.normal(0, 0.3)), float(rng.integers(1, 5))))
    rows.append(("c", 1.0, 1.0, 5.0))          # fewer points than k
    rows.append(("c", 1.0, 1.0, 2.0))          # identical points
    df = spark.createDataFrame(rows, "g string, x double, y double, w double")
    got = kmeans.weighted_kmeans(df, ["g"], k=3, restarts=3, max_iter=30).collect()
    for g in ("a", "b"):
        found = sorted((round(r.cx), round(r.cy)) for r in got if r.g == g)
        assert found == sorted((int(x), int(y)) for x, y in centres)
        assert abs(sum(r.w for r in got if r.g == g) - sum(r[3] for r in rows if r[0] == g)) < 1e-9
    c = [r for r in got if r.g == "c"]
    assert len(c) == 2 and abs(sum(r.w for r in c) - 7.0) < 1e-9


def test_resume_refits_only_mismatched_periods(spark, sf001):
    ws = Workspace(spark)
    first = clustering.resume_temporal_zones(spark, sf001, workspace=ws).collect()
    by_period = {}
    for r in first:
        by_period.setdefault(r.period, []).append(r)
    assert not any(r.reused for r in by_period["NIGHT"])          # saved with k = 15
    assert sorted(r.cluster_id for r in by_period["NIGHT"]) == list(range(20))
    night = load_cleaned_trips(spark, sf001).where(F.col("time_period") == "NIGHT").count()
    assert sum(r.trip_count for r in by_period["NIGHT"]) == night
    for p in ("AM_PEAK", "MIDDAY", "PM_PEAK"):
        assert all(r.reused for r in by_period[p])
    stats = spark.read.parquet(ws.table_path("refit_cluster_stats")).collect()
    assert {r.period for r in stats} == {"NIGHT"} and all(r.avg_distance > 0 and r.avg_fare > 0 for r in stats)
    assert spark.read.parquet(ws.table_path("trip_zone_sets")).count() == len(first)
    saved = clustering.saved_sets_frame(spark.createDataFrame(first).drop("reused"))
    again = clustering.resume_temporal_zones(spark, sf001, saved=saved).collect()
    assert all(r.reused for r in again)
    key = lambda r: (r.period, r.cluster_id)
    assert sorted([tuple(r)[:-1] for r in again], key=str) == sorted([tuple(r)[:-1] for r in first], key=str)


def test_temporal_zone_job_baseline_gain_is_zero(spark, sf001):
    gains = {r.period: r for r in clustering.temporal_zone_job(spark, sf001).collect()}
    assert set(gains) == {"AM_PEAK", "MIDDAY", "PM_PEAK", "NIGHT"}
    assert gains["AM_PEAK"].reduction_pct == 0
    assert abs(gains["AM_PEAK"].adaptive_km - gains["AM_PEAK"].static_km) < 1e-12


def test_era_cluster_job_and_coverage(spark, sf001):
    m = clustering.era_cluster_job(spark, sf001).collect()
    assert {r.scope for r in m} == {"all", "manhattan"}
    for r in m:
        if r.period == "AM_PEAK":
            assert r.gain_pct == 0
        assert 0 <= r.entropy <= 1 + 1e-9
    fitted = {(r.scope, r.era, r.period): r for r in m}
    rows = clustering.coverage_control(spark, sf001).collect()
    assert {(r.era, r.period) for r in rows} == {(era, period) for _, era, period in fitted}
    for r in rows:
        for scope in ("all", "manhattan"):
            one = fitted.get((scope, r.era, r.period))
            assert r[f"{scope}_trips"] == (one and one.trips)
            assert r[f"{scope}_gain_pct"] == pytest.approx(one and one.gain_pct)
            assert r[f"{scope}_radius_km"] == pytest.approx(one and one.mean_radius_km)


def test_k_sweep_marks_one_best_k_per_period(spark, sf0001):
    rows = clustering.k_sweep(spark, sf0001).collect()
    for p in {r.period for r in rows}:
        mine = [r for r in rows if r.period == p]
        assert sorted(r.k for r in mine) == [10, 15, 20, 25]
        assert sum(r.is_best for r in mine) == 1


def test_silhouette_equals_all_pairs(spark):
    rng = np.random.default_rng(5)
    rows = [(g, int(c), float(x), float(y)) for g, ks in (("a", 4), ("b", 3), ("one", 1))
            for c, x, y in zip(rng.integers(0, ks, 40) * 3, rng.normal(0, 2, 40), rng.normal(0, 2, 40))]
    rows += [("a", 99, 5.0, 5.0), ("same", 0, 1.0, 1.0), ("same", 0, 1.0, 1.0), ("same", 1, 1.0, 1.0), ("same", 1, 1.0, 1.0)]
    found = {r.g: r for r in kmeans.silhouette(spark.createDataFrame(rows, "g string, c int, x double, y double"),
                                               "g", "c", "x", "y").collect()}
    for group in ("a", "b", "same"):
        mine = [r for r in rows if r[0] == group]
        scores = []
        for i, (_, own, x, y) in enumerate(mine):
            far = {c: [(x - p[2]) ** 2 + (y - p[3]) ** 2 for j, p in enumerate(mine) if p[1] == c and i != j]
                   for c in {p[1] for p in mine}}
            inner, outer = far.pop(own), min(sum(d) / len(d) for d in far.values())
            a = sum(inner) / len(inner) if inner else 0
            scores.append((outer - a) / max(a, outer) if inner and max(a, outer) > 0 else 0)
        assert found[group].silhouette == pytest.approx(sum(scores) / len(scores))
        assert (found[group].n, found[group].clusters) == (len(mine), len({r[1] for r in mine}))
    assert found["one"].silhouette is None


def test_summary_document_lists_every_k(spark, sf0001):
    ws = Workspace(spark)
    rows = clustering.silhouette_summary_document(spark, sf0001, ws).collect()
    written = spark.read.json(ws.table_path("silhouette_summary_json")).collect()
    assert len(written) == 1
    for r in rows:
        assert [x.k for x in r.results] == [10, 15, 20, 25]
        assert r.best_k == max(r.results, key=lambda x: (x.silhouette, -x.k)).k
        assert written[0].periods[r.period].best_k == r.best_k


def test_map_documents_hold_centres_that_cover_all_trips(spark, sf0001):
    ws = Workspace(spark)
    rows = clustering.era_map_documents(spark, sf0001, ws).collect()
    assert spark.read.json(ws.table_path("era_maps_json")).count() == len(rows) > 3
    for r in rows:
        assert set(r.centroids) == set(r.zones) and r.label
        for period, zones in r.zones.items():
            assert len(r.centroids[period]) == min(20, len(zones))
            assert sum(c.trips for c in r.centroids[period]) == sum(z.trips for z in zones)


def test_a_stopped_refit_goes_on_after_the_periods_it_finished(spark, sf0001, monkeypatch):
    ws, fit, fitted = Workspace(spark), kmeans.fit_group_kmeans, []

    def stops_after_two(points, by, groups, *rest, **named):
        if len(fitted) == 2:
            raise RuntimeError("stopped")
        fitted.extend(groups)
        return fit(points, by, groups, *rest, **named)

    nothing = clustering.load_trip_centres(spark, sf0001).where("false")
    monkeypatch.setattr(kmeans, "fit_group_kmeans", stops_after_two)
    with pytest.raises(RuntimeError, match="stopped"):
        clustering.resume_temporal_zones(spark, sf0001, k=3, workspace=ws, saved=nothing)
    done = spark.read.schema(clustering.ZONE_SETS).parquet(ws.table_path("trip_zone_sets"))
    done = {tuple(r) for r in done.select(*clustering.ZONE_SETS.names).collect()}
    rest = []
    monkeypatch.setattr(kmeans, "fit_group_kmeans", lambda p, by, groups, *a, **n: rest.extend(groups) or fit(p, by, groups, *a, **n))
    rows = clustering.resume_temporal_zones(spark, sf0001, k=3, workspace=Workspace(spark, ws.path), saved=nothing).collect()
    assert len(fitted) == len(rest) == 2 and sorted(fitted + rest) == sorted(clustering.PERIODS)
    assert {tuple(r)[:-1] for r in rows if r.reused} == done and {r.period for r in rows if not r.reused} == set(rest)
    stats = spark.read.parquet(ws.table_path("refit_cluster_stats"))
    assert stats.select("period").distinct().count() == 4 and len(rows) == 12


def test_later_trips_do_not_move_the_holdout_zones(spark, sf001):
    trips = load_cleaned_trips(spark, sf001)
    cut = "2015-07-01 00:00:00"
    later = F.col("pickup_datetime") >= F.lit(cut).cast("timestamp_ntz")
    moved = trips.withColumn("pickup_lat", F.when(later, F.col("pickup_lat") + 0.3).otherwise(F.col("pickup_lat")))
    key = lambda r: sorted(map(tuple, r.centres))
    found = {r.period: r for r in clustering.holdout_zone_job(spark, sf001).collect()}
    other = {r.period: r for r in clustering.holdout_zones(moved, cut, Workspace(spark)).collect()}
    assert len(found) == 4 and {p: key(r) for p, r in found.items()} == {p: key(r) for p, r in other.items()}
    assert all(other[p].adaptive_km > found[p].adaptive_km + 10 for p in found)
    assert found["AM_PEAK"].reduction_pct == 0
    rows = trips.select("time_period", "pickup_lat", "pickup_lon", later.alias("later")).toPandas()

    def mean_km(period, centres):
        points = np.radians(rows[rows.later & (rows.time_period == period)][["pickup_lat", "pickup_lon"]].to_numpy())
        lat, lon = np.radians(np.array([[c.lat, c.lon] for c in centres])).T
        a = (np.sin((points[:, :1] - lat) / 2) ** 2
             + np.cos(points[:, :1]) * np.cos(lat) * np.sin((points[:, 1:] - lon) / 2) ** 2)
        return (2 * 6371.0 * np.arcsin(np.sqrt(a))).min(axis=1).mean()

    for p, r in found.items():
        assert (r.n_fit, r.n_scored) == tuple(((rows.time_period == p) & (rows.later == side)).sum() for side in (False, True))
        assert r.adaptive_km == pytest.approx(mean_km(p, r.centres))
        assert r.static_km == pytest.approx(mean_km(p, found["AM_PEAK"].centres))
        assert r.reduction_pct == pytest.approx((r.static_km - r.adaptive_km) / r.static_km * 100)


def test_holdout_without_earlier_baseline_trips(spark, sf001):
    trips = load_cleaned_trips(spark, sf001)
    early_peak = (F.col("time_period") == "AM_PEAK") & (F.col("pickup_datetime") < F.lit("2015-07-01").cast("timestamp_ntz"))
    rows = clustering.holdout_zones(trips.where(~early_peak), "2015-07-01", Workspace(spark)).collect()
    assert {r.period for r in rows} == {"MIDDAY", "PM_PEAK", "NIGHT"}
    assert all(r.static_km is None and r.reduction_pct is None and r.adaptive_km > 0 for r in rows)
    assert clustering.holdout_zones(trips, "2000-01-01", Workspace(spark)).count() == 0


def test_cost_is_that_of_the_final_centres(spark):
    rng = np.random.default_rng(5)
    points = spark.createDataFrame([("a", float(x), float(y)) for x, y in rng.normal(size=(500, 2))], "g string, x double, y double")
    models = kmeans.fit_group_kmeans(points, "g", ["a"], "x", "y", k=6, max_iter=2)
    labeled = kmeans.label_with_models(points, models, "g", "x", "y")
    centres = models["a"].clusterCenters()
    want = sum((r.x - centres[r.cluster_id][0]) ** 2 + (r.y - centres[r.cluster_id][1]) ** 2 for r in labeled.collect())
    assert kmeans.within_cost(labeled, models, "g", "x", "y").first().wssse == pytest.approx(want)


def test_few_places_are_a_centre_each(spark):
    rows = [("one", 1.0, 2.0)] * 5 + [("two", 0.0, 0.0)] * 90 + [("two", 3.0, 1.0)] + [("many", float(i), 0.0) for i in range(50)]
    points = spark.createDataFrame(rows, "g string, x double, y double")
    models = kmeans.fit_group_kmeans(points, "g", ["one", "two", "many", "none"], "x", "y", k=4, max_iter=5)
    assert {g: len(m.clusterCenters()) for g, m in models.items()} == {"one": 1, "two": 2, "many": 4}
    labeled = kmeans.label_with_models(points, models, "g", "x", "y")
    cost = {r.g: r.wssse for r in kmeans.within_cost(labeled, models, "g", "x", "y").collect()}
    assert labeled.count() == len(rows) and cost["one"] == cost["two"] == 0 < cost["many"]


def test_scores_of_the_sweep_read_saved_labels(spark, sf0001):
    # The models need a vector of features per trip; the scores come from columns alone.
    swept = clustering.k_sweep(spark, sf0001, ks=[3])
    assert "features" not in swept._jdf.queryExecution().toString()
    assert swept.where("is_best").count() == swept.count() > 0
