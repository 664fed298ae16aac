"""Physical plans: no cartesian products, no row-at-a-time Python, pushed-down scans."""

import pytest

from zonewise.plans import eras, hubs, routing, trips, zones

CASES = [
    trips.zone_demand, trips.od_matrix, trips.demand_heatmap, trips.period_share, trips.distance_histogram,
    trips.trip_validation_report, trips.standardize_pickups, trips.sample_trips_by_period,
    zones.point_in_zone, zones.zone_centroids, eras.load_pickups, eras.load_era_zone_period, eras.era_zone_period_job, eras.era_metrics_given_zones,
    eras.era_summary_given_zones, routing.nearest_zone_distance, routing.dispatch_gain_given_zones,
    routing.silhouette_given_zones, routing.era_zone_drift, routing.drift_matrix, hubs.od_edges,
    hubs.graph_size,
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", CASES, ids=[f.__name__ for f in CASES])
def test_no_cartesian_product_or_row_python(spark, sf0001, fn):
    df = fn(spark, sf0001)
    df.collect()
    text = plan_text(df)
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert bad not in text, f"{bad} in plan of {fn.__name__}"
    if "ArrowEvalPython" in text:
        assert fn in (routing.nearest_zone_distance, routing.dispatch_gain_given_zones,
                      routing.silhouette_given_zones)


def test_cleaning_filters_reach_the_scan(spark, sf0001):
    df = trips.load_cleaned_trips(spark, sf0001).select("pickup_lat", "pickup_lon")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(pickup_latitude)" in text
    assert "tip_amount" not in text and "payment_type" not in text
