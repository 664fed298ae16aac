import math

import pytest

from oracle import assert_same, duck
from zonewise.plans import routing

CASES = [
    ("nearest_zone_distance", routing.nearest_zone_distance, routing.NEAREST_ZONE_DISTANCE_SQL),
    ("cluster_stats_given_zones", routing.cluster_stats_given_zones, routing.CLUSTER_STATS_SQL),
    ("dispatch_gain_given_zones", routing.dispatch_gain_given_zones, routing.DISPATCH_GAIN_SQL),
    ("routing_headline_report", routing.routing_headline_report, routing.ROUTING_HEADLINE_SQL),
    ("centroid_distances", routing.centroid_distances, routing.CENTROID_DISTANCES_SQL),
    ("era_zone_drift", routing.era_zone_drift, routing.ERA_ZONE_DRIFT_SQL),
    ("drift_matrix", routing.drift_matrix, routing.DRIFT_MATRIX_SQL),
    ("era_max_drift_pair", routing.era_max_drift_pair, routing.MAX_DRIFT_PAIR_SQL),
    ("zone_drift_report", routing.zone_drift_report, routing.ZONE_DRIFT_REPORT_SQL),
    ("centroid_documents", routing.centroid_documents_job, routing.CENTROID_DOCUMENTS_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql_statement(spark, request, which, name, fn, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(fn(spark, data_dir), duck(data_dir), sql, rel=1e-9, abs_tol=1e-9)


def test_silhouette_matches_all_pairs(spark, sf0001):
    # The closed form must equal the all-pairs definition (run on the small folder).
    assert_same(routing.silhouette_given_zones(spark, sf0001), duck(sf0001), routing.SILHOUETTE_SQL,
                rel=1e-7, abs_tol=1e-9)


def test_labeled_sample_laws(spark, sf001):
    labeled = routing.load_labeled_trips(spark, sf001)
    n = labeled.count()
    s1 = routing.labeled_trip_sample(spark, sf001)
    rows = sorted(tuple(r) for r in s1.collect())
    m = len(rows)
    assert abs(m - 0.05 * n) <= 4 * math.sqrt(0.0475 * n) + 1
    again = sorted(tuple(r) for r in routing.labeled_trip_sample(spark, sf001).collect())
    assert rows == again
