"""Property checks on small generated inputs."""

import math

from hypothesis import given, settings
from hypothesis import strategies as st

from zonewise.functions.geo import haversine_km
from zonewise.operators import drift

coord = st.tuples(st.floats(40.5, 40.9), st.floats(-74.3, -73.7))


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["AM_PEAK", "MIDDAY", "PM_PEAK", "NIGHT"]), coord),
                min_size=2, max_size=12))
def test_drift_is_symmetric_and_zero_on_itself(spark, centres):
    rows = [("s", p, i, lat, lon) for i, (p, (lat, lon)) in enumerate(centres)]
    df = spark.createDataFrame(rows, "set_name string, period string, cluster_id int, "
                                     "centroid_lat double, centroid_lon double")
    d = {(r.period_a, r.period_b): r.drift_km for r in drift.zone_drift(df).collect()}
    for (a, b), v in d.items():
        assert v >= 0
        assert math.isclose(v, d[(b, a)], rel_tol=1e-12, abs_tol=1e-12)
        if a == b:
            assert v == 0


@settings(max_examples=10, deadline=None)
@given(coord, coord)
def test_haversine_is_symmetric_and_zero_on_itself(spark, p, q):
    df = spark.createDataFrame([(p[0], p[1], q[0], q[1])], "a double, b double, c double, d double")
    r = df.select(haversine_km("a", "b", "c", "d").alias("pq"), haversine_km("c", "d", "a", "b").alias("qp"),
                  haversine_km("a", "b", "a", "b").alias("pp")).first()
    assert math.isclose(r.pq, r.qp, rel_tol=1e-12, abs_tol=1e-12)
    assert r.pp == 0


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from zonewise.plans import trips
    a = sorted(tuple(r) for r in trips.zone_demand(spark, sf001).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        b = sorted(tuple(r) for r in trips.zone_demand(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert a == b
