"""The nearest-centre search runs once per trip and gives the same result in any block size."""

import numpy as np
import pandas as pd

from zonewise.operators import dispatch
from zonewise.operators.nearest import centre_search, nearest_udf


def test_search_runs_once_per_trip(spark):
    trips = spark.createDataFrame(
        [("AM_PEAK", 40.70, -73.90, 1.0, 5.0), ("NIGHT", 40.71, -73.95, 2.0, 7.0), ("NONE", 40.7, -73.9, 1.0, 1.0)],
        "time_period string, pickup_lat double, pickup_lon double, trip_distance double, fare_amount double")
    centres = spark.createDataFrame([("AM_PEAK", 0, 40.70, -73.90), ("NIGHT", 0, 40.71, -73.95)],
                                    "period string, cluster_id int, centroid_lat double, centroid_lon double")
    labelled = dispatch.label_nearest(trips, centres)
    for result in (dispatch.dispatch_gain(labelled), dispatch.cluster_stats(labelled)):
        plan = result._jdf.queryExecution().executedPlan().toString()
        assert plan.count("ArrowEvalPython") == 1
        assert {row.period for row in result.collect()} == {"AM_PEAK", "NIGHT"}


def test_blocks_of_centres_do_not_change_the_nearest():
    draw = np.random.default_rng(4)
    centres = [(i, *point) for i, point in enumerate(draw.uniform(40, 41, (500, 2)).round(1))]  # with ties
    points = pd.Series(["a"] * 200), *map(pd.Series, draw.uniform(40, 41, (2, 200)))
    whole, parts = (nearest_udf({"a": centres}, centres, block).func(*points) for block in (1000, 7))
    pd.testing.assert_frame_equal(whole, parts)


def test_many_centres_are_searched_in_parts_with_the_same_result(spark, monkeypatch):
    periods = ["AM_PEAK", "MIDDAY", None, "NIGHT"]
    trips = spark.createDataFrame(
        [(i, periods[i % 4], 40.7 + i % 7 / 100, None if i == 5 else -74 + i % 11 / 100) for i in range(60)],
        "trip_id int, time_period string, pickup_lat double, pickup_lon double")
    centres = spark.createDataFrame(  # the last two centres of a period lie on the first two
        [(p, i, 40.7 + i % 8 / 100, -74 + i % 8 / 90) for p in ("AM_PEAK", "MIDDAY") for i in range(10)],
        "period string, cluster_id int, centroid_lat double, centroid_lon double")
    whole = dispatch.label_nearest(trips, centres).orderBy("trip_id").collect()
    monkeypatch.setattr(dispatch, "SHIPPED_CENTRES", 3)
    assert dispatch.label_nearest(trips, centres).orderBy("trip_id").collect() == whole


def test_far_centres_are_skipped_with_the_same_result():
    draw = np.random.default_rng(5)
    city = lambda n: draw.uniform((40, -75), (41, -73), (n, 2))
    world = lambda n: draw.uniform((-90, -180), (90, 180), (n, 2))
    for places in (city(100_000), world(20_000)):
        places[5_000:5_100] = places[:100]  # ties
        centres = [(i, *place) for i, place in enumerate(places.tolist())]
        points = np.concatenate((city(800), places[:100], world(100))).T
        ids, km, computed = centre_search(centres)(*points)
        full_ids, full_km, every = centre_search(centres, block=len(centres))(*points)
        assert every >= len(centres) * points.shape[1] > 10 * computed
        np.testing.assert_array_equal(ids, full_ids)
        np.testing.assert_array_equal(km, full_km)
