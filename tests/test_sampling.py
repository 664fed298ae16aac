import math
from zonewise.plans import trips


def test_period_sample_laws(spark, sf001):
    cleaned = trips.load_cleaned_trips(spark, sf001)
    n = {r.time_period: r["count"] for r in cleaned.groupBy("time_period").count().collect()}
    rows = trips.sample_trips_by_period(spark, sf001).collect()
    for p, cnt in n.items():
        m = sum(1 for r in rows if r.time_period == p)
        assert m <= 8000
        assert abs(m - 0.0005 * cnt) <= 4 * math.sqrt(0.0005 * cnt) + 1
    again = trips.sample_trips_by_period(spark, sf001).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, again))
    cand = {tuple(r) for r in cleaned.select("trip_id", "time_period", "pickup_lat", "pickup_lon").collect()}
    assert all(tuple(r) in cand for r in rows)
