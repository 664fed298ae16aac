import math

import numpy as np
import pytest

from zonewise.operators.grid import DEMAND_KEYS
from zonewise.plans import forecast


@pytest.fixture(scope="module")
def split_rows(spark, sf001):
    return {tuple(r[k] for k in DEMAND_KEYS): (r.trip_count, r.is_eval)
            for r in forecast.demand_split(spark, sf001).collect()}


def test_split_is_complete_fair_and_repeatable(spark, sf001, split_rows):
    from zonewise.plans.trips import ZONE_DEMAND_SQL
    from oracle import duck
    demand = duck(sf001).sql(ZONE_DEMAND_SQL).fetchall()
    assert len(demand) == len(split_rows)
    n = len(split_rows)
    m = sum(1 for _, e in split_rows.values() if e)
    assert abs(m - 0.2 * n) <= 4 * math.sqrt(0.16 * n) + 1
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = forecast.demand_split(spark, sf001).repartition(5).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert {tuple(r[k] for k in DEMAND_KEYS): (r.trip_count, r.is_eval) for r in again} == split_rows


def _held_out(split_rows):
    return {k for k, (_, e) in split_rows.items() if e}


def test_linear_is_affine_and_matches_weights(spark, sf001, split_rows):
    pred = forecast.demand_linear(spark, sf001).collect()
    assert {tuple(r[k] for k in DEMAND_KEYS) for r in pred} == _held_out(split_rows)
    w = {r.feature: r.weight for r in forecast.linear_weights(spark, sf001).collect()}
    for r in pred:
        y = w["__INTERCEPT__"] + sum(w[f] * r[f] for f in ["pickup_hour", "pickup_dow", "pickup_month",
                                                              "lat_bucket", "lon_bucket"])
        assert abs(y - r.prediction) <= 1e-6 * max(1.0, abs(r.prediction))


def test_onehot_shares_one_spatial_function(spark, sf001, split_rows):
    pred = forecast.demand_linear_onehot(spark, sf001).collect()
    assert {tuple(r[k] for k in DEMAND_KEYS) for r in pred} == _held_out(split_rows)
    # prediction = f(hour, dow, month) + a lat + b lon: an exact least-squares fit.
    cats = sorted({(r.pickup_hour, r.pickup_dow, r.pickup_month) for r in pred})
    idx = {c: i for i, c in enumerate(cats)}
    x = np.zeros((len(pred), len(cats) + 2))
    for i, r in enumerate(pred):
        x[i, idx[(r.pickup_hour, r.pickup_dow, r.pickup_month)]] = 1
        x[i, -2], x[i, -1] = r.lat_bucket, r.lon_bucket
    y = np.array([r.prediction for r in pred])
    coef, *_ = np.linalg.lstsq(x, y, rcond=None)
    assert np.max(np.abs(x @ coef - y)) < 1e-6 * max(1.0, np.max(np.abs(y)))


def test_boosted_and_importance(spark, sf001, split_rows):
    pred = forecast.demand_boosted(spark, sf001).collect()
    assert {tuple(r[k] for k in DEMAND_KEYS) for r in pred} == _held_out(split_rows)
    imp = forecast.feature_importance(spark, sf001).collect()
    assert len(imp) == 5 and all(r.importance >= 0 for r in imp)
    assert abs(sum(r.importance for r in imp) - 1) < 1e-9
    assert [r.position for r in imp] == [1, 2, 3, 4, 5]


def test_forecast_job_laws(spark, sf001, split_rows):
    rows = forecast.demand_forecast_job(spark, sf001).collect()
    assert [r.model for r in rows] == forecast.MODELS
    n_eval = len(_held_out(split_rows))
    for r in rows:
        assert r.n_eval == n_eval and r.mae >= 0 and r.rmse >= r.mae - 1e-12 and r.r2 <= 1
