import math
import random

import pytest

from oracle import assert_same, duck
from zonewise.operators import free_cabs as operator
from zonewise.operators.free_cabs import nearest_free_cab
from zonewise.plans import free_cabs
from zonewise.session import Workspace


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql_statement(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same(free_cabs.free_cab_distance_job(spark, data_dir), duck(data_dir), free_cabs.FREE_CAB_DISTANCE_SQL)


@pytest.mark.parametrize("unit_rows, pairs", [(operator.UNIT_ROWS, operator.PAIRS), (150, 100)])
def test_equals_all_pairs_where_cabs_are_dense(spark, monkeypatch, unit_rows, pairs):
    monkeypatch.setattr(operator, "UNIT_ROWS", unit_rows)
    monkeypatch.setattr(operator, "PAIRS", pairs)
    # Made-up trips within an hour: most at busy ranks, some far away, some without an end.
    draw = random.Random(3)
    place = lambda: (round(40.7 + draw.choice([0, 0, 0.004, 0.1]) + draw.random() / 300, 4), round(-74 + draw.random() / 200, 4))
    trips = [(*place(), start, *place(), draw.choice([None, start, start + draw.randrange(1, 1500)]))
             for start in (draw.randrange(3600) for _ in range(600))]
    table = spark.createDataFrame(trips, "pickup_lat double, pickup_lon double, s int, dropoff_lat double, dropoff_lon double, e int")
    stamp = lambda name: f"cast(timestamp_seconds({name}) AS timestamp_ntz)"
    table = table.selectExpr("*", f"{stamp('s')} AS pickup_datetime", f"{stamp('e')} AS dropoff_datetime")

    def km(a, b):
        (p, q), (r, s) = (map(math.radians, x) for x in (a, b))
        return 2 * 6371.0 * math.asin(math.sqrt(math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2))

    found = {(r.pickup_lat, r.pickup_lon, r.pickup_datetime.minute * 60 + r.pickup_datetime.second): r.cab_km
             for r in nearest_free_cab(table.drop("s", "e"), Workspace(spark), minutes=5).collect()}
    assert len(found) == len({t[:3] for t in trips})
    for lat, lon, start, *_ in trips:
        near = [km((lat, lon), t[3:5]) for t in trips if t[5] is not None and t[5] > t[2] and start - 300 <= t[5] <= start]
        assert found[lat, lon, start] == (pytest.approx(min(near), abs=1e-9) if near else None)


def test_little_is_moved_and_written(spark, tmp_path):
    # Made-up trips over a day, each in a place of its own: what is written grows with them, not with the cells searched.
    trips = spark.range(20_000).selectExpr(
        "40.6 + rand(1) / 5 AS pickup_lat", "-74 + rand(2) / 5 AS pickup_lon", "40.6 + rand(3) / 5 AS dropoff_lat",
        "-74 + rand(4) / 5 AS dropoff_lon", "cast(timestamp_seconds(id * 4) AS timestamp_ntz) AS pickup_datetime",
        "cast(timestamp_seconds(id * 4 + 600) AS timestamp_ntz) AS dropoff_datetime")
    trips.write.parquet(f"{tmp_path}/trips")
    trips = spark.read.parquet(f"{tmp_path}/trips")
    size = lambda path: sum(f.stat().st_size for f in path.rglob("*.parquet"))
    ws = Workspace(spark, f"{tmp_path}/run")
    assert nearest_free_cab(trips, ws).count() == 20_000
    assert size(tmp_path / "run") < 1.5 * size(tmp_path / "trips")
