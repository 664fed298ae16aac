import pytest

from oracle import assert_same, duck
from zonewise.operators import zones as zone_ops
from zonewise.plans import zones
from zonewise.sources.tables import SCHEMAS

CASES = [
    ("zone_centroids", zones.zone_centroids, zones.ZONE_CENTROIDS_SQL),
    ("zone_planar_coordinates", zones.zone_planar_coordinates, zones.ZONE_PLANAR_SQL),
    ("zone_dimension_check", zones.zone_dimension_check, zones.ZONE_DIMENSION_CHECK_SQL),
    ("point_in_zone", zones.point_in_zone, zones.POINT_IN_ZONE_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql_statement(spark, request, which, name, fn, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(fn(spark, data_dir), duck(data_dir), sql, rel=1e-9, abs_tol=1e-9)


def test_planar_round_trip(spark, sf001):
    for r in zones.zone_planar_coordinates(spark, sf001).collect():
        assert abs(r.lat - r.lat_back) < 1e-9 and abs(r.lon - r.lon_back) < 1e-9


def test_concave_zone_hole_and_two_parts(spark):
    # Made-up zones: an L shape, a square with a square hole, and two squares far apart.
    ring = lambda *points: [{"lon": x / 100 - 74, "lat": y / 100 + 40} for x, y in [*points, points[0]]]
    square = lambda x, y, size: ring((x, y), (x + size, y), (x + size, y + size), (x, y + size))
    shapes = [("1", [[ring((0, 0), (6, 0), (6, 2), (2, 2), (2, 6), (0, 6))]]),
              ("02", [[square(10, 0, 6), square(12, 2, 2)]]), ("3", [[square(20, 0, 1)], [square(24, 0, 1)]]),
              ("NV", [[square(40, 0, 5)]]), ("5", None)]
    table = spark.createDataFrame([(i, "n", "b", g) for i, g in shapes], SCHEMAS["taxi_zones"])
    points = {(1, 1): 1, (5, 1): 1, (1, 5): 1, (1.99, 5.9): 1, (4, 4): None, (2.01, 2.01): None, (11, 3): 2, (13, 3): None,
              (15.99, 5.99): 2, (20.5, 0.5): 3, (24.5, 0.5): 3, (22, 0.5): None, (42, 2): None, (-1, 1): None}
    rows = spark.createDataFrame([(x / 100 - 74, y / 100 + 40, f"{x},{y}") for x, y in points] * 2 + [(None, 40.0, "null")],
                                 "lon double, lat double, name string")
    for cells in (50, 500, 3000):
        found = zone_ops.point_in_zone(rows, table, "lon", "lat", cells_per_degree=cells).collect()
        assert sorted((r.name, r.zone_id) for r in found) == sorted(
            (f"{x},{y}", zone) for (x, y), zone in points.items() if zone for _ in range(2))
    centres = {r.zone_id: (round((r.lon + 74) * 100, 6), round((r.lat - 40) * 100, 6))
               for r in zone_ops.zone_centroids(table).collect()}
    assert centres == {1: (2.2, 2.2), 2: (13.0, 3.0), 3: (22.5, 0.5)}


def test_wide_zones_have_few_cells_and_lose_no_point(spark):
    # Made-up zones: a triangle ten degrees wide, a small square inside it and one beside it.
    ring = lambda *points: [{"lon": float(x), "lat": float(y)} for x, y in [*points, points[0]]]
    square = lambda x, y: [[ring((x, y), (x + 0.01, y), (x + 0.01, y + 0.01), (x, y + 0.01))]]
    table = spark.createDataFrame([("9", "wide", "b", [[ring((0, 0), (10, 0), (0, 10))]]), ("2", "in", "b", square(2, 2)),
                                   ("3", "out", "b", square(8, 8))], SCHEMAS["taxi_zones"])
    zones = zone_ops.valid_zones(table)
    assert len(zone_ops.cover_levels(zones)) == 2
    assert zone_ops.zone_cover(zones).where("zone_id = 9").count() < 4000
    points = {(2.005, 2.005): [2, 9], (8.005, 8.005): [3], (1.0, 8.9): [9], (4.999, 5.0): [9], (5.001, 5.0): [], (-0.001, 3.0): []}
    rows = spark.createDataFrame([(*p, str(p)) for p in points], "lon double, lat double, name string")
    inside = sorted((r.name, r.zone_id) for r in zone_ops.point_in_zone(rows, table, "lon", "lat").collect())
    assert inside == sorted((str(p), zone) for p, found in points.items() for zone in found)
    every = {r.name: r.zone_id for r in zone_ops.zone_or_null(rows, table, "lon", "lat").collect()}
    assert every == {str(p): min(found, default=None) for p, found in points.items()}
