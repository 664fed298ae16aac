import pytest

from oracle import assert_same, duck
from zonewise.operators import profile
from zonewise.plans import trips
from zonewise.session import Workspace

CASES = [
    ("zone_demand", trips.zone_demand, trips.ZONE_DEMAND_SQL),
    ("od_matrix", trips.od_matrix, trips.OD_MATRIX_SQL),
    ("demand_heatmap", trips.demand_heatmap, trips.DEMAND_HEATMAP_SQL),
    ("period_share", trips.period_share, trips.PERIOD_SHARE_SQL),
    ("period_share_in_sql", trips.period_share_in_sql, trips.PERIOD_SHARE_SQL),
    ("hourly_volume", trips.hourly_volume, trips.HOURLY_VOLUME_SQL),
    ("weekday_volume", trips.weekday_volume, trips.WEEKDAY_VOLUME_SQL),
    ("monthly_volume", trips.monthly_volume, trips.MONTHLY_VOLUME_SQL),
    ("distance_histogram", trips.distance_histogram, trips.DISTANCE_HISTOGRAM_SQL),
    ("trip_validation_report", trips.trip_validation_report, trips.TRIP_VALIDATION_SQL),
    ("trip_cleaning_job", trips.trip_cleaning_job, trips.TRIP_CLEANING_SQL),
    ("eda_overview_job", trips.eda_overview_job, trips.EDA_OVERVIEW_SQL),
    ("trip_profile_job", trips.trip_profile_job, trips.TRIP_PROFILE_SQL),
    ("standardize_pickups", trips.standardize_pickups, trips.STANDARDIZE_PICKUPS_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql_statement(spark, request, which, name, fn, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(fn(spark, data_dir), duck(data_dir), sql, rel=1e-9, abs_tol=1e-9)


def test_a_column_without_values_keeps_its_row_of_quartiles(spark):
    rows = spark.createDataFrame([(1.0, None), (3.0, None), (None, None)], "a double, b double")
    for df, count in ((rows, 2), (rows.where("false"), 0)):
        found = [tuple(r) for r in profile.approx_quartiles(df, ["a", "b"]).collect()]
        assert found == [("a", count, *((1.0, 1.0, 3.0) if count else (None,) * 3)), ("b", 0, None, None, None)]


def test_the_overview_writes_the_volumes(spark, sf001):
    ws = Workspace(spark)
    trips.eda_overview_job(spark, sf001, ws)
    for volume in (trips.hourly_volume, trips.weekday_volume, trips.monthly_volume):
        want = volume(spark, sf001)
        written = spark.read.parquet(ws.table_path(volume.__name__))
        assert written.columns == want.columns and sorted(written.collect()) == sorted(want.collect())
