import pytest
from pyspark.sql import functions as F

from oracle import assert_same, duck
from zonewise.operators import reconciliation as ops
from zonewise.operators import zones as zone_ops
from zonewise.plans import eras, reconciliation
from zonewise.session import Workspace
from zonewise.sources.tables import read_table

FEED_ERAS = {"coord_trips": ["yellow_2015"], "green_trips": ["green_2015"], "yellow_trips": ["yellow_2024"],
             "rideshare_trips": ["fhvhv_2019", "fhvhv_2024"]}


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_account_is_whole_and_agrees_with_the_eras(spark, request, which):
    data_dir = request.getfixturevalue(which)
    ws = Workspace(spark)
    account = reconciliation.feed_reconciliation_job(spark, data_dir, ws)
    assert_same(account, duck(data_dir), reconciliation.FEED_RECONCILIATION_SQL)
    rows = account.collect()
    counted = {r.era: r.trips for r in eras.era_zone_period_job(spark, data_dir).groupBy("era").agg(F.sum("trips").alias("trips")).collect()}
    for feed, feed_eras in FEED_ERAS.items():
        own = {r.outcome: r.trips for r in rows if r.feed == feed}
        raw = read_table(spark, data_dir, feed)
        assert sum(own.values()) == raw.count()
        assert own.pop(ops.COUNTED, 0) == sum(counted.get(era, 0) for era in feed_eras)
        aside = spark.table(f"set_aside_{feed}")
        assert {r.outcome: r["count"] for r in aside.groupBy("outcome").count().collect()} == own
        assert aside.columns == [*raw.columns, "outcome"]
        assert aside.drop("outcome").exceptAll(raw).isEmpty()  # the rows as they came, repeats included


def test_the_first_reason_counts(spark):
    rows = spark.createDataFrame([(True, None), (None, True), (True, True), (None, None)], "a boolean, b boolean")
    found = [r[0] for r in rows.select(ops.first_reason({"a": F.col("a"), "b": F.col("b")})).collect()]
    assert found == ["a", "b", "a", "counted"]


def test_points_outside_all_zones_stay(spark, sf0001):
    zones = read_table(spark, sf0001, "taxi_zones")
    points = read_table(spark, sf0001, "coord_trips", ["trip_id", "pickup_longitude", "pickup_latitude"])
    every = zone_ops.zone_or_null(points, zones, "pickup_longitude", "pickup_latitude")
    inside = zone_ops.point_in_zone(points, zones, "pickup_longitude", "pickup_latitude")
    assert every.count() == points.count() > inside.count()
    assert every.where("zone_id is not null").exceptAll(inside).isEmpty() and inside.exceptAll(every).isEmpty()
