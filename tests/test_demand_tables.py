"""Demand and flow tables agree with the queries that count the same trips."""

from pyspark.sql import functions as F

from zonewise.operators import grid
from zonewise.plans import eras, hubs
from zonewise.plans.trips import load_cleaned_trips


def test_zone_demand_sums_to_hourly_demand(spark, sf0001):
    table = eras.zone_demand_by_zone(spark, sf0001)
    assert table.columns == ["era", "zone_id", "pickup_hour", "pickup_dow", "pickup_month", "trip_count"]
    got = table.groupBy("era", "zone_id", "pickup_hour").agg(F.sum("trip_count")).collect()
    want = eras.era_hourly_zone_demand(spark, sf0001).where("era != 'yellow_2015'") \
        .select("era", "zone_id", "pickup_hour", "trips").collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want)) and got


def test_flows_per_period_sum_to_all_flows(spark, sf0001):
    flows = hubs.od_matrix_by_period(spark, sf0001, min_trips=1)
    keys = ["origin_lat", "origin_lon", "dest_lat", "dest_lon"]
    got = flows.groupBy(*keys).agg(F.sum("trip_volume")).collect()
    want = grid.od_matrix(load_cleaned_trips(spark, sf0001), 1).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want)) and got
    floor = hubs.od_matrix_by_period(spark, sf0001, min_trips=3)
    assert floor.count() == flows.where("trip_volume >= 3").count()
