import os

from pyspark.sql import functions as F

from oracle import assert_same, duck
from zonewise.plans.eras import ERA_ZONE_PERIOD_SQL
from zonewise.plans.trips import ZONE_DEMAND_SQL
from zonewise.sources.tables import read_table
from zonewise.streaming import jobs


def test_streaming_zone_demand_equals_batch(spark, sf001):
    assert_same(jobs.streaming_zone_demand(spark, sf001), duck(sf001), ZONE_DEMAND_SQL)


def test_streaming_era_counts_equals_batch(spark, sf001):
    sql = f"SELECT era, period, zone_id, trips FROM ({ERA_ZONE_PERIOD_SQL}) e WHERE era LIKE 'fhvhv%'"
    assert_same(jobs.streaming_era_zone_counts(spark, sf001), duck(sf001), sql)


def test_restart_neither_loses_nor_double_counts(spark, sf001, scratch):
    # Deliver the trips as four files, in an order unrelated to pickup time.
    src = os.path.join(scratch, "incoming")
    raw = read_table(spark, sf001, "coord_trips").withColumn("_part", F.col("trip_id") % 4)
    parts = [raw.where(F.col("_part") == i).drop("_part") for i in range(4)]
    sink, ckpt = os.path.join(scratch, "sink"), os.path.join(scratch, "ckpt")
    for i in (3, 1):
        parts[i].coalesce(1).write.parquet(os.path.join(src, f"delivery_{i}"))
    first = jobs.stream_zone_demand(spark, os.path.join(src, "*"), sink, ckpt)
    assert first.agg(F.sum("trip_count")).first()[0] > 0
    # Restart on the same checkpoint after more files arrived; rerun once more with nothing new.
    for i in (0, 2):
        parts[i].coalesce(1).write.parquet(os.path.join(src, f"delivery_{i}"))
    jobs.stream_zone_demand(spark, os.path.join(src, "*"), sink, ckpt)
    final = jobs.stream_zone_demand(spark, os.path.join(src, "*"), sink, ckpt)
    assert_same(final, duck(sf001), ZONE_DEMAND_SQL)
