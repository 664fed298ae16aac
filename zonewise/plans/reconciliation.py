"""Account of every raw trip: counted in a zone, or set aside for the first reason that excluded it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewise.operators import eras as era_ops
from zonewise.operators import reconciliation as ops
from zonewise.plans.eras import PICKUPS_SQL
from zonewise.plans.trips import CLEANED_TRIPS_SQL
from zonewise.plans.zones import VALID_ZONES_SQL
from zonewise.session import Workspace, ensure_workspace
from zonewise.sources import sinks
from zonewise.sources.tables import read_table

# --- the same result stated as DuckDB SQL (used by the tests) ---

_KNOWN = f"IN (SELECT zone_id FROM ({VALID_ZONES_SQL}) v)"

FEED_RECONCILIATION_SQL = f"""
WITH coordinate AS (
    SELECT (SELECT count(*) FROM coord_trips) AS total, (SELECT count(*) FROM ({CLEANED_TRIPS_SQL}) c) AS clean,
           (SELECT count(*) FROM ({PICKUPS_SQL}) p WHERE era = 'yellow_2015') AS counted),
rows AS (
    SELECT 'coord_trips' AS feed, unnest(['failed_cleaning', 'unmapped_zone', 'counted']) AS outcome,
           unnest([total - clean, clean - counted, counted]) AS trips FROM coordinate
    UNION ALL
    SELECT 'green_trips', CASE WHEN pickup_location_id IS NULL THEN 'no_zone_id'
           WHEN NOT regexp_full_match(trim(pickup_location_id), '[0-9]+') THEN 'unreadable_zone_id'
           WHEN TRY_CAST(trim(pickup_location_id) AS BIGINT) {_KNOWN} THEN 'counted' ELSE 'unmapped_zone' END, 1
    FROM green_trips
    UNION ALL
    SELECT 'yellow_trips', CASE WHEN year(tpep_pickup_datetime) IS DISTINCT FROM 2024 THEN 'other_year'
           WHEN pulocationid IS NULL THEN 'no_zone_id' WHEN pulocationid {_KNOWN} THEN 'counted' ELSE 'unmapped_zone' END, 1
    FROM yellow_trips
    UNION ALL
    SELECT 'rideshare_trips', CASE WHEN coalesce(year(pickup_datetime), 0) NOT IN (2019, 2024) THEN 'other_year'
           WHEN pulocationid IS NULL THEN 'no_zone_id' WHEN pulocationid {_KNOWN} THEN 'counted' ELSE 'unmapped_zone' END, 1
    FROM rideshare_trips)
SELECT feed, outcome, CAST(sum(trips) AS BIGINT) AS trips, sum(trips) / sum(sum(trips)) OVER (PARTITION BY feed) AS share
FROM rows GROUP BY feed, outcome HAVING sum(trips) > 0
"""


def feed_outcomes(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The raw rows of each of the four feeds with their `outcome`."""
    zones = read_table(spark, data_dir, "taxi_zones")
    zone_dim = era_ops.zone_dimension(zones)
    table = lambda name: read_table(spark, data_dir, name)
    return {
        "coord_trips": ops.coordinate_outcomes(table("coord_trips"), zones),
        "green_trips": ops.zone_outcomes(table("green_trips"), zone_dim, "pickup_location_id", "pickup_datetime", text_id=True),
        "yellow_trips": ops.zone_outcomes(table("yellow_trips"), zone_dim, "pulocationid", "tpep_pickup_datetime",
                                          list(era_ops.YELLOW_ERAS)),
        "rideshare_trips": ops.zone_outcomes(table("rideshare_trips"), zone_dim, "pulocationid", "pickup_datetime",
                                             list(era_ops.RIDESHARE_ERAS)),
    }


def feed_reconciliation_job(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Trips of every feed by what became of them: feed, outcome, trips and share of the feed.

    The rows that were set aside are written, each with its outcome, to a
    table `set_aside_<feed>` per feed with a folder per outcome. Those tables
    are small, so their counts and the row counts that Parquet keeps make the
    whole account, and the feeds are read once.
    """
    ws = ensure_workspace(spark, workspace)
    accounts = []
    for feed, rows in feed_outcomes(spark, data_dir).items():
        aside = sinks.materialize_table(rows.where(F.col("outcome") != ops.COUNTED), ws, f"set_aside_{feed}", ["outcome"])
        lost = aside.groupBy("outcome").agg(F.count(F.lit(1)).alias("trips"))
        total = read_table(spark, data_dir, feed).agg(F.count(F.lit(1)).alias("trips"))
        counted = total.union(lost.select(-F.col("trips"))).agg(F.lit(ops.COUNTED).alias("outcome"), F.sum("trips").alias("trips"))
        accounts.append(lost.unionByName(counted).where("trips > 0").select(F.lit(feed).alias("feed"), "outcome", "trips"))
    account = sinks.materialize_table(era_ops.union_feeds(accounts), ws, "feed_reconciliation")
    totals = account.groupBy("feed").agg(F.sum("trips").alias("_total"))
    return account.join(F.broadcast(totals), "feed").select(
        "feed", "outcome", "trips", (F.col("trips") / F.col("_total")).alias("share")).orderBy("feed", F.desc("trips"))
