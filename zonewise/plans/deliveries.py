"""Monthly rideshare files that are delivered again: replace their rows, refresh only the counts they touch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonewise.session import Workspace
from zonewise.sources import sinks

ROWS, FILE_COUNTS, MONTH_COUNTS = "delivered_trips", "file_zone_counts", "month_zone_counts"


def _table(ws: Workspace, name: str, like: DataFrame, partition_by: str) -> DataFrame:
    """The table as it stands; made without rows, and with the columns of `like`, where there is none yet."""
    if not ws.has(name):
        sinks.materialize_table(like.limit(0), ws, name, [partition_by])
    return ws.spark.read.schema(like.schema).parquet(ws.table_path(name))


def deliver(rows: DataFrame, ws: Workspace) -> list:
    """Take in one delivery of one or more whole monthly files; returns the months that were refreshed.

    `rows` holds the files' trips with their `source_file`. They replace all
    rows of an earlier delivery of the same files and no others. Trips are
    counted per file, month of pickup and zone, so refreshing a month adds up
    a few counts of each file and reads no trips of other files. Trips without
    a zone or a pickup time are stored, not counted.

    The months are refreshed before the files' own counts are replaced. A
    delivery that was stopped therefore still finds all months it touches when
    it is repeated, and repeating one changes nothing.
    """
    _table(ws, ROWS, rows, "source_file")
    files = ws.save(rows.select("source_file").distinct(), "delivery_files")
    stored = sinks.replace_partitions(rows, ws, ROWS, ["source_file"]).join(F.broadcast(files), "source_file", "left_semi")
    month = F.trunc("pickup_datetime", "month").alias("pickup_month")
    new = ws.save(stored.where("pulocationid is not null and pickup_datetime is not null")
                  .groupBy("source_file", month, F.col("pulocationid").alias("zone_id"))
                  .agg(F.count(F.lit(1)).alias("trips")), "delivery_counts")
    old = _table(ws, FILE_COUNTS, new, "source_file").select(*new.columns)
    before = old.join(F.broadcast(files), "source_file", "left_semi")
    touched = ws.save(before.select("pickup_month").union(new.select("pickup_month")).distinct(), "delivery_months")

    counts = old.join(F.broadcast(files), "source_file", "left_anti").unionByName(new)
    # A month that lost all its trips keeps one row without a zone, so that its old rows are replaced as well.
    months = touched.join(counts, "pickup_month", "left").groupBy("pickup_month", "zone_id").agg(F.sum("trips").alias("trips"))
    _table(ws, MONTH_COUNTS, months, "pickup_month")
    sinks.replace_partitions(months, ws, MONTH_COUNTS, ["pickup_month"])
    # A file without any counted trip would keep its old counts; a row of no month and no trips replaces them.
    own = files.join(new, "source_file", "left").select(*new.columns)
    sinks.replace_partitions(own, ws, FILE_COUNTS, ["source_file"])
    return sorted(r.pickup_month for r in touched.where("pickup_month is not null").collect())


def monthly_zone_counts(ws: Workspace) -> DataFrame:
    """Trips per month of pickup and zone over the latest delivery of every file."""
    schema = "zone_id bigint, trips bigint, pickup_month date"
    return ws.spark.read.schema(schema).parquet(ws.table_path(MONTH_COUNTS)).where("zone_id is not null").select(
        "pickup_month", "zone_id", "trips")
