"""Feed loading jobs: typed rideshare table, per-file load status, feed row counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonewise.session import Workspace, ensure_workspace
from zonewise.sources import feeds, sinks
from zonewise.sources.tables import SCHEMAS, read_table

_BAD_FEE_SQL = (r"airport_fee IS NOT NULL AND NOT coalesce(regexp_full_match(trim(airport_fee), "
                r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false)")

FILE_STATUS_SQL = f"""
SELECT source_file, count(*) AS rows, count(*) FILTER (WHERE {_BAD_FEE_SQL}) AS bad_values,
       count(*) FILTER (WHERE {_BAD_FEE_SQL}) = 0 AS loaded
FROM rideshare_trips GROUP BY source_file
"""

RIDESHARE_TYPED_SQL = f"""
SELECT CASE WHEN regexp_matches(source_file, '_2019-[0-9]{{2}}') THEN 'fhvhv_2019' ELSE 'fhvhv_2024' END AS era,
       source_file, hvfhs_license_num, dispatching_base_num, pickup_datetime, dropoff_datetime,
       pulocationid, dolocationid, trip_miles, base_passenger_fare,
       TRY_CAST(trim(airport_fee) AS DOUBLE) AS airport_fee,
       CASE WHEN wav_match_flag IN ('Y', '1') THEN true WHEN wav_match_flag IN ('N', '0') THEN false END
         AS wav_match_flag
FROM rideshare_trips
WHERE source_file IN (SELECT source_file FROM ({FILE_STATUS_SQL}) s WHERE loaded)
"""

FEED_ROW_COUNTS_SQL = f"""
SELECT 'green_2015' AS tbl, count(*) AS n FROM green_trips
UNION ALL SELECT 'yellow_2024', count(*) FROM yellow_trips
UNION ALL SELECT 'fhvhv_2019', count(*) FROM ({RIDESHARE_TYPED_SQL}) r WHERE era = 'fhvhv_2019'
UNION ALL SELECT 'fhvhv_2024', count(*) FROM ({RIDESHARE_TYPED_SQL}) r WHERE era = 'fhvhv_2024'
"""


def load_rideshare(spark: SparkSession, data_dir: str, ws: Workspace) -> tuple[DataFrame, DataFrame]:
    """The typed rideshare table, written by monthly file, and the saved status of each file."""
    raw = read_table(spark, data_dir, "rideshare_trips")
    status = sinks.materialize_table(feeds.file_status(raw), ws, "rideshare_file_status")
    typed = sinks.materialize_table(feeds.type_rideshare(raw, status), ws, "rideshare_typed",
                                    partition_by=["source_file"])
    return typed, status


def load_rideshare_files(spark: SparkSession, files: dict[str, str], workspace: Workspace | None = None) -> DataFrame:
    """Load monthly rideshare files (name and path) into the typed rideshare table; returns the status per file.

    Damaged files and those with unreadable values are skipped and reported.
    Both tables are written; loading again replaces them.
    """
    ws = ensure_workspace(spark, workspace)
    stored = {**{f.name: f.dataType for f in SCHEMAS["rideshare_trips"].fields}, "airport_fee": T.DoubleType()}
    target = T.StructType([T.StructField(name, kind) for name, kind in stored.items() if name != "source_file"])
    table, status = feeds.ingest_with_fallback(spark, files, target)
    typed = table.withColumns({"era": feeds.rideshare_era(F.col("source_file")),
                               "wav_match_flag": feeds.flag_value(F.col("wav_match_flag"))})
    sinks.materialize_table(typed.select(*feeds.TYPED_COLUMNS), ws, "rideshare_typed", partition_by=["source_file"])
    return sinks.materialize_table(status, ws, "rideshare_file_status")


def rideshare_typed(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Typed rideshare trips without bad monthly files; written partitioned by source_file."""
    typed, _ = load_rideshare(spark, data_dir, ensure_workspace(spark, workspace))
    return typed.select(*feeds.TYPED_COLUMNS)


def feed_load_job(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Load the monthly rideshare files into one typed table, skipping and reporting bad files.

    Writes the typed table (a rerun replaces it), returns the per-file status
    and logs the row count of each loaded feed table.
    """
    _, status = load_rideshare(spark, data_dir, ensure_workspace(spark, workspace))
    for row in feed_counts(spark, data_dir, status).collect():
        sinks.log.info("%s: %d rows", row["tbl"], row["n"])
    return status


def feed_counts(spark: SparkSession, data_dir: str, status: DataFrame) -> DataFrame:
    """Rows per feed table; those of rideshare come from the counts per file, 0 if no file loads."""
    green = read_table(spark, data_dir, "green_trips", ["vendor_id"]).agg(
        F.lit("green_2015").alias("tbl"), F.count(F.lit(1)).alias("n"))
    yellow = read_table(spark, data_dir, "yellow_trips", ["vendorid"]).agg(
        F.lit("yellow_2024").alias("tbl"), F.count(F.lit(1)).alias("n"))
    counts = green.unionByName(yellow)
    loaded = status.where(F.col("loaded") & F.col("source_file").isNotNull())
    for era in ("fhvhv_2019", "fhvhv_2024"):
        of_era = loaded.where(feeds.rideshare_era(F.col("source_file")) == era)
        counts = counts.unionByName(of_era.agg(F.lit(era).alias("tbl"), F.coalesce(F.sum("rows"), F.lit(0)).alias("n")))
    return counts.orderBy("tbl")


def feed_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled row counts of the loaded feed tables (bad rideshare files not counted)."""
    return feed_counts(spark, data_dir, feeds.file_status(read_table(spark, data_dir, "rideshare_trips")))
