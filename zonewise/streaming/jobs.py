"""Streaming jobs: cell-hour demand and rideshare era-zone counts kept current."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonewise.operators import cleaning, eras, grid
from zonewise.operators import zones as zone_ops
from zonewise.operators.joins import checked_broadcast
from zonewise.session import Workspace, ensure_workspace
from zonewise.sources.tables import SCHEMAS, read_table, table_path
from zonewise.streaming.incremental import current_counts, file_stream, run_partial_counts

DEMAND_SCHEMA = T.StructType([
    T.StructField("lat_bucket", T.DoubleType()), T.StructField("lon_bucket", T.DoubleType()),
    T.StructField("pickup_hour", T.IntegerType()), T.StructField("pickup_dow", T.IntegerType()),
    T.StructField("pickup_month", T.IntegerType()), T.StructField("trip_count", T.LongType())])

ERA_COUNTS_SCHEMA = T.StructType([
    T.StructField("era", T.StringType()), T.StructField("period", T.StringType()),
    T.StructField("zone_id", T.LongType()), T.StructField("trips", T.LongType())])


def demand_counts(batch: DataFrame) -> DataFrame:
    """Partial cell-hour demand counts of one batch of raw coordinate trips."""
    return grid.zone_demand(cleaning.cleaned_trips(batch))


def stream_zone_demand(spark: SparkSession, source: str, sink: str, checkpoint: str) -> DataFrame:
    """Process every coordinate-trip file under `source` not yet seen; return the current table."""
    run_partial_counts(file_stream(spark, source, SCHEMAS["coord_trips"]), demand_counts, sink, checkpoint)
    return current_counts(spark, sink, grid.DEMAND_KEYS, "trip_count", DEMAND_SCHEMA)


def era_counts(zone_ids: DataFrame):
    def count(batch: DataFrame) -> DataFrame:
        pickups = eras.normalize_feed(batch, eras.RIDESHARE_ERAS, "pickup_datetime", "pulocationid")
        counts = pickups.groupBy("era", "period", "zone_id").agg(F.count(F.lit(1)).alias("trips"))
        return counts.join(zone_ids, "zone_id", "left_semi").select(
            "era", "period", "zone_id", "trips")
    return count


def stream_era_zone_counts(spark: SparkSession, source: str, zones: DataFrame, sink: str,
                           checkpoint: str) -> DataFrame:
    """Process every rideshare delivery under `source` not yet seen; return current era-zone counts."""
    zone_ids = checked_broadcast(zone_ops.valid_zones(zones).select("zone_id").checkpoint())
    run_partial_counts(file_stream(spark, source, SCHEMAS["rideshare_trips"]), era_counts(zone_ids),
                       sink, checkpoint)
    return current_counts(spark, sink, ["era", "period", "zone_id"], "trips", ERA_COUNTS_SCHEMA)


def _as_glob(path: str) -> str:
    """A file stream source needs a folder or a glob; a single file is matched by a glob."""
    head, tail = path.rsplit("/", 1)
    return f"{head}/{tail[:-1]}[{tail[-1]}]"


def streaming_zone_demand(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Cell-hour demand kept current as coordinate-trip files arrive under the data folder."""
    ws = ensure_workspace(spark, workspace)
    return stream_zone_demand(spark, _as_glob(table_path(data_dir, "coord_trips")), ws.table_path("zone_demand_stream"),
                              ws.table_path("zone_demand_stream_checkpoint"))


def streaming_era_zone_counts(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Rideshare pickups per era, period and zone kept current as monthly deliveries arrive."""
    ws = ensure_workspace(spark, workspace)
    zones = read_table(spark, data_dir, "taxi_zones")
    return stream_era_zone_counts(spark, _as_glob(table_path(data_dir, "rideshare_trips")), zones,
                                  ws.table_path("era_counts_stream"), ws.table_path("era_counts_stream_checkpoint"))
