"""The study's derived tables, published under fixed names for other sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonewise.plans import trips
from zonewise.plans.eras import load_era_zone_period
from zonewise.plans.zones import load_zone_dimension
from zonewise.session import Workspace, ensure_workspace
from zonewise.sources import sinks


def study_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The tables by name."""
    cleaned = trips.load_cleaned_trips(spark, data_dir)
    return {
        "cleaned_trips": cleaned.drop("time_period", "day_type"),
        "trips_with_period": cleaned,
        "zone_demand": trips.zone_demand(spark, data_dir),
        "od_matrix": trips.od_matrix(spark, data_dir),
        "zone_centroids": load_zone_dimension(spark, data_dir),
        "era_zone_period": load_era_zone_period(spark, data_dir),
    }


def study_tables_job(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Publish the derived tables in the session's catalog, each replaced in one step; returns their row counts.

    A reader gets all old rows of a table or all new ones, and a failed write
    leaves the old table in place.
    """
    ws = ensure_workspace(spark, workspace)
    counts = [(name, sinks.publish_table(table, ws, name).count()) for name, table in study_tables(spark, data_dir).items()]
    return spark.createDataFrame(counts, "table_name string, n_rows long")
