"""Writing and re-reading tables, CSV exports and JSON documents."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from zonewise.session import Workspace

log = logging.getLogger("zonewise")


def materialize_table(df: DataFrame, ws: Workspace, name: str,
                      partition_by: list[str] | None = None) -> DataFrame:
    """Write `df` as Parquet under the run's folder, register it as a view and scan it back.

    Later steps read the written table instead of recomputing its lineage,
    and a lost executor only costs the tasks of the current stage.
    """
    path = ws.table_path(name)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    # The declared schema also reads a partitioned table without rows.
    out = df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
    out.createOrReplaceTempView(name)
    return out


def replace_partitions(df: DataFrame, ws: Workspace, name: str, partition_by: list[str]) -> DataFrame:
    """Replace the partitions of a written table that `df` has rows for, and scan the whole table."""
    path = ws.table_path(name)
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def publish_table(df: DataFrame, ws: Workspace, name: str) -> DataFrame:
    """Publish `df` as the catalog table `name`, in place of what that table held, and read it by name.

    The rows are written to a new folder first; then the table is pointed at
    it, in one step of the catalog. Until then, readers get the old rows, also
    if the write fails. Sessions find the table for as long as their catalog
    lasts, so one that is shared by applications keeps it for all of them. Old
    folders stay for readers that are still at work. A table of another schema
    is not replaced but reported.
    """
    spark = df.sparkSession
    spark.catalog.dropTempView(name)  # it would hide the table
    path = f"{ws.path}/published/{name}-{uuid.uuid4().hex[:8]}"
    exists = spark.catalog.tableExists(name)
    if exists and (old := spark.table(name).schema.simpleString()) != df.schema.simpleString():
        raise ValueError(f"table {name} has other columns: {old}")
    if exists:
        df.write.parquet(path)
        spark.sql(f"ALTER TABLE `{name}` SET LOCATION '{path}'")
    else:
        df.write.format("parquet").option("path", path).saveAsTable(name)
    spark.catalog.refreshTable(name)
    return spark.table(name)


def write_json_documents(df: DataFrame, ws: Workspace, name: str,
                         partition_by: list[str] | None = None) -> str:
    """Write one JSON line per row (optionally one folder per key); return the path."""
    path = ws.table_path(name)
    writer = df.write.mode("overwrite").option("ignoreNullFields", "false")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.json(path)
    return path


def read_json_documents(df_schema: T.StructType, spark, path: str) -> DataFrame:
    return spark.read.schema(df_schema).json(path)


def csv_export_import(df: DataFrame, ws: Workspace, name: str, order_by: list[str],
                      max_rows: int | None = None) -> DataFrame:
    """Write an ordered CSV with one header line and read it back with the declared types.

    The sort is a range-partitioned global sort and `max_rows` a top-k; the
    file is written by one task so that it has exactly one header line and
    keeps the order, which bounds the export to what one file should hold.
    Strings are always quoted, so leading or trailing blanks, commas and
    quotes survive; empty strings and nulls are told apart.
    """
    schema = df.schema
    ordered = df.orderBy(*order_by)
    if max_rows is not None:
        ordered = ordered.limit(max_rows)
    path = ws.table_path(name)
    (ordered.coalesce(1).write.mode("overwrite")
     .option("header", "true").option("quoteAll", "true").option("escape", '"')
     .option("nullValue", "").option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .csv(path))
    back = (df.sparkSession.read.schema(schema)
            .option("header", "true").option("escape", '"').option("mode", "FAILFAST")
            .option("nullValue", "").option("emptyValue", "")
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .csv(path))
    return back.orderBy(*order_by)


def report_count(df: DataFrame, label: str) -> int:
    """Count rows and log the figure (a load sanity check)."""
    n = df.count()
    log.info("%s: %d rows", label, n)
    return n
