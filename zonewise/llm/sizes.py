"""Joins with tables that are mostly small, and scans that are cut alike."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Rows of a few numbers: at most some 60 MB in memory.
BROADCAST_ROWS = 1_000_000


def small(saved: DataFrame, most_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Broadcast a saved table of a few numeric columns up to `most_rows`; leave a larger one to a shuffle join."""
    return F.broadcast(saved) if saved.count() <= most_rows else saved


def pin_file_splits(spark: SparkSession) -> None:
    """Cut files alike in every later scan of the session, also after executors were lost.

    Row numbers from `monotonically_increasing_id` depend on the cut, which
    otherwise follows the number of cores at the time.
    """
    name = "spark.sql.files.minPartitionNum"
    if spark.conf.get(name, None) is None:
        spark.conf.set(name, str(spark.sparkContext.defaultParallelism))


def bound_batches(spark: SparkSession, most: str = "4m") -> None:
    """Send texts to Python in batches of up to `most` bytes, of which a worker may hold several copies at a time."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", most)
