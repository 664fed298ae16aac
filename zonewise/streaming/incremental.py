"""Incremental counts over files that keep arriving.

A file stream is read in micro-batches; each batch is counted on its own
(a stateless aggregate, combined map-side) and its partial counts are
written to the sink folder `batch_id=<n>`. The current table is the sum of
all partial counts. Because there is no streaming state, nothing is
dropped for lateness: a late row simply counts in the batch that reads it.

Exactly once: the checkpoint records which files each batch read, so a
restart replays an unfinished batch with the same id and the same files.
A batch whose output committed (has `_SUCCESS`) is skipped on replay; an
unfinished one is rewritten in place.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def file_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_batch: int = 1) -> DataFrame:
    """A Parquet file stream over a folder or glob, `max_files_per_batch` files a batch."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_batch)
            .parquet(path))


def run_partial_counts(stream: DataFrame, count_batch: Callable[[DataFrame], DataFrame],
                       sink: str, checkpoint: str, until_caught_up: bool = True):
    """Start the stream writing each batch's partial counts to `sink/batch_id=<n>`.

    With `until_caught_up` the query processes what is there and stops
    (availableNow); otherwise it keeps running and the caller owns it.
    """
    spark = stream.sparkSession

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        out = f"{sink}/batch_id={batch_id}"
        if _exists(spark, f"{out}/_SUCCESS"):
            return
        count_batch(batch).write.mode("overwrite").parquet(out)

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    if until_caught_up:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def current_counts(spark: SparkSession, sink: str, keys: list[str], count_col: str,
                   schema: T.StructType) -> DataFrame:
    """The up-to-date table: partial counts of every committed batch summed per key."""
    if not _exists(spark, sink):  # no batch has been written yet
        return spark.createDataFrame([], schema)
    parts = spark.read.schema(schema).parquet(sink)
    return parts.groupBy(*keys).agg(F.sum(count_col).cast("bigint").alias(count_col))
