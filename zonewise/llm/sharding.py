"""Shards of bounded size by extendible hashing.

A directory maps hash prefixes to shards. It starts with one shard; a shard
above the byte limit is split on one more hash bit, the others stay whole, so
shards adapt to skew and adding documents later only splits the shards that
outgrow the limit. Everything is DataFrame work on sizes; texts move only when
the shards are written.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewise.llm.sizes import pin_file_splits
from zonewise.session import Workspace

HASH_BITS = 63
KEY_BITS = 32
# A pass measures prefixes this many bits beyond the depth at which evenly
# spread data would fit, so that one pass settles all but very skewed keys.
SLACK_BITS = 4
SHARD_BYTES = 64 << 20
SHARD_COLUMNS = ("shard_id", "shard_depth", "shard_bytes", "shard_rows")


def text_bytes(column: str = "text") -> Column:
    """UTF-8 bytes of a text; a null text takes none."""
    return F.coalesce(F.octet_length(column), F.lit(0)).cast("long")


def _hash_path(key: str) -> Column:
    """63 bits to split on: 32 of the key's hash, then 31 of the row's place in the table.

    The second part tells rows with the same key apart, so a key that holds
    a large share of all rows is split like any other oversized bucket.
    """
    by_key = F.shiftrightunsigned(F.xxhash64(key), 64 - KEY_BITS)
    by_place = F.shiftrightunsigned(F.xxhash64(F.monotonically_increasing_id()), KEY_BITS + 1)
    return F.shiftleft(by_key, HASH_BITS - KEY_BITS).bitwiseOR(by_place)


def _prefix(path: str, bits: int) -> Column:
    # Java shifts by the low six bits of the count, so 63 zero bits are fine.
    return F.shiftrightunsigned(F.col(path), HASH_BITS - bits)


def _measure(rows: DataFrame, start: int, stop: int, limit: int) -> DataFrame:
    """Buckets of all prefix lengths from `start` to `stop`, with bytes, rows and whether they fit."""
    cells = rows.groupBy(_prefix("path", stop).alias("cell")).agg(
        F.sum("size").alias("shard_bytes"), F.count("*").alias("shard_rows"))
    levels = cells.withColumn("shard_depth", F.explode(F.sequence(F.lit(start), F.lit(stop))))
    buckets = levels.groupBy("shard_depth", F.expr(f"shiftrightunsigned(cell, {stop} - shard_depth)").alias("prefix")) \
        .agg(F.sum("shard_bytes").alias("shard_bytes"), F.sum("shard_rows").alias("shard_rows"))
    fits = (F.col("shard_bytes") <= limit) | (F.col("shard_rows") == 1) | (F.col("shard_depth") == HASH_BITS)
    return buckets.withColumn("fits", fits)


def _directory(buckets: DataFrame, stop: int) -> DataFrame:
    """Every prefix of `stop` bits with its shard: the first bucket on the way down that fits."""
    halves = buckets.where("not fits").select(
        (F.col("shard_depth") + 1).alias("shard_depth"),
        F.explode(F.expr("array(2 * prefix, 2 * prefix + 1)")).alias("prefix"))
    shards = buckets.join(halves, ["shard_depth", "prefix"], "left_semi").unionByName(
        buckets.where("shard_depth = 0")).where("fits")
    return shards.select(
        F.explode(F.expr(f"sequence(shiftleft(prefix, {stop} - shard_depth), "
                         f"shiftleft(prefix + 1, {stop} - shard_depth) - 1)")).alias("cell"),
        F.expr("lpad(bin(prefix), shard_depth, '0')").alias("shard_id"),
        "shard_depth", "shard_bytes", "shard_rows")


def assign_shards(docs: DataFrame, ws: Workspace, key: str = "doc_id", size: Column | None = None,
                  limit: int = SHARD_BYTES) -> DataFrame:
    """Add `shard_id` (the shard's hash bits), `shard_depth`, `shard_bytes` and `shard_rows` to every row.

    `docs` is a scan of stored files, as rows are told apart by their place in
    it. `size` is a row's bytes (default: its text). No shard exceeds `limit`,
    except that a single larger row has a shard of its own. Null keys hash
    alike and split like repeated keys; null and empty texts weigh nothing; an
    empty table stays empty; a table that fits is one shard with an empty id.
    Existing columns named like the added ones are replaced.
    """
    pin_file_splits(docs.sparkSession)
    docs = docs.drop(*SHARD_COLUMNS)
    size = text_bytes() if size is None else size
    rows = ws.save(docs.select(_hash_path(key).alias("path"), size.alias("size")), "sizes")
    total = rows.agg(F.sum("size")).first()[0] or 0
    start, stop = 0, min(HASH_BITS, max(0, math.ceil(math.log2(max(total, 1) / limit))) + SLACK_BITS)
    out = docs.withColumn("_path", _hash_path(key))
    found = []
    while True:
        buckets = ws.save(_measure(rows, start, stop, limit), f"buckets-{stop}")
        entries = ws.save(_directory(buckets, stop), f"directory-{stop}")
        # Saved first, so Spark broadcasts it only if its files are small enough.
        out = out.join(entries.select(F.col("cell").alias("_cell"), F.struct(*SHARD_COLUMNS).alias(f"_shard{stop}")),
                       _prefix("_path", stop) == F.col("_cell"), "left").drop("_cell")
        found.append(f"_shard{stop}")
        full = buckets.where(f"shard_depth = {stop} and not fits").select(F.col("prefix").alias("cell"))
        if full.isEmpty():
            break
        rows = rows.join(full, _prefix("path", stop) == F.col("cell"), "left_semi")
        start, stop = stop, min(HASH_BITS, stop + 2 * SLACK_BITS)
    return out.withColumn("_shard", F.coalesce(*found)).select(*docs.columns, "_shard.*")


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write the rows of `assign_shards` as Parquet, one folder per shard, and scan them all.

    Folders are named by the shard's hash bits. Nulls, repeated rows and other
    columns are kept as they are; an empty table makes no folder.
    """
    # The only shard of a small table has no bits, which would be no name for a folder.
    rows = sharded.withColumn("_shard", F.concat(F.lit("bits-"), "shard_id"))
    rows.repartition("_shard").write.partitionBy("_shard").parquet(path)
    return sharded.sparkSession.read.schema(sharded.schema).parquet(path).select(*sharded.columns)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents in shards of at most 64 MiB of text; returns what the shards hold, as read back."""
    ws = Workspace(spark)
    sharded = assign_shards(spark.read.parquet(f"{data_dir}/documents.parquet"), ws)
    return write_shards(sharded, ws.table_path("shards")).select("doc_id", text_bytes().alias("n_bytes"), *SHARD_COLUMNS)
