"""Near-duplicates by MinHash with tensored banding, verified on full shingle sets.

Table keys need many hashes. Here they are pairs of values from a few small
hash collections: 22 collections of three hashes give 231 keys of six, for 66
hashes instead of 1,386. Two documents meet if they agree on two collections,
which documents of similarity 0.8 fail to do once in 300,000 times. Documents
that meet form rough groups; inside them, full sets are compared block by
block. Equal sets count as one document all along.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonewise.llm.sizes import pin_file_splits, small
from zonewise.llm.text import mix, shingles, slices, words
from zonewise.session import Workspace

COLLECTIONS = 22
HASHES = 3
# Two blocks of a rough group are compared at a time.
BLOCK = 128
_rng = np.random.default_rng(11)
FACTORS = _rng.integers(0, 1 << 63, COLLECTIONS * HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    for part in slices(texts):
        found = words(part, fold_case=True)
        for start, stop in zip(found.rows[:-1], found.rows[1:]):
            yield np.unique(shingles(found.hashes[start:stop], size))


def _collections(sets: list[np.ndarray]) -> np.ndarray:
    """For each non-empty set, a value per collection, made of the least hashes."""
    starts = np.cumsum([0, *map(len, sets[:-1])])
    every = np.concatenate(sets)
    least = np.stack([np.minimum.reduceat(every * factor, starts) for factor in FACTORS])
    values = np.zeros((COLLECTIONS, len(sets)), np.uint64)
    for i in range(HASHES):
        values = mix(values + least[i::HASHES])
    return values.T


def sketch(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, n_shingles, a 128-bit digest of the shingle set, and its collection values."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(_shingle_sets(batch.column("text"), size))
            filled = [i for i, found in enumerate(sets) if len(found)]
            values = iter(_collections([sets[i] for i in filled]).view(np.int64) if filled else ())
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array([len(found) for found in sets], pa.int64()),
                pa.array([int(mix(found).sum(dtype=np.uint64).view(np.int64)) for found in sets], pa.int64()),
                pa.array([int(mix(found ^ FACTORS[0]).sum(dtype=np.uint64).view(np.int64)) for found in sets], pa.int64()),
                pa.array([next(values) if len(found) else None for found in sets], pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_1", "set_2", "collections"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, set_1 long, set_2 long, collections array<long>")


def connected_components(edges: DataFrame, ws: Workspace, name: str) -> DataFrame:
    """Smallest id reachable (`component`) for each `node` of undirected edges (a, b).

    A round takes the least label among the neighbours, then the label of that
    label, so the number of rounds grows with the logarithm of the distances.
    """
    edges = ws.save(edges.union(edges.select("b", "a")).distinct(), f"{name}-edges")
    labels = ws.save(edges.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")),
                     f"{name}-0")
    step = 0
    while True:
        step += 1
        near = edges.join(labels, edges.b == labels.node).groupBy(F.col("a").alias("node")).agg(
            F.min("component").alias("near"))
        lower = labels.join(near, "node").select("node", F.least("component", "near").alias("mid"), "component")
        lower = ws.save(lower, f"{name}-mid-{step}")
        ahead = lower.select(F.col("node").alias("mid"), F.col("mid").alias("next"))
        done = lower.where("mid < component").isEmpty()
        if done:
            return labels
        labels = ws.save(lower.join(ahead, "mid").select("node", F.least("mid", "next").alias("component")), f"{name}-{step}")


def _rough_edges(classes: DataFrame) -> DataFrame:
    """Edges that connect all classes that share a table key.

    A class shares keys with several least ones. It keeps the edge to the
    least of these; the others are tied to that one instead, mostly by edges
    that other members of the group have as well.
    """
    pairs = ", ".join(f"xxhash64({i}, {j}, collections[{i}], collections[{j}])"
                      for i, j in combinations(range(COLLECTIONS), 2))
    keyed = classes.select("id", F.explode(F.expr(f"array({pairs})")).alias("key"))
    least = F.min("id").over(Window.partitionBy("key"))
    near = keyed.select("id", least.alias("least")).groupBy("id").agg(F.collect_set("least").alias("least"))
    tied = near.select("id", F.array_min("least").alias("b"), F.explode(F.array_append("least", F.col("id"))).alias("a"))
    return tied.where("a != b").select("a", "b").distinct()


def _links(percent: int):
    """Edges that connect what is similar within a group of documents with their full sets."""

    def run(group: pd.DataFrame) -> pd.DataFrame:
        sets, ids = group["shingles"].to_list(), group["id"].to_numpy()
        sizes = np.array([len(found) for found in sets])
        every = np.concatenate(sets)
        owner = np.repeat(np.arange(len(sets)), sizes)
        order = np.argsort(every, kind="stable")
        every, owner = every[order], owner[order]
        root = np.arange(len(sets))
        edges = []
        for i, found in enumerate(sets):
            low, high = np.searchsorted(every, found, "left"), np.searchsorted(every, found, "right")
            n = high - low
            places = np.repeat(low - np.concatenate(([0], np.cumsum(n)[:-1])), n) + np.arange(n.sum())
            shared = np.bincount(owner[places], minlength=len(sets))
            similar = 100 * shared >= percent * (sizes + sizes[i] - shared)
            for j in np.flatnonzero(similar & (root != root[i])):
                if root[j] != root[i]:
                    edges.append((ids[i], ids[j]))
                    root[root == root[j]] = root[i]
        return pd.DataFrame(edges, columns=["a", "b"], dtype="int64")

    return run


def _verified_edges(docs: DataFrame, rough: DataFrame, ws: Workspace, size: int, percent: int) -> DataFrame:
    """Compare the full sets of all documents in a rough group (node, component)."""
    counts = rough.groupBy("component").agg(F.count("*").alias("n"))
    members = ws.save(rough.join(counts, "component").select(F.col("node").alias("doc_id"), "component", "n"), "members")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [found.view(np.int64) for found in _shingle_sets(batch.column("text"), size)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("component"), batch.column("n"), pa.array(sets, pa.list_(pa.int64()))],
                ["id", "component", "n", "shingles"])

    texts = docs.select(F.col("doc_id").cast("long"), "text").join(small(members), "doc_id")
    sets = ws.save(texts.select("doc_id", "component", "n", "text").mapInArrow(
        read, "id long, component long, n long, shingles array<long>"), "sets")
    # Groups within one block share units of work; of a larger group, each pair of blocks is a unit.
    shared = max(1, math.ceil(sets.where(f"n <= {BLOCK}").count() / BLOCK))
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    block = F.pmod(F.xxhash64("id"), blocks).cast("int")
    units = sets.withColumn("block", block).withColumn("other", F.explode(
        F.when(blocks == 1, F.array(F.lit(0))).otherwise(F.array_except(F.sequence(F.lit(0), blocks - 1), F.array(block)))))
    group = F.when(blocks == 1, F.pmod(F.xxhash64("component"), F.lit(shared))).otherwise(F.col("component"))
    units = units.select("id", "shingles", (blocks == 1).alias("whole"), group.alias("group"),
                         F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
    return units.groupBy("whole", "group", "i", "j").applyInPandas(_links(percent), "a long, b long")


def find_near_duplicates(docs: DataFrame, ws: Workspace, size: int = 5, percent: int = 80) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id (least id it is linked with) and kept (whether that is its own).

    Documents are linked if their sets of `size`-word shingles overlap by at
    least `percent` of their union. Fewer words are one shingle; texts that are
    null or have no word are linked with nothing. Rows with a null id are kept
    and linked with nothing; rows that repeat an id share its component.
    """
    sketches = ws.save(sketch(docs, size), "sketches")
    classes = sketches.where("n_shingles > 0 and doc_id is not null").groupBy("n_shingles", "set_1", "set_2").agg(
        F.min("doc_id").alias("id"), F.count("*").alias("copies"), F.first("collections").alias("collections"))
    classes = ws.save(classes, "classes")
    rough = connected_components(_rough_edges(classes), ws, "rough")
    linked = connected_components(_verified_edges(docs, rough, ws, size, percent), ws, "linked")
    component = F.coalesce("component", "id")
    found = classes.join(linked.withColumnRenamed("node", "id"), "id", "left").where("copies > 1 or component is not null")
    found = ws.save(found.select("n_shingles", "set_1", "set_2", component.alias("component")), "components")
    own = F.coalesce("component", "doc_id")
    return sketches.join(small(found), ["n_shingles", "set_1", "set_2"], "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), own).alias("component_id"),
        F.coalesce(F.col("doc_id") == own, F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, ws: Workspace, size: int = 5, percent: int = 80) -> DataFrame:
    """The documents without all but one row of each group of near-duplicates.

    `docs` is a scan of stored files: rows are told apart by their place in
    it. So one of several equal rows stays, and a row is not removed because
    another one has its id. Of a group, the row with the least doc_id stays.
    """
    pin_file_splits(docs.sparkSession)
    rows = docs.withColumn("_row", F.monotonically_increasing_id())
    found = find_near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"), ws, size, percent)
    later = ws.save(found.where("not kept").select(F.col("doc_id").alias("_row"), F.col("component_id").alias("_group")), "later_rows")
    grouped = ws.save(later.union(later.select("_group", "_group").distinct()), "grouped_rows")
    members = ws.save(rows.select("_row", "doc_id").join(small(grouped), "_row"), "grouped_ids")
    first = members.groupBy("_group").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))["_row"].alias("_row"))
    gone = ws.save(members.select("_row").join(first, "_row", "left_anti"), "removed")
    return rows.join(small(gone), "_row", "left_anti").select(*docs.columns)


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicates of all documents on sets of four-word shingles."""
    return find_near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), Workspace(spark), size=4)
