"""Hard-negative mining: rows of another label that score nearly as high with an anchor as its positives do.

Scores are exact integer inner products, taken several at a time. The
components of a few candidates are made non-negative by a bias and set side by
side in the bit fields of one wide integer. One product with an anchor's
component then serves them all, and the sum over the components holds each
candidate's score in a field of its own.

Anchors are held against all rows in blocks: some blocks of anchors are
broadcast at a time, and the tasks score their own rows with them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonewise.session import Workspace

# Integers up to 2**53 are exact as doubles, which have the fastest matrix product; wider ones are Python's own.
EXACT_BITS = 53
# Components of the anchors in a block, of the rows in a block, and of all anchors that are broadcast at once (64 MB).
ANCHOR_BLOCK, ROW_BLOCK, BROADCAST = 1 << 15, 1 << 19, 1 << 23
# Scores beyond this count as this.
MOST_SCORE = 1 << 62


def quantized(vector: str, scale: int = 256) -> Column:
    """floor(scale * x) of all components as doubles; null if the vector or a component is null or not finite."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    # Not by floor(), whose result is a long and has no room for large components.
    down = lambda x: F.rint(x) - (F.rint(x) > x).cast("double")
    return F.when(F.forall(vector, finite), F.transform(F.col(vector).cast("array<double>"), lambda x: down(x * scale)))


def packed_scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products of vectors of whole numbers: a line per anchor, a column per row."""
    dims = anchors.shape[1]
    bias_a, bias_r = (int(np.abs(m).max(initial=0)) for m in (anchors, rows))
    width = max(1, (dims * 2 * bias_a * 2 * bias_r).bit_length())  # no field sums up to more
    fields, n = max(1, EXACT_BITS // width), len(rows)
    if width > EXACT_BITS:
        anchors, rows = (np.frompyfunc(int, 1, 1)(m) for m in (anchors, rows))
    biased = np.concatenate((rows + bias_r, np.zeros((-n % fields, dims), rows.dtype))).reshape(-1, fields, dims)
    packed = sum(biased[:, i] * (1 << width * i) for i in range(fields))
    sums = (anchors + bias_a) @ packed.T
    # The sum of (a + A)(r + R) is the score and what the biases A and R bring in.
    extra = bias_r * anchors.sum(axis=1)[:, None] + bias_a * rows.sum(axis=1) + dims * bias_a * bias_r
    if width <= EXACT_BITS:
        sums, extra = sums.astype(np.int64), extra.astype(np.int64)
    scores = np.stack([(sums >> width * i) & ((1 << width) - 1) for i in range(fields)], axis=2)
    return scores.reshape(len(anchors), len(packed) * fields)[:, :n] - extra


def _matrix(vectors: pa.ListArray, dims: int) -> np.ndarray:
    """Vectors as rows of `dims` components, with zeros for missing ones."""
    lengths = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), dims))
    out[np.arange(dims) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def _best(anchors: pa.StructArray, rows: pa.StructArray, same_label: bool, most: int) -> Iterator[tuple[int, int, int, int]]:
    """(anchor, window, row, score): of the block's rows, the `most` best ones in every window of an anchor's scores."""
    rows = rows.take(pc.sort_indices(rows.field("id")))
    ids, labels = rows.field("id").to_numpy(), rows.field("label").to_numpy(zero_copy_only=False)
    dims = max(int(np.diff(side.field("vector").offsets.to_numpy()).max(initial=0)) for side in (anchors, rows))
    scores = packed_scores(_matrix(anchors.field("vector"), dims), _matrix(rows.field("vector"), dims))
    if scores.dtype == object:
        scores = np.clip(scores, -MOST_SCORE, MOST_SCORE)
    # Score and place in one number: equal scores are in the order of ids.
    bits = len(ids).bit_length()
    least, top = int(scores.min()), int(scores.max())
    if max(-least, top) >> (61 - bits):
        scores = scores.astype(object)
    ranked = (scores << bits) + np.arange(len(ids), 0, -1)
    for i, anchor in enumerate(anchors.to_pylist()):
        usable = (labels == anchor["label"]) == same_label
        if same_label:
            usable &= ids != anchor["id"]
        order = np.sort(ranked[i][usable])
        for window, (low, high) in enumerate(anchor["windows"]):
            bounds = [min(max(low, least), top + 1) << bits, min(max(high, least - 1), top) + 1 << bits]
            start, end = np.searchsorted(order, np.array(bounds, order.dtype))
            for value in order[max(start, end - most):end].tolist():
                yield anchor["id"], window, int(ids[len(ids) - (value & (1 << bits) - 1)]), value >> bits


def _search(anchors: DataFrame, rows: DataFrame, dims: int, ws: Workspace, name: str, same_label: bool, most: int) -> DataFrame:
    """The `most` best rows of the same or of other labels in each of an anchor's windows: anchor, window, id, score, rank."""
    n = max(1, math.ceil(anchors.count() * dims / ANCHOR_BLOCK))
    anchors = ws.save(_blocks(anchors, n), f"{name}-anchors")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for one, other in zip(batch.column("members"), batch.column("rows")):
                found = list(_best(one.values, other.values, same_label, most))
                yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in (zip(*found) if found else ((),) * 4)],
                                                 ["anchor", "window", "id", "score"])

    parts = []
    step = max(1, BROADCAST // ANCHOR_BLOCK)
    for first in range(0, n, step):
        some = anchors.where(F.col("block").between(first, first + step - 1)).withColumnRenamed("rows", "members")
        pairs = rows.select("rows", F.explode(F.sequence(F.lit(first), F.lit(min(n, first + step) - 1))).alias("block")).join(
            F.broadcast(some), "block")
        found = pairs.select("members", "rows").mapInArrow(score, "anchor long, window long, id long, score long")
        place = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
        parts.append(ws.save(found.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= most), f"{name}-{first}"))
    return reduce(DataFrame.union, parts)


def _blocks(vectors: DataFrame, n: int) -> DataFrame:
    return vectors.groupBy(F.pmod(F.xxhash64("id"), F.lit(n)).cast("int").alias("block")).agg(
        F.collect_list(F.struct("*")).alias("rows"))


def mine_hard_negatives(vectors: DataFrame, ws: Workspace, anchor_every: int = 100, positives: int = 5, negatives: int = 10,
                        low: int = 30, high: int = 90) -> DataFrame:
    """Negatives for every pair of an anchor and a positive: anchor_id, positive_id, rank, negative_id and both scores.

    `vectors` has id, label and vector, whole numbers as `quantized` makes
    them. Anchors are the ids divisible by `anchor_every`, their positives the
    `positives` best other rows of the label. Negatives are the `negatives`
    best rows of other labels with a score from `low` to `high` percent of the
    positive's. Equal scores are ranked by id. Rows with a null take no part;
    of rows that repeat an id, the one with the least label and vector does.
    A shorter vector ends in zeros.
    """
    rows = vectors.select(F.col("id").cast("long"), F.col("label").cast("long"), "vector").dropna()
    rows = ws.save(rows.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*"), "vectors")
    count, dims = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    dims = max(1, dims or 1)
    blocks = ws.save(_blocks(rows, max(1, math.ceil(count * dims / ROW_BLOCK))), "blocks")
    anchors = rows.where(F.col("id") % anchor_every == 0)
    every = F.array(F.array(F.lit(-MOST_SCORE), F.lit(MOST_SCORE)))
    near = _search(anchors.withColumn("windows", every), blocks, dims, ws, "positives", True, positives)
    # Percents of a score, rounded into the window without leaving the range of a long.
    rest = F.pmod("score", F.lit(100))
    hundreds = F.expr("(score - pmod(score, 100L)) div 100")
    window = F.array(hundreds * low + F.ceil(rest * low / 100), hundreds * high + F.floor(rest * high / 100))
    pairs = near.groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct("rank", F.col("id").alias("positive"), "score",
                                                                            window.alias("window")))).alias("pairs"))
    pairs = ws.save(pairs, "pairs")
    windows = anchors.join(pairs, anchors.id == pairs.anchor).select(*anchors.columns, F.col("pairs.window").alias("windows"))
    found = _search(windows, blocks, dims, ws, "negatives", False, negatives)
    pair = F.col("pairs")[F.col("window").cast("int")]
    return found.join(pairs, "anchor").select(
        F.col("anchor").alias("anchor_id"), pair["positive"].alias("positive_id"), "rank", F.col("id").alias("negative_id"),
        pair["score"].alias("positive_score"), F.col("score").alias("negative_score"))
