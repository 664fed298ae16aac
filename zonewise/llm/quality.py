"""Document quality by naive-Bayes support vectors on hashed character n-grams.

Each document is a set of n-grams. Every n-gram weighs as much as its
log-count ratio between good and poor documents says, and a linear hinge-loss
model is fitted on top by dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewise.llm.text import Slice, slices

BUCKETS = 1 << 16
GRAMS = (2, 3, 4)


def gram_buckets(part: Slice) -> list[np.ndarray]:
    """For each n-gram size, the bucket of the bytes from each place on."""
    out, data = [], np.concatenate((part.data, np.zeros(max(GRAMS), np.uint8))).astype(np.uint64)
    code = data[:len(part.data)].copy()
    for n in range(2, max(GRAMS) + 1):
        code = (code << np.uint64(8)) | data[n - 1:n - 1 + len(part.data)]
        if n in GRAMS:
            spread = (code + np.uint64(n << 40)) * np.uint64(0x9E3779B97F4A7C15)
            out.append((spread >> np.uint64(48)).astype(np.uint16))
    return out


def gram_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """For every text, the sorted distinct buckets of its n-grams."""
    seen = np.zeros(BUCKETS, bool)
    for part in slices(texts):
        buckets = gram_buckets(part)
        for start, stop in zip(part.starts[:-1], part.starts[1:]):
            for n, found in zip(GRAMS, buckets):
                seen[found[start:max(start, stop - n + 1)]] = True
            present = np.flatnonzero(seen)
            seen[present] = False
            yield present


def _hinge_weights(rows: list[np.ndarray], signs: np.ndarray, ratio: np.ndarray, cost: float, rounds: int) -> np.ndarray:
    """Dual coordinate descent for the L1 hinge loss on rows of unit length."""
    weights, alpha = np.zeros(len(ratio)), np.zeros(len(rows))
    order = np.random.default_rng(3)
    for _ in range(rounds):
        for i in order.permutation(len(rows)):
            buckets = np.flatnonzero(np.unpackbits(rows[i]))
            x = ratio[buckets]
            if (norm := np.sqrt(x @ x)) == 0:
                continue
            x /= norm
            slack = 1 - signs[i] * (weights[buckets] @ x)
            changed = min(max(alpha[i] + slack, 0.0), cost)
            weights[buckets] += (changed - alpha[i]) * signs[i] * x
            alpha[i] = changed
    return weights


class QualityModel:
    """Scores from 0 to 1; `share` is the share of good documents among all labelled ones.

    Without labels of both classes every score is that share.
    """

    def __init__(self, sets: list[bytes], labels: np.ndarray, share: float, cost: float = 1.0, rounds: int = 12):
        self.share = share
        self.weights = self.ratio = None
        if len(set(labels.tolist())) < 2:
            return
        rows = [np.frombuffer(bits, np.uint8) for bits in sets]
        counts = {label: np.ones(BUCKETS) for label in (0, 1)}
        for row, label in zip(rows, labels):
            counts[label] += np.unpackbits(row)
        self.ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
        signs = np.where(labels == 1, 1.0, -1.0)
        # One row in five is kept from the fit, to turn margins into probabilities.
        kept = np.arange(len(rows)) % 5 == 0
        if len(set(labels[kept].tolist())) < 2:
            kept[:] = True
        fitted = np.flatnonzero(~kept) if not kept.all() else np.arange(len(rows))
        self.weights = _hinge_weights([rows[i] for i in fitted], signs[fitted], self.ratio, cost, rounds)
        margins = np.array([self.margin(np.flatnonzero(np.unpackbits(rows[i]))) for i in np.flatnonzero(kept)])
        self.slope, self.offset = _sigmoid_fit(margins, labels[kept])
        sampled = labels.mean()
        self.offset += np.log(share / (1 - share)) - np.log(sampled / (1 - sampled))

    def margin(self, buckets: np.ndarray) -> float:
        x = self.ratio[buckets]
        return float(self.weights[buckets] @ x / max(np.sqrt(x @ x), 1e-12))

    def score(self, buckets: np.ndarray) -> float:
        if self.weights is None:
            return self.share
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(buckets) + self.offset, -50, 50))))


def _sigmoid_fit(margins: np.ndarray, labels: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Logistic regression of labels on margins by Newton steps, slightly drawn to a slope of 1."""
    x, at = np.stack([margins, np.ones(len(margins))], 1), np.array([1.0, 0.0])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -50, 50)))
        slope = x.T @ (labels - p) - 0.5 * (at - [1.0, 0.0])
        at = at + np.clip(np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.5 * np.eye(2), slope), -2, 2)
    return float(at[0]), float(at[1])


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of all documents, never used for training."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_quality_model(docs: DataFrame, labels: DataFrame, most_per_class: int = 3000) -> QualityModel:
    """Train on labelled documents that aren't held out, at most `most_per_class` of each class.

    Those with the smallest hashes are taken; each costs the driver 8 KB.
    Rows without a label or document don't count.
    """
    known = labels.where(F.col("quality").isin(0, 1) & ~held_out()).select("doc_id", F.col("quality").alias("label"))
    counts = {row.label: row["count"] for row in known.groupBy("label").count().collect()}
    order = F.xxhash64("doc_id")
    sample = known.where("label = 0").orderBy(order).limit(most_per_class).unionByName(
        known.where("label = 1").orderBy(order).limit(most_per_class))

    def pack_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.zeros(BUCKETS, bool)
            packed = []
            for present in gram_sets(batch.column("text")):
                bits[present] = True
                packed.append(np.packbits(bits).tobytes())
                bits[present] = False
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("label"),
                                              pa.array(packed, pa.binary())], ["doc_id", "label", "bits"])

    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    rows = texts.mapInArrow(pack_sets, "doc_id long, label int, bits binary").toPandas().sort_values("doc_id")
    rows = rows.sample(frac=1, random_state=5)
    total = sum(counts.values())
    share = counts.get(1, 0) / total if total else 0.5
    return QualityModel(list(rows["bits"]), rows["label"].to_numpy(), share)


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """Per document: doc_id, held_out, score and predicted (1 if the score reaches `threshold`).

    Null and empty texts have no n-grams and are scored as such. Repeated rows
    are scored each; an empty table gives no rows.
    """

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([model.score(found) for found in gram_sets(pa.array(texts, pa.string(), from_pandas=True))],
                            dtype="float64")

    scored = docs.select("doc_id", held_out().alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents, learnt from their quality labels."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return score_quality(docs, fit_quality_model(docs, labels))
