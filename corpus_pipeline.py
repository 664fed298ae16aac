"""A training corpus from raw documents: filter, deduplicate, decontaminate, redact and pack.

Each stage takes (spark, docs, data_dir) and returns a DataFrame. Between
stages the result is a table on shared storage, so a lost executor costs no
more than the tasks it ran.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewise.llm import decontamination, neardup, packing, rules, secrets
from zonewise.session import Workspace


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves or have an odd perplexity for their language."""
    return rules.keep_good(docs, Workspace(spark))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return neardup.drop_near_duplicates(docs, Workspace(spark))


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def secret_scan(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark."""
    redacted = docs.withColumn("text", secrets.redact_secrets(secrets.fit_key_model(docs)))
    if "n_chars" in docs.columns:
        redacted = redacted.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return redacted


def sequence_packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences for training; every placed piece carries its token ids."""
    return packing.pack(docs, Workspace(spark), keep_ids=True)


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_decontamination),
    ("secret scan", secret_scan),
    ("sequence packing", sequence_packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents of `data_dir`; each result is saved and read back by the next stage."""
    ws = Workspace(spark)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        docs = ws.save(stage(spark, docs, data_dir), f"stage-{i}")
        if i > 0:
            ws.drop(f"stage-{i - 1}")
    return docs
