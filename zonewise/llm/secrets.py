"""Secret scans: three fixed patterns, then character Markov models for keys that follow none.

A key is a random string. Two models of character pairs, one trained on
random strings and one on ordinary words and identifiers, tell which of both a
long token resembles: the logarithm of its likelihood ratio is the score.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPANS = "array<struct<kind:string,start:int,end:int>>"
KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
# Tokens that the models judge. Numbers alone and words without digits are no keys.
TOKEN = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
MIXED = re.compile(r"(?=.*[0-9]).*[A-Za-z]")

SYMBOLS = string.ascii_letters + string.digits + "+/_=-"
CODES = np.full(128, len(SYMBOLS), np.uint8)
CODES[[ord(c) for c in SYMBOLS]] = np.arange(len(SYMBOLS))
# What keys are commonly written in.
KEY_ALPHABETS = (string.hexdigits[:16], string.ascii_uppercase + "234567", string.ascii_letters + string.digits,
                 string.ascii_letters + string.digits + "+/", string.ascii_letters + string.digits + "-_")


def random_strings(n: int, seed: int = 7) -> list[str]:
    """Random strings of 20 to 64 characters in the usual key alphabets, always the same for a seed."""
    draw = random.Random(seed)
    return ["".join(draw.choices(KEY_ALPHABETS[i % len(KEY_ALPHABETS)], k=draw.randint(20, 64))) for i in range(n)]


def _pair_log_probability(samples: list[str]) -> np.ndarray:
    """Log-probability of each character after each other one, smoothed; the last row is a string's start."""
    size = len(SYMBOLS) + 1
    counts = np.full((size, size), 0.1)
    for sample in samples:
        codes = CODES[np.frombuffer(sample.encode("ascii", "ignore"), np.uint8)]
        np.add.at(counts, (np.append(np.uint8(size - 1), codes[:-1]), codes), 1)
    return np.log(counts / counts.sum(axis=1, keepdims=True))


class KeyModel:
    """Log-likelihood ratio of a token between random strings and ordinary identifiers."""

    def __init__(self, secrets: list[str], ordinary: list[str], least_ratio: float = 20.0):
        self.ratio = _pair_log_probability(secrets) - _pair_log_probability(ordinary)
        self.least_ratio = least_ratio

    def score(self, token: str) -> float:
        codes = CODES[np.frombuffer(token.encode("ascii"), np.uint8)]
        return float(self.ratio[np.append(np.uint8(len(SYMBOLS)), codes[:-1]), codes].sum())

    def is_key(self, token: str) -> bool:
        return MIXED.match(token) is not None and self.score(token) >= self.least_ratio


def ordinary_tokens(docs: DataFrame, most_docs: int = 2000, most: int = 50_000) -> list[str]:
    """Words and word chains of a bounded sample of documents, as samples of ordinary identifiers.

    The documents are those with the smallest hashes. Words that a fixed
    pattern takes for a secret, or that mix letters with digits, don't count.
    """
    texts = docs.where("text is not null").select(F.xxhash64("text").alias("order"), "text")
    # Only hashes are ranked, so that no task gathers texts.
    last = texts.select("order").distinct().orderBy("order").limit(most_docs).agg(F.max("order")).first()[0]
    words = texts.where(F.col("order") <= F.lit(last)).select(
        F.explode(F.expr("regexp_extract_all(text, '[A-Za-z]{3,}', 0)")).alias("word")).distinct().orderBy(
        F.xxhash64("word")).limit(most)
    found = [row.word for row in words.collect()]
    chains = [mark.join(found[i:i + 3]) for i, mark in zip(range(0, len(found) - 2, 3), "_-/=+" * len(found))]
    years = [f"{word}{mark}{1990 + i % 40}/{i % 12 + 1:02}" for i, (word, mark) in enumerate(zip(found, "-_/" * len(found)))]
    return found + chains + years


def fit_key_model(docs: DataFrame, least_ratio: float = 20.0) -> KeyModel:
    """Train both character models: random strings against ordinary tokens of the documents."""
    return KeyModel(random_strings(20_000), ordinary_tokens(docs), least_ratio)


def spans_of(text: str, model: KeyModel) -> list[tuple[str, int, int]]:
    """Secrets of a text as (kind, start, end), by start, then kind; the model adds what no pattern touches."""
    spans = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [("access", *m.span()) for m in ACCESS.finditer(text)]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    known, at, reached, added = sorted(spans, key=lambda span: span[1]), 0, 0, []
    for m in TOKEN.finditer(text):
        while at < len(known) and known[at][1] < m.end():
            reached = max(reached, known[at][2])
            at += 1
        if reached <= m.start() and model.is_key(m[0]):
            added.append(("random", *m.span()))
    spans += added
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def find_secrets(model: KeyModel, text: str = "text") -> Column:
    """Secrets of a text column as an array of (kind, start, end) in characters; none for a null text."""

    @F.pandas_udf(SPANS)
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([[dict(zip(("kind", "start", "end"), span)) for span in spans_of(t or "", model)]
                             for t in texts], dtype=object)

    return find(text)


def redact_secrets(model: KeyModel, text: str = "text", mark: str = "[secret]") -> Column:
    """The text with every secret replaced by `mark`; overlapping ones by a single mark. Null stays null."""

    def redacted(value: str | None) -> str | None:
        if value is None:
            return None
        parts, done = [], 0
        for _, start, end in spans_of(value, model):
            if start >= done:
                parts += [value[done:start], mark]
            done = max(done, end)
        return "".join(parts) + value[done:]

    @F.pandas_udf("string")
    def redact(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(redacted, na_action="ignore")

    return redact(text)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts per pattern, a digest of the patterns' spans, and all spans."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = docs.select("doc_id", find_secrets(fit_key_model(docs)).alias("found"))
    listed = lambda spans: f"concat_ws(',', transform({spans}, s -> concat(s.kind, ':', s.start, ':', s.end)))"
    count = lambda kind: F.expr(f"cast(size(filter(found, s -> s.kind = '{kind}')) as long)").alias(f"n_{kind}")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(F.expr(listed("filter(found, s -> s.kind != 'random')")).cast("binary"), 256).alias("base_sha256"),
        F.expr(listed("found")).alias("spans"))
