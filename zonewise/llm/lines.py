"""Line dedup: lines that many documents share go, found with levelled sorted runs of line hashes.

Documents come in batches. What a batch has is sorted into a run of line
hashes with the number of documents that hold each. Before that, the batch is
merge-anti-joined with the runs: lines that are known to be common already
need no more counting. Whenever a level has `FAN` runs, they are merged into
one run of the next level, so a hash is rewritten only a few times however
many batches come.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce
from hashlib import blake2b

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewise.llm.sizes import BROADCAST_ROWS, small
from zonewise.session import Workspace

FAN = 4
# Hashes that a task counts before it sends them on.
MERGE_AT = 1 << 20
DEDUPED = "text string, n_lines long, n_dropped long"


def line_keys(text: str | None, least_chars: int) -> list[bytes | None]:
    """A 128-bit hash for each line of a text; None for lines with fewer characters than `least_chars`.

    Space and the controls 0x09 to 0x0D at both ends and the case of A-Z don't count.
    """
    keys = []
    for line in (text or "").encode().split(b"\n"):
        line = line.strip().lower()  # of bytes, both concern ASCII only
        long_enough = len(line) >= least_chars and (len(line) >= 4 * least_chars or len(line.decode()) >= least_chars)
        keys.append(blake2b(line, digest_size=16).digest() if long_enough else None)
    return keys


def count_lines(docs: DataFrame, least_chars: int = 1) -> DataFrame:
    """key and n: in how many of the documents each line occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[bytes] = Counter()

        def sent() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.binary()), pa.array(held.values(), pa.int64())], ["key", "n"])

        for batch in batches:
            for text in batch.column(0):
                held.update(set(line_keys(text.as_py(), least_chars)) - {None})
                if len(held) >= MERGE_AT:
                    yield sent()
                    held.clear()
        yield sent()

    return docs.select("text").mapInArrow(run, "key binary, n long").groupBy("key").agg(F.sum("n").alias("n"))


class LineRuns:
    """Sorted runs of line hashes with document counts, on levels of growing size."""

    def __init__(self, ws: Workspace, least_docs: int, least_chars: int = 1):
        self.ws, self.least_docs, self.least_chars = ws, least_docs, least_chars
        self.levels: list[dict[str, DataFrame]] = []
        self.written = 0

    def _write(self, counts: DataFrame, level: int) -> None:
        # Common lines come first: the next batches read these alone.
        name = f"run-{self.written}"
        run = self.ws.save(counts.sortWithinPartitions(F.col("n") < self.least_docs, "key"), name)
        self.written += 1
        if level == len(self.levels):
            self.levels.append({})
        self.levels[level][name] = run

    def _union(self) -> DataFrame | None:
        runs = [run for level in self.levels for run in level.values()]
        return reduce(DataFrame.union, runs) if runs else None

    def add(self, docs: DataFrame) -> None:
        """Count the lines of a batch of documents that are not known to be common, and keep them as a run."""
        counts = count_lines(docs, self.least_chars)
        if (runs := self._union()) is not None:
            counts = counts.join(runs.where(F.col("n") >= self.least_docs).select("key").hint("merge"), "key", "left_anti")
        self._write(counts, 0)
        for level, runs in enumerate(self.levels):
            if len(runs) == FAN:
                self._write(reduce(DataFrame.union, runs.values()).groupBy("key").agg(F.sum("n").alias("n")), level + 1)
                self.ws.drop(*runs)
                runs.clear()

    def common(self) -> DataFrame:
        """`key` of all lines that at least `least_docs` documents have."""
        if (runs := self._union()) is None:
            return self.ws.spark.createDataFrame([], "key binary")
        return runs.groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= self.least_docs).select("key")


def _without(least_chars: int):
    """The text without its lines of the given keys."""

    @F.pandas_udf(DEDUPED)
    def run(texts: pd.Series, common: pd.Series) -> pd.DataFrame:
        rows = []
        for text, gone in zip(texts, common):
            lines = (text or "").split("\n")
            kept = lines
            if gone is not None:
                gone = set(gone)
                kept = [line for line, key in zip(lines, line_keys(text, least_chars)) if key not in gone]
            rows.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
        return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])

    return run


def drop_common_lines(docs: DataFrame, ws: Workspace, batches: Iterable[DataFrame] | None = None,
                      least_docs: int = 10, least_chars: int = 1) -> DataFrame:
    """All documents with a column `deduped`: the text without common lines, how many it had and how many went.

    A line is common if at least `least_docs` rows have it; all its
    occurrences go. `batches` are the documents in the portions in which they
    are counted, all at once if not given. A null or empty text is one empty
    line. Every row counts as a document, also copies and rows that repeat an
    id. A column of `docs` named `deduped` is replaced.
    """
    runs = LineRuns(ws, least_docs, least_chars)
    for batch in [docs] if batches is None else batches:
        runs.add(batch)
    common = small(ws.save(runs.common(), "common"))

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, found = [], []
            for text_key, text in zip(batch.column(0), batch.column(1)):
                new = set(line_keys(text.as_py(), least_chars)) - {None}
                texts += [text_key.as_py()] * len(new)
                found += new
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.int64()), pa.array(found, pa.binary())], ["text_key", "key"])

    # Lines to drop are looked up by the text's hash: copies share them, and with another text's lines no harm is done.
    found = docs.select(F.xxhash64("text"), "text").mapInArrow(keys, "text_key long, key binary").join(common, "key")
    found = ws.save(found.groupBy("text_key").agg(F.collect_set("key").alias("common")), "found")
    if (found.agg(F.sum(F.size("common"))).first()[0] or 0) <= BROADCAST_ROWS:
        found = F.broadcast(found)
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("text_key")).join(found, "text_key", "left")
    return rows.select(*(F.col("row")[name].alias(name) for name in docs.columns if name != "deduped"),
                       _without(least_chars)("row.text", "common").alias("deduped"))


def file_batches(docs: DataFrame, most: int = 6) -> list[DataFrame]:
    """A table of files in up to `most` batches of whole files; each batch opens only its own."""
    n = min(most, len(docs.inputFiles()))
    return [docs.where(F.pmod(F.xxhash64("_metadata.file_name"), F.lit(n)) == i) for i in range(n)]


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every document, how many of them are dropped as common, and a digest of the rest."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = drop_common_lines(docs, Workspace(spark), file_batches(docs))
    return found.select("doc_id", "deduped.n_lines", "deduped.n_dropped",
                        F.sha2(F.col("deduped.text").cast("binary"), 256).alias("kept_sha256"))
