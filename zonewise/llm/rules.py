"""Quality rules: counts of repeated and odd content, and the perplexity of an n-gram model.

The model is a modified Kneser-Ney model of UTF-8 bytes, counted and smoothed
by Spark over all documents, so that texts in any script are told apart
whole. It goes to the tasks as sorted arrays, or stays in tables and is joined
if it has too many n-grams for that. Each language has its own band of
ordinary perplexity; what lies above (noise) or below (boilerplate) is
rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewise.llm.sizes import bound_batches, small
from zonewise.llm.text import SPACE, Slice, mix, prefix_sums, range_hashes, shingles, slices, words
from zonewise.session import Workspace

# An n-gram is a number with the bits of its bytes, so that longer ones contain
# their parts. Five bytes hold a character of any script and most of the next.
ORDER = 5
BITS = 8
# Texts are measured in small slices: the arrays of a slice take over a hundred times its size.
SLICE = 1 << 18
# A model with more n-grams of the full length stays in tables; in arrays, an n-gram takes 16 bytes.
ARRAY_GRAMS = 4_000_000
MERGE_AT = 1 << 21


def _grams(part: Slice) -> np.ndarray:
    """The n-gram that ends at each byte. At a text's start, zeros stand for the missing bytes."""
    grams = part.data.astype(np.uint64)
    begin = np.unique(part.starts[:-1])
    for back in range(1, ORDER):
        earlier = np.zeros_like(grams)
        earlier[back:] = part.data[:-back]
        for i in range(back):  # bytes of the text before don't count
            earlier[(begin + i)[begin + i < len(grams)]] = 0
        grams |= earlier << np.uint64(BITS * back)
    return grams


def _merged(counts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    grams, n = (np.concatenate(x) for x in zip(*counts))
    order = np.argsort(grams, kind="stable")
    grams, n = grams[order], n[order]
    first = np.flatnonzero(np.concatenate(([True], grams[1:] != grams[:-1])))
    return grams[first], np.add.reduceat(n, first)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of a task's n-grams, merged so that it sends each of them about once."""
    def sent(held):
        grams, n = _merged(held)
        return pa.RecordBatch.from_arrays([pa.array(grams.astype(np.int64)), pa.array(n)], ["gram", "n"])

    held: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in batches:
        for part in slices(batch.column(0), SLICE):
            if len(part.data):
                held.append(np.unique(_grams(part), return_counts=True))
        if sum(len(grams) for grams, _ in held) > MERGE_AT:
            held = [_merged(held)]
            if len(held[0][0]) > MERGE_AT:
                yield sent(held)
                held = []
    if held:
        yield sent(held)


def _text_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every n-gram of a slice, the texts that have it and how often."""
    for batch in batches:
        for part in slices(batch.column(0), SLICE):
            if not len(part.data):
                continue
            grams = _grams(part)
            keys = range_hashes(prefix_sums(part), part.starts[:-1], part.starts[1:]).astype(np.int64)
            rows = np.repeat(np.arange(part.rows), np.diff(part.starts))
            order = np.lexsort((rows, grams))
            grams, rows = grams[order], rows[order]
            new_gram = np.concatenate(([True], grams[1:] != grams[:-1]))
            pairs = np.flatnonzero(new_gram | np.concatenate(([True], rows[1:] != rows[:-1])))
            texts = pa.StructArray.from_arrays(
                [pa.array(keys[rows[pairs]]), pa.array(np.diff(np.append(pairs, len(grams))))], ["text_key", "n"])
            bounds = np.append(np.flatnonzero(new_gram[pairs]), len(pairs)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(grams[new_gram].astype(np.int64)), pa.ListArray.from_arrays(pa.array(bounds), texts)], ["gram", "texts"])


class Order(NamedTuple):
    """N-grams of one length: their mixed bits in order, log-probability, and log-weight of what follows them unseen.

    `ranks` is set inside tasks only: where the keys with the same leading bits start.
    """

    keys: np.ndarray
    log_p: np.ndarray
    log_rest: np.ndarray
    ranks: np.ndarray | None = None

    def ready(self) -> Order:
        """With ranks, if there are so many n-grams that looking for them would take longer."""
        if len(self.keys) < 1 << 16:
            return self
        bits = len(self.keys).bit_length()
        leading = np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits)
        return self._replace(ranks=np.searchsorted(self.keys, leading).astype(np.int32))

    def find(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of each n-gram in the arrays, and whether it is there."""
        if not len(self.keys):
            return np.zeros(len(grams), np.int64), np.zeros(len(grams), bool)
        keys, last = mix(grams), len(self.keys) - 1
        if self.ranks is None:
            at = np.minimum(np.searchsorted(self.keys, keys), last)
        else:
            at = np.minimum(self.ranks[keys >> np.uint64(65 - len(self.ranks).bit_length())], last)
            behind = np.flatnonzero((at < last) & (self.keys[at] < keys))
            while len(behind):
                at[behind] += 1
                behind = behind[(at[behind] < last) & (self.keys[at[behind]] < keys[behind])]
        return at, self.keys[at] == keys


def _last(gram: str, size: int) -> Column:
    return F.col(gram).bitwiseAND(F.lit((1 << BITS * size) - 1))


def _discounts(counts: DataFrame) -> list[float]:
    """What to take off counts of 1, 2 and more, from how many n-grams have the counts 1 to 4.

    A count of 1 is taken off whole: it may stem from the very document that
    is scored, and noise would otherwise vouch for itself.
    """
    n = counts.agg(*(F.count_if(F.col("n") == i) for i in range(1, 5))).first()
    usual = n[0] / (n[0] + 2 * n[1]) if n[0] else 0.5
    return [1.0, *(min(max(i - (i + 1) * usual * n[i] / n[i - 1], 0.1), i - 0.1) if n[i - 1] else 0.5 * i for i in (2, 3))]


def distinct_texts(docs: DataFrame, ws: Workspace) -> DataFrame:
    """Every text once, with null as the empty text.

    Only texts whose hash occurs again are compared, so that the others stay
    where they are read.
    """
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text")).withColumn("key", F.xxhash64("text"))
    again = small(ws.save(texts.groupBy("key").count().where("count > 1").select("key"), "repeated"))
    return texts.join(again, "key", "left_anti").select("text").union(
        texts.join(again, "key", "left_semi").select("text").distinct())


MODEL_TABLES = ["repeated", *(f"{kind}-{size}" for kind in ("grams", "smoothed") for size in range(1, ORDER + 1))]


def smoothed_grams(docs: DataFrame, ws: Workspace) -> list[DataFrame]:
    """Count and smooth the bytes of all documents: a table per n-gram length, shortest first, over `MODEL_TABLES`.

    A text counts once however many copies it has, or it would make itself
    ordinary and all others odd. Below the full length, an n-gram's count is
    the number of bytes seen before it. Null texts are empty; without any text the model is empty.
    """
    counted = distinct_texts(docs, ws).mapInArrow(_count_grams, "gram long, n long")
    counts = {ORDER: ws.save(counted.groupBy("gram").agg(F.sum("n").alias("n")), f"grams-{ORDER}")}
    for size in range(ORDER - 1, 0, -1):
        shorter = counts[size + 1].groupBy(_last("gram", size).alias("gram")).agg(F.count("*").alias("n"))
        counts[size] = ws.save(shorter, f"grams-{size}")
    taken = {size: _discounts(counts[size]) for size in counts}
    orders, lower = [], None
    for size in range(1, ORDER + 1):
        one, two, more = taken[size]
        grams = counts[size].withColumn("context", F.shiftright("gram", BITS)).withColumn(
            "taken", F.when(F.col("n") == 1, one).when(F.col("n") == 2, two).otherwise(more))
        rest = grams.groupBy("context").agg(F.sum("n").alias("total"), (F.sum("taken") / F.sum("n")).alias("rest"))
        if lower is not None:  # the context's weight belongs to the next shorter n-grams
            # The start of a text is a context, but no n-gram ends there.
            orders.append(lower.join(rest.select(F.col("context").alias("gram"), "rest"), "gram", "full").fillna(1 / (1 << BITS), "p"))
            grams = grams.withColumn("end", _last("gram", size - 1)).join(
                lower.select(F.col("gram").alias("end"), F.col("p").alias("lower_p")), "end")
        else:
            grams = grams.withColumn("lower_p", F.lit(1 / (1 << BITS)))
        smoothed = (F.col("n") - F.col("taken")) / F.col("total") + F.col("rest") * F.col("lower_p")
        lower = ws.save(grams.join(rest, "context").select("gram", "n", smoothed.alias("p")), f"smoothed-{size}")
    return [*orders, lower.withColumn("rest", F.lit(None).cast("double"))]


def fit_perplexity_model(docs: DataFrame, ws: Workspace) -> list[Order]:
    """The model of all documents as arrays, with an entry per n-gram length, shortest first."""
    orders = [_collect(grams) for grams in smoothed_grams(docs, ws)]
    ws.drop(*MODEL_TABLES)
    return orders


def _collect(grams: DataFrame) -> Order:
    """N-grams as sorted arrays, without those that say no more than the shorter ones do."""
    # The columns go from Arrow to numpy without a copy in between: this is all that the driver holds.
    rows = grams.where("n > 1 or rest < 1").select(
        "gram", F.log("p").cast("float").alias("p"),
        F.coalesce(F.log("rest"), F.lit(0.0)).cast("float").alias("rest")).toArrow()
    keys = mix(rows["gram"].to_numpy().astype(np.uint64))
    order = np.argsort(keys)
    return Order(keys[order], rows["p"].to_numpy()[order], rows["rest"].to_numpy()[order])


def log_probabilities(model: list[Order], grams: np.ndarray) -> np.ndarray:
    """Log-probability of the last byte of each n-gram after the others."""
    out = np.zeros(len(grams))
    if not model or not len(model[0].keys):
        return out
    left = np.arange(len(grams))
    for size in range(ORDER, 0, -1):
        part = grams[left] & np.uint64((1 << BITS * size) - 1)
        at, known = model[size - 1].find(part)
        out[left[known]] += model[size - 1].log_p[at[known]]
        left, part = left[~known], part[~known]
        if size > 1:
            at, known = model[size - 2].find(part >> np.uint64(BITS))
            out[left[known]] += model[size - 2].log_rest[at[known]]
    out[left] -= np.log(1 << BITS)
    return out


# Counts of repeated and odd content

SYMBOL = np.zeros(256, bool)
SYMBOL[[ord(c) for c in "#*$%&|<>"]] = True
WINDOW = 8
MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "n_chars long, text_key long, log_perplexity double")


MEASURED = pa.schema([(name, pa.float64() if kind == "double" else pa.int64())
                      for name, kind in (field.split() for field in MEASURES.split(", "))])


def _per_row(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate(([0], np.cumsum(flags)))[bounds])


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Whether each key occurs more than once."""
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(keys), bool)
    return twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys


def measure(part: Slice, model: list[Order]) -> pd.DataFrame:
    """The measures of every text of a slice."""
    found = words(part)
    row_of = lambda places: (np.searchsorted(part.starts, places, "right") - 1).astype(np.uint64)
    salt = np.uint64(0xC2B2AE3D27D4EB4F)
    # Lines with a word, as (text, line) hashes.
    breaks = np.flatnonzero(part.data == 0x0A)
    starts = np.unique(np.concatenate((part.starts[:-1], breaks + 1)))
    starts = starts[starts < len(part.data)]
    ends = np.minimum(np.append(starts[1:], len(part.data)), np.append(breaks, len(part.data))[np.searchsorted(breaks, starts)])
    with_word = np.searchsorted(found.starts, ends) > np.searchsorted(found.starts, starts)
    starts, ends = starts[with_word], ends[with_word]
    rows = row_of(starts)
    sums = prefix_sums(part)
    _, first = np.unique(range_hashes(sums, starts, ends) + rows * salt, return_index=True)
    lines = np.bincount(rows.astype(int), minlength=part.rows) - np.bincount(rows[first].astype(int), minlength=part.rows)
    # Words inside 8-word windows that a text has twice.
    covered = np.zeros(len(found.hashes) + 1, np.int64)
    if len(found.hashes) >= WINDOW:
        keys = shingles(found.hashes, WINDOW)
        rows = row_of(found.starts)
        inside = np.flatnonzero(rows[:len(keys)] == rows[WINDOW - 1:])
        again = inside[_repeated(mix(keys[inside] + rows[inside] * salt))]
        covered[again] += 1
        covered[again + WINDOW] -= 1
    n_chars = _per_row((part.data & 0xC0) != 0x80, part.starts)
    log_p = _per_row(log_probabilities(model, _grams(part)), part.starts)
    return pd.DataFrame({
        "n_words": np.diff(found.rows),
        "word_chars": _per_row(~SPACE[part.data] & ((part.data & 0xC0) != 0x80), part.starts),
        "n_symbols": _per_row(SYMBOL[part.data], part.starts), "n_dup_lines": lines,
        "n_repeat_words": _per_row(np.cumsum(covered[:-1]) > 0, found.rows),
        "n_chars": n_chars, "text_key": range_hashes(sums, part.starts[:-1], part.starts[1:]).astype(np.int64),
        "log_perplexity": -log_p / np.maximum(n_chars, 1)})


def measured(model: list[Order], text: str = "text") -> Column:
    """A struct of `MEASURES` for a text column; a null text is empty."""

    @F.arrow_udf(MEASURES)
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ready = [order.ready() for order in model]
        for texts in batches:
            parts = [pa.RecordBatch.from_pandas(measure(part, ready)) for part in slices(texts, SLICE)]
            yield pa.Table.from_batches(parts, MEASURED).combine_chunks().to_struct_array().combine_chunks()

    return run(text)


def save_measured(docs: DataFrame, ws: Workspace, *columns: str | Column) -> DataFrame:
    """Save `columns` of the documents with their `measures`, by a model of the same documents.

    A model of any size gives the same perplexities: the n-grams of a text are
    looked up in arrays, or joined with the model's table if it is large.
    """
    bound_batches(ws.spark)
    longest = (model := smoothed_grams(docs, ws))[-1]
    if longest.count() <= ARRAY_GRAMS:
        scored = docs.select(*columns, measured([_collect(grams) for grams in model]).alias("measures"))
    else:
        grams = distinct_texts(docs, ws).mapInArrow(_text_grams, "gram long, texts array<struct<text_key: long, n: long>>")
        found = grams.join(longest.select("gram", F.log("p").alias("log_p")), "gram").select("log_p", F.inline("texts"))
        sums = ws.save(found.groupBy("text_key").agg(F.sum(F.col("log_p") * F.col("n")).alias("log_p")), "sums")
        value = F.coalesce(-F.col("log_p") / F.greatest("measures.n_chars", F.lit(1)), F.lit(0.0))
        scored = docs.select(*columns, measured([]).alias("measures")).withColumn("text_key", F.col("measures.text_key")).join(
            small(sums), "text_key", "left").withColumn("measures", F.col("measures").withField("log_perplexity", value)).drop(
            "text_key", "log_p")
    scored = ws.save(scored, "scored")
    ws.drop(*MODEL_TABLES)
    return scored


# Verdicts

# Length of text at which chance moves the perplexity as much as the style of documents does.
NOISY_CHARS = 2000


def judge(scored: DataFrame, width: float = 4.0) -> DataFrame:
    """Add `base_failed` and `kept` to documents with `lang` and the struct `measures`.

    Failed are texts under 20 words and those with over 30 % repeated words.
    The others are kept if their log-perplexity lies within `width`
    interquartile ranges of their language's median, and more for short texts,
    whose mean varies with the root of their length. Copies of a text count
    once in the quartiles. A null language counts as
    one of its own. `scored` is read twice, so it should be a saved table.
    """
    failed = (F.col("measures.n_words") < 20) | (100 * F.col("measures.n_repeat_words") > 30 * F.col("measures.n_words"))
    value = F.col("measures.log_perplexity")
    scored = scored.withColumn("base_failed", failed).withColumn("_lang", F.coalesce("lang", F.lit("")))
    texts = scored.where(~F.col("base_failed")).groupBy("_lang", "measures.text_key").agg(F.min(value).alias("value"))
    bands = texts.groupBy("_lang").agg(
        F.percentile_approx("value", [0.25, 0.5, 0.75], 10_000).alias("q"))
    spread = F.greatest(F.expr("q[2] - q[0]"), F.lit(0.01)) * width * F.sqrt(
        1 + NOISY_CHARS / F.greatest(F.col("measures.n_chars"), F.lit(1)))
    kept = ~F.col("base_failed") & value.between(F.expr("q[1]") - spread, F.expr("q[1]") + spread)
    return scored.join(small(bands), "_lang", "left").withColumn("kept", F.coalesce(kept, F.lit(False))).drop("_lang", "q")


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    return judge(save_measured(docs, Workspace(spark), "doc_id", "lang")).select(
        "doc_id", "measures.n_words", "measures.word_chars", "measures.n_symbols", "measures.n_dup_lines",
        "measures.n_repeat_words", "base_failed", "kept", "measures.log_perplexity")


def keep_good(docs: DataFrame, ws: Workspace) -> DataFrame:
    """The documents that the rules keep, with their columns as they are. `docs` has doc_id, text and lang."""
    return judge(save_measured(docs, ws, F.struct(*docs.columns).alias("row"), "lang")).where("kept").select("row.*")
