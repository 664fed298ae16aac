"""Runs of words that repeat with a period, such as a sentence said over and over, found by block convolution.

A run is a stretch of consecutive words in which words `period` apart are
equal, of at least `LEAST_LENGTH` words and `REPEATS` periods, that can't be
extended. At every dyadic scale B, a text is cut into blocks of B words. A run
with a period from B to 2B - 1 has a whole block that occurs again one period
later. The sums of squared differences between a block and all places of the
window after it come from one number-theoretic transform each; they are zero
where the block occurs again. Each such distance is the seed of a run, which
is then extended to both sides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

from zonewise.llm.text import Slice, mix, slices, words

LEAST_LENGTH = 24
REPEATS = 3
# Periods below 4 are seeded by their multiples at this scale, as runs have 24 words at least.
LEAST_SCALE = 4
# A prime of the form k * 2**27 + 1, for transforms of up to 2**27 words, and a generator of its multiplicative group.
PRIME, GENERATOR = 2013265921, 31
BATCH = 1 << 18
STEP = np.uint64(0x9E3779B97F4A7C15)
COLLAPSED_TYPE = pa.struct([("text", pa.string()), ("runs", pa.list_(pa.struct(
    [("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])))])


# Transforms modulo PRIME along the last axis. The first leaves its values in bit-reversed order, the second expects them so.

def _roots(half: int, inverse: bool) -> np.ndarray:
    root = pow(GENERATOR, (PRIME - 1) // (2 * half), PRIME)
    root = pow(root, -1, PRIME) if inverse else root
    powers = np.ones(half, np.uint64)
    done = 1
    while done < half:
        powers[done:2 * done] = powers[:done] * np.uint64(pow(root, done, PRIME)) % PRIME
        done *= 2
    return powers


def transform(values: np.ndarray) -> np.ndarray:
    size = values.shape[-1]
    half = size // 2
    while half:
        pairs = values.reshape(-1, size // (2 * half), 2, half)
        low, high = pairs[:, :, 0], pairs[:, :, 1]
        values = np.stack(((low + high) % PRIME, (low + PRIME - high) * _roots(half, False) % PRIME), axis=2)
        half //= 2
    return values.reshape(-1, size)


def inverse_transform(values: np.ndarray) -> np.ndarray:
    size = values.shape[-1]
    half = 1
    while half < size:
        pairs = values.reshape(-1, size // (2 * half), 2, half)
        low, high = pairs[:, :, 0], pairs[:, :, 1] * _roots(half, True) % PRIME
        values = np.stack(((low + high) % PRIME, (low + PRIME - high) % PRIME), axis=2)
        half *= 2
    return values.reshape(-1, size) * np.uint64(pow(size, -1, PRIME)) % PRIME


def squared_differences(blocks: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Sum of squared differences, modulo PRIME, of each block to each of its places in a window of twice its length."""
    scale = blocks.shape[1]
    reversed_blocks = np.concatenate((blocks[:, ::-1], np.zeros_like(blocks)), axis=1)
    products = inverse_transform(transform(reversed_blocks) * transform(windows) % PRIME)[:, scale - 1:2 * scale - 1]
    squares = np.cumsum(windows * windows % PRIME, axis=1)
    squares = squares[:, scale - 1:2 * scale - 1] - np.concatenate((np.zeros((len(blocks), 1), np.uint64), squares[:, :scale - 1]), axis=1)
    own = (blocks * blocks % PRIME).sum(axis=1, keepdims=True)
    return (own + squares + 2 * (PRIME - products)) % PRIME


def _seeds(values: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of blocks and distances at which they occur again, scale by scale; `ends` says where each word's text ends."""
    places = np.arange(len(values))
    # How far on each word comes again in its text: all words of a block must do so within the window.
    order = np.argsort(values, kind="stable")
    again = np.full(len(values), len(values))
    same = values[order[1:]] == values[order[:-1]]
    again[order[:-1][same]] = np.diff(order)[same]
    again[places + again >= ends] = len(values)
    residues = np.append(values % PRIME, np.zeros(2, np.uint64))
    scale, longest = LEAST_SCALE, int((ends - places).max(initial=0))
    while REPEATS * scale <= longest:
        starts = places[:len(values) - scale + 1:scale]
        near = np.maximum.reduceat(again, starts)[:len(starts)] < 2 * scale
        starts = starts[near & (starts + 2 * scale <= ends[starts])]
        for i in range(0, len(starts), max(1, BATCH // scale)):
            some = starts[i:i + max(1, BATCH // scale)]
            at = some[:, None] + np.arange(3 * scale)
            held = residues[np.minimum(at, len(values))]
            row, distance = np.nonzero(squared_differences(held[:, :scale], held[:, scale:]) == 0)
            begin, distance = some[row], distance + scale
            inside = begin + distance + scale <= ends[begin]
            yield begin[inside], distance[inside]
        scale *= 2


class Stretches:
    """Tells by hashes of any stretch of words whether it comes again some words later."""

    def __init__(self, values: np.ndarray):
        self.powers = np.full(len(values) + 1, STEP)
        self.powers[0] = 1
        np.multiply.accumulate(self.powers, out=self.powers)
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(values) * self.powers[:-1])))

    def equal(self, starts: np.ndarray, distances: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        ends = starts + lengths
        return (self.sums[ends] - self.sums[starts]) * self.powers[distances] == self.sums[ends + distances] - self.sums[starts + distances]

    def extend(self, places: np.ndarray, distances: np.ndarray, most: np.ndarray, forward: bool) -> np.ndarray:
        """How many words after (or before) each place equal those `distances` later, up to `most`."""
        length = np.zeros_like(places)
        step = 1 << int(most.max(initial=0)).bit_length()
        while step:
            longer = length + step
            fits = np.flatnonzero(longer <= most)
            begin = places[fits] + length[fits] if forward else places[fits] - longer[fits]
            same = fits[self.equal(begin, distances[fits], np.full(len(fits), step))]
            length[same] += step
            step //= 2
        return length


def _scan(values: np.ndarray, begin: int, end: int, period: int) -> list[tuple[int, int, int]]:
    """All stretches of a text with a period, word by word."""
    breaks = np.flatnonzero(values[begin:end - period] != values[begin + period:end])
    edges = np.concatenate(([-1], breaks, [end - begin - period]))
    return [(begin + int(a) + 1, int(b - a) - 1 + period, period) for a, b in zip(edges[:-1], edges[1:])]


def find_runs(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Runs as rows (start, length, period), by start, then period.

    `values` identify words of several texts; text i has those from
    `bounds[i]` to `bounds[i + 1]`.
    """
    lengths = np.diff(bounds)
    begins, ends = np.repeat(bounds[:-1], lengths), np.repeat(bounds[1:], lengths)
    stretches, found = None, []
    for place, distance in _seeds(values, ends):
        if not len(place):
            continue
        stretches = stretches or Stretches(values)
        back = stretches.extend(place, distance, place - begins[place], False)
        ahead = stretches.extend(place, distance, ends[place] - place - distance, True)
        length = back + ahead + distance
        long_enough = length >= np.maximum(LEAST_LENGTH, REPEATS * distance)
        found.append(np.unique(np.stack((place - back, length, distance), axis=1)[long_enough], axis=0))
    runs = np.concatenate(found) if found else np.zeros((0, 3), np.int64)
    for period in range(LEAST_SCALE - 1, 0, -1):  # the periods whose multiples were the seeds
        shorter = stretches.equal(runs[:, 0], np.full(len(runs), period), runs[:, 1] - period) if len(runs) else np.zeros(0, bool)
        runs[shorter, 2] = period
    checked = set()
    for start, length, period in _least_periods(runs).tolist():
        if np.array_equal(values[start:start + length - period], values[start + period:start + length]):
            checked.add((start, length, period))
        else:  # different stretches had the same hash
            checked.update(run for run in _scan(values, int(begins[start]), int(ends[start]), period)
                           if run[1] >= max(LEAST_LENGTH, REPEATS * period))
    return _least_periods(np.array(sorted(checked), np.int64).reshape(-1, 3))


def _least_periods(runs: np.ndarray) -> np.ndarray:
    """One row per stretch, with its smallest period; in order of start, then period."""
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    first = np.ones(len(runs), bool)
    first[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[first]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse_runs(docs: DataFrame) -> DataFrame:
    """All documents with a column `collapsed`: the text with every run cut down to its first period, and the runs.

    Words lie between spaces and the controls 0x09 to 0x0D, are numbered from 0
    and end up joined by one space. A null text has no words. Every row is
    treated on its own; a column of `docs` named `collapsed` is replaced.
    """
    columns = [name for name in docs.columns if name != "collapsed"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("row").field(columns.index("text"))
            out = [row for part in slices(texts) for row in _collapse(part)]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(out, COLLAPSED_TYPE)], ["row", "collapsed"])

    row = docs.select(F.struct(*(F.col(f"`{name}`") for name in columns)).alias("row"))
    schema = StructType([*row.schema.fields, StructField("collapsed", from_arrow_type(COLLAPSED_TYPE))])
    return row.mapInArrow(run, schema).select("row.*", "collapsed")


def _collapse(part: Slice) -> Iterator[dict]:
    found = words(part)
    runs = find_runs(found.hashes, found.rows)
    edges = np.zeros(len(found.hashes) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(edges[:-1]) == 0
    first_runs = np.searchsorted(runs[:, 0], found.rows)
    for row, start in enumerate(found.rows[:-1]):
        held = part.data[part.starts[row]:part.starts[row + 1]].tobytes().split()
        own = runs[first_runs[row]:first_runs[row + 1]] - [start, 0, 0]
        if len(own):
            held = [word for word, keep in zip(held, kept[start:start + len(held)]) if keep]
        yield {"text": b" ".join(held).decode(), "runs": [dict(zip(("start", "length", "period"), r)) for r in own.tolist()]}


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: how many runs it has, the one with the most repeats, and digests of all runs and of the collapsed text.

    `docs` has doc_id and text. Of runs with equally many repeats, the first counts, then the one with the smaller period.
    """
    found = collapse_runs(docs.select("doc_id", "text")).select("doc_id", "collapsed.*")
    # Exact comparison of length / period: by the products with the other's period.
    most = F.array_sort("runs", lambda a, b: F.coalesce(
        F.nullif(F.sign(b["length"] * a["period"] - a["length"] * b["period"]).cast("int"), F.lit(0)),
        F.nullif(F.sign(a["start"] - b["start"]).cast("int"), F.lit(0)), F.sign(a["period"] - b["period"]).cast("int")))
    found = found.withColumn("most", F.get(most, F.lit(0)))
    listed = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(listed, F.lit("\n"))).otherwise("").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256"))
