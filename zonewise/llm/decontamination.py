"""Benchmark decontamination: find passages of test items in training documents.

Windows as long as an item slide over the places where a document shares
phrases with the benchmark. Each window gets a SimHash fingerprint. An index
over blocks of the items' fingerprints yields all items within a Hamming
radius, and the weighted overlap of their shingles decides.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewise.llm.text import shingles, slices, words

SHINGLE = 5
# 64 bits in 4 blocks: fingerprints that differ in at most 11 bits agree on some block up to 2 bits.
BLOCKS, BLOCK_BITS, RADIUS = 4, 16, 11
NEAR = np.array([0, *(1 << i for i in range(BLOCK_BITS)),
                 *((1 << i) | (1 << j) for i, j in combinations(range(BLOCK_BITS), 2))], np.uint64)
# Items per pass over the documents, each of which ships some 5 KB of index to the tasks.
ITEMS_PER_PASS = 5000
LEAKS = "array<struct<item_id:long,start_word:int,n_words:int,similarity:double>>"


def _bit_sums(hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Prefix sums, for each of 64 bits, of the words' weights: added where the bit is set, else taken off."""
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).astype(np.int32)
    return np.concatenate((np.zeros((1, 64), np.int32), np.cumsum((2 * bits - 1) * weights[:, None].astype(np.int32), axis=0)))


def _fingerprints(sums: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """SimHash of the windows of `length` words."""
    return np.packbits(sums[starts + length] > sums[starts], axis=1).view(np.uint64).ravel()


def _weighted(hashes: np.ndarray, sizes: np.ndarray) -> dict[int, int]:
    """Shingles with their weights, the number of letters in them."""
    span = min(SHINGLE, len(hashes))
    total = np.concatenate(([0], np.cumsum(sizes)))
    return dict(zip(shingles(hashes, span).tolist(), (total[span:] - total[:len(total) - span]).tolist()))


def _similarity(a: dict[int, int], b: dict[int, int]) -> float:
    shared = sum(weight for shingle, weight in a.items() if shingle in b)
    return shared / (sum(a.values()) + sum(b.values()) - shared)


class BenchmarkIndex:
    """Fingerprints, phrases and shingles of benchmark items; items without a word are left out."""

    def __init__(self, items: pd.DataFrame):
        self.ids, self.lengths, self.sets, prints = [], [], [], []
        texts = pa.array(items["text"], pa.string(), from_pandas=True)
        for part in slices(texts):
            found = words(part, fold_case=True)
            for row, (start, stop) in enumerate(zip(found.rows[:-1], found.rows[1:])):
                if start == stop:
                    continue
                hashes, sizes = found.hashes[start:stop], (found.ends - found.starts)[start:stop]
                self.ids.append(int(items["item_id"].iloc[part.first_row + row]))
                self.lengths.append(int(stop - start))
                self.sets.append(_weighted(hashes, sizes))
                prints.append(_fingerprints(_bit_sums(hashes, sizes), np.array([0]), len(hashes))[0])
        self.prints = np.array(prints, np.uint64)
        self.by_length = {n: np.flatnonzero(np.array(self.lengths) == n) for n in sorted(set(self.lengths))}
        self.blocks = {n: [self._block(owners, b) for b in range(BLOCKS)] for n, owners in self.by_length.items()}
        # Phrases by their number of words: items shorter than a shingle are a phrase as a whole.
        spans = {min(n, SHINGLE) for n in self.by_length}
        self.phrases = {span: np.unique(np.array([s for n, found in zip(self.lengths, self.sets) if min(n, SHINGLE) == span
                                                  for s in found], np.uint64)) for span in spans}

    def _block(self, owners: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray]:
        """Values of one block near the items' own, sorted, with the item of each."""
        own = (self.prints[owners] >> np.uint64(block * BLOCK_BITS)) & np.uint64((1 << BLOCK_BITS) - 1)
        values, items = (own[:, None] ^ NEAR).ravel(), np.repeat(owners, len(NEAR))
        order = np.argsort(values, kind="stable")
        return values[order], items[order]

    def candidates(self, prints: np.ndarray, length: int) -> set[tuple[int, int]]:
        """All (window, item) whose fingerprints differ in at most `RADIUS` bits."""
        found = set()
        for block, (values, items) in enumerate(self.blocks[length]):
            own = (prints >> np.uint64(block * BLOCK_BITS)) & np.uint64((1 << BLOCK_BITS) - 1)
            low, high = np.searchsorted(values, own, "left"), np.searchsorted(values, own, "right")
            n = high - low
            windows = np.repeat(np.arange(len(prints)), n)
            at = items[np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())]
            near = np.bitwise_count(prints[windows] ^ self.prints[at]) <= RADIUS
            found.update(zip(windows[near].tolist(), at[near].tolist()))
        return found

    def leaks(self, hashes: np.ndarray, sizes: np.ndarray, shared: dict[int, np.ndarray], least: float) -> list[dict]:
        """The best window for each item in a text, given the places of phrases it shares with the benchmark."""
        sums, best = _bit_sums(hashes, sizes), {}
        for length in self.by_length:
            span = min(length, SHINGLE)
            places = shared[span]
            starts = np.unique((places[:, None] - np.arange(length - span + 1)).ravel())
            starts = starts[(starts >= 0) & (starts <= len(hashes) - length)]
            if not len(starts):
                continue
            for window, item in sorted(self.candidates(_fingerprints(sums, starts, length), length)):
                at = int(starts[window])
                if best.get(item, (0,))[0] < 1:
                    similarity = _similarity(_weighted(hashes[at:at + length], sizes[at:at + length]), self.sets[item])
                    if similarity >= least and similarity > best.get(item, (0,))[0]:
                        best[item] = (similarity, at, length)
        return [{"item_id": self.ids[item], "start_word": at, "n_words": length, "similarity": similarity}
                for item, (similarity, at, length) in sorted(best.items())]

    def search(self, texts: pa.Array, least: float) -> Iterator[list[dict]]:
        """The leaks of every text."""
        for part in slices(texts):
            found = words(part, fold_case=True)
            sizes = found.ends - found.starts
            hits = {}
            for span, phrases in self.phrases.items():
                keys = shingles(found.hashes, span) if len(found.hashes) >= span else np.zeros(0, np.uint64)
                at = np.minimum(np.searchsorted(phrases, keys), len(phrases) - 1)
                hits[span] = np.flatnonzero(phrases[at] == keys)
            for start, stop in zip(found.rows[:-1], found.rows[1:]):
                shared = {span: places[np.searchsorted(places, start):np.searchsorted(places, stop - span + 1)] - start
                          for span, places in hits.items()}
                if any(len(places) for places in shared.values()):
                    yield self.leaks(found.hashes[start:stop], sizes[start:stop], shared, least)
                else:
                    yield []


def find_leaks(benchmark: DataFrame, text: str = "text", least: float = 0.8, items_per_pass: int = ITEMS_PER_PASS) -> Column:
    """Benchmark items found in a text column, as an array of `LEAKS`.

    An item is found if some window of its length has a weighted shingle
    similarity of `least` or more with it; case doesn't count. Null texts and
    texts or items without a word match nothing. Items with a null id are left
    out; repeated items are reported each. Larger benchmarks are searched in
    portions of about `items_per_pass`, each with an index of bounded size.
    """
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("item_id is not null and text is not null")
    portions = max(1, math.ceil(items.count() / items_per_pass))
    found = [_portion(items.where(F.pmod(F.xxhash64("item_id"), F.lit(portions)) == i), text, least) for i in range(portions)]
    return F.concat(*found)


def _portion(items: DataFrame, text: str, least: float) -> Column:
    index = BenchmarkIndex(items.toPandas().sort_values("item_id"))

    @F.pandas_udf(LEAKS)
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            found = index.search(pa.array(texts, pa.string(), from_pandas=True), least) if index.ids else ([] for _ in texts)
            yield pd.Series(list(found), dtype=object)

    return search(text)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, least: float = 0.8) -> DataFrame:
    """The documents in which no benchmark item is found."""
    return docs.where(F.size(find_leaks(benchmark, least=least)) == 0)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row for each benchmark item found in each document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    leaks = find_leaks(spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return docs.select("doc_id", F.explode(leaks).alias("leak")).select("doc_id", "leak.*")
