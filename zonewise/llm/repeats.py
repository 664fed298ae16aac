"""Exact removal of passages that occur earlier in the corpus, by merged Burrows-Wheeler transforms.

Every string of `LENGTH` bytes is filed under an anchor, the least hash of its
parts, so that equal strings meet wherever they stand. Neighbouring strings
with one anchor travel as one segment, first without its bytes. Segments that
occur twice as a whole need no comparison. The bytes of the rest, one of each
kind, are read again and dealt by anchor into groups of bounded size. In a
group, shards of segments are sorted on their own, and their Burrows-Wheeler
transforms are merged: the interleaving is refined by a few symbols a round
until it holds for the first `LENGTH` symbols, which also yields the intervals
of equal prefixes; rows alone in theirs drop out on the way. An anchor with more segments than a group may hold, such as
the edge of a passage that a large part of all documents quote, is cut into
single strings, which again are equal as a whole or not at all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewise.llm.sizes import pin_file_splits
from zonewise.llm.text import Slice, prefix_sums, range_hashes, slices
from zonewise.session import Workspace

LENGTH = 100
PART = 37  # 64 parts in a string, so six doublings find their least hash
PLACE = np.uint64((1 << 31) - 1)  # low bits that hold a part's place in a slice
FILTER_BITS = 28
SLICE_BYTES = 1 << 17  # hashes of a slice stay in a core's cache
GROUP_BYTES = 1 << 18
SHARD_BYTES = 64_000  # ranks within a shard fit 16 bits, which sort by radix
SPAN = 4  # symbols a round of merging, which divide LENGTH
SEGMENT = "anchor long, content long, row long, doc_id long, start long, end long"


def _segments(part: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, row, first byte and end of all segments of a slice.

    A string's anchor is the first of its parts with the least leading hash
    bits. The strings of a segment share it at the same place, so a string
    that repeats nearby is in another segment with an equal anchor.
    """
    n = len(part.data) - LENGTH + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 4
    starts = np.arange(len(part.data) - PART + 1)
    hashes = range_hashes(prefix_sums(part), starts, starts + PART)
    least = (hashes & ~PLACE) | starts.astype(np.uint64)
    for step in (1, 2, 4, 8, 16, 32):
        least = np.minimum(least[:-step], least[step:])
    places = np.arange(n)
    row = np.searchsorted(part.starts, places, "right") - 1
    inside = places + LENGTH <= part.starts[row + 1]
    places, row, least = places[inside], row[inside], least[:n][inside]
    if not len(places):
        return (np.zeros(0, np.int64),) * 4
    first = np.flatnonzero(np.concatenate(([True], (least[1:] != least[:-1]) | (row[1:] != row[:-1]))))
    last = np.append(first[1:], len(places)) - 1
    anchors = hashes[(least[first] & PLACE).astype(np.int64)].view(np.int64)
    return anchors, row[first], places[first], places[last] + LENGTH


def _slots(keys: np.ndarray) -> np.ndarray:
    return keys & ((1 << FILTER_BITS) - 1)


def _bitmap(slots: DataFrame) -> np.ndarray:
    """The numbers in `slot` as a bitmap of 32 MB at any corpus size."""
    packed = slots.groupBy(F.shiftright("slot", 6).alias("at")).agg(
        F.expr("bit_or(shiftleft(1L, slot & 63))").alias("bits")).toArrow()
    bitmap = np.zeros(1 << FILTER_BITS - 6, "<i8")
    bitmap[packed["at"].to_numpy()] = packed["bits"].to_numpy()
    return bitmap.view(np.uint8)


def _marked(bitmap: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return (bitmap[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1 == 1


def _repeated_anchors(docs: DataFrame) -> np.ndarray:
    """A bitmap of anchors; those that occur once are mostly not set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text"), SLICE_BYTES):
                slots, n = np.unique(_slots(_segments(part)[0]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(slots.astype(np.int32)), pa.array(n.astype(np.int32))], ["slot", "n"])

    return _bitmap(docs.select("text").mapInArrow(run, "slot int, n int").groupBy("slot").agg(F.sum("n").alias("n")).where("n > 1"))


def _gather(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The parts of `data` as an Arrow array of bytes."""
    sizes = ends - starts
    offsets = np.concatenate(([0], np.cumsum(sizes)))
    places = np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets.astype(np.int32)),
                                                           pa.py_buffer(data[places])])


def _find_segments(docs: DataFrame, anchors_seen: np.ndarray) -> DataFrame:
    """Segments whose anchor may occur elsewhere, with a hash of their content."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text"), SLICE_BYTES):
                anchors, rows, starts, ends = _segments(part)
                seen = _marked(anchors_seen, _slots(anchors))
                anchors, rows, starts, ends = anchors[seen], rows[seen], starts[seen], ends[seen]
                content = range_hashes(prefix_sums(part), starts, ends).view(np.int64)
                at, shift = pa.array(part.first_row + rows), part.starts[rows]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchors), pa.array(content), batch.column("row").take(at), batch.column("doc_id").take(at),
                     pa.array(starts - shift), pa.array(ends - shift)],
                    ["anchor", "content", "row", "doc_id", "start", "end"])

    return docs.select("row", "doc_id", "text").mapInArrow(run, SEGMENT)


def _read_segments(docs: DataFrame, segments: DataFrame) -> DataFrame:
    """`segments` (row, start, end and more) with their `bytes`.

    A bitmap of their places keeps most other segments out of the join.
    """
    slot = F.expr(f"cast((anchor ^ row ^ shiftright(row, 20) ^ shiftleft(start, 12)) & {(1 << FILTER_BITS) - 1} as int)")
    places = _bitmap(segments.select(slot.alias("slot")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = batch.column("row").to_numpy()
            for part in slices(batch.column("text"), SLICE_BYTES):
                anchors, rows, starts, ends = _segments(part)
                row, start = numbers[part.first_row + rows], starts - part.starts[rows]
                seen = _marked(places, _slots(anchors ^ row ^ (row >> 20) ^ (start << 12)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row[seen]), pa.array(start[seen]), _gather(part.data, starts[seen], ends[seen])],
                    ["row", "start", "bytes"])

    return docs.select("row", "text").mapInArrow(run, "row long, start long, bytes binary").join(segments, ["row", "start"])


def _single_strings(segments: DataFrame) -> DataFrame:
    """Every string of the segments as a segment of its own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("bytes"), SLICE_BYTES):
                places = np.arange(len(part.data))
                row = np.searchsorted(part.starts, places, "right") - 1
                inside = places + LENGTH <= part.starts[row + 1]
                places, row = places[inside], row[inside]
                content = range_hashes(prefix_sums(part), places, places + LENGTH).view(np.int64)
                at = pa.array(part.first_row + row)
                starts = batch.column("start").to_numpy()[part.first_row + row] + places - part.starts[row]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("anchor").take(at), pa.array(content), batch.column("row").take(at),
                     batch.column("doc_id").take(at), pa.array(starts), pa.array(starts + LENGTH)],
                    ["anchor", "content", "row", "doc_id", "start", "end"])

    return segments.select("anchor", "row", "doc_id", "start", "bytes").mapInArrow(run, SEGMENT)


# Merging transforms

def sort_shard(text: np.ndarray) -> np.ndarray:
    """Rotations of a shard in the order of their first 128 symbols, by doubling."""
    short = np.uint16 if len(text) <= 1 << 16 else np.int64
    rank, known = text, 1
    while True:
        order = np.argsort(np.roll(rank, -known), kind="stable")
        order = order[np.argsort(rank[order], kind="stable")]
        if 2 * known >= LENGTH:
            return order
        first, second = rank[order], np.roll(rank, -known)[order]
        rank = np.empty(len(text), short)
        rank[order] = np.cumsum(np.concatenate(([False], (first[1:] != first[:-1]) | (second[1:] != second[:-1]))))
        known *= 2


def transform(text: np.ndarray, order: np.ndarray, span: int = SPAN) -> np.ndarray:
    """The Burrows-Wheeler transform of a sorted shard: the `span` symbols before each rotation as one."""
    before = np.zeros(len(text), np.int64)
    for i in range(span, 0, -1):
        before = before * 257 + np.roll(text, i)
    return before[order]


def merge_transforms(transforms: list[np.ndarray], rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of several transforms that share their first `rounds` symbols with others, in merged order, and their intervals.

    Rows are numbered through all transforms. Only the transforms are read:
    sorting the current interleaving by its own symbols puts it right for one
    more leading symbol. A row alone in its interval stays alone whatever
    comes before it, so it is left out of further rounds.
    """
    names, symbols = np.unique(np.concatenate(transforms), return_inverse=True)
    symbols = symbols.astype(np.uint16 if len(names) <= 1 << 16 else np.int32)  # short ones sort by radix
    rows = np.arange(len(symbols), dtype=np.int32)
    before, base = np.empty_like(rows), 0  # the row that starts with a row's own symbol
    for size in map(len, transforms):
        before[base + np.argsort(symbols[base:base + size], kind="stable")] = rows[base:base + size]
        base += size
    interval = np.zeros(len(symbols), np.int32)
    for _ in range(rounds):
        current = symbols[rows]
        order = np.argsort(current, kind="stable")
        rows, interval, current = rows[order], interval[order], current[order]
        first = np.ones(len(rows) + 1, bool)
        first[1:-1] = (current[1:] != current[:-1]) | (interval[1:] != interval[:-1])
        shared = ~(first[:-1] & first[1:])
        rows = before[rows[shared]]
        interval = np.cumsum(first[:-1][shared], dtype=np.int32)
    return rows, interval - 1


def _earlier_strings(group: pd.DataFrame) -> pd.DataFrame:
    """Parts of segments that are covered by strings which also start earlier."""
    group = group.sort_values(["doc_id", "row", "start"], na_position="first").reset_index(drop=True)
    sizes = group["bytes"].str.len().to_numpy()
    transforms, places, base = [], [], 0
    ends = np.cumsum(sizes + 1)
    shards = np.flatnonzero(np.diff(ends // SHARD_BYTES)) + 1
    for rows in np.split(np.arange(len(group)), shards):
        data = np.frombuffer(b"".join(part + b"\0" for part in group["bytes"].iloc[rows]), np.uint8).astype(np.uint16) + 1
        data[ends[rows] - base - 1] = 0  # ends a segment; all bytes are above
        order = sort_shard(data)
        transforms.append(transform(data, order))
        places.append(order + base)
        base = ends[rows[-1]]
    merged, interval = merge_transforms(transforms, LENGTH // SPAN)
    place = np.concatenate(places)[merged]
    segment = np.searchsorted(ends, place, "right")
    offset = place - (ends - sizes - 1)[segment]
    whole = offset + LENGTH <= sizes[segment]
    place, segment, offset, interval = place[whole], segment[whole], offset[whole], interval[whole]
    # The text's order is that of the rows, then of the place in the document.
    document = group.groupby(["doc_id", "row"], dropna=False, sort=False).ngroup().to_numpy()
    position = document[segment] * (1 << 40) + group["start"].to_numpy()[segment] + offset
    first = np.full(int(interval.max(initial=-1)) + 1, np.iinfo(np.int64).max)
    np.minimum.at(first, interval, position)
    again = np.sort(place[position > first[interval]])
    if not len(again):
        return pd.DataFrame({"row": [], "start": [], "end": []}, dtype="int64")
    breaks = np.flatnonzero(np.diff(again) != 1)
    low, high = again[np.concatenate(([0], breaks + 1))], again[np.append(breaks, len(again) - 1)]
    segment = np.searchsorted(ends, low, "right")
    shift = group["start"].to_numpy()[segment] - (ends - sizes - 1)[segment]
    return pd.DataFrame({"row": group["row"].to_numpy()[segment], "start": low + shift, "end": high + shift + LENGTH})


def _equal_segments(found: DataFrame, ws: Workspace, name: str) -> tuple[DataFrame, DataFrame]:
    """Ranges of segments that equal an earlier one, and the first segment of each content."""
    place = F.struct("doc_id", "row", "start", "end")
    firsts = ws.save(found.groupBy("anchor", "content").agg(F.min(place).alias("first"), F.count("*").alias("n")), name)
    copies = found.join(firsts.where("n > 1"), ["anchor", "content"]).where(~place.eqNullSafe(F.col("first")))
    return copies.select("row", "start", "end"), firsts.select("anchor", "first.*")


def find_repeats(docs: DataFrame, ws: Workspace) -> DataFrame:
    """Ranges of bytes (row, start, end) covered by strings that start earlier; `docs` has row, doc_id and text."""
    found = ws.save(_find_segments(docs, _repeated_anchors(docs)), "segments")
    copies, firsts = _equal_segments(found, ws, "first-segments")
    copies = ws.save(copies, "copied-segments")
    ws.drop("segments")
    contested = firsts.groupBy("anchor").agg(F.count("*").alias("n"), F.sum(F.col("end") - F.col("start")).alias("size"))
    contested = contested.where("n > 1").select("anchor", (F.col("size") > GROUP_BYTES).alias("large"))
    open_firsts = ws.save(firsts.join(contested, "anchor"), "contested-segments")
    ws.drop("first-segments")
    total = open_firsts.where("not large").agg(F.sum(F.col("end") - F.col("start"))).first()[0] or 0
    compared = ws.save(_read_segments(docs, open_firsts), "contested-bytes")
    ws.drop("contested-segments")
    strings = ws.save(_single_strings(compared.where("large")), "strings")
    same_strings, _ = _equal_segments(strings, ws, "first-strings")
    groups = F.pmod(F.xxhash64("anchor"), F.lit(total // GROUP_BYTES + 1))
    merged = compared.where("not large").select("row", "doc_id", "start", "bytes", groups.alias("group")).groupBy("group").applyInPandas(
        lambda group: _earlier_strings(group.drop(columns="group")), "row long, start long, end long")
    return copies.unionByName(same_strings).unionByName(merged)


KEPT = "n_bytes long, n_removed long, n_spans long, kept binary"


def _cut(texts: pd.Series, ranges: pd.Series) -> pd.DataFrame:
    out = []
    for text, found in zip(texts, ranges):
        data = (text or "").encode()
        flags = np.zeros(len(data) + 2, np.int32)
        for span in found if found is not None else ():
            flags[span["start"] + 1] += 1
            flags[span["end"] + 1] -= 1
        gone = np.cumsum(flags) > 0
        kept = np.frombuffer(data, np.uint8)[~gone[1:-1]].tobytes()
        out.append((len(data), len(data) - len(kept), int((gone[1:] & ~gone[:-1]).sum()), kept))
    return pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame, ws: Workspace) -> DataFrame:
    """doc_id with the bytes that stay (`kept`), their former number, and the number of bytes and runs removed.

    A byte goes if it lies in a string of 100 bytes that also starts earlier:
    in a document of smaller id, or before in the same one. Rows that repeat an
    id follow each other in the table's order; null ids come first. Null texts
    are empty. `docs` is a scan of stored files, whose order is stable.
    """
    pin_file_splits(docs.sparkSession)
    docs = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    ranges = find_repeats(docs, ws).groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))
    return docs.join(ranges, "row", "left").select("doc_id", F.pandas_udf(_cut, KEPT)("text", "ranges").alias("cut")).select("doc_id", "cut.*")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages that occur earlier."""
    left = remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"), Workspace(spark))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
