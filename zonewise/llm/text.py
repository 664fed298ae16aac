"""Texts of an Arrow batch as flat arrays of bytes and of word hashes, for vectorised work inside tasks."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Texts are handled a few megabytes at a time; a longer one makes a slice of its own.
SLICE_BYTES = 2 << 20

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True


class Slice(NamedTuple):
    """Some consecutive rows: `data` holds their UTF-8 bytes, row i from `starts[i]` to `starts[i + 1]`."""

    first_row: int
    data: np.ndarray
    starts: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.starts) - 1


def slices(column: pa.Array, most_bytes: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a string column into slices of whole texts; a null text is empty."""
    column = column.fill_null("").cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else \
        np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most_bytes, "right")) - 1)
        yield Slice(row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row])
        row = end


# Words

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers: dict[np.uint64, np.ndarray] = {}


def _powers_of(base: np.uint64, n: int) -> np.ndarray:
    """1, base, base squared and so on modulo 2**64; the last table is kept for the next slice."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        have = np.multiply.accumulate(steps)
        if n <= 4 * SLICE_BYTES:
            _powers[base] = have
    return have


def mix(hashes: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def _byte_values(fold_case: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xA0761D6478BD642F))
    if fold_case:
        values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    return values


_VALUES = {fold: _byte_values(fold) for fold in (False, True)}


def prefix_sums(part: Slice, fold_case: bool = False) -> np.ndarray:
    """Sums of a polynomial over the slice's bytes, from which `range_hashes` reads the hash of any part."""
    sums = np.zeros(len(part.data) + 1, np.uint64)
    np.add.accumulate(_VALUES[fold_case][part.data] * _powers_of(_BASE, len(part.data) + 1)[:len(part.data)], out=sums[1:])
    return sums


def range_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the bytes from each start to its end; equal for equal bytes anywhere."""
    return mix((sums[ends] - sums[starts]) * _powers_of(_INVERSE, len(sums))[starts])


class Words(NamedTuple):
    """Words of a slice in order: a hash and byte range each; row i has those from `rows[i]` to `rows[i + 1]`."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray


def words(part: Slice, fold_case: bool = False) -> Words:
    """Words are runs of characters other than space and the controls 0x09 to 0x0D; `fold_case` ignores the case of A-Z."""
    inside = ~SPACE[part.data]
    edge = np.zeros(len(inside) + 1, bool)
    edge[part.starts] = True  # no word goes on into the next text
    before = np.concatenate(([False], inside))
    after = np.concatenate((inside, [False]))
    starts = np.flatnonzero(after & (~before | edge))
    ends = np.flatnonzero(before & (~after | edge))
    hashes = range_hashes(prefix_sums(part, fold_case), starts, ends)
    return Words(hashes, starts, ends, np.searchsorted(starts, part.starts))


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of `size` words; of the whole sequence if it is shorter, and none without words."""
    size = min(size, len(hashes))
    if size == 0:
        return hashes
    n = len(hashes) - size + 1
    out = np.full(n, np.uint64(size))
    for i in range(size):
        out = (out + hashes[i:i + n]) * _BASE
        out ^= out >> np.uint64(29)
    return mix(out)
