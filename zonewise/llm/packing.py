"""Token sequences packed from whole documents by the sum-of-squares rule.

Documents are tokenized once; only lengths and checksums are packed. Pieces
are dealt at random into groups of a fixed size, each packed by one task: the
longest first, each into the open sequence that leaves the squared counts of
open sequences per remaining room smallest.
"""

from __future__ import annotations

import functools
import json
import math
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewise.llm.sizes import pin_file_splits
from zonewise.session import Workspace

# With groups of this size, sequences are 99.9 % full on ordinary length distributions.
GROUP_PIECES = 8192
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, ids array<int>"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# tiktoken fails on a million whitespace characters in a row.
LONG_SPACE = 100_000
LONG_SPACES = re.compile(rf"(?<!\s)\s{{{LONG_SPACE}}}")


def _printed_bytes() -> dict[str, int]:
    """Byte-level vocabularies print a byte as itself if that is visible, else as the next free character from 256 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(others)}


class Encoder:
    """Token ids of a byte-level BPE file, as the tokenizers library gives them.

    tiktoken merges by the same ranks several times faster. Only texts with a
    special token's string, or with a run of whitespace that is too long for
    tiktoken's pattern matching, go through tokenizers itself.
    """

    def __init__(self, path: str):
        self.exact = tokenizers.Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        self.special = [token["content"] for token in content["added_tokens"]]
        printed = _printed_bytes()
        ranks = {bytes(printed[c] for c in token): rank for token, rank in content["model"]["vocab"].items()
                 if token not in self.special}
        self.fast = tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        if any(token in text for token in self.special) or (len(text) > LONG_SPACE and LONG_SPACES.search(text)):
            return np.array(self.exact.encode(text, add_special_tokens=False).ids, np.uint32)
        return self.fast.encode_to_numpy(text, disallowed_special=())


@functools.lru_cache(1)
def load_encoder(path: str) -> Encoder:
    """An encoder that a Python worker keeps for its next tasks."""
    return Encoder(path)


def token_pieces(docs: DataFrame, length: int = 2048, end_id: int = 0, tokenizer: str | None = None,
                 keep_ids: bool = False) -> DataFrame:
    """Tokenize documents, end each with `end_id` and cut those over `length` tokens into pieces of that length.

    What remains is the first, shorter piece. `tokenizer` is the file's path on
    every executor; by default `byte_bpe_50k.json` in the folder that the
    environment variable TOKENIZER_DIR names there.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = load_encoder(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.append(encoder.encode(text or ""), np.uint32(end_id)).astype("<u4")
                first = len(ids) % length or length
                bounds = [0, *range(first, len(ids) + 1, length)]
                for piece, (start, stop) in enumerate(zip(bounds, bounds[1:])):
                    part = ids[start:stop]
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(part), part if keep_ids else None))
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "ids"])
            yield out.astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(cut, PIECES)


def sum_of_squares(lengths: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset for each length (1 to `room`), in the order given.

    With n(g) open sequences of remaining room g, filling a gap g with a piece
    of s tokens changes the sum of squares by 2 n(g-s) - 2 n(g) + 2, or by
    1 - 2 n(s) if the piece fits exactly. A new sequence is opened only if
    none has room.
    """
    count = np.zeros(room + 1, np.int64)
    waiting: list[list[int]] = [[] for _ in range(room + 1)]
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    opened = 0
    for i, size in enumerate(lengths.tolist()):
        gaps = count[size:room]
        gap = 0
        if gaps.any():
            change = np.where(gaps > 0, 2 * (count[:room - size] - gaps) + 2, np.iinfo(np.int64).max)
            if gaps[0]:
                change[0] = 1 - 2 * gaps[0]
            gap = size + int(change.argmin())
        if gap:
            count[gap] -= 1
            number = waiting[gap].pop()
        else:
            gap, number, opened = room, opened, opened + 1
        sequence[i], offset[i] = number, room - gap
        if left := gap - size:
            count[left] += 1
            waiting[left].append(number)
    return sequence, offset


def pack(docs: DataFrame, ws: Workspace, length: int = 2048, end_id: int = 0, tokenizer: str | None = None,
         keep_ids: bool = False, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Place every piece of every document: doc_id, piece, start, length, ids_crc32, sequence_id, offset (and ids).

    Null and empty texts have only the end token. Rows that repeat a document
    are packed each. An empty table gives no rows. Columns other than doc_id
    and text are not used.
    """
    pin_file_splits(ws.spark)  # `pieces` is numbered in two scans
    pieces = ws.save(token_pieces(docs, length, end_id, tokenizer, keep_ids), "pieces")
    row = F.monotonically_increasing_id()
    groups = max(1, math.ceil(pieces.count() / group_pieces))
    dealt = pieces.withColumn("row", row).drop("ids").withColumn("bin", F.pmod(F.xxhash64("row"), F.lit(groups)))

    def place(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True])
        sequence, offset = sum_of_squares(group["length"].to_numpy(), length)
        return group.assign(sequence_id=group["bin"].to_numpy() * (1 << 32) + sequence, offset=offset).drop(columns="bin")

    placed = dealt.groupBy("bin").applyInPandas(
        place, "doc_id long, piece int, start long, length long, ids_crc32 long, row long, sequence_id long, offset long")
    if keep_ids:
        placed = placed.join(pieces.select(row.alias("row"), "ids"), "row")
    return placed.drop("row")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return pack(spark.read.parquet(f"{data_dir}/documents.parquet"), Workspace(spark))
