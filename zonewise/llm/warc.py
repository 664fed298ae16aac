"""WARC archives: written by Spark's text writer, read back in byte ranges.

A reader that starts in the middle of an archive cannot trust the record
magic it finds, as a payload may hold the same bytes. So reading takes two
passes. In the first, each task notes every candidate record in its range and
where the chain of successors that starts there leaves the range. Jumping
along those links from the file's start, twice as far in every round, leaves
the one true first record of each range. In the second pass, tasks read from
there on.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewise.session import Workspace

END = "\r\n\r\n"
MAGIC = re.compile(rb"WARC/1\.[01]\r\n")
LENGTH = re.compile(rb"\r\nContent-Length:[ \t]*(\d+)", re.IGNORECASE)
BLANK = b"\r\n\r\n"
# What is read beyond a range for the header of its last record; a longer one is read on.
HEADER_BYTES = 64 << 10
RANGE_BYTES = 16 << 20
BATCH_BYTES = 4 << 20
RECORD = ("offset long, record_type string, record_id string, refers_to string, target_uri string, "
          "payload_length long, payload_digest string, payload binary")


# Writing

def _revisits(pages: DataFrame, ws: Workspace, least_bytes: int) -> DataFrame:
    """Digest and smallest page id of payloads that occur more than once."""
    digests = pages.where(F.octet_length("payload") >= least_bytes).select("page_id", "digest")
    repeated = digests.groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
    # Saved first, so Spark broadcasts it only if its files are small enough.
    return ws.save(repeated.where("n > 1").drop("n"), "repeated-payloads")


def write_archives(pages: DataFrame, ws: Workspace, name: str = "archives", least_bytes: int = 100) -> str:
    """Write a record per row of `pages` (page_id, url, html) and return the folder of archives.

    Of equal payloads of at least `least_bytes`, the smallest page id is
    stored as a response and the others as revisits of it, without the
    payload; smaller ones are all responses. A null html is an empty payload,
    a null url leaves out the target. Rows that repeat a page id with the same
    payload are responses alike. Other columns are not stored.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    pages = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload.cast("binary"), 256).alias("digest"))
    rows = pages.join(_revisits(pages, ws, least_bytes), "digest", "left")
    revisit = F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    urn = lambda column: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("")), F.lit(">"))
    length = F.octet_length("payload")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    length.cast("string"), F.lit(END))
    block = F.when(revisit, http).otherwise(F.concat(http, F.col("payload")))
    header = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), urn("page_id")),
        F.concat(F.lit("WARC-Date: "), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\x00-\x20]", "%20")),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), urn("first_id"))),
        F.when(revisit, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length("block").cast("string")))
    records = rows.withColumn("block", block).select(F.concat(header, F.lit(END), F.col("block")).alias("value"))
    path = ws.table_path(name)
    records.write.option("lineSep", END).text(path)
    return path


# Reading

def _open(path: str):
    """An archive on any store that Arrow reads, opened for random access."""
    store, inner = fs.FileSystem.from_uri(re.sub(r"^s3a://", "s3://", re.sub(r"^file:/+", "file:///", path)))
    return store.open_input_file(inner)


def _read_on(file, data: bytes, at: int) -> bytes:
    """`data` with as much more of the file as it takes until the header that starts at `at` has ended."""
    searched = at
    while data.find(BLANK, searched) < 0 and (more := file.read(max(HEADER_BYTES, len(data) - at))):
        searched = max(at, len(data) - 3)
        data += more
    return data


def _successor(data: bytes, at: int) -> int | None:
    """Place after the record whose header starts at `at`, or None if that is no header."""
    end = data.find(BLANK, at) if MAGIC.match(data, at) else -1
    length = LENGTH.search(data, at, end) if end >= 0 else None
    return end + 4 + int(length[1]) + 4 if length else None


def _successors(data: bytes, starts: list[int]) -> Iterator[tuple[int, int]]:
    """The same for many candidates, the last one first; each of them takes a look at the next blank line and length only."""
    ends = [m.start() for m in re.finditer(BLANK, data)]
    lengths = list(LENGTH.finditer(data))
    places = [m.start() for m in lengths]
    for at in reversed(starts):
        end, length = bisect_left(ends, at), bisect_left(places, at)
        if end < len(ends) and length < len(lengths) and lengths[length].end() <= ends[end]:
            yield at, ends[end] + 4 + int(lengths[length][1]) + 4


def _candidates(ranges: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every candidate record with the place where its chain of successors leaves the range."""
    for batch in ranges:
        for path, start, stop in zip(batch["path"], batch["start"], batch["stop"]):
            with _open(path) as file:
                file.seek(start)
                data = file.read(stop - start + HEADER_BYTES)
                starts = [m.start() for m in MAGIC.finditer(data, 0, stop - start + 10) if m.start() < stop - start]
                if starts:
                    data = _read_on(file, data, starts[-1])
            leaves: dict[int, int] = {}
            for at, after in _successors(data, starts):
                leaves[at] = leaves.get(after, after)
            yield pd.DataFrame({"path": path, "offset": [start + at for at in leaves],
                                "next": [start + to for to in leaves.values()]})


def _records(entries: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The records from each range's first one to the range's end."""
    for batch in entries:
        for path, base, stop in zip(batch["path"], batch["offset"], batch["stop"]):
            with _open(path) as file:
                file.seek(base)
                data = file.read(stop - base + HEADER_BYTES)
                at, found, held = 0, [], 0
                while at < stop - base:
                    data = _read_on(file, data, at)
                    if (after := _successor(data, at)) is None:
                        break
                    if after - 4 > len(data):  # only the range's last record can end so far behind it
                        data += file.read(after - 4 - len(data))
                    start = data.index(BLANK, at) + 4
                    found.append(_record(base + at, data[at:start], data[start:after - 4]))
                    held += after - at
                    at = after
                    if held >= BATCH_BYTES:
                        yield pd.DataFrame(found)
                        found, held = [], 0
                if found:
                    yield pd.DataFrame(found)


def _record(offset: int, header: bytes, block: bytes) -> dict:
    fields = {k.strip().lower(): v.strip() for k, _, v in
              (line.partition(":") for line in header.decode("utf-8", "replace").split("\r\n")[1:])}
    http, _, payload = block.partition(b"\r\n\r\n")
    length = LENGTH.search(http)
    revisit = fields.get("warc-type") == "revisit"
    return {"offset": offset, "record_type": fields.get("warc-type"), "record_id": fields.get("warc-record-id"),
            "refers_to": fields.get("warc-refers-to"), "target_uri": fields.get("warc-target-uri"),
            "payload_length": int(length[1]) if revisit and length else len(payload),
            "payload_digest": fields.get("warc-payload-digest"), "payload": None if revisit else payload}


def _first_records(ranges: DataFrame, ws: Workspace) -> DataFrame:
    """Per range that holds a record's start, the offset of the first true one.

    Candidates that no chain from their file's start reaches are left out.
    """
    spark = ranges.sparkSession
    jumps = ws.save(ranges.mapInPandas(_candidates, "path string, offset long, next long"), "jumps-0")
    reached = ws.save(ranges.where("start = 0").select("path", F.lit(0).cast("long").alias("offset")), "reached-0")
    n, step = reached.count(), 0
    while True:
        # Both the reached records and the length of a jump double in a round.
        step += 1
        onward = reached.join(jumps, ["path", "offset"]).select("path", F.col("next").alias("offset"))
        reached = ws.save(reached.union(onward).distinct(), f"reached-{step}")
        if (more := reached.count()) == n:
            break
        n = more
        there = jumps.select("path", F.col("offset").alias("next"), F.col("next").alias("far"))
        jumps = ws.save(jumps.join(there, ["path", "next"]).select("path", "offset", F.col("far").alias("next")),
                        f"jumps-{step}")
    ws.drop(*(f"jumps-{i}" for i in range(step)), *(f"reached-{i}" for i in range(step)))
    return spark.read.parquet(ws.table_path(f"reached-{step}"))


def read_archives(spark: SparkSession, path: str, ws: Workspace, range_bytes: int = RANGE_BYTES,
                  damaged: str = "error") -> DataFrame:
    """The records of all archives below `path`, whatever their payloads hold.

    A file whose chain of records does not end at its last byte is damaged:
    that is an error, unless `damaged` is "keep", which returns its records up
    to the damage. Revisits have no payload, but the length and digest of the
    one they refer to.
    """
    files = spark.read.format("binaryFile").load(path).where("length > 0").select("path", "length")
    ranges = ws.save(files.select("path", "length", F.explode(
        F.expr(f"sequence(0L, length - 1, {range_bytes}L)")).alias("start")).withColumn(
        "stop", F.least(F.col("start") + range_bytes, F.col("length"))), "ranges")
    n = ranges.count()
    ranges = ranges.repartition(max(1, min(n, 10_000)), "path", "start")
    reached = _first_records(ranges, ws)
    broken_off = files.withColumnRenamed("length", "offset").join(reached, ["path", "offset"], "left_anti")
    if damaged == "error" and (broken := [row.path for row in broken_off.take(5)]):
        raise ValueError(f"the chain of records breaks off before the end of {broken}")
    start = (F.floor(F.col("offset") / range_bytes) * range_bytes).cast("long")
    entries = reached.withColumn("start", start).groupBy("path", "start").agg(F.min("offset").alias("offset"))
    entries = entries.join(ranges.select("path", "start", "stop"), ["path", "start"])
    return entries.repartition(max(1, min(n, 10_000)), "path", "start").mapInPandas(_records, RECORD)


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and return each page's record with the payload's true digest."""
    ws = Workspace(spark)
    path = write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), ws)
    page = lambda column: F.regexp_extract(column, r"<urn:page:(-?\d+)>", 1).try_cast("long")
    digest = F.coalesce(F.sha2("payload", 256), F.regexp_extract("payload_digest", r"sha256:(\w+)", 1))
    return read_archives(spark, path, ws).select(
        page("record_id").alias("page_id"), F.col("payload_length").alias("payload_bytes"),
        digest.alias("payload_digest"), "record_type", page("refers_to").alias("refers_to"))
