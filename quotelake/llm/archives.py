"""Web archives: writing pages as WARC records, reading them back, and merging their indexes.

Pages whose payload was captured before are written as ``revisit`` records that name the
first capture.  Spark's own text writer makes the archives (gzip, one file
per task and :data:`RECORDS_PER_ARCHIVE` records), so they can lie in any store that Spark
reaches.  Reading an archive gives a run of index entries, sorted by URL key and
time.  The runs are divided into key ranges, and each range is merged by a tree
of losers, which gives every URL's captures in order across all archives.
"""

from __future__ import annotations

import datetime
import gzip
import hashlib
import re
from collections.abc import Iterator
from typing import Any, NamedTuple
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.plans.checkpoints import broadcast_if_small, shared_checkpoint_dir

#: Payloads of fewer bytes are always stored, as a reference to them would be longer.
LEAST_SHARED_BYTES = 100
#: An archive is read by one task as a whole, so this times the usual page size must fit its memory.
RECORDS_PER_ARCHIVE = 2000
_END = "\r\n\r\n"
_ENTRY = "url_key string, captured_at string, page_id long, record_type string, payload_bytes long, payload_digest string, refers_to long"
_NAMES = [part.split()[0] for part in _ENTRY.split(", ")]


def _header(name: str, value: Column) -> Column:
    return F.coalesce(F.concat(F.lit(f"\r\n{name}: "), value.cast("string")), F.lit(""))


def write_archives(pages: DataFrame, folder: str, captured_at: datetime.datetime) -> None:
    """Write every row of ``pages (page_id, url, html)`` as one record of the archives in a new ``folder``.

    Among equal payloads of at least :data:`LEAST_SHARED_BYTES` bytes the one of
    smallest ``page_id`` is stored and the others refer to it.  A null payload is
    empty.  The table has no capture times, so all records get ``captured_at``.
    """
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    pages = pages.withColumn("size", F.octet_length("html")).withColumn("digest", F.sha2("html", 256))
    first = (
        pages.where(F.col("size") >= LEAST_SHARED_BYTES)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("captures"))
        .where("captures > 1")
        .select("digest", "first_id")
    )
    placed = pages.join(broadcast_if_small(first), "digest", "left")
    again = F.col("first_id").isNotNull() & (F.col("first_id") != F.col("page_id"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size").cast("string"), F.lit(_END))
    block = F.when(again, F.col("http")).otherwise(F.concat("http", "html"))
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "),
        F.when(again, "revisit").otherwise("response"),
        _header("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.col("page_id").cast("string"), F.lit(">"))),
        F.lit(f"\r\nWARC-Date: {captured_at:%Y-%m-%dT%H:%M:%SZ}"),
        _header("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20\x7F]+", "%20")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        F.when(again, F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")).otherwise(""),
        F.when(again, _header("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("first_id").cast("string"), F.lit(">")))).otherwise(""),
        F.lit("\r\nContent-Type: application/http;msgtype=response\r\nContent-Length: "),
        F.octet_length("block").cast("string"),
        F.lit(_END),
        F.col("block"),
    )
    rows = placed.withColumn("http", http).withColumn("block", block).select(record.alias("value"))
    rows.write.option("lineSep", _END).option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_ARCHIVE).text(folder)


def url_key(url: str | None) -> str:
    """A key that sorts the captures of a site together: the host's names from the last, then path and query."""
    try:
        parts = urlsplit((url or "").strip())
        host = re.sub(r"^www\d*\.", "", parts.hostname or "")
    except ValueError:
        return (url or "").lower()
    path = (parts.path or "/") + (f"?{'&'.join(sorted(parts.query.split('&')))}" if parts.query else "")
    return f"{','.join(reversed(host.split('.')))}){path.lower()}"


def _page(value: str | None) -> int | None:
    match = re.fullmatch(r"<urn:page:(-?\d+)>", value or "")
    return int(match[1]) if match else None


def read_records(archive: bytes) -> Iterator[tuple[Any, ...]]:
    """The index entry of each record of a compressed archive; sizes and digests of stored payloads are measured anew."""
    data, at = gzip.decompress(archive), 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        head = dict(line.split(": ", 1) for line in data[at:end].decode().split("\r\n")[1:])
        block = memoryview(data)[end + 4 : end + 4 + int(head["Content-Length"])]
        at = end + 8 + len(block)
        http = data.index(b"\r\n\r\n", end + 4) + 4 - (end + 4)
        if head["WARC-Type"] == "response":
            size, digest = len(block) - http, hashlib.sha256(block[http:]).hexdigest()
        else:
            size = int(re.search(rb"Content-Length: (\d+)", block[:http])[1])
            digest = head["WARC-Payload-Digest"].removeprefix("sha256:")
        key = url_key(head.get("WARC-Target-URI"))
        yield key, head["WARC-Date"], _page(head.get("WARC-Record-ID")), head["WARC-Type"], size, digest, _page(head.get("WARC-Refers-To"))


def _order(entry: tuple[Any, ...]) -> tuple[Any, ...]:
    return entry[0], entry[1], entry[2] is not None, entry[2] or 0


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One sorted run of index entries per archive of the folder."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0):
                entries = sorted(read_records(archive.as_py()), key=_order)
                yield pa.RecordBatch.from_pylist([dict(zip(_NAMES, e, strict=True)) for e in entries], schema=schema)

    kinds = {"string": pa.string(), "long": pa.int64()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (part.split() for part in _ENTRY.split(", "))])
    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(runs, _ENTRY)


class Run(NamedTuple):
    """A sorted stretch of entries: their keys and the position of the first."""

    keys: list[tuple[Any, ...]]
    start: int


class LoserTree:
    """Merges sorted runs: each inner node keeps the loser of its match, so the next winner costs one path."""

    def __init__(self, runs: list[Run]):
        self.runs, self.at = runs, [0] * len(runs)
        self.losers = [-1] * len(runs)
        self.winner = self._play(1) if len(runs) > 1 else 0

    def _play(self, node: int) -> int:
        if node >= len(self.runs):
            return node - len(self.runs)
        left, right = self._play(2 * node), self._play(2 * node + 1)
        won, lost = (right, left) if self._beats(right, left) else (left, right)
        self.losers[node] = lost
        return won

    def _beats(self, a: int, b: int) -> bool:
        if self.at[a] == len(self.runs[a].keys):
            return False
        return self.at[b] == len(self.runs[b].keys) or self.runs[a].keys[self.at[a]] < self.runs[b].keys[self.at[b]]

    def __iter__(self) -> Iterator[int]:
        """Positions of all entries in merged order."""
        for _ in range(sum(len(run.keys) for run in self.runs)):
            won = self.winner
            yield self.runs[won].start + self.at[won]
            self.at[won] += 1
            node = (won + len(self.runs)) // 2
            while node:
                if self._beats(self.losers[node], won):
                    self.losers[node], won = won, self.losers[node]
                node //= 2
            self.winner = won


def sorted_runs(keys: list[tuple[Any, ...]]) -> list[Run]:
    """The stretches in which keys never fall."""
    cuts = [0, *(i for i in range(1, len(keys)) if keys[i] < keys[i - 1]), len(keys)]
    return [Run(keys[a:b], a) for a, b in zip(cuts, cuts[1:], strict=False) if b > a]


def merge_index(runs: DataFrame) -> DataFrame:
    """All index entries, globally ordered by URL key, capture time and page.

    ``runs`` is stored first, as finding the key ranges reads it once more.  A
    URL with very many captures is divided by time and page like any other
    stretch of keys.
    """

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = list(batches)
        if rows:
            table = pa.Table.from_batches(rows).combine_chunks()
            entries = zip(*(table.column(i).to_pylist() for i in range(3)), strict=True)
            found = sorted_runs([_order(e) for e in entries])
            yield from table.take(np.fromiter(LoserTree(found), np.int64, table.num_rows) if found else []).to_batches()

    shared_checkpoint_dir(runs.sparkSession)
    return runs.checkpoint().repartitionByRange("url_key", "captured_at", "page_id").mapInArrow(merge, _ENTRY)
