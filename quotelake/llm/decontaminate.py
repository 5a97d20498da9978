"""Benchmark passages inside documents, found by Wu-Manber search over words.

A benchmark item counts as copied where ten of its consecutive words occur
in a document; an item of fewer words must occur whole.  The search treats
words as letters.  For the last two words of the current position a shift table
says how far the next possible match is, so most words are never looked at.
Where the shift is zero, those two words select a bucket of windows, which are
compared word by word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.llm.rows import keep_rows, map_texts, slices
from quotelake.llm.text import ALPHANUMERIC, LOWER
from quotelake.plans.checkpoints import shared_checkpoint_dir

WINDOW = 10
#: Bytes of benchmark text whose search tables are held at once, on the driver and in every task.
PART_BYTES = 2 << 20
#: Windows in one piece of an item, where a benchmark is divided into parts.
PIECE_WINDOWS = 1000
_WORD_BYTES = bytes(LOWER[b] if ALPHANUMERIC[b] else 0x20 for b in range(256))


class Hits(NamedTuple):
    """Words of a text, those inside benchmark windows, and the items the windows belong to."""

    words: int
    hit: int
    items: list[str]


def split_words(text: str | None) -> list[bytes]:
    """Lower-cased words: runs of letters a-z, digits and non-ASCII characters."""
    return (text or "").encode().translate(_WORD_BYTES).split()


class WindowSearch:
    """Search tables for windows of one length."""

    def __init__(self, length: int, windows: dict[tuple[bytes, ...], set[str]]):
        self.length, self.block = length, min(2, length)
        self.longest = length - self.block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], list[tuple[list[bytes], set[str]]]] = defaultdict(list)
        for window, items in windows.items():
            for end in range(self.block, length + 1):
                block = window[end - self.block : end]
                self.shift[block] = min(length - end, self.shift.get(block, self.longest))
            self.buckets[window[-self.block :]].append((list(window), items))

    def mark(self, words: list[bytes], inside: bytearray, found: set[str]) -> None:
        """Mark the words inside any occurrence and add the items found."""
        length, block, longest, shifts = self.length, self.block, self.longest, self.shift
        end, size = length, len(words)
        while end <= size:
            last = tuple(words[end - block : end])
            shift = shifts.get(last, longest)
            if shift:
                end += shift
                continue
            here = words[end - length : end]
            for window, items in self.buckets[last]:
                if window == here:
                    inside[end - length : end] = b"\1" * length
                    found |= items
            end += 1


def benchmark_parts(benchmark: DataFrame, window: int = WINDOW) -> Iterator[list[WindowSearch]]:
    """Search tables for the items of ``benchmark (item_id, text)``, part by part; items without an id or words are left out.

    A benchmark above :data:`PART_BYTES` is cut into pieces that together hold
    all windows, and the pieces are divided among parts of about that size.
    """
    rows = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).where("item_id is not null and text is not null")
    size = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    if size <= PART_BYTES:
        yield window_searches(rows.collect(), window)
        return

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            for item, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                words = split_words(text)
                starts = range(0, max(1, len(words) - window + 1), PIECE_WINDOWS)
                pieces = [b" ".join(words[start : start + PIECE_WINDOWS + window - 1]).decode() for start in starts]
                yield pa.RecordBatch.from_arrays([pa.array([item] * len(pieces), pa.string()), pa.array(pieces, pa.string())], names=["item_id", "text"])

    shared_checkpoint_dir(benchmark.sparkSession)
    pieces = rows.mapInArrow(cut, "item_id string, text string").distinct().checkpoint()
    parts = -(-(pieces.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]) // PART_BYTES)
    for part in range(max(1, parts)):
        yield window_searches(pieces.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(max(1, parts))) == part).collect(), window)


def window_searches(items: Iterable[tuple[str, str]], window: int) -> list[WindowSearch]:
    """Search tables for ``(item, text)`` pairs, one for each length of window."""
    windows: dict[int, dict[tuple[bytes, ...], set[str]]] = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        words = split_words(text)
        length = min(window, len(words))
        for start in range(len(words) - length + 1 if words else 0):
            windows[length][tuple(words[start : start + length])].add(item)
    return [WindowSearch(length, found) for length, found in sorted(windows.items())]


def find_places(text: str | None, searches: list[WindowSearch]) -> tuple[bytearray, list[str]]:
    """For each word of a text whether it is inside an occurrence, and the items that occur."""
    words = split_words(text)
    inside, found = bytearray(len(words)), set()
    for search in searches:
        search.mark(words, inside, found)
    return inside, sorted(found)


def find_items(text: str | None, searches: list[WindowSearch]) -> Hits:
    """What the searches find in one text."""
    inside, found = find_places(text, searches)
    return Hits(len(inside), inside.count(1), found)


def _text_key() -> Column:
    return F.sha2(F.col("text").cast("string"), 256)


def _hits_of_part(docs: DataFrame, searches: list[WindowSearch]) -> DataFrame:
    """``text_key, places, items`` of every distinct text in which one part of the benchmark occurs."""
    shared = docs.sparkSession.sparkContext.broadcast(searches)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            found = [find_places(text, shared.value) for text in batch.column(1).to_pylist()]
            hit = [i for i, (_, items) in enumerate(found) if items]
            places = pa.array([np.flatnonzero(np.frombuffer(found[i][0], np.uint8)).astype(np.int32) for i in hit], pa.list_(pa.int32()))
            items = pa.array([found[i][1] for i in hit], pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(hit, pa.int64())), places, items], names=["text_key", "places", "items"])

    texts = docs.select(_text_key().alias("text_key"), F.col("text").cast("string"))
    hits = texts.mapInArrow(search, "text_key string, places array<int>, items array<string>").dropDuplicates(["text_key"]).checkpoint()
    shared.unpersist()
    return hits


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per row of ``docs (doc_id, text)``: ``doc_id, n_words, n_hit, items``.

    ``n_hit`` counts the words inside occurrences, each word once, and
    ``items`` lists the ids of the items that occur, sorted as strings.  A null
    or empty text has no words and no items.  A benchmark of several parts
    takes one pass over the documents for each.
    """
    parts = benchmark_parts(benchmark, window)
    first, second = next(parts), next(parts, None)
    if second is None:
        searches = docs.sparkSession.sparkContext.broadcast(first)

        def hits(texts: pa.Array) -> list[pa.Array]:
            found = [find_items(text, searches.value) for text in texts.to_pylist()]
            words, hit, items = zip(*found, strict=True) if found else ((), (), ())
            return [pa.array(words, pa.int64()), pa.array(hit, pa.int64()), pa.array(items, pa.list_(pa.string()))]

        return map_texts(docs, "n_words long, n_hit long, items array<string>", hits)

    found = reduce(DataFrame.union, (_hits_of_part(docs, searches) for searches in chain([first, second], parts)))
    merged = found.groupBy("text_key").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("places")))).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            words = pa.array([len(split_words(text)) for text in batch.column(1).to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), words, batch.column(2)], names=["doc_id", "n_words", "text_key"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), _text_key().alias("text_key"))
    counted = rows.mapInArrow(count, "doc_id long, n_words long, text_key string").join(merged, "text_key", "left")
    return counted.select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def without_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rows of ``docs`` in which no full benchmark window occurs, with all their columns.

    Items of fewer words than a window remove nothing, as a word or short phrase
    also occurs in texts that never saw the benchmark.
    """
    parts = ([search for search in part if search.length == window] for part in benchmark_parts(benchmark, window))
    first, second = next(parts), next(parts, None)
    if second is None:
        searches = docs.sparkSession.sparkContext.broadcast(first)
        return keep_rows(docs, lambda texts: pa.array([not find_items(t, searches.value).items for t in texts.to_pylist()], pa.bool_()))
    found = reduce(DataFrame.union, (_hits_of_part(docs, searches).select("text_key") for searches in chain([first, second], parts))).distinct()
    return docs.join(found.withColumnRenamed("text_key", "_found_key"), _text_key() == F.col("_found_key"), "left_anti")
