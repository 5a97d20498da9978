"""Byte-level BPE over whole text columns, with a perfect hash in front of the merges.

Texts are cut into pre-tokens by the rules of the usual byte-level pattern::

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

A pre-token that is a vocabulary entry gets its id from a minimal perfect hash,
for a whole batch at once.  The others are merged from single bytes: a heap
gives the pair of lowest rank, and links between the parts keep merges cheap
for long pre-tokens too.  Each distinct one is merged once per batch, and recent
results are remembered between batches.
"""

from __future__ import annotations

import base64
import heapq
import os
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession

from quotelake.llm.rows import map_texts, slices
from quotelake.llm.text import BLOCK, mix, range_hashes, utf8

_SAME = bytes(range(256))
_LETTER, _NUMBER, _SPACE = 1, 2, 3
#: Endings that follow an apostrophe as one pre-token.
_ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")
#: Merged pre-tokens remembered in one generation; two generations are held.
_REMEMBERED = 30_000
#: Displacements of the perfect hash that are tried at once.
_SEEDS = 64


@cache
def _character_kinds() -> np.ndarray:
    """For every code point: letter, number, white space or (0) anything else."""
    kinds = np.zeros(0x110000, np.uint8)
    for start, end in ((0, 0xD800), (0xE000, 0x110000)):
        every = "".join(map(chr, range(start, end)))
        for kind, pattern in ((_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+"), (_SPACE, r"\p{White_Space}+")):
            for run in regex.finditer(pattern, every):
                kinds[start + run.start() : start + run.end()] = kind
    return kinds


def _block_starts(code: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Where pre-tokens start in code points of whole texts; ``first`` marks the first character of each text."""
    size = len(code)
    kind = _character_kinds()[code]
    run = np.ones(size, bool)
    run[1:] = kind[1:] != kind[:-1]
    run |= first
    space = kind == _SPACE
    ends = np.ones(size, bool)
    ends[:-1] = run[1:]
    followed = np.zeros(size, bool)
    followed[:-1] = ends[:-1] & ~first[1:]
    last = space & followed  # the last white space before another character
    start = run | last
    start[1:] &= ~(last & (code == 32))[:-1]
    mark = np.flatnonzero((code == 39) & start & followed)
    for ending in _ENDINGS:
        at = mark[mark + len(ending) < size]
        for i, letter in enumerate(ending, 1):
            at = at[(code[at + i] == ord(letter)) & ~first[at + i]]
        start[at + 1] = False
        after = at + len(ending) + 1
        start[after[after < size]] = True
    return np.flatnonzero(start)


def pretoken_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The byte at which each pre-token of a column starts, in blocks that bound the work arrays.

    A text longer than a block is cut before a space between two ASCII
    letters, where a pre-token always starts.
    """
    found, at, size = [], 0, len(data)
    while at < size:
        to = int(offsets[np.searchsorted(offsets, at + BLOCK, "right") - 1]) if at + BLOCK < size else size
        step = BLOCK
        while to <= at:
            piece = data[at + 1 : at + step]
            letter = ((piece | 32) >= 97) & ((piece | 32) <= 122)
            cut = np.flatnonzero((piece[1:-1] == 32) & letter[:-2] & letter[2:])
            text_end = int(offsets[np.searchsorted(offsets, at, "right")])
            to = at + 2 + int(cut[-1]) if len(cut) and at + 2 + int(cut[-1]) < text_end else text_end if at + step >= text_end else 0
            step *= 2
        block = data[at:to]
        lead = np.flatnonzero((block & 0xC0) != 0x80)
        code = np.frombuffer(block.tobytes().decode().encode("utf-32-le"), np.uint32)
        first = np.zeros(len(code), bool)
        inside = offsets[np.searchsorted(offsets, at) : np.searchsorted(offsets, to)] - at
        first[np.searchsorted(lead, inside)] = True
        first[0] = True
        found.append(lead[_block_starts(code, first)] + at)
        at = to
    return np.concatenate(found) if found else np.zeros(0, np.int64)


class PerfectHash:
    """A minimal perfect hash of 64-bit keys: hash and displace, with as many slots as keys."""

    def __init__(self, keys: np.ndarray):
        self.size = size = len(keys)
        self.buckets = max(1, size // 4)
        self.seed = np.zeros(self.buckets, np.int64)
        self.order = np.full(size, -1, np.int64)
        bucket = (keys % np.uint64(self.buckets)).astype(np.int64)
        by_bucket = np.split(np.argsort(bucket, kind="stable"), np.cumsum(np.bincount(bucket, minlength=self.buckets))[:-1])
        free = np.ones(size, bool)
        for members in sorted(by_bucket, key=len, reverse=True):
            if len(members) < 2:
                break
            tried = 1
            while True:
                seeds = np.arange(tried, tried + _SEEDS)
                slots = self._slots(keys[members][None, :], seeds[:, None])
                apart = np.sort(slots, axis=1)
                fits = free[slots].all(axis=1) & (apart[:, 1:] != apart[:, :-1]).all(axis=1)
                if fits.any():
                    break
                tried += _SEEDS
            seed, slots = int(seeds[fits.argmax()]), slots[fits.argmax()]
            self._place(bucket[members[0]], seed, slots, members, free)
        for members, slot in zip([m for m in by_bucket if len(m) == 1], np.flatnonzero(free), strict=True):
            self._place(bucket[members[0]], -1 - slot, slot, members[0], free)
        self.keys = keys[self.order]

    def _place(self, bucket: int, seed: int, slots: np.ndarray, members: np.ndarray, free: np.ndarray) -> None:
        self.seed[bucket], free[slots], self.order[slots] = seed, False, members

    def _slots(self, keys: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        return (mix(keys ^ (seeds.astype(np.uint64) << np.uint64(32))) % np.uint64(self.size)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The position that each key had when the hash was made, or -1."""
        seeds = self.seed[(keys % np.uint64(self.buckets)).astype(np.int64)]
        slots = np.where(seeds < 0, -1 - seeds, self._slots(keys, np.maximum(seeds, 0)))
        return np.where(self.keys[slots] == keys, self.order[slots], -1)


class ByteBpe:
    """Encoder and decoder for a vocabulary of byte strings with merge ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        tokens = sorted(ranks, key=ranks.get)
        self.ids = np.array([ranks[t] for t in tokens], np.int32)
        data = np.frombuffer(b"".join(tokens), np.uint8)
        sizes = np.array([len(t) for t in tokens])
        ends = np.cumsum(sizes)
        self.whole = PerfectHash(range_hashes(data, ends - sizes, ends, _SAME))
        self.token_bytes = data
        self.token_start = np.zeros(int(self.ids[-1]) + 1, np.int64)
        self.token_size = np.zeros(int(self.ids[-1]) + 1, np.int64)
        self.token_start[self.ids], self.token_size[self.ids] = ends - sizes, sizes
        self.recent: dict[int, bytes] = {}
        self.older: dict[int, bytes] = {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"recent": {}, "older": {}}

    def merge(self, piece: bytes) -> list[int]:
        """The ids of one pre-token: the pair of lowest rank merges first, the leftmost of equals."""
        size, rank_of = len(piece), self.ranks.get
        end, before = list(range(1, size + 1)), list(range(-1, size))
        heap = [(rank, i, i + 2) for i in range(size - 1) if (rank := rank_of(piece[i : i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, stop = heapq.heappop(heap)
            middle = end[i]
            if not middle or middle >= stop or end[middle] != stop:
                continue
            end[i], end[middle] = stop, 0
            if stop < size:
                before[stop] = i
                if (rank := rank_of(piece[i : end[stop]])) is not None:
                    heapq.heappush(heap, (rank, i, end[stop]))
            left = before[i]
            if left >= 0 and (rank := rank_of(piece[left:stop])) is not None:
                heapq.heappush(heap, (rank, left, stop))
        ids, i = [], 0
        while i < size:
            ids.append(self.ranks[piece[i : end[i]]])
            i = end[i]
        return ids

    def _merged(self, key: int, data: np.ndarray, start: int, end: int) -> bytes:
        found = self.recent.get(key)
        if found is None:
            found = self.older.get(key)
            if found is None:
                found = array("i", self.merge(data[start:end].tobytes())).tobytes()
            if len(self.recent) >= _REMEMBERED:
                self.recent, self.older = {}, self.recent
            self.recent[key] = found
        return found

    def encode(self, column: pa.Array) -> pa.Array:
        """The token ids of every text of a column, as a list array; null counts as empty."""
        data, offsets = utf8(column)
        starts = pretoken_starts(data, offsets)
        ends = np.append(starts[1:], len(data))
        keys = range_hashes(data, starts, ends, _SAME)
        whole = self.whole.find(keys)
        missed = np.flatnonzero(whole < 0)
        distinct, sample, which = np.unique(keys[missed], return_index=True, return_inverse=True)
        at = missed[sample]
        merged = [self._merged(*x) for x in zip(distinct.tolist(), [data] * len(at), starts[at].tolist(), ends[at].tolist(), strict=True)]
        sizes = np.array([len(m) // 4 for m in merged], np.int64)
        pool = np.concatenate([self.ids, np.frombuffer(b"".join(merged), np.int32)])
        begin, count = whole, np.ones(len(starts), np.int64)
        begin[missed] = (len(self.ids) + np.cumsum(sizes) - sizes)[which] if len(missed) else 0
        count[missed] = sizes[which] if len(missed) else 0
        total = np.append(0, np.cumsum(count))
        ids = pool[np.repeat(begin - total[:-1], count) + np.arange(total[-1])]
        return pa.ListArray.from_arrays(pa.array(total[np.searchsorted(starts, offsets)], pa.int32()), pa.array(ids, pa.int32()))

    def decode(self, column: pa.Array) -> pa.Array:
        """The bytes that lists of token ids stand for."""
        ids = column.flatten().to_numpy()
        lists = np.append(0, np.cumsum(column.value_lengths().fill_null(0).to_numpy()))
        size = self.token_size[ids]
        total = np.append(0, np.cumsum(size))
        out = np.empty(int(total[-1]), np.uint8)
        for a in range(0, len(ids), BLOCK):
            b = min(a + BLOCK, len(ids))
            origin = np.repeat(self.token_start[ids[a:b]] - total[a:b], size[a:b])
            out[total[a] : total[b]] = self.token_bytes[origin + np.arange(total[a], total[b])]
        return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(column), [None, pa.py_buffer(total[lists].astype(np.int64)), pa.py_buffer(out)]).cast(pa.binary())


def load_ranks(path: str | None = None) -> ByteBpe:
    """The coder for a ``.tiktoken`` rank file; by default the multilingual one in the folder TOKENIZER_DIR."""
    return _load(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


@cache
def _load(path: str) -> ByteBpe:
    with open(path, "rb") as lines:
        return ByteBpe({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})


def encode_documents(docs: DataFrame, path: str | None = None) -> DataFrame:
    """``doc_id`` and ``ids``, the token ids of the whole text, for every row of ``docs (doc_id, text)``.

    A null or empty text has an empty list.  The rank file is read once, where
    the job starts, and sent to the tasks; its size doesn't depend on the data.
    """
    coder = _shared(docs.sparkSession, path)
    return map_texts(docs, "ids array<int>", lambda texts: [coder.value.encode(texts)])


def decode_documents(encoded: DataFrame, path: str | None = None) -> DataFrame:
    """``encoded (doc_id, ids)`` with the bytes that the ids stand for as ``decoded``."""
    coder = _shared(encoded.sparkSession, path)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1, pc.list_value_length):
            yield pa.RecordBatch.from_arrays([*batch.columns, coder.value.decode(batch.column(1))], names=["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(decoded, "doc_id long, ids array<int>, decoded binary")


def encode_and_decode(docs: DataFrame, path: str | None = None) -> DataFrame:
    """:func:`encode_documents` with the bytes that the ids decode to as ``decoded``, in one pass over the texts."""
    coder = _shared(docs.sparkSession, path)

    def both(texts: pa.Array) -> list[pa.Array]:
        ids = coder.value.encode(texts)
        return [ids, coder.value.decode(ids)]

    return map_texts(docs, "ids array<int>, decoded binary", both)


def _shared(spark: SparkSession, path: str | None):
    return spark.sparkContext.broadcast(load_ranks(path))
