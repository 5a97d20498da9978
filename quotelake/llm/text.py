"""Words of whole text columns as numpy arrays, straight from Arrow's UTF-8 buffers.

A column of texts is one byte buffer with offsets.  :func:`hashed_words` finds
the words of every text in one pass over that buffer and gives each a 64-bit
hash that depends on its bytes alone, so equal words hash alike in every task.
Work arrays cover about a mebibyte at a time, whatever the length of a text.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))

#: A-Z folded to a-z; every other byte stays.
LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))

#: Bytes of words that end at a space or one of the controls 09 to 0D.
SPACED = np.array([not (b == 0x20 or 0x09 <= b <= 0x0D) for b in range(256)])
#: Bytes of words made of letters and digits, with every byte of a non-ASCII character.
ALPHANUMERIC = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])


class Words(NamedTuple):
    """Words of a column: byte ranges, hashes, and the first word of each text (one entry more than texts)."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every input bit (the splitmix64 finalizer)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offset of each text in them; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.string())
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_ranges(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of word bytes; a run never crosses from one text into the next."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    inside = word_bytes[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[0] = cut[-1] = True
    cut[offsets] = True
    cut[1:-1] |= inside[1:] != inside[:-1]
    edges = np.flatnonzero(cut)
    word = inside[edges[:-1]]
    return edges[:-1][word], edges[1:][word]


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: bytes = LOWER) -> np.ndarray:
    """A 64-bit hash of the folded bytes of each range; ranges ascend and don't overlap."""
    codes = _BYTE_CODES[np.frombuffer(fold, np.uint8)]
    out = np.empty(len(starts), np.uint64)
    powers = inverses = np.ones(1, np.uint64)
    at = 0
    while at < len(starts):
        origin = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, origin + BLOCK, "right")))
        size = int(ends[to - 1] - origin)
        if len(powers) <= size:
            powers = np.cumprod(np.r_[np.uint64(1), np.full(size, _BASE)], dtype=np.uint64)
            inverses = np.cumprod(np.r_[np.uint64(1), np.full(size, _BASE_INVERSE)], dtype=np.uint64)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(codes[data[origin : origin + size]] * powers[:size], out=sums[1:])
        a, b = starts[at:to] - origin, ends[at:to] - origin
        out[at:to] = (sums[b] - sums[a]) * inverses[a]
        at = to
    return mix(out)


def hashed_words(column: pa.Array, word_bytes: np.ndarray = SPACED) -> Words:
    """The words of every text of a column, folded to lower case in A-Z and hashed."""
    data, offsets = utf8(column)
    starts, ends = word_ranges(data, offsets, word_bytes)
    return Words(starts, ends, range_hashes(data, starts, ends), np.searchsorted(starts, offsets))
