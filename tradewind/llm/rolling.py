"""Vectorised hashing of many texts at once.

Spark hands a task its documents as Arrow batches.  The helpers here look at a
bounded slice of such a batch as one byte array and hash its words, shingles and
windows with prefix sums, so that no Python loop runs per word.

A substring hash is ``sum(code[b_i] * B**i) * B**-start`` modulo 2**64, with a random
64-bit code for each byte value; equal strings have equal hashes wherever they stand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text hashed together; a longer single document is a slice of its own.
SLICE_BYTES = 1 << 20
#: Windows winnowed together; with their width, their places fit into 28 bits.
WINNOWED = 1 << 24
_BASE = 0x9E3779B97F4A7C15 | 1
_BYTE_CODES = np.random.Generator(np.random.PCG64(20240229)).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: The bytes that separate words: space, tab, newline, vertical tab, form feed, carriage return.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[32, 9, 10, 11, 12, 13]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """B**i and B**-i modulo 2**64 for i < size."""
    inverse = pow(_BASE, -1, 1 << 64)
    both = []
    for base in (_BASE, inverse):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        both.append(np.cumprod(steps, dtype=np.uint64))
    return both[0], both[1]


#: The powers worked out so far; kept by the worker process up to ``_KEPT`` of them.
_known: list[tuple[np.ndarray, np.ndarray]] = [_powers(1)]
_KEPT = 1 << 21


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``size`` powers of the base and of its inverse."""
    if size <= len(_known[0][0]):
        return _known[0]
    found = _powers(-(-size // (1 << 19)) << 19)
    if size <= _KEPT:
        _known[0] = found
    return found


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def prefix_sums(codes: np.ndarray) -> np.ndarray:
    """Prefix hashes of a sequence of 64-bit codes; entry i covers the first i codes."""
    out = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * powers(len(codes))[0][: len(codes)], out=out[1:])
    return out


def span_hash(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Mixed hashes of the spans [start, end) under ``prefix_sums``."""
    return mix((prefix[end] - prefix[start]) * powers(len(prefix))[1][start])


def gram_hash(prefix: np.ndarray, size: int) -> np.ndarray:
    """Mixed hashes of all spans of one size, by start."""
    n = len(prefix) - size
    if n <= 0:
        return np.zeros(0, np.uint64)
    return mix((prefix[size:] - prefix[:n]) * powers(len(prefix))[1][:n])


class TextSlice:
    """Some whole documents as one byte array; ``bounds[i]:bounds[i + 1]`` is document i."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, first: int):
        self.data, self.bounds, self.first = data, bounds, first
        self.size = len(bounds) - 1

    def rows(self) -> slice:
        """The rows of the batch that this slice covers."""
        return slice(self.first, self.first + self.size)

    def words(self, lower: bool = False) -> Words:
        return Words(self, lower)


class Words:
    """The words of a slice: byte spans, mixed hashes and the bounds of each document's words."""

    def __init__(self, texts: TextSlice, lower: bool = False):
        data = LOWER[texts.data] if lower else texts.data
        edge = np.zeros(len(data) + 1, bool)
        edge[texts.bounds] = True
        inside = ~IS_SPACE[data]
        before = np.zeros(len(data), bool)
        before[1:] = inside[:-1]
        after = np.zeros(len(data), bool)
        after[:-1] = inside[1:]
        self.start = np.flatnonzero(inside & (~before | edge[:-1]))
        self.end = np.flatnonzero(inside & (~after | edge[1:])) + 1
        self.prefix = prefix_sums(_BYTE_CODES[data])
        self.hash = span_hash(self.prefix, self.start, self.end)
        self.bounds = np.searchsorted(self.start, texts.bounds)
        self.counts = np.diff(self.bounds)

    def document(self) -> np.ndarray:
        """For each word, the index of its document within the slice."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def byte_codes(data: np.ndarray) -> np.ndarray:
    return _BYTE_CODES[data]


def starts_inside(bounds: np.ndarray, size: int) -> np.ndarray:
    """Mask over positions: does a span of ``size`` that starts here end within its document?"""
    total = int(bounds[-1])
    left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(total)
    return left >= size


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a string column into slices of about ``limit`` bytes; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        yield TextSlice(data[offsets[row] : offsets[last]], offsets[row : last + 1] - offsets[row], row)
        row = last


def winnow(grams: np.ndarray, width: int) -> np.ndarray:
    """For every window of ``width`` consecutive grams, the position of its smallest gram.

    Ties go to the leftmost, so the choice depends on the window's content alone: equal
    windows choose the same place.  The result has one entry for each window start.
    """
    bits = np.uint64(28)
    n = len(grams)
    if n < width:
        return np.zeros(0, np.int64)
    if n > WINNOWED + width:
        starts = range(0, n - width + 1, WINNOWED)
        return np.concatenate([at + winnow(grams[at : at + WINNOWED + width - 1], width) for at in starts])
    low = (np.uint64(1) << bits) - np.uint64(1)
    blocks = -(-n // width)
    key = np.full(blocks * width, np.uint64(0xFFFFFFFFFFFFFFFF))
    key[:n] = (grams & ~low) | np.arange(n, dtype=np.uint64)
    grid = key.reshape(blocks, width)
    ahead = np.minimum.accumulate(grid, axis=1).ravel()
    behind = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    return (np.minimum(behind[: n - width + 1], ahead[width - 1 : n]) & low).astype(np.int64)
