"""Whole Arrow batches of text as NumPy arrays: words, hashes and windows.

Python tasks here never loop over words or characters. A batch's texts lie back to
back in one byte array; words, their hashes and the hashes of any run of words come
from cumulative sums over that array. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

U64 = np.uint64
BASE = U64(0x9E3779B97F4A7C15)
#: The inverse of BASE modulo 2**64.
INVERSE = U64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
#: Texts are handled in slices of about this many bytes; one longer text is a slice alone.
SLICE_BYTES = 1 << 20

#: One random number for each byte value.
BYTE_CODES = np.random.default_rng(20240331).integers(1, 1 << 63, 256, dtype=np.uint64)

_powers = {BASE: np.ones(1, U64), INVERSE: np.ones(1, U64)}


def byte_table(*ranges: tuple[int, int]) -> np.ndarray:
    """A table that is true for byte values inside any of the inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


#: Everything but space, tab, line feed, vertical tab, form feed and carriage return.
NOT_SPACE = ~byte_table((0x20, 0x20), (0x09, 0x0D))
#: Digits, ASCII letters and all bytes of characters outside ASCII.
ALPHANUMERIC = byte_table((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
SAME_CASE = np.arange(256, dtype=np.uint8)
#: A-Z to a-z, all else unchanged.
LOWER_CASE = np.where((SAME_CASE >= 65) & (SAME_CASE <= 90), SAME_CASE + 32, SAME_CASE).astype(np.uint8)


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1) modulo 2**64."""
    if len(_powers[base]) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, U64)
        steps[0] = 1
        if n > 4 * SLICE_BYTES:  # too much to keep for one huge text
            return np.multiply.accumulate(steps)
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits; different values stay different."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


class RunHashes:
    """64-bit hashes of any runs of a sequence of 64-bit codes, wherever they start."""

    def __init__(self, codes: np.ndarray):
        self.sums = np.zeros(len(codes) + 1, U64)
        np.cumsum(codes * powers(BASE, len(codes)), out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        run = (self.sums[ends] - self.sums[starts]) * powers(INVERSE, len(self.sums))[starts]
        return mix(run + (ends - starts).astype(U64) * U64(0xD6E8FEB86659FD93))


@dataclass
class Texts:
    """Rows ``first`` to ``first + len(offsets) - 1`` of a batch, back to back."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
    """The texts of a string or binary column, in slices of about ``slice_bytes``."""
    if column.null_count:
        empty = b"" if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type) else ""
        column = column.fill_null(empty)
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if not len(column):
        return
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + slice_bytes, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        yield Texts(row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row])
        row = end


@dataclass
class Words:
    """The words of a slice: where each starts and ends, its hash, and for each text the
    number of words before it (one more entry than texts)."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    def texts(self) -> np.ndarray:
        """For each word, the index of its text within the slice."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def split_words(texts: Texts, in_word: np.ndarray, fold: np.ndarray = SAME_CASE) -> Words:
    """Maximal runs of bytes that ``in_word`` marks; hashes are of the folded bytes."""
    data, offsets = texts.data, texts.offsets
    inside = in_word[data]
    start, end = inside.copy(), inside.copy()
    start[1:] &= ~inside[:-1]
    end[:-1] &= ~inside[1:]
    edges = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    start[edges] = inside[edges]
    end[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(start), np.flatnonzero(end) + 1
    hashes = RunHashes(BYTE_CODES[fold][data])(starts, ends)
    return Words(starts, ends, hashes, np.searchsorted(starts, offsets))


def lowest_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """For each window of ``width`` values, the position of its lowest (the first of
    equals). Only the upper 40 bits of values are compared, and positions take 24."""
    n = len(values) - width + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    if len(values) >= 1 << 24:  # one huge text: overlapping parts
        step = (1 << 24) - width
        return np.concatenate([lowest_in_windows(values[i:i + step + width - 1], width) + i
                               for i in range(0, n, step)])
    keyed = np.full(-(-len(values) // width) * width, ~U64(0))
    keyed[:len(values)] = (values & ~U64(0xFFFFFF)) | np.arange(len(values), dtype=U64)
    blocks = keyed.reshape(-1, width)
    left = np.minimum.accumulate(blocks, axis=1).ravel()
    right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return (np.minimum(right[:n], left[width - 1:width - 1 + n]) & U64(0xFFFFFF)).astype(np.int64)


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of half-open ranges, as ranges that neither touch nor overlap."""
    if not len(starts):
        return starts, ends
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.flatnonzero(np.concatenate([[True], starts[1:] > reach[:-1]]))
    return starts[new], reach[np.concatenate([new[1:] - 1, [len(starts) - 1]])]


def signed(x: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's bigint."""
    return x.view(np.int64)
