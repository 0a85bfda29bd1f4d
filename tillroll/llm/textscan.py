"""Array work on the UTF-8 bytes of many texts at once, inside Arrow tasks.

A text column arrives as one byte buffer with offsets.  The helpers find words, hash
every window of bytes or words with a polynomial over 64-bit integers, and pick each
window's anchor (its smallest hash), always for a whole buffer in a few array passes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa

U64 = np.uint64
# Odd multipliers, so that each has an inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
# Text bytes that a task works on at once; array steps take up to a hundred times as much memory.
SLICE_BYTES = 1 << 18
WHITE_SPACE = bytes([9, 10, 11, 12, 13, 32])


def byte_table(members: bytes) -> np.ndarray:
    """Lookup table that is True for the given byte values."""
    table = np.zeros(256, dtype=bool)
    table[np.frombuffer(members, dtype=np.uint8)] = True
    return table


def text_slices(column: pa.Array, most_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into row ranges of about ``most_bytes`` bytes.

    Yields (first row, bytes, offsets); offsets has one entry more than there are rows.
    A NULL is an empty text.  A row is never cut, so one long text may exceed the size.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    rows = len(column)
    if not rows:
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + rows + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < rows:
        end = int(np.searchsorted(offsets, offsets[row] + most_bytes, side="right")) - 1
        end = min(max(end, row + 1), rows)
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def releasing(task: Callable) -> Callable:
    """Let a task hand Arrow's unused memory back when it ends.

    Python workers outlive their tasks, and would hold the memory while later ones run.
    """

    @wraps(task)
    def run(batches: Iterator) -> Iterator:
        try:
            yield from task(batches)
        finally:
            pa.default_memory_pool().release_unused()

    return run


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that all bits depend on all input bits."""
    values = (values ^ (values >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> U64(27))) * U64(0x94D049BB133111EB)
    return values ^ (values >> U64(31))


_kept_powers: list[np.ndarray] = []
KEPT_POWERS = 1 << 20


def powers(size: int) -> list[np.ndarray]:
    """Powers of the hash base and of its inverse, for at least ``size`` positions.

    The longest tables so far serve all shorter ones; those for very long texts aren't kept.
    """
    if _kept_powers and len(_kept_powers[0]) > size:
        return _kept_powers
    length = 1 << max(16, int(size).bit_length())
    made = []
    for base in (BASE, pow(BASE, -1, 2 ** 64)):
        table = np.full(length, base, dtype=U64)
        table[0] = 1
        made.append(np.multiply.accumulate(table))
    if length <= KEPT_POWERS:
        _kept_powers[:] = made
    return made


class RangeHash:
    """Hashes of any ranges of a sequence; equal ranges have equal hashes anywhere."""

    def __init__(self, values: np.ndarray):
        self.up, self.down = powers(len(values))
        self.sums = np.zeros(len(values) + 1, dtype=U64)
        np.cumsum(values.astype(U64) * self.up[:len(values)] if len(values) else values.astype(U64),
                  out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.down[start])

    def windows(self, length: int) -> np.ndarray:
        """Hash of the window of ``length`` that starts at each position."""
        count = len(self.sums) - length
        if count <= 0:
            return np.zeros(0, dtype=U64)
        return mix((self.sums[length:] - self.sums[:count]) * self.down[:count])


def find_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of word bytes inside each text.

    Returns the start and end of every word and, per text, the index of its first word
    (with one closing entry).
    """
    inside = word_bytes[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def window_anchors(hashes: np.ndarray, width: int) -> np.ndarray:
    """For each run of ``width`` hashes, the position of the smallest (leftmost if equal).

    The choice depends only on the hashes inside the run, so equal runs choose alike.
    """
    count = len(hashes) - width + 1
    if count <= 0:
        return np.zeros(0, dtype=np.int64)
    bits = max(1, int(len(hashes)).bit_length())
    mask = U64((1 << bits) - 1)
    keys = (hashes & ~mask) | np.arange(len(hashes), dtype=U64)
    reach = 1
    while reach * 2 <= width:
        keys = np.minimum(keys[:-reach], keys[reach:])
        reach *= 2
    if reach < width:
        keys = np.minimum(keys[:count], keys[width - reach:width - reach + count])
    return (keys[:count] & mask).astype(np.int64)
