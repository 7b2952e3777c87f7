"""Vectorised text handling for Arrow batches: bounded slices, words and rolling hashes.

Python tasks see a batch's texts as one byte array plus the offsets of its rows.
Splitting into words and hashing any byte or word range are then a few numpy
passes, whatever the number of rows.

The rolling hash of a range is a polynomial modulo 2**64 taken from one running
sum, so every window of every length costs the same.  Two different ranges
collide with a probability of about 2**-60.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are handled in slices of about this many bytes; numpy needs some forty times as much memory.
SLICE_BYTES = 1 << 19

MULTIPLIER = 0x9E3779B97F4A7C15
INVERSE = pow(MULTIPLIER, -1, 1 << 64)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of them can choose a bucket."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


SYMBOLS = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(MULTIPLIER))

_tables: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``n``; kept and grown between calls."""
    table = _tables.get(base)
    if table is None or len(table) < n:
        steps = np.full(max(n, SLICE_BYTES + 4096), base, dtype=np.uint64)
        steps[0] = 1
        table = _tables[base] = np.multiply.accumulate(steps)
    return table[:n]


def running_hash(values: np.ndarray) -> np.ndarray:
    """The running sum from which :func:`range_hash` takes the hash of any range of ``values``."""
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers(MULTIPLIER, len(values)), out=total[1:])
    return total


def range_hash(running: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each range ``[start, end)``; equal ranges have equal hashes wherever they lie."""
    return mix((running[ends] - running[starts]) * powers(INVERSE, len(running))[starts])


def window_hash(running: np.ndarray, length: int) -> np.ndarray:
    """Hash of every window of ``length`` values, by its start; empty if there is none."""
    n = max(0, len(running) - length)
    return mix((running[length:] - running[:n]) * powers(INVERSE, len(running))[:n])


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A string column's UTF-8 bytes, end to end, and the offset of each row; NULL counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data or b"", dtype=np.uint8)[at[0] : at[-1]], at - at[0]


def slices(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches of about ``max_bytes`` of text, one row at least."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
            yield batch.slice(start, end - start)
            start = end


def words(data: np.ndarray, offsets: np.ndarray, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and the index of each text's first word (one more at the end).

    ``kinds`` maps each byte to a kind; a word is a longest run of one kind
    inside one text, and kind 0 separates words.
    """
    kind = kinds[data]
    change = np.ones(len(data) + 1, dtype=bool)
    change[1:-1] = kind[1:] != kind[:-1]
    change[offsets] = True
    at = np.flatnonzero(change)
    starts, ends = at[:-1], at[1:]
    keep = kind[starts] != 0
    starts, ends = starts[keep], ends[keep]
    return starts, ends, np.searchsorted(starts, offsets)
