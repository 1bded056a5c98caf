"""Finding and hashing words in Arrow text columns without making Python strings.

A text column's UTF-8 bytes are read in place as one numpy array. Words are
runs of bytes of one class; equal runs hash equally in every task. Bytes are taken a block of
documents at a time, which bounds the memory of the temporary arrays; a
document longer than a block is a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 21


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finalizer of splitmix64)."""
    with np.errstate(over="ignore"):
        x = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
        x ^= x >> np.uint64(30)
        x *= np.uint64(0xBF58476D1CE4E5B9)
        x ^= x >> np.uint64(27)
        x *= np.uint64(0x94D049BB133111EB)
        x ^= x >> np.uint64(31)
        return x


_BASE = 0xD6E8FEB86659FD93


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 flags that are set for the bytes in the inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


#: Everything but space and the ASCII controls tab to carriage return.
NOT_SPACE = byte_class((0x00, 0x08), (0x0E, 0x1F), (0x21, 0xFF))
#: ASCII letters and all bytes of characters beyond ASCII.
LETTERS = byte_class((0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
ASCII_LETTERS = byte_class((0x41, 0x5A), (0x61, 0x7A))
#: Everything but line feeds.
LINES = byte_class((0x00, 0x09), (0x0B, 0xFF))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


class Runs(NamedTuple):
    """Words of a block of documents; document i has words offsets[i] to offsets[i + 1]."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and where each text begins; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, where, data = column.buffers()
    offsets = np.frombuffer(where, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def blocks(batches, text: str = "text", limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into slices of whole documents with about ``limit`` text bytes."""
    for batch in batches:
        _, offsets = utf8(batch.column(text))
        start, rows = 0, batch.num_rows
        while start < rows:
            end = int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1
            end = min(max(end, start + 1), rows)
            yield batch.slice(start, end - start)
            start = end


def find_runs(column: pa.Array, members: np.ndarray, lower: bool = False) -> Runs:
    """Maximal runs of bytes in the class ``members``; none crosses two documents."""
    data, offsets = utf8(column)
    if lower:
        data = _LOWER[data]
    inside = members[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < data.size)]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(first)
    return Runs(data, starts, np.flatnonzero(last) + 1 - starts, np.searchsorted(starts, offsets))


def gather_runs(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The given runs of ``data``, one after the other."""
    begins = np.cumsum(lengths) - lengths
    return data[np.arange(int(lengths.sum())) + np.repeat(starts - begins, lengths)]


_KEEP = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def hash_runs(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run, taking eight bytes of every run at a time."""
    hashes = mix(lengths)
    if not starts.size:
        return hashes
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray((data.size + 1,), "<u8", padded, strides=(1,))
    left, at = lengths, starts
    rows: np.ndarray | slice = slice(None)
    while left.size:
        hashes[rows] = mix(hashes[rows] ^ (eight[at] & _KEEP[np.minimum(left, 8)]))
        more = np.flatnonzero(left > 8)
        rows = more if isinstance(rows, slice) else rows[more]
        left, at = left[more] - 8, at[more] + 8
    return hashes


def rolling(values: np.ndarray, width: int) -> np.ndarray:
    """Rabin-Karp hashes of every ``width`` consecutive values, built by doubling."""
    if values.size < width:
        return np.zeros(0, np.uint64)
    with np.errstate(over="ignore"):
        done, have = None, 0
        power, span = values, 1
        rest = width
        while rest:
            if rest & 1:
                if done is None:
                    done, have = power, span
                else:
                    size = done.size - span
                    done = done[:size] * np.uint64(pow(_BASE, span, 1 << 64)) + power[have : have + size]
                    have += span
            rest >>= 1
            if rest:
                power = power[:-span] * np.uint64(pow(_BASE, span, 1 << 64)) + power[span:]
                span *= 2
        return mix(done)


def window_starts(offsets: np.ndarray, width: int) -> np.ndarray:
    """Positions at which a window of ``width`` words lies within one document."""
    counts = np.diff(offsets)
    at = np.arange(int(offsets[-1]))
    return at[at + width <= np.repeat(offsets[1:], counts)]


def owners(offsets: np.ndarray) -> np.ndarray:
    """The document index of every word."""
    return np.repeat(np.arange(offsets.size - 1), np.diff(offsets))


def equal_runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of equal neighbours."""
    if not keys.size:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    starts = np.append(0, np.flatnonzero(keys[1:] != keys[:-1]) + 1)
    return starts, np.append(starts[1:], keys.size)
