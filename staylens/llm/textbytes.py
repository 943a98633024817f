"""Fast byte-level views of a column of texts, for use inside Spark tasks.

Texts arrive as Arrow arrays.  Every helper here works on all texts of a batch
at once with NumPy, on their UTF-8 bytes, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
OTHER = np.uint64(0xC2B2AE3D27D4EB4F)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def letter_table(separators: bytes) -> np.ndarray:
    """True for every byte that belongs to a word, given the separator bytes."""
    table = np.ones(256, dtype=bool)
    table[np.frombuffer(separators, dtype=np.uint8)] = False
    return table


# Words between ASCII white space.
BETWEEN_SPACES = letter_table(bytes([0x20, *range(0x09, 0x0E)]))
# Runs of digits, lower-case letters and non-ASCII characters.
ALPHANUMERIC = letter_table(bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes of all texts, offsets of n + 1 text starts); a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def eight_bytes(data: np.ndarray) -> np.ndarray:
    """For every position, the next 8 bytes as a little-endian number (zeros after the end)."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(shape=(len(data) + 1,), dtype="<u8", buffer=padded, strides=(1,))


def mix(h: np.ndarray) -> np.ndarray:
    h = h ^ (h >> np.uint64(32))
    h = h * MULTIPLIER
    return h ^ (h >> np.uint64(29))


@dataclass
class Words:
    """The words of a batch: byte ranges, 64-bit hashes, and the first word of each text."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray  # n + 1 word offsets

    def owner(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def find_words(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray) -> Words:
    """Maximal runs of ``letters`` bytes; no run crosses the end of a text."""
    inside = np.concatenate([[False], letters[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[0::2], edges[1::2]
    cuts = np.unique(offsets[1:-1])
    cuts = cuts[inside[cuts] & inside[cuts + 1]] if len(data) else cuts[:0]
    if len(cuts):
        starts, ends = np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))
    return Words(starts, ends, hash_ranges(eight_bytes(data), starts, ends), np.searchsorted(starts, offsets))


def hash_ranges(view: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte range, read 8 bytes at a time."""
    length = ends - starts
    h = mix(length.astype(np.uint64) + OTHER)
    active = np.arange(len(starts))
    at = 0
    while len(active):
        left = length[active] - at
        active, left = active[left > 0], left[left > 0]
        if not len(active):
            break
        x = view[starts[active] + at]
        short = left < 8
        x[short] &= (np.uint64(1) << (left[short] * 8).astype(np.uint64)) - np.uint64(1)
        h[active] = mix((h[active] ^ x) * OTHER + np.uint64(1))
        at += 8
    return h


def hash_windows(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every ``n`` consecutive word hashes, by the position of the first."""
    count = max(0, len(hashes) - n + 1)
    h = np.full(count, n, dtype=np.uint64)
    for k in range(n):
        h = mix((h + hashes[k:k + count]) * OTHER)
    return h


def slices(batch: pa.RecordBatch, text: str, limit: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of whole rows with about ``limit`` bytes of text each."""
    _, offsets = text_bytes(batch.column(text))
    start = 0
    while start < batch.num_rows:
        stop = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
        stop = min(max(stop, start + 1), batch.num_rows)
        yield batch.slice(start, stop - start)
        start = stop
