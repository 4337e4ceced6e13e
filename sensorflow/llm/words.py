"""Words of whole texts as arrays of 64-bit hashes, one Arrow column at a time.

A word is a maximal run of bytes other than space and ``\\t``-``\\r``, compared
with A-Z lower-cased.  Texts are hashed straight from Arrow's buffers, so no
Python string is made per word; two different words share a hash with
probability about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WORD_BREAK = np.zeros(256, dtype=bool)
WORD_BREAK[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_LOWER = np.arange(256)
_LOWER[ord("A"):ord("Z") + 1] += 32
#: A random code per byte; with these, spans count as equal only if all bytes are.
EXACT_CODES = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, size=256, dtype=np.uint64)
#: Codes with which A-Z count as a-z.
LOWER_CODES = EXACT_CODES[_LOWER]
_BASE = 0x9E3779B97F4A7C15
_SEGMENT_BYTES = 1 << 18
_MIX = np.uint64(0xBF58476D1CE4E5B9)

_powers: tuple[np.ndarray, np.ndarray] | None = None


def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    global _powers
    if _powers is None or len(_powers[0]) < n:
        size = max(n, 2 * _SEGMENT_BYTES)
        both = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            both.append(np.multiply.accumulate(steps))
        _powers = both[0], both[1]
    return _powers


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on every other."""
    values = (values ^ (values >> np.uint64(31))) * _MIX
    return values ^ (values >> np.uint64(29))


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of the ordered pair (left, right)."""
    return mix(left * np.uint64(_BASE) + right)


def text_buffer(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each row's start in them; nulls are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, text: str, most_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of whole rows of about ``most_bytes`` of text each."""
    if not batch.num_rows:
        return
    _, offsets = text_buffer(batch.column(text))
    at = 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most_bytes, "right")) - 1)
        yield batch.slice(at, end - at)
        at = end


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and each row's first word (one more entry than rows)."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    np.logical_not(WORD_BREAK[data], out=inside[1:-1])
    row_edge = np.zeros(len(data) + 1, dtype=bool)
    row_edge[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | row_edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | row_edge))
    return starts, ends, np.searchsorted(starts, offsets)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
               codes: np.ndarray = LOWER_CODES) -> np.ndarray:
    """Hash of each byte span, from running sums over segments of the text."""
    hashes = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        low = starts[at]
        stop = int(np.searchsorted(starts, low + _SEGMENT_BYTES))
        high = ends[stop - 1]
        up, down = _powers_up_to(high - low)
        sums = np.zeros(high - low + 1, dtype=np.uint64)
        np.cumsum(codes[data[low:high]] * up[:high - low], out=sums[1:])
        first, last = starts[at:stop] - low, ends[at:stop] - low
        hashes[at:stop] = (sums[last] - sums[first]) * down[first]
        at = stop
    return mix(hashes)


def word_hashes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a string column, and each row's first word in them."""
    data, offsets = text_buffer(column)
    starts, ends, first = word_spans(data, offsets)
    return hash_spans(data, starts, ends), first
