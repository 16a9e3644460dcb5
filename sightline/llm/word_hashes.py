"""Vectorised word hashing of Arrow text columns.

A word is a maximal run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return.  Words are hashed straight from
the UTF-8 buffer of an Arrow column, without making Python strings, so the cost
of a pass over a corpus is a few nanoseconds per byte.  Hashes depend on the
word alone and are equal in every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
SLICE_BYTES = 1 << 20
_PIECE_BYTES = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_MIX_A = np.uint64(0xFF51AFD7ED558CCD)
_MIX_B = np.uint64(0xC4CEB9FE1A85EC53)
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(33))
    x = x * _MIX_A
    x ^= x >> np.uint64(33)
    x *= _MIX_B
    x ^= x >> np.uint64(33)
    return x


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse (modulo 2^64), at least n of each."""
    if not _powers or len(_powers["up"]) < n:
        size = max(n, _PIECE_BYTES + 1)
        for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the n + 1 offsets of its values (null: no bytes)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if len(column) == 0 or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    ends = np.frombuffer(offsets, np.int64 if wide else np.int32)
    ends = ends[column.offset:column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[ends[0]:ends[-1]], ends - ends[0]


def text_slices(batches: Iterator[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds up to ``size`` bytes of text, or a single longer value."""
    for batch in batches:
        _, ends = text_buffers(batch.column(batch.schema.get_field_index(column)))
        row = 0
        while row < batch.num_rows:
            stop = int(np.searchsorted(ends, ends[row] + size, side="right")) - 1
            stop = min(max(stop, row + 1), batch.num_rows)
            yield batch.slice(row, stop - row)
            row = stop


def word_spans(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and past-the-end byte position of every word; values never share a word."""
    if len(data) == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    word = ~_SPACE[data]
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[ends] = True
    first = word.copy()
    first[1:] &= ~word[:-1] | cut[1:-1]
    last = word.copy()
    last[:-1] &= ~word[1:] | cut[1:-1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def _hash_spans(data: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Polynomial hash of each span, from prefix sums over pieces of bounded size."""
    out = np.empty(len(first), dtype=np.uint64)
    at = 0
    while at < len(first):
        start = first[at]
        stop = max(at + 1, int(np.searchsorted(last, start + _PIECE_BYTES, side="right")))
        piece = data[start:last[stop - 1]]
        up, down = _power_tables(len(piece) + 1)
        sums = np.zeros(len(piece) + 1, dtype=np.uint64)
        np.cumsum((piece.astype(np.uint64) + np.uint64(1)) * up[:len(piece)], out=sums[1:])
        a, b = first[at:stop] - start, last[at:stop] - start
        out[at:stop] = (sums[b] - sums[a]) * down[a]
        at = stop
    return mix(out)


def hashed_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every word, n + 1 offsets of the values' words) of a text column."""
    data, ends = text_buffers(column)
    first, last = word_spans(data, ends)
    return _hash_spans(data, first, last), np.searchsorted(first, ends)


def shingles(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Hash of every run of ``size`` words of one text; a shorter text is one shingle."""
    if len(words) == 0:
        return words
    n = max(1, len(words) - size + 1)
    out = np.zeros(n, dtype=np.uint64)
    for i in range(min(size, len(words))):
        out = out * _BASE + words[i:i + n]
    return mix(out)
