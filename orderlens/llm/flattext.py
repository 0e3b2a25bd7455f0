"""Text columns as flat byte arrays, for vectorised work inside Arrow tasks.

A batch of texts is one array of UTF-8 bytes plus row bounds.  Tokens are
pairs of positions in it and are compared by 64-bit keys, so no Python string
is made per word.  Batches are handed out in slices of a few megabytes, which
bounds the memory of a task whatever the batch size; only a single text longer
than a slice is larger.  Null texts read as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
FLUSH_KEYS = 1 << 19

_U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15  # odd, hence invertible modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any of their bits may serve as a hash."""
    x = (x ^ (x >> _U64(30))) * _U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U64(27))) * _U64(0x94D049BB133111EB)
    return x ^ (x >> _U64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=_U64) * _U64(_BASE))
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """Powers of ``base`` modulo 2**64, at least ``size`` of them; kept per process."""
    table = _powers.get(base)
    if table is None or len(table) < size:
        steps = np.full(max(size, SLICE_BYTES + 1), base, _U64)
        steps[0] = 1
        table = _powers[base] = np.multiply.accumulate(steps)
    return table


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A lookup table that is true for bytes in any of the inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


NOT_SPACE = ~byte_class((0x20, 0x20), (0x09, 0x0D))
ALPHANUMERIC = byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column and the bounds of its rows."""
    binary = pa.types.is_binary(column.type)
    column = column.fill_null(b"" if binary else "").cast(pa.large_binary() if binary else pa.large_string())
    _, offsets, data = column.buffers()
    if len(column) == 0 or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), bounds


def binary_column(bounds: np.ndarray, data: np.ndarray, missing: pa.Array | None = None, kind: pa.DataType = pa.binary()) -> pa.Array:
    """A column whose rows lie in ``data`` between neighbouring bounds; the rows marked ``missing`` are null."""
    valid = None if missing is None or not missing.true_count else pc.invert(missing).buffers()[1]
    buffers = [valid, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(kind, len(bounds) - 1, buffers)


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Row ranges of about ``limit`` bytes: first row, last row + 1, bytes, row bounds."""
    data, bounds = column_bytes(column)
    low, rows = 0, len(column)
    while low < rows:
        high = int(np.searchsorted(bounds, bounds[low] + limit, "right")) - 1
        high = min(max(high, low + 1), rows)
        yield low, high, data[bounds[low] : bounds[high]], bounds[low : high + 1] - bounds[low]
        low = high


def parts(batch: pa.RecordBatch, text: int) -> Iterator[pa.RecordBatch]:
    """The batch cut into runs of rows whose texts, in the column numbered ``text``, have about ``SLICE_BYTES``."""
    for low, high, _, _ in slices(batch.column(text)):
        yield batch.slice(low, high - low)


def runs(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Ranges of rows, first and last + 1, whose sizes add up to about ``limit``."""
    cuts = [0, *(np.flatnonzero(np.diff(np.cumsum(sizes) // limit)) + 1).tolist(), len(sizes)]
    return zip(cuts, cuts[1:])


def words(data: np.ndarray, bounds: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of word bytes: starts, ends, and each row's first word.

    Runs end at row bounds.  The third array has one entry more than there are rows.
    """
    inside = is_word[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, bounds)


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Running polynomial sums from which ``span_keys`` reads any span's key."""
    sums = np.zeros(len(data) + 1, _U64)
    np.cumsum(_BYTE_VALUES[data] * _power_table(_BASE, len(data))[: len(data)], out=sums[1:])
    return sums


def span_keys(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit keys of byte spans; equal bytes have equal keys wherever they stand."""
    return mix((sums[ends] - sums[starts]) * _power_table(_INVERSE, len(sums))[starts])


def count_keys(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with their summed counts (one each by default)."""
    if counts is None:
        return np.unique(keys, return_counts=True)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    heads = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
    return keys[heads], np.add.reduceat(counts[order], heads) if len(heads) else counts[:0]


class Tally:
    """Counts keys within a task, emitting partial counts when they grow large.

    Partial counts are summed by the shuffle that follows, so flushing early
    changes no result and keeps memory bounded.
    """

    def __init__(self) -> None:
        self._parts: list[tuple[np.ndarray, np.ndarray]] = []
        self._size = 0

    def add(self, keys: np.ndarray, counts: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        self._parts.append(count_keys(keys, counts))
        self._size += len(self._parts[-1][0])
        if self._size > 2 * FLUSH_KEYS:
            merged = self._merge()
            if len(merged[0]) > FLUSH_KEYS:
                yield merged
            else:
                self._parts, self._size = [merged], len(merged[0])

    def rest(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        if self._parts:
            yield self._merge()

    def _merge(self) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = (np.concatenate(x) for x in zip(*self._parts))
        self._parts, self._size = [], 0
        return count_keys(keys, counts)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of many ranges one after another."""
    total = int(lengths.sum())
    if not total:
        return np.zeros(0, np.int64)
    ends = np.cumsum(lengths)
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)
