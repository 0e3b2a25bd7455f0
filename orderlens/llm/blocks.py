"""Blocks of documents that share one dictionary of the words or token pairs in them.

What repeats in a block of a few megabytes is sent through a shuffle once, not once per
occurrence.  The documents of the block keep short codes in its place, and the looked-up
values are joined back to the block, which then fits a task's memory.  Frequent entries get
small codes, and codes are packed, so that shuffled documents take a fraction of their text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext

from orderlens.llm import flattext as ft

BLOCK_BYTES = 1 << 23


def blocks(batches: Iterator[pa.RecordBatch], column: int, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, list[pa.RecordBatch]]]:
    """Runs of rows whose values, strings or binaries in one column, have about ``limit`` bytes, each with a key.

    The key depends on the values and their place, so rows that are read again in another order
    never meet a dictionary that is not theirs.
    """
    held, size, digest = [], 0, xxhash.xxh64(seed=TaskContext.get().partitionId())
    for batch in batches:
        for low, high, data, bounds in ft.slices(batch.column(column), limit):
            if held and size + len(data) > limit:
                yield _signed(digest), held
                held, size = [], 0
            held.append(batch.slice(low, high - low))
            size += len(data)
            digest.update(bounds.tobytes())
            digest.update(data)
    if held:
        yield _signed(digest), held


def _signed(digest: xxhash.xxh64) -> int:
    return digest.intdigest() - (1 << 63)


def by_frequency(found: np.ndarray, distinct: int) -> np.ndarray:
    """New codes for the numbers in ``found``, all below ``distinct``: the most frequent first."""
    codes = np.empty(distinct, np.uint32)
    codes[np.argsort(-np.bincount(found, minlength=distinct), kind="stable")] = np.arange(distinct, dtype=np.uint32)
    return codes


def pack(codes: np.ndarray, kind: str = "<u4") -> bytes:
    """Numbers as compressed bytes; equal places of all numbers lie together."""
    return zlib.compress(codes.astype(kind).view(np.uint8).reshape(-1, np.dtype(kind).itemsize).T.tobytes(), 1)


def unpack(packed: bytes, kind: str = "<u4") -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zlib.decompress(packed), np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()
