"""Texts compressed one by one, so that a shuffle moves about half of their bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from orderlens.llm import flattext as ft

_CODEC = "zstd"
_SIZE = 8  # bytes in front of each compressed text that tell its size


def packed(df: DataFrame, text_col: str) -> DataFrame:
    """The rows with a string or binary column compressed."""
    index = df.columns.index(text_col)
    schema = T.StructType([T.StructField(f.name, T.BinaryType()) if i == index else f for i, f in enumerate(df.schema.fields)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec(_CODEC, 1)
        for part in (part for batch in batches for part in ft.parts(batch, index)):
            data, bounds = ft.column_bytes(part.column(index))
            texts = [data[a:b].tobytes() if valid else None for a, b, valid in zip(bounds, bounds[1:], part.column(index).is_valid().to_pylist())]
            small = [None if t is None else len(t).to_bytes(_SIZE, "little") + codec.compress(t, asbytes=True) for t in texts]
            columns = [pa.array(small, pa.binary()) if i == index else c for i, c in enumerate(part.columns)]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return df.mapInArrow(run, schema)


def unpacked(batch: pa.RecordBatch, text: int, kind: pa.DataType = pa.string()) -> Iterator[pa.RecordBatch]:
    """The batch with its texts again, in the column numbered ``text``, in runs of rows of about ``SLICE_BYTES``."""
    codec, small = pa.Codec(_CODEC), batch.column(text).to_pylist()
    sizes = np.array([int.from_bytes(t[:_SIZE], "little") if t else 0 for t in small], np.int64)
    for low, high in ft.runs(sizes, ft.SLICE_BYTES):
        some = zip(small[low:high], sizes[low:high].tolist())
        texts = pa.array([None if t is None else codec.decompress(t[_SIZE:], size, asbytes=True) if size else b"" for t, size in some], pa.binary())
        part = batch.slice(low, high - low)
        yield pa.RecordBatch.from_arrays([texts.view(kind) if i == text else c for i, c in enumerate(part.columns)], batch.schema.names)
