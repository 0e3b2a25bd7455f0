"""Quality scores from supervised subword embeddings.

Every word and every short run of bytes of a text is hashed to a learned vector.  The mean
of a text's vectors goes through a softmax layer; vectors and layer are trained together
by stochastic gradient descent in numpy.  As the score is linear in the mean, each vector
is folded into one number for scoring.

Training takes a bounded sample of labelled texts, collected as sparse features; the model
has a fixed size.  A text without features, null or empty, gets the share of good texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.llm import flattext as ft

BUCKET_BITS = 16
GRAMS = (3, 5)
DIMENSIONS = 8
EPOCHS = 8
LEARNING_RATE = 0.5


def _features(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of words, then of each n-gram length, with every row's first feature."""
    sums = ft.prefix_sums(data)
    shift = np.uint64(64 - BUCKET_BITS)
    starts, ends, first = ft.words(data, bounds, ft.NOT_SPACE)
    yield (ft.span_keys(sums, starts, ends) >> shift).astype(np.int64), first
    ends_of_row = np.repeat(bounds[1:], np.diff(bounds))
    for number, size in enumerate(GRAMS, 1):
        at = np.flatnonzero(np.arange(len(data)) + size <= ends_of_row)
        keys = (ft.span_keys(sums, at, at + size) >> shift).astype(np.int64)
        yield keys + (number << BUCKET_BITS), np.searchsorted(at, bounds)


def _sparse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        buckets, weights = [], []
        for low, high, data, bounds in ft.slices(batch.column(0)):
            parts = list(_features(data, bounds))
            for row in range(high - low):
                found = np.concatenate([keys[first[row] : first[row + 1]] for keys, first in parts])
                distinct, counts = np.unique(found, return_counts=True)
                buckets.append(distinct.astype(np.int32))
                weights.append((counts / max(len(found), 1)).astype(np.float32))
        yield pa.RecordBatch.from_arrays(
            [pa.array(buckets, pa.list_(pa.int32())), pa.array(weights, pa.list_(pa.float32())), batch.column(1)], ["buckets", "weights", "label"]
        )


def fit(labelled: DataFrame, text_col: str = "text", label_col: str = "quality") -> tuple[np.ndarray, float]:
    """Learn from a bounded table of texts labelled 0 or 1: one number per bucket, and a bias."""
    rows = labelled.select(F.col(text_col).cast("string").alias("text"), F.col(label_col).cast("int").alias("label")).where(F.col("label").isin(0, 1))
    sample = rows.mapInArrow(_sparse, "buckets array<int>, weights array<float>, label int").toArrow()
    buckets, weights = (sample.column(i).combine_chunks() for i in (0, 1))
    labels = sample.column(2).to_numpy()
    cuts, buckets, weights = buckets.offsets.to_numpy(), buckets.values.to_numpy(), weights.values.to_numpy()
    good = (labels.sum() + 1) / (len(labels) + 2)
    bias = math.log(good / (1 - good))

    rng = np.random.default_rng(0)
    vectors = rng.uniform(-1, 1, ((len(GRAMS) + 1) << BUCKET_BITS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    layer = np.zeros((2, DIMENSIONS), np.float32)
    steps, done = max(EPOCHS * len(labels), 1), 0
    for _ in range(EPOCHS):
        for row in rng.permutation(len(labels)):
            at, weight = buckets[cuts[row] : cuts[row + 1]], weights[cuts[row] : cuts[row + 1]]
            mean = weight @ vectors[at]
            logits = layer @ mean + (0.0, bias)
            share = np.exp(logits - logits.max())
            error = (share / share.sum()).astype(np.float32)
            error[labels[row]] -= 1
            rate = np.float32(LEARNING_RATE * (1 - done / steps))
            back = error @ layer
            layer -= rate * np.outer(error, mean)
            # The mean's gradient reaches every vector by its weight; scaling by the number of features keeps rare ones learning.
            vectors[at] -= rate * len(at) * weight[:, None] * back
            done += 1
    return (vectors @ (layer[1] - layer[0])).astype(np.float32), bias


def score(docs: DataFrame, model: tuple[np.ndarray, float], text_col: str = "text", out_col: str = "quality") -> DataFrame:
    """The rows with the probability that their text is good; ``out_col`` must not exist yet."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    index = docs.columns.index(text_col)
    schema = T.StructType([*docs.schema.fields, T.StructField(out_col, T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, bias = shared.value
        for batch in batches:
            result = np.zeros(batch.num_rows)
            for low, high, data, bounds in ft.slices(batch.column(index)):
                total, count = np.zeros(high - low), np.zeros(high - low)
                for buckets, first in _features(data, bounds):
                    sums = np.r_[0, np.cumsum(values[buckets], dtype=np.float64)]
                    total += np.diff(sums[first])
                    count += np.diff(first)
                result[low:high] = total / np.maximum(count, 1)
            result = 1 / (1 + np.exp(-np.clip(result + bias, -500, 500)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(result)], schema.names)

    return docs.mapInArrow(run, schema)
