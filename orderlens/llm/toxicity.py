"""Toxicity scores from maximum-scoring segments of token log-odds.

Learning counts, per token, the toxic and the clean training documents that
hold it.  A token's score is the log-odds of the two shares under a Dirichlet
prior proportional to its overall share; tokens whose log-odds are not clearly
above zero cost a small constant instead.  A linear scan then finds every
maximal scoring segment of a text.  Chance alone also yields segments: over n
tokens their best score follows an extreme-value law, so a segment counts by
how far its scaled score exceeds the log of the text length.  The excess of all
significant segments is added to the prior log-odds of toxicity and mapped to a
probability.

Tokens are counted in a fixed number of hash slots, so the model has the same
bounded size for any corpus.  Null and empty texts have no segment and get the
score of a text without evidence.  Rows without a label teach nothing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.llm import flattext as ft

SLOT_BITS = 22
PRIOR_TOKENS = 10_000.0
MIN_Z = 3.0
GAP_COST = 0.5


@dataclass(frozen=True)
class ToxicityModel:
    """Scores of the significant token slots, the null law's scale, and the prior log-odds."""

    slots: np.ndarray
    scores: np.ndarray
    scale: float
    prior: float


def _slots(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    data = ft.LOWER[data]
    starts, ends, first = ft.words(data, bounds, ft.ALPHANUMERIC)
    keys = ft.span_keys(ft.prefix_sums(data), starts, ends)
    return (keys >> np.uint64(64 - SLOT_BITS)).astype(np.int64), first


def _count_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents per (slot, label), each document counting once for a slot; slot -1 counts documents."""

    def out(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(keys >> 1), pa.array(keys & 1), pa.array(counts)], ["slot", "label", "n"])

    tally = ft.Tally()
    for batch in batches:
        label = batch.column(1).to_numpy(zero_copy_only=False).astype(np.int64)
        for low, high, data, bounds in ft.slices(batch.column(0)):
            slots, first = _slots(data, bounds)
            row = np.repeat(np.arange(high - low), np.diff(first))
            once = np.unique((row << SLOT_BITS) | slots)
            keys = ((once & ((1 << SLOT_BITS) - 1)) << 1) | label[low:high][once >> SLOT_BITS]
            for part in tally.add(np.r_[keys, -2 + label[low:high]]):
                yield out(*part)
    for part in tally.rest():
        yield out(*part)


def fit(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Learn from every row whose label is 0 or 1."""
    rows = labelled.select(F.col(text_col).cast("string").alias("text"), F.col(label_col).cast("int").alias("label"))
    counts = (
        rows.where(F.col("label").isin(0, 1))
        .mapInArrow(_count_slots, "slot long, label long, n long")
        .groupBy("slot")
        .agg(F.sum(F.expr("if(label = 1, n, 0)")).alias("toxic"), F.sum(F.expr("if(label = 0, n, 0)")).alias("clean"))
        .checkpoint()
    )
    totals = counts.groupBy((F.col("slot") < 0).alias("documents")).agg(F.sum("toxic"), F.sum("clean")).collect()
    documents = next(((r[1], r[2]) for r in totals if r[0]), (0, 0))
    toxic_n, clean_n = next(((r[1], r[2]) for r in totals if not r[0]), (0, 0))
    prior = math.log((documents[0] + 1) / (documents[1] + 9))
    if not toxic_n or not clean_n:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), 1.0, prior)

    share = PRIOR_TOKENS * (F.col("toxic") + F.col("clean")) / (toxic_n + clean_n)
    odds = lambda count, total: F.log((count + share) / (total + PRIOR_TOKENS - count - share))
    scored = counts.where("slot >= 0 and toxic > 0").select(
        "slot",
        "clean",
        (odds(F.col("toxic"), toxic_n) - odds(F.col("clean"), clean_n)).alias("score"),
        F.sqrt(1 / (F.col("toxic") + share) + 1 / (F.col("clean") + share)).alias("error"),
    )
    # At most 2**SLOT_BITS slots exist, and only significant ones are kept.
    found = scored.where(F.col("score") > MIN_Z * F.col("error")).orderBy("slot").toPandas()
    scores = found["score"].to_numpy(float)
    chance = (found["clean"].to_numpy(float) + 0.5) / clean_n
    return ToxicityModel(found["slot"].to_numpy(np.int64), scores, _null_scale(scores, chance), prior)


def _null_scale(scores: np.ndarray, chance: np.ndarray) -> float:
    """The positive root of E[exp(scale * score)] = 1 for clean text: the slope of the extreme-value law."""
    rest = max(1.0 - chance.sum(), 0.0)
    low, high = 0.0, 4.0
    for _ in range(60):
        middle = (low + high) / 2
        if (chance * np.exp(middle * scores)).sum() + rest * math.exp(-middle * GAP_COST) > 1:
            high = middle
        else:
            low = middle
    return max(low, 0.05)


def maximal_segments(positions: np.ndarray, scores: np.ndarray, gap_cost: float = GAP_COST) -> list[tuple[int, int, float]]:
    """All maximal scoring segments as (first token, last token, score), in one pass.

    Only tokens with positive scores are given; every token between them costs ``gap_cost``.
    A new token opens a segment and merges with the nearest earlier one that started
    lower, whenever the merged segment scores more than either part.
    """
    # First, last, total before it, total after it, and the nearest earlier segment with a lower total before it.
    found: list[list[float]] = []
    total, before = 0.0, -1
    for at, score in zip(positions.tolist(), scores.tolist()):
        total -= gap_cost * (at - before - 1)
        first, start = at, total
        total, before = total + score, at
        lower = len(found) - 1
        while True:
            while lower >= 0 and found[lower][2] >= start:
                lower = found[lower][4]
            if lower < 0 or found[lower][3] >= total:
                break
            first, _, start, _, link = found[lower]
            del found[lower:]
            lower = link
        found.append([first, at, start, total, lower])
    return [(int(a), int(b), right - left) for a, b, left, right, _ in found]


def score(docs: DataFrame, model: ToxicityModel, text_col: str = "text", out_col: str = "toxicity") -> DataFrame:
    """The rows with a probability of toxicity and their significant passages appended.

    ``<out_col>_passages`` lists each passage's first and last token (counted from 0) and score.
    Columns of those names must not exist yet.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))
    index = docs.columns.index(text_col)
    added = f"`{out_col}` double, `{out_col}_passages` array<struct<first:int,last:int,score:double>>"
    schema = T.StructType(docs.schema.fields + T.StructType.fromDDL(added).fields)
    kind = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32()), ("score", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        table = np.zeros(1 << SLOT_BITS, np.float32)
        table[m["slots"]] = m["scores"]
        for batch in batches:
            result, passages = np.full(batch.num_rows, m["prior"]), [[] for _ in range(batch.num_rows)]
            for low, _, data, bounds in ft.slices(batch.column(index)):
                slots, first = _slots(data, bounds)
                values = table[slots]
                hits = np.flatnonzero(values)
                cuts = np.searchsorted(hits, first)
                for row in np.flatnonzero(np.diff(cuts)):
                    at = hits[cuts[row] : cuts[row + 1]]
                    chance = math.log(first[row + 1] - first[row] + 1)
                    for a, b, total in maximal_segments(at - first[row], values[at]):
                        if (excess := m["scale"] * total - chance) > 0:
                            result[low + row] += excess
                            passages[low + row].append({"first": a, "last": b, "score": total})
            result = 1 / (1 + np.exp(-np.clip(result, -500, 500)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(result), pa.array(passages, kind)],
                [*batch.schema.names, out_col, f"{out_col}_passages"],
            )

    return docs.mapInArrow(run, schema)
