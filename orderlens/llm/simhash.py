"""Near-duplicate groups from SimHash fingerprints, with pigeonring filtering.

A text's fingerprint has a bit set when more than half of its word shingles
hash to a value with that bit set.  Texts whose fingerprints differ in few bits
are linked, and groups are the connected components of the links.

Candidates come from segments of the fingerprint.  With two more segments than
differing bits are allowed, two linked fingerprints agree in at least two
segments, so fingerprints are compared only within buckets that share a pair of
segments.  Going round the ring of segments, one of them must start a chain in
which every run of l segments holds at most its proportional share of the allowed
differences; pairs without such a chain are dropped before the full bit count.
Neither step loses a linked pair.

Equal fingerprints are collapsed first, so copies never meet in a bucket, and a
bucket reports one link per member to its group rather than all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm import flattext as ft
from orderlens.llm.components import connected_components

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
BLOCK = 1 << 16


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text; a text without words has fingerprint zero."""
    tokens = text.lower().split()
    if not tokens:
        return 0
    line = b" ".join(tokens)
    starts = np.cumsum([0, *(len(t) + 1 for t in tokens)])
    width = min(shingle_words, len(tokens))
    begin, end = starts[: len(tokens) - width + 1], starts[width:] - 1
    ones = np.zeros(64, np.int64)
    for low in range(0, len(begin), BLOCK):
        spans = zip(begin[low : low + BLOCK].tolist(), end[low : low + BLOCK].tolist())
        digests = b"".join([xxhash.xxh64_digest(line[a:b], HASH_SEED) for a, b in spans])
        ones += np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(begin)).tobytes(), "big")


def fingerprints(docs: DataFrame, text_col: str = "text", out_col: str = "fingerprint", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The rows without their text, and the text's fingerprint as a (signed) long."""
    rest = [c for c in docs.columns if c != text_col]
    rows = docs.select(*[F.col(f"`{c}`") for c in rest], F.col(f"`{text_col}`").cast("string"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.zeros(batch.num_rows, np.uint64)
            for low, high, data, bounds in ft.slices(batch.column(batch.num_columns - 1)):
                raw, at = data.tobytes(), bounds.tolist()
                found[low:high] = [fingerprint(raw[a:b], shingle_words) for a, b in zip(at, at[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found.view(np.int64))], [*rest, out_col])

    return rows.mapInArrow(run, rows.drop(text_col).withColumn(out_col, F.lit(0).cast("long")).schema)


def segment_masks(segments: int) -> list[int]:
    """Masks that cut 64 bits into consecutive segments of nearly equal width."""
    cuts = [64 * i // segments for i in range(segments + 1)]
    return [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]


def within_reach(differing: np.ndarray, masks: list[int], max_bits: int) -> np.ndarray:
    """Which of some differences between fingerprints have at most ``max_bits`` bits.

    Only those with a chain are counted in full.  A chain is given up at the first run over its share.
    """
    chained, undecided = np.zeros(len(differing), bool), np.arange(len(differing))
    for start in range(len(masks)):
        alive, total = undecided, np.zeros(len(undecided), np.int64)
        for run in range(len(masks)):
            total = total + np.bitwise_count(differing[alive] & np.uint64(masks[(start + run) % len(masks)]))
            kept = total * len(masks) <= (run + 1) * max_bits
            alive, total = alive[kept], total[kept]
        chained[alive] = True
        undecided = undecided[~chained[undecided]]
    candidates = np.flatnonzero(chained)
    return candidates[np.bitwise_count(differing[candidates]) <= max_bits]


def bucket_links(keys: np.ndarray, prints: np.ndarray, masks: list[int], max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (index, index) that connect, within each run of equal keys, all fingerprints within reach.

    Rows are compared at growing distances inside their bucket, so memory stays
    proportional to the rows; each found link joins two groups, and a row is
    reported once with the first row of its group.
    """
    label = np.arange(len(keys))
    active, step = np.arange(len(keys)), 1
    while len(active := active[active + step < len(keys)]) and len(active := active[keys[active] == keys[active + step]]):
        differing = prints[active] ^ prints[active + step]
        close = active[within_reach(differing, masks, max_bits)]
        close = close[label[close] != label[close + step]]
        a, b = label[close], label[close + step]
        while len(a):  # hook the higher group onto the lower one, then follow labels to their end
            np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(nxt := label[label], label):
                label = nxt
            a, b = label[a], label[b]
            a, b = a[a != b], b[a != b]
        step += 1
    members = np.flatnonzero(label != np.arange(len(keys)))
    return members, label[members]


def near_duplicate_groups(prints: DataFrame, id_col: str = "doc_id", max_bits: int = MAX_BITS) -> DataFrame:
    """Add ``component_id``, the smallest id among all rows reachable over links.

    ``prints`` has columns ``id_col`` and ``fingerprint``.  Rows without an id belong to groups but
    never name them; a group without any id has a null ``component_id``.
    """
    prints = prints.select(F.col(f"`{id_col}`").alias("id"), "fingerprint").checkpoint()
    nodes = prints.groupBy("fingerprint").agg(F.min("id").alias("least_id")).checkpoint()
    masks = segment_masks(max_bits + 2)
    keys = F.array(
        *[
            F.xxhash64(F.lit(f"{i},{j}"), F.col("fingerprint").bitwiseAND(F.lit(_signed(a | b))))
            for (i, a), (j, b) in combinations(enumerate(masks), 2)
        ]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((2, 0), np.int64)
        for batch in batches:
            rows = np.concatenate([held, np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns[:2]])], axis=1)
            # The last bucket may go on in the next batch.
            cut = int(np.searchsorted(rows[0], rows[0, -1])) if rows.shape[1] else 0
            yield links(rows[:, :cut])
            held = rows[:, cut:]
        yield links(held)

    def links(rows: np.ndarray) -> pa.RecordBatch:
        a, b = bucket_links(rows[0], rows[1].view(np.uint64), masks, max_bits)
        return pa.RecordBatch.from_arrays([pa.array(rows[1][a]), pa.array(rows[1][b])], ["a", "b"])

    buckets = nodes.select(F.explode(keys).alias("bucket"), "fingerprint").repartition("bucket")
    found = buckets.sortWithinPartitions("bucket", "fingerprint").mapInArrow(run, "a long, b long")
    roots = connected_components(found)
    named = nodes.join(roots, nodes.fingerprint == roots.node, "left").select(
        "fingerprint", F.coalesce("root", "fingerprint").alias("root"), "least_id"
    )
    least = named.groupBy("root").agg(F.min("least_id").alias("component_id"))
    # Written out first, so that Spark can split the join on a fingerprint shared by many rows.
    named = named.join(least, "root").select("fingerprint", "component_id").checkpoint()
    return prints.join(named, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Keep the row with the smallest id of every near-duplicate group, with all its columns.

    Repeated rows of that id count as one.  Rows without an id stay only when their
    group has no id at all, one row per fingerprint.
    """
    id, text = F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text")
    groups = near_duplicate_groups(fingerprints(docs.select(id, text), shingle_words=shingle_words), "id", max_bits)
    kept = groups.where(F.col("component_id").eqNullSafe(F.col("id")))
    # All columns travel in one, so that no name clashes with those made here.
    rows = docs.select(id, F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    named = rows.join(kept.where("id is not null").select("id").distinct(), "id")
    one = Window.partitionBy("id").orderBy(F.xxhash64(f"row.`{text_col}`"), *[F.col(f"row.`{c}`").cast("string") for c in docs.columns])
    named = named.withColumn("place", F.row_number().over(one)).where("place = 1")
    unnamed = fingerprints(rows.where("id is null").select("row", F.col(f"row.`{text_col}`").alias("text")), shingle_words=shingle_words)
    lone = unnamed.join(kept.where("id is null").select("fingerprint").distinct(), "fingerprint").dropDuplicates(["fingerprint"])
    return named.select("row.*").unionByName(lone.select("row.*"))
