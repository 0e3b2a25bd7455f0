"""Removes every byte that lies in a long string occurring more than once in a corpus.

A repeated string is one of ``min_bytes`` bytes that starts at two places or more, in
one document or in two.  Three steps find all of them exactly:

1. Each possible start is assigned to the position with the smallest hash in the
   half string that follows it, and starts that share a position form a piece.  Equal
   strings have equal text after that position, so pieces whose following half
   string occurs once in the corpus hold no repeat, and pieces whose whole text
   and position agree with another piece are repeats throughout.
2. The remaining pieces meet in shards by that half string.  Pieces that share with no
   other what a block of neighbouring starts has in common hold no repeat.  The rest
   of a shard is suffix sorted, and backward extension on its Burrows-Wheeler transform, breadth first,
   yields the common prefixes of neighbouring suffixes in increasing length.  It
   stops at ``min_bytes``: neighbours without a length by then share at least that.
   Half strings with more pieces than a shard holds are settled by grouped counts
   instead: first of blocks of neighbouring starts, then of the single starts in
   blocks that agree in part.
3. The repeats found are laid over each document and merged.

Texts are UTF-8 bytes; null reads as empty.  Copies of a text of at least ``min_bytes``
are removed whole, like any repeat: no occurrence is kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.llm import flattext as ft
from orderlens.llm.fm_index import suffix_array
from orderlens.llm.packing import packed, unpacked
from orderlens.llm.tables import staged

MIN_BYTES = 400
GRAM = 16
SHARD_BYTES = 1 << 20
_HIGH, _LOW = np.uint64(0xFFFFFFFF00000000), np.uint64(0xFFFFFFFF)


def pieces(data: np.ndarray, bounds: np.ndarray, min_bytes: int) -> tuple[np.ndarray, ...]:
    """Runs of starts with the same position of the smallest hash.

    Returns row, first start, last start (from the row's beginning), the bytes between the first
    start and the position, and the keys of the half string after the position and of the whole piece.
    """
    half, n = min_bytes // 2, len(data)
    sums = ft.prefix_sums(data)
    gram = min(GRAM, half)
    least = np.full(n, _HIGH)
    at = np.arange(max(n - gram + 1, 0))
    least[: len(at)] = ft.span_keys(sums, at, at + gram) & _HIGH
    least |= np.arange(n, dtype=np.uint64)
    width = 1
    while 2 * width <= half + 1:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    if rest := half + 1 - width:
        least = np.minimum(least[:-rest], least[rest:])
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    start = np.flatnonzero(np.arange(n) + min_bytes <= bounds[1:][row])
    if not len(start):
        return (np.zeros(0, np.int64),) * 6
    place = (least[start] & _LOW).astype(np.int64)
    head = np.flatnonzero(np.r_[True, (place[1:] != place[:-1]) | (start[1:] != start[:-1] + 1)])
    first, last, place = start[head], start[np.r_[head[1:], len(start)] - 1], place[head]
    whole = ft.mix(ft.span_keys(sums, first, last + min_bytes) + (place - first).astype(np.uint64))
    core, row = ft.span_keys(sums, place, place + half), row[first]
    return row, first - bounds[row], last - bounds[row], place - first, core.view(np.int64), whole.view(np.int64)


def _ordered(places: np.ndarray, size: int) -> np.ndarray:
    """Distinct places below ``size`` in order; many are read off a mask, few are sorted."""
    if len(places) * 32 < size:
        return np.sort(places)
    mask = np.zeros(size, bool)
    mask[places] = True
    return np.flatnonzero(mask)


def repeated_starts(text: np.ndarray, wanted: np.ndarray, min_bytes: int) -> np.ndarray:
    """Which of the wanted starts begin a string that begins at another wanted start too.

    ``text`` has symbols above zero, with a one between parts; strings never reach across parts.
    """
    text = np.r_[text, 0].astype(np.int32)
    order = suffix_array(text, min_bytes)
    last, n = text[order - 1], len(text)
    first = text[order]
    step = np.empty(n, np.int32)  # where a suffix goes when the symbol before it is put in front
    step[np.argsort(last.astype(np.uint16), kind="stable")] = np.arange(n, dtype=np.int32)
    change = np.r_[True, first[1:] != first[:-1], True]
    # Prefixes shorter than a packed key are read off the sorted keys; the search goes on from there.
    depth = min(6, min_bytes)
    packed = np.zeros(n, np.int64)
    for i in range(depth):
        packed[: n - i] += text[i:].astype(np.int64) << (10 * (depth - 1 - i))
    packed = packed[order]
    unset = np.r_[False, packed[1:] == packed[:-1], False]
    packed >>= 10
    bounds = np.flatnonzero(~unset)
    fresh = np.r_[packed[1:] == packed[:-1], False][bounds[1:] - 1]
    low, high = bounds[:-1][fresh], bounds[1:][fresh]
    owner = np.full(n + 1, -1, np.int32)
    for _ in range(depth, min_bytes):
        size = high - low
        target = step[ft.ranges(low, size)]
        group = np.repeat(np.arange(len(low), dtype=np.int32), size)
        owner[target] = group
        ends = _ordered(target[(owner[target + 1] != group) | change[target + 1]], n) + 1
        new = unset[ends]
        if not new.any():
            break
        begins = _ordered(target[(owner[target - 1] != group) | change[target]], n)
        owner[target] = -1
        unset[ends] = False
        low, high = begins[new], ends[new]
    # Neighbours whose common prefix was not found by now agree on min_bytes symbols.
    run = np.cumsum(~unset[:n])
    mine = np.zeros(n, bool)
    mine[wanted] = True
    mine = mine[order]
    often = np.bincount(run[mine], minlength=run[-1] + 1) > 1
    repeated = np.zeros(n, bool)
    repeated[order[mine & often[run]]] = True
    return repeated[wanted]


def _spans(starts: np.ndarray) -> list[dict]:
    cuts = np.flatnonzero(np.diff(starts) != 1) + 1
    heads, tails = np.r_[0, cuts], np.r_[cuts, len(starts)] - 1
    return [{"first": int(a), "last": int(b)} for a, b in zip(starts[heads], starts[tails])] if len(starts) else []


def _resolver(min_bytes: int):
    """Tasks that decide pieces, sorted by core and piece, in shards of whole cores."""
    kind = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))

    def decide(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        rows = [rows[i] for i in _alike(rows, min_bytes)]
        if not rows:
            return pa.RecordBatch.from_arrays([pa.array([], pa.int64()), pa.array([], kind)], ["piece", "repeats"])
        lengths = np.array([len(x) + 1 for *_, x in rows])
        begins = np.cumsum(lengths) - lengths
        text = np.frombuffer(b"\0".join(x for *_, x in rows), np.uint8).astype(np.int32) + 2
        text[begins[1:] - 1] = 1
        starts = lengths - min_bytes  # of each piece's own strings
        wanted = ft.ranges(begins, starts)
        repeated = repeated_starts(text, wanted, min_bytes)
        cuts = np.cumsum(np.r_[0, starts])
        found = [_spans(np.flatnonzero(repeated[a:b])) for a, b in zip(cuts, cuts[1:])]
        return pa.RecordBatch.from_arrays([pa.array([k for k, *_ in rows], pa.int64()), pa.array(found, kind)], ["piece", "repeats"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, core = [], 0, None
        for batch in batches:
            for now, piece, ahead, text in zip(*(c.to_pylist() for c in batch.columns)):
                if now == core and held[-1][0] == piece:
                    continue
                if now != core and size >= SHARD_BYTES:
                    yield decide(held)
                    held, size = [], 0
                held.append((piece, ahead, text))
                size, core = size + len(text), now
        if held:
            yield decide(held)

    return run


def _blocks(width: int, min_bytes: int):
    """Tasks that cut pieces into blocks of up to ``width`` starts, aligned by their distance to the core.

    ``part`` is the key of what all strings of a block share, ``kind`` that of all its text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, 1024) for b in batches for i in range(0, b.num_rows, 1024)):
            texts = batch.column(4).to_pylist()
            begin = np.cumsum([0, *map(len, texts)])[:-1]
            sums = ft.prefix_sums(np.frombuffer(b"".join(texts), np.uint8))
            ahead, low, high = (batch.column(i).to_numpy().astype(np.int64) for i in (1, 2, 3))
            nearest = (ahead - high) // width
            number = (ahead - low) // width - nearest + 1
            row, block = np.repeat(np.arange(len(texts)), number), ft.ranges(nearest, number)
            top = ahead[row] - block * width
            bottom = top - width + 1
            first, last, begin = np.maximum(low[row], bottom), np.minimum(high[row], top), begin[row]
            part = ft.mix(ft.span_keys(sums, begin + top, begin + bottom + min_bytes) + block.astype(np.uint64))
            kind = ft.mix(ft.span_keys(sums, begin + first, begin + last + min_bytes) + (first - bottom).astype(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), *map(pa.array, (first, last, part.view(np.int64), kind.view(np.int64)))],
                ["piece", "first", "last", "part", "kind"],
            )

    return run


def _alike(rows: list[tuple[int, int, bytes]], min_bytes: int) -> list[int]:
    """Which pieces, given with the bytes before their core, may share a string with another one."""
    number, ahead = pa.array(range(len(rows)), pa.int64()), pa.array([a for _, a, _ in rows], pa.int64())
    last = pa.array([len(x) - min_bytes for *_, x in rows], pa.int64())
    whole = pa.RecordBatch.from_arrays([number, ahead, pa.array(np.zeros(len(rows), np.int64)), last, pa.array([x for *_, x in rows], pa.binary())], list("naflb"))
    blocks = pa.Table.from_batches(_blocks(isqrt(min_bytes // 2 + 1), min_bytes)(iter([whole])))
    _, part, count = np.unique(blocks["part"].to_numpy(), return_inverse=True, return_counts=True)
    return np.unique(blocks["piece"].to_numpy()[count[part] > 1]).tolist()


def _settle_crowded(crowded: DataFrame, min_bytes: int) -> DataFrame:
    """The repeats of pieces whose core has too many others for one task; ``crowded`` has ``piece``, ``ahead`` and ``bytes``."""
    made = "piece long, first long, last long, part long, kind long"
    top = (F.octet_length("bytes") - min_bytes).cast("long")
    whole = crowded.select("piece", "ahead", F.lit(0).cast("long").alias("first"), top.alias("last"), "bytes")
    blocks = staged(whole.mapInArrow(_blocks(isqrt(min_bytes // 2 + 1), min_bytes), made))
    kinds = staged(blocks.groupBy("part", "kind").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("piece", "first", "last")).alias("at")))
    mixed = kinds.groupBy("part").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1").select("part")
    # One block of each kind stands for all of them when its strings are compared with other kinds.
    unsettled = kinds.join(mixed, "part", "left_semi").select("at.*")
    singles = crowded.join(unsettled, "piece").select("piece", "ahead", "first", "last", "bytes")
    singles = staged(singles.mapInArrow(_blocks(1, min_bytes), made))
    often = singles.groupBy("part").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("part")
    found = blocks.join(kinds.where("n > 1").select("part", "kind"), ["part", "kind"], "left_semi").select("piece", "first", "last")
    found = found.unionByName(singles.join(often, "part", "left_semi").select("piece", "first", "last"))
    return found.groupBy("piece").agg(F.collect_list(F.struct("first", "last")).alias("repeats"))


def find_repeats(docs: DataFrame, text_col: str = "text", min_bytes: int = MIN_BYTES) -> DataFrame:
    """Texts that hold repeated strings, as ``text_key`` (their MD5), with the starts of those strings.

    ``copies`` is the number of rows with the text; ``repeats`` lists ranges of starts.
    """
    texts = docs.select(F.unhex(F.md5(F.col(text_col).cast("string").cast("binary"))).alias("text_key"), F.col(text_col).cast("string").alias("text"))
    texts = texts.where(F.octet_length("text") >= min_bytes)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, bounds in ft.slices(batch.column(1)):
                row, first, last, ahead, core, whole = pieces(data, bounds, min_bytes)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row + low)), *map(pa.array, (first, last, ahead, core, whole))],
                    ["text_key", "first", "last", "ahead", "core", "piece"],
                )

    cuts = staged(texts.mapInArrow(cut, "text_key binary, first long, last long, ahead long, core long, piece long"))
    shared = staged(cuts.groupBy("core").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("core"))
    cuts = staged(cuts.join(shared, "core", "left_semi"))
    kinds = staged(cuts.groupBy("core", "piece").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("text_key", "first", "last", "ahead")).alias("at")))
    size = F.sum(F.col("at.last") - F.col("at.first") + min_bytes)
    mixed = staged(kinds.groupBy("core").agg(F.count(F.lit(1)).alias("kinds"), size.alias("size")).where("kinds > 1").select("core", "size"))

    def pieces_of(part: pa.RecordBatch) -> pa.RecordBatch:
        found, lists = part.column(1).to_pylist(), part.column(2)
        row = np.repeat(np.arange(len(found)), lists.value_lengths().to_numpy(zero_copy_only=False))
        core, piece, first, last, ahead, crowded = lists.flatten().flatten()
        spans = [found[i][a : b + min_bytes] for i, a, b in zip(row.tolist(), first.to_pylist(), last.to_pylist())]
        return pa.RecordBatch.from_arrays([core, piece, ahead, pa.array(spans, pa.binary()), crowded], ["core", "piece", "ahead", "bytes", "crowded"])

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Copies of a text have the same pieces, so one of them is enough.
            firsts = {key: i for i, key in reversed(list(enumerate(batch.column(0).to_pylist())))}
            yield from map(pieces_of, unpacked(batch.take(pa.array(sorted(firsts.values()), pa.int64())), 1, pa.binary()))

    # A piece of each kind of these cores, with its text; copies of its text may give it more than once.
    open_pieces = kinds.join(mixed.select("core", (F.col("size") > SHARD_BYTES).alias("crowded")), "core").select("core", "piece", "at.*", "crowded")
    wanted = staged(open_pieces.groupBy("text_key").agg(F.collect_list(F.struct("core", "piece", "first", "last", "ahead", "crowded")).alias("cuts")))
    source = packed(texts, "text").join(wanted, "text_key").select("text_key", "text", "cuts")
    with_bytes = source.mapInArrow(cut_out, "core long, piece long, ahead long, bytes binary, crowded boolean")
    any_crowded = not mixed.where(F.col("size") > SHARD_BYTES).isEmpty()
    if any_crowded:  # both ways to settle pieces read them, and the texts are shuffled once
        with_bytes = staged(with_bytes)
    shards = with_bytes.where("not crowded").select("core", "piece", "ahead", "bytes")
    decided = shards.repartition("core").sortWithinPartitions("core", "piece").mapInArrow(_resolver(min_bytes), "piece long, repeats array<struct<first:long,last:long>>")
    if any_crowded:
        crowded = with_bytes.where("crowded").dropDuplicates(["core", "piece"]).select("piece", "ahead", "bytes")
        decided = decided.unionByName(_settle_crowded(staged(crowded), min_bytes))

    # A piece that occurs twice repeats throughout, whatever its shard says of single ones.
    verdicts = kinds.join(staged(decided), "piece", "left").where("n > 1 or size(repeats) > 0")
    verdicts = staged(verdicts.select("core", "piece", F.expr("if(n > 1, null, repeats)").alias("repeats")))
    whole = F.array(F.struct(F.lit(0).cast("long").alias("first"), (F.col("last") - F.col("first")).alias("last")))
    hits = cuts.join(verdicts, ["core", "piece"]).select("text_key", "first", F.explode(F.coalesce("repeats", whole)).alias("r"))
    hits = hits.select("text_key", (F.col("first") + F.col("r.first")).alias("first"), (F.col("first") + F.col("r.last")).alias("last"))
    copies = texts.groupBy("text_key").agg(F.count(F.lit(1)).alias("copies"))
    # Copies are removed whole, so only single texts need their list.
    many = staged(copies.where("copies > 1"))
    single = hits.join(many, "text_key", "left_anti").groupBy("text_key").agg(F.collect_list(F.struct("first", "last")).alias("repeats"))
    return single.select("text_key", F.lit(1).cast("long").alias("copies"), "repeats").unionByName(
        many.select("text_key", "copies", F.array().cast("array<struct<first:long,last:long>>").alias("repeats"))
    )


def remove_repeats(docs: DataFrame, text_col: str = "text", min_bytes: int = MIN_BYTES, prefix: str = "dedup", as_text: bool = False) -> DataFrame:
    """The rows with the bytes that remain in ``<prefix>_rest`` and the removed runs in ``<prefix>_spans``.

    A span has its first byte and the byte after its last.  The text column is unchanged.
    ``as_text`` returns the rest as text, without the halves of characters that a cut went through.
    """
    repeats = staged(find_repeats(docs, text_col, min_bytes))
    key = F.unhex(F.md5(F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary")))
    named = repeats.select(F.col("text_key").alias(f"{prefix}_key"), F.col("copies").alias(f"{prefix}_copies"), F.col("repeats").alias(f"{prefix}_repeats"))
    joined = packed(docs.withColumn(f"{prefix}_key", key), text_col).join(named, f"{prefix}_key", "left").select(*docs.columns, f"{prefix}_copies", f"{prefix}_repeats")
    added = T.StructType.fromDDL(f"`{prefix}_rest` {'string' if as_text else 'binary'}, `{prefix}_spans` array<struct<start:long,end:long>>")
    schema = T.StructType(docs.schema.fields + added.fields)
    index, names = docs.columns.index(text_col), schema.names
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    text_kind = pa.binary() if docs.schema[text_col].dataType == T.BinaryType() else pa.string()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in unpacked(whole, index, text_kind)):
            data, bounds = ft.column_bytes(batch.column(index))
            kept, spans = [], []
            for a, b, copies, starts in zip(bounds, bounds[1:], batch.column(batch.num_columns - 2).to_pylist(), batch.column(batch.num_columns - 1).to_pylist()):
                text, runs = data[a:b], []
                if copies and copies > 1:
                    runs = [[0, len(text)]]
                for s in sorted((s["first"], s["last"] + min_bytes) for s in starts or ()):
                    if runs and s[0] <= runs[-1][1]:
                        runs[-1][1] = max(runs[-1][1], s[1])
                    else:
                        runs.append(list(s))
                edges = [0, *(x for r in runs for x in r), len(text)]
                parts = [text[i:j].tobytes() for i, j in zip(edges[::2], edges[1::2])]
                kept.append("".join(x.decode("utf-8", "ignore") for x in parts) if as_text else b"".join(parts))
                spans.append([{"start": i, "end": j} for i, j in runs])
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], pa.array(kept, pa.string() if as_text else pa.binary()), pa.array(spans, kind)], names)

    return joined.mapInArrow(run, schema)
