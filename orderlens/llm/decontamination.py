"""Finds benchmark passages in training documents with an FM-index per shard.

A benchmark item is looked up by its windows of consecutive words; an item with
fewer words is one window.  Each shard (an Arrow batch of documents) keeps only
runs of words that the benchmark uses, long enough to hold a window, and indexes
them.  All windows are searched backwards at once, occurrences are located from
sampled suffix positions, and overlapping ones merge into spans for removal.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z
lower-cased.  Null and empty texts have no words; items without words match
nothing.  The benchmark travels to the tasks in blocks of bounded size, each
searched in all documents, so it may be of any size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.llm import flattext as ft
from orderlens.llm.fm_index import FMIndex

WINDOW_WORDS = 13
BLOCK_BYTES = 32 << 20
SPANS = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))


def _word_keys(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    data = ft.LOWER[data]
    starts, ends, first = ft.words(data, bounds, ft.ALPHANUMERIC)
    return ft.span_keys(ft.prefix_sums(data), starts, ends).view(np.int64), first


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for _, _, data, bounds in ft.slices(batch.column(1)):
            keys, first = _word_keys(data, bounds)
            found += [keys[a:b] for a, b in zip(first, first[1:])]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))], ["item", "words"])


def _windows(items: list, window_words: int) -> dict:
    """Window symbols by length, the items of each window, and the benchmark's sorted word keys."""
    vocabulary = np.unique(np.concatenate([np.zeros(0, np.int64), *(np.asarray(r.words, np.int64) for r in items)]))
    rows, owners = {}, {}
    for r in items:
        words = np.searchsorted(vocabulary, np.asarray(r.words, np.int64)) + 1
        if width := min(len(words), window_words):
            found = np.lib.stride_tricks.sliding_window_view(words, width)
            rows.setdefault(width, []).append(found)
            owners.setdefault(width, []).extend([r.item] * len(found))
    return {"vocabulary": vocabulary, "windows": {w: (np.concatenate(r), owners[w]) for w, r in rows.items()}}


def _occurrences(symbols: np.ndarray, first: np.ndarray, block: dict) -> Iterator[tuple[np.ndarray, int, np.ndarray, list[str]]]:
    """Positions of windows in a shard's words: starts, width, window number, and the windows' items."""
    shortest = min(block["windows"], default=0)
    if not shortest or not len(symbols):
        return
    # Cut the words into runs that the benchmark's vocabulary covers, within one document.
    known = symbols > 0
    head = known & np.r_[True, ~known[:-1]]
    edges = first[(first > 0) & (first < len(symbols))]
    head[edges] = known[edges]
    starts = np.flatnonzero(head)
    stops = np.minimum(np.r_[starts[1:], len(symbols)], _next_false(known)[starts])
    long = stops - starts >= shortest
    starts, lengths = starts[long], (stops - starts)[long] + 1  # one more place for the separator
    if not len(starts):
        return
    place = ft.ranges(starts, lengths)
    text = np.r_[symbols, 0][place]
    text[np.cumsum(lengths) - 1] = 0
    index = FMIndex(text, len(block["vocabulary"]))
    for width, (patterns, owners) in block["windows"].items():
        low, high = index.search(patterns)
        counts = high - low
        yield place[index.locate(ft.ranges(low, counts))], width, np.repeat(np.arange(len(patterns)), counts), owners


def _next_false(flags: np.ndarray) -> np.ndarray:
    """For each position, the first position from it on whose flag is false."""
    at = np.where(flags, len(flags), np.arange(len(flags)))
    return np.minimum.accumulate(at[::-1])[::-1]


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
    item_text_col: str = "text", window_words: int = WINDOW_WORDS, prefix: str = "benchmark",
) -> DataFrame:
    """The rows with what they share with the benchmark, in three new columns.

    ``<prefix>_words`` is the number of words, ``<prefix>_spans`` the merged spans (first and last
    word, from 0) covered by occurring windows, and ``<prefix>_items`` the distinct ids, as text in
    text order, of the items with such windows.  An item without an id is listed as ``null``.
    """
    items = benchmark.select(F.coalesce(F.col(item_col).cast("string"), F.lit("null")).alias("item"), F.col(item_text_col).cast("string").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    n_words, spans, found_items = (f"{prefix}_{x}" for x in ("words", "spans", "items"))
    index = docs.columns.index(text_col)
    added = T.StructType.fromDDL(f"`{n_words}` long, `{spans}` array<struct<first:long,last:long>>, `{found_items}` array<string>")
    result = docs
    for number in range(blocks):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == number) if blocks > 1 else items
        block = _windows(part.mapInArrow(_item_words, "item string, words array<long>").collect(), window_words)
        shared = docs.sparkSession.sparkContext.broadcast(block)
        schema = T.StructType(docs.schema.fields + added.fields)
        result = result.mapInArrow(_searcher(shared, index, len(docs.columns), schema.names), schema)
    return result


def _searcher(shared, index: int, width_in: int, names: list[str]):
    """A task that searches one block and adds to what earlier blocks found."""

    def symbols_of(column: pa.Array, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # Most words are foreign to the benchmark; a bit table turns them away cheaply.
        maybe = np.zeros(1 << 20, bool)
        maybe[vocabulary.view(np.uint64) >> np.uint64(44)] = True
        symbols, firsts, total = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)], 0
        for _, _, data, bounds in ft.slices(column):
            keys, first = _word_keys(data, bounds)
            found = np.zeros(len(keys), np.int32)
            at = np.flatnonzero(maybe[keys.view(np.uint64) >> np.uint64(44)])
            place = np.searchsorted(vocabulary, keys[at])
            same = vocabulary[np.minimum(place, len(vocabulary) - 1)] == keys[at] if len(at) else np.zeros(0, bool)
            found[at[same]] = place[same] + 1
            symbols.append(found)
            firsts.append(first[1:] + total)
            total += len(keys)
        return np.concatenate(symbols), np.concatenate(firsts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = shared.value
        for batch in batches:
            symbols, first = symbols_of(batch.column(index), block["vocabulary"])
            earlier = [c.to_pylist() for c in batch.columns[width_in + 1 :]]
            spans, items = earlier or ([[] for _ in range(batch.num_rows)], [[] for _ in range(batch.num_rows)])
            change, touched = np.zeros(len(symbols) + 1, np.int64), set()
            for starts, width, window, owners in _occurrences(symbols, first, block):
                np.add.at(change, starts, 1)
                np.add.at(change, starts + width, -1)
                row = np.searchsorted(first, starts, "right") - 1
                for r, w in np.unique(np.stack([row, window], axis=1), axis=0).tolist():
                    items[r].append(owners[w])
                    touched.add(r)
            hit = np.cumsum(change) > 0  # over all rows at once, as a window may end where the next row begins
            for r in touched:
                items[r] = sorted(set(items[r]))
                covered = hit[first[r] : first[r + 1]].copy()
                for span in spans[r]:
                    covered[span["first"] : span["last"] + 1] = True
                edge = np.flatnonzero(np.diff(np.r_[False, covered, False]))
                spans[r] = [{"first": a, "last": b - 1} for a, b in edge.reshape(-1, 2).tolist()]
            columns = [*batch.columns[:width_in], pa.array(np.diff(first)), pa.array(spans, SPANS), pa.array(items, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays(columns, names)

    return run


def hit_words(prefix: str = "benchmark") -> F.Column:
    """How many words of a row lie in its spans."""
    return F.aggregate(f"{prefix}_spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)


def is_contaminated(prefix: str = "benchmark") -> F.Column:
    """Whether at least a twentieth of a row's words, and at least one, come from the benchmark."""
    return (hit_words(prefix) > 0) & (20 * hit_words(prefix) >= F.col(f"{prefix}_words"))
