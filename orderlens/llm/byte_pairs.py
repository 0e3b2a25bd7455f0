"""Byte-level BPE encoding and decoding of whole tables.

A text is split by a pattern into words, and the bytes of each word are joined to tokens in
the order of their ranks, as in the tiktoken library.  The words of the corpus are shuffled so
that each distinct one is encoded once, in one place; its ids are then joined back to the
documents that hold it, which put them in the order of their words.

Documents are handled in blocks (see ``blocks``): a block sends each of its distinct words once
and keeps only their order.  Words are dealt into buckets by a checksum, and each bucket is
encoded by one task.  So a frequent word costs one entry per block, and no text is shuffled.

A null text has null ids and an empty text has none.  Rows may repeat and may lack an id.
"""

from __future__ import annotations

import base64
import json
import zlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.llm import flattext as ft
from orderlens.llm.blocks import blocks, by_frequency, pack, unpack

# How the vocabularies split texts: contractions, letters, digits and other signs with a space before them, and blanks.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def load_ranks(rank_file: str) -> dict[bytes, int]:
    """Read a vocabulary with one token per line: its bytes in base64, and its rank."""
    with open(rank_file, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


REMEMBERED_WORDS = 1 << 18
DECODED_ROWS = 1 << 10


def word_encoder(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    """Encodes every text as a single word."""
    return tiktoken.Encoding("words", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={})


def _numbered(block: list[pa.RecordBatch], text: int, pattern: regex.Pattern) -> tuple[list[str], list[bytes | None]]:
    """The distinct words of a block in the order of their codes, and the packed codes of each text's words."""
    numbers = defaultdict(count().__next__)
    found = []
    for value in (v for batch in block for v in batch.column(text)):
        value = value.as_py()
        found.append(None if value is None else np.fromiter(map(numbers.__getitem__, pattern.findall(value)), np.int32))
    codes = by_frequency(np.concatenate([np.zeros(0, np.int32), *(f for f in found if f is not None)]), len(numbers))
    words = np.empty(len(numbers), object)
    words[codes] = list(numbers)
    return words.tolist(), [None if f is None else pack(codes[f]) for f in found]


def encode(
    docs: DataFrame, ranks: dict[bytes, int], text_col: str = "text", out_col: str = "token_ids", pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """The rows with their text replaced by the ids of its tokens.

    A column that is already named ``out_col`` is replaced too.
    """
    spark = docs.sparkSession
    rest = [c for c in docs.columns if c not in (text_col, out_col)]
    rows = docs.select(F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in rest]).alias("row"), F.col(f"`{text_col}`").cast("string").alias("text"))
    row = T.StructField("row", rows.schema["row"].dataType)
    shared = spark.sparkContext.broadcast(ranks)
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yields two kinds of rows: documents, for their block, and the words of a block, for their bucket."""
        words_of = regex.compile(pattern)
        for key, block in blocks(batches, 1):
            words, texts = _numbered(block, 1, words_of)
            for batch in block:
                size = batch.num_rows
                columns = [pa.array([key] * size, pa.int64()), batch.column(0), pa.array(texts[:size], pa.binary()), pa.nulls(size, pa.int64()), pa.nulls(size, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, schema.names)
                texts = texts[size:]
            bucket = np.array([zlib.crc32(w.encode()) % buckets for w in words], np.int64)
            order = np.argsort(bucket, kind="stable")
            routes, first = np.unique(bucket[order], return_index=True)
            groups = np.split(order, first[1:]) if len(order) else []
            columns = [
                pa.array(routes),
                pa.nulls(len(groups), batch.column(0).type),
                pa.array([pack(g) for g in groups], pa.binary()),
                pa.array([key] * len(groups), pa.int64()),
                pa.array([zlib.compress(json.dumps([words[i] for i in g], ensure_ascii=False).encode(), 1) for g in groups], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Encodes each word when it first comes; all blocks that hold it send it here."""
        encoder, known = word_encoder(shared.value), {}
        for batch in batches:
            for part in batch.filter(batch.column(4).is_valid()).to_pylist():
                ids = []
                for word in json.loads(zlib.decompress(part["words"])):
                    if word not in known:
                        if len(known) >= REMEMBERED_WORDS:
                            known.clear()
                        known[word] = encoder.encode_ordinary(word)
                    ids.append(known[word])
                sizes, flat = np.array([len(i) for i in ids]), np.array([i for word in ids for i in word])
                columns = [pa.array([x]) for x in (part["block"], part["codes"], pack(sizes), pack(flat))]
                yield pa.RecordBatch.from_arrays(columns, ["block", "codes", "sizes", "ids"])

    schema = T.StructType([T.StructField("route", T.LongType()), row, *T.StructType.fromDDL("codes binary, block long, words binary").fields])
    # Both uses below read the same shuffle.
    sent = rows.mapInArrow(split, schema).repartition("route")
    encoded = sent.mapInArrow(encode_words, "block long, codes binary, sizes binary, ids binary")
    result = T.StructType([row, T.StructField("ids", T.ArrayType(T.IntegerType()))])
    joined = sent.groupBy("route").cogroup(encoded.groupBy("block")).applyInArrow(_in_order, result)
    return joined.select(*[F.col(f"row.`{c}`") for c in rest], F.col("ids").alias(out_col))


def _in_order(docs: pa.Table, words: pa.Table) -> pa.Table:
    """Put the ids of a block's words in the order of the words in its documents."""
    docs = docs.filter(docs["words"].is_null())
    unpacked = lambda column: np.concatenate([np.zeros(0, np.int64), *map(unpack, words[column].to_pylist())]).astype(np.int64)
    codes, sizes, ids = map(unpacked, ("codes", "sizes", "ids"))
    starts, lengths = np.zeros((2, len(codes)), np.int64)
    starts[codes], lengths[codes] = np.cumsum(sizes) - sizes, sizes
    lists = []
    for packed in docs["codes"].to_pylist():
        found = None if packed is None else unpack(packed)
        if found is not None and len(found) and found.max() >= len(codes):
            raise ValueError("the documents changed while they were encoded; write them to a table first")
        lists.append(None if found is None else ids[ft.ranges(starts[found], lengths[found])].astype(np.int32))
    del codes, sizes, starts, lengths
    bounds = np.cumsum([0, *(0 if i is None else len(i) for i in lists)])
    flat = np.concatenate([np.zeros(0, np.int32), *(i for i in lists if i is not None)])
    column = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(flat), mask=pa.array([i is None for i in lists], pa.bool_()))
    return pa.table({"row": docs["row"], "ids": column})


def decode(encoded: DataFrame, ranks: dict[bytes, int], ids_col: str = "token_ids", out_col: str = "decoded") -> DataFrame:
    """The rows with the bytes that their ids stand for; null ids give null.

    Ids are looked up in the table of token bytes, a vocabulary of fixed size that every task
    holds.  A column that is already named ``out_col`` is replaced.
    """
    tokens: list[bytes | None] = [None] * (max(ranks.values(), default=-1) + 1)
    for token, i in ranks.items():
        tokens[i] = token
    shared = encoded.sparkSession.sparkContext.broadcast(tokens)
    rows = encoded.select(*[F.col(f"`{c}`") for c in encoded.columns if c != out_col])
    index = rows.columns.index(ids_col)
    schema = T.StructType([*rows.schema.fields, T.StructField(out_col, T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.array(shared.value, pa.binary())
        for batch in (whole.slice(i, DECODED_ROWS) for whole in batches for i in range(0, whole.num_rows, DECODED_ROWS)):
            lists = batch.column(index)
            bounds = np.cumsum([0, *lists.value_lengths().fill_null(0).to_pylist()])
            data, ends = ft.column_bytes(table.take(lists.flatten()))
            yield pa.RecordBatch.from_arrays([*batch.columns, ft.binary_column(ends[bounds], data, lists.is_null())], schema.names)

    return rows.mapInArrow(run, schema)
