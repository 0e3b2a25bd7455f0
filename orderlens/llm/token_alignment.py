"""Aligns the tokens that two tokenizers make of the same texts.

One side is a byte-level BPE vocabulary, the other a SentencePiece model.  Both spell the
text's bytes, with a space in front, so their tokens overlap where their bytes do.  Every token
points to the token furthest to the right that overlaps it.  Following all pointers at once, twice
as far each time, leads each token to the last one of its group.  A group is thus the smallest
run of bytes that both sides cut off at the same places.

An overlapping pair of tokens is a link.  How many documents of the corpus hold a pair of
ids tells how usual it is.  For these sums, documents are handled in blocks (see ``blocks``): a block
sends each of its distinct pairs once, with the number of its documents that hold it, and gets
back the sum over the corpus.

Null and empty texts have no tokens, and neither have texts that one of the sides does not
spell exactly, for example because they hold the sign that stands for a space in pieces.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.llm import flattext as ft
from orderlens.llm.blocks import blocks, by_frequency, pack, unpack
from orderlens.llm.byte_pairs import SPLIT_PATTERN
from orderlens.llm.tables import staged

TOKENS = ("n_first", "n_second", "n_groups", "groups", "links")
SUMS = ("n_links", "n_best", "count_sum")
SEPARATORS = (",", "|", ";", "")


def byte_signs() -> dict[str, int]:
    """The byte behind each sign of byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves, all others for the signs from U+0100 on.
    """
    itself = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xFF and b != 0xAD]
    others = [b for b in range(256) if b not in itself]
    return {chr(b): b for b in itself} | {chr(0x100 + i): b for i, b in enumerate(others)}


def load_byte_vocabulary(tokenizer_file: str) -> dict[bytes, int]:
    """The token bytes and ids of a byte-level BPE tokenizer in JSON, without special tokens.

    Its merges must stand in the order of the ids they make, so that ids serve as ranks.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = json.load(file)
    special = {t["content"] for t in tokenizer["added_tokens"] if t["special"]}
    vocabulary, merges = tokenizer["model"]["vocab"], tokenizer["model"]["merges"]
    made = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in merges]
    if made != sorted(made):
        raise ValueError("the merges are not in the order of their ids")
    signs = byte_signs()
    return {bytes(signs[s] for s in token): i for token, i in vocabulary.items() if token not in special}


def piece_bytes(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """The bytes that each piece of a model spells."""
    texts = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return [bytes([int(t[3:5], 16)]) if model.is_byte(i) else t.replace("▁", " ").encode() for i, t in enumerate(texts)]


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values, kind="stable")
    return values[np.r_[True, values[1:] != values[:-1]][: len(values)]]


def token_groups(first_ends: np.ndarray, second_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of each token of two divisions of the same bytes, given where their tokens end.

    Group numbers ascend with the bytes.
    """
    # Tokens are numbered by their ends, so a larger number reaches further; of two equal ends the second side's is last.
    order = np.argsort(np.concatenate([first_ends * 2, second_ends * 2 + 1]), kind="stable")
    number = np.empty(len(order), np.int64)
    number[order] = np.arange(len(order))
    # The token of the other side that holds a token's last byte is the furthest that overlaps it.
    holder = np.concatenate([len(first_ends) + np.searchsorted(second_ends, first_ends), np.searchsorted(first_ends, second_ends)])
    furthest = np.empty(len(order), np.int64)
    furthest[number] = np.maximum(number, number[holder])
    while not np.array_equal(further := furthest[furthest], furthest):
        furthest = further
    group = furthest[number]
    return group[: len(first_ends)], group[len(first_ends) :]


class Aligner:
    """Both tokenizers, ready to align slices of texts."""

    def __init__(self, first: dict[bytes, int], second_file: bytes, pattern: str = SPLIT_PATTERN) -> None:
        self.first = tiktoken.Encoding("first", pat_str=pattern, mergeable_ranks=first, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_proto=second_file)
        spelled = [b""] * (max(first.values(), default=-1) + 1)
        for token, i in first.items():
            spelled[i] = token
        self.spelled = [pa.array(s, pa.binary()) for s in (spelled, piece_bytes(self.second))]
        self.written = pa.array([f"{i}{s}" for i in range(max(map(len, self.spelled))) for s in SEPARATORS], pa.string())

    def _spell(self, side: int, tokens: list[list[int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
        """Ids of all texts in a row, the bounds of each text, where tokens end, and the bytes of each text."""
        bounds = np.cumsum([0, *map(len, tokens)])
        ids = np.fromiter(chain.from_iterable(tokens), np.int32, bounds[-1])
        data, ends = ft.column_bytes(self.spelled[side].take(pa.array(ids)))
        raw, at = data.tobytes(), ends[bounds].tolist()
        return ids, bounds, ends[1:], [raw[a:b] for a, b in zip(at, at[1:])]

    def align(self, texts: Sequence[str | None]) -> list[pa.Array]:
        """The columns ``TOKENS`` for some texts."""
        whole = [(" " + t).encode() if t else b"" for t in texts]
        tokens = [
            [self.first.encode_ordinary(" " + t) if t else [] for t in texts],
            [ids if t else [] for t, ids in zip(texts, self.second.encode([t or "" for t in texts], num_threads=1))],
        ]
        sides = [self._spell(side, tokens[side]) for side in (0, 1)]
        if whole != sides[0][3] or whole != sides[1][3]:
            same = [w == a == b for w, a, b in zip(whole, sides[0][3], sides[1][3])]
            sides = [self._spell(side, [ids if ok else [] for ids, ok in zip(tokens[side], same)]) for side in (0, 1)]
        (ids, bounds, ends, _), (other_ids, other_bounds, other_ends, _) = sides
        group, other_group = token_groups(ends, other_ends)
        new = np.r_[True, group[1:] != group[:-1]][: len(group)]

        # Between two neighbouring ends lies exactly one overlapping pair.
        cuts = _distinct(np.concatenate([ends, other_ends]))
        left = np.searchsorted(ends, cuts)
        links = ids[left].astype(np.int64) << 32 | other_ids[np.searchsorted(other_ends, cuts)]
        link_bounds = np.searchsorted(left, bounds) * 8

        # Write the groups: each id with the sign that follows it.
        side = np.repeat([0, 1], [len(ids), len(other_ids)])
        groups = np.concatenate([group, other_group])
        order = np.argsort(groups * 2 + side, kind="stable")
        side, groups = side[order], groups[order]
        sign = np.where(groups[1:] != groups[:-1], 2, side[1:] != side[:-1])
        sign = np.append(sign, 3)[: len(order)]
        text_bounds = bounds + other_bounds
        sign[text_bounds[text_bounds > 0] - 1] = 3
        text, at = ft.column_bytes(self.written.take(pa.array(np.concatenate([ids, other_ids])[order] * 4 + sign)))
        return [
            pa.array(np.diff(bounds)),
            pa.array(np.diff(other_bounds)),
            pa.array(np.diff(np.r_[0, np.cumsum(new)][bounds])),
            ft.binary_column(at[text_bounds], text, kind=pa.string()),
            ft.binary_column(link_bounds, links),
        ]


def align_tokens(docs: DataFrame, first: dict[bytes, int], second_file: bytes, text_col: str = "text", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """The rows with their text replaced by how its tokens line up.

    ``first`` is a byte-level vocabulary and ``second_file`` the content of a SentencePiece model.  New
    columns: the numbers of tokens ``n_first`` and ``n_second`` and of their ``n_groups``; ``groups``,
    the ids of both sides as ``a1,a2|b1;a3|b2,b3``; and ``links``, the overlapping pairs, each as eight
    bytes with the first id in the upper half.  Columns that already have one of these names are replaced.
    """
    rest = [c for c in docs.columns if c != text_col and c not in TOKENS]
    rows = docs.select(*[F.col(f"`{c}`") for c in rest], F.col(f"`{text_col}`").cast("string").alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast((first, second_file))
    added = T.StructType.fromDDL("n_first long, n_second long, n_groups long, groups string, links binary")
    schema = T.StructType(rows.schema.fields[:-1] + added.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*shared.value, pattern)
        for batch in batches:
            for part in ft.parts(batch, len(rest)):
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *aligner.align(part.column(len(rest)).to_pylist())], schema.names)

    return rows.mapInArrow(run, schema)


def count_links(aligned: DataFrame, links_col: str = "links") -> DataFrame:
    """The rows with their links replaced by how usual these are in the table.

    A pair of ids counts once for each row that links it.  ``n_links`` is the number of a row's links, ``count_sum`` adds
    up their pairs' counts, and ``n_best`` is the number of links whose pair no other pair with
    the same first id outnumbers.  Null links read as none.  Columns that already have one of these names are replaced.
    """
    rest = [c for c in aligned.columns if c != links_col and c not in SUMS]
    rows = aligned.select(F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in rest]).alias("row"), F.col(f"`{links_col}`").alias("links"))
    added = T.StructType.fromDDL("block long, links binary, pairs array<struct<pair: long, holders: int>>")
    schema = T.StructType([rows.schema["row"], *added.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yields the rows of each block, and with its first row the distinct pairs of the block."""
        kind = pa.struct([("pair", pa.int64()), ("holders", pa.int32())])
        for key, block in blocks(batches, 1):
            flat = [ft.column_bytes(batch.column(1)) for batch in block]
            links = np.concatenate([data[at[0] : at[-1]].view(np.int64) for data, at in flat])
            pairs, found = np.unique(links, return_inverse=True)
            codes = by_frequency(found, len(pairs))
            found, bounds = codes[found], np.cumsum([0, *np.concatenate([np.diff(at) for _, at in flat]) // 8])
            ordered = np.empty_like(pairs)
            ordered[codes] = pairs
            packed = [pack(found[low:high]) for low, high in zip(bounds, bounds[1:])]
            holders = np.zeros(len(pairs), np.int32)
            for low, high in zip(bounds, bounds[1:]):
                holders[_distinct(found[low:high])] += 1
            distinct = pa.StructArray.from_arrays([pa.array(ordered), pa.array(holders)], fields=list(kind))
            done = 0
            for batch in block:
                size = batch.num_rows
                bound = [0] + [0 if done else len(pairs)] * size
                lists = pa.ListArray.from_arrays(pa.array(bound, pa.int32()), distinct)
                columns = [batch.column(0), pa.array([key] * size, pa.int64()), pa.array(packed[done : done + size], pa.binary()), lists]
                yield pa.RecordBatch.from_arrays(columns, schema.names)
                done += size

    held = staged(rows.mapInArrow(run, schema))
    pairs = held.select("block", F.posexplode("pairs").alias("code", "p")).select("block", "code", "p.*")
    total = F.sum("holders").over(Window.partitionBy("pair"))
    counted = staged(pairs.select("block", "code", F.shiftright("pair", 32).cast("int").alias("first_id"), total.alias("n")))
    # At most one row for each id of the vocabulary.
    most = F.broadcast(counted.groupBy("first_id").agg(F.max("n").alias("most")))
    counted = counted.join(most, "first_id").select("block", "code", "n", (F.col("n") == F.col("most")).alias("best"))
    result = T.StructType([held.schema["row"], *[T.StructField(c, T.LongType()) for c in SUMS]])
    summed = held.select("block", "row", "links").groupBy("block").cogroup(counted.groupBy("block")).applyInArrow(_sum_links, result)
    return summed.select(*[F.col(f"row.`{c}`") for c in rest], *SUMS)


def _sum_links(rows: pa.Table, pairs: pa.Table) -> pa.Table:
    """Add up, for each row of a block, what is known of its linked pairs."""
    pairs = pairs.sort_by("code")
    count, best = pairs["n"].to_numpy(), pairs["best"].to_numpy().astype(np.int64)
    sums = np.zeros((rows.num_rows, 3), np.int64)
    for i, codes in enumerate(map(unpack, rows["links"].to_pylist())):
        if len(codes):
            sums[i] = len(codes), best[codes].sum(), count[codes].sum()
    return pa.table({"row": rows["row"]} | {c: pa.array(sums[:, i]) for i, c in enumerate(SUMS)})
