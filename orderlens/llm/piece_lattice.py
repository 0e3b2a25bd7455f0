"""SentencePiece encoding and decoding of whole tables.

A unigram vocabulary segments a text into the pieces with the highest total score.  The
scores of a byte-pair vocabulary are the order of its merges: neighbouring pieces are joined,
best score first and leftmost first among equals, until no two make a piece.  No piece reaches over a space or a line break, nor, in most vocabularies,
from a Latin letter to another sign.  Texts are cut into units there.

For a unigram vocabulary, each distinct unit of the corpus is encoded once.  Its substrings of
up to the longest piece's length are exploded and joined to the piece table, the
matches form the edges of a lattice, edges are grouped by unit, and an aggregate over
the edges in order of their ends keeps the best path.  Among equal scores the longer
last piece wins, as in the SentencePiece library.  A character without a piece
becomes its UTF-8 bytes, or the unknown piece if the vocabulary has none for bytes.

The encodings of the commonest units, a number fixed by ``COMMON_UNITS``, are sent to
every task; the other units of a text are joined to it.

For a byte-pair vocabulary, units are merged in the task that reads their text, which
remembers those it has met, so no text is shuffled.  A null text has null ids and an empty text has none.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from heapq import heapify, heappop, heappush
from math import inf

import numpy as np
import pyarrow as pa
import sentencepiece
from sentencepiece import sentencepiece_model_pb2
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.llm import flattext as ft
from orderlens.llm.tables import staged

COMMON_UNITS = 1 << 17
REMEMBERED_UNITS = 1 << 17
SHORT_WORD = 64
DECODED_IDS = 1 << 18
UNKNOWN_PENALTY = 10.0
SPACE = "▁"
UNIT = f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+"
LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
SHORT_UNIT = f"\n|{SPACE}*[{LATIN}]+|{SPACE}*[^{SPACE}\n{LATIN}]+|{SPACE}+"


@dataclass(frozen=True)
class Pieces:
    """A vocabulary: texts and scores by id, the ids of single bytes, and the unknown piece's id.

    ``merges`` tells that the scores order merges, as in byte-pair vocabularies.
    """

    texts: list[str]
    scores: list[float]
    normal: list[int]
    byte_ids: list[int]
    unknown: int
    merges: bool = False

    @cached_property
    def unit(self) -> str:
        """The pattern of the shortest units that no piece reaches across."""
        mixed = re.compile(f"[{LATIN}][^{LATIN}]|[^{SPACE}{LATIN}][{LATIN}]")
        return UNIT if any(mixed.search(self.texts[i]) for i in self.normal) else SHORT_UNIT

    def table(self, spark: SparkSession) -> DataFrame:
        rows = [(self.texts[i], i, self.scores[i]) for i in self.normal]
        return spark.createDataFrame(rows, "piece string, id int, score double")


def load_pieces(model_file: str) -> Pieces:
    """Read a SentencePiece model whose pieces keep within words and lines and that does not normalise text."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    texts = [model.id_to_piece(i) for i in ids]
    normal = [i for i in ids if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i) or model.is_unused(i))]
    if crossing := [texts[i] for i in normal if re.search(f"[^{SPACE}]{SPACE}|\n", texts[i])]:
        raise ValueError(f"pieces reach across words or lines: {crossing[:5]}")
    proto = sentencepiece_model_pb2.ModelProto.FromString(model.serialized_model_proto())
    kind = proto.trainer_spec.model_type
    if kind not in (proto.trainer_spec.UNIGRAM, proto.trainer_spec.BPE):
        raise ValueError("only unigram and byte-pair vocabularies are supported")
    merges = kind == proto.trainer_spec.BPE
    if merges and any(p.type in (p.USER_DEFINED, p.UNUSED) for p in proto.pieces):
        raise ValueError("byte-pair vocabularies with user-defined or unused pieces are not supported")
    return Pieces(texts, [model.get_score(i) for i in ids], normal, [i for i in ids if model.is_byte(i)], model.unk_id(), merges)


def merged(word: str, scores: dict[str, float]) -> list[str]:
    """The word's characters, joined to pieces in the order of the pieces' scores."""
    if len(word) > SHORT_WORD:
        return _merged_long(word, scores)
    parts, score, none = list(word), scores.get, -inf
    found = [score(both, none) for both in map(str.__add__, parts, parts[1:])]
    while found and (best := max(found)) > none:
        i = found.index(best)
        parts[i] = both = parts[i] + parts.pop(i + 1)
        del found[i]
        if i:
            found[i - 1] = score(parts[i - 1] + both, none)
        if i < len(found):
            found[i] = score(both + parts[i + 1], none)
    return parts


def _merged_long(word: str, scores: dict[str, float]) -> list[str]:
    """``merged`` with a heap, so that time does not grow with the square of the length."""
    parts, size = list(word), len(word)
    after, before = list(range(1, size + 1)), list(range(-1, size - 1))
    heap = [(-scores[both], i, both) for i, both in enumerate(map(str.__add__, parts, parts[1:])) if both in scores]
    heapify(heap)
    while heap:
        _, i, both = heappop(heap)
        j = after[i]
        if not parts[i] or j == size or parts[i] + parts[j] != both:
            continue  # one of the two has been joined to another neighbour
        parts[i], parts[j] = both, ""
        after[i] = k = after[j]
        if k < size:
            before[k] = i
            if (new := both + parts[k]) in scores:
                heappush(heap, (-scores[new], i, new))
        if (h := before[i]) >= 0 and (new := parts[h] + both) in scores:
            heappush(heap, (-scores[new], h, new))
    return [p for p in parts if p]


class _MergedIds(dict):
    """The piece ids of units as packed integers, worked out when first asked for and kept up to a fixed number.

    Units that were asked for since half that number of others came stay; the rest make room.
    """

    def __init__(self, pieces: Pieces) -> None:
        super().__init__()
        self.older: dict[str, bytes] = {}
        self.scores = {pieces.texts[i]: pieces.scores[i] for i in pieces.normal}
        self.known = {pieces.texts[i]: [i] for i in pieces.normal}
        self.spelled = lambda p: [pieces.byte_ids[b] for b in p.encode()] if pieces.byte_ids else [pieces.unknown]

    def __missing__(self, unit: str) -> bytes:
        if len(self) >= REMEMBERED_UNITS // 2:
            self.older = dict(self)
            self.clear()
        packed = self.older.pop(unit, None)
        if packed is None:
            ids = [i for p in merged(unit, self.scores) for i in self.known.get(p) or self.spelled(p)]
            packed = np.array(ids, np.int32).tobytes()
        self[unit] = packed
        return packed


def _id_lists(runs: list[bytes], missing: list[bool]) -> pa.ListArray:
    """Packed ids of texts as a column of lists."""
    bounds = np.cumsum([0, *(len(r) // 4 for r in runs)])
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.frombuffer(b"".join(runs), np.int32)), mask=pa.array(missing, pa.bool_()))


def _encode_by_merges(docs: DataFrame, pieces: Pieces, text_col: str, out_col: str) -> DataFrame:
    """``encode`` for vocabularies whose scores order merges: units are encoded where their text is read."""
    shared = docs.sparkSession.sparkContext.broadcast(pieces)
    schema = T.StructType([*docs.schema.fields, T.StructField(out_col, T.ArrayType(T.IntegerType()))])
    index, split = docs.columns.index(text_col), re.compile(pieces.unit)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = _MergedIds(shared.value)
        for part in (part for batch in batches for part in ft.parts(batch, index)):
            texts = part.column(index).to_pylist()
            runs = [b"".join([ids[u] for u in split.findall(SPACE + t.replace(" ", SPACE))]) if t else b"" for t in texts]
            yield pa.RecordBatch.from_arrays([*part.columns, _id_lists(runs, [t is None for t in texts])], schema.names)

    return docs.mapInArrow(run, schema)


def _units(text: F.Column, unit: str) -> F.Column:
    marked = F.concat(F.lit(SPACE), F.regexp_replace(text, " ", SPACE))
    return F.when(text != "", F.regexp_extract_all(marked, F.lit(unit), F.lit(0)))


def encode_units(units: DataFrame, pieces: Pieces) -> DataFrame:
    """Add ``ids``, the pieces with the highest total score, to a table with distinct non-empty texts in ``unit``."""
    table = pieces.table(units.sparkSession)
    longest = max((len(pieces.texts[i]) for i in pieces.normal), default=1)
    worst = min((pieces.scores[i] for i in pieces.normal), default=0.0) - UNKNOWN_PENALTY
    rest = [c for c in units.columns if c != "unit"]

    starts = units.select("*", F.explode(F.sequence(F.lit(0), F.length("unit") - 1)).alias("start"))
    spans = starts.select("*", F.explode(F.sequence(F.lit(1), F.least(F.lit(longest), F.length("unit") - F.col("start")))).alias("size"))
    spans = spans.withColumn("piece", F.expr("substring(unit, start + 1, size)"))
    # The vocabulary is a file of fixed size.  Single characters stay as unknown edges.
    edges = spans.join(F.broadcast(table), "piece", "left").where("id is not null or size = 1")
    edge = F.struct(
        (F.col("start") + F.col("size")).alias("end"), "start",
        F.coalesce("score", F.lit(worst)).alias("score"), F.coalesce("id", F.lit(-1)).alias("id"),
    )
    lattice = edges.groupBy("unit", *rest).agg(F.sort_array(F.collect_list(edge)).alias("edges"))

    node = "struct<score:double,start:int,id:int>"

    def extend(path: F.Column, e: F.Column) -> F.Column:
        before = F.when(e["start"] == 0, 0.0).otherwise(F.element_at(path, F.greatest(e["start"], F.lit(1)))["score"])
        reached = F.struct((before + e["score"]).alias("score"), e["start"].alias("start"), e["id"].alias("id"))
        new = F.size(path) < e["end"]
        better = reached["score"] > F.element_at(path, -1)["score"]
        return (
            F.when(new, F.concat(path, F.array(reached)))
            .when(better, F.concat(F.slice(path, F.lit(1), F.size(path) - 1), F.array(reached)))
            .otherwise(path)
        )

    # The first edge ends at 1, so the path is never empty when it is compared.
    seed = F.array(F.col("edges")[0]).cast("array<struct<end:int,start:int,score:double,id:int>>")
    first = F.transform(seed, lambda e: F.struct(e["score"].alias("score"), e["start"].alias("start"), e["id"].alias("id"))).cast(f"array<{node}>")
    best = lattice.select("unit", *rest, F.aggregate("edges", first, extend).alias("path"))

    def back(state: F.Column, end: F.Column) -> F.Column:
        at = F.element_at("path", end)
        return F.when(
            state["at"] == end,
            F.struct(at["start"].alias("at"), F.concat(F.array(F.struct(end.alias("end"), at["id"].alias("id"))), state["ids"]).alias("ids")),
        ).otherwise(state)

    begin = F.struct(F.size("path").alias("at"), F.array().cast("array<struct<end:int,id:int>>").alias("ids"))
    chosen = F.aggregate(F.sequence(F.size("path"), F.lit(1), F.lit(-1)), begin, back)["ids"]
    codes = F.array(*[F.lit(i) for i in pieces.byte_ids or [pieces.unknown]])

    def spelled(p: F.Column) -> F.Column:
        if not pieces.byte_ids:
            return F.array(F.when(p["id"] < 0, F.lit(pieces.unknown)).otherwise(p["id"]))
        code = F.hex(F.encode(F.substring(F.col("unit"), p["end"], F.lit(1)), "UTF-8"))
        one = lambda k: F.element_at(codes, F.conv(F.substring(code, 2 * k - 1, F.lit(2)), 16, 10).cast("int") + 1)
        return F.when(p["id"] < 0, F.transform(F.sequence(F.lit(1), (F.length(code) / 2).cast("int")), one)).otherwise(F.array(p["id"]))

    return best.select("unit", *rest, F.flatten(F.transform(chosen, spelled)).alias("ids"))


def _common_cutoff(encoded: DataFrame) -> float:
    """The lowest power-of-two share of counts above which at most COMMON_UNITS units lie."""
    steps = encoded.groupBy(F.floor(F.log2("n") * 4).alias("step")).agg(F.count(F.lit(1)).alias("units")).orderBy(F.desc("step")).collect()
    total, cutoff = 0, float("inf")
    for r in steps:  # one row per quarter of a power of two
        total += r.units
        if total > COMMON_UNITS:
            break
        cutoff = r.step
    return cutoff


def encode(docs: DataFrame, pieces: Pieces, text_col: str = "text", out_col: str = "piece_ids") -> DataFrame:
    """The rows with the ids of their text's pieces in a new column, which replaces one of that name."""
    docs = docs.select(*[F.col(f"`{c}`").cast("string").alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns if c != out_col])
    if pieces.merges:
        return _encode_by_merges(docs, pieces, text_col, out_col)
    text = F.col(f"`{text_col}`")
    counted = docs.select(F.explode(_units(text, pieces.unit)).alias("unit")).groupBy("unit").agg(F.count(F.lit(1)).alias("n"))
    encoded = staged(encode_units(counted, pieces))
    common = F.floor(F.log2("n") * 4) >= F.lit(_common_cutoff(encoded))
    shared = docs.sparkSession.sparkContext.broadcast(
        {r.unit: np.array(r.ids, np.int32).tobytes() for r in encoded.where(common).select("unit", "ids").toLocalIterator()}
    )
    split = re.compile(pieces.unit)

    def units_of(value: str | None) -> list[str]:
        return split.findall(SPACE + value.replace(" ", SPACE)) if value else []

    def rare_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for part in ft.parts(batch, 1):
                found = [list({u for u in units_of(t.as_py()) if u not in known}) for t in part.column(1)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found, pa.list_(pa.string()))], ["_key", "units"])

    key = F.unhex(F.md5(text.cast("binary")))
    rare = docs.select(key.alias("_key"), text.alias("text")).mapInArrow(rare_units, "_key binary, units array<string>")
    rare = rare.select("_key", F.explode("units").alias("unit")).distinct().join(encoded.where(~common).select("unit", "ids"), "unit")
    lists = staged(rare.groupBy("_key").agg(F.collect_list(F.struct("unit", "ids")).alias("_units")))
    packed = docs.select(key.alias("_key"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")).join(lists, "_key", "left")
    joined = packed.select(*[F.col(f"row.`{c}`") for c in docs.columns], "_units")
    schema = T.StructType([*docs.schema.fields, T.StructField(out_col, T.ArrayType(T.IntegerType()))])
    index, names = docs.columns.index(text_col), schema.names

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in (part for whole in batches for part in ft.parts(whole, index)):
            runs, missing = [], []
            for value, extra in zip(batch.column(index), batch.column(batch.num_columns - 1)):
                own = {e["unit"]: np.array(e["ids"], np.int32).tobytes() for e in extra.as_py() or ()}
                value = value.as_py()
                missing.append(value is None)
                runs.append(b"".join([known[u] if u in known else own[u] for u in units_of(value)]))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], _id_lists(runs, missing)], names)

    return joined.mapInArrow(assemble, schema)


def _few_ids(batch: pa.RecordBatch, ids: int) -> Iterator[pa.RecordBatch]:
    """The batch cut into runs of rows that have about ``DECODED_IDS`` ids, in the column numbered ``ids``."""
    for low, high in ft.runs(batch.column(ids).value_lengths().fill_null(0).to_numpy(zero_copy_only=False), DECODED_IDS):
        yield batch.slice(low, high - low)


def decode(encoded: DataFrame, pieces: Pieces, ids_col: str = "piece_ids", out_col: str = "decoded") -> DataFrame:
    """The rows with the text their piece ids spell; null ids give null."""
    spelled = [t.replace(SPACE, " ").encode() for t in pieces.texts]
    for value, i in enumerate(pieces.byte_ids):
        spelled[i] = bytes([value])
    index = encoded.columns.index(ids_col)
    schema = T.StructType([*encoded.schema.fields, T.StructField(out_col, T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.array(spelled, pa.binary())
        for batch in (part for whole in batches for part in _few_ids(whole, index)):
            lists = batch.column(index)
            bounds = np.cumsum([0, *lists.value_lengths().fill_null(0).to_pylist()])
            data, ends = ft.column_bytes(table.take(lists.flatten()))
            raw, at = data.tobytes(), ends[bounds].tolist()
            # The space in front of the first word is the encoder's.
            texts = [raw[a:b].removeprefix(b" ").decode("utf-8", "replace") if ids.is_valid else None for a, b, ids in zip(at, at[1:], lists)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], schema.names)

    return encoded.mapInArrow(run, schema)
