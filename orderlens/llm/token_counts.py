"""How many vocabulary pieces each text needs, without keeping the pieces.

For a unigram vocabulary, an Aho-Corasick automaton lists every vocabulary piece inside a word in one pass, and
dynamic programming carries the best score and its number of pieces to each position.  Ties
go to the longer last piece, as in the SentencePiece library.  For a byte-pair vocabulary, the
pieces of a word are merged in the order of their scores.  A character without a piece counts
as its UTF-8 bytes, or as one unknown piece if the vocabulary has none for bytes.

Words repeat, so a task remembers the counts of those it has met, up to a fixed number at
a time.  Null and empty texts need no piece.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from orderlens.llm.piece_lattice import SPACE, UNIT, UNKNOWN_PENALTY, Pieces, merged

REMEMBERED_WORDS = 1 << 19


class PieceCounter(dict):
    """Piece counts of words, worked out when first asked for."""

    def __init__(self, pieces: dict[str, float], has_bytes: bool) -> None:
        super().__init__()
        self.automaton = ahocorasick.Automaton()
        for text, score in pieces.items():
            self.automaton.add_word(text, (len(text), score))
        self.automaton.make_automaton()
        self.unknown = min(pieces.values(), default=0.0) - UNKNOWN_PENALTY
        self.has_bytes = has_bytes

    def __missing__(self, word: str) -> int:
        scores: list[float | None] = [0.0] + [None] * len(word)
        counts = [0] * (len(word) + 1)
        reached = 0

        def pass_unknown(end: int) -> None:
            """Where no single character piece ends, the character alone is an unknown one."""
            score = scores[end - 1] + self.unknown
            if scores[end] is None or score > scores[end]:
                scores[end] = score
                counts[end] = counts[end - 1] + (len(word[end - 1].encode()) if self.has_bytes else 1)

        single = True
        for last, (size, piece_score) in self.automaton.iter(word) if self.automaton.kind == ahocorasick.AHOCORASICK else ():
            end = last + 1
            while reached < end:  # places are finished in order; matches at one end come longest first
                if not single:
                    pass_unknown(reached)
                reached, single = reached + 1, False
            score = scores[end - size] + piece_score
            if scores[end] is None or score > scores[end]:
                scores[end], counts[end] = score, counts[end - size] + 1
            single |= size == 1
        while reached <= len(word):
            if not single:
                pass_unknown(reached)
            reached, single = reached + 1, False
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = counts[-1]
        return counts[-1]


class MergeCounter(dict):
    """Piece counts of words under a vocabulary whose scores order merges, worked out when first asked for."""

    def __init__(self, pieces: dict[str, float], has_bytes: bool) -> None:
        super().__init__()
        self.pieces, self.has_bytes = pieces, has_bytes

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = count = sum(len(p.encode()) if self.has_bytes and p not in self.pieces else 1 for p in merged(word, self.pieces))
        return count


def count_pieces(docs: DataFrame, pieces: Pieces, text_col: str = "text", out_col: str = "n_pieces") -> DataFrame:
    """The rows with the number of pieces of their text; ``out_col`` must not exist yet."""
    shared = docs.sparkSession.sparkContext.broadcast(({pieces.texts[i]: pieces.scores[i] for i in pieces.normal}, bool(pieces.byte_ids)))
    index = docs.columns.index(text_col)
    schema = T.StructType([*docs.schema.fields, T.StructField(out_col, T.LongType())])
    split = re.compile(UNIT)
    counter = MergeCounter if pieces.merges else PieceCounter

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(*shared.value)
        for batch in batches:
            found = np.zeros(batch.num_rows, np.int64)
            for row, text in enumerate(batch.column(index)):
                if text := text.as_py():
                    found[row] = sum(map(count.__getitem__, split.findall(SPACE + text.replace(" ", SPACE))))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found)], schema.names)

    return docs.mapInArrow(run, schema)
