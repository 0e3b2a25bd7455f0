"""Exact top-k text search by BM25, with the commonest words of many queries added at once.

A shard is a batch of documents with an inverted index of the queries' words.  The few
commonest words have most of the postings, so their weights are kept as a table, documents by
words, and a matrix product adds them for many queries at once.  That product is in single
precision and only picks the documents that may be among the best; these are scored again in
double precision.  Word weights use document counts and lengths of the whole corpus, so the
best k of all shards' results are the best k overall.

Queries are searched in blocks of bounded size, each against all documents.  Equal scores are
ordered by id.  Null and empty queries find nothing, nor do documents without a query's
words, and a document never finds its own id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm import flattext as ft

K1, B = 1.2, 0.75
COMMON_WORDS = 512
QUERIES_AT_ONCE = 64
ROUNDING = 1e-4  # more than single precision loses in a sum over the common words
BLOCK_QUERY_BYTES = 64 << 20


def _word_keys(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    data = ft.LOWER[data]
    starts, ends, first = ft.words(data, bounds, ft.ALPHANUMERIC)
    return ft.span_keys(ft.prefix_sums(data), starts, ends).view(np.int64), first


def _query_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for _, _, data, bounds in ft.slices(batch.column(1)):
            keys, first = _word_keys(data, bounds)
            found += [np.unique(keys[a:b]) for a, b in zip(first, first[1:])]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))], ["id", "words"])


def _postings(column: pa.Array, vocabulary: np.ndarray) -> tuple[np.ndarray, ...]:
    """Word number, row and count of every vocabulary word in a batch, by word and row; and row lengths."""
    keys, lengths, row = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0
    for low, high, data, bounds in ft.slices(column):
        found, first = _word_keys(data, bounds)
        place = np.minimum(np.searchsorted(vocabulary, found), max(len(vocabulary) - 1, 0))
        known = vocabulary[place] == found if len(vocabulary) else np.zeros(len(found), bool)
        owner = np.repeat(np.arange(low, high), np.diff(first))
        keys.append((place[known] << 32) | owner[known])
        lengths.append(np.diff(first))
    pairs, counts = np.unique(np.concatenate(keys), return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts, np.concatenate(lengths)


class Shard:
    """An inverted index of some documents, with a table of weights for the words numbered in ``common``.

    All shards have the same common words, so equal texts have equal scores wherever they are.
    """

    def __init__(self, ids: np.ndarray, word: np.ndarray, row: np.ndarray, weight: np.ndarray, n_words: int, common: np.ndarray) -> None:
        self.ids = ids
        self.column = np.full(n_words, -1)
        self.column[common] = np.arange(len(common))
        column = self.column[word]
        listed, tabled = column < 0, column >= 0
        self.table = np.zeros((len(ids), len(common)))
        self.table[row[tabled], column[tabled]] = weight[tabled]
        self.row, self.weight = row[listed], weight[listed]
        self.first = np.searchsorted(word[listed], np.arange(n_words + 1))

    def search(self, queries: list[np.ndarray], k: int, own: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids and scores of the k best documents for each query's distinct word numbers, without its ``own`` id."""
        rough = self.table.T.astype(np.float32)
        for low in range(0, len(queries), QUERIES_AT_ONCE):
            some = queries[low : low + QUERIES_AT_ONCE]
            columns = [self.column[words] for words in some]
            asked = np.zeros((len(some), len(rough)), np.float32)
            for line, column in zip(asked, columns):
                line[column[column >= 0]] = 1
            for words, column, sums, mine in zip(some, columns, asked @ rough, own[low:]):
                yield self._best(words[column < 0], column[column >= 0], sums, k, mine)

    def _best(self, words: np.ndarray, columns: np.ndarray, sums: np.ndarray, k: int, own: int) -> tuple[np.ndarray, np.ndarray]:
        places = ft.ranges(self.first[words], self.first[words + 1] - self.first[words])
        listed = np.bincount(self.row[places], self.weight[places], len(self.ids))
        nearly = np.where(self.ids == own, 0, listed + sums)
        least = np.partition(nearly, -k)[-k] * (1 - ROUNDING) if len(nearly) > k else 0
        rows = np.flatnonzero((nearly > 0) & (nearly >= least))
        scores = listed[rows] + self.table[rows[:, None], columns].sum(axis=1)
        order = np.lexsort((self.ids[rows], -scores))[:k]
        return self.ids[rows[order]], scores[order]


def top_k(docs: DataFrame, queries: DataFrame, k: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The k best documents of each query: ``query_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    Both tables have ``id_col`` and ``text_col``; rows without an id are left out of either.
    """
    rows = lambda df: df.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    docs, queries, result = rows(docs), rows(queries), None
    size = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_QUERY_BYTES
    for number in range(blocks):
        part = queries.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == number) if blocks > 1 else queries
        found = _search_block(docs, part.mapInArrow(_query_words, "id long, words array<long>").toArrow(), k)
        result = found if result is None else result.unionByName(found)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    return result.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score")


def _search_block(docs: DataFrame, queries: pa.Table, k: int) -> DataFrame:
    words = queries.column(1).combine_chunks()
    vocabulary, numbers = np.unique(words.values.to_numpy(), return_inverse=True)
    spark = docs.sparkSession
    plain = spark.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(plain.value) + 2, np.int64)  # then documents and words
        for batch in batches:
            word, _, _, lengths = _postings(batch.column(1), plain.value)
            total[:-2] += np.bincount(word, minlength=len(plain.value))
            total[-2:] += batch.num_rows, lengths.sum()
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["word", "n"])

    counted = docs.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(len(vocabulary) + 2)
    total[counted["word"].to_numpy(int)] = counted["n"]
    n_docs, mean_length = total[-2], total[-1] / max(total[-2], 1)
    rarity = np.log1p((n_docs - total[:-2] + 0.5) / (total[:-2] + 0.5))
    common = np.sort(np.argsort(-total[:-2], kind="stable")[:COMMON_WORDS])
    shared = spark.sparkContext.broadcast((queries.column(0).to_numpy(), words.offsets.to_numpy(), numbers, rarity, common))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, cuts, numbers, rarity, common = shared.value
        asked = [numbers[a:b] for a, b in zip(cuts, cuts[1:])]
        for batch in batches:
            word, row, counts, lengths = _postings(batch.column(1), plain.value)
            damped = counts + K1 * (1 - B + B * lengths[row] / max(mean_length, 1e-9))
            shard = Shard(batch.column(0).to_numpy(), word, row, rarity[word] * counts * (K1 + 1) / damped, len(rarity), common)
            found = list(shard.search(asked, k, query_ids))
            if found:
                ids, scores = (np.concatenate(x) for x in zip(*found))
                owner = np.repeat(query_ids, [len(x) for x, _ in found])
                yield pa.RecordBatch.from_arrays([pa.array(owner), pa.array(ids), pa.array(scores)], ["query_id", "doc_id", "score"])

    return docs.mapInArrow(search, "query_id long, doc_id long, score double")
