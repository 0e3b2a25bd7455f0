"""The corpus operators applied to whole tables, with production parameters.

Each job takes a session and the folder that holds ``documents.parquet``,
``labels.parquet`` and ``benchmark.parquet``, works on every row and every whole text,
and returns one row per document unless it says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import byte_pairs, decontamination, manifest, piece_lattice, quality, simhash, suffix_dedup, text_search, token_alignment, token_counts, toxicity

FLAG_FROM = 0.3
MAX_LABELLED = 50_000
MAX_QUALITY_SAMPLE = 8_000


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def _fold(folds: int) -> F.Column:
    """A stable fold number of a document, from the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds, F.lit(-1))


def _labelled(spark: SparkSession, root: str, docs: DataFrame, label: str, most: int = MAX_LABELLED) -> DataFrame:
    """Texts with their label, for about ``most`` of the labelled rows (all, if there are fewer).

    Rows are chosen by a hash of their id.  Their number is bounded, so the labels are sent to the
    documents instead of shuffling texts.
    """
    labels = _table(spark, root, "labels").select("doc_id", label).where(F.col(label).isNotNull())
    share = min(1.0, most / max(labels.count(), 1))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) < int(share * (1 << 40)))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def toxicity_model(spark: SparkSession, root: str, docs: DataFrame) -> toxicity.ToxicityModel:
    """Learn toxicity from labelled documents outside the held-out quarter."""
    return toxicity.fit(_labelled(spark, root, docs.where(_fold(4) != 2), "toxic"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each document is toxic, with its toxic passages."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    scored = toxicity.score(docs, toxicity_model(spark, root, docs), out_col="score")
    return scored.select(
        "doc_id", (_fold(4) == 2).alias("held_out"), "score", (F.col("score") >= FLAG_FROM).cast("int").alias("predicted"), "score_passages"
    )


def repeated_text_removal(spark: SparkSession, root: str) -> DataFrame:
    """What remains of each document without strings of 400 bytes that occur more than once."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    kept = suffix_dedup.remove_repeats(docs)
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return kept.select(
        "doc_id",
        size.alias("n_bytes"),
        (size - F.octet_length("dedup_rest")).alias("n_removed"),
        F.size("dedup_spans").cast("long").alias("n_spans"),
        F.sha2("dedup_rest", 256).alias("kept_sha256"),
    )


def vocabulary_file() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def piece_encoding(spark: SparkSession, root: str, model_file: str | None = None) -> DataFrame:
    """Each document's piece ids, and whether decoding them gives its text back."""
    pieces = piece_lattice.load_pieces(model_file or vocabulary_file())
    docs = _table(spark, root, "documents").select("doc_id", "text")
    decoded = piece_lattice.decode(piece_lattice.encode(docs, pieces), pieces)
    return decoded.select(
        "doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), "piece_ids", F.col("decoded").eqNullSafe(F.col("text")).alias("round_trip")
    )


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Which documents hold benchmark passages, and of which items."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    found = decontamination.find_benchmark_passages(docs, _table(spark, root, "benchmark"))
    return found.select(
        "doc_id",
        F.col("benchmark_words").alias("n_words"),
        decontamination.hit_words().alias("n_hit"),
        F.size("benchmark_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("benchmark_items", ",").cast("binary"), 256).alias("items_sha256"),
        decontamination.is_contaminated().alias("contaminated"),
    )


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    groups = simhash.near_duplicate_groups(simhash.fingerprints(docs))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each document is of good quality."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    model = quality.fit(_labelled(spark, root, docs.where(_fold(5) != 0), "quality", MAX_QUALITY_SAMPLE))
    scored = quality.score(docs, model, out_col="score")
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= FLAG_FROM).cast("int").alias("predicted"))


def piece_counts(spark: SparkSession, root: str, model_file: str | None = None) -> DataFrame:
    """How many vocabulary pieces each document needs."""
    pieces = piece_lattice.load_pieces(model_file or vocabulary_file())
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return token_counts.count_pieces(docs, pieces).select("doc_id", "n_pieces")


def related_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents most like each query document; every hundredth id is a query."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return text_search.top_k(docs, docs.where(F.col("doc_id") % 100 == 0), 10)


def byte_pair_encoding(spark: SparkSession, root: str, rank_file: str | None = None) -> DataFrame:
    """Each document's byte-pair tokens, counted and hashed, and a hash of what they decode to."""
    ranks = byte_pairs.load_ranks(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    docs = _table(spark, root, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    decoded = byte_pairs.decode(byte_pairs.encode(docs, ranks), ranks)
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """A proof for each document that it belongs to the table, checked after every second text lost its line breaks."""
    docs = _table(spark, root, "documents")
    digest = lambda text: manifest.record_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)
    tampered = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0, F.translate("text", "\n", "")).otherwise(F.col("text"))
    proven = manifest.with_proofs(docs.select("doc_id", "source", digest(F.col("text")).alias("leaf"), digest(tampered).alias("tampered")))
    siblings = F.aggregate("proof", F.lit(b""), lambda joined, run: F.concat(joined, run["left"], run["right"]))
    return proven.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), manifest.folded(F.col("tampered"), F.col("proof")).alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def tokenizer_alignment(spark: SparkSession, root: str, byte_file: str | None = None, piece_file: str | None = None) -> DataFrame:
    """How the tokens of a byte-level vocabulary and of a piece vocabulary line up in each document."""
    first = token_alignment.load_byte_vocabulary(byte_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    with open(piece_file or vocabulary_file(), "rb") as file:
        second = file.read()
    aligned = token_alignment.align_tokens(_table(spark, root, "documents").select("doc_id", "text"), first, second)
    digest = F.when(F.col("n_groups") == 0, "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    counted = token_alignment.count_links(aligned.select("doc_id", "n_first", "n_second", "n_groups", digest.alias("groups_sha256"), "links"))
    return counted.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("n_first").alias("n_a"), F.col("n_second").alias("n_b"), "n_groups", *token_alignment.SUMS, "groups_sha256"
    )
