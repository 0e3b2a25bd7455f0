"""Cleans a document corpus for language-model training, in stages.

Each stage takes (spark, docs, root) and returns a DataFrame; its result is written as
Parquet and read again as the next stage's documents, so a stage never recomputes an
earlier one.  All stages but the last return the columns of ``docs``.  ``root`` holds the
tables that stages look things up in: ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import decontamination, piece_lattice, queries, simhash, suffix_dedup, toxicity
from orderlens.llm.tables import staged

REPEATED_BYTES = 250  # a passage of 50 short words


def _packed(docs: DataFrame) -> DataFrame:
    """The text beside all other columns in one, so that no name clashes with an operator's."""
    rest = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    return docs.select(F.col("text").cast("string").alias("text"), F.struct(F.lit(0).alias("_"), *rest).alias("row"))


def _unpacked(packed: DataFrame, docs: DataFrame, **changed: F.Column) -> DataFrame:
    """The columns of ``docs`` again, some with new values."""
    old = {c: F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns}
    return packed.select([changed.get(c, value).alias(c) for c, value in old.items()])


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents whose probability of toxicity is below the flagging threshold."""
    scored = toxicity.score(_packed(docs), queries.toxicity_model(spark, root, docs))
    return _unpacked(scored.where(F.col("toxicity") < queries.FLAG_FROM), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of every group with similar fingerprints."""
    return simhash.keep_one_per_group(docs)


def remove_repeated_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut strings of ``REPEATED_BYTES`` that occur more than once out of the texts, and count their characters anew.

    Documents left without text stay, with an empty text.
    """
    kept = suffix_dedup.remove_repeats(_packed(docs), min_bytes=REPEATED_BYTES, as_text=True)
    cut = F.size("dedup_spans") > 0
    text = F.when(cut, F.col("dedup_rest")).otherwise(F.col("text"))
    changed = {"text": text}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(cut, F.length("dedup_rest").cast("long")).otherwise(F.col("row.n_chars"))
    return _unpacked(kept, docs, **changed)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents of which less than a twentieth comes from benchmark items."""
    benchmark = spark.read.parquet(f"{root.rstrip('/')}/benchmark.parquet")
    found = decontamination.find_benchmark_passages(_packed(docs), benchmark)
    return _unpacked(found.where(~decontamination.is_contaminated()), docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Each document's id and the piece ids of its text."""
    pieces = piece_lattice.load_pieces(queries.vocabulary_file())
    return piece_lattice.encode(docs.select("doc_id", "text"), pieces).select("doc_id", "piece_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated text", remove_repeated_text),
    ("benchmark decontamination", drop_contaminated),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``root``."""
    docs = spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, root))
    return docs
