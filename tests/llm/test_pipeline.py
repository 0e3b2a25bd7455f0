"""The stages of the corpus pipeline on a few documents made up for these tests."""

import random

import pytest

import corpus_pipeline
from orderlens.llm import piece_lattice, queries

BAD = ["zork", "blarg", "fnord"]  # stand-ins for insults


def words(rng, n):
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(3, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    if not spark.conf.get("spark.checkpoint.dir", None):
        spark.conf.set("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
    spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    rng = random.Random(9)
    item, passage, copied = words(rng, 30), words(rng, 55), words(rng, 120)
    texts = {i: words(rng, 60) + (" " + " ".join(rng.choices(BAD, k=6)) if i % 4 == 0 else "") for i in range(200)}
    texts |= {1000: copied, 1001: copied, 1002: f"{words(rng, 80)} {passage} {words(rng, 9)}", 1003: f"{words(rng, 9)} {passage} {words(rng, 80)}"}
    texts |= {1004: f"{words(rng, 30)} {item}", 1005: "", 1006: None}
    root = str(tmp_path_factory.mktemp("corpus"))
    docs = [(i, t, "en", "web", None if t is None else len(t)) for i, t in texts.items()]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(200)], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([("b1", item)], "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    return root, texts, passage


def test_every_stage_takes_effect(spark, corpus):
    root, texts, passage = corpus
    docs, kept = spark.read.parquet(f"{root}/documents.parquet"), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, root).checkpoint()
        kept[name] = {r.doc_id: r for r in docs.collect()}
        assert docs.columns == columns or name == "piece encoding"
    toxic = {i for i in range(200) if i % 4 == 0}
    assert set(kept["toxicity"]) == set(texts) - toxic
    assert set(kept["toxicity"]) - set(kept["near duplicates"]) == {1001, 1006}  # texts without words are alike
    cut = kept["repeated text"]
    for i in (1002, 1003):
        assert passage[5:-5] not in cut[i].text and cut[i].n_chars == len(cut[i].text) >= 80
    assert all(cut[i].text == texts[i] for i in cut if i not in (1002, 1003))
    assert set(cut) - set(kept["benchmark decontamination"]) == {1004}
    pieces = piece_lattice.load_pieces(queries.vocabulary_file())
    decoded = {r.doc_id: r.decoded for r in piece_lattice.decode(docs, pieces).collect()}
    assert decoded == {i: r.text for i, r in kept["benchmark decontamination"].items()}
    assert {r.doc_id for r in corpus_pipeline.run(spark, root).collect()} == set(decoded)
