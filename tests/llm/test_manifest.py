"""Merkle manifests against trees built in plain Python, from rows made up for these tests."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from orderlens.llm import manifest

SCHEMA = "doc_id long, source string, text string, root string"


def joined_hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(*values):
    return joined_hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(level):
    """The root of some leaves, and for each leaf its siblings on the left and right at every level."""
    proofs, places = [[] for _ in level], list(range(len(level)))
    while len(level) > 1:
        for leaf, at in enumerate(places):
            run = at // 3 * 3
            proofs[leaf].append(("".join(level[run:at]), "".join(level[at + 1 : run + 3])))
            places[leaf] = at // 3
        level = [joined_hash(*level[i : i + 3]) for i in range(0, len(level), 3)]
    return level[0], proofs


@pytest.fixture(scope="module")
def rows():
    sizes = {"hot": 140, None: 9, "": 1, "b": 10, "é": 4, "z": 3}
    made = [(i * 7 % 1000, source, f"text {i}\n", "old") for source, size in sizes.items() for i in range(size)]
    return [*made, *[made[5]] * 30, (None, "hot", None, None), (None, "hot", "", None), (3, "b", None, None)]


@pytest.mark.parametrize("levels", [1, 2, 6])
def test_proofs_equal_plain_trees(spark, rows, monkeypatch, tmp_path_factory, levels):
    if not spark.conf.get("spark.checkpoint.dir", None):
        spark.conf.set("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
    monkeypatch.setattr(manifest, "LEVELS", levels)
    monkeypatch.setattr(manifest, "BLOCK", 3**levels)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    leaves = docs.withColumn("leaf", manifest.record_digest(F.col("doc_id"), F.col("source"), F.col("text")))
    proven = manifest.with_proofs(leaves)
    assert proven.columns == ["doc_id", "source", "text", "leaf", "subroot", "root", "proof"]

    groups = defaultdict(list)
    for doc_id, source, text, _ in rows:
        groups[source].append((doc_id is not None, doc_id or 0, leaf_of(doc_id, source, text)))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([leaf for *_, leaf in sorted(groups[s])]) for s in names}
    root, upper = plain_tree([trees[s][0] for s in names])
    expected = [
        (leaf, trees[s][0], root, [*own, *above])
        for s, above in zip(names, upper)
        for (*_, leaf), own in zip(sorted(groups[s]), trees[s][1])
    ]
    found = proven.withColumn("again", manifest.folded(F.col("leaf"), F.col("proof"))).collect()
    assert all(r.again == root for r in found)
    text = lambda proof: [(bytes(p.left).decode(), bytes(p.right).decode()) for p in proof]
    assert sorted((r.leaf, r.subroot, r.root, text(r.proof)) for r in found) == sorted(expected)


def test_a_changed_row_fails_its_proof(spark, rows):
    leaves = spark.createDataFrame(rows[:50], SCHEMA).withColumn("leaf", manifest.record_digest(F.col("doc_id"), F.col("text")))
    changed = manifest.record_digest(F.col("doc_id"), F.concat("text", F.lit(" ")))
    assert manifest.with_proofs(leaves).where(manifest.folded(changed, F.col("proof")) == F.col("root")).count() == 0


def test_single_and_missing_rows(spark):
    one = spark.createDataFrame([(1, "a", "x")], "doc_id long, source string, leaf string")
    assert [tuple(r) for r in manifest.with_proofs(one).collect()] == [(1, "a", "x", "x", "x", [])]
    assert manifest.with_proofs(one.where("false")).collect() == []
