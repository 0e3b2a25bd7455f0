"""Tokenizing whole tables, against the tokenizer libraries and plain loops.

The texts are made up for these tests; some hold odd signs on purpose.
"""

import json
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

from orderlens.llm import blocks, byte_pairs, piece_lattice, token_alignment

SCHEMA = "doc_id long, text string, row string, token_ids string, links string"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    word = lambda: "".join(rng.choice("aeiou rstln éß中 9'") for _ in range(rng.randint(1, 9)))
    made = [" ".join(word() for _ in range(rng.randint(1, 80))) for _ in range(40)]
    odd = ["", None, " ", "\n\n  x", "it's  a\ttest ", "a▁b", "\x00 nul", "<s> <|endoftext|> <0x41>", "é \U0001f600", "x" * 5000, made[0] * 40]
    return [*made, *odd, made[1], made[1], None, ""]


@pytest.fixture(scope="module")
def docs(spark, texts, tmp_path_factory):
    if not spark.conf.get("spark.checkpoint.dir", None):
        spark.conf.set("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
    rows = [(None if i % 9 == 8 else i, t, str(i), "old", "old") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3, "row")


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(params=[blocks.BLOCK_BYTES, 300])
def block_bytes(request, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", request.param)


def test_byte_pairs_equal_the_library(docs, texts, folder, block_bytes):
    ranks = byte_pairs.load_ranks(f"{folder}/byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("all", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_pairs.encode(docs, ranks)
    assert encoded.columns == ["doc_id", "row", "links", "token_ids"]
    found = {int(r.row): r for r in byte_pairs.decode(encoded, ranks).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        if text is None:
            assert found[i].token_ids is None and found[i].decoded is None
        else:
            assert found[i].token_ids == library.encode_ordinary(text)
            assert bytes(found[i].decoded) == text.encode()


def test_empty_tables_have_no_tokens(spark, docs, folder):
    none = docs.where("false")
    ranks = byte_pairs.load_ranks(f"{folder}/byte_bpe_multi_50k.tiktoken")
    assert byte_pairs.decode(byte_pairs.encode(none, ranks), ranks).collect() == []
    assert align(none, folder).collect() == []
    blank = spark.createDataFrame([(1, ""), (2, None)], "doc_id long, text string")
    assert sorted(byte_pairs.encode(blank, ranks).collect()) == [(1, []), (2, None)]
    assert sorted(align(blank, folder).select("doc_id", "groups", "n_links", "n_best", "count_sum").collect()) == [(1, "", 0, 0, 0), (2, "", 0, 0, 0)]


def align(docs, folder):
    with open(f"{folder}/piece_bpe_32k.model", "rb") as file:
        pieces = file.read()
    vocabulary = token_alignment.load_byte_vocabulary(f"{folder}/byte_bpe_50k.json")
    return token_alignment.count_links(token_alignment.align_tokens(docs, vocabulary, pieces))


def plain_groups(first, second):
    """Walk along two lists of (id, bytes): groups as lists of ids, and all overlapping pairs."""
    groups, links = [], []
    i = j = reached = other = 0
    while i < len(first):
        left, right = [first[i][0]], [second[j][0]]
        reached, other = reached + len(first[i][1]), other + len(second[j][1])
        links.append((left[-1], right[-1]))
        while reached != other:
            if reached < other:
                i += 1
                left.append(first[i][0])
                reached += len(first[i][1])
            else:
                j += 1
                right.append(second[j][0])
                other += len(second[j][1])
            links.append((left[-1], right[-1]))
        groups.append((left, right))
        i, j = i + 1, j + 1
    return groups, links


def test_aligned_tokens_equal_a_plain_walk(docs, texts, folder, block_bytes):
    library = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    library.encode_special_tokens = True
    model = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    spelled, signs = token_alignment.piece_bytes(model), token_alignment.byte_signs()
    expected, counts = {}, Counter()
    for i, text in enumerate(texts):
        first = library.encode(" " + text, add_special_tokens=False) if text else None
        first = [(t, bytes(signs[s] for s in sign)) for t, sign in zip(first.ids, first.tokens)] if text else []
        second = [(t, spelled[t]) for t in model.encode(text)] if text else []
        if any(b"".join(b for _, b in side) != (" " + (text or "")).encode() for side in (first, second)):
            first = second = []
        expected[i] = len(first), len(second), *plain_groups(first, second)
        counts.update(set(expected[i][3]))
    best = defaultdict(int)
    for (first, _), n in counts.items():
        best[first] = max(best[first], n)
    found = {int(r.row): r for r in align(docs, folder).collect()}
    assert len(found) == len(texts) and found[texts.index("a▁b")].n_first == 0 < found[texts.index("\x00 nul")].n_first
    for i, (n_first, n_second, groups, links) in expected.items():
        r = found[i]
        assert (r.n_first, r.n_second, r.n_groups) == (n_first, n_second, len(groups))
        assert r.groups == ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        assert r.n_links == len(links) and r.count_sum == sum(counts[x] for x in links)
        assert r.n_best == sum(counts[x] == best[x[0]] for x in links)


def test_long_chains_of_tokens_form_one_group():
    first, second = np.arange(2, 2002, 2), np.r_[np.arange(1, 2000, 2), 2000]
    group, other = token_alignment.token_groups(first, second)
    assert len(set(group) | set(other)) == 1


def test_vocabularies_with_unordered_merges_are_refused(tmp_path):
    path = tmp_path / "made_up.json"
    vocabulary = {"a": 0, "b": 1, "ab": 2, "ba": 3}
    path.write_text(json.dumps({"added_tokens": [], "model": {"vocab": vocabulary, "merges": ["b a", "a b"]}}))
    with pytest.raises(ValueError, match="order"):
        token_alignment.load_byte_vocabulary(str(path))


def test_remembered_units_stay_few_and_common_ones_stay(monkeypatch):
    monkeypatch.setattr(piece_lattice, "REMEMBERED_UNITS", 8)
    worked_out, merge = [], piece_lattice.merged
    monkeypatch.setattr(piece_lattice, "merged", lambda unit, scores: worked_out.append(unit) or merge(unit, scores))
    ids = piece_lattice._MergedIds(piece_lattice.Pieces(["<unk>", "a", "b", "ab"], [0.0, -2.0, -3.0, -1.0], [1, 2, 3], [], 0, True))
    for i in range(1, 40):
        assert list(np.frombuffer(ids["ab"], np.int32)) == [3]
        assert list(np.frombuffer(ids["b" * i], np.int32)) == [2] * i
        assert len(ids) + len(ids.older) <= 8
    assert worked_out.count("ab") == 1


def test_short_and_long_words_merge_alike():
    rng = random.Random(2)
    scores = {a + b: -float(i) for i, (a, b) in enumerate((a, b) for a in ("a", "b", "ab", "ba", "aab") for b in ("a", "b", "ab"))}
    for word in ("", *("".join(rng.choice("abc") for _ in range(rng.randint(1, piece_lattice.SHORT_WORD))) for _ in range(500))):
        assert piece_lattice.merged(word, scores) == piece_lattice._merged_long(word, scores)


def test_ids_are_decoded_a_few_at_a_time(monkeypatch):
    monkeypatch.setattr(piece_lattice, "DECODED_IDS", 10)
    rows = [[1] * n for n in (3, 0, 4, 9, 25, 1, 1)] + [None, [2] * 8]
    parts = list(piece_lattice._few_ids(pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.int32()))], ["ids"]), 0))
    assert [r for part in parts for r in part.column(0).to_pylist()] == rows
    # Beside its longest text, a part has fewer ids than the limit.
    sizes = [[len(r or ()) for r in part.column(0).to_pylist()] for part in parts]
    assert len(parts) == 4 and all(sum(part) - max(part) < 10 for part in sizes)
