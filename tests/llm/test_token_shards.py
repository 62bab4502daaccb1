"""Token blocks: exact round trips against the tokenizer itself, and reading of single documents."""

import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from basketlens.llm import grammar, token_shards

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 3), max_size=300), st.integers(0, 300), st.integers(0, 300))
def test_any_stretch_expands_to_its_ids(ids, a, b):
    ids = np.array(ids * 3, np.uint32)
    found = grammar.compress(ids)
    assert found.expand().tolist() == ids.tolist()
    a, b = sorted((min(a, len(ids)), min(b, len(ids))))
    assert found.expand(a, b).tolist() == ids[a:b].tolist()


def test_repetitive_ids_become_short():
    rng = np.random.default_rng(0)
    phrase = rng.integers(0, 50_000, 40)
    found = grammar.compress(np.tile(phrase, 1000))
    assert len(found.body) + 3 * len(found.pairs) < 3000
    assert len(grammar.compress(np.zeros(100_000, np.uint32)).body) < 100
    once = grammar.compress(np.arange(10_000))
    assert len(once.body) == 10_000 and len(once.pairs) == 0


# Texts made up for the test.
ROWS = [(i, f"The quick {i} foxes don't jump, over\n\tlazy dogs. " * (i % 40)) for i in range(400, 0, -1)]
ROWS += [(-3, None), (-2, ""), (-1, " \n "), (1000, "é̂ ß\x85ñ \x1c x <|endoftext|> 日本語 'll 123"), (1001, "x" * 30_000), (1002, "w " * 50_000), (5, "again"), (5, "again"), (None, "no id")]


@pytest.mark.parametrize("name, by_word", [(WORDS, True), (WORDS, False), (BYTES, False)])
def test_files_hold_what_the_tokenizer_says(spark, scratch_dir, monkeypatch, name, by_word):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    docs = spark.createDataFrame([(*r, "z") for r in ROWS], "doc_id long, text string, ids string").repartition(7)
    token_shards.write(docs, scratch_dir + "/shards", path, 1, by_word)
    found = token_shards.read(spark, scratch_dir + "/shards").orderBy("start").collect()
    tokenizer = Tokenizer.from_file(path)
    expected = sorted(((i is not None, i or 0, tokenizer.encode(t or "", add_special_tokens=False).ids + [1]) for i, t in ROWS), key=str)
    got = [(r.doc_id is not None, r.doc_id or 0, np.frombuffer(r.ids, "<u4").tolist()) for r in found]
    assert sorted(got, key=str) == expected
    assert [g[:2] for g in got] == sorted(g[:2] for g in got)
    assert [r.start for r in found] == np.r_[0, np.cumsum([r.n_tokens for r in found])[:-1]].tolist()
    assert all(r.n_tokens == len(r.ids) // 4 for r in found)

    some = token_shards.read(spark, scratch_dir + "/shards", wanted=[5, 1000, 77, 99_999])
    assert sorted(map(tuple, some.collect())) == sorted(tuple(r) for r in found if r.doc_id in (5, 77, 1000))
    assert token_shards.read(spark, scratch_dir + "/shards", wanted=[]).count() == 0


def test_empty_table_and_ids_in_words(spark, scratch_dir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], WORDS)
    token_shards.write(spark.createDataFrame([], "doc_id long, text string"), scratch_dir + "/none", path, 1)
    assert token_shards.read(spark, scratch_dir + "/none").count() == 0
    token_shards.write(spark.createDataFrame([("b", "two"), ("a", "one")], "doc_id string, text string"), scratch_dir + "/some", path, 1)
    assert [r.doc_id for r in token_shards.read(spark, scratch_dir + "/some").orderBy("start").collect()] == ["a", "b"]


def test_blocks_are_cut_after_documents(spark, scratch_dir, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], WORDS)
    docs = spark.createDataFrame([(i, "some words " * 30) for i in range(100)], "doc_id int, text string").coalesce(1)
    blocks = token_shards._blocks(path, 1, True, pa.int32())
    monkeypatch.setattr(token_shards, "BLOCK", 200)
    monkeypatch.setattr(token_shards.TaskContext, "get", staticmethod(lambda: type("Task", (), {"partitionId": lambda self: 4})()))
    table = docs.selectExpr("doc_id as doc", "cast(text as binary) as text").toArrow()
    rows = [r for b in blocks(table.to_batches()) for r in b.to_pylist()]
    assert len(rows) == 25 and [r["before"] for r in rows] == [244 * i for i in range(25)]
    assert [d for r in rows for d in r["docs"]] == list(range(100))
