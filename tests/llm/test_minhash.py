"""Fingerprints against exact Jaccard similarities, and edits against plain slicing."""

import hashlib
import random

import pytest

from basketlens.llm import minhash

DRAW = random.Random(3)
BASE = [f"w{DRAW.randrange(5000)}" for _ in range(600)]


def _jaccard(a, b, n=5):
    a, b = ({tuple(x.split()[i : i + n]) for i in range(max(1, len(x.split()) - n + 1))} for x in (a, b))
    return len(a & b) / len(a | b)


def test_edits_and_likeness(spark):
    texts = [" ".join(BASE), " ".join(BASE[:500]), None, "", "é" * 31, "one", "漢字 " * 40, " ".join(BASE), "a b " * 9000]
    rows = [(i * 3 - 5, t) for i, t in enumerate(texts)] + [(None, "nameless")]
    found = {r.doc_id: r for r in minhash.fingerprints_and_edits(spark.createDataFrame(rows, "doc_id long, text string").repartition(5)).collect()}
    order = sorted(rows, key=lambda r: (r[0] is None, -(r[0] or 0)))
    assert len(found) == len(rows)
    for (doc_id, text), (next_id, following) in zip(order, order[1:] + order[:1]):
        text, following = text or "", following or ""
        third = len(text) // 3
        copy = text[: len(text) - third] + following[:third]
        row = found[doc_id]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(copy.encode()).hexdigest())
        assert row.near_edited == pytest.approx(_jaccard(text, copy), abs=0.17)
        assert row.near_next == pytest.approx(_jaccard(text, following), abs=0.17)
        assert (row.fingerprint == found[next_id].fingerprint) == (row.near_next == 1.0)
    assert found[-5].fingerprint == found[16].fingerprint


def test_one_row_follows_itself(spark):
    row = minhash.fingerprints_and_edits(spark.createDataFrame([(1, "abcdef")], "doc_id long, text string")).first()
    assert row.edited_sha256 == hashlib.sha256(b"abcdab").hexdigest() and row.near_next == 1.0


def test_empty_table(spark):
    assert minhash.fingerprints_and_edits(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_similar_texts_equal_all_pairs(spark):
    texts = [" ".join(BASE[:a] + ["x"] + BASE[a : 300 + b]) for a in (10, 150, 290) for b in (0, 5, 40, 120)]
    texts += [texts[0], texts[0] + " ", None, "", "short", "short"]
    rows = list(enumerate(texts))
    classes, links = minhash.similar_texts(spark.createDataFrame(rows, "doc_id long, text string"))
    classes = dict(map(tuple, classes.collect()))
    assert classes == {i: i for i in range(12)} | {12: 0, 13: 0, 16: 16, 17: 16}
    expected = {(i, j) for i in range(12) for j in range(i + 1, 12) if _jaccard(texts[i], texts[j]) >= 0.8}
    assert {(r.a, r.b) for r in links.collect()} == expected and expected
