"""Held-out accuracy of the toxicity machine on sentences made up for the test."""

import random

import pytest

from basketlens.llm import toxicity

CLEAN = "the river runs past old houses while people carry bread home and children play near green gardens every evening after school".split()
# Harmless made-up words take the place of insults.
INSULTS = ["blorgface", "snarkwit", "dumbzle", "grubnik"]


def _texts(n, seed, disguise=lambda w, draw: w):
    draw = random.Random(seed)
    rows = []
    for i in range(n):
        words = draw.choices(CLEAN, k=draw.randint(8, 80))
        toxic = i % 4 == 0
        if toxic:
            words.insert(draw.randrange(len(words)), disguise(draw.choice(INSULTS), draw))
        rows.append((i, " ".join(words).capitalize() + ".", int(toxic)))
    return rows


@pytest.fixture(scope="module")
def machine(spark):
    odd = [(1, None, 1), (2, "", 0), (3, "text without label", None)]
    return toxicity.train(spark.createDataFrame([*_texts(1200, 1), *odd], "doc_id long, text string, toxic long"))


def _right(spark, machine, rows):
    found = {r.doc_id: r.score >= 0.5 for r in toxicity.score(spark.createDataFrame(rows, "doc_id long, text string, toxic long"), machine).collect()}
    return sum(found[i] == bool(toxic) for i, _, toxic in rows) / len(rows)


def test_held_out(spark, machine):
    assert _right(spark, machine, _texts(400, 2)) >= 0.99


def test_characters_put_in(spark, machine):
    put_in = lambda w, draw: (lambda i: w[:i] + draw.choice("*x7-") + w[i:])(draw.randrange(2, len(w) - 1))
    assert _right(spark, machine, _texts(400, 3, put_in)) >= 0.95


def test_insults_inside_long_words(spark, machine):
    rows = [(i, "the river " + "a" * before + "snarkwit" + "a" * 3000, 1) for i, before in enumerate((0, 35, 5000))] + [(9, "a" * 9000, 0)]
    assert _right(spark, machine, rows) == 1


def test_texts_in_a_table_of_their_own(spark):
    rows = spark.createDataFrame(_texts(1200, 1), "doc_id long, text string, toxic long")
    machine = toxicity.train(rows.select("doc_id", "toxic"), texts=rows.drop("toxic"))
    assert _right(spark, machine, _texts(400, 2)) >= 0.99


def test_nothing_to_learn_from(spark):
    machine = toxicity.train(spark.createDataFrame([], "doc_id long, text string, toxic long"))
    assert _right(spark, machine, [(1, "any words", 0), (2, None, 0)]) == 1


def test_odd_texts(spark, machine):
    rows = [(1, None), (2, ""), (3, " \n"), (4, "the " * 40000), (4, "a" * 50000), (None, "You snarkwit!"), (5, "漢字 é 🙂")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, score string")
    scores = [r.score for r in toxicity.score(docs, machine).collect()]
    assert [s >= 0.5 for s in scores] == [False] * 5 + [True, False]
    kept = toxicity.drop_toxic(docs, machine)
    assert kept.columns == docs.columns and kept.count() == 6
    assert toxicity.score(docs.limit(0), machine).count() == 0


def test_needs_both_labels(spark):
    with pytest.raises(ValueError, match="both labels"):
        toxicity.train(spark.createDataFrame([(1, "a", 0)], "doc_id long, text string, toxic long"))
