"""Language models on held-out sentences, and the laws of their probabilities."""

import random

import numpy as np
import pandas as pd

from basketlens.llm import language

# Vocabularies from which the test makes up sentences.
WORDS = {
    "en": "the house stands near old water and nobody knows which way through this green valley leads home".split(),
    "de": "das haus steht nahe beim alten wasser und niemand weiß welcher weg durch dieses grüne tal nach hause führt".split(),
    "fr": "la maison est près de la vieille eau et personne ne sait quel chemin à travers cette vallée verte mène chez nous".split(),
}


def _docs(n, seed):
    draw = random.Random(seed)
    return [(i, " ".join(draw.choices(WORDS[lang], k=draw.randint(5, 60))), lang) for i in range(n) for lang in [draw.choice("en de fr".split())]]


def test_held_out_sentences_and_odd_texts(spark):
    models = language.train(spark.createDataFrame([*_docs(900, 1), (1, None, "en"), (2, "x", None)], "doc_id long, text string, lang string"))
    fresh = _docs(300, 2)
    odd = [(1000, None, None), (1001, " 12 + 7 \n", None), (1002, "漢字仮名交じり文の長い文章", None), (1003, "Das Haus! " * 9000, "de"), (None, "the house", "en")]
    rows = language.identify(spark.createDataFrame(fresh + odd, "doc_id long, text string, lang string"), models).collect()
    found = {r.doc_id: r for r in rows}
    assert len(rows) == 305
    assert sum(found[i].lang_pred == lang for i, _, lang in fresh) >= 298
    assert all(0 <= r.score <= 1 for r in rows)
    assert [found[i].lang_pred for i in (1000, 1001)] == ["und", "und"] and found[1000].score == 0
    assert found[1002].lang_pred in WORDS and not found[1002].accepted
    assert (found[1003].lang_pred, found[None].lang_pred) == ("de", "en")
    assert sum(found[i].accepted for i, *_ in fresh) >= 285


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "the house", None), (2, None, "en")], "doc_id long, text string, lang string")
    models = language.train(docs)
    assert [tuple(r) for r in language.identify(docs, models).orderBy("doc_id").collect()] == [(i, "und", 0.0, None, False) for i in (1, 2)]
    assert language.identify(docs.limit(0), language.train(docs.limit(0))).count() == 0


def test_probabilities_sum_to_one():
    grams = np.concatenate([language._grams(t) for _, t, _ in _docs(30, 3)])
    different, n = np.unique(grams, return_counts=True)
    models = language._fit(pd.DataFrame({"lang": "xx", "gram": different.view(np.int64), "n": n}))
    for history in (different[::97] >> np.uint64(16)).tolist() + [0x123456789ABC]:
        total = models.chances((np.uint64(history) << np.uint64(16)) + np.arange(0x10000, dtype=np.uint64)).sum()
        assert abs(total - 1) < 1e-6
