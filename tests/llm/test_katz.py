"""Scores against a plain dictionary model, and the sum of all probabilities after a history."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from basketlens.llm import katz

DRAW = random.Random(4)
WORDS = [f"w{i}" for i in range(60)]


def _text(n):
    out = [DRAW.choice(WORDS)]
    for _ in range(n):  # words tend to follow their neighbour in the list
        out.append(WORDS[(WORDS.index(out[-1]) + DRAW.choice([1, 1, 1, 2, 7, DRAW.randrange(60)])) % 60])
    return " ".join(out)


def _steps(text):
    tokens = ["", *(text or "").lower().split(), ""]
    return list(zip(tokens, tokens[1:]))


@pytest.mark.parametrize("head, frequent", [(65_535, 1 << 18), (65_535, 30), (20, 30)])
def test_scores(spark, monkeypatch, head, frequent):
    monkeypatch.setattr(katz, "HEAD", head)
    monkeypatch.setattr(katz, "FREQUENT_PAIRS", frequent)
    train = [_text(DRAW.randrange(80)) for _ in range(150)] + [None, "", "W1 w2"]
    docs = spark.createDataFrame([(t,) for t in train], "text string")
    model = katz.train(docs)
    counts = Counter(w for t in train for w in [*(t or "").lower().split(), ""])
    total, kinds = sum(counts.values()), len(counts)
    fresh = [_text(50), _text(50), None, "unseen words é", "w1 " * 20000, train[0], train[0]]
    rows = katz.score(spark.createDataFrame(list(enumerate(fresh)), "doc_id long, text string"), model).collect()
    assert len(rows) == len(fresh)
    for row in rows:
        tokens = [*(fresh[row.doc_id] or "").split(), ""]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in tokens)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens), sum(counts[w] > 0 for w in tokens), total)
        assert row.base_score == pytest.approx(base)
        assert row.score < 0
    scores = {r.doc_id: r for r in rows}
    assert scores[5].score == pytest.approx(scores[6].score)
    assert all(scores[i].score > scores[i].base_score for i in (0, 1))
    pairs = Counter(p for t in train for p in _steps(t))
    factors = katz.discounts(Counter(pairs.values()))
    shares = {w: n / (total + 1) for w, n in counts.items()}
    backoff = {}
    for history in counts:
        after = {w: n for (h, w), n in pairs.items() if h == history}
        left = sum(n * (1 - factors[n]) for n in after.values() if n <= katz.DISCOUNTED) / counts[history]
        backoff[history] = max(left, 1e-12) / (1 - sum(shares[w] for w in after))

    def chance(history, word):
        if n := pairs[history, word]:
            return n * (factors[n] if n <= katz.DISCOUNTED else 1) / counts[history]
        return backoff.get(history, 1) * shares.get(word, 1 / (total + 1))

    for row in rows:  # however many words and pairs are known to all tasks
        assert row.score == pytest.approx(sum(math.log10(chance(*p)) for p in _steps(fresh[row.doc_id])))
    words = {r["id"]: (r["n"] / (total + 1), 10 ** r["weight"]) for r in model.words.collect()}
    gains = {r["pair"]: 10 ** r["gain"] for r in model.pairs.collect()}
    assert len(words) == kinds and len(gains) == len(pairs)
    ids = np.array(list(words))
    for history in ids:
        keys = katz.pair_keys(np.full(len(ids), history), ids).tolist()
        seen = sum(words[w][0] * gains.get(k, 1) for w, k in zip(ids.tolist(), keys))
        assert words[history][1] * (seen + 1 / (total + 1)) == pytest.approx(1, abs=1e-6)


def test_good_turing():
    found = katz.discounts({1: 1000, 2: 400, 3: 220, 4: 140, 5: 100, 6: 70})
    assert found[1] == pytest.approx((2 * 400 / 1000 - 6 * 70 / 1000) / (1 - 6 * 70 / 1000)) and (found[1:] < 1).all()
    assert (katz.discounts({})[1:] < 1).all()
