"""Packed sequences: every word once, nothing over its length, and little padding."""

import random

import numpy as np
import pytest

from basketlens.llm import packing


def test_best_fit_fills_and_shrinks():
    draw = np.random.default_rng(1)
    sizes = np.sort(np.minimum(draw.lognormal(5, 1, 5000).astype(int) + 1, 2048))[::-1]
    bins, offsets, lengths = packing.best_fit(sizes)
    used = np.bincount(bins, sizes)
    assert (used <= lengths).all() and set(lengths) <= set(packing.LENGTHS)
    assert sizes.sum() / lengths.sum() > 0.98
    for b in range(0, len(lengths), 50):
        own = np.flatnonzero(bins == b)
        assert offsets[own].tolist() == np.r_[0, np.cumsum(sizes[own])[:-1]].tolist()


@pytest.mark.parametrize(("sizes", "expected"), [([1], [256]), ([300], [512]), ([2048, 2048, 3], [256, 2048, 2048]), ([], [])])
def test_small_cases(sizes, expected):
    assert sorted(packing.best_fit(np.array(sizes, int))[2].tolist()) == expected


def _least_cost(sizes, cost):
    """The lowest cost of all ways to pack the sizes."""

    def go(left, used):
        if not left:
            return sum(cost(min(n for n in packing.LENGTHS if n >= words)) for words in used)
        size, *rest = left
        ways = [used[:i] + [words + size] + used[i + 1 :] for i, words in enumerate(used) if words + size <= max(packing.LENGTHS)]
        return min(go(rest, way) for way in [*ways, [*used, size]])

    return go(sizes, [])


def test_costs_next_to_the_least_of_all_packings():
    draw, cost, ratios = random.Random(6), packing.Cost(), []
    for _ in range(150):
        sizes = sorted((draw.randint(1, draw.choice([200, 900, 2048])) for _ in range(draw.randint(1, 7))), reverse=True)
        found = sum(map(cost, packing.best_fit(np.array(sizes))[2].tolist()))
        ratios.append(found / _least_cost(sizes, cost))
    assert min(ratios) > 0.999 and max(ratios) < 1.25 and np.mean(ratios) < 1.01


def test_costs_choose_between_lengths():
    draw = np.random.default_rng(7)
    sizes = np.sort(np.minimum(draw.lognormal(5, 1, 5000).astype(int) + 1, 2048))[::-1]
    shares = [np.bincount(np.searchsorted(packing.LENGTHS, packing.best_fit(sizes, cost=cost)[2]), minlength=4) for cost in (packing.Cost(), packing.Cost(500, 1e9))]
    assert (shares[0] > 50).all()  # each length has its use
    assert shares[1][3] > 0.95 * shares[1].sum()  # where sequences are dear and attention is free, long ones are best


def test_every_word_once(spark):
    draw = random.Random(2)
    texts = [" ".join(f"w{draw.randrange(99)}" for _ in range(draw.choice([1, 40, 300, 2048, 5000]))) for _ in range(120)]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(0, texts[0], "x"), (None, "no id é", None), (900, None, None), (901, " \n", None)]
    packed = packing.pack(spark.createDataFrame(rows, "doc_id long, text string, length string"))
    found = packed.collect()
    words = sorted(w for _, t, _ in rows if t for w in t.split())
    assert sorted(w for r in found for w in r.text.split()) == words
    mine = sorted((r for r in found if r.doc_id == 5), key=lambda r: r.piece)
    assert "".join(r.text for r in mine) == texts[5]
    whole = packing.sequences(packed).collect()
    assert sum(r.n_words for r in whole) == len(words) and all(r.n_words <= r.length for r in whole)
    assert all(len(r.text.split()) == r.n_words for r in whole)
    assert packing.pack(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_pieces_join_to_the_exact_text(spark):
    draw = random.Random(3)
    gaps = [" ", "  ", "\n", "\n\n    ", "\t", "\r\n", " \n"]
    texts = ["".join(f"{draw.choice(gaps)}é{draw.randrange(99)}" for _ in range(n)) + draw.choice(gaps) for n in (1, 7, 2047, 2048, 2049, 4096, 9000)]
    packed = packing.pack(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    rows = sorted(packed.collect(), key=lambda r: r.piece)
    assert ["".join(r.text for r in rows if r.doc_id == i) for i in range(len(texts))] == texts
    whole = {r.sequence_id: r.text for r in packing.sequences(packed).collect()}
    assert all(r.text in whole[r.sequence_id] for r in rows)
