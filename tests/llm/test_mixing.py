"""Mixes against targets worked out source by source, and the laws of entropy balancing."""

import math
import random

import pytest

from basketlens.llm import mixing

SCHEMA = "doc_id long, source string, size long, target string"


def _targets(sizes):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    full, total = set(), sum(sizes.values())
    while True:
        left = total - sum(3 * sizes[s] for s in full)
        open_weight = sum(weight[s] for s in names if s not in full)
        found = {s: 3 * sizes[s] if s in full else left * weight[s] / open_weight for s in names}
        over = {s for s in names if found[s] > 3 * sizes[s]}
        if not over:
            return found
        full |= over


def _docs(counts, seed=1):
    draw = random.Random(seed)
    return [(i, s, int(draw.lognormvariate(5, 1)) + 1, "x") for i, s in enumerate(s for s, n in counts.items() for _ in range(n))]


def _mix(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    return mixing.copies(docs, "size", "source", "doc_id").select("row.doc_id", "row.source", "size", "source_size", "target", "copies").collect()


@pytest.mark.parametrize("counts", [{"hot": 4000, "a": 300, "b": 30, "ü": 200, None: 100}, {"a": 5, "b": 5000, "c": 900}, {"only": 50}])
def test_sources_meet_their_targets(spark, counts):
    rows = _docs(counts)
    found = _mix(spark, rows)
    assert len(found) == len(rows) and all(0 <= r.copies <= 3 for r in found)
    sizes = {s: sum(r[2] for r in rows if r[1] == s) for s in counts}
    for source, target in _targets(sizes).items():
        own = [r for r in found if r.source == source]
        assert own[0].target == pytest.approx(target) and own[0].source_size == sizes[source]
        assert sum(r.copies * r.size for r in own) == pytest.approx(target, rel=0.02)
    assert sorted(map(str, found)) == sorted(map(str, _mix(spark, rows[::-1])))


def test_rates_are_tilted_exponentially(spark):
    counts = [("down", s, 10) for s in range(1, 200)] + [("up", s, 10) for s in range(1, 200)]
    total = sum(s * n for _, s, n in counts[:199])
    goals = spark.createDataFrame([("down", total * 0.3), ("up", total * 1.7)], "source string, target double")
    found = dict(map(tuple, mixing.tilts(spark.createDataFrame(counts, "source string, size long, n long"), goals).collect()))
    for source, share in (("down", 0.3), ("up", 1.7)):
        assert sum(s * n * min(3, math.exp(found[source] * s)) for k, s, n in counts if k == source) == pytest.approx(share * total, rel=1e-5)


def test_odd_rows(spark):
    rows = [(1, "a", 0, None), (None, None, 5, None), (2, "a", 7, None), (2, "a", 7, None), (3, "zero", 0, None)]
    found = _mix(spark, rows)
    assert len(found) == 5 and {r.copies for r in found if r.size == 0} == {1}
    assert _mix(spark, []) == []


def test_words(spark):
    texts = [(None,), ("",), (" \t\n",), ("a b\x0bc\n\nd ",), ("é ü 漢字",)]
    assert [r[0] for r in spark.createDataFrame(texts, "t string").select(mixing.n_words("t")).collect()] == [0, 0, 0, 4, 2]
