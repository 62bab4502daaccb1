"""Hard negatives against a plain search through all rows."""

import math

import numpy as np

from basketlens.llm import negatives


def _brute(rows, anchors, n_positives, n_negatives, scale):
    def own(table):
        kept = {}
        for i, v, label in table:
            if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
                item = (label, [math.floor(scale * float(np.float32(x))) for x in v])
                kept[i] = min(kept.get(i, item), item)
        return kept

    kept, out = own(rows), []
    for a, (label, v) in own(anchors).items():
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, (other, w) in kept.items())
        for score, p, _ in [s for s in scored if s[2] == label and s[1] != a][:n_positives]:
            hard = [s for s in scored if s[2] != label and 80 * -score <= 100 * -s[0] <= 100 * -score][:n_negatives]
            out += [(a, p, rank, s[1], -score, -s[0]) for rank, s in enumerate(hard, 1)]
    return sorted(out)


SCHEMA = "vec_id long, embedding array<float>, label {}, score string"


def _table(spark, rows, label="int"):
    return spark.createDataFrame([(*r, "x") for r in rows], SCHEMA.format(label))


def test_negatives_equal_full_search(spark, monkeypatch):
    monkeypatch.setattr(negatives, "ROWS", 60)
    monkeypatch.setattr(negatives, "ANCHORS", 20)
    monkeypatch.setattr(negatives, "SCORES", 500)
    rng = np.random.default_rng(3)
    centre = rng.normal(size=8)
    rows = [(i, (centre + rng.normal(size=8) * 0.5).tolist(), int(rng.integers(0, 4))) for i in range(-20, 300)]
    rows += [(400 + i, rows[i % 7][1], i % 3) for i in range(40)]  # copies, so that scores tie
    rows += [(500, None, 1), (501, [1.0] * 8, None), (502, [float("nan")] * 8, 1), (503, [None] * 8, 1), (504, [2.0, 1.0], 1), (505, [], 2), (None, [1.0] * 8, 1)]
    rows += [(10, [0.5] * 8, 2), rows[12], (600, [-9.0] * 8, 9), (607, [-9.0] * 8, 9)]
    anchors = [r for r in rows if r[0] is None or r[0] % 5 == 0]
    found = negatives.mine(_table(spark, rows).repartition(4), _table(spark, anchors), positives=4, negatives=3, scale=16)
    expected = _brute(rows, anchors, 4, 3, 16)
    assert len(expected) > 200
    assert sorted(map(tuple, found.collect())) == expected


def test_labels_in_words_and_few_rows(spark):
    rows = [(1, [1.0, 0.0], "a"), (2, [1.0, 0.0], "a"), (3, [0.9, 5.0], "b"), (4, [1.1, 0.0], "b"), (5, [0.0, 0.0], "c"), (6, [0.0, 1.0], "c")]
    table = _table(spark, rows, "string")
    assert sorted(map(tuple, negatives.mine(table, table).collect())) == _brute(rows, rows, 5, 5, 256)


def test_empty_tables(spark):
    some, none = _table(spark, [(1, [1.0], 1), (2, [1.0], 1)]), _table(spark, [])
    for rows, anchors in ((none, none), (some, none), (none, some), (some, some)):
        assert negatives.mine(rows, anchors).collect() == []


def test_keys_sort_by_anchor_then_falling_score():
    keys = [(a, s, k, i) for a in (-5, 0, 7) for s in (9, 0, -3) for k in (False, True) for i in (-1, 4)]
    assert [negatives._unpack(k) for k in sorted(negatives._pack(*k) for k in reversed(keys))] == keys
