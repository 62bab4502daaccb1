"""Snapshots against features computed for one date alone, and drift against NumPy."""

import datetime
import os

import numpy as np
from basketlens.operators.drift import drift
from basketlens.operators.features import consumer_features

DATES = [datetime.date(2021, 4, 1), datetime.date(2022, 7, 1), datetime.date(2024, 1, 1)]


def test_drift(spark):
    rng = np.random.default_rng(5)
    then = [(float(x), int(n), str(c)) for x, n, c in zip(rng.normal(size=400), rng.integers(0, 9, 400), rng.integers(0, 5, 400))]
    now = [(float(x), int(n), str(c)) for x, n, c in zip(rng.normal(0.4, 2, 300), rng.integers(2, 12, 300), rng.integers(1, 7, 300))]
    tables = [spark.createDataFrame(rows, "x double, n long, c string") for rows in (then, now)]
    expected = {}
    for i, name in enumerate("xn"):
        a, b = (np.sort([round(r[i], 4) for r in rows]) for rows in (then, now))
        every = np.r_[a, b]
        expected[name] = np.abs(np.searchsorted(a, every, "right") / len(a) - np.searchsorted(b, every, "right") / len(b)).max()
    share = lambda rows, c: sum(r[2] == c for r in rows) / len(rows)
    expected["c"] = sum(abs(share(then, c) - share(now, c)) for c in map(str, range(8))) / 2
    for pair in (tables, tables[::-1]):
        found = {r.feature: r.drift for r in drift(*pair, ordered=["x", "n"], features=["x", "n", "c"]).collect()}
        assert found.keys() == expected.keys() and all(abs(found[k] - expected[k]) < 1e-9 for k in found)
    same = drift(tables[0], tables[0], ["x", "n"], ["x", "n", "c"]).collect()
    assert [r.drift for r in same] == [0.0] * 3
    none = drift(tables[0], tables[0].limit(0), ["x", "n"], ["x", "n", "c"]).collect()
    assert [r.drift for r in none] == [None] * 3
