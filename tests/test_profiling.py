from __future__ import annotations

import itertools
import random

import pytest

from basketlens.operators.profiling import approx_quantiles, date_validity, kendall_tau_b, pearson


def _brute_tau(rows):
    rows = [r for r in rows if r[0] is not None and r[1] is not None]
    n = len(rows)
    s = tx = ty = 0
    for a, b in itertools.combinations(rows, 2):
        dx = (a[0] > b[0]) - (a[0] < b[0])
        dy = (a[1] > b[1]) - (a[1] < b[1])
        s += dx * dy
        tx += dx == 0
        ty += dy == 0
    n0 = n * (n - 1) / 2
    d = (n0 - tx) * (n0 - ty)
    return n, (s / d**0.5 if d > 0 else None)


def test_kendall_fixture(spark):
    df = spark.createDataFrame([(1, 1.0), (1, 2.0), (2, 2.0), (3, 1.0), (3, 3.0)], "q int, v double")
    assert kendall_tau_b(df, "q", "v").first()["kendall_tau_b"] == pytest.approx(0.25)


@pytest.mark.parametrize("seed", range(4))
def test_kendall_matches_brute_force(spark, seed):
    rnd = random.Random(seed)
    rows = [
        (rnd.choice([None, -2, -1, 0, 1, 1, 2, 3, 5, 150]), rnd.choice([None] + [float(x) for x in range(-5, 6)]))
        for _ in range(rnd.randint(0, 150))
    ]
    got = kendall_tau_b(spark.createDataFrame(rows, "q int, v double"), "q", "v").first()
    n, tau = _brute_tau(rows)
    assert got["n"] == n
    assert (got["kendall_tau_b"] is None and tau is None) or got["kendall_tau_b"] == pytest.approx(tau, abs=1e-12)


@pytest.mark.parametrize("ranges", [2, 7, 1000])
def test_kendall_over_value_ranges(spark, ranges):
    rnd = random.Random(ranges)
    rows = [(x, x * rnd.choice([0.5, 1.0, 1.0]) + rnd.choice([0.0, -0.0, rnd.gauss(0, 40)])) for x in (rnd.gauss(0, 30) for _ in range(400))]
    rows += rows[:50] + [(float("-inf"), 1.0), (float("inf"), float("inf")), (0.0, 0.0), (-0.0, 3.0)]
    got = kendall_tau_b(spark.createDataFrame(rows, "q double, v double"), "q", "v", ranges).first()
    assert got["kendall_tau_b"] == pytest.approx(_brute_tau(rows)[1], abs=1e-12)


def test_constant_columns_give_null_not_error(spark):
    df = spark.createDataFrame([(1, 1.0), (1, 2.0), (1, 3.0)], "q int, v double")
    assert pearson(df, "q", "v").first()["pearson"] is None
    assert kendall_tau_b(df, "q", "v").first()["kendall_tau_b"] is None


def test_date_validity_fixture(spark):
    df = spark.createDataFrame([("2023-12-04",), ("2023-02-30",), ("2023-1-5",), (None,)], "sellout_date string")
    got = {r[0]: r[1] for r in date_validity(df).collect()}
    assert got == {True: 1, None: 3}


def test_approx_quartiles_within_rank_error(spark):
    rnd = random.Random(7)
    values = [rnd.gauss(0, 1) for _ in range(20000)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    probs = [0.01, 0.25, 0.5, 0.75, 0.99]
    got = {r["p"]: r["value"] for r in approx_quantiles(df, ["x"], probs).collect()}
    n = len(values)
    ordered = sorted(values)
    for p in probs:
        smaller = sum(1 for v in ordered if v < got[p])
        at_most = sum(1 for v in ordered if v <= got[p])
        assert smaller <= (p + 0.001) * n and at_most >= (p - 0.001) * n
