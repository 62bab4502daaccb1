"""Codes of vectors against k-means that measures every distance."""

import math

import numpy as np
import pytest

from basketlens.llm import vector_codes
from basketlens.llm.vector_codes import compress, digest_text


def _brute(rows, parts, entries, rounds, scale):
    """Whole-number k-means in plain Python numbers; ``rows`` are (id, vector)."""
    kept = [(i, [math.floor(scale * float(np.float32(x))) for x in v]) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort()
    width = max(len(v) for _, v in kept)
    kept = [(i, v + [0] * (width - len(v))) for i, v in kept]
    cuts = [width * p // parts for p in range(parts + 1)]
    books = [[v[a:b] for _, v in kept[:entries]] for a, b in zip(cuts, cuts[1:])]

    def assign():
        found = []
        for i, v in kept:
            best = [min((sum((x - y) ** 2 for x, y in zip(v[cuts[p] : cuts[p + 1]], e)), j) for j, e in enumerate(books[p])) for p in range(parts)]
            found.append((i, bytes(j for _, j in best), sum(d for d, _ in best)))
        return found

    for _ in range(rounds):
        codes = assign()
        for p in range(parts):
            for j in range(len(books[p])):
                own = [v[cuts[p] : cuts[p + 1]] for (_, v), (_, c, _) in zip(kept, codes) if c[p] == j]
                if own:
                    books[p][j] = [sum(xs) // len(own) for xs in zip(*own)]
    return sorted(assign()), ",".join(str(x) for book in books for e in book for x in e)


@pytest.mark.parametrize("entries, rounds", [(24, 5), (3, 2), (256, 1)])
def test_codes_equal_full_search(spark, entries, rounds):
    rng = np.random.default_rng(entries)
    centres = rng.normal(size=(12, 10))
    vectors = (centres[rng.integers(0, 12, 300)] + rng.normal(size=(300, 10)) * 0.3).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(1000 + i, v) for i, (_, v) in enumerate(rows[:40])]  # repeated vectors
    rows += [(2000, None), (2001, [1.0, None]), (2002, [float("nan")] * 10), (2003, [float("-inf")] * 10), (2004, [0.5]), (2005, []), (7, rows[7][1])]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<float>, code string").repartition(5)
    found, books = compress(table, parts=4, entries=entries, rounds=rounds, scale=16)
    got = sorted((r.row.vec_id, bytes(r.code), r.error) for r in found.collect())
    expected, text = _brute(rows, 4, entries, rounds, 16)
    assert got == expected
    assert digest_text(books) == text
    assert found.first()["row"]["code"] == "x"


def test_many_entries_are_skipped(spark):
    """Later rounds measure few distances, which is what the bounds are for."""
    rng = np.random.default_rng(1)
    entries = rng.normal(size=(64, 4)) * 1000 // 1
    x = entries[rng.integers(0, 64, 500)] + rng.integers(-20, 20, (500, 4))
    near, bounds, *_ = vector_codes._measured(x, entries, 8)
    *_, needed = vector_codes._nearest_again(x, entries + 1, np.full(64, 2.0), near, bounds)
    assert (needed == 1).mean() > 0.9


def test_codes_stand_for_similar_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(20, 8))[rng.integers(0, 20, 400)] + rng.normal(size=(400, 8)) * 0.01).astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id int, embedding array<float>")
    found, books = compress(table, parts=2, entries=64)
    rows = found.collect()
    codes = np.array([list(r["code"]) for r in rows])
    assert np.abs(books.approximate(codes) - vectors[[r["row"]["vec_id"] for r in rows]]).max() < 0.1


def test_huge_components_and_empty_table(spark):
    rows = [(1, [1e30, 0.0]), (2, [-1e30, 0.0]), (None, [0.0, 1.0])]
    found, _ = compress(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), parts=1)
    assert sorted(r.error for r in found.collect()) == [0, 0, 0]
    found, books = compress(spark.createDataFrame([], "vec_id long, embedding array<double>"))
    assert found.collect() == [] and digest_text(books) == ""
