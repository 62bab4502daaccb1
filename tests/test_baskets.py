"""Products bought together against a count of all pairs."""

import random
from collections import Counter
from itertools import combinations

from basketlens.operators import baskets


def test_pairs_equal_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(baskets, "BLOCK", 5)  # most baskets are cut into blocks
    draw = random.Random(6)
    rows = [(f"o{i}", f"p{draw.randrange(30)}") for i in range(40) for _ in range(draw.randrange(1, 25))]
    held = {}
    for order, product in rows:
        held.setdefault(order, set()).add(product)
    both = Counter(pair for products in held.values() for pair in combinations(sorted(products), 2))
    alone = Counter(p for products in held.values() for p in products)
    expected = sorted((a, b, n, alone[a], alone[b], round(n * len(held) / (alone[a] * alone[b]), 9)) for (a, b), n in both.items())
    table = spark.createDataFrame([*rows, (None, "p1"), ("o1", None)], "order_id string, product_id string")
    found = baskets.bought_together(table).collect()
    assert sorted((*r[:5], round(r[5], 9)) for r in found) == expected
    assert baskets.bought_together(table.limit(0)).count() == 0


def test_one_huge_basket_is_many_keys(spark):
    table = spark.range(3000).selectExpr("'o' as order_id", "cast(id as string) as product_id")
    assert baskets.bought_together(table).selectExpr("count(*)", "sum(baskets_both)", "max(lift)").first()[:] == (4_498_500, 4_498_500, 1.0)
