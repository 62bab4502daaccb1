from __future__ import annotations

import random

import pytest

from basketlens.operators import features
from basketlens.operators.enrich import enrich_lines
from basketlens.operators.features import FEATURE_COLUMNS, clean_feature_table, consumer_features, favourites_with_volume, join_features
from tests.fixtures import EDGE_FEATURES, edge_lines, edge_products


@pytest.fixture(scope="module")
def enriched(spark):
    return enrich_lines(edge_lines(spark), edge_products(spark))


def _rows(df):
    return {r["consumer_id"]: tuple(r[c] for c in FEATURE_COLUMNS[1:]) for r in df.collect()}


def test_edge_case_features(enriched):
    got = _rows(consumer_features(enriched, "2024-01-01"))
    assert got == EDGE_FEATURES


def test_signed_preferences_change_four_cells(enriched):
    got = _rows(consumer_features(enriched, "2024-01-01", returns_in_preferences=False))
    expected = {k: list(v) for k, v in EDGE_FEATURES.items()}
    expected["c1"][10] = "3"
    expected["c3"][10] = None
    expected["c6"][10] = "1"
    expected["c6"][12] = 0
    assert got == {k: tuple(v) for k, v in expected.items()}


def test_schema(enriched):
    df = consumer_features(enriched)
    assert df.columns == FEATURE_COLUMNS
    types = dict(df.dtypes)
    assert types["recency"] == "int"
    assert types["total_baskets"] == "bigint"
    assert types["total_items_purchased"] == "bigint"
    assert types["favourite_day_of_week"] == "int"
    assert types["prefer_theme"] == "int"


def test_clean_keeps_complete_consumers(enriched):
    cleaned = clean_feature_table(consumer_features(enriched))
    rows = {r["consumer_id"]: r for r in cleaned.collect()}
    assert sorted(rows) == ["c1", "c2", "c4", "c6"]
    assert rows["c2"]["total_refund_money"] == 0.0
    assert rows["c2"]["total_returned_items"] == 0


@pytest.mark.parametrize("returns", [True, False])
def test_favourites_among_many_categories(spark, returns):
    """150 metals and 150 store types, against a plain count in Python."""
    draw = random.Random(4)
    rows, weights = [], {}
    for i in range(3000):
        consumer, metal, store, quantity = f"c{i % 12}", str(draw.randrange(150)), f"type {draw.randrange(150)}", draw.choice([-2, 0, 1, 1, 3])
        rows.append((consumer, f"o{i}", "2023-05-01", quantity, 10.0, store, "p", metal, None))
        if (quantity != 0) if returns else (quantity > 0):
            of = weights.setdefault((consumer, "metal"), {})
            of[metal] = of.get(metal, 0) + abs(quantity)
        of = weights.setdefault((consumer, "store"), {})
        of[store] = of.get(store, 0) + abs(quantity)
    schema = "consumer_id string, order_id string, sellout_date string, quantity int, net_value_dkk double, store_type string, product_id string, metal string, theme string"
    found = consumer_features(spark.createDataFrame(rows, schema), returns_in_preferences=returns).collect()
    best = {key: min(of, key=lambda k: (-of[k], k)) for key, of in weights.items()}
    assert {(r.consumer_id, "metal"): r.favourite_metal for r in found} | {(r.consumer_id, "store"): r.favourite_store_type for r in found} == best


def test_busy_consumers_are_spread(enriched, monkeypatch):
    monkeypatch.setattr(features, "MANY_LINES", 2)
    busy = features.frequent_consumers(enriched)
    assert busy == ["c6", "c1"] or busy == ["c1", "c6"]
    for returns in (True, False):
        assert _rows(consumer_features(enriched, returns_in_preferences=returns, spread=busy)) == _rows(consumer_features(enriched, returns_in_preferences=returns))


def test_more_lines_mean_more_tasks(enriched, monkeypatch):
    assert features.tasks_for(enriched) is None
    monkeypatch.setattr(features, "LINES_PER_TASK", 1)
    known = enriched.where("consumer_id IS NOT NULL").count()
    tasks = features.tasks_for(enriched, 2)
    assert tasks == 2 * known
    found = consumer_features(enriched, tasks=tasks)
    assert found.rdd.getNumPartitions() == tasks and _rows(found) == EDGE_FEATURES


def test_clean_inside_the_aggregate_matches(enriched):
    fused = consumer_features(enriched, "2024-01-01", clean=True)
    separate = clean_feature_table(consumer_features(enriched, "2024-01-01"))
    assert fused.dtypes == separate.dtypes
    assert sorted(fused.collect()) == sorted(separate.collect())


def test_favourites_carry_their_units(enriched):
    got = {(r.consumer_id, r.feature): (r.value, r.quantity_volume) for r in favourites_with_volume(enriched).collect()}
    assert got["c1", "favourite_metal"] == ("1", 3)
    assert got["c2", "favourite_metal"] == ("10", 1)  # a tie with metal 3
    assert got["c8", "favourite_day_of_week"] == ("5", 0)
    assert ("c8", "favourite_metal") not in got
    place = {"favourite_day_of_week": 9, "favourite_metal": 10, "favourite_store_type": 11}
    expected = {(c, f): str(row[i]) for c, row in EDGE_FEATURES.items() for f, i in place.items() if row[i] is not None}
    assert {k: v[0] for k, v in got.items()} == expected


def test_further_feature_tables(spark):
    first = spark.createDataFrame([("a", 1), ("b", 2)], "consumer_id string, x int")
    second = spark.createDataFrame([("b", 3), (None, 4), ("c", None)], "consumer_id string, y int")
    assert sorted(map(tuple, join_features([first, second]).collect())) == [("a", 1, None), ("b", 2, 3), ("c", None, None)]
    assert join_features([first]).count() == 2
