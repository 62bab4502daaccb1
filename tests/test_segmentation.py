from __future__ import annotations

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketlens.plans.segmentation import correlation_matrix
from basketlens.operators import preprocessing
from basketlens.operators.pipeline import fit_preprocessing, fit_segmentation, make_spec


def test_standard_scale_fixture(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, c double")
    step = preprocessing.fit_standard_scaler(df, ["a", "c"])
    rows = step.transformer.transform(df).orderBy("a").collect()
    assert [r["a"] for r in rows] == pytest.approx([-1.224745, 0.0, 1.224745], abs=1e-6)
    assert [r["c"] for r in rows] == [0.0, 0.0, 0.0]


def test_pca_fixture(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 3.0)], "a double, b double")
    step = preprocessing.fit_pca(df, ["a", "b"], 1)
    scores = sorted(r["pca0"] for r in step.transformer.transform(df).collect())
    assert scores == pytest.approx([-1.414214, 0.0, 1.414214], abs=1e-6)
    assert step.learnt["explained_variance_ratio"][0] == pytest.approx(1.0)
    assert step.learnt["components"][0] == pytest.approx([0.707107, 0.707107], abs=1e-6)


def test_pca_matches_numpy(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(400, 4)) @ rng.normal(size=(4, 4))
    df = spark.createDataFrame([tuple(map(float, r)) for r in x], "a double, b double, c double, d double")
    step = preprocessing.fit_pca(df, ["a", "b", "c", "d"], 4)
    values, vectors = np.linalg.eigh(np.cov(x, rowvar=False, bias=True))
    order = np.argsort(values)[::-1]
    assert step.learnt["eigenvalues"] == pytest.approx(values[order].tolist(), rel=1e-9)
    for got, want in zip(step.learnt["components"], vectors[:, order].T):
        want = want if want[np.argmax(np.abs(want))] > 0 else -want
        assert got == pytest.approx(want.tolist(), abs=1e-9)


def test_one_hot_fails_on_unknown_value(spark):
    df = spark.createDataFrame([("1",), ("99",)], "favourite_metal string")
    step = preprocessing.fit_one_hot(df, {"favourite_metal": ["0", "1"]})
    with pytest.raises(Exception, match="unknown category"):
        step.transformer.transform(df).collect()


def test_one_hot_auto_learns_sorted_categories_with_null_last(spark):
    df = spark.createDataFrame([("3",), ("10",), (None,)], "m string")
    step = preprocessing.fit_one_hot(df, {"m": []}, naming="raw")
    assert step.learnt["categories"]["m"] == ["10", "3", None]
    assert step.output_columns == ["m_10", "m_3", "m_nan"]


def _points(spark, rows):
    return spark.createDataFrame(
        [(f"p{i}", float(x), int(lab)) for i, (x, lab) in enumerate(rows)], "consumer_id string, x double, cluster int"
    )


def _brute_silhouette(x, labels):
    n = len(x)
    ks = sorted(set(labels))
    if not 2 <= len(ks) <= n - 1:
        return None
    total = 0.0
    for i in range(n):
        own = [j for j in range(n) if labels[j] == labels[i] and j != i]
        if not own:
            continue
        a = sum(math.dist(x[i], x[j]) for j in own) / len(own)
        b = min(
            sum(math.dist(x[i], x[j]) for j in range(n) if labels[j] == k) / labels.count(k)
            for k in ks if k != labels[i]
        )
        m = max(a, b)
        total += (b - a) / m if m > 0 else 0.0
    return total / n


def test_saved_pipeline_scores_identically(spark, scratch_dir):
    from pyspark.ml import PipelineModel

    rng = np.random.default_rng(9)
    metals, stores = preprocessing.METALS, preprocessing.STORE_TYPES
    rows = []
    for i in range(150):
        rows.append((
            f"c{i}", int(rng.integers(0, 400)), int(rng.integers(1, 5)), float(rng.gamma(2, 500)), 0.0,
            float(rng.gamma(2, 500)), float(rng.gamma(2, 300)), int(rng.integers(1, 6)), int(rng.integers(1, 4)),
            -int(rng.integers(0, 2)), int(rng.integers(0, 7)), metals[int(rng.integers(0, 16))],
            stores[int(rng.integers(0, 3))], int(rng.integers(0, 2)),
        ))
    schema = (
        "consumer_id string, recency int, total_baskets bigint, total_spend_money double, total_refund_money double, "
        "total_net_revenue double, average_basket_spend double, total_items_purchased bigint, "
        "total_distinct_items_purchased bigint, total_returned_items bigint, favourite_day_of_week int, "
        "favourite_metal string, favourite_store_type string, prefer_theme int"
    )
    features = spark.createDataFrame(rows, schema)
    fit, design = fit_segmentation(features, make_spec())
    assert design.columns[:6] == ["consumer_id", "pca0", "pca1", "pca2", "pca3", "pca4"]
    assert len(fit.design_columns) == 26
    model = fit.pipeline_model()
    path = f"{scratch_dir}/pipeline"
    model.save(path)
    before = sorted(model.transform(features).select("consumer_id", "cluster").collect())
    after = sorted(PipelineModel.load(path).transform(features).select("consumer_id", "cluster").collect())
    assert before == after


def test_unknown_parameter_fails():
    with pytest.raises(ValueError):
        make_spec({"n_cluster": 3})
    with pytest.raises(ValueError):
        make_spec(base={"model": "dbscan", "steps": {}, "params": {}})


def test_correlation_is_null_for_constant_columns(spark):
    rows = [(float(i), float(i * i), 3.0) for i in range(6)]
    found = {(r.column_a, r.column_b): r["corr"] for r in correlation_matrix(spark.createDataFrame(rows, "a double, b double, c double"), ["a", "b", "c"]).collect()}
    assert abs(found["a", "b"] - np.corrcoef([r[0] for r in rows], [r[1] for r in rows])[0, 1]) < 1e-12
    assert found["a", "a"] == 1.0
    assert [v for k, v in found.items() if "c" in k] == [None] * 5
