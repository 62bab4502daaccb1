"""Key checks, inferred column types and correlations on small tables."""

import numpy as np
import pytest

from basketlens.operators.profiling import key_uniqueness
from basketlens.plans.segmentation import correlation_matrix
from basketlens.sources.feeds import with_types


def test_key_uniqueness(spark):
    rows = [("a", 1), ("a", 1), ("b", None), ("b", None), ("c", 1), ("c", None), ("d", 1)]
    df = spark.createDataFrame(rows, "k string, v int")
    assert tuple(key_uniqueness(df, "k", "t").first()) == ("t", 7, 4, 3, 1)
    assert tuple(key_uniqueness(df.where("false"), "k", "t").first()) == ("t", 0, 0, 0, 0)


def test_types_are_inferred_but_for_chosen_ones(spark):
    df = spark.createDataFrame([("01", "01", "x", None, "1.5"), ("1", None, "2", None, "2")], "a string, b string, c string, d string, e string")
    typed = with_types(df, df.columns, {"a": "string"})
    assert dict(typed.dtypes) == {"a": "string", "b": "int", "c": "string", "d": "string", "e": "double"}
    assert [tuple(r) for r in typed.collect()] == [("01", 1, "x", None, 1.5), ("1", None, "2", None, 2.0)]
    with pytest.raises(Exception, match="c is no int: x"):
        with_types(df, df.columns, {"c": "int"}).collect()


def test_correlations_match_numpy(spark):
    data = np.random.default_rng(1).normal(size=(50, 3))
    df = spark.createDataFrame([(*map(float, r), 7.0) for r in data], "a double, b double, c double, d double")
    got = {(r.column_a, r.column_b): r.corr for r in correlation_matrix(df, ["a", "b", "c", "d"], once=True).collect()}
    assert list(got) == [("b", "a"), ("c", "a"), ("c", "b"), ("d", "a"), ("d", "b"), ("d", "c")]
    assert got["c", "a"] == pytest.approx(np.corrcoef(data.T)[2, 0]) and got["d", "a"] is None
