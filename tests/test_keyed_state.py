"""Only touched buckets are written, and the table is right whatever is repeated or resumed."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F

from basketlens.streaming.keyed_state import KeyedState, finished, numbered


def _add(old, new):
    return (old.unionByName(new) if old else new).groupBy("name").agg(F.sum("n").alias("n"))


def _rows(state, before=None):
    found = state.read(before)
    return {r.name: r.n for r in found.collect()} if found else {}


def test_batches_rewrite_only_their_buckets(spark, scratch_dir):
    root = os.path.join(scratch_dir, "counts")
    state, total = KeyedState(spark, root, "name", buckets=16), Counter()
    assert state.read() is None
    batches = [[f"k{i}" for i in range(200)], ["k1", "k1", "new"], [], ["k7"], ["k1"], [None]]
    for number, names in enumerate(batches):
        changes = spark.createDataFrame([(name, 1) for name in names], "name string, n long")
        before = dict(total)
        total.update(names)
        for _ in range(2):  # a batch executed again changes nothing
            state.update(changes, number, _add)
            assert _rows(state) == total and _rows(state, number) == before
        written = numbered(spark, os.path.join(state.root, f"version={number}"), "bucket")
        assert len(written) == (16 if number == 0 else len(state.buckets_of(changes))) <= max(16 * (number == 0), 2)
    # versions that no bucket needs are gone: of batch 1, k1 was replaced in batch 4
    assert len(numbered(spark, os.path.join(state.root, "version=0"), "bucket")) < 16
    resumed = KeyedState(spark, root, "name", buckets=5)
    assert resumed.buckets == 16 and _rows(resumed) == total
    resumed.update(spark.createDataFrame([("k3", 5)], "name string, n long"), len(batches), _add)
    assert _rows(resumed) == total + Counter(k3=5)
    kept = finished(spark, state.root, "version")
    assert kept[0] == 0 and kept[-1] == len(batches)
