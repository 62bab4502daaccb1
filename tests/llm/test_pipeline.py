"""The stages in a row on the odd tables, each judged by what it takes and returns."""

import os

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_stages(spark, odd_dir, scratch_dir):
    docs = spark.read.parquet(os.path.join(odd_dir, "documents.parquet"))
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        path = os.path.join(scratch_dir, name)
        stage(spark, docs, odd_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        assert docs.columns == columns, name
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] == counts[3] > 0 < counts[4]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, odd_dir).collect()
    assert sum(r.n_words for r in packed) == sum(len(r.text.split()) for r in docs.collect() if r.text)
