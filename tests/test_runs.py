"""Stored runs: scoring without refitting, missing steps, sweeps, and segments over time."""

import json
import posixpath

import pytest
from pyspark.sql import functions as F

from basketlens.plans import runs
from basketlens.plans.features import feature_dataset


@pytest.fixture(scope="module")
def trained(spark, sf001):
    store = runs.default_store(spark)
    path = posixpath.join(store.root, "features")
    features = feature_dataset(spark, sf001, path)
    return store, runs.run_training(spark, features, store=store), path


def _labels(table, label):
    return {r["consumer_id"]: r[label] for r in table.select("consumer_id", label).collect()}


def test_scoring_the_training_table_returns_its_labels(spark, trained, scratch_dir):
    store, run, path = trained
    scored = runs.batch_score(spark, store, run.experiment, run.run_id, path, scratch_dir + "/scored")
    labels = _labels(run.labels, "cluster")
    assert _labels(scored, "clustered_cluster") == labels and set(labels.values()) == {0, 1, 2}
    features = spark.read.parquet(path)
    assert sorted(scored.select(features.columns).collect()) == sorted(features.collect())
    few = features.where(F.col("consumer_id").isin(sorted(labels)[:5]))
    alone = runs.score_table(spark, few, store, run.experiment, run.run_id)
    assert sorted(alone.collect()) == sorted(scored.join(few.select("consumer_id"), "consumer_id", "left_semi").select(alone.columns).collect())


def test_a_run_without_one_of_its_steps_is_refused(spark, trained):
    store, run, _ = trained
    config = store.load_config(run.experiment, run.run_id)
    config["stage_count"] += 1
    path = posixpath.join(store.run_dir(run.experiment, "incomplete"))
    run.fit.pipeline_model().write().save(posixpath.join(path, "pipeline"))
    spark.createDataFrame([(json.dumps(config),)], "value string").write.text(posixpath.join(path, "config"))
    with pytest.raises(runs.MissingRunStepError):
        store.load_pipeline(run.experiment, "incomplete")
