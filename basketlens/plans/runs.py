"""Training runs, batch scoring, k sweeps and run comparison.

A run is stored under ``<root>/experiments/<experiment>/runs/<run_id>/``:

* ``pipeline/`` - the fitted ``PipelineModel`` (every preprocessing step and the
  nearest-centroid assignment as projections), saved with Spark ML persistence;
* ``config/``   - one JSON document: specification, step order, columns,
  categories, moments, components, centroids and the stage count.

Every run appends one row to ``<root>/run_table`` (Parquet, partitioned by
experiment): run_id, n_clusters, inertia, silhouette_score, parameters.
``root`` defaults to a fresh folder below the shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
import json
import posixpath
import uuid
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.operators import clustering, segments
from basketlens.operators.features import FEATURE_COLUMNS, PROFILE_FEATURES
from basketlens.operators.pipeline import FittedSegmentation, fit_preprocessing, fit_segmentation, make_spec
from basketlens.plans.features import feature_dataset
from basketlens.session import checkpoint, work_path
from basketlens.sources.tables import load_from_parquet, save_to_parquet

DEFAULT_EXPERIMENT = "shopper_segments"
SCORE_PREFIX = "clustered_"
RUN_TABLE_SCHEMA = (
    "experiment STRING, run_id STRING, n_clusters INT, inertia DOUBLE, silhouette_score DOUBLE, "
    "model_path STRING, params MAP<STRING, STRING>, created_at TIMESTAMP"
)
SWEEP_KS = (2, 3, 4, 5, 6, 7, 8, 9, 10, 3, 5)


class MissingRunStepError(RuntimeError):
    """A stored run lacks a step its configuration lists."""


@dataclass
class RunStore:
    spark: SparkSession
    root: str

    def run_dir(self, experiment: str, run_id: str) -> str:
        return posixpath.join(self.root, "experiments", experiment, "runs", run_id)

    @property
    def run_table_path(self) -> str:
        return posixpath.join(self.root, "run_table")

    def save_run(self, fit: FittedSegmentation, experiment: str, run_id: str, inertia: float,
                 silhouette: float | None) -> str:
        path = self.run_dir(experiment, run_id)
        fit.pipeline_model().write().overwrite().save(posixpath.join(path, "pipeline"))
        config = json.dumps(fit.config())
        self.spark.createDataFrame([(config,)], "value STRING").coalesce(1).write.mode("overwrite").text(
            posixpath.join(path, "config")
        )
        params = {k: str(v) for k, v in fit.spec["params"].items()}
        row = [(experiment, run_id, int(fit.spec["params"]["n_clusters"]), float(inertia),
                None if silhouette is None else float(silhouette), path, params,
                dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))]
        self.spark.createDataFrame(row, RUN_TABLE_SCHEMA).write.mode("append").partitionBy("experiment").parquet(
            self.run_table_path
        )
        return path

    def load_config(self, experiment: str, run_id: str) -> dict:
        text = self.spark.read.text(posixpath.join(self.run_dir(experiment, run_id), "config")).first()
        if text is None:
            raise MissingRunStepError(f"run {run_id}: configuration is missing")
        return json.loads(text["value"])

    def load_pipeline(self, experiment: str, run_id: str) -> tuple[PipelineModel, dict]:
        """Restore a run; fails if any configured step is missing."""
        config = self.load_config(experiment, run_id)
        model = PipelineModel.load(posixpath.join(self.run_dir(experiment, run_id), "pipeline"))
        if len(model.stages) != int(config["stage_count"]):
            raise MissingRunStepError(
                f"run {run_id}: {len(model.stages)} stages stored, configuration lists {config['stage_count']}"
            )
        return model, config

    def runs(self, experiment: str | None = None) -> DataFrame:
        table = self.spark.read.schema(RUN_TABLE_SCHEMA).parquet(self.run_table_path)
        if experiment is not None:
            table = table.where(F.col("experiment") == experiment)
        return table


def default_store(spark: SparkSession, root: str | None = None) -> RunStore:
    return RunStore(spark, root or work_path(spark, "segmentation"))


def _new_run_id() -> str:
    return uuid.uuid4().hex


def _labels(fit: FittedSegmentation, design: DataFrame, label_col: str = "cluster") -> DataFrame:
    return clustering.assign(design, fit.centroids, fit.design_columns, label_col)


@dataclass
class TrainingRun:
    run_id: str
    experiment: str
    path: str
    inertia: float
    silhouette: float | None
    labels: DataFrame
    fit: FittedSegmentation


def run_training(
    spark: SparkSession,
    features: DataFrame,
    overrides: dict | None = None,
    experiment: str = DEFAULT_EXPERIMENT,
    store: RunStore | None = None,
    silhouette_sample: int | None = None,
) -> TrainingRun:
    """Fit preprocessing and k-means on a feature table, evaluate, store and record the run.

    With ``silhouette_sample`` the silhouette is estimated from that many rows.
    """
    spec = make_spec(overrides)
    store = store or default_store(spark)
    prep = fit_preprocessing(features, spec)
    design = checkpoint(clustering.stable_order(prep.design(features), prep.key))
    held = design.cache()
    try:
        fit, _ = fit_segmentation(features, spec, design=design, preprocessing=prep)
    finally:
        held.unpersist()
    labelled = _labels(fit, design)
    inertia_value = clustering.inertia(labelled, fit.design_columns, "cluster").first()["inertia"]
    sil = clustering.silhouette_many(labelled, fit.design_columns, ["cluster"], fit.preprocessing.key, silhouette_sample)[0]["silhouette"]
    run_id = _new_run_id()
    path = store.save_run(fit, experiment, run_id, inertia_value, sil)
    return TrainingRun(run_id, experiment, path, inertia_value, sil,
                       labelled.select(fit.preprocessing.key, "cluster"), fit)


def score_table(spark: SparkSession, features: DataFrame, store: RunStore, experiment: str, run_id: str) -> DataFrame:
    """Label a feature table with a stored run, without refitting.

    Output: the key, the input features unchanged, the design columns prefixed
    ``clustered_`` and ``clustered_cluster``.  The original features ride through the
    stored projections as copies, so no join back to the input is needed.
    """
    model, config = store.load_pipeline(experiment, run_id)
    key = config["spec"].get("key", "consumer_id")
    design = config["design_columns"]
    originals = [c for c in features.columns if c != key]
    carried = features.select(key, *[F.col(c).alias(f"__in_{c}") for c in originals], *originals)
    scored = model.transform(carried)
    return scored.select(
        key,
        *[F.col(f"__in_{c}").alias(c) for c in originals],
        *[F.col(c).cast("double").alias(f"{SCORE_PREFIX}{c}") for c in design],
        F.col("cluster").cast("int").alias(f"{SCORE_PREFIX}cluster"),
    )


def batch_score(spark: SparkSession, store: RunStore, experiment: str, run_id: str,
                input_path: str, output_path: str) -> DataFrame:
    """Parquet to Parquet scoring job; returns the written table."""
    scored = score_table(spark, load_from_parquet(spark, input_path), store, experiment, run_id)
    save_to_parquet(scored, output_path, compression="snappy")
    return spark.read.parquet(output_path)


# ---------------------------------------------------------------- registered jobs


def _feature_path(spark: SparkSession, store: RunStore, data_dir: str) -> str:
    path = posixpath.join(store.root, "features")
    feature_dataset(spark, data_dir, output_path=path)
    return path


def train_segments(spark: SparkSession, data_dir: str, overrides: dict | None = None,
                   experiment: str = DEFAULT_EXPERIMENT, root: str | None = None) -> DataFrame:
    """Training job: labels per consumer of a stored, recorded k-means run (k = 3, seed 42)."""
    store = default_store(spark, root)
    features = load_from_parquet(spark, _feature_path(spark, store, data_dir))
    return run_training(spark, features, overrides, experiment, store).labels


def score_segments(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Batch scoring job: train a run, then restore it and score the feature table."""
    store = default_store(spark, root)
    feature_path = _feature_path(spark, store, data_dir)
    run = run_training(spark, load_from_parquet(spark, feature_path), None, DEFAULT_EXPERIMENT, store)
    out = posixpath.join(store.root, "scored", run.run_id)
    return batch_score(spark, store, DEFAULT_EXPERIMENT, run.run_id, feature_path, out).select(
        *FEATURE_COLUMNS,
        *[f"{SCORE_PREFIX}{c}" for c in run.fit.design_columns],
        f"{SCORE_PREFIX}cluster",
    )


def sweep(spark: SparkSession, features: DataFrame, ks=SWEEP_KS, experiment: str = DEFAULT_EXPERIMENT,
          store: RunStore | None = None, overrides: dict | None = None,
          silhouette_sample: int | None = None) -> list[TrainingRun]:
    """One run per cluster count; the design matrix is prepared once for all of them.

    The silhouettes of all runs come from one shared pass over the point pairs, or over
    those of ``silhouette_sample`` rows with all others.
    """
    store = store or default_store(spark)
    base_spec = make_spec(overrides)
    prep = fit_preprocessing(features, base_spec)
    # each fit reads the design matrix several times
    design = checkpoint(clustering.stable_order(prep.design(features), prep.key)).cache()
    packed = clustering.matrices(design, prep.design_columns).cache()
    fits: list[tuple[str, FittedSegmentation]] = []
    try:
        for i, k in enumerate(ks):
            spec = make_spec({**(overrides or {}), "n_clusters": int(k)})
            fit, _ = fit_segmentation(features, spec, design=design, preprocessing=prep, packed=packed)
            fits.append((f"__label{i}", fit))
        packed.unpersist()
        labelled = checkpoint(clustering.assign_many(design, {name: fit.centroids for name, fit in fits}, prep.design_columns))
    finally:
        packed.unpersist()
        design.unpersist()
    label_cols = [name for name, _ in fits]
    sils = clustering.silhouette_many(labelled, prep.design_columns, label_cols, prep.key, silhouette_sample)
    held = labelled.cache()
    try:
        inertias = [clustering.inertia(held, prep.design_columns, name).first()["inertia"] for name in label_cols]
    finally:
        held.unpersist()
    runs = []
    for (label_col, fit), sil, inertia_value in zip(fits, sils, inertias):
        run_id = _new_run_id()
        path = store.save_run(fit, experiment, run_id, inertia_value, sil["silhouette"])
        runs.append(TrainingRun(run_id, experiment, path, inertia_value, sil["silhouette"],
                                labelled.select(prep.key, F.col(label_col).alias("cluster")), fit))
    return runs


def k_sweep(spark: SparkSession, data_dir: str, root: str | None = None,
            experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """Runs for k = 2..10, then 3 and 5 again; one row per run with its metrics."""
    store = default_store(spark, root)
    features = load_from_parquet(spark, _feature_path(spark, store, data_dir))
    sweep(spark, features, SWEEP_KS, experiment, store)
    return store.runs(experiment).select("run_id", "n_clusters", "inertia", "silhouette_score")


def compare_runs(spark: SparkSession, data_dir: str, root: str | None = None,
                 experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """An experiment's runs with inertia and silhouette, by cluster count (after a sweep)."""
    store = default_store(spark, root)
    k_sweep(spark, data_dir, store.root, experiment)
    return list_runs(store, experiment)


def list_runs(store: RunStore, experiment: str) -> DataFrame:
    """Recorded metrics of one experiment's runs, ascending by n_clusters then run_id."""
    return (
        store.runs(experiment)
        .select("run_id", "n_clusters", "inertia", "silhouette_score")
        .orderBy("n_clusters", "run_id")
    )


def score_all_runs(spark: SparkSession, data_dir: str, root: str | None = None,
                   experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """Score the feature table with every run of a sweep; one output per run, partitioned by k and run id."""
    store = default_store(spark, root)
    feature_path = _feature_path(spark, store, data_dir)
    features = load_from_parquet(spark, feature_path)
    sweep(spark, features, SWEEP_KS, experiment, store)
    runs = store.runs(experiment).select("run_id", "n_clusters").collect()
    scored = None
    for r in runs:
        one = score_table(spark, features, store, experiment, r["run_id"]).select(
            F.lit(r["run_id"]).alias("run_id"),
            F.lit(int(r["n_clusters"])).alias("n_clusters"),
            "*",
        )
        scored = one if scored is None else scored.unionByName(one)
    out = posixpath.join(store.root, "scored_runs")
    save_to_parquet(scored, out, compression="snappy", partition_by=["n_clusters", "run_id"])
    return spark.read.parquet(out).select("run_id", F.col("n_clusters").cast("int"), "consumer_id",
                                          f"{SCORE_PREFIX}cluster")


def segment_report_run(spark: SparkSession, data_dir: str, k: int = 3, root: str | None = None) -> DataFrame:
    """End to end: features, training with ``k`` clusters, scoring, and a profile per segment.

    Output: one row per segment and numeric feature with the segment's size, share,
    mean and z-score of the mean across segments.
    """
    store = default_store(spark, root)
    feature_path = _feature_path(spark, store, data_dir)
    features = load_from_parquet(spark, feature_path)
    run = run_training(spark, features, {"n_clusters": k}, DEFAULT_EXPERIMENT, store)
    out = posixpath.join(store.root, "scored", run.run_id)
    scored = batch_score(spark, store, DEFAULT_EXPERIMENT, run.run_id, feature_path, out)
    label = f"{SCORE_PREFIX}cluster"
    sizes = segments.segment_sizes(scored, label)
    means = segments.segment_means(scored, PROFILE_FEATURES, label)
    z = segments.segment_zscores(scored, PROFILE_FEATURES, label)
    return (
        means.join(z, ["cluster", "feature"])
        .join(F.broadcast(sizes), "cluster")
        .select("cluster", "count", "percentage", "feature", "mean", "zscore")
        .orderBy("cluster", "feature")
    )
