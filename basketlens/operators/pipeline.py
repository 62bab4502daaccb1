"""The segmentation pipeline: a specification, its fitting and its persistence.

A specification lists preprocessing steps in order (scaling, one-hot encoding,
PCA) with their columns, plus model parameters.  Fitting runs each step on the
previous step's output; the result is a ``PipelineModel`` of projections ending in
the nearest-centroid assignment, saved and loaded with Spark ML persistence.
"""

from __future__ import annotations

import copy
import json
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from basketlens.operators.clustering import assignment_transformer, fit_kmeans
from basketlens.operators.features import NUMERIC_FEATURES
from basketlens.operators.preprocessing import (
    METALS,
    STORE_TYPES,
    FittedStep,
    as_doubles,
    fit_one_hot,
    fit_pca,
    fit_standard_scaler,
)

STEP_SCALING = "standard_scaling"
STEP_ONE_HOT = "one_hot_encoding"
STEP_PCA = "pca_features"
KNOWN_STEPS = (STEP_SCALING, STEP_ONE_HOT, STEP_PCA)
KNOWN_PARAMS = ("n_clusters", "pca_n_components", "random_state")

DEFAULT_SPEC = {
    "model": "kmeans",
    "steps": {
        STEP_SCALING: list(NUMERIC_FEATURES),
        STEP_ONE_HOT: {"favourite_metal": list(METALS), "favourite_store_type": list(STORE_TYPES)},
        STEP_PCA: list(NUMERIC_FEATURES),
    },
    "params": {"n_clusters": 3, "pca_n_components": 5, "random_state": 42},
    "key": "consumer_id",
}


def make_spec(overrides: dict | None = None, base: dict | None = None) -> dict:
    """A specification with parameter overrides; unknown parameters or steps fail."""
    spec = copy.deepcopy(base or DEFAULT_SPEC)
    if spec.get("model") != "kmeans":
        raise ValueError(f"model {spec.get('model')!r} is not supported")
    for step in spec["steps"]:
        if step not in KNOWN_STEPS:
            raise ValueError(f"unknown preprocessing step {step!r}")
    for name, value in (overrides or {}).items():
        if name not in KNOWN_PARAMS:
            raise ValueError(f"unknown parameter {name!r}; expected one of {KNOWN_PARAMS}")
        spec["params"][name] = value
    return spec


@dataclass
class FittedPreprocessing:
    steps: list[FittedStep]
    design_columns: list[str]
    key: str

    def stages(self):
        return [s.transformer for s in self.steps] + [as_doubles(self.design_columns)]

    def transform(self, df: DataFrame) -> DataFrame:
        """The fitted steps applied to ``df``; unknown extra columns are kept."""
        return PipelineModel(stages=self.stages()).transform(df)

    def design(self, df: DataFrame) -> DataFrame:
        """Key plus the model inputs as doubles, in model order."""
        return self.transform(df).select(self.key, *self.design_columns)


def fit_preprocessing(features: DataFrame, spec: dict) -> FittedPreprocessing:
    """Fit the configured steps in order, each on the previous step's output."""
    key = spec.get("key", "consumer_id")
    params = spec["params"]
    current = features
    fitted: list[FittedStep] = []
    for name, cfg in spec["steps"].items():
        if name == STEP_SCALING:
            step = fit_standard_scaler(current, list(cfg), name)
        elif name == STEP_ONE_HOT:
            step = fit_one_hot(current, {c: list(v) for c, v in cfg.items()}, name)
        elif name == STEP_PCA:
            step = fit_pca(current, list(cfg), params.get("pca_n_components"), name)
        else:
            raise ValueError(f"unknown preprocessing step {name!r}")
        fitted.append(step)
        current = step.transformer.transform(current)
    # Model inputs: components first, then indicators, then the columns passed through.
    last = [c for c in (fitted[-1].output_columns if fitted else features.columns) if c != key]
    components = [c for s in fitted if s.name == STEP_PCA for c in s.output_columns[: len(s.learnt["components"])]]
    indicators = [c for s in fitted if s.name == STEP_ONE_HOT for c in s.learnt["indicator_columns"]]
    design = components + [c for c in indicators if c in last and c not in components]
    design += [c for c in last if c not in design]
    return FittedPreprocessing(fitted, design, key)


@dataclass
class FittedSegmentation:
    preprocessing: FittedPreprocessing
    centroids: list[list[float]]
    sizes: list[int]
    spec: dict

    @property
    def design_columns(self) -> list[str]:
        return self.preprocessing.design_columns

    def pipeline_model(self, label_col: str = "cluster") -> PipelineModel:
        stages = self.preprocessing.stages() + [
            assignment_transformer(self.centroids, self.design_columns, label_col)
        ]
        return PipelineModel(stages=stages)

    def config(self) -> dict:
        """Everything needed to restore and audit the run."""
        steps = []
        for s in self.preprocessing.steps:
            steps.append({"name": s.name, "learnt": _jsonable(s.learnt)})
        return {
            "spec": self.spec,
            "step_order": [s.name for s in self.preprocessing.steps],
            "design_columns": self.design_columns,
            "steps": steps,
            "centroids": self.centroids,
            "sizes": self.sizes,
            "stage_count": len(self.preprocessing.steps) + 2,
        }


def _jsonable(obj):
    return json.loads(json.dumps(obj, default=lambda o: o.tolist() if hasattr(o, "tolist") else str(o)))


def fit_segmentation(features: DataFrame, spec: dict, design: DataFrame | None = None,
                     preprocessing: FittedPreprocessing | None = None,
                     packed: DataFrame | None = None) -> tuple[FittedSegmentation, DataFrame]:
    """Fit preprocessing (unless given) and k-means; returns the fit and the design matrix.

    A given design matrix is stored and in ``stable_order``; ``packed`` has its ``matrices``.
    """
    prep = preprocessing or fit_preprocessing(features, spec)
    key = prep.key if design is None else None
    if design is None:
        design = prep.design(features)
    params = spec["params"]
    centroids, sizes = fit_kmeans(
        design, prep.design_columns, int(params["n_clusters"]), int(params["random_state"]), key=key, packed=packed
    )
    return FittedSegmentation(prep, centroids, sizes, spec), design
