"""Segmentation preprocessing: standard scaling, one-hot encoding and PCA.

Each step is *fitted* with one distributed aggregate (moments, distinct values, a
covariance matrix) and *applied* as a projection.  The fitted projection is kept
as a stock ``SQLTransformer`` whose statement carries the fitted constants, so a
fitted chain is an ordinary ``PipelineModel`` that saves, loads and scores without
refitting, entirely inside whole-stage codegen.

Only the moments, the category lists and the d x d covariance matrix reach the
driver; the eigendecomposition of that small matrix runs there with NumPy.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

METALS = ["0", "1", "10", "13", "15", "16", "17", "22", "23", "24", "25", "3", "4", "5", "6", "7"]
STORE_TYPES = ["Concept Store", "Online", "Shop In Shop"]


def q(name: str) -> str:
    """Quote an identifier for Spark SQL."""
    return "`" + name.replace("`", "``") + "`"


def sql_double(x: float) -> str:
    return f"CAST('{float(x)!r}' AS DOUBLE)"


def sql_string(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def indicator_name(feature: str, value: str | None, style: str = "snake") -> str:
    """Indicator column name: ``<feature>_<value>``.

    ``snake`` lower-cases the value and turns spaces into underscores
    (``favourite_store_type_shop_in_shop``); ``raw`` keeps it as is.  Null is ``nan``.
    """
    if value is None:
        return f"{feature}_nan"
    if style == "snake":
        return f"{feature}_{re.sub(r' ', '_', value.lower())}"
    return f"{feature}_{value}"


def _select_statement(exprs: list[str]) -> str:
    return "SELECT " + ", ".join(exprs) + " FROM __THIS__"


def _replace_statement(replaced: list[str], exprs: list[str]) -> str:
    """Projection that swaps ``replaced`` columns for ``exprs`` and keeps every other column.

    Columns the step does not know about (for example copies kept for scoring
    output) flow through untouched.
    """
    return (
        "SELECT * EXCEPT (" + ", ".join(q(c) for c in replaced) + "), " + ", ".join(exprs) + " FROM __THIS__"
    )


@dataclass
class FittedStep:
    """One fitted step: its name, the projection and what it learnt."""

    name: str
    transformer: SQLTransformer
    output_columns: list[str]
    learnt: dict = field(default_factory=dict)


# ---------------------------------------------------------------- scaling


def scaling_moments(df: DataFrame, cols: list[str]) -> dict[str, tuple[float, float]]:
    """Mean and population standard deviation of each column, in one pass."""
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"{c}__mean"), F.stddev_pop(x).alias(f"{c}__std")]
    row = df.agg(*aggs).first()
    return {c: (row[f"{c}__mean"], row[f"{c}__std"]) for c in cols}


def fit_standard_scaler(df: DataFrame, cols: list[str], name: str = "standard_scaling") -> FittedStep:
    """(x - mean) / population std; a constant column gets scale 1 (so becomes 0)."""
    unknown = [c for c in cols if c not in df.columns]
    if unknown:
        raise ValueError(f"scaling: unknown columns {unknown}")
    moments = scaling_moments(df, cols)
    exprs = []
    for c in cols:
        mean, std = moments[c]
        mean = 0.0 if mean is None else mean
        scale = 1.0 if not std else std
        exprs.append(f"(CAST({q(c)} AS DOUBLE) - {sql_double(mean)}) / {sql_double(scale)} AS {q(c)}")
    return FittedStep(
        name,
        SQLTransformer(statement=_replace_statement(cols, exprs)),
        [c for c in df.columns if c not in cols] + list(cols),
        {"moments": moments},
    )


# ---------------------------------------------------------------- one-hot


def learn_categories(df: DataFrame, cols: list[str]) -> dict[str, list[str | None]]:
    """Sorted distinct values per column (null last), from one distributed pass."""
    stacked = df.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value")) for c in cols]))
    ).distinct()
    found: dict[str, list] = {c: [] for c in cols}
    # The category domains are small by nature (metals, store types).
    for r in stacked.collect():
        found[r["feature"]].append(r["value"])
    return {c: sorted([v for v in vals if v is not None]) + ([None] if None in vals else []) for c, vals in found.items()}


def fit_one_hot(
    df: DataFrame,
    categories: dict[str, list[str | None]],
    name: str = "one_hot_encoding",
    naming: str = "snake",
    prefix: dict[str, str] | None = None,
    strict: bool = True,
) -> FittedStep:
    """One 0/1 column per listed category, in list order; the source columns are removed.

    With ``strict``, a value outside its list fails the job (``raise_error``).  An
    empty list means: learn the sorted categories from the data (null last).
    """
    unknown = [c for c in categories if c not in df.columns]
    if unknown:
        raise ValueError(f"one-hot encoding: unknown columns {unknown}")
    to_learn = [c for c, cats in categories.items() if not cats]
    learnt = learn_categories(df, to_learn) if to_learn else {}
    cats = {c: (list(v) if v else learnt[c]) for c, v in categories.items()}
    prefix = prefix or {}
    indicator_exprs, names = [], []
    for c, values in cats.items():
        base = prefix.get(c, c)
        known = [v for v in values if v is not None]
        allowed = f"{q(c)} IN ({', '.join(sql_string(v) for v in known)})" if known else "FALSE"
        if None in values:
            allowed = f"({allowed} OR {q(c)} IS NULL)"
        failure = (
            f"raise_error(concat('unknown category for {c}: ', coalesce(CAST({q(c)} AS STRING), 'null')))"
        )
        for v in values:
            col_name = indicator_name(base, v, naming)
            cond = f"{q(c)} IS NULL" if v is None else f"{q(c)} = {sql_string(v)}"
            indicator = f"CASE WHEN {cond} THEN 1.0D ELSE 0.0D END"
            if strict:
                # Every indicator of the feature carries the check, so no projection can skip it.
                indicator = f"CASE WHEN coalesce({allowed}, FALSE) THEN {indicator} ELSE {failure} END"
            indicator_exprs.append(f"{indicator} AS {q(col_name)}")
            names.append(col_name)
    statement = _replace_statement(list(cats), indicator_exprs)
    out_cols = [c for c in df.columns if c not in cats] + names
    return FittedStep(
        name, SQLTransformer(statement=statement), out_cols, {"categories": cats, "indicator_columns": names}
    )


# ---------------------------------------------------------------- PCA


def covariance_matrix(df: DataFrame, cols: list[str], with_means: bool = False):
    """Population covariance matrix of ``cols`` (and optionally their means) from one aggregate."""
    aggs = [F.avg(F.col(c).cast("double")).alias(f"{c}__avg") for c in cols]
    for i, a in enumerate(cols):
        for b in cols[i:]:
            aggs.append(F.covar_pop(F.col(a).cast("double"), F.col(b).cast("double")).alias(f"{a}__{b}"))
    row = df.agg(*aggs).first()
    d = len(cols)
    cov = np.zeros((d, d))
    for i, a in enumerate(cols):
        for j in range(i, d):
            val = row[f"{a}__{cols[j]}"] or 0.0
            cov[i, j] = cov[j, i] = val
    if with_means:
        return cov, np.array([row[f"{c}__avg"] or 0.0 for c in cols])
    return cov


def principal_components(cov: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (descending) and unit eigenvectors (rows) of a covariance matrix.

    Sign convention: each vector's largest-magnitude entry is positive (the first
    such entry in column order on a tie).
    """
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1]
    values = values[order]
    vectors = vectors[:, order].T.copy()
    for i in range(vectors.shape[0]):
        mags = np.abs(vectors[i])
        j = int(np.argmax(np.isclose(mags, mags.max(), rtol=1e-12, atol=0.0)))
        if vectors[i, j] < 0:
            vectors[i] = -vectors[i]
    return np.clip(values, 0.0, None), vectors


def fit_pca(df: DataFrame, cols: list[str], n_components: int | None, name: str = "pca",
            output_prefix: str = "pca") -> FittedStep:
    """Replace ``cols`` by their scores on the leading principal components.

    Scores are dot products of the centred values with the unit eigenvectors (after
    standard scaling the centring is a no-op); the component columns come first,
    then the remaining columns.
    """
    unknown = [c for c in cols if c not in df.columns]
    if unknown:
        raise ValueError(f"pca: unknown columns {unknown}")
    k = len(cols) if n_components is None else int(n_components)
    if not 1 <= k <= len(cols):
        raise ValueError(f"pca: n_components must be between 1 and {len(cols)}")
    cov, means = covariance_matrix(df, cols, with_means=True)
    eigenvalues, vectors = principal_components(cov)
    exprs = []
    for i in range(k):
        terms = " + ".join(
            f"{sql_double(vectors[i, j])} * (CAST({q(c)} AS DOUBLE) - {sql_double(means[j])})"
            for j, c in enumerate(cols)
        )
        exprs.append(f"{terms} AS {q(f'{output_prefix}{i}')}")
    rest = [c for c in df.columns if c not in cols]
    total = float(eigenvalues.sum())
    return FittedStep(
        name,
        SQLTransformer(statement=_replace_statement(list(cols), exprs)),
        [f"{output_prefix}{i}" for i in range(k)] + rest,
        {
            "features": list(cols),
            "eigenvalues": eigenvalues.tolist(),
            "components": vectors[:k].tolist(),
            "means": means.tolist(),
            "explained_variance_ratio": (eigenvalues / total).tolist() if total > 0 else [0.0] * len(cols),
        },
    )


def as_doubles(columns: list[str], name: str = "design_matrix") -> SQLTransformer:
    """Cast the model inputs to double, keeping every other column."""
    return SQLTransformer(
        statement=_replace_statement(columns, [f"CAST({q(c)} AS DOUBLE) AS {q(c)}" for c in columns])
    )
