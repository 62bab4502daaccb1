"""Preprocessing, clustering and segment-profile jobs over the consumer feature table.

The feature table is built once per job (``feature_dataset``: written as Parquet
under the shared folder and read back), which cuts the lineage back to the order
lines before several fits reuse it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.session import checkpoint

from basketlens.operators import clustering, preprocessing
from basketlens.operators.features import NUMERIC_FEATURES, PROFILE_FEATURES
from basketlens.operators.pipeline import fit_preprocessing, make_spec
from basketlens.plans.features import feature_dataset
from basketlens.plans.lines import enriched_lines
from basketlens.sources.tables import read_order_lines

CATEGORICAL_FEATURES = ["favourite_metal", "favourite_store_type"]
FIXED_CATEGORIES = {"favourite_metal": preprocessing.METALS, "favourite_store_type": preprocessing.STORE_TYPES}


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_dataset(spark, data_dir)


def _numeric_as_double(df: DataFrame) -> DataFrame:
    return df.withColumns({c: F.col(c).cast("double") for c in NUMERIC_FEATURES})


# ---------------------------------------------------------------- preprocessing jobs


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine numeric features standardised (population std); other columns unchanged."""
    features = _features(spark, data_dir)
    step = preprocessing.fit_standard_scaler(features, NUMERIC_FEATURES)
    return step.transformer.transform(features).select(*features.columns)


def one_hot_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicators for the configured metals and store types; unknown values fail the job."""
    features = _numeric_as_double(_features(spark, data_dir))
    step = preprocessing.fit_one_hot(features, {c: list(v) for c, v in FIXED_CATEGORIES.items()})
    return step.transformer.transform(features).select(*step.output_columns)


def one_hot_auto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category lists learnt from the data (sorted, null last) with their column names."""
    features = _features(spark, data_dir)
    stacked = features.select(
        F.inline(
            F.array(
                *[F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("category")) for c in CATEGORICAL_FEATURES]
            )
        )
    ).distinct()
    from pyspark.sql import Window

    w = Window.partitionBy("feature").orderBy(F.col("category").asc_nulls_last())
    return stacked.select(
        "feature",
        F.row_number().over(w).cast("int").alias("position"),
        "category",
        F.when(F.col("category").isNull(), F.concat(F.col("feature"), F.lit("_nan")))
        .otherwise(F.concat(F.col("feature"), F.lit("_"), F.col("category")))
        .alias("column_name"),
    )


def one_hot_from_line_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicators named after every metal on enriched lines and every store type on order lines."""
    features = _numeric_as_double(_features(spark, data_dir))
    metals = preprocessing.learn_categories(enriched_lines(spark, data_dir).select("metal"), ["metal"])["metal"]
    stores = preprocessing.learn_categories(read_order_lines(spark, data_dir).select("store_type"), ["store_type"])[
        "store_type"
    ]
    step = preprocessing.fit_one_hot(
        features,
        {"favourite_metal": metals, "favourite_store_type": stores},
        prefix={"favourite_metal": "metal", "favourite_store_type": "store_type"},
        strict=False,
    )
    return step.transformer.transform(features).select(*step.output_columns)


def _scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    features = _features(spark, data_dir)
    return preprocessing.fit_standard_scaler(features, NUMERIC_FEATURES).transformer.transform(features)


def pca_project(spark: SparkSession, data_dir: str, n_components: int = 5) -> DataFrame:
    """Scores on the first principal components of the nine scaled features."""
    scaled = _scaled(spark, data_dir)
    step = preprocessing.fit_pca(scaled, NUMERIC_FEATURES, n_components)
    return step.transformer.transform(scaled).select(
        "consumer_id", *[f"pca{i}" for i in range(n_components)],
        "favourite_day_of_week", "favourite_metal", "favourite_store_type", "prefer_theme",
    )


def pca_explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variance ratio per component and the running total."""
    scaled = _scaled(spark, data_dir)
    cov = preprocessing.covariance_matrix(scaled, NUMERIC_FEATURES)
    values, _ = preprocessing.principal_components(cov)
    total = float(values.sum())
    ratios = values / total if total > 0 else np.zeros_like(values)
    cumulative = np.cumsum(ratios)
    rows = [(i + 1, float(r), float(c)) for i, (r, c) in enumerate(zip(ratios, cumulative))]
    return spark.createDataFrame(rows, "component INT, explained_variance_ratio DOUBLE, cumulative_ratio DOUBLE")


def pca_loadings(spark: SparkSession, data_dir: str, n_components: int = 5) -> DataFrame:
    """Weight of each scaled feature in each leading component."""
    scaled = _scaled(spark, data_dir)
    cov = preprocessing.covariance_matrix(scaled, NUMERIC_FEATURES)
    _, vectors = preprocessing.principal_components(cov)
    rows = [
        (i + 1, feature, float(vectors[i, j]))
        for i in range(n_components)
        for j, feature in enumerate(NUMERIC_FEATURES)
    ]
    return spark.createDataFrame(rows, "component INT, feature STRING, loading DOUBLE")


def design_matrix(spark: SparkSession, data_dir: str, spec: dict | None = None):
    """Fitted preprocessing, the feature table and the 26-column design matrix."""
    features = _features(spark, data_dir)
    prep = fit_preprocessing(features, spec or make_spec())
    return prep, features, prep.design(features)


def segment_design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale, one-hot encode and project consumer features into the clustering matrix."""
    _, _, design = design_matrix(spark, data_dir)
    return design


# ---------------------------------------------------------------- clustering jobs


def kmeans_fit(spark: SparkSession, data_dir: str, k: int = 3, seed: int = 42) -> DataFrame:
    """Centroids (numbered by ascending coordinates) and sizes of k-means on the design matrix."""
    prep, _, design = design_matrix(spark, data_dir)
    design = checkpoint(design)
    centroids, sizes = clustering.fit_kmeans(design, prep.design_columns, k, seed, key=prep.key)
    rows = [(i, int(s), [float(x) for x in c]) for i, (c, s) in enumerate(zip(centroids, sizes))]
    return spark.createDataFrame(rows, "cluster INT, size BIGINT, centroid ARRAY<DOUBLE>")


def feature_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of the 30 encoded feature columns."""
    features = _features(spark, data_dir)
    encoded = preprocessing.fit_one_hot(features, {c: list(v) for c, v in FIXED_CATEGORIES.items()}).transformer.transform(features)
    cols = list(PROFILE_FEATURES) + [
        preprocessing.indicator_name(c, v) for c, values in FIXED_CATEGORIES.items() for v in values
    ]
    return correlation_matrix(encoded, cols)


def correlation_matrix(df: DataFrame, cols: list[str], once: bool = False) -> DataFrame:
    """All ordered pairs of ``cols`` with their Pearson correlation (null for a constant column).

    With ``once``, each column is paired with those before it only.

    Spark ML's ``Correlation`` builds the matrix with one tree aggregate over the
    rows; only the d x d result reaches the driver.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.stat import Correlation, Summarizer

    spark = df.sparkSession
    vectors = VectorAssembler(inputCols=cols, outputCol="__v", handleInvalid="keep").transform(
        df.select(*[F.col(c).cast("double") for c in cols])
    )
    matrix = Correlation.corr(vectors, "__v", "pearson").first()[0].toArray()
    found = vectors.agg(Summarizer.variance(F.col("__v")).alias("variance")).first()["variance"]
    constant = [not v > 0 for v in found.toArray()]
    rows = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols[:i] if once else cols):
            value = np.nan if constant[i] or constant[j] else float(matrix[i, j])
            rows.append((a, b, None if np.isnan(value) else value))
    return spark.createDataFrame(rows, "column_a STRING, column_b STRING, corr DOUBLE")


def feature_correlation_triangle(
    spark: SparkSession, data_dir: str, left_out: tuple[str, ...] = ("store_type_", "metal", "consumer_id")
) -> DataFrame:
    """Correlation of each pair of encoded features once, without columns whose lower-cased name contains one of ``left_out``."""
    encoded = one_hot_from_line_domain(spark, data_dir)
    cols = [*PROFILE_FEATURES, *[c for c in encoded.columns if c not in PROFILE_FEATURES]]
    return correlation_matrix(encoded, [c for c in cols if not any(part in c.lower() for part in left_out)], once=True)


# ---------------------------------------------------------------- labelled tables


def labelled_design(prep, design: DataFrame, labels: DataFrame, label_col: str = "cluster") -> DataFrame:
    """Design rows joined to a (consumer_id, label) table."""
    return design.join(labels.select(prep.key, label_col), prep.key)
