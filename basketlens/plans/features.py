"""Consumer feature jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.functions.columns import sale_date
from basketlens.operators import features as ops
from basketlens.plans.lines import enriched_lines
from basketlens.session import work_path
from basketlens.sources.tables import read_order_lines, save_to_parquet

REFERENCE_DATE = "2024-01-01"


def _dealt(spark: SparkSession, data_dir: str) -> dict:
    """How the lines are dealt over tasks."""
    lines = read_order_lines(spark, data_dir)
    return {"spread": ops.frequent_consumers(lines), "tasks": ops.tasks_for(lines)}


def consumer_features(spark: SparkSession, data_dir: str, reference_date: str = REFERENCE_DATE) -> DataFrame:
    """Thirteen behavioural features per known consumer (returns count in preferences)."""
    return ops.consumer_features(
        enriched_lines(spark, data_dir), reference_date, **_dealt(spark, data_dir)
    )


def consumer_features_signed_preferences(
    spark: SparkSession, data_dir: str, reference_date: str = REFERENCE_DATE
) -> DataFrame:
    """As ``consumer_features`` but favourite metal and theme count purchased units only."""
    return ops.consumer_features(
        enriched_lines(spark, data_dir), reference_date, returns_in_preferences=False, **_dealt(spark, data_dir)
    )


def feature_table(spark: SparkSession, data_dir: str, reference_date: str = REFERENCE_DATE) -> DataFrame:
    """The cleaned training table, not yet written."""
    return ops.consumer_features(enriched_lines(spark, data_dir), reference_date, clean=True, **_dealt(spark, data_dir))


def features_of_period(
    spark: SparkSession, data_dir: str, reference_date: str, since: str | None = None, until: str | None = None
) -> DataFrame:
    """The cleaned training table from validly dated lines on or after ``since`` and before ``until``."""
    lines, day = enriched_lines(spark, data_dir), sale_date("sellout_date")
    lines = lines.where(day.isNotNull())
    if since:
        lines = lines.where(day >= F.lit(since).cast("date"))
    if until:
        lines = lines.where(day < F.lit(until).cast("date"))
    return ops.consumer_features(lines, reference_date, clean=True, **_dealt(spark, data_dir))


def feature_dataset(
    spark: SparkSession,
    data_dir: str,
    output_path: str | None = None,
    reference_date: str = REFERENCE_DATE,
) -> DataFrame:
    """Build the cleaned consumer feature table, write it as gzip Parquet and read it back.

    The table replaces any earlier version at ``output_path`` and keeps consumer_id
    as a column.
    """
    path = output_path or work_path(spark, "feature_dataset")
    save_to_parquet(feature_table(spark, data_dir, reference_date), path, compression="gzip")
    return spark.read.parquet(path)


def favourites_with_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Favourite weekday, metal and store type of each known consumer, with the units behind them."""
    return ops.favourites_with_volume(enriched_lines(spark, data_dir), ops.tasks_for(read_order_lines(spark, data_dir)))
