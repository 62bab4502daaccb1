"""Sales, consumer and basket report jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlens.operators import baskets
from basketlens.operators import reports as ops
from basketlens.plans.lines import enriched_lines
from basketlens.sources.tables import read_order_lines, read_products


def consumer_value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.consumer_value_histogram(read_order_lines(spark, data_dir))


def daily_net_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.daily_net_value(read_order_lines(spark, data_dir))


def order_count_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.order_count_distribution(read_order_lines(spark, data_dir))


def product_count_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.product_count_distribution(enriched_lines(spark, data_dir))


def active_days_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.active_days_distribution(read_order_lines(spark, data_dir))


def orders_by_days_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.orders_by_days_distribution(read_order_lines(spark, data_dir))


def attribute_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.attribute_breakdown(enriched_lines(spark, data_dir))


def approx_attribute_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.approx_attribute_reach(enriched_lines(spark, data_dir))


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.top_values(enriched_lines(spark, data_dir))


def top_value_timeseries(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.top_value_timeseries(enriched_lines(spark, data_dir))


def anonymous_weekday_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.anonymous_weekday_stats(read_order_lines(spark, data_dir))


def basket_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.basket_size_distribution(enriched_lines(spark, data_dir))


def basket_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.basket_diversity(enriched_lines(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products bought in one order, and how much more often than by chance; sizes count as one product."""
    bought = read_order_lines(spark, data_dir).where("quantity > 0").select("order_id", "product_id_with_size")
    products = read_products(spark, data_dir).select("product_id_with_size", "product_id").distinct()
    return baskets.bought_together(bought.join(products, "product_id_with_size"))
