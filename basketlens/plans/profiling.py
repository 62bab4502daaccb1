"""Data-quality profiling jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.operators import profiling as ops
from basketlens.operators.enrich import quality_flags as flag_lines
from basketlens.plans.lines import enriched_lines
from basketlens.sources.tables import PRODUCT_COLUMNS, read_order_lines, read_products


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Types and non-null counts per column of order_lines and products."""
    return ops.table_profile(read_order_lines(spark, data_dir), "order_lines").unionByName(
        ops.table_profile(read_products(spark, data_dir), "products")
    )


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descriptive statistics of quantity and net value: all lines and purchase lines."""
    cols = ["quantity", "net_value_dkk"]
    lines = read_order_lines(spark, data_dir).select(*cols)
    purchases = enriched_lines(spark, data_dir).where(F.col("quantity") > 0).select(*cols)
    rows = ops.numeric_summary(lines, cols, "all") + ops.numeric_summary(purchases, cols, "purchases")
    return spark.createDataFrame(rows, ops.NUMERIC_SUMMARY_SCHEMA)


def categorical_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, distinct count, top value and its frequency for every products column."""
    return ops.categorical_summary(read_products(spark, data_dir), PRODUCT_COLUMNS)


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls per column of order_lines, products and enriched lines."""
    return reduce(
        DataFrame.unionByName,
        [
            ops.null_counts(read_order_lines(spark, data_dir), "order_lines"),
            ops.null_counts(read_products(spark, data_dir), "products"),
            ops.null_counts(enriched_lines(spark, data_dir), "enriched_lines"),
        ],
    )


def quantity_value_pearson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of quantity and net value."""
    return ops.pearson(read_order_lines(spark, data_dir), "quantity", "net_value_dkk")


def quantity_value_kendall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kendall tau-b of quantity and net value (quantity has the fewer distinct values)."""
    return ops.kendall_tau_b(read_order_lines(spark, data_dir), "quantity", "net_value_dkk")


def quality_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts by quality flags and store type in four groupings."""
    return ops.quality_breakdown(flag_lines(enriched_lines(spark, data_dir)))


def discount_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discount lines by collection, color, metal, theme and store type."""
    return ops.discount_breakdown(enriched_lines(spark, data_dir))


def approx_value_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of net value and quantity with rank error 1e-4."""
    return ops.approx_quantiles(
        read_order_lines(spark, data_dir), ["net_value_dkk", "quantity"], [0.01, 0.25, 0.5, 0.75, 0.99]
    )


REPORT_SCHEMA = "section STRING, table_name STRING, item STRING, value DOUBLE"


def _report_rows(df: DataFrame, section: str, table_name: str, item_col: str, value_col: str) -> DataFrame:
    return df.select(
        F.lit(section).alias("section"),
        F.lit(table_name).alias("table_name"),
        F.col(item_col).cast("string").alias("item"),
        F.col(value_col).cast("double").alias("value"),
    )


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One long table of data-quality facts about the raw tables and the deliveries.

    Sections: ``shape`` (rows and columns), ``nulls`` (per column), ``dates``
    (valid / invalid sale dates), ``flags`` (lines with a missing consumer, an unknown
    product, a negative quantity), ``deliveries`` (malformed order and product lines,
    order deliveries failing a strict load).  Each section is one aggregate.
    """
    from basketlens.sources import feeds

    lines = read_order_lines(spark, data_dir)
    products = read_products(spark, data_dir)
    feed = spark.read.parquet(f"{data_dir.rstrip('/')}/feed_files.parquet")
    parts = []
    for name, df in (("order_lines", lines), ("products", products), ("feed_files", feed)):
        shape = df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.inline(
                F.array(
                    F.struct(F.lit("rows").alias("item"), F.col("rows").cast("double").alias("value")),
                    F.struct(F.lit("columns").alias("item"), F.lit(float(len(df.columns))).alias("value")),
                )
            )
        )
        parts.append(_report_rows(shape, "shape", name, "item", "value"))
    for name, df in (("order_lines", lines), ("products", products)):
        parts.append(_report_rows(ops.null_counts(df, name), "nulls", name, "column_name", "null_count"))
    validity = ops.date_validity(lines.select("sellout_date")).select(
        F.when(F.col("sellout_date_is_valid_date"), F.lit("valid_sellout_date"))
        .otherwise(F.lit("invalid_or_missing_sellout_date"))
        .alias("item"),
        "count",
    )
    parts.append(_report_rows(validity, "dates", "order_lines", "item", "count"))
    flagged = flag_lines(enriched_lines(spark, data_dir))
    flags = flagged.agg(
        F.count_if("consumer_id_is_null").alias("consumer_id_is_null"),
        F.count_if("product_id_is_null").alias("product_id_is_null"),
        F.count_if("quantity_is_negative").alias("quantity_is_negative"),
    ).select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("item"), F.col(c).cast("double").alias("value"))
                    for c in ("consumer_id_is_null", "product_id_is_null", "quantity_is_negative")
                ]
            )
        )
    )
    parts.append(_report_rows(flags, "flags", "enriched_lines", "item", "value"))
    orders = feeds.parse_order_lines(feed)
    prods = feeds.parse_product_lines(feed)
    bad_orders = orders.agg(F.count_if(~F.col("well_formed")).alias("v")).select(
        F.lit("malformed_order_lines").alias("item"), "v"
    )
    bad_products = prods.agg(F.count_if(~F.col("well_formed")).alias("v")).select(
        F.lit("malformed_product_lines").alias("item"), "v"
    )
    failing = feeds.delivery_check(orders).agg(F.count_if(~F.col("passes")).alias("v")).select(
        F.lit("order_deliveries_failing_strict_load").alias("item"), "v"
    )
    for df in (bad_orders, bad_products, failing):
        parts.append(_report_rows(df, "deliveries", "feed_files", "item", "v"))
    return reduce(DataFrame.unionByName, parts)


def key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the keys of order lines and products are unique."""
    lines = ops.key_uniqueness(read_order_lines(spark, data_dir), "line_index", "order_lines")
    return lines.union(ops.key_uniqueness(read_products(spark, data_dir), "product_id_with_size", "products"))
