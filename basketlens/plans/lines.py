"""Jobs over individual order lines: enrichment, calendar, flags, previews, domains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlens.operators import enrich as ops
from basketlens.operators.profiling import date_validity
from basketlens.sources.tables import read_order_lines, read_products


def enriched_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines with product attributes (left join, unmatched lines kept)."""
    return ops.enrich_lines(read_order_lines(spark, data_dir), read_products(spark, data_dir))


def enrich_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attach product attributes to every order line by sized product."""
    return enriched_lines(spark, data_dir)


def line_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed sale date, weekday number, day of year and weekday name per order line."""
    lines = read_order_lines(spark, data_dir).select("line_index", "sellout_date")
    return ops.calendar_columns(lines).select(
        "line_index", "sellout_date", "sale_date", "weekday", "day_of_year", "weekday_name"
    )


def quality_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing consumer, unknown product and negative quantity flags per enriched line."""
    flagged = ops.quality_flags(enriched_lines(spark, data_dir))
    return flagged.select("line_index", "consumer_id_is_null", "product_id_is_null", "quantity_is_negative")


def preview_order_lines(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The first ``n`` order lines by line_index (a top-n, not a full sort)."""
    return ops.preview_rows(read_order_lines(spark, data_dir), n, ["line_index"])


def preview_products(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The first ``n`` products by product_id_with_size (code point order)."""
    return ops.preview_rows(read_products(spark, data_dir), n, ["product_id_with_size"])


def preview(spark: SparkSession, data_dir: str, n: int = 3) -> tuple[DataFrame, DataFrame]:
    """Both previews: order lines and products."""
    return preview_order_lines(spark, data_dir, n), preview_products(spark, data_dir, n)


DOMAIN_ATTRIBUTES = ["category", "collection", "color", "metal", "theme", "store_type"]


def distinct_attribute_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct values (null last) of each attribute on enriched lines."""
    enriched = enriched_lines(spark, data_dir)
    stacked = enriched.select(
        F.inline(
            F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value")) for a in DOMAIN_ATTRIBUTES])
        )
    ).distinct()
    w = Window.partitionBy("attribute").orderBy(F.col("value").asc_nulls_last())
    return stacked.withColumn("position", F.row_number().over(w).cast("int"))


def order_date_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines counted by whether sellout_date is a valid yyyy-MM-dd date."""
    return date_validity(read_order_lines(spark, data_dir).select("sellout_date"), "sellout_date")
