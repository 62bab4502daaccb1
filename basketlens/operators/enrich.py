"""Order-line enrichment and per-line derived columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.columns import sale_date, weekday_name, weekday_number
from basketlens.sources.tables import PRODUCT_ATTRIBUTES

PRODUCT_JOIN_COLUMNS = ["product_id"] + PRODUCT_ATTRIBUTES


def enrich_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Left-join product attributes onto order lines by exact ``product_id_with_size``.

    A line matching k product rows yields k rows; a line with no match (or a null
    key) yields one row with null attributes.  Null keys never match.

    Join strategy is left to Catalyst: the product side is broadcast when its
    estimated size is under ``spark.sql.autoBroadcastJoinThreshold`` (the catalogue is
    about 1% of the order lines), otherwise a sort-merge join runs, with adaptive
    execution splitting the best-seller keys that skew it.
    """
    prod = products.select("product_id_with_size", *PRODUCT_JOIN_COLUMNS)
    return lines.join(prod, on="product_id_with_size", how="left").select(
        *lines.columns, *PRODUCT_JOIN_COLUMNS
    )


def quality_flags(enriched: DataFrame) -> DataFrame:
    """Flags for a missing consumer, an unknown product and a negative quantity; never null."""
    return enriched.withColumns(
        {
            "consumer_id_is_null": F.col("consumer_id").isNull(),
            "product_id_is_null": F.col("product_id").isNull(),
            "quantity_is_negative": F.coalesce(F.col("quantity") < 0, F.lit(False)),
        }
    )


def calendar_columns(lines: DataFrame, date_col: str = "sellout_date") -> DataFrame:
    """Parsed sale date, weekday number (Monday 0), day of year and weekday name."""
    d = sale_date(date_col)
    return lines.withColumn("sale_date", d).withColumns(
        {
            "weekday": weekday_number(F.col("sale_date")),
            "day_of_year": F.dayofyear("sale_date"),
            "weekday_name": weekday_name(F.col("sale_date")),
        }
    )


def preview_rows(df: DataFrame, n: int, order_by: list[str]) -> DataFrame:
    """The first ``n`` rows by a stated ordering (file order is not stable in Spark)."""
    return df.orderBy(*order_by).limit(n)


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """Sorted distinct values of one column, null last, numbered from 1."""
    from pyspark.sql import Window

    w = Window.orderBy(F.col("value").asc_nulls_last())
    return (
        df.select(F.col(col).cast("string").alias("value"))
        .distinct()
        .withColumn("position", F.row_number().over(w))
    )
