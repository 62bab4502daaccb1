"""Parquet sources and sinks for the retail tables.

Tables are read with ``spark.read.parquet`` so that column pruning and filter
pushdown reach the scan.  Every reader takes the folder holding the tables as an
argument; nothing here names a fixed location.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

ORDER_LINE_COLUMNS = [
    "line_index",
    "order_id",
    "sellout_date",
    "consumer_id",
    "quantity",
    "net_value_dkk",
    "store_id",
    "store_type",
    "product_id_with_size",
]

PRODUCT_COLUMNS = [
    "product_id_with_size",
    "product_id",
    "category",
    "collection",
    "color",
    "metal",
    "theme",
]

# The five product attributes that are joined onto order lines (besides product_id).
PRODUCT_ATTRIBUTES = ["category", "collection", "color", "metal", "theme"]

FEED_COLUMNS = ["file_name", "feed", "line_no", "received_at", "raw_line"]


def table_path(data_dir: str, name: str) -> str:
    return posixpath.join(data_dir.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table ``<data_dir>/<name>.parquet``; missing files raise."""
    return spark.read.parquet(table_path(data_dir, name))


def read_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_lines")


def read_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "products")


def read_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_files")


def load_from_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read any Parquet table (file or folder)."""
    return spark.read.parquet(path)


def save_to_parquet(df: DataFrame, path: str, compression: str = "gzip",
                    partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet, replacing any earlier version at ``path``.

    Key columns stay ordinary columns of the table.
    """
    writer = df.write.mode("overwrite").option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path
