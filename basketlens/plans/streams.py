"""Streaming jobs over order-file deliveries.

Each job lays the delivered lines out in a landing folder (one folder per day of
arrival, as the upstream transfer would), runs the streaming ingestion until
everything available is processed, and returns the resulting table.  Running the
same job again on the same root resumes from its checkpoint and adds nothing.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, StructField, StructType

from basketlens.session import work_path
from basketlens.sources.tables import read_feed_files, read_products
from basketlens.streaming.order_stream import OrderStream, stage_deliveries


def _run(spark: SparkSession, data_dir: str, root: str | None, with_features: bool) -> OrderStream:
    root = root or work_path(spark, "order_stream")
    landing = posixpath.join(root, "landing")
    feed = read_feed_files(spark, data_dir)
    stage_deliveries(feed, landing)
    products = read_products(spark, data_dir) if with_features else None
    stream = OrderStream(spark, posixpath.join(root, "tables"), products)
    # the schema is known, so the landing folder needn't be listed for it
    stream.run(landing, feed_schema=StructType([*feed.schema, StructField("received_on", DateType())]))
    return stream


def stream_order_ingest(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Clean order lines ingested as a stream: one row per (file_name, line_no) of well-formed lines."""
    return _run(spark, data_dir, root, with_features=False).clean_lines()


def stream_daily_net_value(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Daily net value and line count kept current by the order stream (late lines included)."""
    return _run(spark, data_dir, root, with_features=False).daily_net_value()


def incremental_consumer_features(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Consumer features kept current batch by batch from the order stream and the products table."""
    return _run(spark, data_dir, root, with_features=True).consumer_features()
