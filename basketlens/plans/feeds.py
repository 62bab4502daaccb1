"""Jobs over delivered CSV extracts: ingestion, quarantine, strict checks, catalogue merge."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.session import work_path
from basketlens.sources import feeds as ops
from basketlens.sources.tables import PRODUCT_COLUMNS, read_feed_files, save_to_parquet

ORDER_TABLE_COLUMNS = ["file_name", "line_no"] + [name for name, _ in ops.ORDER_FIELDS]
PRODUCT_TABLE_COLUMNS = ["file_name", "line_no", "received_at"] + [name for name, _ in ops.PRODUCT_FIELDS]


def ingest_order_files(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Parse order lines, quarantine malformed ones, drop repeated deliveries, write the clean table.

    Writes ``<output_dir>/order_lines`` and ``<output_dir>/quarantine`` and returns the
    clean table as read back.
    """
    out = output_dir or work_path(spark, "ingest", "orders")
    parsed = ops.parse_order_lines(read_feed_files(spark, data_dir))
    save_to_parquet(ops.malformed_rows(parsed), posixpath.join(out, "quarantine"), compression="snappy")
    clean_path = posixpath.join(out, "order_lines")
    save_to_parquet(ops.clean_order_lines(parsed).select(*ORDER_TABLE_COLUMNS), clean_path, compression="snappy")
    return spark.read.parquet(clean_path)


def ingest_product_files(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Parse product lines, quarantine malformed ones, write the clean product lines table."""
    out = output_dir or work_path(spark, "ingest", "products")
    parsed = ops.parse_product_lines(read_feed_files(spark, data_dir))
    save_to_parquet(ops.malformed_rows(parsed), posixpath.join(out, "quarantine"), compression="snappy")
    clean_path = posixpath.join(out, "product_lines")
    save_to_parquet(ops.clean_product_lines(parsed).select(*PRODUCT_TABLE_COLUMNS), clean_path, compression="snappy")
    return spark.read.parquet(clean_path)


def order_file_malformed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order data line that fails the order schema, with its raw text."""
    return ops.malformed_rows(ops.parse_order_lines(read_feed_files(spark, data_dir)))


def product_file_malformed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product data line that fails the product schema, with its raw text."""
    return ops.malformed_rows(ops.parse_product_lines(read_feed_files(spark, data_dir)))


def order_file_strict_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order delivery: distinct data lines, malformed lines and whether a strict load passes."""
    feed = read_feed_files(spark, data_dir)
    return ops.delivery_check(ops.parse_order_lines(feed), ops.headers(feed))


def load_order_files_strict(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Load order deliveries all or nothing: the lines of each file's latest delivery without a malformed line.

    Writes ``<output_dir>/deliveries``, which tells of each delivery whether it passed and how many of its
    lines are malformed, then ``<output_dir>/order_lines`` in one job, and returns the lines as read back.
    """
    out = output_dir or work_path(spark, "ingest", "strict_orders")
    checked = posixpath.join(out, "deliveries")
    save_to_parquet(order_file_strict_check(spark, data_dir), checked, compression="snappy")
    parsed = ops.parse_order_lines(read_feed_files(spark, data_dir))
    lines = posixpath.join(out, "order_lines")
    save_to_parquet(ops.latest_passing_lines(parsed, spark.read.parquet(checked)), lines, compression="snappy")
    return spark.read.parquet(lines)


def read_order_files_inferred(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Exploratory read of the order extracts with column types inferred by Spark's CSV reader.

    The delivered lines are laid out as one CSV file per extract (repeats and
    re-deliveries collapsed, lines in file order), then read back with
    ``header`` and ``inferSchema``; the leading row-index column is set aside and the
    extract name comes back as the ``file_name`` partition column.
    """
    out = output_dir or work_path(spark, "feeds", "order_csv")
    feed = read_feed_files(spark, data_dir).where(F.col("feed") == ops.ORDER_FEED)
    lines = feed.select("file_name", "line_no", "raw_line").dropDuplicates(["file_name", "line_no"])
    (
        lines.repartition("file_name")
        .sortWithinPartitions("file_name", "line_no")
        .select("file_name", "raw_line")
        .write.mode("overwrite")
        .partitionBy("file_name")
        .text(out)
    )
    df = (
        spark.read.option("header", True)
        .option("inferSchema", True)
        .option("mode", "PERMISSIVE")
        .csv(out)
    )
    return ops.with_index_column_dropped(df)


def upsert_product_catalog(
    spark: SparkSession, data_dir: str, catalog_dir: str | None = None
) -> DataFrame:
    """Merge delivered product lines into the product catalogue; the latest version wins.

    The catalogue is stored as numbered versions under ``catalog_dir``; each run
    reads the newest version (if any), merges the delivered lines into it and
    writes the next version.  The merge keeps provenance (file and line) so that
    re-applying deliveries, in any order, yields the same catalogue.
    """
    root = catalog_dir or work_path(spark, "product_catalog")
    parsed = ops.parse_product_lines(read_feed_files(spark, data_dir))
    updates = ops.clean_product_lines(parsed)
    current, version = _latest_catalog(spark, root)
    merged_input = updates if current is None else current.unionByName(updates, allowMissingColumns=True)
    merged = ops.latest_versions(merged_input)
    path = posixpath.join(root, f"version={version + 1:06d}")
    save_to_parquet(merged, path, compression="snappy")
    return spark.read.parquet(path).select(
        "product_id_with_size", "product_id", "category", "collection", "color", "metal", "theme", "received_at"
    )


def _latest_catalog(spark: SparkSession, root: str) -> tuple[DataFrame | None, int]:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(root)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return None, 0
    versions = sorted(
        int(st.getPath().getName().split("=", 1)[1])
        for st in fs.listStatus(hadoop_path)
        if st.getPath().getName().startswith("version=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))
    )
    if not versions:
        return None, 0
    latest = versions[-1]
    return spark.read.parquet(posixpath.join(root, f"version={latest:06d}")), latest


def read_product_files_typed(spark: SparkSession, data_dir: str, types: dict[str, str] | None = None) -> DataFrame:
    """Delivered product lines with inferred column types, but for the columns in ``types``.

    By default metal stays text, so that '01' and '1' differ, and the other codes are integers.
    """
    chosen = types or {"metal": "string", "category": "int", "collection": "int", "color": "int"}
    lines = ops.clean_product_lines(ops.parse_product_lines(read_feed_files(spark, data_dir)))
    return ops.with_types(lines.select("file_name", "line_no", *PRODUCT_COLUMNS), PRODUCT_COLUMNS, chosen)
