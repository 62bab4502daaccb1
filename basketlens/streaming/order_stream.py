"""Streaming ingestion of order-file deliveries with incrementally maintained tables.

Deliveries land as Parquet files in a landing folder (one folder per day of arrival).
``readStream`` picks them up in micro-batches of about as many bytes, however many
deliveries those are; ``foreachBatch`` then, per batch:

1. parses the lines with the fixed order schema (same rules as the batch job);
2. drops lines already ingested - within the batch, and against earlier batches
   (of whose clean lines only file names and line numbers are read, within the batch's
   range of file names);
3. writes the new clean lines and the malformed lines under ``batch_id=<id>``;
4. folds the new lines into the daily net value table and into the per-consumer
   partial aggregates, rewriting only the buckets that hold the batch's days and
   consumers (``keyed_state``).

Every output of a batch is written to a path named by the batch id with overwrite
semantics, and every fold reads only versions older than the batch.  If a batch is
executed again after a failure it therefore reproduces the same outputs instead of
adding to them; the streaming checkpoint records which batches are committed, so a
restart resumes after the last one.  All folds are order-independent (first copy
wins, sums, maxima), so batch boundaries and arrival order do not change results.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketlens.functions.columns import sale_date
from basketlens.operators.enrich import enrich_lines
from basketlens.operators.features import consumer_partials, features_from_partials, merge_partials
from basketlens.sources import feeds
from basketlens.sources.tables import FEED_COLUMNS
from basketlens.streaming.keyed_state import KeyedState, finished

#: Bytes of landed files in a batch, about, unless their number is limited.
BATCH_BYTES = 64 << 20
FEED_SCHEMA = "file_name string, feed string, line_no int, received_at timestamp, raw_line string"
CLEAN_COLUMNS = ["file_name", "line_no"] + [name for name, _ in feeds.ORDER_FIELDS]


def stage_deliveries(feed: DataFrame, landing_dir: str, feed_kind: str = feeds.ORDER_FEED) -> str:
    """Lay delivered lines out as landing files, one folder per day of arrival, as an upstream system would."""
    deliveries = feed.where(F.col("feed") == feed_kind).withColumn("received_on", F.to_date("received_at"))
    (
        deliveries.repartition("received_on")
        .write.mode("append")
        .partitionBy("received_on")
        .parquet(landing_dir)
    )
    return landing_dir


class OrderStream:
    """Paths and batch logic of one streaming ingestion (see module docstring)."""

    def __init__(self, spark: SparkSession, root: str, products: DataFrame | None = None,
                 reference_date: str = "2024-01-01", buckets: int = 64):
        self.spark = spark
        self.root = root.rstrip("/")
        self.products = products
        self.reference_date = reference_date
        self.daily = KeyedState(spark, posixpath.join(self.root, "daily_net_value"), "sellout_date", buckets=8)
        self.partials = KeyedState(spark, posixpath.join(self.root, "consumer_partials"), "consumer_id", buckets)
        self.features = KeyedState(spark, posixpath.join(self.root, "consumer_features"), "consumer_id", buckets)

    # paths
    @property
    def clean_dir(self) -> str:
        return posixpath.join(self.root, "order_lines")

    @property
    def quarantine_dir(self) -> str:
        return posixpath.join(self.root, "quarantine")

    @property
    def checkpoint_dir(self) -> str:
        return posixpath.join(self.root, "_checkpoint")

    # batch logic
    def _clean_schema(self) -> StructType:
        none = self.spark.createDataFrame([], FEED_SCHEMA)
        return feeds.clean_order_lines(feeds.parse_order_lines(none)).select(*CLEAN_COLUMNS).schema

    def _read_clean(self, *paths: str) -> DataFrame:
        """Clean lines of some batches."""
        reader = self.spark.read.schema(self._clean_schema()).option("basePath", self.clean_dir)
        return reader.parquet(*paths).select(*CLEAN_COLUMNS)

    def _previous_clean(self, batch_id: int, parsed: DataFrame) -> DataFrame | None:
        """File names and line numbers of earlier batches' clean lines, within the range of file names in ``parsed``."""
        earlier = [b for b in finished(self.spark, self.clean_dir, "batch_id") if b < batch_id]
        if not earlier:
            return None
        paths = [posixpath.join(self.clean_dir, f"batch_id={b}") for b in earlier]
        first, last = parsed.agg(F.min("file_name"), F.max("file_name")).first()
        return self._read_clean(*paths).where(F.col("file_name").between(first, last)).select("file_name", "line_no")

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        parsed = feeds.parse_order_lines(batch.select(*FEED_COLUMNS)).cache()
        try:
            new = feeds.clean_order_lines(parsed)
            prev = self._previous_clean(batch_id, parsed)
            if prev is not None:
                new = new.join(prev, ["file_name", "line_no"], "left_anti")
            new = new.select(*CLEAN_COLUMNS)
            clean_path = posixpath.join(self.clean_dir, f"batch_id={batch_id}")
            new.write.mode("overwrite").parquet(clean_path)
            feeds.malformed_rows(parsed).write.mode("overwrite").parquet(
                posixpath.join(self.quarantine_dir, f"batch_id={batch_id}")
            )
            added = self._read_clean(clean_path)
            self._fold_daily(added, batch_id)
            if self.products is not None:
                self._fold_features(added, batch_id)
        finally:
            parsed.unpersist()

    def _fold_daily(self, added: DataFrame, batch_id: int) -> None:
        d = sale_date("sellout_date")
        v = F.col("net_value_dkk")
        batch_days = (
            added.select(d.alias("sellout_date"), F.coalesce(F.when(~F.isnan(v), v), F.lit(0.0)).alias("v"))
            .where(F.col("sellout_date").isNotNull())
            .groupBy("sellout_date")
            .agg(F.sum("v").alias("net_value_dkk"), F.count(F.lit(1)).alias("lines"))
        )

        def add(old: DataFrame | None, days: DataFrame) -> DataFrame:
            both = old.unionByName(days) if old else days
            return both.groupBy("sellout_date").agg(*[F.sum(c).alias(c) for c in ("net_value_dkk", "lines")])

        self.daily.update(batch_days, batch_id, add)

    def _fold_features(self, added: DataFrame, batch_id: int) -> None:
        lines = added.withColumn("line_index", F.lit(None).cast("bigint"))
        changes = consumer_partials(enrich_lines(lines, self.products)).cache()
        try:
            touched = self.partials.buckets_of(changes)
            self.partials.update(changes, batch_id, lambda old, new: merge_partials(old.unionByName(new)) if old else new, touched)
            state = self.partials.read(batch_id + 1, touched)
            if state is not None:
                consumers = changes.select("consumer_id").distinct()
                updated = features_from_partials(state.join(consumers, "consumer_id", "left_semi"), self.reference_date)
                others = lambda old: old.join(consumers, "consumer_id", "left_anti")
                self.features.update(updated, batch_id, lambda old, new: others(old).unionByName(new) if old else new)
        finally:
            changes.unpersist()

    # driving the stream
    def run(self, landing_dir: str, max_files_per_trigger: int | None = None, feed_schema=None) -> None:
        """Process everything available in the landing folder, then stop (restartable).

        A batch has about ``BATCH_BYTES``, or up to ``max_files_per_trigger`` files.
        """
        schema = feed_schema or self.spark.read.parquet(landing_dir).schema
        limit = ("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else ("maxBytesPerTrigger", BATCH_BYTES)
        stream = (
            self.spark.readStream.schema(schema)
            .option(*limit)
            .parquet(landing_dir)
            .where(F.col("feed") == feeds.ORDER_FEED)
        )
        query = (
            stream.writeStream.foreachBatch(self.process_batch)
            .option("checkpointLocation", self.checkpoint_dir)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()

    # results
    def clean_lines(self) -> DataFrame:
        paths = [posixpath.join(self.clean_dir, f"batch_id={b}") for b in finished(self.spark, self.clean_dir, "batch_id")]
        return self._read_clean(*paths) if paths else self.spark.createDataFrame([], self._clean_schema())

    def quarantine(self) -> DataFrame:
        return self.spark.read.parquet(self.quarantine_dir)

    def daily_net_value(self) -> DataFrame:
        days = self.daily.read()
        return self.spark.createDataFrame([], "sellout_date DATE, net_value_dkk DOUBLE, lines BIGINT") if days is None else days

    def consumer_features(self) -> DataFrame:
        found = self.features.read()
        if found is None:
            raise RuntimeError("no consumer features yet")
        return found
