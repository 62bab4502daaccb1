from __future__ import annotations

import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from basketlens.plans.feeds import ingest_order_files
from basketlens.sources.tables import read_feed_files, read_products
from basketlens.streaming import order_stream
from basketlens.streaming.keyed_state import finished
from basketlens.streaming.order_stream import FEED_SCHEMA, OrderStream, stage_deliveries
from basketlens.operators.enrich import enrich_lines
from basketlens.operators.features import consumer_features


def test_stream_with_restart_equals_batch(spark, sf001, scratch_dir):
    feed = read_feed_files(spark, sf001)
    orders = feed.where(F.col("feed") == "order")
    cut = orders.select(F.percentile_approx("received_at", 0.5)).first()[0]
    landing = os.path.join(scratch_dir, "landing")
    stream = OrderStream(spark, os.path.join(scratch_dir, "tables"), read_products(spark, sf001))

    # First run sees the earlier deliveries only, then stops.
    stage_deliveries(orders.where(F.col("received_at") <= cut), landing)
    stream.run(landing, max_files_per_trigger=2)
    # Later deliveries arrive; the restarted stream resumes from its checkpoint.
    stage_deliveries(orders.where(F.col("received_at") > cut), landing)
    stream.run(landing, max_files_per_trigger=3)
    # A third run with nothing new changes nothing.
    stream.run(landing)

    batch = ingest_order_files(spark, sf001, os.path.join(scratch_dir, "batch"))
    assert sorted(stream.clean_lines().collect()) == sorted(batch.collect())

    expected_daily = (
        batch.withColumn("d", F.try_to_date("sellout_date", "yyyy-MM-dd"))
        .where(F.col("sellout_date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & F.col("d").isNotNull())
        .groupBy(F.col("d").alias("sellout_date"))
        .agg(F.sum(F.coalesce("net_value_dkk", F.lit(0.0))).alias("net_value_dkk"), F.count(F.lit(1)).alias("lines"))
    )
    got = {r["sellout_date"]: (round(r["net_value_dkk"], 6), r["lines"]) for r in stream.daily_net_value().collect()}
    want = {r["sellout_date"]: (round(r["net_value_dkk"], 6), r["lines"]) for r in expected_daily.collect()}
    assert got == want

    lines = batch.withColumn("line_index", F.lit(None).cast("bigint"))
    want_features = consumer_features(enrich_lines(lines, read_products(spark, sf001)))

    def norm(df):
        return sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect())

    assert norm(stream.consumer_features().select(*want_features.columns)) == norm(want_features)


def test_batches_without_new_lines(spark, scratch_dir):
    """A file delivered again, and one with malformed lines only, each in a batch of its own."""
    # Deliveries made up for the test.
    header = (1, ",order_id,sellout_date,consumer_id,quantity,net_value_dkk,store_id,store_type,product_id_with_size")
    good = [header, (2, "0,11,2022-01-05,7,1,10.5,DK0001,Online,A-50"), (3, ",12,2022-01-06,8,2,20,DK0001,Online,B")]
    bad = [header, (2, "0,13,2022-01-07,9,x,1.0,DK0001,Online,C")]
    landing = os.path.join(scratch_dir, "landing")
    stream = OrderStream(spark, os.path.join(scratch_dir, "tables"))
    for day, (name, lines) in enumerate([("orders_a.csv", good), ("orders_a.csv", good), ("orders_b.csv", bad), ("orders_a.csv", good)], 1):
        rows = [(name, "order", no, dt.datetime(2022, 1, day), text) for no, text in lines]
        stage_deliveries(spark.createDataFrame(rows, FEED_SCHEMA), landing)
        stream.run(landing, max_files_per_trigger=1)
        assert sorted(r.order_id for r in stream.clean_lines().collect()) == ["11", "12"]
        assert sum(r.lines for r in stream.daily_net_value().collect()) == 2


def _small_deliveries(spark, days: int, files: int):
    """Deliveries of one line each, made up for the test."""
    rows = [(f"orders_{day}_{i:03d}.csv", "order", 2, dt.datetime(2022, 1, day, 12), f"0,{day}{i:03d},2022-01-05,7,1,10.5,DK0001,Online,A-50")
            for day in range(1, days + 1) for i in range(files)]
    return spark.createDataFrame(rows, FEED_SCHEMA)


def test_small_deliveries_share_files(spark, scratch_dir):
    """The clean table has far fewer files than there are deliveries, and still tells which lines it has."""
    landing = os.path.join(scratch_dir, "landing")
    stream = OrderStream(spark, os.path.join(scratch_dir, "tables"))
    for _ in range(2):
        stage_deliveries(_small_deliveries(spark, 1, 100), landing)
        stream.run(landing)
        assert stream.clean_lines().count() == 100
    assert len(glob.glob(f"{stream.clean_dir}/**/*.parquet", recursive=True)) < 50


def test_batches_are_limited_by_bytes(spark, scratch_dir, monkeypatch):
    """Many small deliveries make one batch; where they have more bytes than a batch takes, they make several."""
    landing = os.path.join(scratch_dir, "landing")
    stage_deliveries(_small_deliveries(spark, 3, 70), landing)
    for most, batches in [(order_stream.BATCH_BYTES, 1), (1, 3)]:
        monkeypatch.setattr(order_stream, "BATCH_BYTES", most)
        stream = OrderStream(spark, os.path.join(scratch_dir, f"tables{most}"))
        stream.run(landing)
        assert len(finished(spark, stream.clean_dir, "batch_id")) == batches
        assert [(r.lines, r.net_value_dkk) for r in stream.daily_net_value().collect()] == [(210, 2205.0)]
