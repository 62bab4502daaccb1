from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from basketlens.plans import feeds as jobs
from basketlens.sources import feeds

FEED_SCHEMA = "file_name string, feed string, line_no int, received_at timestamp, raw_line string"
T1 = dt.datetime(2023, 1, 2, 3, 0)
T2 = dt.datetime(2023, 1, 9, 3, 0)
HEADER = ",order_id,sellout_date,consumer_id,quantity,net_value_dkk,store_id,store_type,product_id_with_size"

# Made-up delivery lines for the test, including deliberately broken ones.
ORDER_LINES = [
    ("a.csv", 1, T1, "﻿" + HEADER),
    ("a.csv", 2, T1, '0,o1,2023-01-01,c1,1,100.5,DK0001,"Concept Store",P-1'),
    ("a.csv", 3, T1, "1,o1,2023-01-01,c1,x,100,DK0001,Concept Store,P-1"),
    ("a.csv", 4, T1, "2,o2,2023-01-01,,2,1.0,DK0001,Online,P-2"),
    ("a.csv", 5, T1, "3,o3,2023-01-01,c2,1,10,5,DK0001,Online,P-2"),
    ("a.csv", 6, T1, '4,o4,2023-01-02,c3,-1,,SE0001,"Shop ""In"" Shop",'),
    ("a.csv", 6, T1, '4,o4,2023-01-02,c3,-1,,SE0001,"Shop ""In"" Shop",'),
    ("b.csv", 1, T2, HEADER),
    ("b.csv", 2, T2, "0,o9,2023-01-08,c9,1.0,5,DK0002,Online,P-3"),
    ("a.csv", 1, T2, HEADER),
    ("a.csv", 2, T2, '0,o1,2023-01-01,c1,1,100.5,DK0001,"Concept Store",P-1'),
]


@pytest.fixture(scope="module")
def feed(spark):
    rows = [(f, "order", n, t, raw) for f, n, t, raw in ORDER_LINES]
    return spark.createDataFrame(rows, FEED_SCHEMA)


def test_parse_and_quarantine(feed):
    parsed = feeds.parse_order_lines(feed)
    bad = sorted((r["file_name"], r["line_no"]) for r in feeds.malformed_rows(parsed).collect())
    assert bad == [("a.csv", 3), ("a.csv", 5), ("b.csv", 2)]
    clean = {(r["file_name"], r["line_no"]): r for r in feeds.clean_order_lines(parsed).collect()}
    assert sorted(clean) == [("a.csv", 2), ("a.csv", 4), ("a.csv", 6)]
    assert clean[("a.csv", 2)]["store_type"] == "Concept Store"
    assert clean[("a.csv", 2)]["net_value_dkk"] == 100.5
    assert clean[("a.csv", 4)]["consumer_id"] is None
    assert clean[("a.csv", 6)]["store_type"] == 'Shop "In" Shop'
    assert clean[("a.csv", 6)]["net_value_dkk"] is None
    assert clean[("a.csv", 6)]["product_id_with_size"] is None


def test_delivery_check_and_strict_load(feed):
    parsed = feeds.parse_order_lines(feed)
    checks = {(r["file_name"], r["received_at"]): r for r in feeds.delivery_check(parsed).collect()}
    assert checks[("a.csv", T1)]["data_lines"] == 5
    assert checks[("a.csv", T1)]["malformed_lines"] == 2
    assert not checks[("a.csv", T1)]["passes"]
    assert checks[("a.csv", T2)]["passes"]
    with pytest.raises(feeds.MalformedDeliveryError):
        feeds.strict_load(parsed, "a.csv", T1)
    assert feeds.strict_load(parsed, "a.csv", T2).count() == 1


def test_only_whole_deliveries_are_loaded(spark):
    # Made-up deliveries: c.csv is delivered well, then broken; d.csv only broken; e.csv well, then only its header.
    good, broken = "0,o1,2023-01-01,c{},1,5,DK0001,Online,P-1", "1,o1,2023-01-01,c1,x,5,DK0001,Online,P-1"
    rows = [("c.csv", 1, T1, HEADER), ("c.csv", 2, T1, good.format(1)), ("c.csv", 3, T1, good.format(2)), ("c.csv", 3, T1, good.format(2))]
    rows += [("c.csv", 1, T2, HEADER), ("c.csv", 2, T2, good.format(3)), ("c.csv", 3, T2, broken)]
    rows += [("d.csv", 1, T1, HEADER), ("d.csv", 2, T1, broken), ("e.csv", 1, T1, HEADER), ("e.csv", 2, T1, good.format(4)), ("e.csv", 1, T2, HEADER)]
    rows += [("f.csv", 1, T1, HEADER), ("f.csv", 2, T1, good.format(5)), ("f.csv", 1, T2, HEADER), ("f.csv", 2, T2, good.format(6))]
    feed = spark.createDataFrame([(f, "order", n, t, raw) for f, n, t, raw in rows], FEED_SCHEMA)
    parsed = feeds.parse_order_lines(feed)
    checked = feeds.delivery_check(parsed, feeds.headers(feed))
    found = {(r.file_name, r.received_at): (r.data_lines, r.malformed_lines, r.passes) for r in checked.collect()}
    assert found["e.csv", T2] == (0, 0, True) and found["c.csv", T2] == (2, 1, False) and len(found) == 7
    loaded = feeds.latest_passing_lines(parsed, checked).collect()
    assert sorted((r.file_name, r.line_no, r.consumer_id) for r in loaded) == [("c.csv", 2, "c1"), ("c.csv", 3, "c2"), ("f.csv", 2, "c6")]


def test_loaded_lines_are_those_of_passing_deliveries(spark, sf01):
    loaded = jobs.load_order_files_strict(spark, sf01).groupBy("file_name", "received_at").count().collect()
    checked = {(r.file_name, r.received_at): r for r in jobs.order_file_strict_check(spark, sf01).collect()}
    assert loaded and all(checked[r.file_name, r.received_at].passes for r in loaded)
    assert all(checked[r.file_name, r.received_at].data_lines == r["count"] for r in loaded)
    assert len({r.file_name for r in loaded}) == len(loaded)


def test_latest_product_version_wins_in_any_order(spark):
    rows = [
        ("p1.csv", 2, T1, "A-1", "A", "1", "1", "1", "3", "sea"),
        ("p2.csv", 2, T2, "A-1", "A", "1", "1", "1", None, "Sea "),
        ("p3.csv", 2, T2, "A-1", "A", "1", "1", "1", "7", "lake"),
        ("p1.csv", 3, T1, "B-1", "B", "2", "2", "2", "10", None),
    ]
    schema = ("file_name string, line_no int, received_at timestamp, product_id_with_size string, product_id string, "
              "category string, collection string, color string, metal string, theme string")
    df = spark.createDataFrame(rows, schema)
    once = sorted(feeds.latest_versions(df).collect())
    twice = sorted(feeds.latest_versions(df.unionByName(df.orderBy(F.desc("file_name")))).collect())
    assert once == twice
    got = {r["product_id_with_size"]: r for r in once}
    assert got["A-1"]["file_name"] == "p3.csv" and got["A-1"]["metal"] == "7"
    assert got["B-1"]["metal"] == "10"
