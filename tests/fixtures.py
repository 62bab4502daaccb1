"""Small hand-built inputs with hand-derived expectations.

All rows are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ORDER_SCHEMA = (
    "line_index BIGINT, order_id STRING, sellout_date STRING, consumer_id STRING, quantity INT, "
    "net_value_dkk DOUBLE, store_id STRING, store_type STRING, product_id_with_size STRING"
)
PRODUCT_SCHEMA = (
    "product_id_with_size STRING, product_id STRING, category STRING, collection STRING, "
    "color STRING, metal STRING, theme STRING"
)

EDGE_LINES = [
    (0, "o1", "2023-12-04", "c1", 1, 100.0, "s1", "Online", "A-50"),
    (1, "o1", "2023-12-04", "c1", 1, 120.0, "s1", "Online", "A-52"),
    (2, "o2", "2023-12-10", "c1", -3, -90.0, "s2", "Concept Store", "C-1"),
    (3, "o3", "2023-12-05", "c2", 1, 50.0, "s1", "Online", "A-50"),
    (4, "o4", "2023-12-09", "c2", 1, 70.0, "s3", "Shop In Shop", "B-1"),
    (5, "o5", "2023-12-06", "c3", -1, -40.0, "s2", "Concept Store", "B-1"),
    (6, "o6", "2023-12-31", "c4", 2, 200.0, "s2", "Concept Store", "B-1"),
    (7, "o6", "2023-12-31", "c4", 3, -20.0, "s2", "Concept Store", "X-9"),
    (8, "o7", "2024-01-03", "c5", 1, 30.0, "s1", "Online", "X-9"),
    (9, "o8", "2023-11-06", None, 1, 60.0, "s2", "Concept Store", "A-50"),
    (10, "o9", "2023-12-07", "c6", 1, 80.0, "s1", "Online", "C-1"),
    (11, "o10", "2023-12-08", "c6", -2, 15.0, "s1", "Online", "A-50"),
    (12, "o10", "2023-12-08", "c6", -1, -25.0, "s1", "Online", "D-1"),
    (13, "o11", "2023-12-01", "c7", 1, None, "s1", "Online", "C-1"),
    (14, "o12", "2023-12-02", "c8", 0, 0.0, "s1", "Online", "C-1"),
]

EDGE_PRODUCTS = [
    ("A-50", "A", "1", "1", "1", "3", "sea"),
    ("A-52", "A", "1", "1", "1", "3", "sea"),
    ("B-1", "B", "2", "1", "2", "10", None),
    ("C-1", "C", "2", "2", "2", "1", None),
    ("D-1", "D", "3", None, None, None, None),
]

# consumer, recency, baskets, spend, refund, net, average, items, distinct, returned,
# weekday, metal, store type, theme  (reference date 2024-01-01)
EDGE_FEATURES = {
    "c1": (22, 2, 220.0, 90.0, 130.0, 220.0, 2, 1, -3, 6, "1", "Concept Store", 1),
    "c2": (23, 2, 120.0, None, 120.0, 60.0, 2, 2, None, 1, "10", "Online", 0),
    "c3": (26, 1, None, 40.0, -40.0, None, None, None, -1, 2, "10", "Concept Store", None),
    "c4": (1, 1, 180.0, None, 180.0, 180.0, 2, 1, None, 6, "10", "Concept Store", 0),
    "c5": (-2, 1, 30.0, None, 30.0, 30.0, 1, 0, None, 2, None, "Online", 0),
    "c6": (24, 2, 80.0, 40.0, 70.0, 80.0, 1, 1, -3, 4, "3", "Online", 1),
    "c7": (31, 1, 0.0, None, 0.0, 0.0, None, None, None, 4, "1", "Online", None),
    "c8": (30, 1, None, None, 0.0, None, None, None, None, 5, None, "Online", None),
}


def edge_lines(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(EDGE_LINES, ORDER_SCHEMA)


def edge_products(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(EDGE_PRODUCTS, PRODUCT_SCHEMA)
