"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.session import checkpoint


def _large_star(links: DataFrame) -> DataFrame:
    """Tie each node's larger neighbours to its smallest one."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Tie each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """Smallest node of the component of each linked node.

    ``links`` has two columns of numbers, one row per link; direction, repeats and links of a
    node to itself don't matter.  Returns ``node`` and ``component``, one row for each node
    that has a link to another one, the smallest node of a component excepted.

    Alternates large-star and small-star steps (Kiveris and others, 2014) until the links no
    longer change.  Each step groups by node with map-side minima, so a node with very many
    links doesn't gather them in one task.
    """
    a, b = links.columns
    links = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    links = checkpoint(links)
    before = None
    while True:
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before or now[0] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
        links = checkpoint(_small_star(_large_star(links)))
