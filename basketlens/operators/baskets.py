"""Products that are bought in the same basket."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Products of a block.  A basket with more is cut into blocks, and each pair of blocks is a task's work of its own.
BLOCK = 200


def bought_together(items: DataFrame, basket: str = "order_id", product: str = "product_id") -> DataFrame:
    """One row for every two products that share a basket, the smaller first, with their ``lift``.

    ``baskets_both``, ``baskets_a`` and ``baskets_b`` count the baskets that hold both products and either.
    ``lift`` compares this with chance: 1 if the products were bought independently.  ``items`` may repeat a
    product within a basket; rows with a null basket or product don't count.

    Every shared basket counts, however large.  The products of a large basket are dealt out to blocks by hash,
    and every two blocks meet under a key of their own, so its pairs are spread over the cluster.
    """
    known = items.select(F.col(basket).alias("basket"), F.col(product).alias("product")).dropna().distinct()
    sizes = known.groupBy("basket").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    placed = known.join(sizes, "basket").withColumn("own", F.pmod(F.xxhash64("product"), F.col("blocks")).cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    first = placed.select("basket", F.col("product").alias("product_a"), F.col("own").alias("x"), every.alias("y"))
    second = placed.select("basket", F.col("product").alias("product_b"), every.alias("x"), F.col("own").alias("y"))
    pairs = first.join(second, ["basket", "x", "y"]).where("product_a < product_b")
    both = pairs.groupBy("product_a", "product_b").agg(F.count("*").alias("baskets_both"))

    alone = known.groupBy("product").agg(F.count("*").alias("baskets"))
    total = sizes.agg(F.count("*").alias("n"))
    found = (
        both.join(alone.select(F.col("product").alias("product_a"), F.col("baskets").alias("baskets_a")), "product_a")
        .join(alone.select(F.col("product").alias("product_b"), F.col("baskets").alias("baskets_b")), "product_b")
        .crossJoin(F.broadcast(total))  # one row
    )
    lift = F.col("baskets_both") * F.col("n") / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    return found.select("product_a", "product_b", "baskets_both", "baskets_a", "baskets_b", lift.alias("lift"))
