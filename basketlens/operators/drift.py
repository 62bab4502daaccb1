"""Distance between the distributions that two feature tables give each feature."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.operators.features import FEATURE_COLUMNS, NUMERIC_FEATURES
from basketlens.session import checkpoint


def drift(then: DataFrame, now: DataFrame, ordered: list[str] = NUMERIC_FEATURES, features: list[str] = FEATURE_COLUMNS[1:]) -> DataFrame:
    """One row per feature with its ``drift`` from 0 (same distribution) to 1 (nothing in common).

    For features in ``ordered`` it is the largest distance between the two cumulative distributions
    (Kolmogorov and Smirnov's), for the others half the sum of differences between the values' shares
    (total variation).  Doubles are compared to four decimals; a null is never at most a number.
    ``drift`` is null if a table is empty.

    The tables are reduced to counts per feature and value.  Running sums are made within 1,024 ranges of
    values per feature, and continue from the totals of the ranges before, so no task holds a whole feature.
    """

    def stacked(table: DataFrame, side: int) -> DataFrame:
        types = dict(table.dtypes)
        items = []
        for name in features:
            value = F.round(name, 4) if types[name] in ("double", "float") else F.col(name)
            number = (value + F.lit(0.0)).cast("double") if name in ordered else F.lit(None).cast("double")
            text = F.lit(None).cast("string") if name in ordered else value.cast("string")
            items.append(F.struct(F.lit(name).alias("feature"), number.alias("number"), text.alias("text")))
        return table.select(F.inline(F.array(*items)), F.lit(1 - side).cast("long").alias("a"), F.lit(side).cast("long").alias("b"))

    values = stacked(then, 0).unionByName(stacked(now, 1)).groupBy("feature", "number", "text").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    values = checkpoint(values)  # read for the sizes, the ranges and the running sums
    sizes = values.groupBy("feature").agg(F.sum("a").alias("n_a"), F.sum("b").alias("n_b"), F.min("number").alias("low"), F.max("number").alias("high"))
    place = F.try_divide(F.col("number") - F.col("low"), F.col("high") - F.col("low"))
    values = values.join(F.broadcast(sizes.where("n_a > 0 AND n_b > 0")), "feature")  # one row per feature
    values = values.withColumn("range", F.coalesce(F.floor(place * 1023), F.lit(0))).withColumn("other", ~F.col("feature").isin(ordered))

    numbers = values.where("NOT other AND number IS NOT NULL")
    ranges = numbers.groupBy("feature", "range").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    before = Window.partitionBy("feature").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("feature", "range", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in "ab"])
    within = Window.partitionBy("feature", "range").orderBy("number")
    share = lambda c: (F.col(f"{c}_before") + F.sum(c).over(within)) / F.col(f"n_{c}")
    steps = numbers.join(F.broadcast(ranges), ["feature", "range"])  # at most 1,024 rows per feature
    steps = steps.select("feature", F.abs(share("a") - share("b")).alias("gap")).groupBy("feature").agg(F.max("gap").alias("drift"))
    shares = values.where("other").groupBy("feature").agg((F.sum(F.abs(F.col("a") / F.col("n_a") - F.col("b") / F.col("n_b"))) / 2).alias("drift"))
    names = then.sparkSession.createDataFrame([(name,) for name in features], "feature string")
    return names.join(steps.unionByName(shares), "feature", "left")
