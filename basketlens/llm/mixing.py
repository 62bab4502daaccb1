"""Mix sources to target sizes by entropy balancing.

Each document gets a rate, how often the mix takes it on average.  Of all rates that give each source
its target of words, entropy balancing picks those that stray least from one.  They have the form
``exp(tilt * size)``, cut off at the most copies allowed, with one tilt per source.  The tilts solve a
convex problem, by Newton's method over sums that Spark makes anew in each step.  A source that has to
shrink loses long documents first, since they cost fewer changes, and one that has to grow repeats them.

Only DataFrame expressions are used.  Documents of one source and size have the same rate, so the steps
run on counts by source and size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.llm.words import WORD
from basketlens.session import checkpoint

MOST_COPIES = 3
TOLERANCE = 1e-6
MOST_STEPS = 100
#: About how many documents of a source are rounded together, and from how many offsets the best is taken.
SHARD, OFFSETS = 1000, 32


def n_words(text: str | Column) -> Column:
    """Number of words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def targets(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: int = MOST_COPIES) -> DataFrame:
    """``sizes`` (``source``, ``source_size``) with ``target``.

    The sources, by code point with null last, have the given weights in turn.  They share the total size
    in proportion to the weights; what a source would get beyond ``most`` times its size is shared among the
    others in the same way.  There is one row per source, so their order may pass through one task.
    """
    by_name = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    rows = sizes.withColumn("weight", weight).withColumn("limit", most * F.col("source_size"))
    # sources reach their limit in the order of limit per weight
    before = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), F.col("source").cast("binary"))
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    weights_left = F.sum("weight").over(before.rowsBetween(0, Window.unboundedFollowing))
    rows = rows.withColumn("level", left / weights_left).withColumn("full", F.col("limit") <= F.col("level") * F.col("weight"))
    # the level that holds is that of the first source that stays below its limit
    level = F.min(F.when(~F.col("full"), F.struct(F.col("limit") / F.col("weight"), F.col("level")))).over(everything)["level"]
    target = F.when(F.col("full"), F.col("limit")).otherwise(level * F.col("weight")).cast("double")
    return rows.select("source", "source_size", F.least(target, F.col("limit").cast("double")).alias("target"))


def tilts(counts: DataFrame, goals: DataFrame, most: int = MOST_COPIES) -> DataFrame:
    """``source`` and ``tilt``: with rates of ``least(most, exp(tilt * size))`` each source has its target.

    ``counts`` has ``source``, ``size`` (above zero) and ``n``.  Null tilts mean that each document is taken ``most`` times.
    Newton steps on the logarithm of the sum are kept within bounds that close in on the root.
    """
    sizes = counts.groupBy(F.col("source").alias("of")).agg(F.min("size").alias("least"), F.sum(F.col("size") * F.col("n")).alias("all"))
    start = goals.select("source", "target").join(sizes, F.col("source").eqNullSafe(F.col("of")))
    open_ = F.col("target") < most * F.col("all") * (1 - TOLERANCE)
    # a little room, since the root lies on a bound where all documents have one size
    high = 1.01 * F.log(F.lit(float(most))) / F.col("least")
    low = 1.01 * F.least(F.lit(0.0), F.log(F.col("target") / F.col("all")) / F.col("least"))
    now = checkpoint(start.select("of", "target", low.alias("low"), high.alias("high"), F.when(open_, F.lit(0.0)).alias("tilt"), (~open_).alias("done")))
    rate = F.least(F.lit(float(most)), F.exp(F.col("tilt") * F.col("size")))
    taken = F.col("size") * F.col("n") * rate
    for _ in range(MOST_STEPS):
        if now.where("not done").isEmpty():
            return now.select(F.col("of").alias("source"), "tilt")
        slope = F.when(rate < most, taken * F.col("size")).otherwise(0.0)
        sums = counts.join(now.where("not done").select("of", "tilt"), F.col("source").eqNullSafe(F.col("of")))
        sums = sums.groupBy(F.col("source").alias("at")).agg(F.sum(taken).alias("sum"), F.sum(slope).alias("slope"))
        step = now.join(sums, F.col("of").eqNullSafe(F.col("at")), "left")
        above = F.col("sum") > F.col("target")
        low, high = F.when(above, F.col("low")).otherwise(F.col("tilt")), F.when(above, F.col("tilt")).otherwise(F.col("high"))
        newton = F.col("tilt") - F.log(F.col("sum") / F.col("target")) * F.col("sum") / F.nullif(F.col("slope"), F.lit(0.0))
        done = F.col("done") | (F.abs(F.col("sum") - F.col("target")) <= TOLERANCE * F.col("target")) | (F.abs(high - low) <= 1e-15)
        within = F.when(newton.between(low, high), newton).otherwise((low + high) / 2)
        tilt = F.when(done, F.col("tilt")).otherwise(within)
        now = checkpoint(step.select("of", "target", F.when(F.col("done"), F.col("low")).otherwise(low).alias("low"), F.when(F.col("done"), F.col("high")).otherwise(high).alias("high"), tilt.alias("tilt"), done.alias("done")))
    raise RuntimeError(f"the rates didn't settle in {MOST_STEPS} steps")


def copies(docs: DataFrame, size: str, source: str, order: str, weights: tuple[float, ...] = (1, 2, 3), most: int = MOST_COPIES) -> DataFrame:
    """``docs`` with ``copies`` (0 to ``most``), ``source_size`` and ``target``, in columns beside the struct ``row``.

    Rates are rounded so that copies add up.  Some thousand documents of a source, dealt by hash, are put in
    order of size, and their rates are summed up; a document gets a copy for each whole number that the sum
    passes.  So the words taken are never off by more than one document, and of 32 offsets for the sum the one
    that comes nearest is taken.  ``order`` and the size make reruns agree.  A document of size zero is taken once.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(size).alias("size"), F.col(source).alias("source"), F.xxhash64(order, size).alias("hash"))
    counts = checkpoint(rows.groupBy("source", "size").agg(F.count("*").alias("n")))
    sizes = counts.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"), F.sum("n").alias("source_n"))
    goals = checkpoint(targets(sizes.select("source", "source_size"), weights, most))
    found = tilts(counts.where("size > 0"), goals.where("source_size > 0"), most)
    facts = goals.join(sizes.select(F.col("source").alias("s"), "source_n"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
    facts = facts.join(found.select(F.col("source").alias("s"), "tilt"), F.col("source").eqNullSafe(F.col("s")), "left").drop("s")
    facts = checkpoint(facts.withColumnRenamed("source", "of"))
    rate = F.when(F.col("size") == 0, 1.0).otherwise(F.coalesce(F.least(F.lit(float(most)), F.exp(F.col("tilt") * F.col("size"))), F.lit(float(most))))
    shard = F.pmod("hash", F.ceil(F.col("source_n") / SHARD))
    rows = rows.join(facts, F.col("source").eqNullSafe(F.col("of"))).withColumns({"rate": rate, "shard": shard})
    line = Window.partitionBy("of", "shard").orderBy(F.desc("size"), "hash")
    rows = rows.withColumn("passed", F.sum("rate").over(line.rowsBetween(Window.unboundedPreceding, 0)))

    def rounded(offset: Column) -> Column:
        # sums of rates are rounded first, so that whole rates give the same copies at any offset
        return F.greatest(F.lit(0), F.least(F.lit(most), (F.floor(F.round("passed", 6) + offset) - F.floor(F.round(F.col("passed") - F.col("rate"), 6) + offset)))).cast("int")

    together = Window.partitionBy("of", "shard")
    off = [F.abs(F.sum(F.col("size") * (rounded(F.lit((i + 0.5) / OFFSETS)) - F.col("rate"))).over(together)) for i in range(OFFSETS)]
    best = F.array_min(F.array(*[F.struct(o.alias("off"), F.lit((i + 0.5) / OFFSETS).alias("offset")) for i, o in enumerate(off)]))["offset"]
    return rows.withColumn("offset", best).select("row", "size", "source_size", "target", rounded(F.col("offset")).alias("copies"))
