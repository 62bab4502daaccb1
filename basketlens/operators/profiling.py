"""Data-quality profiling of the raw and enriched tables.

Each profile is a single aggregate over the table (one scan), unpivoted into
rows afterwards, so wide tables never cost one pass per column.
"""

from __future__ import annotations

from itertools import accumulate
from math import inf, isfinite

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from basketlens.functions.columns import sale_date
from basketlens.functions.stats import exact_quantiles


def _unpivot_row(df: DataFrame, items: list[tuple[str, ...]], fields: list[str]) -> DataFrame:
    """Turn one aggregated row into several rows with ``inline`` (lazily)."""
    structs = [
        F.struct(*[(F.lit(v) if not isinstance(v, Column) else v).alias(f) for v, f in zip(item, fields)])
        for item in items
    ]
    return df.select(F.inline(F.array(*structs)))


def table_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: position, SQL type, non-null count, table rows and columns."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count(F.col(f"`{c}`")).alias(f"__nn{i}") for i, c in enumerate(df.columns)]
    row = df.agg(*aggs)
    items = [
        (
            F.lit(table_name),
            F.lit(i + 1),
            F.lit(name),
            F.lit(dtype),
            F.col(f"__nn{i}"),
            F.col("__rows"),
            F.lit(len(df.columns)),
        )
        for i, (name, dtype) in enumerate(df.dtypes)
    ]
    fields = ["table_name", "position", "column_name", "data_type", "non_null", "row_count", "column_count"]
    return _unpivot_row(row, items, fields)


def null_counts(df: DataFrame, table_name: str) -> DataFrame:
    """Nulls per column (a floating NaN counts as null; an empty string does not)."""
    aggs = []
    for i, field in enumerate(df.schema.fields):
        c = F.col(f"`{field.name}`")
        missing = c.isNull()
        if isinstance(field.dataType, (DoubleType, FloatType)):
            missing = missing | F.isnan(c)
        aggs.append(F.count_if(missing).alias(f"__n{i}"))
    row = df.agg(*aggs)
    items = [(F.lit(table_name), F.lit(f.name), F.col(f"__n{i}")) for i, f in enumerate(df.schema.fields)]
    return _unpivot_row(row, items, ["table_name", "column_name", "null_count"])


def numeric_summary(df: DataFrame, columns: list[str], subset: str) -> list[tuple]:
    """count, mean, sample std, min, exact quartiles and max for each column.

    Returns plain tuples (a bounded summary); quartiles use the distributed exact
    quantile search rather than buffering every value in one task.
    """
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        x = F.when(~F.isnan(x), x)
        aggs += [
            F.count(x).alias(f"{c}__count"),
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__std"),
            F.min(x).alias(f"{c}__min"),
            F.max(x).alias(f"{c}__max"),
        ]
    stats = df.agg(*aggs).first()
    out = []
    for c in columns:
        count = stats[f"{c}__count"]
        if count:
            p25, p50, p75 = exact_quantiles(df, c, [0.25, 0.5, 0.75])
        else:
            p25 = p50 = p75 = None
        out.append(
            (
                subset,
                c,
                count,
                stats[f"{c}__mean"],
                stats[f"{c}__std"],
                stats[f"{c}__min"],
                p25,
                p50,
                p75,
                stats[f"{c}__max"],
            )
        )
    return out


NUMERIC_SUMMARY_SCHEMA = (
    "subset STRING, column_name STRING, count BIGINT, mean DOUBLE, std DOUBLE, min DOUBLE, "
    "p25 DOUBLE, p50 DOUBLE, p75 DOUBLE, max DOUBLE"
)


def categorical_summary(df: DataFrame, columns: list[str]) -> DataFrame:
    """count, distinct count, most frequent value (ties to the smallest) and its frequency."""
    stacked = df.select(
        F.inline(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
        )
    )
    freq = stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    known = F.col("value").isNotNull()
    summary = freq.groupBy("column_name").agg(
        F.coalesce(F.sum(F.when(known, F.col("n"))), F.lit(0)).cast("bigint").alias("count"),
        F.count_if(known).alias("unique"),
        F.expr("min_by(value, named_struct('neg_n', -n, 'value', value)) FILTER (WHERE value IS NOT NULL)").alias(
            "top"
        ),
        F.max(F.when(known, F.col("n"))).alias("freq"),
    )
    return summary


def pearson(df: DataFrame, x: str, y: str) -> DataFrame:
    """Sample Pearson correlation over complete rows; null (not an error) when undefined."""
    xs, ys = F.col(x).cast("double"), F.col(y).cast("double")
    complete = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    return complete.agg(
        F.count(F.lit(1)).alias("n"),
        F.try_divide(
            F.regr_sxy(ys, xs), F.sqrt(F.regr_sxx(ys, xs) * F.regr_syy(ys, xs))
        ).alias("pearson"),
    )


def _in_ranges(values: DataFrame, col: str, ranges: int) -> DataFrame:
    """Add ``<col>_range``: numbers of consecutive value ranges that hold about equally many rows each."""
    shares = [i / ranges for i in range(1, ranges)]
    bounds = values.approxQuantile(col, shares, 0.1 / ranges)
    inner = sorted({b for b in bounds if isfinite(b)}) or [0.0]
    bucket = Bucketizer(splits=[-inf, *inner, inf], inputCol=col, outputCol=f"{col}_range", handleInvalid="keep")
    return bucket.transform(values).withColumn(f"{col}_range", F.col(f"{col}_range").cast("int"))


def kendall_tau_b(df: DataFrame, x: str, y: str, ranges: int = 200) -> DataFrame:
    """Exact Kendall tau-b without a row-level self-join.

    Rows collapse into cells ``(x, y, count)``.  x is replaced by its dense rank r.
    Every pair of rows with different ranks has one highest differing bit b of r:
    grouping cells by ``(b, r >> (b + 1))`` splits each group into a lower half
    (bit b = 0, smaller x) and an upper half.  Within a group, ordered by y, a
    running count of lower-half rows tells each upper-half cell how many lower rows
    lie below and above its y, which is its contribution to C - D.  Each pair is
    counted at exactly one bit, so S = C - D is exact, with O(cells * log(ranks)) work.
    Tied-pair counts come from per-value counts.

    Ranks and running counts are taken within value ranges, to which what lies in the
    ranges before is added: no task sorts more than about one in ``ranges`` of the values.
    """
    complete = df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(
        F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")
    )
    cells = complete.groupBy("x", "y").agg(F.count(F.lit(1)).alias("c")).cache()
    try:
        tied = lambda n: F.sum(F.col(n).cast("double") * (F.col(n) - 1) / 2)
        xs = _in_ranges(cells.groupBy("x").agg(F.sum("c").alias("nx")), "x", ranges)
        held = xs.groupBy("x_range").agg(F.count(F.lit(1)).alias("levels"), F.sum("nx").alias("n"), tied("nx").alias("tx"))
        held = sorted(held.collect())  # one row per range
        n, tx = sum(r["n"] for r in held), sum(r["tx"] for r in held)
        if n < 2:
            return df.sparkSession.createDataFrame([(n, None)], "n BIGINT, kendall_tau_b DOUBLE")
        ty = cells.groupBy("y").agg(F.sum("c").alias("ny")).agg(tied("ny")).first()[0]
        starts = list(accumulate((r["levels"] for r in held), initial=0))
        before = df.sparkSession.createDataFrame([(r["x_range"], at) for r, at in zip(held, starts)], "x_range INT, before BIGINT")
        place = F.dense_rank().over(Window.partitionBy("x_range").orderBy("x")) - 1
        ranks = xs.withColumn("place", place).join(F.broadcast(before), "x_range")
        ranks = ranks.select("x", (F.col("before") + F.col("place")).alias("r"))

        bits = F.sequence(F.lit(0), F.lit(max(1, (starts[-1] - 1).bit_length()) - 1))
        by_bit = _in_ranges(cells, "y", ranges).join(ranks, "x").select("y", "y_range", "c", "r", F.explode(bits).alias("b"))
        upper = F.expr("shiftright(r, b) & 1") == 1
        halves = by_bit.groupBy("b", F.expr("shiftright(r, b + 1)").alias("prefix"), "y_range", "y").agg(
            F.sum(F.when(upper, 0).otherwise(F.col("c"))).cast("double").alias("lower"),
            F.sum(F.when(upper, F.col("c")).otherwise(0)).cast("double").alias("upper"),
        )

        def below(*group: str, order: str) -> Column:
            earlier = Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
            return F.coalesce(F.sum("lower").over(earlier), F.lit(0.0))

        # with l lower rows in a group, an upper row has below - above = 2 * below + same - l
        group = ["b", "prefix"]
        within = halves.withColumn("twice", F.col("upper") * (2 * below(*group, "y_range", order="y") + F.col("lower")))
        sums = [F.sum(c).alias(c) for c in ("twice", "lower", "upper")]
        per_range = within.groupBy(*group, "y_range").agg(*sums)
        across = per_range.withColumn("twice", F.col("twice") + 2 * F.col("upper") * below(*group, order="y_range"))
        s = across.groupBy(*group).agg(*sums).agg(F.sum(F.col("twice") - F.col("upper") * F.col("lower"))).first()[0]
    finally:
        cells.unpersist()
    n0 = n * (n - 1) / 2.0
    denom = (n0 - tx) * (n0 - ty)
    tau = s / denom ** 0.5 if denom > 0 else None
    return df.sparkSession.createDataFrame([(n, tau)], "n BIGINT, kendall_tau_b DOUBLE")


def date_validity(df: DataFrame, col: str = "sellout_date") -> DataFrame:
    """Row counts by whether the date parses; the flag is true or null, never false."""
    flag = F.when(sale_date(col).isNotNull(), F.lit(True)).alias(f"{col}_is_valid_date")
    return df.groupBy(flag).agg(F.count(F.lit(1)).alias("count"))


QUALITY_GROUPINGS = {
    1: ["consumer_id_is_null", "product_id_is_null", "quantity_is_negative", "store_type"],
    2: ["quantity_is_negative", "store_type"],
    3: ["product_id_is_null", "quantity"],
    4: ["consumer_id_is_null", "store_type"],
}
QUALITY_COLUMNS = ["consumer_id_is_null", "product_id_is_null", "quantity_is_negative", "store_type", "quantity"]


def quality_breakdown(flagged: DataFrame) -> DataFrame:
    """Line counts (non-null order ids) by four groupings of the quality flags, in one pass."""
    sets = [[F.col(c) for c in cols] for cols in QUALITY_GROUPINGS.values()]
    gid_to_grouping = {}
    for g, cols in QUALITY_GROUPINGS.items():
        gid = 0
        for i, c in enumerate(QUALITY_COLUMNS):
            if c not in cols:
                gid |= 1 << (len(QUALITY_COLUMNS) - 1 - i)
        gid_to_grouping[gid] = g
    grouping = None
    for gid, g in gid_to_grouping.items():
        cond = F.col("__gid") == gid
        grouping = F.when(cond, F.lit(g)) if grouping is None else grouping.when(cond, F.lit(g))
    agg = flagged.groupingSets(sets, *[F.col(c) for c in QUALITY_COLUMNS]).agg(
        F.grouping_id(*[F.col(c) for c in QUALITY_COLUMNS]).alias("__gid"),
        F.count("order_id").alias("total_rows"),
    )
    return agg.select(grouping.alias("grouping"), *QUALITY_COLUMNS, "total_rows")


def discount_breakdown(enriched: DataFrame) -> DataFrame:
    """Discount lines (positive quantity, negative value) by attribute combination."""
    keys = ["collection", "color", "metal", "theme", "store_type"]
    disc = enriched.where((F.col("quantity") > 0) & (F.col("net_value_dkk") < 0))
    return disc.groupBy(*keys).agg(F.count("order_id").alias("n_rows"))


def approx_quantiles(df: DataFrame, columns: list[str], probs: list[float], accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles with rank error at most 1 / accuracy, in one bounded-memory pass."""
    aggs = [F.percentile_approx(F.col(c).cast("double"), probs, accuracy).alias(c) for c in columns]
    row = df.agg(*aggs)
    items = [(F.lit(c), F.lit(p), F.col(c)[i]) for c in columns for i, p in enumerate(probs)]
    return _unpivot_row(row, items, ["column_name", "p", "value"])


def key_uniqueness(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """One row: rows, different keys, keys on several rows, and those of them whose rows differ.

    Equal rows are counted first, so a key that repeats very often is spread over many tasks.
    """
    variants = df.groupBy(*df.columns).agg(F.count("*").alias("_rows"))
    keys = variants.groupBy(key).agg(F.sum("_rows").alias("_rows"), F.count("*").alias("_variants"))
    repeated = F.col("_rows") > 1
    return keys.agg(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.sum("_rows"), F.lit(0)).alias("total_rows"),
        F.count("*").alias("distinct_keys"),
        F.count_if(repeated).alias("repeated_keys"),
        F.count_if(repeated & (F.col("_variants") > 1)).alias("conflicting_keys"),
    )
