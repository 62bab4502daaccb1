"""Behavioural features per known consumer.

The thirteen features are computed in one pass over the lines instead of thirteen:

1. Each enriched line of a known consumer counts for up to five keys: its order, the
   paid product, its weekday, metal and store type.
2. ``groupBy(consumer_id, kind, key)`` adds up what each key stands for.  The lines
   are shuffled once, by consumer; those of a few extremely active consumers are added
   up where they are and shuffled by key instead.
3. ``groupBy(consumer_id)`` turns the (much smaller) partial table into one row:
   counts of keys give the distinct counts, and the heaviest key of a kind is the
   favourite.  Nothing depends on how many metals or store types there are.

Step 2's output is also a mergeable state: sums add, maxima take the larger, so the
same partial table can be kept up to date incrementally (see ``streaming``) and can be
added up to any date (see ``snapshots``).

Anonymous lines (null consumer) are removed before any shuffle; they would
otherwise form one huge group.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.functions.columns import sale_date

FEATURE_COLUMNS = [
    "consumer_id",
    "recency",
    "total_baskets",
    "total_spend_money",
    "total_refund_money",
    "total_net_revenue",
    "average_basket_spend",
    "total_items_purchased",
    "total_distinct_items_purchased",
    "total_returned_items",
    "favourite_day_of_week",
    "favourite_metal",
    "favourite_store_type",
    "prefer_theme",
]

# The nine continuous features that are scaled and projected before clustering.
NUMERIC_FEATURES = FEATURE_COLUMNS[1:10]
# The eleven numeric features described per segment.
PROFILE_FEATURES = NUMERIC_FEATURES + ["favourite_day_of_week", "prefer_theme"]

# Filled with 0 and required non-null when building the training table.
FILL_ZERO_COLUMNS = FEATURE_COLUMNS[2:11]
LONG_FEATURES = {"total_baskets", "total_items_purchased", "total_distinct_items_purchased", "total_returned_items"}
REQUIRED_COLUMNS = ["recency", "favourite_metal", "favourite_store_type", "prefer_theme"]

# Sums that the order rows of the partial table carry; other rows have only their weight.
MONEY_MEASURES = ["spend", "refund", "net"]
COUNT_MEASURES = ["items", "paid_lines", "returned", "themed", "unthemed"]

KIND_ORDER = "O"
KIND_PAID_PRODUCT = "P"
KIND_WEEKDAY = "D"
KIND_METAL = "M"
KIND_STORE_TYPE = "S"
CATEGORIES = [KIND_WEEKDAY, KIND_METAL, KIND_STORE_TYPE]


# A consumer with more lines is spread over tasks; at most so many are, and the rest have a smaller share each.
MANY_LINES, MOST_SPREAD = 1_000_000, 1000
# A line counts for several keys with ten sums each, so what a task holds is many times what it reads.
LINES_PER_TASK = 100_000


def frequent_consumers(lines: DataFrame) -> list[str]:
    """The up to 1,000 consumers with most lines, of those with over a million."""
    counts = lines.where(F.col("consumer_id").isNotNull()).groupBy("consumer_id").count().where(F.col("count") > MANY_LINES)
    return [r["consumer_id"] for r in counts.orderBy(F.desc("count"), "consumer_id").limit(MOST_SPREAD).collect()]


def tasks_for(lines: DataFrame, copies: int = 1) -> int | None:
    """How many tasks can add up the lines of known consumers in memory, each line counted ``copies`` times.

    None if there are cores enough for all of them, which Spark keeps busy by itself.
    """
    tasks = math.ceil(lines.where(F.col("consumer_id").isNotNull()).count() * copies / LINES_PER_TASK)
    return tasks if tasks > lines.sparkSession.sparkContext.defaultParallelism else None


def consumer_partials(
    enriched: DataFrame,
    returns_in_preferences: bool = True,
    by: tuple[str, ...] = (),
    spread: list[str] | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Per (consumer_id, kind, key) sums of enriched order lines, and per column in ``by``.

    Lines are put together by consumer before they count for several keys, so they are
    shuffled once.  The lines of consumers in ``spread`` stay where they are: their sums
    are made there and meet by key.  ``tasks`` says over how many tasks the consumers are
    dealt (``tasks_for``); without it Spark decides by the size of the lines alone, which
    is right for small tables.

    ``returns_in_preferences`` decides whether returned units count towards the
    favourite metal and the theme preference (absolute units over q <> 0) or only
    purchases do (units over q > 0).
    """
    value = F.col("net_value_dkk")
    base = enriched.where(F.col("consumer_id").isNotNull()).select(
        *by,
        "consumer_id",
        "order_id",
        "product_id",
        "metal",
        F.col("theme").isNotNull().alias("has_theme"),
        "store_type",
        sale_date("sellout_date").alias("d"),
        F.col("quantity").alias("q"),
        F.coalesce(F.when(~F.isnan(value), value), F.lit(0.0)).alias("v"),
    )
    place = [tasks, "consumer_id"] if tasks else ["consumer_id"]
    if spread:
        busy = F.col("consumer_id").isin(spread)
        return _line_sums(base.where(~busy).repartition(*place), returns_in_preferences, by).union(
            _line_sums(base.where(busy), returns_in_preferences, by)
        )
    return _line_sums(base.repartition(*place), returns_in_preferences, by)


def _line_sums(base: DataFrame, returns_in_preferences: bool, by: tuple[str, ...]) -> DataFrame:
    q, v = F.col("q"), F.col("v")
    paid = (q > 0) & (v > 0)
    preferred = (q != 0) if returns_in_preferences else (q > 0)
    keys = {
        KIND_ORDER: F.col("order_id"),
        KIND_PAID_PRODUCT: F.when(paid, F.col("product_id")),
        KIND_WEEKDAY: F.weekday("d").cast("string"),
        KIND_METAL: F.when(preferred, F.col("metal")),
        KIND_STORE_TYPE: F.col("store_type"),
    }
    pairs = F.array(*[F.struct(F.lit(kind).alias("kind"), key.alias("key")) for kind, key in keys.items()])
    # the order row of a line without an order still carries the line's sums
    rows = base.select(*by, "consumer_id", "d", "q", "v", "has_theme", F.inline(pairs)).where(
        F.col("key").isNotNull() | (F.col("kind") == KIND_ORDER)
    )
    of_order = F.col("kind") == KIND_ORDER
    units = F.abs(q).cast("long")
    themes = of_order & preferred & (v > 0)
    return rows.groupBy(*by, "consumer_id", "kind", "key").agg(
        F.sum(F.when(of_order, (q > 0).cast("long")).otherwise(F.coalesce(units, F.lit(0)))).alias("w"),
        F.max(F.when(of_order, F.col("d"))).alias("max_d"),
        F.sum(F.when(of_order & (q > 0), v)).alias("spend"),
        F.sum(F.when(of_order & (q < 0), F.abs(v))).alias("refund"),
        F.sum(F.when(of_order, v)).alias("net"),
        F.sum(F.when(of_order & paid, q.cast("long"))).alias("items"),
        F.sum(F.when(of_order & paid, F.lit(1).cast("long"))).alias("paid_lines"),
        F.sum(F.when(of_order & (q < 0), q.cast("long"))).alias("returned"),
        F.sum(F.when(themes, F.when(F.col("has_theme"), units).otherwise(0))).alias("themed"),
        F.sum(F.when(themes, F.when(F.col("has_theme"), F.lit(0)).otherwise(units))).alias("unthemed"),
    )


def merge_partials(partials: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Re-aggregate partial tables (e.g. an old state unioned with a new batch's partials)."""
    return partials.groupBy(*by, "consumer_id", "kind", "key").agg(
        F.sum("w").alias("w"),
        F.max("max_d").alias("max_d"),
        *[F.sum(m).alias(m) for m in MONEY_MEASURES + COUNT_MEASURES],
    )


def _favourite(kind: str) -> Column:
    # Heaviest key; ties go to the smallest key in text order.
    return F.array_min(F.filter("categories", lambda c: c["kind"] == kind))["key"]


def features_from_partials(
    partials: DataFrame, reference_date: str | Column = "2024-01-01", clean: bool = False, by: tuple[str, ...] = ()
) -> DataFrame:
    """Final feature row per consumer from the partial table (and per column in ``by``)."""
    kind = F.col("kind")
    category = F.struct("kind", (-F.col("w")).alias("lighter"), "key")
    agg = partials.groupBy(*by, "consumer_id").agg(
        F.max("max_d").alias("max_d"),
        F.count_if((kind == KIND_ORDER) & F.col("key").isNotNull()).alias("total_baskets"),
        F.count_if((kind == KIND_ORDER) & F.col("key").isNotNull() & (F.col("w") > 0)).alias("purchase_orders"),
        F.sum("spend").alias("total_spend_money"),
        F.sum("refund").alias("total_refund_money"),
        F.sum("net").alias("total_net_revenue"),
        F.sum("items").alias("total_items_purchased"),
        F.sum("paid_lines").alias("paid_lines"),
        F.count_if(kind == KIND_PAID_PRODUCT).alias("paid_products"),
        F.sum("returned").alias("total_returned_items"),
        F.count_if(kind == KIND_METAL).alias("metals"),
        F.count_if(kind == KIND_STORE_TYPE).alias("store_types"),
        # as many entries as a consumer has weekdays, metals and store types
        F.collect_list(F.when(kind.isin(CATEGORIES), category)).alias("categories"),
        F.sum("themed").alias("themed"),
        F.sum("unthemed").alias("unthemed"),
    )
    if clean:
        # The training table's conditions, stated on plain aggregate outputs so that the
        # optimizer's constraint inference never meets the favourite expressions.
        agg = agg.where("max_d IS NOT NULL AND metals > 0 AND store_types > 0 AND themed IS NOT NULL")
    reference = F.lit(reference_date).cast("date") if isinstance(reference_date, str) else reference_date

    def filled(name: str, c: Column | None = None) -> Column:
        c = F.col(name) if c is None else c
        zero = F.lit(0).cast("long") if name in LONG_FEATURES else F.lit(0.0)
        return (F.coalesce(c, zero) if clean else c).alias(name)

    weekday = _favourite(KIND_WEEKDAY).cast("int")
    return agg.select(
        *by,
        "consumer_id",
        F.datediff(reference, F.col("max_d")).alias("recency"),
        filled("total_baskets"),
        filled("total_spend_money"),
        filled("total_refund_money"),
        filled("total_net_revenue"),
        filled("average_basket_spend", F.try_divide(F.col("total_spend_money"), F.col("purchase_orders").cast("double"))),
        filled("total_items_purchased"),
        filled("total_distinct_items_purchased", F.when(F.col("paid_lines") > 0, F.col("paid_products"))),
        filled("total_returned_items"),
        (F.coalesce(weekday, F.lit(0)) if clean else weekday).alias("favourite_day_of_week"),
        _favourite(KIND_METAL).alias("favourite_metal"),
        _favourite(KIND_STORE_TYPE).alias("favourite_store_type"),
        F.when(F.col("themed").isNull(), F.lit(None).cast("int"))
        .when(F.col("themed") > F.col("unthemed"), F.lit(1))
        .otherwise(F.lit(0))
        .alias("prefer_theme"),
    )


def consumer_features(
    enriched: DataFrame,
    reference_date: str = "2024-01-01",
    returns_in_preferences: bool = True,
    clean: bool = False,
    spread: list[str] | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """One row per distinct non-null consumer_id with the thirteen features.

    * recency: days from the last valid sale date to ``reference_date`` (may be negative)
    * total_baskets: distinct orders, return-only orders included
    * total_spend_money / total_refund_money / total_net_revenue: sum of value over
      purchases, of absolute value over returns, of signed value over all lines
    * average_basket_spend: spend divided by the distinct orders holding a purchase
    * total_items_purchased / total_distinct_items_purchased: units and distinct
      products (sizes collapse) over paid lines (positive quantity and value)
    * total_returned_items: signed (negative) units over returns
    * favourite_day_of_week / favourite_store_type: heaviest by absolute units
    * favourite_metal, prefer_theme: see ``returns_in_preferences``

    Features without a qualifying line are null; null quantities or values add 0.
    Favourites break ties towards the smallest value in text order.  With ``clean``
    the result is the training table of ``clean_feature_table``.  ``spread`` names
    consumers with so many lines that one task shouldn't hold them (``frequent_consumers``),
    ``tasks`` how many tasks share the others (``tasks_for``).
    """
    partials = consumer_partials(enriched, returns_in_preferences, spread=spread, tasks=tasks)
    return features_from_partials(partials, reference_date, clean)


def clean_feature_table(features: DataFrame) -> DataFrame:
    """Fill counts and money with 0, then drop consumers without the required features."""
    return features.na.fill(0, FILL_ZERO_COLUMNS).na.drop(subset=REQUIRED_COLUMNS)


# ---------------------------------------------------------------- favourites and further tables


def heaviest_per_group(df: DataFrame, group: list[str], key: str, weight: str) -> DataFrame:
    """The ``key`` with the largest ``weight`` in each group, with that weight; ties go to the smallest key in text order."""
    best = F.min_by(F.struct(key, weight), F.struct((-F.col(weight)).alias("w"), F.col(key).alias("k")))
    return df.groupBy(*group).agg(best.alias("best")).select(*group, f"best.{key}", f"best.{weight}")


def favourites_with_volume(enriched: DataFrame, tasks: int | None = None) -> DataFrame:
    """Each consumer's favourite weekday, metal and store type with the absolute units behind it."""
    features = {KIND_WEEKDAY: "favourite_day_of_week", KIND_METAL: "favourite_metal", KIND_STORE_TYPE: "favourite_store_type"}
    partials = consumer_partials(enriched, tasks=tasks).where(F.col("kind").isin(*features))
    names = F.create_map(*[F.lit(x) for pair in features.items() for x in pair])
    best = heaviest_per_group(partials, ["consumer_id", "kind"], "key", "w")
    return best.select("consumer_id", names[F.col("kind")].alias("feature"), F.col("key").alias("value"), F.col("w").alias("quantity_volume"))


def join_features(tables: list[DataFrame], key: str = "consumer_id") -> DataFrame:
    """One row per non-null key found in any table, with the columns of all; what a table lacks is null.

    Each table has one row per key.
    """
    known = [t.where(F.col(key).isNotNull()) for t in tables]
    return reduce(lambda left, right: left.join(right, key, "full"), known)
