"""Parsing delivered CSV extracts (one row per physical line) into typed rows.

The delivery table holds, per line, the file it came from, its line number, when
the file arrived and the raw text.  Line 1 of every file is its header.  Order
files carry the order-line columns after an unnamed row index; product files
carry the product columns after such an index.

Parsing is a projection (regex split + casts), so it runs inside whole-stage
codegen and scales with the number of lines; de-duplication of re-delivered files
is one shuffle on (file_name, line_no).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.functions.csv_fields import field_value, is_decimal_text, is_int_text, split_fields

ORDER_FEED = "order"
PRODUCT_FEED = "product"

ORDER_FIELDS = [
    ("order_id", "string"),
    ("sellout_date", "string"),
    ("consumer_id", "string"),
    ("quantity", "int"),
    ("net_value_dkk", "double"),
    ("store_id", "string"),
    ("store_type", "string"),
    ("product_id_with_size", "string"),
]
PRODUCT_FIELDS = [
    ("product_id_with_size", "string"),
    ("product_id", "string"),
    ("category", "string"),
    ("collection", "string"),
    ("color", "string"),
    ("metal", "string"),
    ("theme", "string"),
]


def _data_lines(feed: DataFrame, kind: str) -> DataFrame:
    return feed.where((F.col("feed") == kind) & (F.col("line_no") > 1))


def _parsed(lines: DataFrame, fields: list[tuple[str, str]], checks) -> DataFrame:
    # The split and the parsed record are produced by ``inline`` generators: Catalyst
    # neither collapses projections nor pushes filters through a generator, so each
    # line is split and checked exactly once however the result is filtered later.
    split = lines.select(
        "file_name", "line_no", "received_at", "raw_line",
        F.inline(F.array(F.struct(split_fields(F.col("raw_line")).alias("__f")))),
    )
    values = {name: field_value(F.get(F.col("__f"), i + 1)) for i, (name, _) in enumerate(fields)}
    ok = F.size("__f") == len(fields) + 1
    for check in checks:
        ok = ok & check(values)
    record = F.struct(
        F.coalesce(ok, F.lit(False)).alias("well_formed"),
        *[
            (values[name] if dtype == "string" else values[name].try_cast(dtype)).alias(name)
            for name, dtype in fields
        ],
    )
    parsed = split.select("file_name", "line_no", "received_at", "raw_line", F.inline(F.array(record)))
    return parsed.select(
        "file_name",
        "line_no",
        "received_at",
        "raw_line",
        "well_formed",
        *[F.when(F.col("well_formed"), F.col(name)).alias(name) for name, _ in fields],
    )


def _order_checks():
    return [lambda v: is_int_text(v["quantity"]), lambda v: is_decimal_text(v["net_value_dkk"])]


def parse_order_lines(feed: DataFrame) -> DataFrame:
    """Order data lines with a ``well_formed`` flag and typed columns (null when malformed).

    Well formed: exactly 9 fields, quantity empty or an INT, value empty or a
    dot-decimal number.  Header lines (line 1, with or without a byte-order mark)
    are skipped.
    """
    return _parsed(_data_lines(feed, ORDER_FEED), ORDER_FIELDS, _order_checks())


def parse_product_lines(feed: DataFrame) -> DataFrame:
    """Product data lines with a ``well_formed`` flag (exactly 8 fields) and their columns."""
    return _parsed(_data_lines(feed, PRODUCT_FEED), PRODUCT_FIELDS, [])


def malformed_rows(parsed: DataFrame) -> DataFrame:
    """Every malformed data line (repeats included) with its raw text."""
    return parsed.where(~F.col("well_formed")).select(
        "file_name", "line_no", "received_at", F.col("raw_line").alias("malformed_rows")
    )


def _first_delivery(parsed: DataFrame, columns: list[str]) -> DataFrame:
    """One row per (file_name, line_no): the earliest delivery's copy (copies are identical)."""
    payload = F.struct(*[F.col(c) for c in columns])
    order = F.struct(F.col("received_at"), F.col("raw_line"))
    return (
        parsed.where(F.col("well_formed"))
        .groupBy("file_name", "line_no")
        .agg(F.min_by(payload, order).alias("__row"))
        .select("file_name", "line_no", "__row.*")
    )


def clean_order_lines(parsed: DataFrame) -> DataFrame:
    """Well-formed order lines, one per (file_name, line_no)."""
    return _first_delivery(parsed, [name for name, _ in ORDER_FIELDS])


def clean_product_lines(parsed: DataFrame) -> DataFrame:
    """Well-formed product lines, one per (file_name, line_no), with their arrival time."""
    return _first_delivery(parsed, ["received_at"] + [name for name, _ in PRODUCT_FIELDS])


def headers(feed: DataFrame, kind: str = ORDER_FEED) -> DataFrame:
    """The header line of each delivery."""
    return feed.where((F.col("feed") == kind) & (F.col("line_no") == 1)).select("file_name", "received_at", "line_no")


def delivery_check(parsed: DataFrame, header_lines: DataFrame | None = None) -> DataFrame:
    """Per delivery (file_name, received_at): distinct data lines, malformed lines, pass flag.

    With ``header_lines``, deliveries that hold nothing else have a row too, and pass.
    """
    lines = parsed.select("file_name", "received_at", "line_no", (~F.col("well_formed")).alias("bad"))
    if header_lines is not None:
        lines = lines.unionByName(header_lines.withColumn("bad", F.lit(False)))
    per_line = lines.groupBy("file_name", "received_at", "line_no").agg(F.max("bad").alias("bad"))
    return per_line.groupBy("file_name", "received_at").agg(
        F.count_if(F.col("line_no") > 1).alias("data_lines"),
        F.count_if(F.col("bad")).alias("malformed_lines"),
    ).withColumn("passes", F.col("malformed_lines") == 0)


class MalformedDeliveryError(ValueError):
    """A strict load met a line that does not fit the schema."""


def strict_load(parsed: DataFrame, file_name: str, received_at) -> DataFrame:
    """Load one delivery only if every data line is well formed; otherwise raise.

    Nothing of a failing delivery is returned.
    """
    delivery = parsed.where((F.col("file_name") == file_name) & (F.col("received_at") == F.lit(received_at)))
    bad = delivery.where(~F.col("well_formed")).select("line_no").limit(1).collect()
    if bad:
        raise MalformedDeliveryError(
            f"delivery {file_name} received {received_at}: line {bad[0]['line_no']} does not fit the schema"
        )
    return delivery


def latest_passing_lines(parsed: DataFrame, checked: DataFrame) -> DataFrame:
    """The lines of each file's latest delivery that passes ``delivery_check``, one row per line.

    A delivery with a malformed line leaves what was delivered before it; one with only a header
    replaces it by nothing.
    """
    latest = checked.where("passes").groupBy("file_name").agg(F.max("received_at").alias("received_at"))
    lines = parsed.join(latest, ["file_name", "received_at"])
    columns = ["file_name", "line_no", "received_at", *[name for name, _ in ORDER_FIELDS]]
    return lines.select(columns).dropDuplicates(["file_name", "line_no"])


def latest_versions(product_lines: DataFrame) -> DataFrame:
    """Latest delivered version of each sized product.

    Order: received_at, then file_name, then line_no, all descending.  Null
    attributes of the winning line stay null.  The choice is a maximum over a total
    order, so merging the same deliveries again, or in any order, gives the same result.
    """
    keyed = product_lines.where(F.col("product_id_with_size").isNotNull())
    payload = F.struct(*[F.col(c) for c, _ in PRODUCT_FIELDS[1:]], "received_at", "file_name", "line_no")
    version = F.struct("received_at", "file_name", "line_no")
    return (
        keyed.groupBy("product_id_with_size")
        .agg(F.max_by(payload, version).alias("__row"))
        .select("product_id_with_size", "__row.*")
    )


def with_index_column_dropped(df: DataFrame) -> DataFrame:
    """Drop the leading unnamed row-index column of a CSV extract."""
    return df.drop(df.columns[0])


#: Types that a text column may turn out to have, in order of preference.
INFERRED_TYPES = ["int", "bigint", "double", "boolean", "date", "timestamp"]


def with_types(df: DataFrame, columns: list[str], chosen: dict[str, str]) -> DataFrame:
    """Give text ``columns`` their ``chosen`` type, or else the first type that fits all their values.

    A value that does not fit its chosen type raises an error.  Nulls fit every type; a column of nulls stays text.
    """
    free = [c for c in columns if c not in chosen]
    misfits = [F.count_if(F.col(c).isNotNull() & F.col(c).try_cast(t).isNull()).alias(f"{c} {t}") for c in free for t in INFERRED_TYPES]
    found = df.agg(*[F.count(c).alias(c) for c in free], *misfits).first() if free else {}
    types = {c: next((t for t in INFERRED_TYPES if found[c] and not found[f"{c} {t}"]), "string") for c in free} | chosen

    def typed(name: str) -> Column:
        value = F.col(name).try_cast(types[name])
        wrong = F.raise_error(F.concat(F.lit(f"{name} is no {types[name]}: "), F.col(name)))
        return F.when(F.col(name).isNotNull() & value.isNull(), wrong).otherwise(value).alias(name)

    return df.select(*[typed(c) if c in columns else F.col(c) for c in df.columns])
