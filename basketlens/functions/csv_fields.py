"""Splitting delivered CSV lines into fields with built-in regular expressions.

Rules: comma separator, double-quote quoting with doubled quotes inside, an empty
field is null.  Everything runs as JVM expressions (no Python per row).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One CSV field: a quoted field with doubled quotes inside, or unquoted text without commas.
_FIELD = r'"(?:[^"]|"")*+"|[^,]*+'
# Every field of a line that starts with a comma, each captured with its quotes.
FIELD_SPLIT_PATTERN = r",(" + _FIELD + r")"

# Number formats accepted by the order schema.
INT_TEXT_PATTERN = r"^-?[0-9]+$"
DECIMAL_TEXT_PATTERN = r"^[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def split_fields(line: Column) -> Column:
    """Array of raw field texts (quotes kept) of one CSV line."""
    # with a comma before each field no match is empty, so an empty first field doesn't swallow the next
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_SPLIT_PATTERN), 1)


def field_value(raw: Column) -> Column:
    """Unquote one raw field; empty fields (quoted or not) become null."""
    quoted = raw.startswith('"') & raw.endswith('"') & (F.length(raw) >= 2)
    inner = F.regexp_replace(F.substring(raw, 2, 2_147_483_647), r'"$', "")
    value = F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(raw)
    return F.when(F.length(value) > 0, value)


def is_int_text(value: Column) -> Column:
    """Null, or an optional minus sign and digits within INT range."""
    return value.isNull() | (value.rlike(INT_TEXT_PATTERN) & value.try_cast("int").isNotNull())


def is_decimal_text(value: Column) -> Column:
    """Null, or a decimal number written with a dot."""
    return value.isNull() | value.rlike(DECIMAL_TEXT_PATTERN)
