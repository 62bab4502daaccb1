"""Column expressions shared across operators.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A sale date is valid only when written exactly as yyyy-MM-dd and naming a real date.
DATE_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
DATE_FORMAT = "yyyy-MM-dd"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sale_date(c: str | Column = "sellout_date") -> Column:
    """Parse a yyyy-MM-dd text date strictly: anything else (or an impossible date) is null."""
    c = _col(c)
    return F.when(c.rlike(DATE_TEXT_PATTERN), F.try_to_date(c, DATE_FORMAT))


def weekday_number(d: Column) -> Column:
    """Weekday with Monday = 0 ... Sunday = 6."""
    return F.weekday(d)


def weekday_name(d: Column) -> Column:
    """Full English weekday name, e.g. 'Monday'."""
    return F.date_format(d, "EEEE")


def q(name: str = "quantity") -> Column:
    return F.col(name)


def v(name: str = "net_value_dkk") -> Column:
    return F.col(name)


# Line classes.  They overlap: a paid line is also a purchase line.
def is_purchase(quantity: Column | None = None) -> Column:
    """Units leave the shop: quantity > 0."""
    return (quantity if quantity is not None else q()) > 0


def is_return(quantity: Column | None = None) -> Column:
    """Units come back: quantity < 0."""
    return (quantity if quantity is not None else q()) < 0


def is_paid(quantity: Column | None = None, value: Column | None = None) -> Column:
    """A purchase with a positive value."""
    quantity = quantity if quantity is not None else q()
    value = value if value is not None else v()
    return (quantity > 0) & (value > 0)


def is_discount(quantity: Column | None = None, value: Column | None = None) -> Column:
    """Positive quantity with a negative value (vouchers, discounts)."""
    quantity = quantity if quantity is not None else q()
    value = value if value is not None else v()
    return (quantity > 0) & (value < 0)


def zero_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(0))


def round_pct(x: Column) -> Column:
    """Round to 2 decimals, halves to even, as NumPy rounds (rint of x * 100)."""
    return F.rint(x * 100) / 100


def share_pct(part: Column, whole: Column) -> Column:
    """100 * part / whole rounded to 2 decimals; null when whole is 0."""
    return round_pct(F.try_divide(part.cast("double") * 100, whole.cast("double")))

