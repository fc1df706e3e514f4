"""Strict parsers for date and number strings. Malformed input yields null.

Spark's casts alone are too lenient for financial data: they accept ``2023-05`` as a date and
``NaN``, ``1d`` or ``0x1p3`` as amounts. Each parser therefore validates the format first. Leading
and trailing spaces are ignored; other whitespace is not.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from tillwise.functions import ColumnOrName, to_column

_DATE_PATTERN = r"\A *+(?!0000)\d{4}-\d\d-\d\d *+\z"
_INTEGER_PATTERN = r"\A *+[+-]?\d++ *+\z"
_DECIMAL_PATTERN = r"\A *+[+-]?(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"


def as_day(text: ColumnOrName) -> Column:
    """Parse a valid calendar date in ``yyyy-MM-dd`` format."""
    text = to_column(text)
    return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def as_integer(text: ColumnOrName, kind: str = "bigint") -> Column:
    """Parse an optionally signed integer that fits the Spark type ``kind``."""
    text = to_column(text)
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast(kind))


def as_quantity(text: ColumnOrName) -> Column:
    """Parse an integer from -128 to 127."""
    return as_integer(text, "tinyint")


def as_decimal(text: ColumnOrName) -> Column:
    """Parse a finite double with optional sign, decimal point and exponent. ``-0.0`` becomes 0."""
    text = to_column(text)
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < math.inf), number + 0.0)


# The parser for each non-string transaction field, in schema order.
FIELD_PARSERS = {
    "date": as_day,
    "quantity": as_quantity,
    "base_price": as_integer,
    "discount_pct": as_decimal,
    "revenue": as_decimal,
}


def parse_fields(*names: str) -> dict[str, Column]:
    """Return a ``withColumns`` mapping that parses the named fields (default: all five)."""
    return {name: FIELD_PARSERS[name](name) for name in names or FIELD_PARSERS}
