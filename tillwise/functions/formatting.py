"""Display formatting for amounts, counts, percentages and IDs. Null inputs produce null.

Numbers are rounded half-even on the exact binary value, which is what ``format_number`` does.
``format_string`` and ``round`` would round half-up and disagree on values such as 2.5.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    format_number,
    format_string,
    lit,
    regexp_replace,
    replace,
    rint,
    when,
)

from tillwise.functions import ColumnOrName, to_column

# The currency prefix, and the divisor for each unit suffix.
CURRENCY = "Rp "
UNITS = {"": 1.0, "K": 1e3, "M": 1e6, "B": 1e9}

# Enough decimal places to represent the smallest double.
_FULL_PRECISION_FORMAT = "%.330f"


def scale_units(amount: ColumnOrName, unit: str) -> Column:
    """Scale to thousands (``K``), millions (``M``) or billions (``B``), normalizing ``-0.0``."""
    return to_column(amount) / UNITS[unit] + 0.0


def _format_without_commas(number: Column, decimals: int) -> Column:
    return replace(format_number(number, decimals), lit(","))


def format_currency(amount: ColumnOrName, unit: str = "", decimals: int = 0) -> Column:
    """Format an amount as ``Rp 1294.9M`` with a unit, or ``Rp 1,234,567`` without one."""
    formatter = _format_without_commas if unit else format_number
    return concat(
        lit(CURRENCY), formatter(scale_units(amount, unit), decimals), lit(unit)
    )


def format_count(count: ColumnOrName) -> Column:
    """Format a count with thousands separators, e.g. ``14,250``."""
    return format_number(count, 0)


def format_percent(percent: ColumnOrName, signed: bool = False) -> Column:
    """Format as ``19.8%``, or ``+19.8%`` if ``signed``. The sign is taken before rounding."""
    percent = to_column(percent)
    sign = when(percent < 0, "-").otherwise("+" if signed else "")
    return concat(sign, _format_without_commas(F.abs(percent), 1), lit("%"))


def format_id(prefix: str, number: ColumnOrName, width: int = 5) -> Column:
    """Format an ID such as ``TXN00042``, zero-padded to ``width`` digits and never truncated."""
    number = to_column(number)
    digits = when(number >= 10 ** (width - 1), number.cast("string")).when(
        number.isNotNull(), format_string(f"%0{width}d", number)
    )
    return concat(lit(prefix), digits)


def quarter_label(quarter: ColumnOrName) -> Column:
    """Format a quarter number as ``Q1`` to ``Q4``."""
    return concat(lit("Q"), to_column(quarter).cast("string"))


def format_plain_decimal(number: ColumnOrName) -> Column:
    """Format a double without scientific notation, such that it round-trips exactly."""
    number = to_column(number)
    shortest = number.cast("string")
    is_integral = (number == rint(number)) & (F.abs(number) < 1e18)
    fixed_point = regexp_replace(
        format_string(_FULL_PRECISION_FORMAT, number), r"(?<=\d)0++$", ""
    )
    return (
        when(is_integral, concat(number.cast("bigint").cast("string"), lit(".0")))
        .when(shortest.contains("E"), fixed_point)
        .otherwise(shortest)
    )
