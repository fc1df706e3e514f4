"""Aggregates and ratios that follow the reporting conventions.

A sum over no rows is 0. A mean over no rows and a division by zero are null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, try_divide, when, zeroifnull

from tillwise.functions import ColumnOrName, to_column


def total(value: ColumnOrName, where: Column | None = None) -> Column:
    """Sum ``value``, optionally only over rows that match ``where``."""
    return zeroifnull(F.sum(value if where is None else when(where, to_column(value))))


def percent(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``whole``."""
    return try_divide(100.0 * to_column(part), whole)


def percent_change(new: ColumnOrName, old: ColumnOrName) -> Column:
    """Return the percentage change from ``old`` to ``new``."""
    return (try_divide(new, old) - 1) * 100


def rounded_percent(count: ColumnOrName, total_count: ColumnOrName) -> Column:
    """Return ``count`` as a percentage of ``total_count``, rounded half-even to one decimal.

    Uses integer arithmetic, because floating-point error can round a tie the wrong way.
    """
    scaled = to_column(count) * 1000
    total_count = to_column(total_count)
    tenths = call_function("div", scaled, total_count)
    rounds_up = (scaled % total_count) * 2 + tenths % 2 > total_count
    return (tenths + rounds_up.cast("bigint")) / 10


def order_and_revenue_aggs() -> list[Column]:
    """Return the ``orders`` and ``revenue`` aggregates for a group of transactions."""
    return [F.count("*").alias("orders"), total("revenue").alias("revenue")]


def sum_measures(*measures: str) -> list[Column]:
    """Roll up pre-aggregated measures by summing them, keeping their column names."""
    return [total(name).alias(name) for name in measures]


def average_order_value() -> Column:
    """Compute the average order value, ``aov``, from the ``revenue`` and ``orders`` columns."""
    return try_divide("revenue", "orders").alias("aov")
