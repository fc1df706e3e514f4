"""Filtering sales by the dashboard's category, channel and quarter filters."""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import row_number, when

from tillwise.domains import ALL, QUARTERS
from tillwise.functions.formatting import quarter_label
from tillwise.sources.tables import create_constant_table

FILTERS = ("category", "channel", "quarter")


def filter_equals(df: DataFrame, col: str, value: object) -> DataFrame:
    """Return the rows where ``col`` equals ``value``."""
    return df.filter(F.col(col) == value)


def filter_flag(
    df: DataFrame, col: str = "is_weekend", negate: bool = False
) -> DataFrame:
    """Return the rows where a boolean column is true, or false if ``negate`` is set."""
    return filter_equals(df, col, not negate)


def filter_years(
    transactions: DataFrame, first: int, last: int | None = None
) -> DataFrame:
    """Filter to one year or an inclusive span of years, as a date range for predicate pushdown."""
    date_bounds = dt.date(first, 1, 1), dt.date(last or first, 12, 31)
    return transactions.filter(F.col("date").between(*date_bounds))


def slice_transactions(
    sales_df: DataFrame,
    category: str = ALL,
    channel: str = ALL,
    quarter: int | str = ALL,
) -> DataFrame:
    """Apply all three filters. ``All`` disables a filter, and ``quarter`` matches in any year."""
    if quarter != ALL:
        if str(quarter) not in map(str, QUARTERS):
            raise ValueError(f"quarter must be 1 to 4 or {ALL!r}, not {quarter!r}")
        quarter = int(quarter)
    for name, value in zip(FILTERS, (category, channel, quarter)):
        if value != ALL:
            sales_df = filter_equals(sales_df, name, value)
    return sales_df


def filter_options(sales_df: DataFrame, order_by: str = "row_seq") -> DataFrame:
    """Return each filter's options as ``dimension``, ``position``, ``label`` and ``value``.

    ``All`` comes first, followed by the categories by name, the channels in first-seen order, or
    the four quarters.
    """
    dimension = F.col("dimension")
    value = F.col("value")
    options_df = create_constant_table(
        sales_df.sparkSession,
        [(name, ALL, 0) for name in FILTERS]
        + [("quarter", str(q), q) for q in QUARTERS],
        dimension="string",
        value="string",
        position="int",
    )
    # Filter dimensions have low cardinality, so each can be numbered in a single task.
    is_channel = dimension == "channel"
    window = Window.partitionBy(dimension).orderBy(
        when(is_channel, F.col("first")), value
    )
    distinct_values_df = (
        sales_df.unpivot(order_by, ["category", "channel"], "dimension", "value")
        .filter(value.isNotNull())
        .groupBy(dimension, value)
        .agg(F.min(order_by).alias("first"))
    )
    options_df = options_df.union(
        distinct_values_df.select(dimension, value, row_number().over(window))
    )
    label = when(
        (dimension == "quarter") & (value != ALL), quarter_label(value)
    ).otherwise(value)
    return options_df.select(dimension, "position", label.alias("label"), value)
