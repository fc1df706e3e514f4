"""Sorting, top-k and deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asc_nulls_last,
    desc_nulls_last,
    lit,
    nullif,
)

from tillwise.functions import ColumnOrName
from tillwise.functions.measures import percent


def unpartitioned_window() -> WindowSpec:
    """Return a window over all rows of a small summary, such as months, categories or a top ten.

    It runs in a single task. If the row count grows with the data, use
    `tillwise.operators.running` instead.
    """
    return Window.partitionBy()


def with_position(summary_df: DataFrame, *order_by: ColumnOrName) -> DataFrame:
    """Add a 1-based ``position`` in the given order to a summary. See `unpartitioned_window`."""
    return summary_df.withColumn(
        "position", F.row_number().over(unpartitioned_window().orderBy(*order_by))
    )


def share_of_total(summary_df: DataFrame, measure: str) -> DataFrame:
    """Add ``share_pct``, each row's percentage of the sum of ``measure``, to a summary."""
    return summary_df.withColumn(
        "share_pct", percent(measure, F.sum(measure).over(unpartitioned_window()))
    )


def sort_by(
    df: DataFrame, col: str, ascending: bool = True, ties: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Sort by one column with nulls last, using ``ties`` as tiebreakers."""
    return df.orderBy(asc_nulls_last(col) if ascending else desc_nulls_last(col), *ties)


def domain_position(col: str, domain: Sequence) -> Column:
    """Return the 1-based index of a value in ``domain``, or null if it is not listed."""
    return nullif(array_position(lit(list(domain)), F.col(col)), lit(0)).cast("int")


def sort_by_domain(df: DataFrame, col: str, domain: Sequence) -> DataFrame:
    """Sort in a business order, such as Monday to Sunday. Unlisted values follow, then nulls."""
    return df.orderBy(
        domain_position(col, domain).asc_nulls_last(), asc_nulls_last(col)
    )


def top(df: DataFrame, k: int, *order_by: ColumnOrName) -> DataFrame:
    """Return the first ``k`` rows in the given order with ``position``, avoiding a full sort."""
    return with_position(df.orderBy(*order_by).limit(k), *order_by)


def preview(
    df: DataFrame, n: int = 5, order_by: Sequence[str] = ("row_seq",)
) -> DataFrame:
    """Return the first ``n`` rows in input order, with ``position`` as the first column.

    The leading sort column is scanned on its own to find a cutoff, so the other columns are read
    only from row groups with values at or below that cutoff.
    """
    sort_col = F.col(order_by[0])
    cutoff = (
        df.select(sort_col).orderBy(sort_col).limit(n).agg(F.max(sort_col)).scalar()
    )
    candidates_df = df.filter(sort_col.isNull() | (sort_col <= cutoff))
    return top(candidates_df, n, *order_by).select("position", *df.columns)


def top_per_group(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    k: int,
    *order_by: ColumnOrName,
    name: str = "position",
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based row number in column ``name``.

    For ``k`` below 1000, Spark also applies the limit before the shuffle (``WindowGroupLimit``), so
    even a heavily skewed group shuffles only ``k`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(name, row_number).filter(F.col(name) <= k)


def dedup_keep_first(
    df: DataFrame,
    keys: Sequence[ColumnOrName] = ("transaction_id",),
    order_by: Sequence[ColumnOrName] = ("row_seq",),
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the entire first row of each. Null keys form one group.

    A hot key, such as a placeholder id, is reduced to one row per task before the shuffle.
    """
    return top_per_group(df, keys, 1, *order_by, name="_copy").drop("_copy")
