"""Outlier detection and trimming based on exact percentile bounds.

These operators scan their input more than once, so pass a stored or materialized table.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, inline, lit, when

from tillwise.functions.literals import array_literal
from tillwise.functions.measures import total
from tillwise.operators.quantiles import OrderStatistics, group_percentiles
from tillwise.operators.skew import join_lookup
from tillwise.sources.scratch import materialize

# Default percentile bounds. Values outside them are outliers.
LOW, HIGH = 0.01, 0.99


@dataclass(frozen=True)
class OutlierBounds:
    """Inclusive bounds (None for an empty table) and the number of rows outside them."""

    lower: float | None
    upper: float | None
    rows_outside: int

    def holds(self, col: str = "revenue") -> Column:
        """Return a predicate that is true when ``col`` is within the bounds."""
        return F.col(col).between(self.lower, self.upper)


def percentile_band(
    df: DataFrame,
    col: str = "revenue",
    lo: float = LOW,
    hi: float = HIGH,
    weight: str | None = None,
) -> OutlierBounds:
    """Compute outlier bounds from the exact ``lo`` and ``hi`` percentiles of ``col``."""
    stats = OrderStatistics(df, col, weight)
    lower, upper = stats.percentiles([lo, hi])
    return OutlierBounds(
        lower, upper, stats.count - len(stats.ranks_between(lower, upper))
    )


def trim_outliers(
    df: DataFrame, col: str = "revenue", lo: float = LOW, hi: float = HIGH
) -> DataFrame:
    """Keep the rows within the percentile bounds. Tied values are all kept or all dropped."""
    return df.filter(percentile_band(df, col, lo, hi).holds(col))


def quantile_bounds(
    df: DataFrame, col: str = "revenue", probs: tuple[float, float] = (LOW, HIGH)
) -> DataFrame:
    """Return one row with the non-null count, two exact percentiles and the counts outside them."""
    bounds = percentile_band(df, col, *probs)
    lower = lit(bounds.lower).cast("double")
    upper = lit(bounds.upper).cast("double")
    return df.agg(
        count(col).alias("row_count"),
        lower.alias("lower_bound"),
        upper.alias("upper_bound"),
        count_if(F.col(col) < lower).alias("rows_below"),
        count_if(F.col(col) > upper).alias("rows_above"),
    )


def outlier_count(df: DataFrame, col: str = "revenue") -> DataFrame:
    """Return one row with the number of outliers that `trim_outliers` would remove."""
    return df.agg(count_if(~percentile_band(df, col).holds(col)).alias("outliers"))


def outliers_by_group(
    df: DataFrame,
    keys: Sequence[str],
    col: str = "revenue",
    row_key: str = "transaction_id",
) -> DataFrame:
    """Return the rows strictly outside their group's bounds, with the bounds and outlier ``side``.

    Rows with a null key are excluded.
    """
    df = df.dropna(subset=list(keys))
    group_bounds = materialize(
        group_percentiles(df, keys, col, lower_bound=LOW, upper_bound=HIGH)
    )
    value = F.col(col)
    is_low = value < F.col("lower_bound")
    is_high = value > F.col("upper_bound")
    outliers = join_lookup(df, group_bounds, keys, row_key, "inner").filter(
        is_low | is_high
    )
    side = when(is_low, "low").otherwise("high").alias("side")
    return outliers.select(
        *df.columns, "group_rows", "lower_bound", "upper_bound", side
    )


class _TrimPass(NamedTuple):
    """The bounds of one `trim_iteratively` pass and of the previous pass."""

    round_no: int
    lower_bound: float
    upper_bound: float
    lower_before: float
    upper_before: float


def _iter_trim_passes(stats: OrderStatistics, max_passes: int) -> Iterator[_TrimPass]:
    # Without ties each pass retains the same fraction, so one scan can prefetch the values near
    # all expected bounds.
    retained_fractions = [(HIGH - LOW) ** n for n in range(1, max_passes + 1)]
    stats.percentiles(
        [
            (1 + sign * fraction) / 2
            for fraction in retained_fractions
            for sign in (-1, 1)
        ]
    )

    current_ranks = range(stats.count)
    previous_bounds = (-math.inf, math.inf)
    for round_no in range(1, max_passes + 1):
        if not current_ranks:
            return
        bounds = stats.percentiles([LOW, HIGH], among=current_ranks)
        yield _TrimPass(round_no, *bounds, *previous_bounds)
        retained_ranks = stats.ranks_between(*bounds)
        if retained_ranks == current_ranks:
            return
        current_ranks = retained_ranks
        previous_bounds = bounds


def trim_iteratively(df: DataFrame, max_passes: int = 10) -> DataFrame:
    """Repeatedly trim revenue outliers and return one summary row per pass.

    Stops when a pass removes nothing, no rows remain or ``max_passes`` is reached. Each pass
    retains a contiguous range of ranks, so all passes share one table of value counts and the input
    is scanned only once.
    """
    revenue = F.col("revenue")
    value_counts = materialize(df.groupBy(revenue).agg(count("*").alias("rows")))
    trim_passes = array_literal(
        (
            trim_pass._asdict()
            for trim_pass in _iter_trim_passes(
                OrderStatistics(value_counts, "revenue", "rows"), max_passes
            )
        ),
        "struct<round_no: int, lower_bound: double, upper_bound: double,"
        " lower_before: double, upper_before: double>",
    )
    in_previous_bounds = revenue.between(F.col("lower_before"), F.col("upper_before"))
    in_bounds = revenue.between(F.col("lower_bound"), F.col("upper_bound"))
    return (
        value_counts.select("*", inline(trim_passes))
        .groupBy("round_no", "lower_bound", "upper_bound")
        .agg(
            total("rows", in_previous_bounds).alias("rows_before"),
            total("rows", in_bounds).alias("rows_after"),
            total(revenue * F.col("rows"), in_bounds).alias("revenue_after"),
        )
    )
