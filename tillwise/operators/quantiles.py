"""Exact percentiles for columns of any cardinality.

Spark's ``percentile`` buffers every distinct value of a group in one task's memory. This module
instead computes table-level percentiles with a few histogram passes, and per-group percentiles
with a cumulative count over each group's distinct values.

Percentile ``p`` of ``n`` sorted values is the value at zero-based position ``(n - 1) * p``, with
linear interpolation. Positions are exact fractions, so an integer position yields an exact value.
"""

import math
from bisect import bisect_right
from collections.abc import Sequence
from fractions import Fraction
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, count, floor, lit, log2, when

from tillwise.operators.running import with_running_columns
from tillwise.sources.scratch import materialize

# Doubles span about 2,100 powers of two per sign, which bounds the size of the initial histogram.
BINS_PER_DOUBLING = 8
BINS_PER_REFINEMENT = 8192

# Refining many more bins per pass makes the generated code too large for the JVM to compile.
REFINEMENTS_PER_PASS = 12


class _Bin(NamedTuple):
    smallest: float
    largest: float
    rows: int


def _to_fraction(p: float) -> Fraction:
    if not 0 <= p <= 1:
        raise ValueError(f"a percentile must lie between 0 and 1, not {p}")
    return Fraction(p).limit_denominator(1_000_000)


def _is_finite(value: Column) -> Column:
    return F.abs(value) < math.inf


class OrderStatistics:
    """Finds the values at given ranks of a numeric column without sorting or shuffling its rows.

    The first pass builds a histogram with bins about 9% wide. Each later pass refines only the bins
    that contain a requested rank, until each has one distinct value. A few ranks take two or three
    passes for monetary amounts and at most five for arbitrary doubles. Only bins are collected to
    the driver, never rows.

    Null and non-finite values are ignored. ``weight`` names an optional frequency weight column.
    ``df`` must be deterministic, because it is re-evaluated on every pass.
    """

    def __init__(self, df: DataFrame, col: str, weight: str | None = None):
        value = F.col("value")
        self._values = df.select(
            F.col(col).cast("double").alias("value"),
            (F.col(weight) if weight else lit(1)).alias("rows"),
        ).filter(_is_finite(value))
        log_bin = floor(log2(F.abs(value)) * BINS_PER_DOUBLING)
        self._bins = self._histogram(self._values, value > 0, log_bin)
        self.count = sum(b.rows for b in self._bins)

    @staticmethod
    def _histogram(values_df: DataFrame, *bin_keys: Column) -> list[_Bin]:
        bins_df = values_df.groupBy(*bin_keys).agg(
            F.min("value"), F.max("value"), F.sum("rows")
        )
        return sorted(_Bin(*row[-3:]) for row in bins_df.collect())

    def _zoom(self, bins_to_refine: Sequence[_Bin]) -> None:
        when_clauses = " ".join(
            f"WHEN value >= {low!r}D AND value <= {high!r}D THEN {i * BINS_PER_REFINEMENT}"
            f" + floor((value - ({low!r}D)) / {high - low!r}D * {BINS_PER_REFINEMENT - 1})"
            for i, (low, high, _) in enumerate(bins_to_refine)
        )
        binned_df = self._values.selectExpr(
            "*", f"CASE {when_clauses} END AS part"
        ).filter("part IS NOT NULL")
        unchanged_bins = [b for b in self._bins if b not in bins_to_refine]
        self._bins = sorted(unchanged_bins + self._histogram(binned_df, F.col("part")))

    def at(self, ranks: Sequence[int]) -> list[float]:
        """Return the values at the given zero-based ranks, where rank 0 is the smallest value."""
        while True:
            cumulative_counts = list(accumulate(b.rows for b in self._bins))
            target_bins = [
                self._bins[bisect_right(cumulative_counts, rank)] for rank in ranks
            ]
            bins_to_refine = {b for b in target_bins if b.smallest < b.largest}
            if not bins_to_refine:
                return [b.smallest for b in target_bins]
            self._zoom(sorted(bins_to_refine)[:REFINEMENTS_PER_PASS])

    def percentiles(
        self, probs: Sequence[float], among: range | None = None
    ) -> list[float | None]:
        """Return percentiles of all values, or of the ranks in ``among``. Each is None if empty."""
        among = range(self.count) if among is None else among
        if not among:
            return [None] * len(probs)
        positions = [among.start + (len(among) - 1) * _to_fraction(p) for p in probs]
        values = self.at(
            [round_fn(pos) for pos in positions for round_fn in (math.floor, math.ceil)]
        )
        return [
            lower + (upper - lower) * float(pos % 1)
            for pos, lower, upper in zip(positions, values[::2], values[1::2])
        ]

    def ranks_between(self, lower: float, upper: float) -> range:
        """Return the ranks between two inclusive bounds, which must come from `percentiles`."""
        return range(
            sum(b.rows for b in self._bins if b.largest < lower),
            sum(b.rows for b in self._bins if b.largest <= upper),
        )


def group_percentiles(
    df: DataFrame, keys: Sequence[str], col: str, **probs: float
) -> DataFrame:
    """Return ``group_rows`` and one exact percentile of ``col`` per ``name=p`` for each group."""
    counts_df = materialize(
        df.filter(_is_finite(F.col(col)))
        .groupBy(*keys, col)
        .agg(count("*").alias("_rows"))
    )
    cumulative_df = with_running_columns(
        counts_df, keys, [col], sums={"_end": "_rows"}, totals={"group_rows": "_rows"}
    )
    last_rank = F.col("group_rows") - 1
    cumulative_count = F.col("_end")

    rank_filters, percentile_cols = [], []
    for name, p in probs.items():
        numerator, denominator = _to_fraction(p).as_integer_ratio()
        rank = call_function("div", last_rank * numerator, lit(denominator))
        remainder = last_rank * numerator % denominator
        rank_conditions = [
            target_rank.between(cumulative_count - F.col("_rows"), cumulative_count - 1)
            for target_rank in (rank, rank + (remainder > 0).cast("int"))
        ]
        lower, upper = (
            F.max(when(condition, F.col(col))) for condition in rank_conditions
        )
        percentile_cols.append(
            (lower + (upper - lower) * (remainder / denominator)).alias(name)
        )
        rank_filters += rank_conditions
    bounds_df = cumulative_df.filter(
        reduce(lambda acc, condition: acc | condition, rank_filters)
    )
    return bounds_df.groupBy(*keys, "group_rows").agg(*percentile_cols)
