"""Skew-resistant running totals, row numbers and lag values.

A standard window sends all rows of a key to one task, or the whole table if there is no key. This
module uses a small sample to detect hot keys and range-partitions each of them by sort order. The
window runs per range, and one summary row per range propagates the totals and the last value across
range boundaries. Sampling only affects load balancing: results are exact for any boundaries.
"""

import json
from collections.abc import Mapping, Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    expr,
    floor,
    greatest,
    lag,
    lit,
    max_by,
    row_number,
    sort_array,
    struct,
    to_json,
    try_element_at,
    when,
    zeroifnull,
)

from tillwise.functions import ColumnOrName, to_column
from tillwise.functions.literals import array_literal
from tillwise.operators.skew import (
    MAX_PIECES,
    SPLITS_PER_PARTITION,
    SAMPLED_ROWS_PER_SPLIT,
    key_hash_sql,
    sample_for_splits,
)


def with_running_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    *,
    sums: Mapping[str, ColumnOrName] | None = None,
    totals: Mapping[str, ColumnOrName] | None = None,
    previous: Mapping[str, ColumnOrName] | None = None,
    row_size: ColumnOrName | None = None,
) -> DataFrame:
    """Add window columns partitioned by ``keys`` and ordered by ``order_by``.

    Each mapping is from output column name to input value. ``sums`` are cumulative sums including
    the current row, ``totals`` are sums over the whole key, and ``previous`` lags by one row.

    ``order_by`` is ascending (negate a number to reverse it) and must be unique within a key.
    ``df`` is shuffled once but scanned up to four times, so materialize it first if expensive.

    Ranges have roughly equal row counts and are hash-partitioned. For wide rows without ``keys``,
    pass an estimated ``row_size`` so that each task gets a contiguous range of roughly equal size.
    """
    sums, totals, previous = sums or {}, totals or {}, previous or {}
    sort_key = struct(
        *(to_column(col).alias(f"_{i}") for i, col in enumerate([*keys, *order_by]))
    )
    boundaries, hot_key_hashes = _choose_range_boundaries(
        df, keys, sort_key, lit(1) if row_size is None else row_size
    )

    is_hot_key = expr(
        f"{key_hash_sql(keys)} IN ({', '.join(map(str, hot_key_hashes)) or 'NULL'})"
    )
    sort_key_type = df.select(sort_key).schema[0].dataType.simpleString()
    range_id = _count_smaller(
        sort_array(array_literal(boundaries, sort_key_type)), len(boundaries), sort_key
    )
    ranged_df = df.withColumn("_range", when(is_hot_key, range_id).otherwise(0))
    partitioned_df = ranged_df
    helper_cols = ["_range"]
    if row_size is not None:
        partition_id = floor(F.col("_range") / SPLITS_PER_PARTITION).cast("int")
        num_partitions = len(boundaries) // SPLITS_PER_PARTITION + 1
        partitioned_df = ranged_df.withColumn("_task", partition_id).repartitionById(
            num_partitions, "_task"
        )
        helper_cols.insert(0, "_task")

    range_window = Window.partitionBy(*keys, *helper_cols).orderBy(*order_by)
    running_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    windowed_df = partitioned_df.withColumns(
        {
            name: zeroifnull(F.sum(value).over(running_window))
            for name, value in sums.items()
        }
        | {
            name: zeroifnull(F.sum(value).over(full_window))
            for name, value in totals.items()
        }
        | {name: lag(value).over(range_window) for name, value in previous.items()}
        | {"_opens_range": row_number().over(range_window) == 1}
    )
    if not boundaries:
        return windowed_df.drop(*helper_cols, "_opens_range")

    # Safe to broadcast: at most two rows per boundary, and at most about MAX_PIECES boundaries.
    offsets_df = broadcast(
        _compute_range_offsets(
            ranged_df.filter(is_hot_key), keys, sort_key, sums, totals, previous
        )
    )
    join_condition = [
        F.col(name).eqNullSafe(F.col(f"_carried.{name}")) for name in (*keys, "_range")
    ]
    return windowed_df.join(offsets_df, join_condition, "left").select(
        *df.columns,
        *((F.col(name) + zeroifnull(f"_carried.{name}")).alias(name) for name in sums),
        *(coalesce(f"_carried.{name}", name).alias(name) for name in totals),
        *(
            when(F.col("_opens_range"), F.col(f"_carried.{name}"))
            .otherwise(F.col(name))
            .alias(name)
            for name in previous
        ),
    )


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str,
) -> DataFrame:
    """Add a 1-based bigint row number within each key."""
    return with_running_columns(df, keys, order_by, sums={output_col: lit(1)})


def _choose_range_boundaries(
    df: DataFrame, keys: Sequence[str], sort_key: Column, row_size: ColumnOrName
) -> tuple[list[dict], list[int]]:
    """Return boundaries that split hot keys into similarly sized ranges, and those keys' hashes."""
    sampled_rows = (
        sample_for_splits(df)
        .select(expr(key_hash_sql(keys)), sort_key, greatest(row_size, lit(1)))
        .toDF("key", "place", "size")
        .orderBy("place")
        .withColumn("place", to_json("place"))
        # Twice the maximum expected sample size: bounds driver memory without truncating.
        .take(2 * MAX_PIECES * SAMPLED_ROWS_PER_SPLIT)
    )
    target_size = (
        SAMPLED_ROWS_PER_SPLIT
        * sum(row.size for row in sampled_rows)
        / max(len(sampled_rows), 1)
    )
    boundaries, hot_key_hashes = [], set()
    for key_hash, rows in groupby(sampled_rows, lambda row: row.key):
        current_size = 0
        for row in rows:
            current_size += row.size
            if current_size >= target_size:
                current_size %= target_size
                boundaries.append(json.loads(row.place))
                hot_key_hashes.add(key_hash)
    return boundaries, sorted(hot_key_hashes)


def _count_smaller(sorted_array: Column, length: int, value: Column) -> Column:
    """Count the elements of a sorted array that are less than ``value``, using binary search."""
    strides = array_literal(
        (2**bit for bit in reversed(range(length.bit_length()))), "int"
    )

    def advance(count: Column, stride: Column) -> Column:
        next_count = count + stride
        return when(
            try_element_at(sorted_array, next_count) < value, next_count
        ).otherwise(count)

    return aggregate(strides, lit(0), advance)


def _compute_range_offsets(
    ranged_df: DataFrame,
    keys: Sequence[str],
    sort_key: Column,
    sums: Mapping[str, ColumnOrName],
    totals: Mapping[str, ColumnOrName],
    previous: Mapping[str, ColumnOrName],
) -> DataFrame:
    """Return a ``_carried`` struct per range with preceding sums, lag values and key totals."""
    summaries_df = ranged_df.groupBy(*keys, "_range").agg(
        *(F.sum(value).alias(name) for name, value in (sums | totals).items()),
        *(max_by(value, sort_key).alias(name) for name, value in previous.items()),
    )
    key_window = Window.partitionBy(*keys).orderBy("_range")
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return summaries_df.select(
        *keys,
        "_range",
        *(F.sum(name).over(preceding_window).alias(name) for name in sums),
        *(F.sum(name).over(full_window).alias(name) for name in totals),
        *(lag(name).over(key_window).alias(name) for name in previous),
    ).select(struct("*").alias("_carried"))
