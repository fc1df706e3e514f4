"""Hilbert curve sharding, which enables data skipping for filters on any of several columns.

Each dimension is quantized into buckets of roughly equal row counts. Rows are sorted by the Hilbert
index of their buckets. The curve preserves locality, so any contiguous range of rows has a compact
bounding box.
"""

import json
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count,
    expr,
    floor,
    inline,
    lit,
    struct,
    to_json,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from tillwise.functions.literals import array_literal
from tillwise.llm.frames import pack, with_tiebreaker, unpack
from tillwise.operators.running import with_running_columns
from tillwise.operators.skew import SAMPLED_ROWS_PER_SPLIT, sample_for_splits
from tillwise.sources.scratch import materialize
from tillwise.sources.tables import write_table

BITS_PER_DIMENSION = 8


def assign_hilbert_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    id_col: str = "doc_id",
    size_col: str | None = None,
    bits: int = BITS_PER_DIMENSION,
) -> DataFrame:
    """Add ``curve_index``, ``shard`` (0-based) and ``slot`` (0-based row number within the shard).

    Shards are contiguous ranges of the curve whose row counts differ by at most one. Rows are
    shuffled once, into ranges that are independent of the shard count. ``size_col``, an approximate
    row size, is only used to balance those ranges. All other passes read only the named columns.

    Nulls sort first in each dimension. Ties on the curve are broken by id, nulls first, so a skewed
    cell can span several shards. Duplicate rows get consecutive slots, and heavily duplicated rows
    are still spread across tasks. Texts pass through unchanged, whether long, empty or null. With
    fewer rows than shards, some shards are empty. Empty input returns an empty result.
    """
    if num_shards < 1 or not 0 < bits * len(dimensions) < 64:
        raise ValueError(
            "sharding needs a shard, a dimension, and at most 63 bits in all"
        )
    axes = {f"axis_{i}": name for i, name in enumerate(dimensions)}
    packed_df = pack(df, id=id_col, size=size_col or lit(1), **axes)

    @arrow_udf("bigint")
    def curve_index(*buckets: pa.Array) -> pa.Array:
        return pa.array(
            hilbert_index(np.array([column.to_numpy() for column in buckets]), bits)
        )

    indexed_df = packed_df.withColumn(
        "curve_index", curve_index(*_quantize_axes(packed_df, axes, bits))
    ).drop(*axes)
    indexed_df, sort_keys = _with_sort_keys(indexed_df, _find_skewed_ids(packed_df))
    count_aggs = {"sums": {"place": lit(1)}, "totals": {"total": lit(1)}}
    sharded_df = (
        with_running_columns(indexed_df, [], sort_keys, row_size="size", **count_aggs)
        .withColumn("shard", expr(f"int((place - 1) * {num_shards} div total)"))
        .withColumn(
            "slot",
            expr(f"place - 1 - (shard * total + {num_shards - 1}) div {num_shards}"),
        )
    )
    return unpack(sharded_df, "curve_index", "shard", "slot")


def write_shards(sharded_df: DataFrame, path: str) -> DataFrame:
    """Write `assign_hilbert_shards` output as Parquet partitioned by shard, and return the table.

    Each file is sorted in curve order, so readers can skip it using its min/max footer statistics.
    """
    return write_table(
        sharded_df.sortWithinPartitions("shard", "slot"), path, ["shard"]
    )


def compute_shard_bounds(sharded_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return each shard's row count, plus ``min_<name>`` and ``max_<name>`` for each dimension."""
    agg_funcs = {"min": F.min, "max": F.max}
    return sharded_df.groupBy("shard").agg(
        count("*").alias("rows"),
        *(
            agg_funcs[stat](name).alias(f"{stat}_{name}")
            for name in dimensions
            for stat in agg_funcs
        ),
    )


def hilbert_index(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each point, given one row per axis (Skilling, 2004)."""
    axes = coordinates.astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in axes:
            is_set = (axis >> bit & 1).astype(bool)
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_set, low_mask, swap_mask)
            axis ^= swap_mask
    index = np.zeros_like(axes[0])
    digit = np.zeros_like(axes[0])
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            # The interleaved bits are the Gray code of the index.
            digit ^= axis >> bit & 1
            index = index << 1 | digit
    return index


def _find_skewed_ids(df: DataFrame) -> list[int]:
    """Return the hashes of ids with enough rows to fill a split. There is at most one per split."""
    id_counts = (
        sample_for_splits(df.select(xxhash64("id").alias("id"))).groupBy("id").count()
    )
    return [
        id_hash
        for id_hash, _ in id_counts.filter(
            col("count") > SAMPLED_ROWS_PER_SPLIT
        ).collect()
    ]


def _with_sort_keys(
    indexed_df: DataFrame, skewed_id_hashes: list[int]
) -> tuple[DataFrame, list[str]]:
    """Return the rows and their sort keys, adding a tiebreaker so a skewed id can span splits."""
    sort_keys = ["curve_index", "id"]
    if not skewed_id_hashes:
        return indexed_df, sort_keys
    is_skewed = xxhash64("id").isin(skewed_id_hashes)
    skewed_df = with_tiebreaker(indexed_df.filter(is_skewed))
    unskewed_df = indexed_df.filter(~is_skewed)
    return unskewed_df.unionByName(skewed_df, allowMissingColumns=True), [
        *sort_keys,
        "serial",
    ]


def _quantize_axes(df: DataFrame, axes: Sequence[str], bits: int) -> list[Column]:
    """Return a bucket column per axis: the value's midrank among all rows, scaled to ``bits`` bits."""

    def build_axis_struct(axis: str) -> Column:
        masked_cols = (when(lit(name == axis), col(name)).alias(name) for name in axes)
        return struct(lit(axis).alias("axis"), struct(*masked_cols).alias("value"))

    unpivoted_df = df.select(inline(array(*map(build_axis_struct, axes))))
    counts_df = materialize(unpivoted_df.groupBy("axis", "value").count())
    ranked_df = with_running_columns(
        counts_df, ["axis"], ["value"], sums={"end": "count"}, totals={"total": "count"}
    )
    bucket = floor((col("end") - col("count") / 2) / col("total") * 2**bits).alias(
        "cell"
    )
    lower_bounds_df = ranked_df.groupBy("axis", bucket).agg(to_json(F.min("value")))
    bounds = sorted(lower_bounds_df.collect())
    bound_schema = f"struct<cell: bigint, lowest: {counts_df.schema['value'].dataType.simpleString()}>"

    def bucketize(axis: str) -> Column:
        axis_bounds = (
            {"cell": index, "lowest": json.loads(low)}
            for name, index, low in bounds
            if name == axis
        )
        candidates = F.filter(
            array_literal(axis_bounds, bound_schema),
            lambda bound: bound.lowest[axis] <= col(axis),
        )
        return zeroifnull(try_element_at(candidates, lit(-1))["cell"])

    return [bucketize(axis) for axis in axes]
