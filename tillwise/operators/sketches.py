"""Fixed-size sketches and sampling, for when exact aggregations are too expensive."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    call_function,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    least,
    length,
    lit,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tillwise.functions.draws import DEFAULT_SEED, uniform_random
from tillwise.functions.measures import total
from tillwise.operators.outliers import HIGH, LOW
from tillwise.operators.ranking import top_per_group

# KLL percentile sketch size. The rank error is within about 0.01% of the row count.
PERCENTILE_SKETCH_SIZE = 32_768

# Log2 of the number of HyperLogLog registers. Gives a standard error of 0.4%.
DISTINCT_PRECISION = 16

# Per-task results are first merged into this many groups, so no single task merges them all.
MERGE_GROUPS = 256


def merge_group_id() -> Column:
    """Assign each row to one of `MERGE_GROUPS` groups by its Spark partition id."""
    return (spark_partition_id() % MERGE_GROUPS).alias("_merge_group")


def to_sketch_input(col: str) -> Column:
    """Hash a string for ``hll_sketch_agg``, which is slower on strings and ignores empty ones."""
    return when(isnotnull(col), xxhash64(col))


def distinct_estimate(sketch_col: str) -> Column:
    """Merge HyperLogLog sketches and estimate their distinct count."""
    return hll_sketch_estimate(hll_union_agg(sketch_col))


def _sketch_percentiles(
    df: DataFrame, keys: Sequence[str], col: str, probs: Sequence[float]
) -> DataFrame:
    """Return ``row_count`` and an array of estimates per group, using two-stage aggregation."""
    sketch_size = lit(PERCENTILE_SKETCH_SIZE)
    partial_df = (
        df.select("*", merge_group_id())
        .groupBy(*keys, "_merge_group")
        .agg(
            count("*").alias("rows"),
            kll_sketch_agg_double(F.col(col).cast("double"), sketch_size).alias(
                "sketch"
            ),
        )
    )
    merged_df = partial_df.groupBy(*keys).agg(
        total("rows").alias("row_count"),
        kll_merge_agg_double("sketch", sketch_size).alias("sketch"),
    )
    estimates = kll_sketch_get_quantile_double("sketch", lit(list(probs)))
    has_values = kll_sketch_get_n_double("sketch") > 0
    return merged_df.select(*keys, "row_count", when(has_values, estimates).alias(col))


def approx_percentiles(
    df: DataFrame,
    key: str,
    col: str = "revenue",
    percents: Sequence[int] = (1, 25, 50, 75, 99),
) -> DataFrame:
    """Estimate ``col`` per non-null ``key`` and ``percent``, with the exact ``row_count``."""
    estimates_df = _sketch_percentiles(
        df.filter(isnotnull(key)), [key], col, [p / 100 for p in percents]
    )
    pairs = arrays_zip(lit(list(percents)).alias("percent"), col)
    return estimates_df.select(key, "row_count", inline(pairs)).select(
        key, "percent", "row_count", col
    )


def flag_approx_outliers(df: DataFrame, col: str = "revenue") -> DataFrame:
    """Add the table's approximate percentile bounds and an ``is_kept`` flag for rows within them.

    The sketch is non-deterministic, so the bounds are computed eagerly and added as literals.
    """
    bounds = _sketch_percentiles(df, [], col, [LOW, HIGH]).first()[col] or (None, None)
    lower, upper = (lit(bound).cast("double") for bound in bounds)
    is_within_bounds = F.col(col).between(lower, upper)
    return df.withColumns(
        {"lower_bound": lower, "upper_bound": upper, "is_kept": is_within_bounds}
    )


def approx_profile(df: DataFrame) -> DataFrame:
    """Profile string columns: exact row count, null count and max length, estimated cardinality."""
    partial_df = (
        df.select(
            merge_group_id(),
            *(length(name).alias(f"{name}_length") for name in df.columns),
            *(to_sketch_input(name).alias(name) for name in df.columns),
        )
        .groupBy("_merge_group")
        .agg(
            count("*").alias("_rows"),
            *(count(name).alias(f"{name}_filled") for name in df.columns),
            *(F.max(f"{name}_length").alias(f"{name}_length") for name in df.columns),
            *(
                hll_sketch_agg(name, DISTINCT_PRECISION).alias(name)
                for name in df.columns
            ),
        )
    )
    row_count = total("_rows")
    profiles = (
        struct(
            lit(name).alias("field"),
            row_count.alias("row_count"),
            (row_count - total(f"{name}_filled")).alias("null_count"),
            F.max(f"{name}_length").alias("max_length"),
            distinct_estimate(name).alias("distinct_values"),
        )
        for name in df.columns
    )
    return partial_df.agg(array(*profiles).alias("profiles")).select(inline("profiles"))


def frequent_values(
    df: DataFrame, fields: Sequence[str], min_share: float = 0.002
) -> DataFrame:
    """Find heavy hitters: values in at least ``min_share`` of a string field's non-null rows.

    There are no false negatives, no value below half that share is reported, and the error in
    ``estimated_rows`` is under half that share. Only sketches are shuffled, at any cardinality.
    """
    # A sketch that tracks m values overcounts by at most 3.5 / m of its rows.
    max_items_tracked = lit(math.ceil(16 / min_share))
    top_k = lit(math.ceil(2 / min_share))
    values_df = df.unpivot([], list(fields), "field", "value").filter(
        isnotnull("value")
    )
    partial_df = (
        values_df.select("*", merge_group_id())
        .groupBy("field", "_merge_group")
        .agg(
            count("*").alias("rows"),
            call_function(
                "approx_top_k_accumulate", F.col("value"), max_items_tracked
            ).alias("sketch"),
        )
    )
    merged_df = partial_df.groupBy("field").agg(
        F.sum("rows").alias("field_rows"),
        call_function("approx_top_k_combine", F.col("sketch"), max_items_tracked).alias(
            "sketch"
        ),
    )
    top_values = inline(call_function("approx_top_k_estimate", F.col("sketch"), top_k))
    return (
        merged_df.select(
            "field", "field_rows", top_values.alias("value", "estimated_rows")
        )
        .filter(F.col("estimated_rows") >= F.col("field_rows") * (0.75 * min_share))
        .select("field", "value", "field_rows", "estimated_rows")
    )


def stratified_sample(
    df: DataFrame, stratum: str, key: str, size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Uniformly sample up to ``size`` rows per stratum, including null, and add a ``weight``.

    Rows with the lowest pseudorandom values derived from ``key`` are selected, so the sample is
    deterministic for the same keys. The weights of a stratum sum to its row count.
    """
    order_by = (uniform_random(key, "sample", seed), key)
    candidates_df = top_per_group(
        df.select("*", merge_group_id()), [stratum, "_merge_group"], size, *order_by
    )
    sample_df = top_per_group(
        candidates_df.select(*df.columns), [stratum], size, *order_by
    )
    row_count = count("*")
    weights_df = df.groupBy(F.col(stratum).alias("_stratum")).agg(
        (row_count / least(row_count, lit(size))).alias("weight")
    )
    join_condition = F.col(stratum).eqNullSafe(F.col("_stratum"))
    return sample_df.join(weights_df, join_condition).select(*df.columns, "weight")
