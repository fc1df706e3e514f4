"""Assign deterministic random labels, numbers and data defects to the rows of any keyed table.

Useful for cohorts and experiments, for synthetic values in shared copies, and for testing how
downstream jobs handle nulls and returns. A row's random value depends only on the seed, the name
of the new column and the row's key.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, lit, when

from tillwise.functions.draws import (
    DEFAULT_SEED,
    uniform_index,
    uniform_random,
    weighted_choice,
)
from tillwise.functions.money import refund_amount
from tillwise.operators.skew import join_lookup

# Default fractions of rows to set to null per column, and to mark as returns.
MASK_RATES = {"city": 0.03, "revenue": 0.02}
RETURN_RATE = 0.01


def assign_weighted(
    df: DataFrame,
    key: str,
    out: str,
    weights: Mapping[object, float],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add column ``out``, sampled from the keys of ``weights`` in proportion to their weights."""
    return df.withColumn(out, weighted_choice(uniform_random(key, out, seed), weights))


def assign_uniform(
    df: DataFrame, key: str, out: str, values: Sequence, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add column ``out``, sampled uniformly from ``values``."""
    index = uniform_index(uniform_random(key, out, seed), len(values))
    return df.withColumn(out, get(lit(list(values)), index.cast("int")))


def assign_range(
    df: DataFrame, key: str, out: str, lo: int, hi: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add column ``out``, an integer sampled uniformly from ``lo`` to ``hi`` inclusive."""
    if lo > hi:
        raise ValueError(f"the range from {lo} to {hi} is empty")
    value = lo + uniform_index(uniform_random(key, out, seed), hi - lo + 1)
    fits_int = -(2**31) <= lo and hi < 2**31
    return df.withColumn(out, value.cast("int") if fits_int else value)


def assign_product(
    df: DataFrame, key: str, products: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``assigned_slot`` and ``assigned_product``, sampled uniformly from the row's category.

    ``products`` is the flattened catalog. Both columns are null if the category is not in it.
    """
    category_sizes = products.filter(col("slot") == 0).select(
        "category", "category_size"
    )
    slot = uniform_index(
        uniform_random(key, "assigned_slot", seed), col("category_size")
    )
    product_names = products.selectExpr(
        "category", "slot AS assigned_slot", "product_name AS assigned_product"
    )
    return (
        join_lookup(df, category_sizes, ["category"], key)
        .withColumn("assigned_slot", slot.cast("int"))
        .transform(join_lookup, product_names, ["category", "assigned_slot"], key)
        .select(*df.columns, "assigned_slot", "assigned_product")
    )


def mask_values(
    df: DataFrame,
    key: str,
    rates: Mapping[str, float] | None = None,
    seed: int = DEFAULT_SEED,
    prefix: str = "",
) -> DataFrame:
    """Set a random fraction of each column in ``rates`` to null, independently per column.

    With ``prefix``, the masked values go to new prefixed columns and the originals are unchanged.
    """
    return df.withColumns(
        {
            prefix
            + name: when(uniform_random(key, f"mask {name}", seed) >= rate, col(name))
            for name, rate in (rates or MASK_RATES).items()
        }
    )


def mark_returns(
    df: DataFrame,
    key: str,
    rate: float = RETURN_RATE,
    seed: int = DEFAULT_SEED,
    out: str = "revenue",
) -> DataFrame:
    """Convert a fraction of rows to returns, flagged ``is_marked``, writing amounts to ``out``."""
    marked = df.withColumn("is_marked", uniform_random(key, "is_marked", seed) < rate)
    amount = when(col("is_marked"), refund_amount("revenue")).otherwise(col("revenue"))
    return marked.withColumn(out, amount)
