"""Seeded random assignment of labels, synthetic values and data defects to transactions."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.domains import CHANNELS, DISCOUNT_WEIGHTS, SEGMENT_WEIGHTS
from tillwise.functions.dates import offset_date
from tillwise.functions.draws import DEFAULT_SEED
from tillwise.functions.formatting import format_id
from tillwise.operators import assignment
from tillwise.operators.cleaning import coerce_numeric
from tillwise.operators.pricing import FIRST_ORDER_DAY
from tillwise.plans import read_products
from tillwise.sources.tables import read_posted, read_raw

_KEY = "transaction_id"


def assign_weighted(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each sale a segment and discount by weighted sampling, for cohorts and experiments."""
    return (
        read_posted(spark, data_dir)
        .select(_KEY)
        .transform(
            assignment.assign_weighted, _KEY, "assigned_segment", SEGMENT_WEIGHTS, seed
        )
        .transform(
            assignment.assign_weighted,
            _KEY,
            "assigned_discount",
            DISCOUNT_WEIGHTS,
            seed,
        )
    )


def assign_uniform(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each sale a channel and a product from its category, both sampled uniformly."""
    return (
        read_posted(spark, data_dir)
        .select(_KEY, "category")
        .transform(assignment.assign_uniform, _KEY, "assigned_channel", CHANNELS, seed)
        .transform(
            assignment.assign_product, _KEY, read_products(spark, data_dir), seed
        )
    )


def assign_range(
    spark: SparkSession,
    data_dir: str,
    days: int = 365,
    customers: int = 5000,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign each sale a synthetic date and customer ID, for use in shared copies of the data."""
    return (
        read_posted(spark, data_dir)
        .select(_KEY)
        .transform(assignment.assign_range, _KEY, "day_offset", 0, days - 1, seed)
        .withColumn("assigned_date", offset_date(FIRST_ORDER_DAY, "day_offset"))
        .transform(assignment.assign_range, _KEY, "customer_no", 1, customers, seed)
        .withColumn("assigned_customer_id", format_id("CUST", "customer_no"))
    )


def mask_values(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Null out a fixed fraction of cities and amounts to test downstream null handling."""
    unmasked = read_posted(spark, data_dir).select(_KEY, *assignment.MASK_RATES)
    return assignment.mask_values(unmasked, _KEY, seed=seed, prefix="masked_")


def mark_returns(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Convert a fixed fraction of raw rows to returns to test return handling at scale."""
    amounts = coerce_numeric(read_raw(spark, data_dir).select("row_seq", "revenue"))
    return assignment.mark_returns(amounts, "row_seq", seed=seed, out="new_revenue")
