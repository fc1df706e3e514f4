"""Jobs that detect and trim posted revenue outliers using exact or approximate percentiles."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import alignment, outliers, sketches
from tillwise.schema import FIELDS
from tillwise.sources.tables import read_posted


def _read_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_posted(spark, data_dir).select("transaction_id", "revenue")


def quantile_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact 1st and 99th revenue percentiles and count the rows outside them."""
    return outliers.quantile_bounds(read_posted(spark, data_dir))


def trim_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales with revenue between the exact 1st and 99th percentiles."""
    return outliers.trim_outliers(read_posted(spark, data_dir).select(*FIELDS))


def outlier_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sales that percentile trimming would remove."""
    return outliers.outlier_count(read_posted(spark, data_dir))


def attach_scalars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the exact global bounds and outlier counts to each sale's revenue, to review a trim."""
    amounts_df = _read_amounts(spark, data_dir)
    return alignment.attach_scalars(amounts_df, outliers.quantile_bounds(amounts_df))


def outliers_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find revenue outliers within each product, which global bounds can miss."""
    group_columns = ("product_name", "category")
    amounts_df = read_posted(spark, data_dir).select(
        "transaction_id", *group_columns, "revenue"
    )
    return outliers.outliers_by_group(amounts_df, group_columns)


def repeated_trim(
    spark: SparkSession, data_dir: str, max_passes: int = 10
) -> DataFrame:
    """Apply percentile trimming iteratively and report how much data each pass removes."""
    return outliers.trim_iteratively(read_posted(spark, data_dir), max_passes)


def approx_quantile_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate five revenue percentiles per category in one pass, with at most 0.01% rank error."""
    return sketches.approx_percentiles(read_posted(spark, data_dir), "category")


def approx_trim_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag sales with revenue between the approximate 1st and 99th percentiles."""
    return sketches.flag_approx_outliers(_read_amounts(spark, data_dir))
