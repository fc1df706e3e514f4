"""Data profiling and validation jobs for the raw and posted tables."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import profiling, ranking, sketches, validation
from tillwise.operators.cleaning import coerce_numeric
from tillwise.schema import FIELDS
from tillwise.sources.scratch import resolve_output_folder
from tillwise.sources.tables import read_posted, read_raw, read_table, write_table

DESCRIPTIVE_FIELDS = ("category", "channel", "customer_segment", "city", "product_name")
KEY_FIELDS = ("customer_id", "product_name", "transaction_id")


def _read_raw_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir).select(*FIELDS)


def raw_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the raw table's shape, duplicate rows, negative amounts and nulls in one scan."""
    return profiling.raw_overview(read_raw(spark, data_dir))


def approx_raw_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, max length and approximate cardinality per raw column. Shuffles no rows."""
    return sketches.approx_profile(_read_raw_fields(spark, data_dir))


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw table's row and column counts."""
    return profiling.table_shape(_read_raw_fields(spark, data_dir))


def duplicate_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows that duplicate an earlier row across all 12 columns."""
    return profiling.duplicate_row_count(_read_raw_fields(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each raw column."""
    return profiling.null_counts(_read_raw_fields(spark, data_dir))


def total_null_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls across all raw columns."""
    return profiling.total_null_count(_read_raw_fields(spark, data_dir))


def negative_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows with negative revenue (returns)."""
    return profiling.negative_count(coerce_numeric(read_raw(spark, data_dir)))


def value_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build frequency tables for the raw categorical columns to find rare or misspelled values."""
    return profiling.value_shares(read_raw(spark, data_dir), DESCRIPTIVE_FIELDS)


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw values that differ only in case or whitespace and would split groups in reports."""
    return profiling.spelling_variants(read_raw(spark, data_dir), DESCRIPTIVE_FIELDS)


def frequent_keys(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Find hot customer, product and transaction keys in the raw feed, e.g. the guest account."""
    return sketches.frequent_values(read_raw(spark, data_dir), KEY_FIELDS, min_share)


def duplicate_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify duplicate IDs as identical resends or conflicts whose values cleaning discards."""
    return profiling.duplicate_id_conflicts(read_raw(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str, rows: int = 5) -> DataFrame:
    """Return the first raw rows in input order."""
    return ranking.preview(read_raw(spark, data_dir).select("row_seq", *FIELDS), rows)


def preview(spark: SparkSession, data_dir: str, rows: int = 5) -> DataFrame:
    """Return the first posted sales in posting order."""
    return ranking.preview(
        read_posted(spark, data_dir), rows, ["row_seq", "transaction_id"]
    )


def date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest dates of posted sales."""
    return profiling.date_range(read_posted(spark, data_dir))


def value_share(
    spark: SparkSession, data_dir: str, field: str = "category"
) -> DataFrame:
    """Return the frequency distribution of ``field`` in the posted table."""
    return profiling.value_share(read_posted(spark, data_dir), field)


def distinct_sorted(
    spark: SparkSession, data_dir: str, field: str = "category"
) -> DataFrame:
    """Return the distinct values of ``field`` in the posted table, sorted by name."""
    return profiling.distinct_sorted(read_posted(spark, data_dir), field)


def distinct_first_seen(
    spark: SparkSession, data_dir: str, field: str = "channel"
) -> DataFrame:
    """Return the distinct values of ``field`` in the posted table, ordered by first occurrence."""
    return profiling.distinct_first_seen(read_posted(spark, data_dir), field)


def sample_by_category(
    spark: SparkSession, data_dir: str, size: int = 200
) -> DataFrame:
    """Draw a deterministic weighted sample stratified by category, small enough to plot locally."""
    amounts_df = read_posted(spark, data_dir).select(
        "transaction_id", "category", "revenue"
    )
    return sketches.stratified_sample(amounts_df, "category", "transaction_id", size)


def validate_posted(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the posted table's types, value domains and catalog references.

    Returns violation counts per rule. Writes each invalid transaction ID and the rules it
    violates to ``offenders``.
    """
    output_path = resolve_output_folder(spark, output_dir, "validate_posted")
    posted_df = read_posted(spark, data_dir)
    violations_df = validation.offenders(
        posted_df, read_table(spark, data_dir, "product_catalog")
    )
    return validation.violation_counts(
        write_table(violations_df, f"{output_path}/offenders"), posted_df
    )
