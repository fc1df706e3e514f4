"""Exact data quality metrics: shape, duplicates, nulls, ranges and value frequencies."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    lower,
    nvl,
    octet_length,
    regexp_replace,
    sha2,
    struct,
    trim,
    unhex,
    when,
)

from tillwise.functions.formatting import format_currency
from tillwise.functions.measures import rounded_percent, total
from tillwise.functions.parsing import as_decimal
from tillwise.operators.ranking import unpartitioned_window
from tillwise.operators.running import number_rows, with_running_columns
from tillwise.operators.skew import join_lookup
from tillwise.schema import FIELDS
from tillwise.sources.scratch import materialize

# Number of derived columns that are null when date is: year, month, month name, quarter, weekday.
_DATE_PARTS = 5


def _count_null_cells(cols: Sequence[str]) -> Column:
    return reduce(add, (count_if(isnull(name)) for name in cols))


def _count_duplicates_per_row(df: DataFrame) -> DataFrame:
    """Count the extra copies of each distinct row, shuffling only its SHA-256 hash."""
    # Length prefixes disambiguate nulls, empty strings and shifted field boundaries.
    string_cols = [F.col(name).cast("string") for name in df.columns]
    prefixed_cols = (
        nvl(concat(octet_length(x), lit(":"), x), lit("-")) for x in string_cols
    )
    grouped_by_hash = df.groupBy(unhex(sha2(concat(*prefixed_cols), 256)))
    return grouped_by_hash.agg((count("*") - 1).alias("repeats"))


def table_shape(df: DataFrame) -> DataFrame:
    """Return a single row with ``row_count`` and ``column_count``."""
    return df.agg(
        count("*").alias("row_count"), lit(len(df.columns)).alias("column_count")
    )


def duplicate_row_count(df: DataFrame) -> DataFrame:
    """Return a single row with the number of rows that exactly duplicate an earlier row."""
    return _count_duplicates_per_row(df).agg(total("repeats").alias("duplicate_rows"))


def null_counts(df: DataFrame) -> DataFrame:
    """Return one row per column, with its name as ``field`` and its ``null_count``."""
    counts_df = df.agg(*(_count_null_cells([name]).alias(name) for name in df.columns))
    return counts_df.unpivot([], df.columns, "field", "null_count")


def total_null_count(df: DataFrame) -> DataFrame:
    """Return a single row with ``null_cells``, the null count across all columns."""
    return df.agg(_count_null_cells(df.columns).alias("null_cells"))


def negative_count(df: DataFrame, col: str = "revenue") -> DataFrame:
    """Count the ``negative_rows`` of a numeric column. For revenue, these are the returns."""
    return df.agg(count_if(F.col(col) < 0).alias("negative_rows"))


def date_range(df: DataFrame, col: str = "date") -> DataFrame:
    """Return a single row with ``first_date`` and ``last_date``."""
    return df.agg(F.min(col).alias("first_date"), F.max(col).alias("last_date"))


def _add_position(df: DataFrame, *order_by: str) -> DataFrame:
    """Add ``position`` in parallel, to support high-cardinality fields such as the customer."""
    numbered_df = number_rows(materialize(df), [], order_by, "position")
    return numbered_df.withColumn("position", F.col("position").cast("int"))


def distinct_sorted(df: DataFrame, col: str = "category") -> DataFrame:
    """Return the distinct non-null values of ``col``, with ``position`` in code point order."""
    return _add_position(df.select(col).filter(isnotnull(col)).distinct(), col)


def distinct_first_seen(
    df: DataFrame, col: str = "channel", order_by: str = "row_seq"
) -> DataFrame:
    """Return the distinct non-null values of ``col``, with ``position`` in first-seen order."""
    first_seen_df = (
        df.filter(isnotnull(col)).groupBy(col).agg(F.min(order_by).alias("_first"))
    )
    return _add_position(first_seen_df, "_first", col).drop("_first")


def _value_counts(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Materialize the ``row_count`` per ``field`` and non-null ``value`` in a single scan."""
    values_df = df.unpivot([], list(fields), "field", "value").filter(
        isnotnull("value")
    )
    return materialize(
        values_df.groupBy("field", "value").agg(count("*").alias("row_count"))
    )


def value_shares(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Build frequency tables for several string fields in one scan, ranked by descending count.

    Values are ranked in parallel, so fields of any cardinality are supported.
    """
    counts_df = _value_counts(df, fields)
    ranked_df = with_running_columns(
        counts_df,
        ["field"],
        [-F.col("row_count"), "value"],
        sums={"position": lit(1)},
        totals={"field_rows": "row_count"},
    )
    return ranked_df.select(
        *counts_df.columns,
        rounded_percent("row_count", "field_rows").alias("share_pct"),
        F.col("position").cast("int"),
    )


def value_share(df: DataFrame, col: str = "category") -> DataFrame:
    """Return ``row_count``, ``share_pct`` and ``position`` for each value of one field."""
    return value_shares(df, [col]).drop("field").withColumnRenamed("value", col)


def spelling_variants(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Find values that differ from a more frequent ``usual_value`` only in case or whitespace.

    If spellings tie on frequency, the last in code point order becomes the ``usual_value``.
    """
    normalized = lower(trim(regexp_replace("value", r"(?U)\s+", " ")))
    counts_df = _value_counts(df, fields).withColumn("plain", normalized)
    canonical_df = counts_df.groupBy("field", "plain").agg(
        F.max(struct("row_count", "value")).alias("top")
    )
    return (
        counts_df.join(canonical_df, ["field", "plain"])
        .filter("value != top.value")
        .selectExpr(
            "field",
            "value",
            "row_count",
            "top.value AS usual_value",
            "top.row_count AS usual_rows",
        )
    )


def raw_overview(raw_df: DataFrame) -> DataFrame:
    """Profile raw shape, duplicates, negative amounts and nulls as ``measure``/``value`` rows."""
    null_measures = {f"null_{name}": _count_null_cells([name]) for name in FIELDS}
    has_minus_sign = F.col("revenue").contains("-")
    measures = {
        "rows": count("*"),
        "columns": lit(len(FIELDS)).cast("bigint"),
        "negative_revenue": count_if(has_minus_sign & (as_decimal("revenue") < 0)),
        **null_measures,
        "null_cells": reduce(add, null_measures.values()),
    }
    measures_df = raw_df.agg(*(value.alias(name) for name, value in measures.items()))
    duplicates_df = duplicate_row_count(raw_df.select(*FIELDS)).select(
        lit("duplicate_rows"), "*"
    )
    return measures_df.unpivot([], list(measures), "measure", "value").union(
        duplicates_df
    )


def sale_null_count() -> Column:
    """Count the null columns of a cleaned sale, using only its twelve source fields."""
    source_cols = [*FIELDS, "revenue", *["date"] * _DATE_PARTS]
    return reduce(add, (isnull(name).cast("int") for name in source_cols))


def clean_summary(sales_df: DataFrame, null_count_col: str | None = None) -> DataFrame:
    """Summarize cleaned rows by category, with table-level metrics repeated on each row.

    If ``null_count_col`` names a precomputed `sale_null_count` column, the only other columns
    required are category, date and revenue.
    """
    categories_df = sales_df.groupBy("category").agg(
        count("*").alias("category_rows"),
        F.sum(null_count_col or sale_null_count()).alias("null_cells"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.sum("revenue").alias("revenue"),
    )
    window = unpartitioned_window()
    has_category = isnotnull("category")
    row_count = F.col("category_rows")
    mean_revenue = F.sum("revenue").over(window) / F.sum(row_count).over(window)
    return categories_df.select(
        "category",
        row_count,
        rounded_percent(
            row_count, F.sum(when(has_category, row_count)).over(window)
        ).alias("share_pct"),
        F.sum(row_count).over(window).alias("clean_rows"),
        F.sum("null_cells").over(window).alias("null_cells"),
        F.min("first_date").over(window).alias("first_date"),
        F.max("last_date").over(window).alias("last_date"),
        mean_revenue.alias("mean_revenue"),
        format_currency(mean_revenue).alias("mean_label"),
    ).filter(has_category)


def duplicate_id_conflicts(raw_df: DataFrame) -> DataFrame:
    """Return ``copies``, ``versions`` and ``differing_fields`` per duplicated transaction id.

    An id-only scan finds the few duplicated ids, and only their rows are compared. Identical rows
    are aggregated first and versions second, each with map-side partial aggregation, so neither
    a large number of identical resends nor a placeholder id with millions of versions causes skew.
    """
    key, *non_key_fields = FIELDS
    duplicate_ids_df = materialize(
        raw_df.groupBy(key).count().filter(F.col("count") > 1).select(key)
    )
    versions_df = (
        join_lookup(raw_df, duplicate_ids_df, [key], "row_seq", "left_semi")
        .groupBy(*FIELDS)
        .agg(count("*").alias("copies"), F.min("row_seq").alias("first_row_seq"))
    )

    def get_name_if_conflicting(name: str) -> Column:
        is_partly_null = count(name).between(1, count("*") - 1)
        return when(is_partly_null | (F.min(name) != F.max(name)), name)

    return versions_df.groupBy(key).agg(
        F.sum("copies").alias("copies"),
        count("*").alias("versions"),
        F.min("first_row_seq").alias("first_row_seq"),
        concat_ws(",", *map(get_name_if_conflicting, non_key_fields)).alias(
            "differing_fields"
        ),
    )
